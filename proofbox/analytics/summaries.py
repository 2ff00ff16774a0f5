"""Summary reports over the raw tables at a given location, each with a DuckDB reference query.

Most apply a single cleaning or classification rule to the full dataset, so that its effect can be
reviewed before the rule is changed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.analytics.sales import monthly_revenue
from proofbox.functions import sql
from proofbox.functions.cleaning import (
    mask_card_number,
    normalize_gender,
    parse_yes_flag,
)
from proofbox.functions.dates import month_start, utc_date
from proofbox.functions.money import price_mismatch
from proofbox.functions.ratings import extract_star_rating
from proofbox.models.lineage import GOLD, SILVER, read_model
from proofbox.models.queries import read_customer_ltv, read_franchise_sales
from proofbox.models.sql import WITH_MODELS, WITH_SILVER
from proofbox.operators.dedupe import dedupe_by_key, top_per_group
from proofbox.operators.frames import reusable
from proofbox.operators.ranking import share_of_total
from proofbox.sinks.warehouse import Warehouse
from proofbox.sources.readers import read_source


def _count(name: str) -> Column:
    return F.count("*").alias(name)


def gender_spellings(spark: SparkSession, location: str) -> DataFrame:
    """Show how each raw gender value is normalised, to find values that default to "Unknown"."""
    return (
        read_source(spark, "sales_customers", location)
        .groupBy(F.col("gender").alias("spelling"))
        .agg(_count("record_count"))
        .withColumn("gender", normalize_gender("spelling"))
    )


GENDER_SPELLINGS_SQL = f"""
SELECT *, {sql.gender("spelling")} AS gender
FROM (SELECT gender AS spelling, count(*) AS record_count FROM sales_customers GROUP BY ALL)
"""


def approval_spellings(spark: SparkSession, location: str) -> DataFrame:
    """Show how each raw approval flag is parsed, to find suppliers left unapproved by a typo."""
    return (
        read_source(spark, "sales_suppliers", location)
        .groupBy(F.col("approved").alias("spelling"))
        .agg(_count("record_count"))
        .withColumn("is_approved", parse_yes_flag("spelling"))
    )


APPROVAL_SPELLINGS_SQL = f"""
SELECT approved AS spelling, count(*) AS record_count, {sql.is_approved_sql("approved")} AS is_approved
FROM sales_suppliers GROUP BY approved
"""


def masked_raw_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return all raw transactions, valid or not, with card numbers masked for safe sharing."""
    raw = read_source(spark, "sales_transactions", location)
    return raw.withColumn("cardnumber", mask_card_number("cardnumber"))


MASKED_RAW_SALES_SQL = f"""
SELECT * REPLACE ({sql.utc("datetime")} AS datetime,
                  '**** **** **** ' || right(cardnumber::VARCHAR, 4) AS cardnumber)
FROM sales_transactions
"""


def mispriced_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return raw line items, valid or not, whose total differs from quantity times unit price."""
    amount_cols = ("quantity", "unitprice", "totalprice")
    raw = read_source(spark, "sales_transactions", location)
    return raw.filter(price_mismatch(*amount_cols)).select(
        "transactionid", "franchiseid", *amount_cols
    )


MISPRICED_LINES_SQL = """
SELECT transactionid, franchiseid, quantity, unitprice, totalprice FROM sales_transactions
WHERE totalprice != quantity::HUGEINT * unitprice
"""


def rating_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Count raw reviews by the star rating extracted from their text."""
    reviews = read_source(spark, "media_customer_reviews", location)
    rating = extract_star_rating("review").alias("star_rating")
    return reviews.select(rating).groupBy("star_rating").agg(_count("review_count"))


RATING_HISTOGRAM_SQL = r"""
SELECT try_cast(regexp_extract(review, '([0-5](\.[0-9])?) */ *5', 1) AS DOUBLE) AS star_rating,
       count(*) AS review_count
FROM media_customer_reviews GROUP BY ALL
"""


def monthly_sentiment(spark: SparkSession, location: str) -> DataFrame:
    """Count reviews across all franchises by month and sentiment."""
    return (
        read_model(spark, location, "silver_customer_reviews")
        .groupBy(
            month_start(utc_date("review_date")).alias("review_month"),
            "sentiment_bucket",
        )
        .agg(_count("review_count"))
    )


MONTHLY_SENTIMENT_SQL = f"""{WITH_SILVER}
SELECT {sql.month("review_date")} AS review_month, sentiment_bucket, count(*) AS review_count
FROM silver_customer_reviews GROUP BY ALL
"""


def _aggregate_customers_by(
    label: str, spark: SparkSession, location: str, as_of: date | None
) -> DataFrame:
    return (
        read_customer_ltv(spark, location, as_of)
        .groupBy("customer_country", label)
        .agg(_count("customer_count"), F.sum("lifetime_value").alias("lifetime_value"))
    )


def _aggregate_customers_by_sql(label: str) -> str:
    return f"""{WITH_MODELS}
    SELECT customer_country, {label}, count(*) AS customer_count,
           sum(lifetime_value)::BIGINT AS lifetime_value
    FROM gold_customer_ltv GROUP BY ALL
    """


def customers_by_status(
    spark: SparkSession, location: str, as_of: date | None = None
) -> DataFrame:
    """Count customers and sum lifetime value by country and status (active, at risk, churned)."""
    return _aggregate_customers_by("customer_status", spark, location, as_of)


def customers_by_segment(spark: SparkSession, location: str) -> DataFrame:
    """Count customers and sum lifetime value by country and value segment."""
    return _aggregate_customers_by("value_segment", spark, location, None)


CUSTOMERS_BY_STATUS_SQL = _aggregate_customers_by_sql("customer_status")
CUSTOMERS_BY_SEGMENT_SQL = _aggregate_customers_by_sql("value_segment")


def shops_by_reputation(spark: SparkSession, location: str) -> DataFrame:
    """Count distinct franchises by country and reputation tier."""
    return (
        read_model(spark, location, "gold_review_sentiment")
        .groupBy("country", "reputation_tier")
        .agg(F.count_distinct("franchise_id").alias("franchise_count"))
    )


SHOPS_BY_REPUTATION_SQL = f"""{WITH_MODELS}
SELECT country, reputation_tier, count(DISTINCT franchise_id) AS franchise_count
FROM gold_review_sentiment GROUP BY ALL
"""


def latest_reviews(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate edited or resubmitted reviews, keeping the latest version of each."""
    sort_keys = [
        F.desc_nulls_last("review_date"),
        *map(F.asc_nulls_last, ["franchise_id", "review_text"]),
    ]
    reviews = read_model(spark, location, "silver_customer_reviews")
    return dedupe_by_key(reviews, ["review_id"], sort_keys)


LATEST_REVIEWS_SQL = f"""{WITH_SILVER}
SELECT DISTINCT ON (review_id) * FROM silver_customer_reviews
ORDER BY review_date DESC NULLS LAST, franchise_id NULLS LAST, review_text NULLS LAST
"""


def best_sellers_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Return the top product by revenue in each country."""
    product_revenue = (
        read_franchise_sales(spark, location)
        .groupBy("franchise_country", "product")
        .agg(F.sum("total_price").alias("revenue"))
    )
    return top_per_group(product_revenue, ["franchise_country"], "revenue", "product")


BEST_SELLERS_BY_COUNTRY_SQL = f"""{WITH_MODELS}
SELECT DISTINCT ON (franchise_country)
       franchise_country, product, sum(total_price)::BIGINT AS revenue
FROM gold_fact_sales GROUP BY ALL ORDER BY revenue DESC NULLS LAST, product NULLS LAST
"""


def payment_method_shares(spark: SparkSession, location: str) -> DataFrame:
    """Return each payment method's revenue and its percentage of total revenue."""
    revenue_by_method = (
        read_model(spark, location, "silver_transactions")
        .groupBy("payment_method")
        .agg(F.sum("total_price").alias("revenue"))
    )
    return share_of_total(reusable(revenue_by_method), "revenue")


PAYMENT_METHOD_SHARES_SQL = f"""{WITH_SILVER}
SELECT *, {sql.rounded_quotient("100 * revenue", "sum(revenue) OVER ()")} AS pct_of_total
FROM (
    SELECT payment_method, sum(total_price)::BIGINT AS revenue FROM silver_transactions GROUP BY ALL
)
"""


def publish_complaints_view(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish negative reviews as the ``complaints`` view for customer support to query."""
    reviews = read_model(spark, location, "silver_customer_reviews")
    complaints = reviews.filter("sentiment_bucket = 'Negative'").drop(
        "sentiment_bucket"
    )
    return (warehouse or Warehouse.fresh(spark)).publish_view(
        complaints, "complaints", SILVER
    )


PUBLISH_COMPLAINTS_VIEW_SQL = f"""{WITH_SILVER}
SELECT * EXCLUDE (sentiment_bucket) FROM silver_customer_reviews WHERE star_rating < 2.5
"""


def publish_monthly_revenue(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the ``monthly_revenue`` table with revenue per franchise and month.

    Each sale is counted once.
    """
    monthly = monthly_revenue(read_model(spark, location, "silver_transactions"))
    return (warehouse or Warehouse.fresh(spark)).publish_table(
        monthly, "monthly_revenue", GOLD
    )


PUBLISH_MONTHLY_REVENUE_SQL = f"""{WITH_SILVER}
SELECT franchise_id, {sql.month("transaction_date")} AS sales_month,
       coalesce(sum(total_price), 0)::BIGINT AS revenue
FROM silver_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
"""
