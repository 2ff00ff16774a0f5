"""Gold marts: monthly franchise performance, customer LTV, product performance, review sentiment.

Sale lines are aggregated before any ranking or join, so skew on a franchise, customer or
product adds no cost. An *order* is a distinct transaction id.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.functions.columns import argmax
from proofbox.functions.dates import month_start, today, utc_midnight
from proofbox.functions.money import rounded_ratio
from proofbox.functions.ratings import (
    SENTIMENTS,
    mean_rating,
    rating_tenths,
    reputation_tier,
)
from proofbox.functions.segments import recency_status, value_segment
from proofbox.models.star import (
    CUSTOMER_COLUMNS,
    FRANCHISE_COLUMNS,
    customer_attributes,
    with_franchise,
)
from proofbox.operators.distinct import distinct_counts
from proofbox.operators.frames import (
    ensure_partitioned_by,
    is_small,
    reusable,
    union_all,
)
from proofbox.operators.joins import hot_key_predicate, lookup_join, null_safe_join
from proofbox.operators.ranking import rank_within, share_of_total

SENTIMENT_COUNTS = {
    f"{sentiment.lower()}_reviews": sentiment for sentiment in SENTIMENTS
}
ID_COUNTS = {"total_orders": "transaction_id", "unique_customers": "customer_id"}


def _with_sales_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("sales_month", utc_midnight(month_start("transaction_date")))


def _aggregate_product_sales(
    sales: DataFrame, franchise_keys: Sequence[str]
) -> DataFrame:
    return (
        _with_sales_month(sales)
        .groupBy(*franchise_keys, "sales_month", "product")
        .agg(F.sum("total_price").alias("revenue"), F.sum("quantity").alias("units"))
    )


def _aggregate_franchise_sales(product_sales: DataFrame) -> DataFrame:
    return product_sales.groupBy(*FRANCHISE_COLUMNS, "sales_month").agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("units").alias("total_units_sold"),
        F.when(F.isnotnull("sales_month"), argmax("product", "revenue")).alias(
            "top_product"
        ),
    )


def aggregate_monthly_franchise_sales(
    transactions: DataFrame, franchises: DataFrame
) -> DataFrame:
    """Compute each franchise's monthly revenue, units and top product directly from silver.

    Franchise attributes are joined after aggregation to avoid a lookup per sale line.
    """
    product_sales = _aggregate_product_sales(transactions, ["franchise_id"])
    return _aggregate_franchise_sales(with_franchise(product_sales, franchises))


def _monthly_scorecard(monthly_totals: DataFrame, sales: DataFrame) -> DataFrame:
    group_keys = ["franchise_id", "sales_month"]
    # Duplicate records of a franchise join to the same sales and so have the same distinct counts.
    # Counting by id alone keeps the franchise's string columns out of the largest shuffle.
    counts = distinct_counts(_with_sales_month(sales), group_keys, ID_COUNTS)
    scorecard = null_safe_join(monthly_totals, counts, group_keys).select(
        *FRANCHISE_COLUMNS,
        "sales_month",
        "total_revenue",
        "total_units_sold",
        "total_orders",
        "unique_customers",
        rounded_ratio("total_revenue", "total_orders").alias("avg_order_value"),
        "top_product",
    )
    return rank_within(
        reusable(scorecard), ["sales_month"], "total_revenue", "revenue_rank_in_month"
    )


def gold_franchise_performance(fact: DataFrame) -> DataFrame:
    """Compute each franchise's monthly totals, top product by revenue, and revenue rank.

    Undated sales are grouped under a null month, which has no top product. Orders and customers are
    counted per franchise id, so each month of ``fact`` must come from a single franchise snapshot.
    """
    monthly_totals = _aggregate_franchise_sales(
        _aggregate_product_sales(fact, FRANCHISE_COLUMNS)
    )
    return _monthly_scorecard(monthly_totals, fact)


def franchise_performance_from_silver(
    transactions: DataFrame, franchises: DataFrame
) -> DataFrame:
    """Compute :func:`gold_franchise_performance` without a materialized fact table."""
    monthly_totals = aggregate_monthly_franchise_sales(transactions, franchises)
    return _monthly_scorecard(monthly_totals, transactions)


def customer_totals(
    sales: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Aggregate first and last purchase date, order count and total spend per customer."""
    return sales.groupBy(*keys).agg(
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
        F.count_distinct("transaction_id").alias("total_orders"),
        F.sum("total_price").alias("lifetime_value"),
    )


def compute_customer_ltv(totals: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build the LTV mart from totals with customer attributes. ``as_of`` defaults to today."""
    recency_days = F.datediff(F.lit(as_of or today()), "last_purchase_date")
    return totals.select(
        *CUSTOMER_COLUMNS,
        "first_purchase_date",
        "last_purchase_date",
        "total_orders",
        "lifetime_value",
        rounded_ratio("lifetime_value", "total_orders").alias("avg_order_value"),
        recency_days.alias("days_since_last_purchase"),
        recency_status(recency_days).alias("customer_status"),
        value_segment("lifetime_value").alias("value_segment"),
    )


def gold_customer_ltv(fact: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute lifetime value, recency status and value segment for each customer with a purchase.

    A distinct order count would shuffle twice, by order and then by customer. Only hot keys need
    both shuffles. All other rows are partitioned directly by customer, which takes no shuffle at
    all if the fact table is bucketed by customer.
    """
    splits = [fact]
    if not is_small(fact):
        is_hot = hot_key_predicate(fact, [F.col("customer_id")])
        hot_df = fact.filter(is_hot).repartition("customer_id", "transaction_id")
        splits = [hot_df, ensure_partitioned_by(fact.filter(~is_hot), "customer_id")]
    totals = union_all(customer_totals(split, CUSTOMER_COLUMNS) for split in splits)
    return compute_customer_ltv(totals, as_of)


def customer_ltv_from_silver(
    transactions: DataFrame,
    customers: DataFrame,
    franchises: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Compute :func:`gold_customer_ltv` without a materialized fact table.

    Customer attributes are joined after aggregation to avoid a lookup per sale line.
    """
    totals = customer_totals(with_franchise(transactions, franchises))
    return compute_customer_ltv(
        totals.join(customer_attributes(customers), "customer_id", "left"), as_of
    )


def gold_product_performance(fact: DataFrame) -> DataFrame:
    """Compute each product's chain-wide sales, reach, revenue share and rank, ordered by rank.

    The average unit price is taken over sale lines and is not weighted by quantity.
    """
    # Pre-aggregate by franchise so that only the two distinct id counts expand the sale lines.
    product_totals = (
        fact.groupBy("product", "franchise_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("quantity", "total_price", "unit_price")
            ],
            F.count("unit_price").alias("priced_lines"),
        )
        .groupBy("product")
        .agg(
            F.sum("quantity").alias("total_units_sold"),
            F.sum("total_price").alias("total_revenue"),
            rounded_ratio(F.sum("unit_price"), F.sum("priced_lines")).alias(
                "avg_unit_price"
            ),
            F.count("franchise_id").alias("franchises_selling"),
        )
    )
    counts = distinct_counts(fact, ["product"], ID_COUNTS)
    products = null_safe_join(product_totals, counts, ["product"]).select(
        "product", "total_orders", *product_totals.columns[1:], "unique_customers"
    )
    shares = share_of_total(reusable(products), "total_revenue", "pct_of_total_revenue")
    return rank_within(shares, [], "total_revenue", "revenue_rank").orderBy(
        "revenue_rank"
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate review counts and mean rating per franchise id, from batch or streaming input."""
    return reviews.groupBy("franchise_id").agg(
        F.count("*").alias("total_reviews"),
        mean_rating(F.sum(rating_tenths("star_rating")), F.count("star_rating")).alias(
            "avg_star_rating"
        ),
        *[
            F.count_if(F.col("sentiment_bucket") == sentiment).alias(name)
            for name, sentiment in SENTIMENT_COUNTS.items()
        ],
    )


def reputation_scorecard(franchises: DataFrame, totals: DataFrame) -> DataFrame:
    """Add :func:`review_totals` and a reputation tier to each franchise. Counts default to 0."""
    attributes = franchises.select("franchise_id", "franchise_name", "city", "country")
    return (
        lookup_join(attributes, totals, ["franchise_id"])
        .fillna(0, ["total_reviews", *SENTIMENT_COUNTS])
        .withColumn("reputation_tier", reputation_tier("avg_star_rating"))
    )


def gold_review_sentiment(reviews: DataFrame, franchises: DataFrame) -> DataFrame:
    """Compute the reputation of every franchise, reviewed or not. Unmatched reviews are dropped."""
    return reputation_scorecard(franchises, review_totals(reviews))
