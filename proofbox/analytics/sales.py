"""Sales reports by franchise, month, product and supplier.

Each report first aggregates transactions per franchise and month, or per cube cell. This bounds
each franchise's window partition by the number of months, regardless of its transaction volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofbox.functions.dates import month_start, calendar_months_between, utc_date
from proofbox.functions.money import sum_or_zero
from proofbox.functions.ratings import mean_rating, rating_tenths, reputation_tier
from proofbox.operators.cubes import cube_with_distinct_counts
from proofbox.operators.frames import reusable, union_all
from proofbox.operators.ranking import rank_within

FRANCHISE_MONTH_KEY = ("franchise_id", "sales_month")


def get_sales_with_month(transactions: DataFrame) -> DataFrame:
    """Drop transactions with a null timestamp and add ``sales_month`` (first day of the month)."""
    dated_sales = transactions.filter(F.isnotnull("transaction_ts"))
    return dated_sales.withColumn("sales_month", month_start("transaction_date"))


def monthly_revenue(transactions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``revenue`` and ``extra_aggs`` per franchise and month, excluding undated sales."""
    revenue = sum_or_zero("total_price").alias("revenue")
    return (
        get_sales_with_month(transactions)
        .groupBy(*FRANCHISE_MONTH_KEY)
        .agg(revenue, *extra_aggs)
    )


def sales_cube(fact_sales: DataFrame) -> DataFrame:
    """Build a cube of revenue, units, orders and customers by country, month and product.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (country = 4, month = 2, product = 1),
    which distinguishes subtotals from null dimension values. The input columns are materialised
    because the cube requires multiple passes.
    """
    dimensions = ["franchise_country", "sales_month", "product"]
    sums = {"revenue": "total_price", "units": "quantity"}
    distinct_counts = {
        "total_orders": "transaction_id",
        "unique_customers": "customer_id",
    }
    sales = fact_sales.withColumn("sales_month", month_start("transaction_date"))
    return cube_with_distinct_counts(
        reusable(sales.select(*dimensions, *sums.values(), *distinct_counts.values())),
        dimensions,
        sums,
        distinct_counts,
        mostly_unique=["transaction_id"],
    )


def supplier_exposure(
    transactions: DataFrame, franchises: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute monthly revenue exposure to each supplier and its share of the month's total.

    A franchise with multiple suppliers has its full revenue attributed to each. Unknown franchises
    are grouped under a null supplier.
    """
    monthly = reusable(monthly_revenue(transactions))
    month_totals = monthly.groupBy("sales_month").agg(
        F.sum("revenue").alias("month_revenue")
    )
    approvals = suppliers.groupBy("supplier_id").agg(
        F.bool_or("is_approved").alias("approved")
    )
    franchise_suppliers = franchises.select("franchise_id", "supplier_id").distinct()
    status = F.when(F.col("approved"), "approved").when(
        ~F.col("approved"), "unapproved"
    )
    return (
        monthly.join(franchise_suppliers, "franchise_id", "left")
        .groupBy("supplier_id", "sales_month")
        .agg(F.count("*").alias("franchise_count"), F.sum("revenue").alias("revenue"))
        .join(approvals, "supplier_id", "left")
        .join(month_totals, "sales_month")
        .select(
            "supplier_id",
            "sales_month",
            status.otherwise("unknown").alias("supplier_status"),
            "franchise_count",
            "revenue",
            F.try_divide(F.col("revenue") * 100.0, "month_revenue").alias(
                "pct_of_month"
            ),
        )
    )


def fill_missing_months(monthly: DataFrame, until: date | None = None) -> DataFrame:
    """Add a zero-revenue row for each missing month after a franchise's first sale.

    The series ends at the franchise's last month with sales, or extends to a later month ``until``
    (exclusive) if given.
    """
    month = F.col("sales_month")
    next_month = F.lead(month).over(Window.partitionBy("franchise_id").orderBy(month))
    span = F.coalesce(
        calendar_months_between(month, F.coalesce(next_month, F.lit(until))), F.lit(1)
    )
    return (
        monthly.withColumn("span", span)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            "franchise_id",
            F.add_months(month, F.col("offset")).alias("sales_month"),
            F.when(F.col("offset") == 0, F.col("revenue"))
            .otherwise(0)
            .alias("revenue"),
        )
    )


def franchise_month_movement(transactions: DataFrame) -> DataFrame:
    """Compute each franchise's monthly growth, rolling three-month revenue and rank change.

    Gaps between months with sales are filled with zero revenue.
    """
    monthly = fill_missing_months(reusable(monthly_revenue(transactions)))
    window = Window.partitionBy("franchise_id").orderBy("sales_month")
    revenue = F.col("revenue")
    previous = F.lag("revenue").over(window)
    return rank_within(monthly, ["sales_month"], "revenue", "revenue_rank").select(
        *FRANCHISE_MONTH_KEY,
        revenue,
        F.when(previous > 0, (revenue - previous) * 100.0 / previous).alias(
            "growth_pct"
        ),
        F.sum(revenue).over(window.rowsBetween(-2, 0)).alias("revenue_3_months"),
        "revenue_rank",
        (F.lag("revenue_rank").over(window) - F.col("revenue_rank")).alias("rank_gain"),
    )


def reputation_and_revenue(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each franchise's monthly sales with its reputation as of the start of the month.

    Uses a cumulative window over the union of monthly sales and rating aggregates, which avoids a
    range join from each review to every later month.
    """
    sales = monthly_revenue(
        transactions, F.count_distinct("customer_id").alias("unique_customers")
    )
    ratings = (
        reviews.filter(F.isnotnull("review_date") & F.isnotnull("franchise_id"))
        .groupBy(
            "franchise_id", month_start(utc_date("review_date")).alias("sales_month")
        )
        .agg(
            F.count("star_rating").alias("ratings"),
            F.sum(rating_tenths("star_rating")).alias("tenths"),
        )
    )
    # Sales rows have null ratings and sort first, so their frame excludes same-month ratings.
    sort_keys = ["sales_month", F.asc_nulls_first("ratings")]
    window = Window.partitionBy("franchise_id").orderBy(*sort_keys)
    prior_ratings = F.zeroifnull(F.sum("ratings").over(window))
    return (
        union_all([sales, ratings])
        .select(
            *sales.columns,
            prior_ratings.alias("prior_ratings"),
            mean_rating(F.sum("tenths").over(window), prior_ratings).alias(
                "prior_avg_rating"
            ),
        )
        .filter(F.isnotnull("revenue"))
        .withColumn("reputation_tier", reputation_tier("prior_avg_rating"))
    )
