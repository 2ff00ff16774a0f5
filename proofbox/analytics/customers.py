"""Customer purchase behaviour, retention and churn analytics.

Transactions are first aggregated to one row per customer and product, day or month. This bounds
each customer's window partition by the date range, even for a skewed key such as a walk-in account
shared by all franchises.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proofbox.analytics.sales import get_sales_with_month
from proofbox.functions.columns import argmax
from proofbox.functions.dates import in_period, calendar_months_between, next_month
from proofbox.functions.money import rounded_percent, sum_or_zero
from proofbox.functions.segments import ACTIVE_DAYS, AT_RISK_DAYS, recency_status

NEW_CUSTOMER = "New"


def customer_top_product(transactions: DataFrame) -> DataFrame:
    """Return each customer's top product by spend and its share of their total spend.

    Ties are broken by product name in ascending order.
    """
    return (
        transactions.groupBy("customer_id", "product")
        .agg(F.sum("total_price").alias("spend"))
        .groupBy("customer_id")
        .agg(
            argmax("product", "spend").alias("top_product"),
            F.max("spend").alias("product_revenue"),
            F.sum("spend").alias("customer_revenue"),
        )
        .withColumn(
            "pct_of_customer_revenue",
            rounded_percent("product_revenue", "customer_revenue"),
        )
    )


def customer_status_migration(
    transactions: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count customers by recency status transition at each month end in the given range.

    A customer's last purchase in a month determines their status until their next purchase.
    Customers with identical intervals are aggregated first, so only the counts are exploded across
    month ends.
    """
    start = F.lit(first_month.replace(day=1))
    end = F.lit(next_month(last_month))
    month = F.col("sales_month")
    window = Window.partitionBy("customer_id").orderBy(month)
    prev_purchase = F.lag("last_purchase").over(window)
    opening_status = F.when(prev_purchase.isNull(), NEW_CUSTOMER).otherwise(
        recency_status(F.datediff(F.date_sub(month, 1), prev_purchase))
    )
    intervals = (
        get_sales_with_month(
            transactions.filter(
                in_period("transaction_ts", None, next_month(last_month))
            )
        )
        .groupBy("customer_id", month)
        .agg(F.max("transaction_date").alias("last_purchase"))
        .select(
            "last_purchase",
            opening_status.alias("opening_status"),
            calendar_months_between(
                month, F.coalesce(F.lead(month).over(window), end)
            ).alias("months"),
        )
        .groupBy("last_purchase", "opening_status", "months")
        .agg(F.count("*").alias("customers"))
    )

    elapsed_months = F.col("elapsed")
    month_end = F.last_day(F.add_months("last_purchase", elapsed_months))
    prev_month_end = F.last_day(F.add_months("last_purchase", elapsed_months - 1))
    from_status = F.when(elapsed_months == 0, F.col("opening_status")).otherwise(
        recency_status(F.datediff(prev_month_end, "last_purchase"))
    )
    return (
        intervals.withColumn(
            "elapsed", F.explode(F.sequence(F.lit(0), F.col("months") - 1))
        )
        .filter(month_end >= start)
        .groupBy(
            month_end.alias("month_end"),
            from_status.alias("from_status"),
            recency_status(F.datediff(month_end, "last_purchase")).alias("to_status"),
        )
        .agg(F.sum("customers").alias("customer_count"))
    )


def purchase_cadence(transactions: DataFrame) -> DataFrame:
    """Summarise each repeat customer's days between purchases against the recency thresholds."""
    purchase_date = F.col("transaction_date")
    gap = F.col("gap")
    prev_date = F.lag(purchase_date).over(
        Window.partitionBy("customer_id").orderBy(purchase_date)
    )
    return (
        get_sales_with_month(transactions)
        .select("customer_id", purchase_date)
        .distinct()
        .withColumn("gap", F.datediff(purchase_date, prev_date))
        .filter(gap.isNotNull())
        .groupBy("customer_id")
        .agg(
            (F.count("*") + 1).alias("purchase_days"),
            F.avg(gap).alias("mean_gap"),
            F.median(gap).alias("median_gap"),
            F.max(gap).alias("longest_gap"),
            F.count_if((gap > ACTIVE_DAYS) & (gap <= AT_RISK_DAYS)).alias(
                "returns_from_risk"
            ),
            F.count_if(gap > AT_RISK_DAYS).alias("returns_from_churn"),
        )
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative revenue per customer by first-purchase cohort."""
    first_month = F.min("sales_month").over(Window.partitionBy("customer_id"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    # Every customer is active in their first month, so that month's count is the cohort size.
    cohort_size = F.first("active_customers").over(cohort_window)
    return (
        get_sales_with_month(transactions)
        .groupBy("customer_id", "sales_month")
        .agg(sum_or_zero("total_price").alias("spend"))
        .withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "sales_month").alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("spend").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            "revenue",
            (F.sum("revenue").over(cohort_window) / cohort_size).alias(
                "value_per_customer"
            ),
        )
    )
