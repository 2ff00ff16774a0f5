"""Streaming jobs that incrementally update the sales and review tables.

Each function takes a stream of raw rows, any static silver dimensions it needs, and a directory
for its table and checkpoint. ``days_per_part`` and ``buckets`` control partition granularity and
must not change for an existing directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.functions.dates import utc_date
from proofbox.functions.money import sum_or_zero
from proofbox.functions.segments import value_segment
from proofbox.models.marts import reputation_scorecard, review_totals
from proofbox.models.silver import (
    is_valid_sale,
    silver_customer_reviews,
    silver_transactions,
)
from proofbox.models.star import gold_fact_sales
from proofbox.operators.frames import reusable, union_all
from proofbox.sinks.incremental import AppendTable
from proofbox.sinks.partitioned import (
    CUSTOMER_BUCKETS,
    FRANCHISE_BUCKETS,
    PartitionedLog,
    PartitionedState,
    partition_by_bucket,
    partition_by_days,
    create_partitioned_copy,
    collect_partitions,
)
from proofbox.streaming.job import StreamJob, computed_once

DAY = "transaction_date"

# IDs mostly increase over time, so orders are partitioned by ranges of 2**20 IDs, mod ORDER_PARTS.
ORDER_RUN_BITS, ORDER_PARTS = 20, 4_096


def stream_fact_sales(
    raw_sales: DataFrame, customers: DataFrame, franchises: DataFrame, folder: str
) -> StreamJob:
    """Clean and enrich incoming line items and append them to the sales fact table."""
    table = AppendTable(raw_sales.sparkSession, f"{folder}/table")
    customers = reusable(customers.select("customer_id", "full_name", "country"))

    def store_batch(sales: DataFrame, batch_id: int) -> None:
        table.write(gold_fact_sales(sales, customers, franchises), batch_id)

    return StreamJob(
        folder, silver_transactions(raw_sales), "append", store_batch, table.read
    )


def stream_franchise_revenue(
    raw_sales: DataFrame, folder: str, days_per_part: int = 1
) -> StreamJob:
    """Maintain daily revenue per franchise, deduplicating line items and including late data."""
    spark = raw_sales.sparkSession
    partition_expr = partition_by_days(DAY, days_per_part)
    keys = ["franchise_id", DAY]
    line_items = PartitionedLog(spark, f"{folder}/lines", partition_expr)
    table = PartitionedState(spark, f"{folder}/table", partition_expr)
    metrics = {
        "line_count": F.lit(1),
        "units": F.col("quantity"),
        "revenue": F.col("total_price"),
        "mismatched_lines": F.col("has_price_mismatch").cast("int"),
    }

    def store_batch(sales: DataFrame, batch_id: int) -> None:
        with computed_once(sales):
            new_line_items = line_items.insert_absent(sales, sales.columns, batch_id)
        changes = new_line_items.withColumns(metrics).select(*keys, *metrics)
        table.merge(
            changes, keys, [sum_or_zero(name).alias(name) for name in metrics], batch_id
        )

    dated_sales = silver_transactions(raw_sales).filter(F.isnotnull("transaction_ts"))
    return StreamJob(folder, dated_sales, "append", store_batch, table.read)


def stream_customer_ltv(
    raw_sales: DataFrame, folder: str, buckets: int = CUSTOMER_BUCKETS
) -> StreamJob:
    """Maintain each customer's purchase dates, exact order count, lifetime value and segment."""
    spark = raw_sales.sparkSession
    order_key = ["customer_id", "transaction_id"]
    partition_expr = F.pmod(F.shiftright("transaction_id", ORDER_RUN_BITS), ORDER_PARTS)
    orders = PartitionedLog(spark, f"{folder}/orders", partition_expr)
    table = PartitionedState(
        spark, f"{folder}/table", partition_by_bucket("customer_id", buckets)
    )
    agg_exprs = [
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.max("last_purchase_date").alias("last_purchase_date"),
        sum_or_zero("total_orders").alias("total_orders"),
        F.sum("lifetime_value").alias("lifetime_value"),
        value_segment(F.sum("lifetime_value")).alias("value_segment"),
    ]

    def store_batch(sales: DataFrame, batch_id: int) -> None:
        with computed_once(sales):
            new_orders = orders.insert_absent(
                sales.select(*order_key), order_key, batch_id
            )
            purchases = sales.select("customer_id", DAY, DAY, "total_price").toDF(
                "customer_id",
                "first_purchase_date",
                "last_purchase_date",
                "lifetime_value",
            )
            order_counts = new_orders.select(
                "customer_id", F.lit(1).alias("total_orders")
            )
            table.merge(
                union_all([purchases, order_counts]),
                ["customer_id"],
                agg_exprs,
                batch_id,
            )

    line_items = silver_transactions(raw_sales).select(*order_key, DAY, "total_price")
    return StreamJob(folder, line_items, "append", store_batch, table.read)


def stream_review_sentiment(
    raw_reviews: DataFrame,
    franchises: DataFrame,
    folder: str,
    buckets: int = FRANCHISE_BUCKETS,
) -> StreamJob:
    """Upsert the reputation scorecard: all franchises in batch 0, then those with new reviews."""
    partition_expr = partition_by_bucket("franchise_id", buckets)
    table = PartitionedState(
        raw_reviews.sparkSession, f"{folder}/table", partition_expr
    )

    def store_batch(totals: DataFrame, batch_id: int) -> None:
        with computed_once(totals):
            scorecard = reputation_scorecard(franchises, totals)
            changes = (
                scorecard if batch_id == 0 else scorecard.filter("total_reviews > 0")
            )
            table.upsert(changes, ["franchise_id"], batch_id)

    running_totals = review_totals(silver_customer_reviews(raw_reviews))
    return StreamJob(folder, running_totals, "update", store_batch, table.read)


def _orphan_counts(
    sales: DataFrame, dimension: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    counts = sales.groupBy(DAY, join_key).agg(F.count("*").alias(count_col))
    return counts.join(dimension.select(join_key), join_key, "left_anti").drop(join_key)


def stream_quality_monitor(
    raw_sales: DataFrame,
    customers: DataFrame,
    franchises: DataFrame,
    folder: str,
    days_per_part: int = 1,
    buckets: int = CUSTOMER_BUCKETS,
) -> StreamJob:
    """Count the data quality violations that would block the next daily build, per sale date.

    Violations are sales with an unknown customer or franchise, and duplicate transaction IDs.
    """
    spark = raw_sales.sparkSession
    partition_expr = partition_by_days(DAY, days_per_part)
    seen_ids = PartitionedLog(spark, f"{folder}/ids", partition_expr)
    table = PartitionedState(spark, f"{folder}/table", partition_expr)
    customer_ids = customers.select("customer_id")
    customer_lookup = create_partitioned_copy(
        customer_ids, f"{folder}/customers", partition_by_bucket("customer_id", buckets)
    )
    violation_cols = ("unknown_customer_rows", "unknown_franchise_rows", "surplus_rows")
    agg_exprs = [
        *[
            sum_or_zero(name).alias(name)
            for name in ("raw_rows", "rejected_rows", *violation_cols)
        ],
        (F.greatest(*map(sum_or_zero, violation_cols)) > 0).alias("would_block"),
    ]

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            sales = silver_transactions(batch_df)
            sale_key = [DAY, "transaction_id"]
            new_ids = seen_ids.insert_absent(
                sales.select(*sale_key), sale_key, batch_id
            )
            known_customers = customer_lookup.read(
                collect_partitions(sales, customer_lookup.layout),
                schema=customer_ids.schema,
            )
            daily_counts = batch_df.groupBy(utc_date("datetime").alias(DAY)).agg(
                F.count("*").alias("raw_rows"),
                (F.count("*") - F.count_if(is_valid_sale())).alias("rejected_rows"),
                F.count_if(is_valid_sale()).alias("surplus_rows"),
            )
            changes = union_all(
                [
                    daily_counts,
                    new_ids.select(DAY, F.lit(-1).alias("surplus_rows")),
                    _orphan_counts(
                        sales, known_customers, "customer_id", "unknown_customer_rows"
                    ),
                    _orphan_counts(
                        sales, franchises, "franchise_id", "unknown_franchise_rows"
                    ),
                ]
            )
            with computed_once(changes):
                table.merge(changes, [DAY], agg_exprs, batch_id)

    return StreamJob(folder, raw_sales, "append", store_batch, table.read)
