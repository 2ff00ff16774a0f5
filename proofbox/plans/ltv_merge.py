"""Update customer lifetime value incrementally by merging sales loads."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.models.marts import compute_customer_ltv
from proofbox.models.star import customer_attributes, with_franchise
from proofbox.operators.frames import from_records, union_all
from proofbox.sinks.folders import interim_tables
from proofbox.sinks.incremental import AppendTable
from proofbox.sinks.partitioned import (
    CUSTOMER_BUCKETS,
    PartitionedState,
    partition_by_bucket,
    collect_partitions,
)


def _purchase_totals(
    first_date_col: str, last_date_col: str, amount_col: str
) -> list[Column]:
    return [
        F.min(first_date_col).alias("first_purchase_date"),
        F.max(last_date_col).alias("last_purchase_date"),
        F.sum(amount_col).alias("lifetime_value"),
    ]


class CustomerValueTable:
    """Customer lifetime value mart, stored in ``folder`` and updated one load at a time.

    State consists of three tables: per-customer totals, the orders in each load (to deduplicate
    orders split across loads), and the ids of applied loads. The load id is written last as a
    commit marker; readers and later merges ignore uncommitted data.

    Totals are partitioned into ``buckets`` buckets, a count that must not change for a folder. A
    load rewrites only its customers' buckets, and reading the mart requires no shuffle.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = CUSTOMER_BUCKETS
    ):
        self._spark = spark
        layout = partition_by_bucket("customer_id", buckets)
        self._totals = PartitionedState(spark, f"{folder}/totals", layout)
        self._orders = AppendTable(spark, f"{folder}/orders")
        self._loads = AppendTable(spark, f"{folder}/loads")

    def merge(
        self,
        load_id: str,
        transactions: DataFrame,
        customers: DataFrame,
        franchises: DataFrame,
    ) -> bool:
        """Upsert customer totals from a load of silver sales. Return False if already applied."""
        commit_marker = from_records(self._spark, [(load_id,)], "load_id string")
        applied_loads = self._loads.read(schema=commit_marker.schema)
        if not applied_loads.filter(F.col("load_id") == load_id).isEmpty():
            return False

        batch_id = self._loads.next_batch()
        orders = self._orders.write(
            with_franchise(transactions, franchises)
            .groupBy("customer_id", "transaction_id")
            .agg(
                *_purchase_totals("transaction_date", "transaction_date", "total_price")
            ),
            batch_id,
        )
        dfs = [orders.withColumn("total_orders", F.lit(1))]
        if batch_id > 0:
            affected_customers = orders.select("customer_id").distinct()
            existing = self._totals.read(
                collect_partitions(orders, self._totals.layout), batch_id
            )
            dfs.append(existing.join(affected_customers, "customer_id", "left_semi"))
            dfs.append(
                self._counted_before(orders, batch_id).withColumn(
                    "total_orders", F.lit(-1)
                )
            )
        totals = (
            union_all(dfs)
            .groupBy("customer_id")
            .agg(
                *_purchase_totals(
                    "first_purchase_date", "last_purchase_date", "lifetime_value"
                ),
                F.sum("total_orders").alias("total_orders"),
            )
            .join(customer_attributes(customers), "customer_id", "left")
        )
        with interim_tables(self._spark) as materialize:
            self._totals.upsert(materialize(totals), ["customer_id"], batch_id)
        self._loads.write(commit_marker, batch_id)
        return True

    def _counted_before(self, orders: DataFrame, batch_id: int) -> DataFrame:
        """Return the keys of orders in this load that were already counted in an earlier load.

        Transaction ids mostly increase over time, so filtering stored orders to this load's id
        range lets the scan skip most of the history.
        """
        join_keys = ["customer_id", "transaction_id"]
        min_id, max_id = orders.agg(
            F.min("transaction_id"), F.max("transaction_id")
        ).first()
        previous_orders = self._orders.read(batch_id, orders.schema)
        orders_in_range = previous_orders.filter(
            F.col("transaction_id").between(min_id, max_id)
        )
        return (
            orders_in_range.join(orders, join_keys, "left_semi")
            .select(*join_keys)
            .distinct()
        )

    def read(self, as_of: date | None = None) -> DataFrame:
        """Return the mart for all committed loads, computing recency on read to keep it current."""
        return compute_customer_ltv(
            self._totals.read(before=self._loads.next_batch()), as_of
        )
