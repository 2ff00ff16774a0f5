"""Helpers for sizing, partitioning, unioning and creating DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from proofbox.sinks.folders import materialize


def _within_broadcast_limit(spark: SparkSession, plans: Iterable) -> bool:
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return sum(int(str(plan.stats().sizeInBytes())) for plan in plans) <= threshold


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``.

    It runs no job. The estimate starts from the input files' sizes, expects nothing from filters
    or grouping and the worst from joins, so it errs towards "too large".
    """
    return _within_broadcast_limit(
        rows.sparkSession, [rows._jdf.queryExecution().optimizedPlan()]
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows``, or all of its inputs combined, fit within the broadcast threshold.

    Operators skip skew handling for small inputs. A threshold of -1 keeps it always enabled.
    """
    if fits_broadcast(rows):
        return True
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return _within_broadcast_limit(
        rows.sparkSession, map(leaves.apply, range(leaves.size()))
    )


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables of ``rows``, ignoring any of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return sum(size for size in sizes if size < default_size)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    adaptive = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(adaptive or spark.conf.get("spark.sql.shuffle.partitions"))


def is_partitioned_by(rows: DataFrame, key: str) -> bool:
    """Return whether ``rows`` can be grouped by ``key`` without a shuffle, e.g. when bucketed."""
    plan = rows.groupBy(key).count()._jdf.queryExecution().executedPlan()
    return "Exchange " not in plan.toString()


def ensure_partitioned_by(rows: DataFrame, key: str) -> DataFrame:
    """Repartition ``rows`` by ``key`` unless it is already partitioned that way."""
    return rows if is_partitioned_by(rows, key) else rows.repartition(key)


def reusable(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless it is small, so it is cheap to reread and has a known size."""
    return rows if is_small(rows) else materialize(rows)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def from_records(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local DataFrame, such as a build report, that needs no Spark tasks to read."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )
