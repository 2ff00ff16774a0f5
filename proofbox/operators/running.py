"""Running aggregates over ordered groups of any size.

A standard window sorts each group in a single task. Here, large inputs are range-partitioned by
sort order and the window runs within each partition. Groups that span partitions carry over the
aggregate from earlier ones. The order of rows that tie on ``order_by`` is nondeterministic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from proofbox.functions.columns import ColumnOrName
from proofbox.operators.frames import is_small
from proofbox.operators.joins import null_safe_join
from proofbox.sinks.folders import materialize


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    name: str,
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    if is_small(rows):
        return rows.withColumn(
            name, aggregate(value).over(_preceding_rows_window(keys, order_by))
        )

    # Range boundaries are sampled, so materialize to give both reads below the same partitions.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    carryovers = (
        partitioned.groupBy(*partition_keys)
        .agg(aggregate(value).alias("_carry"))
        .withColumn(
            "_carry", aggregate("_carry").over(_preceding_rows_window(keys, ["_slice"]))
        )
        .filter(F.isnotnull("_carry"))
    )
    # At most one carryover per partition: only its first group can start in an earlier partition.
    joined = null_safe_join(partitioned, F.broadcast(carryovers), partition_keys)
    local_agg = aggregate(value).over(_preceding_rows_window(partition_keys, order_by))
    return joined.withColumn(name, combine(local_agg, F.col("_carry"))).drop(
        "_slice", "_carry"
    )


def sum_before(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over the group's preceding rows, or 0."""

    def add(left: Column, right: Column) -> Column:
        return F.zeroifnull(left) + F.zeroifnull(right)

    summed = _aggregate_preceding(rows, keys, order_by, value, name, F.sum, add)
    return summed.withColumn(name, F.zeroifnull(name))


def min_before(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the group's minimum preceding non-null ``value``, or null."""
    return _aggregate_preceding(rows, keys, order_by, value, name, F.min, F.least)


def max_before(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the group's maximum preceding non-null ``value``, or null."""
    return _aggregate_preceding(rows, keys, order_by, value, name, F.max, F.greatest)
