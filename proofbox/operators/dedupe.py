"""Deduplication and top-N-per-key operators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofbox.functions.columns import ColumnOrName, nulls_last_key
from proofbox.operators.frames import (
    fits_broadcast,
    is_small,
    reusable,
    shuffle_partitions,
)

MAX_INPUT_PARTITIONS = 400


def _tie_break_order(rows: DataFrame, keys: Sequence[str]) -> list[ColumnOrName]:
    return [
        F.asc_nulls_last(name) for name in rows.columns if name not in keys
    ] or list(keys)


def _first_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") <= n)
        .drop("_place")
    )


def dedupe_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] | None = None
) -> DataFrame:
    """Deduplicate by ``keys``, keeping all columns of each key's first row.

    By default rows sort by their non-key columns, ascending with nulls last, so the result does
    not depend on input order. Rows are reduced map-side as well as after the shuffle, so a hot key
    shuffles one row per input partition.
    """
    return (
        _first_n_per_key(rows, keys, order_by, 1)
        if order_by
        else min_row_per_key(rows, keys)
    )


def dedupe_rare_repeats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like :func:`dedupe_by_key`, optimized for wide rows with mostly unique keys.

    Keys are counted first, and full rows are shuffled only for duplicate keys. Falls back to
    shuffling all rows if there are too many duplicate keys to broadcast.
    """
    if is_small(rows):
        return dedupe_by_key(rows, keys)
    # Null keys hash like any other, and a hash collision only causes extra rows to be shuffled.
    hashed_df = rows.withColumn("_key", F.xxhash64(*keys))
    duplicate_keys = reusable(
        hashed_df.groupBy("_key").count().filter("count > 1").select("_key")
    )
    if not fits_broadcast(duplicate_keys):
        return dedupe_by_key(rows, keys)
    unique_df = hashed_df.join(duplicate_keys, "_key", "left_anti").drop("_key")
    duplicates_df = hashed_df.join(duplicate_keys, "_key", "left_semi").drop("_key")
    return unique_df.unionByName(dedupe_by_key(duplicates_df, keys))


def min_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    first_by: Sequence[ColumnOrName] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return each key's minimum row, plus the aggregates in ``also``.

    Rows are ordered by ``first_by`` and then their non-key columns, with nulls last. This is a
    single aggregation, so if only the keys are selected downstream, Spark prunes the other columns
    and neither computes nor shuffles them.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    min_row = F.min(nulls_last_key(*first_by, *value_columns)).alias("_least")
    fields = {
        name: f"_least.value_{i}" for i, name in enumerate(value_columns, len(first_by))
    }
    aggregated_df = rows.groupBy(*keys).agg(min_row, *also)
    agg_columns = aggregated_df.columns[len(keys) + 1 :]
    row_columns = [fields.get(name, name) for name in rows.columns]
    return aggregated_df.select(*row_columns, *agg_columns).toDF(
        *rows.columns, *agg_columns
    )


def limit_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    max_input_partitions: int = MAX_INPUT_PARTITIONS,
) -> DataFrame:
    """Keep the first ``n`` rows per key. Assumes that ``rows`` is the output of a shuffle.

    Each partition emits at most ``n`` rows per key, provided that ``n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``. Above ``max_input_partitions`` even those
    could overload a hot key's task, so the limit is first applied to a salted key.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    if num_partitions > max_input_partitions:
        salted_df = rows.withColumn(
            "_relay", F.spark_partition_id() % math.isqrt(num_partitions)
        )
        rows = _first_n_per_key(salted_df, [*keys, "_relay"], order_by, n).drop(
            "_relay"
        )
    return _first_n_per_key(rows, keys, order_by, n)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], measure: str, tie_break: str
) -> DataFrame:
    """Keep each group's row with the highest ``measure``, breaking ties by lowest ``tie_break``.

    Nulls sort last in both columns.
    """
    return dedupe_by_key(
        rows, keys, [F.desc_nulls_last(measure), F.asc_nulls_last(tie_break)]
    )


def flag_first(
    rows: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    order_by: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Keep all rows, and set ``flag_column`` on those that :func:`dedupe_by_key` would keep.

    Large inputs are ranked in two stages: first per key and input partition, then across each
    partition's first row. No task sorts all of a hot key's rows, even if they are identical.
    """
    order_by = order_by or _tie_break_order(rows, keys)
    if is_small(rows):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return rows.withColumn(flag_column, F.row_number().over(window) == 1)

    is_first = (
        F.row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*order_by)) == 1
    )
    candidate_salt = -1
    return (
        rows.withColumn("_heat", F.spark_partition_id())
        .withColumn("_heat", F.when(is_first, candidate_salt).otherwise(F.col("_heat")))
        .withColumn(flag_column, is_first & (F.col("_heat") == candidate_salt))
        .drop("_heat")
    )
