"""Exact distinct counts for large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.operators.frames import is_partitioned_by, is_small, union_all
from proofbox.operators.joins import null_safe_join

ROWS_PER_SET = 50_000


def distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    id_columns: Mapping[str, str],
    rows_per_set: int = ROWS_PER_SET,
) -> DataFrame:
    """Count the distinct non-null values of each id column per group.

    ``id_columns`` maps output columns to id columns. ``count_distinct`` shuffles a full row,
    including the grouping keys, for every id. Collecting ids into sets shuffles the keys only once
    per set. Each group is hash-partitioned into one set per ``rows_per_set`` rows, so the sets are
    disjoint and stay small even for skewed groups. If the input is already bucketed by an id
    column, those ids are counted within each bucket and are not shuffled.
    """
    if is_small(df):
        counts = [
            F.count_distinct(column).alias(name) for name, column in id_columns.items()
        ]
        return df.groupBy(*keys).agg(*counts)

    set_counts = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_set).alias("_sets")
    )
    with_set_counts = null_safe_join(
        df, F.broadcast(set_counts.filter("_sets > 1")), keys
    )

    def compute_partial_counts(name: str, column: str) -> DataFrame:
        if is_partitioned_by(df, column):
            return df.groupBy(*keys).agg(F.count_distinct(column).alias(name))
        salt = F.pmod(F.xxhash64(column), F.coalesce("_sets", F.lit(1)))
        # A leading hash that differs between groups lets Spark sort without comparing the keys.
        grouped = with_set_counts.groupBy(F.xxhash64(*keys, salt).alias("_set"), *keys)
        return grouped.agg(F.size(F.collect_set(column)).alias(name))

    partials = union_all(
        compute_partial_counts(name, column) for name, column in id_columns.items()
    )
    return partials.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in id_columns]
    )
