"""Exact ranks, percentiles and shares over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proofbox.functions.money import rounded_percent
from proofbox.operators.frames import is_small, reusable
from proofbox.operators.joins import lookup_join
from proofbox.operators.running import sum_before


def rank_within(
    df: DataFrame, keys: Sequence[str], measure: str, name: str
) -> DataFrame:
    """Add column ``name`` with each row's rank within its group, by descending ``measure``.

    Nulls rank last; ties share a rank and leave a gap. A large input is read more
    than once, so pass it through ``reusable`` if it is expensive to compute.
    """
    sort_order = F.desc_nulls_last(measure)
    if is_small(df):
        window = Window.partitionBy(*keys).orderBy(sort_order)
        return df.withColumn(name, F.rank().over(window))

    # Wrapping the join columns in a struct makes the join null-safe.
    join_key = F.struct(*keys, measure).alias("_score")
    tie_counts = df.groupBy(*keys, measure).agg(F.count("*").alias("_tied"))
    ranks = sum_before(tie_counts, keys, [sort_order], "_tied", "_ahead").select(
        join_key, (F.col("_ahead") + 1).cast("int").alias(name)
    )
    return lookup_join(df.select("*", join_key), ranks, ["_score"]).drop("_score")


def share_of_total(
    df: DataFrame, measure: str, name: str = "pct_of_total"
) -> DataFrame:
    """Add column ``name`` with ``measure`` as a percentage of its total, to two decimal places.

    The result is null if the total is 0. A scalar subquery for the total avoids shuffling the rows.
    """
    return df.withColumn(
        name, rounded_percent(measure, df.agg(F.sum(measure)).scalar())
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute exact percentiles of ``value`` per group using the nearest-rank method.

    ``percents`` maps output columns to integer percentages. Nulls are ignored. This uses cumulative
    counts because Spark's built-in exact percentile holds a group's values in one task's memory.
    """
    value_counts = reusable(
        df.filter(F.isnotnull(value))
        .groupBy(F.struct(*keys).alias("_group"), value)
        .agg(F.count("*").alias("_equal"))
    )
    group_sizes = reusable(
        value_counts.groupBy("_group").agg(F.sum("_equal").alias("_size"))
    )
    running_counts = sum_before(value_counts, ["_group"], [value], "_equal", "_below")
    scaled_rank = (F.col("_below") + F.col("_equal")) * 100
    percentiles = [
        F.min(F.when(scaled_rank >= F.col("_size") * percent, F.col(value))).alias(name)
        for name, percent in percents.items()
    ]
    return (
        lookup_join(running_counts, group_sizes, ["_group"])
        .groupBy("_group")
        .agg(*percentiles)
        .select("_group.*", *percents)
    )
