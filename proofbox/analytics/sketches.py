"""Bounded-size sketches that approximate metrics which are expensive to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proofbox.analytics.sales import FRANCHISE_MONTH_KEY, get_sales_with_month

# 2**13 registers give a standard error of 1.2% in about 4 KB.
REACH_SKETCH_LOG_SIZE = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def customer_reach_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the exact row count and a HyperLogLog sketch of customers per franchise and month."""
    return (
        get_sales_with_month(transactions)
        .groupBy(*FRANCHISE_MONTH_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", REACH_SKETCH_LOG_SIZE).alias("customers"),
        )
    )


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per franchise and month, per franchise, per month and overall.

    A null franchise or month marks a rollup over that dimension. For any other scope, filter the
    sketches first.
    """
    return sketches.cube(*FRANCHISE_MONTH_KEY).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )


def spend_quantiles(
    customer_ltv: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate lifetime spend percentiles, returning one row per country and percentile."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        customer_ltv.filter(F.isnotnull("lifetime_value"))
        .groupBy("customer_country")
        .agg(
            F.lit(list(percentiles)).alias("pct"),
            F.count("*").alias("customer_count"),
            F.percentile_approx(
                "lifetime_value", probabilities, QUANTILE_ACCURACY
            ).alias("spend"),
        )
        .select(
            "customer_country", "customer_count", F.inline(F.arrays_zip("pct", "spend"))
        )
        .select("customer_country", "pct", "customer_count", "spend")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_percent: int = 1
) -> DataFrame:
    """Find each column's non-null values that appear in at least ``min_percent`` percent of rows.

    A frequent-items sketch produces a bounded candidate list that includes every heavy hitter and
    may include false positives. A second scan counts only those candidates, which avoids shuffling
    all of a column's distinct values.
    """
    candidates = df.freqItems(list(columns), min_percent / 200).first()
    candidate_cols = [
        F.when(F.col(name).isin(values), F.col(name)).cast("string").alias(name)
        for name, values in zip(columns, candidates, strict=True)
    ]
    counts = (
        df.select(*candidate_cols)
        .unpivot([], list(columns), "column_name", "heavy_value")
        .groupBy("column_name", "heavy_value")
        .agg(F.count("*").alias("approx_rows"))
    )
    # Non-candidate values are grouped under null, so each column's counts sum to the row count.
    total_rows = F.sum("approx_rows").over(Window.partitionBy("column_name"))
    return (
        counts.withColumn(
            "is_heavy", F.col("approx_rows") * 100 >= total_rows * min_percent
        )
        .filter(F.col("is_heavy") & F.isnotnull("heavy_value"))
        .drop("is_heavy")
    )
