"""Deduplication for streams with heavily duplicated rows (hot keys)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def pre_aggregate_duplicates(
    df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate by key within each Arrow batch, recording each key's row count in ``copies``.

    Unlike aggregations, streaming deduplication and joins have no map-side combine. This adds one,
    so a hot key is shuffled once per Arrow batch instead of once per row.
    """
    keys = list(keys or df.columns)

    def dedupe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch)
            groups = (
                table.append_column("_row", pa.array(np.arange(table.num_rows)))
                .group_by(keys, use_threads=False)
                .aggregate([("_row", "min"), ("_row", "count")])
            )
            first_rows = table.take(groups["_row_min"])
            yield from first_rows.append_column(
                "copies", groups["_row_count"]
            ).to_batches()

    return df.mapInArrow(
        dedupe, StructType([*df.schema, StructField("copies", LongType())])
    )


def dedupe_within_watermark(
    df: DataFrame,
    keys: Sequence[str],
    watermark_delay: str,
    arrival_time: Column | None = None,
) -> DataFrame:
    """Deduplicate by key within ``watermark_delay``, an interval such as "48 hours".

    The watermark uses ``arrival_time``, which defaults to the micro-batch timestamp. State then
    expires by processing time rather than event time, so no row is dropped for being late.
    """
    return (
        pre_aggregate_duplicates(df, keys)
        .withColumn(
            "_seen_at", F.current_timestamp() if arrival_time is None else arrival_time
        )
        .withWatermark("_seen_at", watermark_delay)
        .dropDuplicatesWithinWatermark(list(keys))
        .drop("copies", "_seen_at")
    )
