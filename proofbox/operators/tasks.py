"""Task sizing for jobs that hold in-memory state for nearly every input row.

Spark sizes tasks by compressed bytes. An id takes about 8 bytes compressed but over 100 in a hash
table, so a default-sized task that counts ids needs gigabytes of memory.
"""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from proofbox.operators.frames import input_bytes, shuffle_partitions

SCAN_SETTING = "spark.sql.files.maxPartitionBytes"
SHUFFLE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
FILE_SETTING = "spark.sql.files.maxRecordsPerFile"

# Approximate size of one million narrow rows in a file and in a shuffle.
SCAN_BYTES = 16 << 20
SHUFFLE_BYTES = 8 << 20

# Scans cannot split row groups, and a Parquet file of up to 128 MB is written as one row group.
FILE_ROWS = 500_000

_lock = threading.Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def bucket_count(rows: DataFrame) -> int:
    """Return a bucket count targeting about a million rows each, with at least one per core."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        input_bytes(rows) // SCAN_BYTES,
    )


def _task_settings(rows: DataFrame) -> dict[str, int]:
    spark = rows.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    max_records = int(spark.conf.get(FILE_SETTING))
    return {
        SCAN_SETTING: min(SCAN_BYTES, parse_bytes(spark.conf.get(SCAN_SETTING))),
        SHUFFLE_SETTING: min(
            SHUFFLE_BYTES, parse_bytes(spark.conf.get(SHUFFLE_SETTING))
        ),
        PARTITIONS_SETTING: max(
            shuffle_partitions(spark), input_bytes(rows) // SCAN_BYTES
        ),
        FILE_SETTING: max_records if 0 < max_records < FILE_ROWS else FILE_ROWS,
    }


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily limit task size so that the task count scales with the input size of ``rows``.

    Output file sizes are also capped so small tasks can read them back. Stricter session limits
    are preserved. Contexts may be nested or concurrent; the original session settings are restored
    when the last one exits.
    """
    spark = rows.sparkSession
    with _lock:
        overrides = _task_settings(rows)
        _original_settings.setdefault(
            spark, {key: spark.conf.get(key, None) for key in overrides}
        )
        _active_contexts[spark] += 1
        for key, value in overrides.items():
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                for key, original in _original_settings.pop(spark).items():
                    if original is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, original)
