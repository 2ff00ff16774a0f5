"""Parquet tables partitioned by date or hash bucket, so a batch accesses only affected partitions.

Files are stored under ``part=<value>/batch=<number>``. Spark commits each such directory as a unit,
and rewriting a batch overwrites its directories. A job that fails at any point can therefore retry
its last batch without losing or duplicating rows. Concurrent writers are not supported.
"""

import hashlib
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from proofbox.functions.columns import ColumnOrName
from proofbox.operators.frames import from_records, is_small, shuffle_partitions
from proofbox.operators.joins import null_safe_join
from proofbox.sinks.folders import (
    find_committed_tables,
    find_paths,
    make_folder,
    write_table,
)

CUSTOMER_BUCKETS = 256
FRANCHISE_BUCKETS = 16
SMALL_BATCH_WRITERS = 32


def partition_by_days(date_col: ColumnOrName, days_per_partition: int = 1) -> Column:
    """Return a partition expression that maps a date to the first day of its interval."""
    return F.date_sub(date_col, F.pmod(F.unix_date(date_col), days_per_partition))


def partition_by_bucket(key: ColumnOrName, num_buckets: int) -> Column:
    """Return a partition expression that maps a key to its hash bucket."""
    return F.pmod(F.xxhash64(key), num_buckets)


def _partition_name(layout: Column) -> Column:
    return F.coalesce(layout.cast("string"), F.lit("none"))


def _parse_batch_and_partition(folder: str) -> tuple[int, str]:
    partition, batch_id = (
        segment.partition("=")[2] for segment in folder.split("/")[-2:]
    )
    return int(batch_id), partition


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Repartition by ``part``, splitting large partitions.

    Small batches skip rebalancing, which would leave one task writing many files sequentially.
    """
    if is_small(df):
        num_writers = min(shuffle_partitions(df.sparkSession), SMALL_BATCH_WRITERS)
        return df.repartition(num_writers, "part")
    return df.hint("rebalance", "part")


def collect_partitions(df: DataFrame, *layouts: Column) -> set[str]:
    """Collect the distinct partition values of ``df``, bounded by date range or bucket count."""
    partitions_df = df.select(
        F.explode(F.array(*map(_partition_name, layouts)))
    ).distinct()
    return {partition for (partition,) in partitions_df.collect()}


class _PartitionedTable:
    """Base class for partitioned tables.

    ``layout`` is the partition expression and must not change for a given directory.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: Column):
        self.spark = spark
        self.folder = folder
        self.layout = layout

    def _folders(
        self, partitions: Collection[str] | None
    ) -> dict[tuple[int, str], str]:
        """Map (batch ID, partition) to its path, in ascending order. ``None`` selects all."""
        pattern = "*" if partitions is None else "{" + ",".join(partitions) + "}"
        paths = find_paths(self.spark, f"{self.folder}/part={pattern}/batch=*")
        return dict(sorted((_parse_batch_and_partition(path), path) for path in paths))

    def _current(self, batch_paths: dict[tuple[int, str], str]) -> list[str]:
        return list(batch_paths.values())

    def _load(self, paths: Sequence[str], schema: StructType | None) -> DataFrame:
        schema = (
            schema or self.spark.read.parquet(f"{self.folder}/_columns/rows").schema
        )
        if not paths:
            return from_records(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(find_committed_tables(self.spark, f"{self.folder}/_columns/rows"))

    def next_batch(self, partitions: Collection[str]) -> int:
        """Return the next batch ID after the highest one in ``partitions``."""
        return (
            max((batch_id for batch_id, _ in self._folders(partitions)), default=-1) + 1
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to its partitions as a single batch."""
        batch_df = df.withColumns(
            {"part": _partition_name(self.layout), "batch": F.lit(batch_id)}
        )
        writer = _repartition_for_write(batch_df).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder, mode="overwrite", partitionBy=["part", "batch"])
        if not self.exists():
            write_table(df.limit(0), f"{self.folder}/_columns", "rows")

    def read(
        self,
        partitions: Collection[str] | None = None,
        before: int | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the table, or only the given ``partitions``, without a shuffle.

        If ``before`` is set, read the table as it was before that batch ID.
        """
        batch_paths = self._folders(partitions).items()
        prior_paths = {
            key: path for key, path in batch_paths if before is None or key[0] < before
        }
        return self._load(self._current(prior_paths), schema)


class PartitionedLog(_PartitionedTable):
    """An append-only table, read as the union of all its batches."""

    def insert_absent(
        self, df: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> DataFrame:
        """Insert and return one row per new key. The key must determine the partition."""
        partitions = collect_partitions(df, self.layout)
        batch_id = self.next_batch(partitions) if batch_id is None else batch_id
        existing_df = self.read(partitions, batch_id, df.schema).select(*keys)
        new_df = null_safe_join(
            df.dropDuplicates(list(keys)), existing_df, keys, "left_anti"
        )
        self.write(new_df, batch_id)
        paths = [
            path
            for (batch, _), path in self._folders(partitions).items()
            if batch == batch_id
        ]
        return self._load(paths, df.schema)


class PartitionedState(_PartitionedTable):
    """A table whose batches replace entire partitions. Superseded batches can be deleted."""

    def _current(self, batch_paths: dict[tuple[int, str], str]) -> list[str]:
        return list(
            {partition: path for (_, partition), path in batch_paths.items()}.values()
        )

    def restate(
        self, df: DataFrame, partitions: Collection[str], batch_id: int
    ) -> None:
        """Overwrite ``partitions`` with ``df``. Partitions with no rows in ``df`` become empty."""
        self.write(df, batch_id)
        for _, partition in {(batch_id, p) for p in partitions} - self._folders(
            partitions
        ).keys():
            make_folder(self.spark, f"{self.folder}/part={partition}/batch={batch_id}")

    def upsert(self, df: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Insert ``df``, replacing all existing rows with matching keys.

        The key must determine the partition. Any output from a failed attempt at this batch is
        rolled back, even if that attempt wrote different keys.
        """
        attempt_paths = find_paths(self.spark, f"{self.folder}/part=*/batch={batch_id}")
        dirty_partitions = {
            p for _, p in map(_parse_batch_and_partition, attempt_paths)
        }
        existing_df = self.read(
            collect_partitions(df, self.layout) | dirty_partitions, batch_id, df.schema
        )
        unchanged_df = null_safe_join(existing_df, df.select(*keys), keys, "left_anti")
        merged_df = unchanged_df.unionByName(df)
        self.write(merged_df, batch_id)
        if dirty_partitions:
            for partition in dirty_partitions - collect_partitions(
                merged_df, self.layout
            ):
                write_table(
                    merged_df.limit(0),
                    f"{self.folder}/part={partition}",
                    f"batch={batch_id}",
                )

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        agg_exprs: Sequence[Column],
        batch_id: int,
    ) -> None:
        """Aggregate existing and new rows by key, and overwrite the affected partitions."""
        schema = df.groupBy(*keys).agg(*agg_exprs).schema
        existing_df = self.read(collect_partitions(df, self.layout), batch_id, schema)
        combined_df = existing_df.unionByName(df, allowMissingColumns=True)
        self.write(combined_df.groupBy(*keys).agg(*agg_exprs), batch_id)


def create_partitioned_copy(
    df: DataFrame, folder: str, layout: Column
) -> PartitionedLog:
    """Return a partitioned copy of a static table, written once per set of input files."""
    source_hash = hashlib.sha256(
        "\n".join(sorted(df.inputFiles())).encode()
    ).hexdigest()[:16]
    table = PartitionedLog(df.sparkSession, f"{folder}/{source_hash}", layout)
    if not table.exists():
        table.write(df, 0)
    return table
