"""Read raw tables and conform them to their declared schemas.

A *location* is either a directory containing a ``<table>.parquet`` file or directory for each
table, or ``catalog:<schema>`` for tables in the session catalog.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.functions.dates import utc_midnight
from proofbox.session import run_in_parallel
from proofbox.sources.schemas import (
    MISSING,
    SALES_SOURCES,
    SOURCE_COLUMNS,
    column_statuses,
    source_schema,
)

CATALOG_PREFIX = "catalog:"
NARROW_INTEGERS = ("tinyint", "smallint", "int")
DEFAULT_FILES_PER_BATCH = 1_000


class MissingColumnsError(ValueError):
    """Raised when raw tables lack required columns. ``missing`` lists them all by table."""

    def __init__(self, missing: Mapping[str, Sequence[str]]):
        self.missing = dict(missing)
        messages = [
            f"{table} lacks {', '.join(columns)}" for table, columns in missing.items()
        ]
        super().__init__("; ".join(messages))


def open_tables(
    spark: SparkSession, location: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read raw tables as stored, without schema validation."""

    def read_table(name: str) -> DataFrame:
        if location.startswith(CATALOG_PREFIX):
            return spark.table(f"{location.removeprefix(CATALOG_PREFIX)}.{name}")
        return spark.read.parquet(f"{location}/{name}.parquet")

    return dict(zip(names, run_in_parallel(spark, read_table, names), strict=True))


def _conform_column(name: str, declared_type: str, stored_type: str | None) -> Column:
    """Apply only lossless casts to a column. For example, decimal amounts stay decimal."""
    if stored_type is None:
        return F.lit(None).cast(declared_type)
    if (stored_type, declared_type) == ("date", "timestamp"):
        return utc_midnight(name)
    if (stored_type, declared_type) == ("timestamp_ntz", "timestamp"):
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        return F.timestamp_seconds((F.col(name) - epoch).cast("decimal(20,6)"))
    if stored_type in NARROW_INTEGERS and declared_type == "bigint":
        return F.col(name).cast(declared_type)
    return F.col(name)


def _conform_table(name: str, df: DataFrame) -> DataFrame:
    declared_dtypes = list(SOURCE_COLUMNS[name].items())
    if df.dtypes == declared_dtypes:
        return df
    stored_dtypes = {column.lower(): dtype for column, dtype in df.dtypes}
    return df.select(
        *[
            _conform_column(column, dtype, stored_dtypes.get(column)).alias(column)
            for column, dtype in declared_dtypes
        ]
    )


def conform(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Select exactly the declared columns of each raw table, regardless of stored case and order.

    Raises a single :class:`MissingColumnsError` listing the missing columns of all tables.
    """
    missing: dict[str, list[str]] = {}
    for name, df in tables.items():
        for column, status in column_statuses(name, df.columns).items():
            if status == MISSING:
                missing.setdefault(name, []).append(column)
    if missing:
        raise MissingColumnsError(missing)
    return {name: _conform_table(name, df) for name, df in tables.items()}


def read_sources(
    spark: SparkSession, location: str, names: Sequence[str] = SALES_SOURCES
) -> dict[str, DataFrame]:
    """Read raw tables, validate them all up front, and return them in the order of ``names``."""
    return conform(open_tables(spark, location, names))


def read_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read and validate a single raw table."""
    return read_sources(spark, location, [name])[name]


def read_source_stream(
    spark: SparkSession,
    name: str,
    path: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream a raw table's Parquet files as they arrive in ``path``."""
    reader = spark.readStream.schema(source_schema(name))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
