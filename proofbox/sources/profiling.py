"""Data profiling and schema validation. Each profile scans each table once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.functions.columns import ColumnOrName
from proofbox.operators.frames import union_all
from proofbox.session import run_in_parallel
from proofbox.sinks.folders import write_table
from proofbox.sinks.warehouse import Warehouse
from proofbox.sources.schemas import MISSING, column_statuses

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def _quoted_column(name: str) -> Column:
    """Reference a column by its quoted name, since raw names may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _column_report(
    name: str, df: DataFrame, metrics: Mapping[str, list[Column]]
) -> DataFrame:
    """Build one row per column from ``metrics``, which are literals or aggregates over ``df``."""
    records = [
        F.struct(F.lit(column.lower()).alias("column_name"), *fields)
        for column, fields in metrics.items()
    ]
    summary_df = df.agg(F.array(*records).alias("records"))
    return summary_df.select(
        F.lit(name.lower()).alias("table_name"), F.inline("records")
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position and data type, along with its table's exact row count."""

    def build_metrics(df: DataFrame) -> dict[str, list[Column]]:
        return {
            column: [
                F.lit(position).alias("column_position"),
                F.lit(dtype).alias("data_type"),
                row_count,
            ]
            for position, (column, dtype) in enumerate(df.dtypes, start=1)
        }

    row_count = F.count("*").alias("row_count")
    return union_all(
        _column_report(name, df, build_metrics(df)) for name, df in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact null count and approximate distinct count of each column."""

    def build_metrics(column: Column) -> list[Column]:
        # Hash first so that one sketch type handles all data types, as well as empty strings.
        sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_LOG_SIZE
        )
        return [
            row_count,
            F.count_if(column.isNull()).alias("null_count"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        ]

    row_count = F.count("*").alias("row_count")
    return union_all(
        _column_report(
            name, df, {c: build_metrics(_quoted_column(c)) for c in df.columns}
        )
        for name, df in tables.items()
    )


def validate_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare raw tables with their declared schemas to detect schema drift before a build.

    Reports a status for each declared or actual column, and a non-null count if the column exists.
    A table is usable unless a required column is missing.
    """

    def build_metrics(name: str, df: DataFrame) -> dict[str, list[Column]]:
        statuses = column_statuses(name, df.columns)
        is_usable = F.lit(MISSING not in statuses.values()).alias("table_usable")
        non_null_counts = {
            column.lower(): F.count(_quoted_column(column)) for column in df.columns
        }
        null_literal = F.lit(None).cast("bigint")
        return {
            column: [
                F.lit(status).alias("status"),
                non_null_counts.get(column, null_literal).alias("non_null_rows"),
                is_usable,
            ]
            for column, status in statuses.items()
        }

    return union_all(
        _column_report(name, df, build_metrics(name, df)) for name, df in tables.items()
    )


def sample_rows(
    df: DataFrame, n: int = 5, order_by: Sequence[ColumnOrName] | None = None
) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order_by`` if it is given.

    Ties in ``order_by`` are broken by sorting on all columns.
    """
    if order_by:
        df = df.orderBy(
            *order_by, *[_quoted_column(c).asc_nulls_last() for c in df.columns]
        )
    return df.limit(n)


def profile_schemas(
    warehouse: Warehouse, schemas: Sequence[str], sample_dir: str
) -> DataFrame:
    """Run :func:`profile_tables` on every table and view registered in ``schemas``.

    Writes five sample rows from each to ``sample_dir/<schema>/<table>``. No table is modified.
    """
    spark = warehouse.spark
    by_schema = {schema.lower(): warehouse.contents(schema) for schema in schemas}
    tables = {
        f"{s}/{name}": by_schema[s][name] for s in by_schema for name in by_schema[s]
    }
    run_in_parallel(
        spark,
        lambda name: write_table(sample_rows(tables[name]), sample_dir, name),
        tables,
    )

    def profile_schema(schema: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
        return profile_tables(dfs).select(F.lit(schema).alias("schema_name"), "*")

    profiles = [profile_schema(schema, dfs) for schema, dfs in by_schema.items() if dfs]
    return union_all(profiles or [profile_schema("", {"": spark.range(0)}).limit(0)])
