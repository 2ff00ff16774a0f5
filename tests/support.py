"""Helpers for building small tables and comparing results."""

import inspect
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from proofbox.sources.schemas import SOURCE_COLUMNS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

# Disable auto-broadcast and partition coalescing so tiny inputs exercise the large-data code paths.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}

# Dates assumed by the reference SQL, keyed by query parameter name.
SAMPLE_DATES = {
    **dict.fromkeys(["as_of", "until", "month", "last_month"], date(2024, 6, 30)),
    "first_month": date(2023, 1, 1),
    "cutoff": date(2024, 3, 31),
    "dev_as_of": date(2024, 7, 15),
}


def with_sample_dates(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Bind a built-in query's date parameters to the sample dates instead of the current date."""
    parameters = inspect.signature(query).parameters
    dates = {name: day for name, day in SAMPLE_DATES.items() if name in parameters}
    if "as_of" in dates and parameters["as_of"].annotation == datetime | None:
        dates["as_of"] = at("2024-06-30 12:00")
    return partial(query, **dates)


def get_file_mtimes(directory: os.PathLike | str) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        is_shuffle = node.nodeName() == "Exchange"
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def data_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(text: str) -> datetime:
    """Parse an ISO timestamp. Results are compared as naive UTC datetimes."""
    return datetime.fromisoformat(text)


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a raw table's schema, filling omitted columns with nulls."""
    fields = [
        (column, ARROW_TYPES[dtype]) for column, dtype in SOURCE_COLUMNS[name].items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def raw_table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with a raw table's schema."""
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(
    directory: os.PathLike, tables: Mapping[str, Iterable[Mapping]]
) -> str:
    """Write all raw tables as Parquet and return their location. Omitted tables are written empty."""
    os.makedirs(directory, exist_ok=True)
    for name in SOURCE_COLUMNS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{directory}/{name}.parquet"
        )
    return str(directory)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Simulated failure that interrupts a running job."""


@contextmanager
def stopping_at(table_class: type, method: str, folder_ending: str) -> Iterator[None]:
    """Patch ``method`` to raise ``Stopped`` for tables whose path ends with ``folder_ending``."""
    original = getattr(table_class, method)

    def inject_failure(table, *args, **kwargs):
        if table.folder.endswith(folder_ending):
            raise Stopped
        return original(table, *args, **kwargs)

    with mock.patch.object(table_class, method, inject_failure):
        yield


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as normalized tuples, sorted with nulls last."""
    normalized_rows = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(
        normalized_rows, key=lambda row: [(value is None, value) for value in row]
    )


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*[column.to_pylist() for column in table.columns], strict=True)
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def _run_sql(statement: str, location: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(location).glob("*.parquet"):
            if path.stem in statement:
                connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def sql_rows(statement: str, location: str) -> list[tuple]:
    """Run a DuckDB statement on the raw tables at ``location`` and return the sorted rows."""
    return _to_sorted_tuples(_run_sql(statement, location))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right


def _normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and base types, ignoring details such as time zones and list elements."""
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def assert_matches_sql(result_df: DataFrame, statement: str, location: str) -> None:
    """Assert that the schema and rows, including duplicates, match a DuckDB statement's result."""
    actual = result_df.toArrow()
    expected = _run_sql(statement, location)
    assert _normalized_schema(actual) == _normalized_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected), strict=True
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
