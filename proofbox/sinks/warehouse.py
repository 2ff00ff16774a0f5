"""Publish models to the catalog and schemas of a build target."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.sinks.folders import (
    find_committed_tables,
    qualify_path,
    writer_with_success_marker,
    new_folder,
)
from proofbox.sinks.views import build_view_sql

TARGETS = DEV, PROD, CI = ("dev", "prod", "ci")
DEFAULT_CATALOG = "default"

# Default base schema for each target.
BASE_SCHEMAS = {DEV: "default", PROD: "default", CI: "agent_ci"}

DISPOSABLE_COMMENT = "Holds disposable builds only"
LAYOUT_PROPERTY = "proofbox.layout_column"

# Every build rewrites its tables, so use a high-compression codec unless the session sets one.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
TABLE_CODEC = "zstd"


class Buckets(NamedTuple):
    """Bucketing of a table into ``number`` hash buckets on ``column``."""

    number: int
    column: str

    def are_even(self, df: DataFrame) -> bool:
        """Return whether every bucket has at most twice the average number of rows per core.

        Skew matters because each bucket is read by a single task.
        """
        counts_df = df.groupBy(F.pmod(F.hash(self.column), self.number)).count()
        max_count, total_count = counts_df.agg(F.max("count"), F.sum("count")).first()
        parallelism = min(self.number, df.sparkSession.sparkContext.defaultParallelism)
        return not total_count or max_count * parallelism <= 2 * total_count


@dataclass(frozen=True)
class Warehouse:
    """Views and Parquet tables registered in the session catalog.

    The ``dev`` and ``prod`` targets publish each layer to a schema of the same name. The ``ci``
    target prefixes it with the base schema, so a CI build can never overwrite a published model.

    A ``catalog`` is a separately stored set of schemas. Plain Spark has one namespace, so schema
    ``gold`` in catalog ``sandbox`` is ``sandbox__gold`` in SQL. The default catalog has no prefix.

    Each table version is written to a new directory, ``root/<schema>/<table>/v<number>``, and the
    table location is updated once the write commits. Earlier versions can then be deleted.
    """

    spark: SparkSession
    root: str
    target: str = PROD
    base_schema: str | None = None
    catalog: str = DEFAULT_CATALOG
    disposable: bool = False

    def __post_init__(self) -> None:
        if self.target not in TARGETS:
            raise ValueError(
                f"Unknown target {self.target!r}; choose from {', '.join(TARGETS)}"
            )
        for name in (self.base_schema, self.catalog):
            if name is not None and not name.isidentifier():
                raise ValueError(f"{name!r} is not a plain name")

    @classmethod
    def fresh(cls, spark: SparkSession, target: str = PROD) -> "Warehouse":
        """Create a disposable warehouse at a unique path under the cluster's shared directory."""
        return cls(spark, new_folder(spark, "warehouse"), target, disposable=True)

    def schema_name(self, layer: str | None) -> str:
        """Return the schema name for a layer, or the base schema if ``layer`` is ``None``."""
        base_schema = self.base_schema or BASE_SCHEMAS[self.target]
        if layer is None:
            return base_schema
        return f"{base_schema}_{layer.strip()}" if self.target == CI else layer.strip()

    def _with_catalog(self, layer: str | None) -> str:
        prefix = "" if self.catalog == DEFAULT_CATALOG else f"{self.catalog}__"
        return prefix + self.schema_name(layer)

    def _is_disposable(self, schema: str) -> bool:
        return self.spark.catalog.getDatabase(schema).description == DISPOSABLE_COMMENT

    def sql_schema(self, layer: str | None) -> str:
        """Return the SQL identifier of a layer's schema.

        A disposable warehouse prepends ``scratch_`` if the name collides with a permanent schema.
        """
        schema = self._with_catalog(layer)
        schema_exists = self.spark.catalog.databaseExists
        while (
            self.disposable
            and schema_exists(schema)
            and not self._is_disposable(schema)
        ):
            schema = f"scratch_{schema}"
        return schema

    def table_name(self, name: str, layer: str | None) -> str:
        """Return the schema-qualified name of a table or view."""
        return f"{self.sql_schema(layer)}.{name}"

    def table_folder(self, name: str, layer: str | None) -> str:
        """Return the directory that contains all versions of a table."""
        return f"{self.root}/{self._with_catalog(layer)}/{name}"

    def live_folder(self, name: str, layer: str | None) -> str | None:
        """Return the directory of a table's latest committed version, if any."""
        versions = find_committed_tables(
            self.spark, f"{self.table_folder(name, layer)}/v[0-9]*"
        )
        return max(versions, default=None)

    def _create_schema(self, layer: str | None) -> None:
        schema = self.sql_schema(layer)
        if not self.spark.catalog.databaseExists(schema):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {schema} COMMENT :comment LOCATION :folder",
                {
                    "comment": DISPOSABLE_COMMENT if self.disposable else "",
                    "folder": f"{self.root}/{self._with_catalog(layer)}",
                },
            )
        elif not self.disposable and self._is_disposable(schema):
            self.spark.sql(f"COMMENT ON DATABASE {schema} IS ''")

    def publish_view(
        self, df: DataFrame, name: str, layer: str | None = None
    ) -> DataFrame:
        """Publish ``df`` as a view and return it. ``df`` must read from a single stored table.

        The view stores no data and is available to every session that shares the catalog.
        """
        query = build_view_sql(df)
        self._create_schema(layer)
        view = self.table_name(name, layer)
        # CREATE OR REPLACE is not atomic: it would briefly drop the view.
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        self.spark.sql(f"{command} VIEW {view} AS {query}")
        return self.spark.table(view)

    def publish_table(
        self,
        df: DataFrame,
        name: str,
        layer: str | None = None,
        partition_by: str | None = None,
        bucket_spec: Buckets | None = None,
    ) -> DataFrame:
        """Overwrite an entire table and read it back.

        Readers see the previous version until the write commits, and are unaffected if it fails.
        ``partition_by`` names a trailing column that is used only for partitioning.

        With ``bucket_spec``, the result can be grouped by the bucket column without a shuffle,
        unless a hot key skews the buckets. The published table has no bucketing metadata, so a
        partition can later be overwritten with unbucketed files.
        """
        current_path = self.live_folder(name, layer)
        version = int(current_path.rpartition("/v")[2]) + 1 if current_path else 1
        path = qualify_path(
            self.spark, f"{self.table_folder(name, layer)}/v{version:08}"
        )
        writer = writer_with_success_marker(df).option(
            "partitionOverwriteMode", "static"
        )
        codec = self.spark.conf.get(CODEC_SETTING, None) or TABLE_CODEC
        options = {
            "mode": "overwrite",
            "partitionBy": partition_by,
            "compression": codec,
        }
        if bucket_spec:
            with self._passing_name(name, layer) as table:
                writer.bucketBy(*bucket_spec).saveAsTable(
                    table, "parquet", path=path, **options
                )
        else:
            writer.parquet(path, **options)
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        if partition_by and not stored_df.inputFiles():
            # Write an empty file so that a new session can still infer the schema.
            empty_writer = stored_df.drop(partition_by).write
            empty_writer.parquet(f"{path}/{partition_by}=__HIVE_DEFAULT_PARTITION__")
        elif bucket_spec and bucket_spec.are_even(stored_df):
            with self._passing_name(name, layer) as table:
                self._create_table(table, stored_df, path, partition_by, bucket_spec)
                stored_df = self.spark.table(table)
        self.switch_table(stored_df, name, layer, partition_by)
        return stored_df

    @contextmanager
    def _passing_name(self, name: str, layer: str | None) -> Iterator[str]:
        """Yield a temporary table name, since Spark supports bucketing only through the catalog.

        The table is dropped on exit. Its files, and any DataFrames that read them, remain valid.
        """
        self._create_schema(layer)
        table = self.table_name(f"{name}_{uuid.uuid4().hex}", layer)
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _create_table(
        self,
        table: str,
        stored_df: DataFrame,
        path: str,
        partition_by: str | None,
        bucket_spec: Buckets | None = None,
    ) -> None:
        session, clauses = self.spark, ""
        if partition_by:
            # Catalog-managed partitions cannot all be relocated in one atomic operation.
            session = self.spark.newSession()
            session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
            clauses = f"PARTITIONED BY ({partition_by})"
            clauses += f" TBLPROPERTIES ('{LAYOUT_PROPERTY}' = '{partition_by}')"
        if bucket_spec:
            clauses += f" CLUSTERED BY ({bucket_spec.column}) INTO {bucket_spec.number} BUCKETS"
        definition = f"{table} ({stored_df.schema.toDDL()}) USING parquet {clauses}"
        session.sql(f"CREATE TABLE {definition} LOCATION :folder", {"folder": path})

    def switch_table(
        self,
        stored_df: DataFrame,
        name: str,
        layer: str | None,
        partition_by: str | None,
    ) -> None:
        """Point a table at its latest version. The switch is atomic unless its columns changed."""
        self._create_schema(layer)
        table = self.table_name(name, layer)
        params = {"folder": self.live_folder(name, layer)}
        if self.spark.catalog.tableExists(table):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION :folder", params)
            if self.spark.table(table).dtypes == stored_df.dtypes:
                return
            self.spark.sql(f"DROP TABLE {table}")
        self._create_table(table, stored_df, params["folder"], partition_by)

    def _existing_folder(self, name: str, layer: str | None) -> str:
        if path := self.live_folder(name, layer):
            return path
        raise FileNotFoundError(
            f"{self.schema_name(layer)}.{name} has not been built yet"
        )

    def publish_partition(
        self,
        df: DataFrame,
        name: str,
        layer: str | None,
        partition_col: str,
        value: object,
    ) -> None:
        """Overwrite one partition once its new files are complete, leaving the others unchanged."""
        path = self._existing_folder(name, layer)
        if df.isEmpty():
            df.limit(0).write.parquet(
                f"{path}/{partition_col}={value}", mode="overwrite"
            )
        else:
            writer = df.withColumn(partition_col, F.lit(value)).write.partitionBy(
                partition_col
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                path, mode="overwrite"
            )
        if self.spark.catalog.tableExists(table := self.table_name(name, layer)):
            self.spark.catalog.refreshTable(table)

    def table(self, name: str, layer: str | None = None) -> DataFrame:
        """Read a stored table, even if it was published by another session."""
        return self.spark.read.parquet(self._existing_folder(name, layer))

    def attach(self, layer: str | None) -> None:
        """Register any of a layer's stored tables that are missing from the session catalog.

        Without a metastore, this includes every table published by another application.
        """
        versions = find_committed_tables(
            self.spark, f"{self.table_folder('*', layer)}/v[0-9]*"
        )
        for name in {path.split("/")[-2] for path in versions}:
            if not self.spark.catalog.tableExists(self.table_name(name, layer)):
                stored_df = self.table(name, layer)
                last_col = stored_df.columns[-1]
                is_partition_col = f"/{last_col}=" in stored_df.inputFiles()[0]
                self.switch_table(
                    stored_df, name, layer, last_col if is_partition_col else None
                )

    def contents(self, layer: str | None) -> dict[str, DataFrame]:
        """Return all tables and views registered in a layer's schema, without partition columns."""
        schema, tables = self.sql_schema(layer), {}
        for row in self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(:name)", {"name": schema}
        ).collect():
            if not row.isTemporary:
                table = f"{schema}.{row.tableName}"
                props = dict(self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
                partition_cols = (
                    [props[LAYOUT_PROPERTY]] if LAYOUT_PROPERTY in props else []
                )
                tables[row.tableName] = self.spark.table(table).drop(*partition_cols)
        return tables
