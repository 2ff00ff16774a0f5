"""Catalog schema snapshots captured during repairs, and the schema drift between them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.failures.diagnosis import with_diagnosis
from proofbox.failures.logs import TASK_ATTEMPT_KEY
from proofbox.operators.joins import lookup_join
from proofbox.operators.running import max_before

DESCRIPTION_KEY = ("incident_id", "table_name")

# Listing placeholders for a table without columns and for a column without a type.
NO_COLUMNS_TEXT = "(table has no columns / does not exist)"
NO_TYPE_TEXT = "None"


def _is_column_row() -> Column:
    """Match column rows, excluding blank rows and headers such as "# Partition Information"."""
    return (F.col("col_name") != "") & ~F.col("col_name").startswith("#")


def schema_context(schemas_df: DataFrame) -> DataFrame:
    """Aggregate each table's schema snapshot into a ``listing`` of "name: type" lines."""
    line = F.concat_ws(": ", "col_name", F.coalesce("data_type", F.lit(NO_TYPE_TEXT)))
    entry = F.when(_is_column_row(), F.struct("row_no", line.alias("line")))
    column_count = F.count_if(_is_column_row())
    listing = F.array_join(F.sort_array(F.collect_list(entry))["line"], "\n")
    return schemas_df.groupBy(*DESCRIPTION_KEY).agg(
        column_count.alias("column_count"),
        F.when(column_count == 0, NO_COLUMNS_TEXT).otherwise(listing).alias("listing"),
    )


def _consecutive_descriptions(
    columns_df: DataFrame, incidents_df: DataFrame
) -> DataFrame:
    """Pair each schema snapshot with the previous one for the same table and workflow."""
    snapshots_df = lookup_join(
        columns_df.select(*DESCRIPTION_KEY).distinct(),
        incidents_df.select("incident_id", "dag_id", "started_at"),
        ["incident_id"],
        "inner",
    )
    order = ["started_at", "incident_id"]
    return (
        max_before(
            snapshots_df, ["dag_id", "table_name"], order, F.struct(*order), "previous"
        )
        .filter(F.isnotnull("previous"))
        .select(
            *DESCRIPTION_KEY,
            "dag_id",
            F.col("previous.incident_id").alias("previous_incident_id"),
        )
    )


def schema_drift(schemas_df: DataFrame, incidents_df: DataFrame) -> DataFrame:
    """Return the columns added, dropped or retyped since a workflow's last snapshot of a table.

    Column names are compared case-insensitively. A rename appears as a drop and an addition.
    """
    columns_df = schemas_df.filter(_is_column_row())
    pairs_df = _consecutive_descriptions(columns_df, incidents_df)
    exploded_df = pairs_df.withColumn(
        "seen_by", F.explode(F.array("previous_incident_id", "incident_id"))
    )
    column_versions_df = lookup_join(
        columns_df.withColumnRenamed("incident_id", "seen_by"),
        exploded_df,
        ["seen_by", "table_name"],
        "inner",
    )

    def get_first_entry(id_column: str) -> Column:
        return F.min(
            F.when(
                F.col("seen_by") == F.col(id_column), F.struct("row_no", "data_type")
            )
        )

    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "dropped")
        .when(~F.equal_null("old.data_type", "new.data_type"), "retyped")
    )
    group_keys = [*DESCRIPTION_KEY, "column_name", "dag_id", "previous_incident_id"]
    return (
        column_versions_df.withColumn("column_name", F.lower("col_name"))
        .groupBy(*group_keys)
        .agg(
            get_first_entry("previous_incident_id").alias("old"),
            get_first_entry("incident_id").alias("new"),
        )
        .select(
            *group_keys,
            change_kind.alias("change_kind"),
            F.col("old.data_type").alias("old_type"),
            F.col("new.data_type").alias("new_type"),
        )
        .filter(F.isnotnull("change_kind"))
    )


def rename_candidates(
    incidents_df: DataFrame,
    primary_logs_df: DataFrame,
    archive_logs_df: DataFrame,
    schemas_df: DataFrame,
) -> DataFrame:
    """Find the snapshot column closest by edit distance to each incident log's missing column.

    A distance of 0 means that the column still exists, possibly with different casing.
    """
    missing_columns_df = (
        with_diagnosis(
            incidents_df.select("incident_id", *TASK_ATTEMPT_KEY),
            primary_logs_df,
            archive_logs_df,
        )
        .filter(F.isnotnull("affected_column"))
        .select("incident_id", "affected_column")
    )
    distance = F.levenshtein(F.lower("affected_column"), F.lower("col_name"))
    candidate = F.struct(
        distance.alias("edit_distance"), "table_name", "row_no", "col_name"
    )
    return (
        lookup_join(
            schemas_df.filter(_is_column_row()),
            missing_columns_df,
            ["incident_id"],
            "inner",
        )
        .groupBy("incident_id", "affected_column")
        .agg(F.min(candidate).alias("nearest"))
        .select(
            "incident_id",
            "affected_column",
            "nearest.table_name",
            F.col("nearest.col_name").alias("suggested_column"),
            "nearest.edit_distance",
        )
    )
