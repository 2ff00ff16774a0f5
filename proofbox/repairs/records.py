"""Denormalized repair records: failure, diagnosis, schema context, changes, risk and outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.failures.breaker import ARRIVAL_ORDER
from proofbox.failures.diagnosis import diagnose_attempts
from proofbox.failures.events import parse_failure_events, filter_valid_failures
from proofbox.failures.logs import TASK_ATTEMPT_KEY
from proofbox.models.lineage import LAYERS
from proofbox.operators.dedupe import dedupe_by_key
from proofbox.operators.frames import reusable
from proofbox.operators.joins import lookup_join
from proofbox.repairs.changes import change_stats
from proofbox.repairs.descriptions import schema_context
from proofbox.repairs.outcomes import audit_incidents

RECORD_SOURCES = (
    *("incidents", "envelopes", "primary_logs", "log_lines"),
    *("described_columns", "file_changes"),
)
RECORD_COLUMNS = (
    *(
        "incident_id",
        "dag_id",
        "task_id",
        "run_id",
        "try_number",
        "log_url",
        "log_source",
    ),
    *(
        "error_type",
        "log_error_type",
        "affected_model",
        "affected_column",
        "schema_context",
    ),
    *("paths", "retry_count", "previous_attempts", "validation_passed", "risk_level"),
    *(
        "risk_reasons",
        "merged",
        "retrigger_run_id",
        "retrigger_succeeded",
        "final_status",
    ),
)

# Heading templates for the schema listings of models (with their layer) and raw tables.
MODEL_HEADING = "-- ref'd model %s (%s) --"
SOURCE_HEADING = "-- source table %s (bronze) --"


def _format_incident_schemas(schemas_df: DataFrame) -> DataFrame:
    """Concatenate each incident's schema listings with their headings, ordered by table name."""
    table_name = F.col("table_name")
    layer = F.regexp_extract(table_name, f"^({'|'.join(LAYERS)})_", 1)
    source_heading = F.when(layer == "", F.format_string(SOURCE_HEADING, table_name))
    heading = source_heading.otherwise(
        F.format_string(MODEL_HEADING, table_name, layer)
    )
    section = F.struct(table_name, F.concat_ws("\n", heading, "listing").alias("text"))
    sections = F.array_join(F.sort_array(F.collect_list(section))["text"], "\n\n")
    return (
        schema_context(schemas_df)
        .groupBy("incident_id")
        .agg(sections.alias("schema_context"))
    )


def incident_records(
    incidents_df: DataFrame,
    envelopes_df: DataFrame,
    primary_logs_df: DataFrame,
    archive_logs_df: DataFrame,
    schemas_df: DataFrame,
    file_changes_df: DataFrame,
) -> DataFrame:
    """Build one denormalized row per incident, finished or not, excluding the log text.

    ``error_type`` is the diagnosis that the repair acted on; ``log_error_type`` is the rule-based
    diagnosis. ``log_url`` comes from the attempt's first valid event, or is empty if there is none.
    """
    events_df = filter_valid_failures(parse_failure_events(envelopes_df))
    urls_df = dedupe_by_key(events_df, TASK_ATTEMPT_KEY, ARRIVAL_ORDER).select(
        *TASK_ATTEMPT_KEY, "log_url"
    )
    attempts_df = (
        diagnose_attempts(incidents_df, primary_logs_df, archive_logs_df)
        .withColumnRenamed("error_type", "log_error_type")
        .join(urls_df, list(TASK_ATTEMPT_KEY), "left")
    )
    diagnosed_df = lookup_join(
        incidents_df, reusable(attempts_df), TASK_ATTEMPT_KEY, "inner"
    )
    return (
        audit_incidents(diagnosed_df, file_changes_df)
        .join(
            change_stats(file_changes_df).select("incident_id", "paths"),
            "incident_id",
            "left",
        )
        .join(_format_incident_schemas(schemas_df), "incident_id", "left")
        .withColumn("paths", F.coalesce("paths", F.array()))
        .fillna("", ["log_url"])
        .select(*RECORD_COLUMNS)
    )
