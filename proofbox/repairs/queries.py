"""Predefined jobs and reports over the repair tables at a location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.failures.events import parse_failure_events, filter_valid_failures
from proofbox.repairs import chains, descriptions, oversight, records
from proofbox.sinks.folders import new_folder
from proofbox.sources.readers import read_source, read_sources


def _read_repairs(spark: SparkSession, location: str) -> list[DataFrame]:
    return list(read_sources(spark, location, ["incidents", "file_changes"]).values())


def refix_chains(spark: SparkSession, location: str) -> DataFrame:
    """Trace chains of repeated repairs back to their root incident."""
    return chains.refix_chains(read_source(spark, "incidents", location))


def schema_context(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate catalog schema snapshots into the column listings used as repair context."""
    return descriptions.schema_context(
        read_source(spark, "described_columns", location)
    )


def schema_drift(spark: SparkSession, location: str) -> DataFrame:
    """List the columns added, dropped or retyped between a table's consecutive schema snapshots."""
    tables = read_sources(spark, location, ["described_columns", "incidents"])
    return descriptions.schema_drift(*tables.values())


def rename_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Suggest the upstream column that each missing column was most likely renamed to."""
    source_names = ["incidents", "primary_logs", "log_lines", "described_columns"]
    return descriptions.rename_candidates(
        *read_sources(spark, location, source_names).values()
    )


def launch_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile launched repairs against the failures admitted by the circuit breaker."""
    envelopes_df, incidents_df = read_sources(
        spark, location, ["envelopes", "incidents"]
    ).values()
    failures_df = filter_valid_failures(parse_failure_events(envelopes_df))
    return oversight.launch_reconciliation(failures_df, incidents_df)


def diagnosis_agreement(spark: SparkSession, location: str) -> DataFrame:
    """Compare the diagnoses that repairs acted on with the rule-based diagnoses."""
    tables = read_sources(spark, location, ["incidents", "primary_logs", "log_lines"])
    return oversight.diagnosis_agreement(*tables.values())


def retry_budget(spark: SparkSession, location: str) -> DataFrame:
    """Report repair pass rates by validation attempt, to help tune the retry limit."""
    return oversight.retry_budget(read_source(spark, "incidents", location))
