"""Failure events on the event bus. All functions accept batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.functions.dates import utc_date
from proofbox.functions.records import (
    JSON_OPTIONS,
    json_int,
    json_string,
    with_json_fields,
)

# The wire format of a failure event: source, event type and ordered payload fields.
EVENT_SOURCE = "airflow.dbt"
EVENT_TYPE = "DbtTaskFailed"
REQUIRED_FIELDS = ("dag_id", "task_id", "run_id")
PAYLOAD_FIELDS = (*REQUIRED_FIELDS, "try_number", "log_url")

# Deduplication key: rows that match on these columns are duplicates of the same delivery.
DELIVERY_KEY = ("event_id", "ts")


def filter_failed_attempts(attempts: DataFrame) -> DataFrame:
    """Return task attempts that failed permanently, excluding those awaiting a retry."""
    return attempts.filter(F.col("state") == "failed")


def encode_failure_events(failures: DataFrame) -> DataFrame:
    """Wrap failed attempts in event envelopes, timestamped with each attempt's end time."""
    return failures.select(
        "attempt_id",
        F.col("ended_at").alias("ts"),
        F.lit(EVENT_SOURCE).alias("source"),
        F.lit(EVENT_TYPE).alias("detail_type"),
        F.to_json(F.struct(*PAYLOAD_FIELDS), JSON_OPTIONS).alias("detail"),
    )


def unpack_envelopes(envelopes: DataFrame) -> DataFrame:
    """Return failure envelopes with their original columns, payload fields and ``is_valid``."""
    is_failure = (F.col("source") == EVENT_SOURCE) & (
        F.col("detail_type") == EVENT_TYPE
    )
    typed_fields = {name: json_string(name) for name in REQUIRED_FIELDS} | {
        "try_number": F.coalesce(json_int("try_number"), F.lit(1)),
        "log_url": F.coalesce(json_string("log_url"), F.lit("")),
    }
    return (
        with_json_fields(envelopes.filter(is_failure), "detail", PAYLOAD_FIELDS)
        .withColumns(typed_fields)
        .withColumn("is_valid", F.least(*map(F.isnotnull, REQUIRED_FIELDS)))
        .withColumns(
            {name: F.when(F.col("is_valid"), F.col(name)) for name in PAYLOAD_FIELDS}
        )
    )


def parse_failure_events(envelopes: DataFrame) -> DataFrame:
    """Filter envelopes to task failures and parse their payloads, without deduplicating.

    A valid payload is a JSON object with string ``dag_id``, ``task_id`` and ``run_id`` fields.
    ``try_number`` defaults to 1 and ``log_url`` to an empty string. Invalid payloads produce nulls
    instead of raising an error.
    """
    return unpack_envelopes(envelopes).select(
        *DELIVERY_KEY, *PAYLOAD_FIELDS, "is_valid"
    )


def filter_valid_failures(events: DataFrame) -> DataFrame:
    """Filter parsed or unpacked events to valid rows and add their UTC ``failure_date``."""
    return events.filter("is_valid").select(
        *DELIVERY_KEY, *PAYLOAD_FIELDS, utc_date("ts").alias("failure_date")
    )


def filter_invalid_envelopes(unpacked: DataFrame) -> DataFrame:
    """Filter unpacked envelopes to invalid rows, keeping only their original columns."""
    return unpacked.filter(~F.col("is_valid")).drop(*PAYLOAD_FIELDS, "is_valid")
