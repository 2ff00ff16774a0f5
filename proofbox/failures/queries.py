"""Job and report entry points that read the failure tables from a given location."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from proofbox.failures import breaker, diagnosis, events, logs, reliability, triage
from proofbox.failures.triage import TRIAGE_SOURCES
from proofbox.functions.dates import today
from proofbox.sinks.folders import new_folder, write_table
from proofbox.sources.readers import read_source, read_sources


def _parse_valid_failures(envelopes: DataFrame) -> DataFrame:
    return events.filter_valid_failures(events.parse_failure_events(envelopes))


def _read_failures(spark: SparkSession, location: str) -> DataFrame:
    return _parse_valid_failures(read_source(spark, "envelopes", location))


def encode_failure_events(spark: SparkSession, location: str) -> DataFrame:
    """Preview the event envelope of every permanently failed task, without publishing it."""
    attempts = read_source(spark, "task_attempts", location)
    return events.encode_failure_events(events.filter_failed_attempts(attempts))


def publish_failure_events(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Overwrite the outbox with the envelopes of all failed tasks, and read them back."""
    envelopes = encode_failure_events(spark, location)
    return write_table(envelopes, output or new_folder(spark, "events"), "outbox")


def parse_failure_events(spark: SparkSession, location: str) -> DataFrame:
    """Parse task failure events from the event bus, and flag invalid payloads."""
    return events.parse_failure_events(read_source(spark, "envelopes", location))


def admit_first_per_day(spark: SparkSession, location: str) -> DataFrame:
    """Replay the circuit breaker to show which failures started a repair and which were refused."""
    return breaker.admit_first_per_day(_read_failures(spark, location))


def claim_ledger(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Show the circuit breaker claims that are active at a given time."""
    return breaker.claim_ledger(
        _read_failures(spark, location), as_of or datetime.now(UTC)
    )


def breaker_daily_report(spark: SparkSession, location: str) -> DataFrame:
    """Count failures and circuit breaker decisions per workflow and day."""
    return breaker.breaker_daily_report(_read_failures(spark, location))


def tail_logs(spark: SparkSession, location: str) -> DataFrame:
    """Reassemble every archived log, count its lines and keep the last 300."""
    return logs.tail_logs(read_source(spark, "log_lines", location))


def attach_logs(spark: SparkSession, location: str) -> DataFrame:
    """Look up each failed attempt's scheduler log, falling back to the archive."""
    envelopes, primary, archive = read_sources(spark, location, TRIAGE_SOURCES).values()
    return logs.attach_logs(_parse_valid_failures(envelopes), primary, archive)


def log_signatures(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate the log archive by message signature to find recurring messages."""
    return logs.log_signatures(read_source(spark, "log_lines", location))


def classify_failures(spark: SparkSession, location: str) -> DataFrame:
    """Diagnose every archived log from its last 300 lines."""
    tails = logs.get_log_tails(read_source(spark, "log_lines", location))
    return diagnosis.classify_failures(tails).drop("log_text")


def errors_before_tail(spark: SparkSession, location: str) -> DataFrame:
    """Find the archived logs that are misdiagnosed because only their last 300 lines are read."""
    return diagnosis.errors_before_tail(read_source(spark, "log_lines", location))


def triage_failures(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Diagnose each admitted failure, and queue it for repair or manual review."""
    return triage.run_triage(spark, location, output or new_folder(spark, "triage"))


def failure_impact(spark: SparkSession, location: str) -> DataFrame:
    """Count admitted failures per day and model, including failures in upstream models."""
    tables = read_sources(spark, location, TRIAGE_SOURCES)
    return triage.failure_impact(triage.triage_failures(*tables.values()))


def lost_failure_events(spark: SparkSession, location: str) -> DataFrame:
    """Find failed tasks for which the dispatcher received no valid failure event."""
    attempts, envelopes = read_sources(
        spark, location, ["task_attempts", "envelopes"]
    ).values()
    return reliability.find_lost_failure_events(
        attempts, _parse_valid_failures(envelopes)
    )


def task_reliability(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each task's first-attempt successes, retry successes, failures and run times."""
    return reliability.task_reliability(read_source(spark, "task_attempts", location))


def time_to_recovery(spark: SparkSession, location: str) -> DataFrame:
    """List each task's outages, their duration and whether a repair resolved them."""
    attempts, incidents = read_sources(
        spark, location, ["task_attempts", "incidents"]
    ).values()
    return reliability.time_to_recovery(attempts, incidents)


def workflow_freshness(
    spark: SparkSession, location: str, until: date | None = None
) -> DataFrame:
    """Report each workflow's daily freshness as the time since its last successful run."""
    attempts = read_source(spark, "task_attempts", location)
    return reliability.workflow_freshness(attempts, until or today())
