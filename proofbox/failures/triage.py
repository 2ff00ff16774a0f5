"""Triage raw failure events into a repair queue and an escalation queue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.failures.breaker import DAILY_CLAIM_KEY, first_per_day
from proofbox.failures.diagnosis import with_diagnosis
from proofbox.failures.events import parse_failure_events, filter_valid_failures
from proofbox.functions.dates import in_period
from proofbox.models.lineage import MODELS, with_downstream
from proofbox.operators.frames import union_all
from proofbox.session import run_in_parallel
from proofbox.sinks.folders import materialize, write_table
from proofbox.sources.readers import read_sources

TRIAGE_SOURCES = ("envelopes", "primary_logs", "log_lines")

# Output folder for each route's queue.
QUEUES = {"fixable": "repair_queue", "not_fixable": "escalation_queue"}


def triage_failures(
    envelopes: DataFrame, primary_logs: DataFrame, archived_logs: DataFrame
) -> DataFrame:
    """Diagnose and route each failure that the circuit breaker admits.

    Failures without a log are classified as unknown and escalated for manual review.
    """
    admitted = first_per_day(filter_valid_failures(parse_failure_events(envelopes)))
    admitted = materialize(
        admitted.select(*DAILY_CLAIM_KEY, "event_id", "run_id", "try_number")
    )
    return with_diagnosis(admitted, primary_logs, archived_logs).select(
        *admitted.columns,
        "log_source",
        "error_type",
        "affected_model",
        "affected_column",
        F.when(F.col("is_fixable"), "fixable").otherwise("not_fixable").alias("route"),
    )


def failure_impact(triaged: DataFrame) -> DataFrame:
    """Count triaged failures per day and model, including failures in upstream models.

    This shows consumers when a table may be unreliable, wherever the failure originated.
    """
    failed_model = F.col("affected_model")
    impacted_models = F.coalesce(
        *[F.when(failed_model == name, F.lit(with_downstream(name))) for name in MODELS]
    )
    return (
        triaged.withColumn("model", F.explode(impacted_models))
        .groupBy("failure_date", "model")
        .agg(
            F.count_if(failed_model == F.col("model")).alias("own_failures"),
            F.count_if(failed_model != F.col("model")).alias("upstream_failures"),
            F.count_if(F.col("route") == "not_fixable").alias("needing_a_person"),
            F.count_distinct("dag_id").alias("workflow_count"),
        )
    )


def run_triage(
    spark: SparkSession,
    location: str,
    output: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Overwrite both queues under ``output``, then read back and return their rows.

    The queues cover the UTC dates in ``[start, end)``, or all dates by default. The circuit
    breaker evaluates each day independently, so envelopes outside that range are not read.
    """
    envelopes, primary_logs, archived_logs = read_sources(
        spark, location, TRIAGE_SOURCES
    ).values()
    period_envelopes = envelopes.filter(in_period("ts", start, end))
    routed = materialize(triage_failures(period_envelopes, primary_logs, archived_logs))

    def write_queue(route: str) -> DataFrame:
        return write_table(
            routed.filter(F.col("route") == route), output, QUEUES[route]
        )

    return union_all(run_in_parallel(spark, write_queue, QUEUES))
