"""Task reliability metrics computed from the scheduler's attempt history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proofbox.failures.events import REQUIRED_FIELDS, filter_failed_attempts
from proofbox.functions.dates import seconds_between, utc_date, utc_midnight
from proofbox.operators.frames import reusable
from proofbox.operators.joins import lookup_join
from proofbox.operators.ranking import exact_percentiles
from proofbox.operators.running import min_before

TASK_KEY = ("dag_id", "task_id")


def find_lost_failure_events(attempts: DataFrame, failures: DataFrame) -> DataFrame:
    """Return failed attempts that have no valid failure event for the same task run.

    The join key excludes try number and time, since events may omit the try number or arrive late.
    """
    failed_attempts = filter_failed_attempts(attempts).select(
        "attempt_id", *REQUIRED_FIELDS, "try_number", "ended_at"
    )
    event_keys = failures.select(*REQUIRED_FIELDS).distinct()
    return lookup_join(
        failed_attempts, event_keys, REQUIRED_FIELDS, "left_anti"
    ).select(*failed_attempts.columns)


def task_reliability(attempts: DataFrame) -> DataFrame:
    """Return run outcome counts and the exact median and p95 success duration for each task.

    A run's outcome is the state of its highest-numbered attempt. Success takes precedence in a tie.
    """
    succeeded = F.col("state") == "success"
    try_number = F.col("try_number")
    last_try = F.max(try_number)
    runs = attempts.groupBy(*TASK_KEY, "run_id").agg(
        (last_try > 1).alias("retried"),
        last_try.eqNullSafe(F.max(F.when(succeeded, try_number))).alias("passed"),
        last_try.eqNullSafe(
            F.max(F.when(F.col("state") == "failed", try_number))
        ).alias("failed"),
    )
    passed = F.col("passed")
    retried = F.col("retried")
    outcomes = runs.groupBy(*TASK_KEY).agg(
        F.count("*").alias("run_count"),
        F.count_if(passed & ~retried).alias("passed_first"),
        F.count_if(passed & retried).alias("passed_on_retry"),
        F.count_if(F.col("failed") & ~passed).alias("failed_runs"),
    )
    durations = attempts.filter(succeeded).select(
        *TASK_KEY, seconds_between("started_at", "ended_at").alias("seconds")
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95}
    duration_stats = exact_percentiles(durations, TASK_KEY, "seconds", percentiles)
    return outcomes.join(duration_stats, list(TASK_KEY), "left")


def time_to_recovery(attempts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return one row per outage (consecutive failures of a task) with its recovery time.

    ``self_healed`` is true if the next success belongs to a rerun triggered by an automatic repair.
    """
    finished = attempts.filter(
        F.col("state").isin("failed", "success") & F.isnotnull("ended_at")
    )
    success = F.when(
        F.col("state") == "success", F.struct("ended_at", "attempt_id", "run_id")
    )
    # In descending time order, the minimum success over preceding rows is the next success in time.
    with_recovery = min_before(
        finished.select(*TASK_KEY, "ended_at", "attempt_id", "run_id", "state"),
        TASK_KEY,
        [F.desc("ended_at"), F.desc("attempt_id")],
        success,
        "recovery",
    )
    outages = (
        filter_failed_attempts(with_recovery)
        .groupBy(*TASK_KEY, "recovery")
        .agg(
            F.min(F.struct("ended_at", "attempt_id")).alias("onset"),
            F.count("*").alias("failure_count"),
        )
        .withColumn("retrigger_run_id", F.col("recovery.run_id"))
    )
    rerun_key = ["dag_id", "retrigger_run_id"]
    reruns = incidents.select(*rerun_key).distinct().withColumn("is_rerun", F.lit(True))
    return lookup_join(reusable(outages), reruns, rerun_key).select(
        F.col("onset.attempt_id").alias("first_attempt_id"),
        *TASK_KEY,
        F.col("onset.ended_at").alias("failed_at"),
        "failure_count",
        F.col("recovery.ended_at").alias("recovered_at"),
        seconds_between("onset.ended_at", "recovery.ended_at").alias("seconds_down"),
        F.isnotnull("is_rerun").alias("self_healed"),
    )


def workflow_freshness(attempts: DataFrame, until: date) -> DataFrame:
    """Return staleness per workflow and UTC day, from its first finished run through ``until``.

    A run passes if every task's final attempt succeeded, and is dated by its latest end time.
    ``hours_stale`` is the time from the latest passed run to the end of the day. Days without
    runs are included, since a build blocked by its gate never starts.
    """
    try_number = F.col("try_number")
    run_date = F.col("run_date")
    last_successful_try = F.max(F.when(F.col("state") == "success", try_number))
    daily_runs = (
        attempts.groupBy(*TASK_KEY, "run_id")
        .agg(
            last_successful_try.eqNullSafe(F.max(try_number)).alias("passed"),
            F.max("ended_at").alias("ended_at"),
        )
        .groupBy("dag_id", "run_id")
        .agg(F.bool_and("passed").alias("passed"), F.max("ended_at").alias("ended_at"))
        .groupBy("dag_id", utc_date("ended_at").alias("run_date"))
        .agg(
            F.count("*").alias("run_count"),
            F.count_if("passed").alias("passed_runs"),
            F.max(F.when(F.col("passed"), F.col("ended_at"))).alias("passed_at"),
        )
        .filter(run_date <= until)
    )
    # Each window partition has at most one row per day, even for the busiest workflow.
    dag_window = Window.partitionBy("dag_id").orderBy(run_date)
    fill_end_date = F.coalesce(
        F.date_sub(F.lead(run_date).over(dag_window), 1), F.lit(until)
    )
    has_runs = F.col("report_date") == run_date
    day_end = utc_midnight(F.date_add("report_date", 1))
    return (
        daily_runs.withColumns(
            {
                "last_passed_at": F.max("passed_at").over(dag_window),
                "through": fill_end_date,
            }
        )
        .withColumn("report_date", F.explode(F.sequence(run_date, "through")))
        .select(
            "dag_id",
            "report_date",
            F.when(has_runs, F.col("run_count")).otherwise(0).alias("run_count"),
            F.when(has_runs, F.col("passed_runs")).otherwise(0).alias("passed_runs"),
            "last_passed_at",
            (seconds_between("last_passed_at", day_end) / 3600).alias("hours_stale"),
        )
    )
