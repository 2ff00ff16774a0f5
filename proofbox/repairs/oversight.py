"""Audits of the repair process: launch reconciliation, diagnosis agreement and retry usage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proofbox.failures.breaker import admit_first_per_day
from proofbox.failures.diagnosis import DATA_QUALITY, is_fixable, with_diagnosis
from proofbox.failures.events import REQUIRED_FIELDS
from proofbox.failures.logs import TASK_ATTEMPT_KEY
from proofbox.functions.columns import is_true
from proofbox.operators.frames import union_all


def launch_reconciliation(failures_df: DataFrame, incidents_df: DataFrame) -> DataFrame:
    """Return the task runs whose repair count differs from the number the circuit breaker admitted.

    The ``finding`` is "launch_lost" if an admitted failure started no repair, "breaker_bypassed"
    if a repair ran for a suppressed failure, and "no_event" if it ran without a failure event.
    """
    combined_df = union_all(
        [
            admit_first_per_day(failures_df).select(*REQUIRED_FIELDS, "started"),
            incidents_df.select(*REQUIRED_FIELDS, "incident_id"),
        ]
    )
    admitted_count = F.col("admitted_count")
    repair_count = F.col("repair_count")
    finding = (
        F.when(repair_count < admitted_count, "launch_lost")
        .when(F.col("deliveries") > 0, "breaker_bypassed")
        .otherwise("no_event")
    )
    return (
        combined_df.groupBy(*REQUIRED_FIELDS)
        .agg(
            F.count("started").alias("deliveries"),
            F.count_if("started").alias("admitted_count"),
            F.count("incident_id").alias("repair_count"),
        )
        .filter(repair_count != admitted_count)
        .withColumn("finding", finding)
    )


def diagnosis_agreement(
    incidents_df: DataFrame, primary_logs_df: DataFrame, archive_logs_df: DataFrame
) -> DataFrame:
    """Count the incidents that have a log, grouped by recorded and rule-based diagnosis.

    ``is_unsafe`` flags pairs where a code fix was attempted but the log shows a data quality error.
    """
    recorded_df = incidents_df.select(
        *TASK_ATTEMPT_KEY, "merged", F.col("error_type").alias("recorded_type")
    )
    return (
        with_diagnosis(recorded_df, primary_logs_df, archive_logs_df)
        .filter("log_source != 'none'")
        .groupBy("recorded_type", F.col("error_type").alias("rule_type"))
        .agg(
            F.count("*").alias("incident_count"),
            F.count_if("merged").alias("merged_count"),
        )
        .withColumn(
            "is_unsafe",
            is_fixable("recorded_type") & (F.col("rule_type") == DATA_QUALITY),
        )
    )


def retry_budget(incidents_df: DataFrame) -> DataFrame:
    """Count the repairs that reached and passed each validation attempt, per fixable error type.

    A high ``pass_rate`` on the final attempt suggests raising the retry limit.
    """
    passed = is_true("validation_passed")
    attempt_count = F.zeroifnull("retry_count").cast("bigint") + passed.cast("int")
    window = Window.partitionBy("error_type").orderBy(F.desc("made"))
    next_lower_count = F.lead("made", 1, 0).over(window)
    return (
        incidents_df.filter(is_fixable("error_type") & (attempt_count > 0))
        .groupBy("error_type", attempt_count.alias("made"))
        .agg(F.count("*").alias("stopped"), F.count_if(passed).alias("passed"))
        .withColumns(
            {"reached_count": F.sum("stopped").over(window), "after": next_lower_count}
        )
        .withColumn("validations", F.explode(F.sequence(F.col("after") + 1, "made")))
        .select(
            "error_type",
            "validations",
            "reached_count",
            F.expr("if(validations = made, passed, 0)").alias("passed_count"),
        )
        .withColumn("pass_rate", F.col("passed_count") / F.col("reached_count"))
    )
