"""Streaming jobs for failure events: circuit breaking, diagnosis, bursts and response times.

Each function takes a stream of raw envelopes and a directory for its tables and checkpoint.
Invalid envelopes never fail a job.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofbox.failures.breaker import CLAIM_TTL_HOURS, DAILY_CLAIM_KEY
from proofbox.failures.diagnosis import diagnose_attempts
from proofbox.failures.events import (
    DELIVERY_KEY,
    REQUIRED_FIELDS,
    filter_invalid_envelopes,
    unpack_envelopes,
    filter_valid_failures,
)
from proofbox.failures.logs import TASK_ATTEMPT_KEY, stream_name
from proofbox.functions.columns import is_true
from proofbox.functions.dates import seconds_between, time_bucket, utc_date
from proofbox.operators.frames import union_all
from proofbox.operators.joins import lookup_join
from proofbox.sinks.partitioned import (
    PartitionedLog,
    PartitionedState,
    partition_by_bucket,
    create_partitioned_copy,
    collect_partitions,
)
from proofbox.streaming.dedupe import dedupe_within_watermark
from proofbox.streaming.job import StreamJob, computed_once

LOG_BUCKETS = 256


def _days_between(start: Column, end: Column) -> Column:
    """Generate one row per UTC ``day`` from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(utc_date(start), utc_date(end))).alias("day")


def _collect_day_partitions(df: DataFrame) -> set[str]:
    return collect_partitions(df, F.col("day"))


def _parse_failures(envelopes: DataFrame, *columns: str) -> DataFrame:
    return filter_valid_failures(unpack_envelopes(envelopes)).select(*columns)


def stream_first_per_day(
    envelopes: DataFrame,
    folder: str,
    ttl_hours: int = CLAIM_TTL_HOURS,
    clock: Column | None = None,
) -> StreamJob:
    """Append one failure per task and UTC day, acting as a streaming circuit breaker.

    A claim stays in streaming state for ``ttl_hours`` after it is made. Claim time comes from
    ``clock``, which defaults to the batch time, so late events are never dropped by the watermark.
    Events that arrive after the claim expires are deduplicated against that day's stored claims.
    """
    table = PartitionedLog(
        envelopes.sparkSession, f"{folder}/table", F.col("failure_date")
    )
    failures = _parse_failures(envelopes, *DAILY_CLAIM_KEY, *DELIVERY_KEY, "run_id")
    claims = dedupe_within_watermark(
        failures, DAILY_CLAIM_KEY, f"{ttl_hours} hours", clock
    )

    def store_batch(new_claims: DataFrame, batch_id: int) -> None:
        with computed_once(new_claims) as claim_count:
            if claim_count > 0 or batch_id == 0:
                table.insert_absent(new_claims, DAILY_CLAIM_KEY, batch_id)

    return StreamJob(folder, claims, "append", store_batch, table.read)


def stream_triage(
    envelopes: DataFrame,
    primary: DataFrame,
    archive: DataFrame,
    folder: str,
    buckets: int = LOG_BUCKETS,
) -> StreamJob:
    """Append one diagnosis per failed attempt and write invalid envelopes to ``folder/rejects``.

    The static logs are bucketed once, so each batch reads only the buckets for its attempts.
    """
    spark = envelopes.sparkSession
    partition_expr = partition_by_bucket(stream_name(), buckets)
    diagnoses = PartitionedLog(spark, f"{folder}/table", partition_expr)
    rejects = PartitionedLog(spark, f"{folder}/rejects", utc_date("ts"))
    primary_logs = create_partitioned_copy(
        primary, f"{folder}/primary_logs", partition_expr
    )
    archive_logs = create_partitioned_copy(
        archive, f"{folder}/log_lines", partition_by_bucket("stream_name", buckets)
    )

    def store_batch(events: DataFrame, batch_id: int) -> None:
        with computed_once(events):
            rejects.write(filter_invalid_envelopes(events), batch_id)
            attempts = (
                filter_valid_failures(events).select(*TASK_ATTEMPT_KEY).distinct()
            )
            partitions = collect_partitions(attempts, partition_expr)
            existing_diagnoses = diagnoses.read(partitions, batch_id, attempts.schema)
            new_diagnoses = diagnose_attempts(
                attempts.join(existing_diagnoses, list(TASK_ATTEMPT_KEY), "left_anti"),
                primary_logs.read(partitions, schema=primary.schema),
                archive_logs.read(partitions, schema=archive.schema),
            )
            diagnoses.write(new_diagnoses, batch_id)

    return StreamJob(
        folder, unpack_envelopes(envelopes), "append", store_batch, diagnoses.read
    )


def _sessionize_failures(failures: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize each DAG's failures into bursts, pre-aggregating by time bucket.

    The bucket width equals the session gap, so failures in one bucket always share a burst. The
    window runs over buckets, so its size is bounded by the time range even when failures spike.
    """
    bucket_stats = failures.groupBy(
        "dag_id", time_bucket("ts", gap_seconds).alias("cell"), "task_id"
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("deliveries"),
    )
    dag_window = Window.partitionBy("dag_id").orderBy("cell")
    is_within_gap = (
        seconds_between(F.lag("last_ts").over(dag_window), "first_ts") <= gap_seconds
    )
    bucket_to_burst = (
        bucket_stats.groupBy("dag_id", "cell")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        .withColumn("opens", F.when(~is_true(is_within_gap), F.col("first_ts")))
        .select("dag_id", "cell", F.max("opens").over(dag_window).alias("first_ts"))
    )
    return (
        bucket_stats.drop("first_ts")
        .join(bucket_to_burst, ["dag_id", "cell"])
        .groupBy("dag_id", "first_ts")
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.sum("deliveries").alias("deliveries"),
            F.count_distinct("task_id").alias("task_count"),
        )
    )


def stream_failure_bursts(
    envelopes: DataFrame, folder: str, gap_minutes: int = 30
) -> StreamJob:
    """Maintain each DAG's bursts: sessions of failures at most ``gap_minutes`` apart.

    A burst is stored in every day partition it spans. A late failure can merge two bursts, so each
    batch recomputes the affected DAGs' bursts, but only for days within one gap of a new failure.
    """
    spark = envelopes.sparkSession
    gap = F.lit(timedelta(minutes=gap_minutes))
    deliveries = PartitionedLog(spark, f"{folder}/deliveries", utc_date("ts"))
    table = PartitionedState(spark, f"{folder}/table", F.col("day"))
    ts = F.col("ts")
    first_ts = F.col("first_ts")
    last_ts = F.col("last_ts")

    def build_bursts_by_day(failures: DataFrame) -> DataFrame:
        return _sessionize_failures(failures, gap_minutes * 60).select(
            "*", _days_between(first_ts, last_ts)
        )

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            new_failures = deliveries.insert_absent(batch_df, DELIVERY_KEY, batch_id)
        affected_keys = new_failures.select(
            "dag_id", _days_between(ts - gap, ts + gap)
        ).distinct()
        affected_days = _collect_day_partitions(affected_keys)
        schema = build_bursts_by_day(new_failures).schema
        affected_bursts = (
            table.read(affected_days, batch_id, schema)
            .join(affected_keys, ["dag_id", "day"], "left_semi")
            .select("dag_id", first_ts, last_ts)
            .distinct()
            .select("*", _days_between(first_ts, last_ts))
        )
        with computed_once(affected_bursts):
            days = affected_days | _collect_day_partitions(affected_bursts)
            prior_failures = deliveries.read(
                days, batch_id, new_failures.schema
            ).withColumn("day", utc_date(ts))
            burst_failures = lookup_join(
                prior_failures, affected_bursts, ["dag_id", "day"], "inner"
            )
            burst_failures = burst_failures.filter(
                ts.between(first_ts, last_ts)
            ).select(*new_failures.columns)
            stored_bursts = table.read(days, batch_id, schema)
            unchanged_bursts = stored_bursts.join(
                affected_bursts, ["dag_id", "first_ts"], "left_anti"
            )
            table.write(
                build_bursts_by_day(burst_failures.union(new_failures)).unionByName(
                    unchanged_bursts
                ),
                batch_id,
            )

    def read_bursts() -> DataFrame:
        return table.read().filter(F.col("day") == utc_date(first_ts)).drop("day")

    failures = _parse_failures(envelopes, *DELIVERY_KEY, "dag_id", "task_id")
    return StreamJob(folder, failures, "append", store_batch, read_bursts)


def _join_repairs(
    failures: DataFrame, repairs: DataFrame, limit_seconds: int
) -> DataFrame:
    """Left join each failure to repairs of the same run that start within ``limit_seconds``."""
    # A repair can only match failures in its own time bucket or the previous one. Adding the bucket
    # to the join key avoids pairing events that are far apart.
    repair_bucket = time_bucket("started_at", limit_seconds)
    delay = seconds_between("ts", "started_at")
    matches = (
        lookup_join(
            failures.withColumn("cell", time_bucket("ts", limit_seconds)),
            repairs.withColumn(
                "cell", F.explode(F.array(repair_bucket - 1, repair_bucket))
            ),
            [*REQUIRED_FIELDS, "cell"],
            "inner",
        )
        .filter(delay.between(0, limit_seconds))
        .select(*DELIVERY_KEY, "incident_id", delay.alias("response_seconds"))
    )
    return failures.join(matches, list(DELIVERY_KEY), "left").select(
        *DELIVERY_KEY, "incident_id", *REQUIRED_FIELDS, "response_seconds"
    )


def stream_failure_response(
    envelopes: DataFrame, incidents: DataFrame, folder: str, limit_minutes: int = 15
) -> StreamJob:
    """Maintain a left join of failures to same-run repairs that start within ``limit_minutes``.

    Both sides are partitioned by day. Each batch recomputes only the days that contain its failures
    or could match its repairs, so arrival order and late data do not affect the result.
    """
    spark = envelopes.sparkSession
    max_delay = F.lit(timedelta(minutes=limit_minutes))
    ts, started_at = F.col("ts"), F.col("started_at")
    stored_failures = PartitionedLog(spark, f"{folder}/failures", utc_date(ts))
    stored_repairs = PartitionedLog(spark, f"{folder}/repairs", utc_date(started_at))
    table = PartitionedState(spark, f"{folder}/table", utc_date(ts))
    failures = _parse_failures(envelopes, *DELIVERY_KEY, *REQUIRED_FIELDS)
    repairs = incidents.select("incident_id", started_at, *REQUIRED_FIELDS)

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            batch_failures = batch_df.filter(ts.isNotNull()).select(*failures.columns)
            batch_repairs = batch_df.filter(started_at.isNotNull()).select(
                *repairs.columns
            )
            stored_failures.insert_absent(batch_failures, DELIVERY_KEY, batch_id)
            stored_repairs.insert_absent(batch_repairs, ["incident_id"], batch_id)
            day_expr = _days_between(
                F.coalesce(ts, started_at - max_delay), F.coalesce(ts, started_at)
            )
            affected_days = _collect_day_partitions(batch_df.select(day_expr))
        affected_failures = stored_failures.read(
            affected_days, batch_id + 1, failures.schema
        )
        repair_days = _collect_day_partitions(
            affected_failures.select(_days_between(ts, ts + max_delay))
        )
        candidate_repairs = stored_repairs.read(
            repair_days, batch_id + 1, repairs.schema
        )
        table.write(
            _join_repairs(affected_failures, candidate_repairs, limit_minutes * 60),
            batch_id,
        )

    return StreamJob(
        folder, union_all([failures, repairs]), "append", store_batch, table.read
    )
