"""Circuit breaker that allows one automatic repair per task per UTC day to prevent repair loops.

The transformations take the output of ``filter_valid_failures``. The day is derived from each
event's arrival time, so replaying history reproduces the original decisions.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.failures.events import DELIVERY_KEY, PAYLOAD_FIELDS, REQUIRED_FIELDS
from proofbox.functions.dates import as_utc
from proofbox.operators.dedupe import dedupe_by_key, flag_first

DAILY_CLAIM_KEY = ("dag_id", "task_id", "failure_date")
ARRIVAL_ORDER = ("ts", "event_id")

# Claim retention period, and the reason code for failures refused because a claim already exists.
CLAIM_TTL_HOURS = 48
ALREADY_CLAIMED = "circuit_breaker_already_claimed"


def attempt_key() -> Column:
    """Build the ledger key for a task and day: ``dag#task#yyyy-mm-dd``."""
    return F.concat_ws("#", *DAILY_CLAIM_KEY).alias("attempt_key")


def _expires_at(claimed_at_col: str, ttl_hours: int) -> Column:
    return (F.unix_seconds(claimed_at_col) + ttl_hours * 3600).alias("expires_at")


def first_per_day(failures: DataFrame) -> DataFrame:
    """Return the earliest failure per task and day, which is the one that triggers a repair."""
    return dedupe_by_key(failures, DAILY_CLAIM_KEY, ARRIVAL_ORDER)


def admit_first_per_day(failures: DataFrame) -> DataFrame:
    """Flag whether each failure ``started`` a repair, adding a ``reason`` if it was refused."""
    deliveries = failures.select(*DELIVERY_KEY, *REQUIRED_FIELDS, "failure_date")
    flagged = flag_first(deliveries, DAILY_CLAIM_KEY, "started", ARRIVAL_ORDER)
    return flagged.withColumn("reason", F.when(~F.col("started"), ALREADY_CLAIMED))


def build_claims(failures: DataFrame, ttl_hours: int = CLAIM_TTL_HOURS) -> DataFrame:
    """Build one ledger entry per task and day from the earliest failure, including its payload."""
    keyed = failures.select(attempt_key(), *DELIVERY_KEY, *PAYLOAD_FIELDS)
    return dedupe_by_key(keyed, ["attempt_key"], ARRIVAL_ORDER).select(
        "attempt_key",
        F.col("ts").alias("claimed_at"),
        _expires_at("ts", ttl_hours),
        "event_id",
        *PAYLOAD_FIELDS,
    )


def claim_ledger(
    failures: DataFrame, as_of: datetime, ttl_hours: int = CLAIM_TTL_HOURS
) -> DataFrame:
    """Return the claims active at ``as_of``, with their expiry in epoch seconds.

    The TTL only controls ledger cleanup: a task can be claimed again after midnight, even while
    the previous day's claim is still active.
    """
    as_of_ts = F.lit(as_utc(as_of))
    # Active claims were created within the TTL. Look back one more day to check that no earlier
    # failure occurred on the same day.
    lookback_start = as_of_ts - F.make_dt_interval(F.lit(1), F.lit(ttl_hours))
    return (
        failures.filter(F.col("ts").between(lookback_start, as_of_ts))
        .groupBy(attempt_key())
        .agg(F.min("ts").alias("claimed_at"))
        .select("*", _expires_at("claimed_at", ttl_hours))
        .filter(F.timestamp_seconds("expires_at") > as_of_ts)
    )


def breaker_daily_report(failures: DataFrame) -> DataFrame:
    """Count failure deliveries, started repairs and refusals per workflow and day."""
    delivery_count = F.count("*")
    started_count = F.count_distinct("task_id")
    return failures.groupBy("dag_id", "failure_date").agg(
        delivery_count.alias("deliveries"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_distinct("run_id").alias("failed_runs"),
        started_count.alias("started_count"),
        (delivery_count - started_count).alias("refused_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
