"""Idempotent batch job that dispatches repair launches from failure event envelopes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proofbox.failures.breaker import ALREADY_CLAIMED, attempt_key, build_claims
from proofbox.failures.events import (
    DELIVERY_KEY,
    REQUIRED_FIELDS,
    filter_invalid_envelopes,
    unpack_envelopes,
    filter_valid_failures,
)
from proofbox.functions.dates import as_utc, in_period, utc_date
from proofbox.operators.frames import reusable
from proofbox.session import run_in_parallel
from proofbox.sinks.partitioned import (
    PartitionedLog,
    PartitionedState,
    collect_partitions,
)

CLAIM_KEY = ("attempt_key", "claimed_at", "event_id")

# Claim states.
HELD = "held"
EXPIRED = "expired"
RESET = "reset"


def _get_delivery_keys(claims: DataFrame) -> DataFrame:
    return claims.select("event_id", F.col("claimed_at").alias("ts"))


class Dispatcher:
    """Maintains five tables in ``folder``, partitioned by UTC day and read with partition pruning.

    ``ledger`` has one claim per task and day, and ``launches`` one record per claim for the repair
    runner. ``refusals`` has the deliveries blocked by an existing claim, ``rejects`` the invalid
    envelopes, and ``releases`` the deleted claims. Each delivery is processed once, so runs may
    cover overlapping time ranges and an interrupted run can safely be retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        claim_day = utc_date("claimed_at")
        arrival_day = utc_date("ts")
        self.ledger = PartitionedState(spark, f"{folder}/ledger", claim_day)
        self.launches = PartitionedLog(spark, f"{folder}/launches", claim_day)
        self.releases = PartitionedLog(spark, f"{folder}/releases", claim_day)
        self.refusals = PartitionedLog(spark, f"{folder}/refusals", arrival_day)
        self.rejects = PartitionedLog(spark, f"{folder}/rejects", arrival_day)

    def _insert_all(self, *inserts: tuple) -> None:
        run_in_parallel(
            self._spark, lambda insert: PartitionedLog.insert_absent(*insert), inserts
        )

    def run(
        self,
        envelopes: DataFrame,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> None:
        """Process envelopes that arrived between ``start`` (inclusive) and ``end`` (exclusive)."""
        events = reusable(
            unpack_envelopes(envelopes.filter(in_period("ts", start, end)))
        )
        failures = filter_valid_failures(events)
        days = collect_partitions(failures, F.col("failure_date"))
        candidate_refusals = failures.select(
            *DELIVERY_KEY,
            attempt_key(),
            *REQUIRED_FIELDS,
            F.lit(ALREADY_CLAIMED).alias("reason"),
        )
        claim_schema = build_claims(failures).schema

        processed_keys = _get_delivery_keys(
            self.launches.read(days, schema=claim_schema)
        ).unionByName(
            self.refusals.read(days, schema=candidate_refusals.schema).select(
                *DELIVERY_KEY
            )
        )
        candidate_claims = build_claims(
            failures.distinct().join(processed_keys, list(DELIVERY_KEY), "left_anti")
        )
        existing_claims = self.ledger.read(days, schema=claim_schema)
        new_claims = candidate_claims.join(existing_claims, "attempt_key", "left_anti")
        self.ledger.write(
            existing_claims.unionByName(new_claims), self.ledger.next_batch(days)
        )

        # Continue from the persisted ledger so that a retry also completes a run interrupted here.
        claims = self.ledger.read(days, schema=claim_schema)
        new_refusals = candidate_refusals.distinct().join(
            processed_keys.union(_get_delivery_keys(claims)),
            list(DELIVERY_KEY),
            "left_anti",
        )
        self._insert_all(
            (self.launches, claims, CLAIM_KEY),
            (self.refusals, new_refusals, DELIVERY_KEY),
            (self.rejects, filter_invalid_envelopes(events), DELIVERY_KEY),
        )

    def release_claims(self, as_of: datetime, reset_keys: DataFrame) -> None:
        """Delete claims that expired by ``as_of`` or whose ``attempt_key`` is in ``reset_keys``.

        After a reset, the key's next failure launches another repair that day. Only claims created
        before ``as_of`` are reset, so repeating the call preserves newer claims. Unknown keys are
        ignored, and launch records are always retained.
        """
        as_of_ts = F.lit(as_utc(as_of))
        reset_requests = reset_keys.select(
            "attempt_key", F.lit(True).alias("is_wanted")
        ).distinct()
        state = F.when(F.timestamp_seconds("expires_at") <= as_of_ts, EXPIRED).when(
            F.col("is_wanted") & (F.col("claimed_at") < as_of_ts), RESET
        )
        ledger = self.ledger.read()
        released_claims = reusable(
            ledger.join(reset_requests, "attempt_key", "left")
            .select(*ledger.columns, state.alias("claim_state"))
            .filter(F.isnotnull("claim_state"))
        )
        self._insert_all(
            (self.launches, released_claims.drop("claim_state"), CLAIM_KEY),
            (
                self.releases,
                released_claims.select(*CLAIM_KEY, "claim_state"),
                CLAIM_KEY,
            ),
        )
        days = collect_partitions(released_claims, self.ledger.layout)
        remaining_claims = self.ledger.read(days).join(
            released_claims, "attempt_key", "left_anti"
        )
        self.ledger.restate(remaining_claims, days, self.ledger.next_batch(days))

    def launch_history(self) -> DataFrame:
        """Return every launch with its claim state and sequence number per ``attempt_key``."""
        launches = self.launches.read()
        state = F.lit(HELD)
        if self.releases.exists():
            launches = launches.join(self.releases.read(), list(CLAIM_KEY), "left")
            state = F.coalesce("claim_state", state)
        key_window = Window.partitionBy("attempt_key").orderBy("claimed_at", "event_id")
        return launches.select(
            "attempt_key",
            F.row_number().over(key_window).alias("launch_no"),
            "claimed_at",
            "expires_at",
            "event_id",
            state.alias("claim_state"),
        )
