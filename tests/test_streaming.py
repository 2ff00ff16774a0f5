"""Test streaming jobs with late and duplicate records, restarting the job for each run."""

from dataclasses import replace
from datetime import date, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from proofbox.cli import STREAMS
from proofbox.models.lineage import MODELS, resolve
from proofbox.sources.readers import read_source_stream
from proofbox.streaming import failures, sales
from proofbox.streaming.dedupe import pre_aggregate_duplicates
from tests.examples import (
    BLOCKED_TABLES,
    REVIEWS,
    SALES,
    create_source_dataframes,
    envelope,
    sale,
)
from tests.support import (
    Stopped,
    arrow_table,
    at,
    get_file_mtimes,
    raw_table,
    collect_sorted,
    settings,
)


class StreamingJobHarness:
    """Manage landing directories for raw files and recreate the streaming job for each run."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.file_numbers = count()
        self.output = str(folder / "output")

    def stream(self, table_name, rows=()):
        """Append any ``rows`` to the table as a new file and return a stream of that table."""
        (self.folder / table_name).mkdir(exist_ok=True)
        if rows:
            path = self.folder / table_name / f"{next(self.file_numbers)}.parquet"
            pq.write_table(arrow_table(table_name, rows), path)
        return read_source_stream(
            self.spark, table_name, str(self.folder / table_name), files_per_batch=1
        )

    def run(self, make_job, *inputs, **options):
        job = make_job(*inputs, self.output, **options)
        job.catch_up()
        return job.read()

    def stop_before_progress_is_saved(self, make_job, *inputs):
        job = make_job(*inputs, self.output)

        def write_batch_then_fail(batch_df, batch_id):
            job.store_batch(batch_df, batch_id)
            raise Stopped

        with pytest.raises(StreamingQueryException, match="Stopped"):
            replace(job, store_batch=write_batch_then_fail).catch_up()


@pytest.fixture
def landing(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamingJobHarness(spark, tmp_path)


@pytest.fixture
def model(spark):
    return lambda name: resolve(name, create_source_dataframes(spark, BLOCKED_TABLES))


def test_duplicates_are_pre_aggregated_before_shuffle(spark):
    df = spark.range(0, 3000, 1, 3).select(
        F.nullif(F.col("id") % 2, F.lit(0)).alias("key")
    )
    assert (
        collect_sorted(pre_aggregate_duplicates(df))
        == [(1, 500)] * 3 + [(None, 500)] * 3
    )


def test_streaming_fact_sales_matches_batch_after_crash(landing, model):
    dimensions = model("silver_customers"), model("silver_franchises")
    initial_stream = landing.stream("sales_transactions", SALES[:4])
    landing.stop_before_progress_is_saved(
        sales.stream_fact_sales, initial_stream, *dimensions
    )
    resumed_stream = landing.stream("sales_transactions", SALES[4:])
    actual_df = landing.run(sales.stream_fact_sales, resumed_stream, *dimensions)
    assert collect_sorted(actual_df) == collect_sorted(model("gold_fact_sales"))


def test_revenue_ignores_duplicates_and_includes_late_records(landing):
    old_sale = sale(1, 1, 10, "2020-01-01", "Bun", 2, 5, 10)
    new_sale = sale(2, 1, 10, "2024-06-01", "Bun", 1, 5, None)
    landing.run(
        sales.stream_franchise_revenue,
        landing.stream("sales_transactions", [old_sale, new_sale]),
    )
    late_sales = [
        old_sale | {"product": " Bun "},
        old_sale | {"totalprice": 11},
        old_sale | {"datetime": None},
    ]
    stream = landing.stream("sales_transactions", late_sales)
    assert collect_sorted(landing.run(sales.stream_franchise_revenue, stream)) == [
        (10, date(2020, 1, 1), 2, 4, 21, 1),
        (10, date(2024, 6, 1), 1, 1, 0, 0),
    ]


def test_order_is_counted_once_across_batches_and_crash_recovery(landing):
    paid_sale = sale(1, 1, 10, "2024-06-01", "Bun", 1, 40, 40)
    free_sale = sale(1, 2, 10, None, "Bun", 1, 0, None)
    landing.run(
        sales.stream_customer_ltv,
        landing.stream("sales_transactions", [paid_sale, free_sale]),
    )
    late_sales = [paid_sale, sale(2, 1, 10, "2020-01-01", "Bun", 1, 1, 1)]
    stream = landing.stream("sales_transactions", late_sales)
    landing.stop_before_progress_is_saved(sales.stream_customer_ltv, stream)
    assert collect_sorted(landing.run(sales.stream_customer_ltv, stream)) == [
        (1, date(2020, 1, 1), date(2024, 6, 1), 2, 81, "Medium Value"),
        (2, None, None, 1, None, "Low Value"),
    ]


def test_streaming_review_sentiment_always_includes_all_franchises(landing, model):
    for reviews in (REVIEWS[:2], REVIEWS[5:], REVIEWS[2:5]):
        stream = landing.stream("media_customer_reviews", reviews)
        actual_df = landing.run(
            sales.stream_review_sentiment, stream, model("silver_franchises")
        )
        assert actual_df.count() == 5
    assert collect_sorted(actual_df) == collect_sorted(model("gold_review_sentiment"))


def test_quality_monitor_detects_duplicates_across_batches(landing, model, either_size):
    dimensions = model("silver_customers"), model("silver_franchises")
    valid_sale = sale(1, 1, 10, "2024-06-01", "Bun", 1, 1, 1)
    orphan_sale = sale(2, 99, 77, "2024-06-02", "Bun", 1, 1, 1)
    for rows in (
        [valid_sale, {}],
        [valid_sale, orphan_sale, orphan_sale | {"transactionid": 3}],
    ):
        stream = landing.stream("sales_transactions", rows)
        report_df = landing.run(sales.stream_quality_monitor, stream, *dimensions)
    assert collect_sorted(report_df) == [
        (date(2024, 6, 1), 2, 0, 0, 0, 1, True),
        (date(2024, 6, 2), 2, 0, 2, 2, 0, True),
        (None, 1, 1, 0, 0, 0, False),
    ]


def test_claims_expire_without_readmitting_same_day_failures(landing):
    # Use the event ID as the circuit breaker's processing time, in hours since the epoch.
    clock = F.timestamp_seconds(F.col("event_id") * 3600)

    def process_events(*envelopes):
        stream = landing.stream("envelopes", envelopes)
        job = failures.stream_first_per_day(stream, landing.output, clock=clock)
        query = job.start(availableNow=True)
        query.awaitTermination()
        active_claim_count = query.lastProgress["stateOperators"][0]["numRowsTotal"]
        return active_claim_count, [
            event_id for (event_id,) in collect_sorted(job.read(), "event_id")
        ]

    invalid_event = envelope(2, "2024-01-01 10:00", dag_id=None)
    assert process_events(envelope(1, "2024-01-01 10:00"), invalid_event) == (1, [1])
    day_boundary_events = envelope(47, "2024-01-01 23:59"), envelope(
        48, "2024-01-02 00:01"
    )
    assert process_events(*day_boundary_events) == (2, [1, 48])
    assert process_events(envelope(500, "2024-01-22 00:00")) == (1, [1, 48, 500])
    late_events = envelope(501, "2024-01-01 11:00"), envelope(502, "2023-01-01")
    assert process_events(*late_events) == (3, [1, 48, 500, 502])


def test_triage_diagnoses_each_attempt_once_and_quarantines_invalid_envelopes(
    spark, landing
):
    attempt = {"dag_id": "d", "task_id": "t", "run_id": "r", "try_number": 1}
    primary_logs_df = raw_table(
        spark, "primary_logs", [attempt | {"content": "Compilation Error"}]
    )
    archived_logs_df = raw_table(spark, "log_lines", [])
    for envelopes in (
        [envelope(1, "2024-01-01"), envelope(2, "2024-01-01", dag_id=7)],
        [envelope(1, "2024-03-01"), envelope(3, "2023-01-01", try_number=2)],
    ):
        stream = landing.stream("envelopes", envelopes)
        diagnoses_df = landing.run(
            failures.stream_triage, stream, primary_logs_df, archived_logs_df
        )
    assert collect_sorted(diagnoses_df, "try_number", "log_source", "error_type") == [
        (1, "primary", "compile_error"),
        (2, "none", "unknown"),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{landing.output}/rejects"), "event_id"
    ) == [(2,)]


def test_late_failure_merges_two_bursts(landing):
    initial_events = [
        envelope(1, "2024-01-01 23:30"),
        envelope(2, "2024-01-02 00:30"),
        envelope(3, "2024-01-02 01:00:00.000001"),
        envelope(4, "2024-01-02 00:00", dag_id="e"),
    ]
    bursts_df = landing.run(
        failures.stream_failure_bursts, landing.stream("envelopes", initial_events)
    )
    assert bursts_df.count() == 4
    late_events = [initial_events[0], envelope(5, "2024-01-02 00:00", task_id="other")]
    bursts_df = landing.run(
        failures.stream_failure_bursts, landing.stream("envelopes", late_events)
    )
    assert collect_sorted(bursts_df) == [
        ("d", at("2024-01-01 23:30"), at("2024-01-02 00:30"), 3, 2),
        ("d", at("2024-01-02 01:00:00.000001"), at("2024-01-02 01:00:00.000001"), 1, 1),
        ("e", at("2024-01-02"), at("2024-01-02"), 1, 1),
    ]


def test_failures_and_repairs_match_regardless_of_arrival_order(landing):
    def make_repair(incident_id, start_time, run_id):
        started_at = at(f"2024-01-01 {start_time}")
        return dict(
            incident_id=incident_id,
            started_at=started_at,
            dag_id="d",
            task_id="t",
            run_id=run_id,
        )

    def process_events(envelopes, repairs):
        streams = landing.stream("envelopes", envelopes), landing.stream(
            "incidents", repairs
        )
        matches_df = landing.run(failures.stream_failure_response, *streams)
        return collect_sorted(matches_df, "event_id", "incident_id", "response_seconds")

    first, second, third = (
        envelope(n, "2024-01-01 10:10", run_id=f"r{n}") for n in (1, 2, 3)
    )
    assert process_events([first], [make_repair(20, "10:10:00.5", "r2")]) == [
        (1, None, None)
    ]
    repairs = [
        make_repair(10, "10:10", "r1"),
        make_repair(11, "10:25", "r1"),
        make_repair(30, "10:09:59.999999", "r3"),
        make_repair(31, "10:25:00.000001", "r3"),
    ]
    assert process_events([first, second, third], repairs) == [
        (1, 10, 0.0),
        (1, 11, 900.0),
        (2, 20, 0.5),
        (3, None, None),
    ]


def test_failure_burst_matches_late_repair_from_next_day(landing):
    burst_events = [envelope(event_id, "2024-01-01 23:55") for event_id in range(50)]
    repair = {
        "dag_id": "d",
        "task_id": "t",
        "run_id": "r",
        "started_at": at("2024-01-02 00:05"),
    }
    unrelated_repair = repair | {"incident_id": 9, "run_id": "other"}
    for envelopes, repairs in (
        (burst_events, [unrelated_repair]),
        ([], [repair | {"incident_id": 10}]),
    ):
        streams = landing.stream("envelopes", envelopes), landing.stream(
            "incidents", repairs
        )
        matches_df = landing.run(failures.stream_failure_response, *streams)
    assert collect_sorted(matches_df, "event_id", "incident_id") == [
        (n, 10) for n in range(50)
    ]


def make_daily_records(day_offset):
    """Return one sale and one failure with a customer, run and ID range unique to the day."""
    timestamp = f"{date(2024, 1, 1) + timedelta(days=day_offset)} 12:00"
    return {
        "sales_transactions": [
            sale(day_offset << 20, 1_000 + day_offset, 10, timestamp, "Bun", 1, 5, 5)
        ],
        "envelopes": [envelope(day_offset, timestamp, run_id=f"r{day_offset}")],
    }


@pytest.mark.parametrize(
    ("name", "earlier_batches"),
    [
        ("first_per_day", 30),
        *[
            (name, 1)
            for name in ("franchise_revenue", "customer_ltv", "quality_monitor")
        ],
        *[(name, 1) for name in ("triage", "failure_bursts", "failure_response")],
    ],
)
def test_batch_does_not_read_or_rewrite_unaffected_partitions(
    spark, landing, model, name, earlier_batches
):
    make_job, streaming_tables, static_tables = STREAMS[name]
    static_dfs = [
        model(table) if table in MODELS else raw_table(spark, table, [])
        for table in static_tables
    ]

    def land_daily_records(day_offset):
        return [
            landing.stream(table, make_daily_records(day_offset).get(table))
            for table in streaming_tables
        ]

    for day_offset in range(earlier_batches):
        streams = land_daily_records(day_offset)
    landing.run(make_job, *streams, *static_dfs)

    # Temporarily corrupt all existing partition files so the next batch fails if it reads any.
    original_contents = {
        path: path.read_bytes()
        for path in get_file_mtimes(landing.output)
        if "/part=" in str(path)
    }
    for path in original_contents:
        path.write_bytes(b"corrupted for this test")
    corrupted_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(landing.output).items()
        if path in original_contents
    }
    job = make_job(*land_daily_records(earlier_batches), *static_dfs, landing.output)
    job.catch_up()
    assert (
        corrupted_mtimes
        and corrupted_mtimes.items() <= get_file_mtimes(landing.output).items()
    )
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert job.read().count() == earlier_batches + 1
