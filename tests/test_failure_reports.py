"""Tests for failure and repair reports, using synthetic rows and hand-computed expected results."""

from datetime import date, timedelta

import pytest

from proofbox.failures import queries as failures
from proofbox.repairs import queries as repairs
from tests.examples import envelope
from tests.support import at, collect_sorted, write_tables

DAY, START = date(2024, 1, 1), at("2024-01-01")
TASK_ATTEMPT = {
    "dag_id": "d",
    "task_id": "t",
    "run_id": "r",
    "try_number": 1,
    "started_at": START,
}
VALIDATED_INCIDENT = {"error_type": "compile_error", "validation_passed": True}
FIXED_INCIDENT = VALIDATED_INCIDENT | {"merged": True, "retrigger_succeeded": True}


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **tables: collect_sorted(
        query(spark, write_tables(tmp_path, tables))
    )


def make_rows_with_ids(id_column, *rows):
    return [
        TASK_ATTEMPT | row | {id_column: row_id}
        for row_id, row in enumerate(rows, start=1)
    ]


def make_end_time_field(seconds):
    return {"ended_at": START + timedelta(seconds=seconds)}


def rows_to_dicts(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def make_described_columns(*rows):
    return rows_to_dicts("incident_id table_name row_no col_name data_type", *rows)


def test_task_reliability_uses_latest_attempt_and_prefers_success_on_ties(report):
    attempts = make_rows_with_ids(
        "attempt_id",
        {"run_id": "a", "state": "success"} | make_end_time_field(1.5),
        {"run_id": "b", "state": "up_for_retry"},
        {"run_id": "b", "state": "failed", "try_number": 2},
        {"run_id": "b", "state": "success", "try_number": 2} | make_end_time_field(9),
        {"run_id": "c", "state": "failed"},
        {"run_id": "c"},
        {"task_id": "u", "state": "Success"},
    )
    assert report(failures.task_reliability, task_attempts=attempts) == [
        ("d", "t", 3, 1, 1, 1, 1.5, 9.0),
        ("d", "u", 1, 0, 0, 0, None, None),
    ]


def test_lost_failure_events_reports_failed_runs_without_valid_event(report):
    failed = [
        {"run_id": run, "state": "failed"} for run in ("heard", "foreign", "broken")
    ]
    attempts = make_rows_with_ids(
        "attempt_id", *failed, {"run_id": "waiting", "state": "up_for_retry"}
    )
    envelopes = [
        envelope(1, "2030-01-01", run_id="heard", try_number=9),
        envelope(2, "2024-01-01", run_id="foreign") | {"source": "other"},
        envelope(3, "2024-01-01", run_id="broken", task_id=None),
    ]
    assert report(
        failures.lost_failure_events, task_attempts=attempts, envelopes=envelopes
    ) == [
        (2, "d", "t", "foreign", 1, None),
        (3, "d", "t", "broken", 1, None),
    ]


def test_breaker_daily_report_counts_event_on_each_delivery_date(report):
    envelopes = [
        envelope(1, "2024-01-01"),
        envelope(1, "2024-01-01"),
        envelope(1, "2024-01-02"),
    ]
    envelopes += [
        envelope(2, "2024-01-01 23:59", task_id="u"),
        envelope(3, "2024-01-01", dag_id=1),
    ]
    assert report(failures.breaker_daily_report, envelopes=envelopes) == [
        ("d", DAY, 3, 2, 1, 2, 1, START, at("2024-01-01 23:59")),
        ("d", date(2024, 1, 2), 1, 1, 1, 1, 0, at("2024-01-02"), at("2024-01-02")),
    ]


def test_log_signatures_strip_timestamps_and_mask_numbers(report):
    lines = rows_to_dicts(
        "stream_name line_no message",
        *[
            ("a", 10, "[1]  took 25 ms"),
            ("a", 10, "[1]  took 25 ms"),
            ("a", 9, "took 3 ms"),
        ],
        *[("B", 11, "[2] took 7 ms"), ("a", 1, "[open 1"), ("a", 2, "[3] ")],
    )
    assert report(failures.log_signatures, log_lines=lines) == [
        ("", 1, 1, "a", 2),
        ("[open #", 1, 1, "a", 1),
        ("took # ms", 3, 2, "B", 11),
    ]


def test_schema_drift_compares_against_previous_non_empty_schema(report):
    incidents = make_rows_with_ids("incident_id", {}, {}, {}, {"dag_id": "other"})
    columns = make_described_columns(
        *[
            (1, "t", 1, "Same", None),
            (1, "t", 2, "old", "int"),
            (1, "t", 3, "n", "int"),
        ],
        *[
            (2, "t", 1, "# heading", ""),
            (4, "t", 1, "x", "int"),
            (9, "t", 1, "y", "int"),
        ],
        *[(3, "t", 1, "same", None), (3, "t", 2, "new", "int")],
        *[(3, "t", 3, "n", "bigint"), (3, "t", 4, "N", "int")],
    )
    assert report(
        repairs.schema_drift, incidents=incidents, described_columns=columns
    ) == [
        (3, "t", "n", "d", 1, "retyped", "int", "bigint"),
        (3, "t", "new", "d", 1, "added", None, "int"),
        (3, "t", "old", "d", 1, "dropped", "int", None),
    ]


def test_rename_candidates_break_distance_ties_by_table_and_row(report):
    tables = {
        "incidents": make_rows_with_ids("incident_id", {}, {}, {"run_id": "no log"}),
        "primary_logs": [
            TASK_ATTEMPT | {"content": "UNRESOLVED_COLUMN with name `Price`"}
        ],
        "described_columns": make_described_columns(
            *[
                (1, "b", 1, "prices", "int"),
                (1, "a", 3, "prize", ""),
                (1, "a", 2, "PRIDE", None),
            ],
            *[
                (1, "a", 1, "#price", ""),
                (2, "a", 1, "", None),
                (3, "a", 1, "price", "int"),
            ],
        ),
    }
    assert report(repairs.rename_candidates, **tables) == [
        (1, "Price", "a", "PRIDE", 1)
    ]
