"""Test repair risk, outcomes and chains against hand-computed results."""

from proofbox.failures.events import parse_failure_events, filter_valid_failures
from proofbox.repairs import chains, descriptions, oversight
from tests.examples import envelope
from tests.support import at, raw_table, collect_sorted

FIXED_INCIDENT = {
    "error_type": "missing_column",
    "validation_passed": True,
    "merged": True,
    "retrigger_succeeded": True,
}


def create_incidents_df(spark, incidents):
    rows = [
        incident | {"incident_id": incident_id}
        for incident_id, incident in enumerate(incidents)
    ]
    return raw_table(spark, "incidents", rows)


def changed(spark, *file_changes):
    columns = ("incident_id", "added", "removed", "path")
    return raw_table(
        spark,
        "file_changes",
        [dict(zip(columns, change, strict=True)) for change in file_changes],
    )


def test_parent_incident_is_strictly_earlier_with_lowest_id(spark, either_size):
    history = [
        ("d", "10:01", "other", "first rerun"),
        ("d", "10:00", "nightly", "first rerun"),
        ("d", "10:01", "first rerun", "second rerun"),
        ("d", "10:02", "first rerun", None),
        ("d", "10:03", "second rerun", "second rerun"),
        ("e", "10:03", "first rerun", None),
    ]
    incidents = [
        {"dag_id": dag_id, "started_at": at(f"2024-06-01 {start_time}")}
        | {"run_id": run_id, "retrigger_run_id": retrigger_run_id}
        for dag_id, start_time, run_id, retrigger_run_id in history
    ]
    assert collect_sorted(
        chains.refix_chains(create_incidents_df(spark, incidents))
    ) == [
        (0, None, 0, 0, 2),
        (1, None, 1, 0, 3),
        (2, 1, 1, 1, 3),
        (3, 0, 0, 1, 2),
        (4, 2, 1, 2, 3),
        (5, None, 5, 0, 1),
    ]


def test_schema_context_excludes_header_rows(spark):
    entries = [
        ("a", 2, "id", None),
        ("a", 1, "id", "int"),
        ("a", 3, "# Key", ""),
        ("b", 1, "", ""),
    ]
    columns = ("table_name", "row_no", "col_name", "data_type")
    rows = [dict(zip(columns, entry, strict=True), incident_id=1) for entry in entries]
    assert collect_sorted(
        descriptions.schema_context(raw_table(spark, "described_columns", rows))
    ) == [
        (1, "a", 2, "id: int\nid: None"),
        (1, "b", 0, "(table has no columns / does not exist)"),
    ]


def test_repairs_are_reconciled_with_admitted_failures(spark):
    envelopes = [
        envelope(1, "2024-01-01 10:00", run_id="repaired"),
        envelope(2, "2024-01-01 11:00", run_id="held back"),
        envelope(3, "2024-01-01 12:00", run_id="reset by hand"),
        envelope(4, "2024-01-02 10:00", run_id="forgotten"),
    ]
    failures_df = filter_valid_failures(
        parse_failure_events(raw_table(spark, "envelopes", envelopes))
    )
    run_ids = ("repaired", "reset by hand", "unheard of")
    incidents_df = create_incidents_df(
        spark, [{"dag_id": "d", "task_id": "t", "run_id": run_id} for run_id in run_ids]
    )
    assert collect_sorted(
        oversight.launch_reconciliation(failures_df, incidents_df)
    ) == [
        ("d", "t", "forgotten", 1, 1, 0, "launch_lost"),
        ("d", "t", "reset by hand", 1, 0, 1, "breaker_bypassed"),
        ("d", "t", "unheard of", 0, 0, 1, "no_event"),
    ]


def test_code_repair_for_data_quality_failure_is_flagged_unsafe(spark):
    attempt = {"dag_id": "d", "task_id": "t", "run_id": "r", "try_number": 1}
    incidents_df = create_incidents_df(
        spark,
        [
            attempt | FIXED_INCIDENT,
            attempt,
            attempt | FIXED_INCIDENT | {"run_id": "no log"},
        ],
    )
    primary_logs_df = raw_table(
        spark, "primary_logs", [attempt | {"content": "Failure in test"}]
    )
    agreement_df = oversight.diagnosis_agreement(
        incidents_df, primary_logs_df, raw_table(spark, "log_lines", [])
    )
    assert collect_sorted(agreement_df) == [
        ("missing_column", "data_quality", 1, 1, True),
        (None, "data_quality", 1, 0, False),
    ]


def test_pass_rates_count_all_repairs_reaching_each_attempt(spark):
    retries_exhausted = FIXED_INCIDENT | {"validation_passed": False, "retry_count": 3}
    not_validated = FIXED_INCIDENT | {"validation_passed": None}
    incidents_df = create_incidents_df(
        spark,
        [
            FIXED_INCIDENT,
            FIXED_INCIDENT,
            FIXED_INCIDENT | {"retry_count": 1},
            retries_exhausted,
            not_validated,
            {},
        ],
    )
    assert collect_sorted(oversight.retry_budget(incidents_df)) == [
        ("missing_column", 1, 4, 2, 0.5),
        ("missing_column", 2, 2, 1, 0.5),
        ("missing_column", 3, 1, 0, 0.0),
    ]


def test_pass_rate_is_zero_when_validation_attempt_always_fails(spark):
    budget_df = oversight.retry_budget(
        create_incidents_df(spark, [FIXED_INCIDENT | {"retry_count": 2}] * 3)
    )
    assert collect_sorted(budget_df, "validations", "reached_count", "pass_rate") == [
        (1, 3, 0.0),
        (2, 3, 0.0),
        (3, 3, 1.0),
    ]
