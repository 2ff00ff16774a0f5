"""Tests for events, the circuit breaker, logs and triage, with hand-computed expected results.

All payloads, logs and language model responses, including malformed ones, are synthetic.
"""

import itertools
import json
import re
from datetime import date

import pytest

from proofbox.failures import breaker, diagnosis, events, logs, queries, reliability
from proofbox.failures.dispatcher import Dispatcher
from proofbox.failures.language_model import diagnose_with_language_model
from proofbox.failures.triage import failure_impact, run_triage
from proofbox.operators.frames import from_records
from proofbox.sinks.folders import SUCCESS_MARKER_OPTION
from proofbox.sinks.partitioned import PartitionedLog, PartitionedState
from tests.examples import envelope
from tests.support import (
    Stopped,
    at,
    raw_table,
    collect_sorted,
    settings,
    stopping_at,
    write_tables,
)

DEFAULT_TASK_ATTEMPT = {"dag_id": "d", "task_id": "t", "run_id": "r", "try_number": 1}
ID_FIELDS_JSON = '"dag_id": "d", "task_id": "t", "run_id": "r"'
INVALID_PARSE_RESULT = (None, None, None, None, None, False)

MIDNIGHT_BOUNDARY_ENVELOPES = [
    envelope(5, "2024-01-01 10:00"),
    envelope(5, "2024-01-01 10:00"),
    envelope(6, "2024-01-01 10:00"),
    envelope(2, "2024-01-01 23:59"),
    envelope(3, "2024-01-02 00:01"),
    envelope(4, "2024-01-01 12:00", task_id="other"),
    envelope(1, "2024-01-01 09:00", run_id=None),
]


def parse_valid_failures(spark, envelopes):
    parsed_df = events.parse_failure_events(raw_table(spark, "envelopes", envelopes))
    return events.filter_valid_failures(parsed_df)


def test_parse_failure_events_validates_payloads_strictly(spark):
    cases = {
        f"{{{ID_FIELDS_JSON}}}": ("d", "t", "r", 1, "", True),
        f' {{"try_number": -3, "log_url": "u", {ID_FIELDS_JSON}}}\n': (
            "d",
            "t",
            "r",
            -3,
            "u",
            True,
        ),
        f'{{{ID_FIELDS_JSON}, "try_number": "2", "log_url": 7}}': (
            "d",
            "t",
            "r",
            1,
            "",
            True,
        ),
        f'{{{ID_FIELDS_JSON}, "try_number": 2.0, "log_url": {{"a": 1}}}}': (
            "d",
            "t",
            "r",
            1,
            "",
            True,
        ),
        f'{{{ID_FIELDS_JSON}, "try_number": 2e0}}': ("d", "t", "r", 1, "", True),
        f'{{{ID_FIELDS_JSON}, "try_number": true}}': ("d", "t", "r", 1, "", True),
        f'{{{ID_FIELDS_JSON}, "try_number": 2147483647}}': (
            "d",
            "t",
            "r",
            2147483647,
            "",
            True,
        ),
        f'{{{ID_FIELDS_JSON}, "try_number": 2147483648}}': ("d", "t", "r", 1, "", True),
        f'{{"x": {{"dag_id": 1, "dag_id": 2}}, {ID_FIELDS_JSON}}}': (
            "d",
            "t",
            "r",
            1,
            "",
            True,
        ),
        '{"dag_id": " \\u00e9", "task_id": "", "run_id": "null"}': (
            " é",
            "",
            "null",
            1,
            "",
            True,
        ),
        '{"dag_id": 7, "task_id": "t", "run_id": "r"}': INVALID_PARSE_RESULT,
        '{"DAG_ID": "d", "task_id": "t", "run_id": "r"}': INVALID_PARSE_RESULT,
        f"{{{ID_FIELDS_JSON}}}".replace('"', "'"): INVALID_PARSE_RESULT,
        f"{{{ID_FIELDS_JSON}": INVALID_PARSE_RESULT,
        f'{{{ID_FIELDS_JSON}, "x": [1': INVALID_PARSE_RESULT,
        f"{{{ID_FIELDS_JSON}}} more": INVALID_PARSE_RESULT,
        f"{{{ID_FIELDS_JSON}}}]": INVALID_PARSE_RESULT,
        f"{{{ID_FIELDS_JSON}}},null] junk": INVALID_PARSE_RESULT,
        f'{{{ID_FIELDS_JSON}}},{{"_seal": ""}}]': INVALID_PARSE_RESULT,
        f"{{{ID_FIELDS_JSON}}}, {{{ID_FIELDS_JSON}}}": INVALID_PARSE_RESULT,
        f"[{{{ID_FIELDS_JSON}}}]": INVALID_PARSE_RESULT,
        "": INVALID_PARSE_RESULT,
        None: INVALID_PARSE_RESULT,
    }
    rows = [
        envelope(n, "2024-01-01") | {"detail": payload}
        for n, payload in enumerate(cases)
    ]
    rows.append(envelope(99, "2024-01-01") | {"source": "Airflow.Dbt"})
    parsed_rows = collect_sorted(
        events.parse_failure_events(raw_table(spark, "envelopes", rows))
    )
    assert dict(zip(cases, [row[2:] for row in parsed_rows], strict=True)) == cases


def test_published_events_round_trip(spark, tmp_path):
    special_char_attempt = DEFAULT_TASK_ATTEMPT | {
        "run_id": 'é "1"\\\n/🥐',
        "try_number": 3,
        "log_url": "https://a.example/?b",
    }
    attempts = [
        special_char_attempt | {"attempt_id": 1, "state": "failed"},
        DEFAULT_TASK_ATTEMPT | {"attempt_id": 2, "state": "failed"},
        DEFAULT_TASK_ATTEMPT | {"attempt_id": 3, "state": "up_for_retry"},
    ]
    location = write_tables(tmp_path / "raw", {"task_attempts": attempts})
    outbox_df = queries.publish_failure_events(
        spark, location, str(tmp_path / "outbox")
    )
    assert collect_sorted(outbox_df.filter("attempt_id > 1"), "detail") == [
        ('{"dag_id":"d","task_id":"t","run_id":"r","try_number":1,"log_url":null}',)
    ]
    parsed_df = events.parse_failure_events(
        outbox_df.withColumnRenamed("attempt_id", "event_id")
    )
    assert collect_sorted(parsed_df.filter("event_id = 1"), *special_char_attempt) == [
        tuple(special_char_attempt.values())
    ]


def test_circuit_breaker_resets_at_midnight(spark):
    decisions_df = breaker.admit_first_per_day(
        parse_valid_failures(spark, MIDNIGHT_BOUNDARY_ENVELOPES)
    )
    already_claimed = "circuit_breaker_already_claimed"
    assert collect_sorted(decisions_df, "event_id", "started", "reason") == [
        (2, False, already_claimed),
        (3, True, None),
        (4, True, None),
        (5, False, already_claimed),
        (5, True, None),
        (6, False, already_claimed),
    ]


@pytest.mark.parametrize(
    ("moment", "alive"),
    [
        ("2023-12-31 23:59:59", False),
        ("2024-01-01 00:00:00", True),
        ("2024-01-02 23:59:59", True),
        ("2024-01-03 00:00:00", False),
        ("2024-01-03 22:00:00", False),
    ],
)
def test_claim_ttl_is_48_hours_and_never_extended(spark, moment, alive):
    failures_df = parse_valid_failures(
        spark, [envelope(1, "2024-01-01"), envelope(2, "2024-01-01 23:00")]
    )
    claim = ("d#t#2024-01-01", at("2024-01-01"), 1704240000)
    assert (
        collect_sorted(breaker.claim_ledger(failures_df, at(moment))) == [claim] * alive
    )


def test_dispatcher_launches_once_across_interrupted_and_overlapping_runs(
    spark, tmp_path
):
    dispatcher = Dispatcher(spark, str(tmp_path))
    envelopes_df = raw_table(spark, "envelopes", MIDNIGHT_BOUNDARY_ENVELOPES)
    with stopping_at(PartitionedLog, "write", "/launches"), pytest.raises(Stopped):
        dispatcher.run(envelopes_df, end=at("2024-01-01 11:00"))
    dispatcher.run(envelopes_df, start=at("2024-01-01 11:00"))

    late_event = envelope(7, "2024-01-01 08:00")
    dispatcher.run(
        raw_table(spark, "envelopes", [*MIDNIGHT_BOUNDARY_ENVELOPES, late_event])
    )
    claims = [("d#other#2024-01-01", 4), ("d#t#2024-01-01", 5), ("d#t#2024-01-02", 3)]
    assert collect_sorted(dispatcher.ledger.read(), "attempt_key", "event_id") == claims
    assert (
        collect_sorted(dispatcher.launches.read(), "attempt_key", "event_id") == claims
    )
    assert collect_sorted(dispatcher.refusals.read(), "event_id") == [(2,), (6,), (7,)]
    assert collect_sorted(dispatcher.rejects.read(), "event_id") == [(1,)]


def test_release_claims_is_idempotent_and_allows_one_more_launch(spark, tmp_path):
    dispatcher = Dispatcher(spark, str(tmp_path))
    reset_time = at("2024-01-03 10:00")
    times = ["01 10:00", "02 10:00", "03 08:00", "03 09:00", "03 10:00", "03 11:00"]
    envelopes = [
        envelope(event_id, f"2024-01-{time}") for event_id, time in enumerate(times)
    ]
    envelopes_df = raw_table(spark, "envelopes", envelopes)
    keys_df = from_records(
        spark, [("d#t#2024-01-03",), ("absent",)], "attempt_key string"
    )

    with settings(spark, {SUCCESS_MARKER_OPTION: "false"}):
        dispatcher.run(envelopes_df, end=reset_time)
        with stopping_at(PartitionedState, "restate", "/ledger"), pytest.raises(
            Stopped
        ):
            dispatcher.release_claims(reset_time, keys_df)
        for _ in range(2):
            dispatcher.release_claims(reset_time, keys_df)
            dispatcher.run(envelopes_df)
    assert collect_sorted(
        dispatcher.launch_history(), "event_id", "launch_no", "claim_state"
    ) == [
        (0, 1, "expired"),
        (1, 1, "held"),
        (2, 1, "reset"),
        (4, 2, "held"),
    ]
    assert collect_sorted(dispatcher.ledger.read(), "event_id") == [(1,), (4,)]
    assert collect_sorted(dispatcher.refusals.read(), "event_id") == [(3,), (5,)]


def test_tail_logs_matches_python_reference_for_all_short_logs(spark, large_data):
    messages = ["", "a", "b\r", "\n", "c\r\nd"]
    streams = [
        stream
        for size in range(1, 5)
        for stream in itertools.product(messages, repeat=size)
    ]
    rows = [
        {"stream_name": f"{stream_id:04}", "line_no": 3 * index, "message": message}
        for stream_id, stream in enumerate(streams)
        for index, message in enumerate(stream)
    ]
    expected = []
    for stream_id, stream in enumerate(streams):
        parts = re.split(r"\r\n|\r|\n", "\n".join(stream))
        lines = parts if parts[-1] else parts[:-1]
        expected.append((f"{stream_id:04}", len(lines), "\n".join(lines[-2:])))
    archive_df = raw_table(spark, "log_lines", [*reversed(rows), *rows[::3]])
    assert collect_sorted(logs.tail_logs(archive_df, 2)) == expected


def test_attach_logs_falls_back_to_archived_stream_for_same_attempt(spark, either_size):
    attempts = [
        DEFAULT_TASK_ATTEMPT | {"run_id": "r:1", "try_number": n} for n in (1, 2, 3, 3)
    ]
    primary_logs = [
        attempts[1] | {"content": ""},
        *[attempts[2] | {"content": "kept\r\n"}] * 2,
    ]
    archived_lines = [
        {
            "stream_name": f"dag_id=d/run_id=r_1/task_id=t/attempt={n}.log",
            "line_no": line,
        }
        | {"message": f"line {line}"}
        for n in (2, 3, 10)
        for line in range(1, 302)
    ]
    result_df = logs.attach_logs(
        raw_table(spark, "incidents", attempts),
        raw_table(spark, "primary_logs", primary_logs),
        raw_table(spark, "log_lines", archived_lines),
    )
    assert collect_sorted(result_df, "try_number", "log_source", "log_text") == [
        (1, "none", "(no log found)"),
        (2, "archive", "\n".join(f"line {line}" for line in range(2, 302))),
        (3, "primary", "kept"),
    ]


def test_classify_failures_applies_first_matching_rule(spark):
    cases = {
        "UNRESOLVED_COLUMN with name `a`\nFailure in test": (
            "data_quality",
            None,
            None,
            False,
        ),
        "Compilation Error\nUNRESOLVED_COLUMN with name `a`": (
            "missing_column",
            None,
            "a",
            True,
        ),
        "PARSE_SYNTAX_ERROR in model silver_customers_v2, in model gold_fact_sales.": (
            "compile_error",
            "gold_fact_sales",
            None,
            True,
        ),
        "compilation error": ("unknown", None, None, False),
        None: ("unknown", None, None, False),
    }
    logs_df = from_records(spark, [(text,) for text in cases], "log_text string")
    assert {
        row[0]: row[1:] for row in collect_sorted(diagnosis.classify_failures(logs_df))
    } == cases
    custom_result_df = diagnosis.classify_failures(
        logs_df, rules=[("compilation", "compile_error")]
    )
    assert collect_sorted(custom_result_df.filter("is_fixable"), "log_text") == [
        ("compilation error",)
    ]


def test_language_model_diagnosis_validates_responses_and_falls_back_to_rules(spark):
    def make_response(error_type, model="", column=""):
        return json.dumps(
            {"kind": error_type, "model": model, "column": column, "why": "seen"}
        )

    responses = {
        "odd wording": f"Sure:\n```\n{make_response('missing_column', 'silver_customers', 'city')}\n```",
        "Failure in test": make_response("compile_error"),
        "Compilation Error": "no idea",
        "disk full": make_response("hardware"),
        "timed out": None,
        "stray model": make_response("unknown", "silver_typo", "city"),
    }

    def fake_complete(prompts):
        return [responses[prompt.splitlines()[-1]] for prompt in prompts]

    rows = [(n, "primary", text) for n, text in enumerate(responses)] + [
        (9, "none", "(no log found)")
    ]
    logs_df = from_records(spark, rows, "id int, log_source string, log_text string")
    llm_source = "language_model"
    assert collect_sorted(diagnose_with_language_model(logs_df, fake_complete)) == [
        (
            0,
            "primary",
            "missing_column",
            "silver_customers",
            "city",
            "seen",
            llm_source,
            True,
        ),
        (1, "primary", "data_quality", None, None, None, "rules", False),
        (2, "primary", "compile_error", None, None, None, "rules", True),
        (3, "primary", "unknown", None, None, None, "rules", False),
        (4, "primary", "unknown", None, None, None, "rules", False),
        (5, "primary", "unknown", None, None, "seen", llm_source, False),
        (9, "none", "unknown", None, None, None, "rules", False),
    ]


def test_triage_overwrites_repair_and_escalation_queues(spark, tmp_path):
    envelopes = [envelope(1, "2024-01-01"), envelope(2, "2024-01-01", task_id="silent")]
    for marker, repairs, escalations in [
        ("UNRESOLVED_COLUMN", [(1,)], [(2,)]),
        ("Failure in test", [], [(1,), (2,)]),
    ]:
        tables = {
            "envelopes": envelopes,
            "primary_logs": [DEFAULT_TASK_ATTEMPT | {"content": marker}],
        }
        run_triage(spark, write_tables(tmp_path / "raw", tables), str(tmp_path))
        for queue, expected in [
            ("repair_queue", repairs),
            ("escalation_queue", escalations),
        ]:
            assert (
                collect_sorted(spark.read.parquet(f"{tmp_path}/{queue}"), "event_id")
                == expected
            )


def test_outages_end_at_the_next_success(spark, either_size):
    states = ["success", "failed", "running", "failed", "success", "success", "failed"]
    attempts = [
        dict(
            DEFAULT_TASK_ATTEMPT,
            attempt_id=n,
            run_id=f"r{n}",
            state=state,
            ended_at=at(f"2024-01-01 00:0{n}"),
        )
        for n, state in enumerate(states)
    ]
    outages_df = reliability.time_to_recovery(
        raw_table(spark, "task_attempts", attempts),
        raw_table(spark, "incidents", [{"dag_id": "d", "retrigger_run_id": "r4"}] * 2),
    )
    columns = ("first_attempt_id", "failure_count", "seconds_down", "self_healed")
    assert collect_sorted(outages_df, *columns) == [
        (1, 2, 180.0, True),
        (6, 1, None, False),
    ]


def test_detects_errors_before_log_tail(spark):
    streams = {
        "hidden": [
            "ok",
            "Failure in test a",
            "Failure in test b",
            "Compilation Error",
            "ok",
        ],
        "in one message": ["UNRESOLVED_COLUMN\nok\nok"],
        "outranked": ["Compilation Error", "ok", "Failure in test a"],
        "quiet": ["ok", "ok", "ok"],
    }
    lines = [
        {"stream_name": name, "line_no": 10 * index, "message": message}
        for name, messages in streams.items()
        for index, message in enumerate(messages)
    ]
    assert collect_sorted(
        diagnosis.errors_before_tail(raw_table(spark, "log_lines", lines), n=2)
    ) == [
        ("hidden", "compile_error", "data_quality", 10),
        ("in one message", "unknown", "missing_column", 0),
    ]


def test_failure_impact_includes_downstream_models(spark):
    day = date(2024, 1, 1)
    triaged_df = from_records(
        spark,
        [
            ("d", day, "silver_suppliers", "fixable"),
            ("e", day, "gold_dim_suppliers", "not_fixable"),
            ("f", day, None, "not_fixable"),
        ],
        "dag_id string, failure_date date, affected_model string, route string",
    )
    assert collect_sorted(failure_impact(triaged_df)) == [
        (day, "gold_dim_franchises", 0, 1, 0, 1),
        (day, "gold_dim_suppliers", 1, 1, 1, 2),
        (day, "silver_suppliers", 1, 0, 0, 1),
    ]


def test_workflow_staleness_increases_on_days_without_successful_run(spark):
    attempts = [
        ("first", "build", 1, "failed", "2024-01-01 05:00"),
        ("first", "build", 2, "success", "2024-01-01 06:00"),
        ("second", "build", 1, "success", "2024-01-03 06:00"),
        ("second", "check", 0, "upstream_failed", None),
        ("too late", "build", 1, "success", "2024-01-05 00:00"),
    ]
    rows = [
        DEFAULT_TASK_ATTEMPT
        | {"run_id": run_id, "task_id": task_id, "try_number": try_number}
        | {"state": state, "ended_at": ended_at and at(ended_at)}
        for run_id, task_id, try_number, state, ended_at in attempts
    ]
    attempts_df = raw_table(spark, "task_attempts", rows)
    freshness_df = reliability.workflow_freshness(attempts_df, date(2024, 1, 4))
    assert collect_sorted(
        freshness_df, "report_date", "run_count", "passed_runs", "hours_stale"
    ) == [
        (date(2024, 1, 1), 1, 1, 18.0),
        (date(2024, 1, 2), 0, 0, 42.0),
        (date(2024, 1, 3), 1, 0, 66.0),
        (date(2024, 1, 4), 0, 0, 90.0),
    ]
