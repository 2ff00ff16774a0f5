"""What the failure jobs and reports return, stated in DuckDB SQL. Tests compare the two."""

from proofbox.functions.sql import seconds, utc
from proofbox.models.lineage import MODELS


def _json_string_sql(name: str) -> str:
    return (
        f"if(json_type(payload, '$.{name}') = 'VARCHAR', payload ->> '$.{name}', NULL)"
    )


def _split_lines_sql(log: str) -> str:
    pieces = rf"string_split_regex({log}, '\r\n|\r|\n')"
    return f"if({pieces}[-1] = '', array_pop_back({pieces}), {pieces})"


def _tail_sql(log: str) -> str:
    return f"coalesce(array_to_string({_split_lines_sql(log)}[-300:], chr(10)), '')"


WHOLE_ARCHIVED_LOGS_SQL = """
SELECT stream_name, string_agg(message, chr(10) ORDER BY line_no) AS whole_log
FROM (SELECT DISTINCT * FROM log_lines) GROUP BY stream_name
"""


def build_logs_sql(tries: str) -> str:
    """The log of each distinct try in a statement's rows."""
    return f"""
    SELECT dag_id, run_id, task_id, try_number,
           CASE WHEN content IS NOT NULL THEN 'primary' WHEN whole_log IS NOT NULL THEN 'archive'
                ELSE 'none' END AS log_source,
           {_tail_sql("coalesce(content, whole_log, '(no log found)')")} AS log_text
    FROM (SELECT DISTINCT dag_id, run_id, task_id, try_number FROM ({tries}))
    LEFT JOIN (SELECT DISTINCT * FROM primary_logs WHERE content != '')
        USING (dag_id, run_id, task_id, try_number)
    LEFT JOIN ({WHOLE_ARCHIVED_LOGS_SQL}) ON stream_name = printf(
        'dag_id=%s/run_id=%s/task_id=%s/attempt=%d.log',
        dag_id, replace(run_id, ':', '_'), task_id, try_number)
    """


def build_diagnosis_sql(logs: str) -> str:
    """A statement's rows with a diagnosis in place of their log text."""
    return rf"""
    SELECT * EXCLUDE (log_text),
           CASE WHEN contains(log_text, 'Failure in test') THEN 'data_quality'
                WHEN contains(log_text, 'UNRESOLVED_COLUMN') THEN 'missing_column'
                WHEN regexp_matches(
                    log_text, 'PARSE_SYNTAX_ERROR|TABLE_OR_VIEW_NOT_FOUND|Compilation Error')
                THEN 'compile_error' ELSE 'unknown' END AS error_type,
           nullif(regexp_extract(log_text, 'in model ({"|".join(MODELS)})\b', 1), '')
               AS affected_model,
           if(error_type = 'missing_column',
              nullif(regexp_extract(log_text, 'with name `([^`]+)`', 1), ''), NULL)
               AS affected_column,
           error_type IN ('missing_column', 'compile_error') AS is_fixable
    FROM ({logs})
    """


ENCODE_FAILURE_EVENTS_SQL = f"""
SELECT attempt_id, {utc("ended_at")} AS ts, 'airflow.dbt' AS source, 'DbtTaskFailed' AS detail_type,
       to_json(struct_pack(dag_id, task_id, run_id, try_number, log_url))::VARCHAR AS detail
FROM task_attempts WHERE state = 'failed'
"""

PARSE_FAILURE_EVENTS_SQL = f"""
SELECT event_id, ts,
       if(usable, COLUMNS(['dag_id', 'task_id', 'run_id', 'try_number', 'log_url']), NULL),
       usable AS is_valid
FROM (
    SELECT event_id, {utc("ts")} AS ts, {_json_string_sql("dag_id")} AS dag_id,
           {_json_string_sql("task_id")} AS task_id, {_json_string_sql("run_id")} AS run_id,
           coalesce(if(json_type(payload, '$.try_number') IN ('BIGINT', 'UBIGINT'),
                       try_cast(payload ->> '$.try_number' AS INT), NULL), 1) AS try_number,
           coalesce({_json_string_sql("log_url")}, '') AS log_url,
           (dag_id || task_id || run_id) IS NOT NULL AS usable
    FROM (SELECT *, if(json_valid(detail), detail, 'null') AS payload FROM envelopes)
    WHERE source = 'airflow.dbt' AND detail_type = 'DbtTaskFailed'
)
"""

VALID_FAILURES_SQL = f"""
SELECT * EXCLUDE (is_valid), ts::DATE AS failure_date
FROM ({PARSE_FAILURE_EVENTS_SQL}) WHERE is_valid
"""

ADMIT_FIRST_PER_DAY_SQL = f"""
SELECT event_id, ts, dag_id, task_id, run_id, failure_date,
       row_number() OVER (PARTITION BY dag_id, task_id, failure_date ORDER BY ts, event_id) = 1
           AS started,
       if(started, NULL, 'circuit_breaker_already_claimed') AS reason
FROM ({VALID_FAILURES_SQL})
"""

CLAIM_LEDGER_SQL = f"""
SELECT dag_id || '#' || task_id || '#' || failure_date AS attempt_key, min(ts) AS claimed_at,
       floor(epoch(claimed_at + INTERVAL 48 HOUR))::BIGINT AS expires_at
FROM ({VALID_FAILURES_SQL}) WHERE ts <= TIMESTAMP '2024-06-30 12:00:00'
GROUP BY attempt_key HAVING expires_at > epoch(TIMESTAMP '2024-06-30 12:00:00')
"""

BREAKER_DAILY_REPORT_SQL = f"""
SELECT dag_id, failure_date, count(*) AS deliveries, count(DISTINCT event_id) AS distinct_events,
       count(DISTINCT run_id) AS failed_runs, count(*) FILTER (started) AS started_count,
       count(*) FILTER (NOT started) AS refused_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({ADMIT_FIRST_PER_DAY_SQL}) GROUP BY ALL
"""

TAIL_LOGS_SQL = f"""
SELECT stream_name, len({_split_lines_sql("whole_log")}) AS total_lines, {_tail_sql("whole_log")} AS log_text
FROM ({WHOLE_ARCHIVED_LOGS_SQL})
"""

ATTACH_LOGS_SQL = build_logs_sql(VALID_FAILURES_SQL)

CLASSIFY_FAILURES_SQL = build_diagnosis_sql(
    f"SELECT stream_name, log_text FROM ({TAIL_LOGS_SQL})"
)

ERRORS_BEFORE_TAIL_SQL = f"""
WITH markers(place, marker, label) AS (
    VALUES (1, 'Failure in test', 'data_quality'), (2, 'UNRESOLVED_COLUMN', 'missing_column'),
           (3, 'PARSE_SYNTAX_ERROR', 'compile_error'),
           (4, 'TABLE_OR_VIEW_NOT_FOUND', 'compile_error'),
           (5, 'Compilation Error', 'compile_error')
)
SELECT stream_name, error_type AS tail_error_type, label AS whole_log_error_type,
       line_no AS first_line_no
FROM ({CLASSIFY_FAILURES_SQL})
JOIN (
    SELECT DISTINCT ON (stream_name) * FROM log_lines JOIN markers ON contains(message, marker)
    ORDER BY place, line_no
) USING (stream_name)
WHERE error_type != label
"""

LOG_SIGNATURES_SQL = r"""
SELECT regexp_replace(regexp_replace(message, '\A\[[^\]]*\] *', ''), '[0-9]+', '#', 'g')
           AS signature,
       count(*) AS message_count, count(DISTINCT stream_name) AS stream_count,
       min(stream_name) AS example_stream,
       first(line_no ORDER BY stream_name, line_no) AS example_line_no
FROM (SELECT DISTINCT * FROM log_lines) GROUP BY signature
"""

TRIAGE_FAILURES_SQL = f"""
SELECT dag_id, task_id, failure_date, event_id, run_id, try_number, log_source, error_type,
       affected_model, affected_column, if(is_fixable, 'fixable', 'not_fixable') AS route
FROM (
    SELECT DISTINCT ON (dag_id, task_id, failure_date) * FROM ({VALID_FAILURES_SQL})
    ORDER BY ts, event_id
)
JOIN ({build_diagnosis_sql(ATTACH_LOGS_SQL)}) USING (dag_id, run_id, task_id, try_number)
"""

_MODEL_INPUTS = ", ".join(
    f"('{name}', '{upstream}')"
    for name, model in MODELS.items()
    for upstream in model.inputs
)

FAILURE_IMPACT_SQL = f"""
WITH RECURSIVE reads(reader, upstream) AS (VALUES {_MODEL_INPUTS}),
reach(affected_model, model) AS (
    SELECT reader, reader FROM reads
    UNION SELECT affected_model, reader FROM reach JOIN reads ON upstream = model
)
SELECT failure_date, model, count(*) FILTER (affected_model = model) AS own_failures,
       count(*) - own_failures AS upstream_failures,
       count(*) FILTER (route = 'not_fixable') AS needing_a_person,
       count(DISTINCT dag_id) AS workflow_count
FROM ({TRIAGE_FAILURES_SQL}) JOIN reach USING (affected_model) GROUP BY failure_date, model
"""

LOST_FAILURE_EVENTS_SQL = f"""
SELECT attempt_id, dag_id, task_id, run_id, try_number, {utc("ended_at")} AS ended_at
FROM task_attempts ANTI JOIN ({VALID_FAILURES_SQL}) USING (dag_id, task_id, run_id)
WHERE state = 'failed'
"""

TASK_RELIABILITY_SQL = f"""
FROM (
    SELECT dag_id, task_id, count(*) AS run_count,
           count(*) FILTER (state = 'success' AND try_number <= 1) AS passed_first,
           count(*) FILTER (state = 'success' AND try_number > 1) AS passed_on_retry,
           count(*) FILTER (state = 'failed') AS failed_runs
    FROM (
        SELECT DISTINCT ON (dag_id, task_id, run_id) * FROM task_attempts
        ORDER BY try_number DESC, list_position(['success', 'failed'], state) NULLS LAST
    )
    GROUP BY ALL
)
LEFT JOIN (
    SELECT dag_id, task_id, min(took) FILTER (100 * place >= 50 * size) AS median_seconds,
           min(took) FILTER (100 * place >= 95 * size) AS p95_seconds
    FROM (
        SELECT dag_id, task_id, {seconds("started_at", "ended_at")} AS took,
               row_number() OVER (PARTITION BY dag_id, task_id ORDER BY took) AS place,
               count(*) OVER (PARTITION BY dag_id, task_id) AS size
        FROM task_attempts WHERE state = 'success' AND took IS NOT NULL
    )
    GROUP BY ALL
) USING (dag_id, task_id)
"""

TIME_TO_RECOVERY_SQL = f"""
WITH finished AS (
    SELECT *, count(*) FILTER (state = 'success') OVER (
        PARTITION BY dag_id, task_id ORDER BY ended_at DESC, attempt_id DESC) AS stretch
    FROM task_attempts WHERE state IN ('failed', 'success') AND ended_at IS NOT NULL
),
reruns AS (SELECT DISTINCT dag_id, retrigger_run_id AS run_id, true AS is_rerun FROM incidents)
SELECT first(attempt_id ORDER BY ended_at, attempt_id) AS first_attempt_id, dag_id, task_id,
       min({utc("ended_at")}) AS failed_at, count(*) FILTER (state = 'failed') AS failure_count,
       max({utc("ended_at")}) FILTER (state = 'success') AS recovered_at,
       {seconds("failed_at", "recovered_at")} AS seconds_down,
       count(is_rerun) FILTER (state = 'success') > 0 AS self_healed
FROM finished LEFT JOIN reruns USING (dag_id, run_id)
GROUP BY dag_id, task_id, stretch HAVING failure_count > 0
"""

WORKFLOW_FRESHNESS_SQL = f"""
WITH runs AS (
    SELECT dag_id, max({utc("ended_at")}) AS run_end,
           count(DISTINCT task_id) FILTER (is_last AND state = 'success') = count(DISTINCT task_id)
               AS passed
    FROM (
        SELECT *, try_number = max(try_number) OVER (PARTITION BY dag_id, task_id, run_id)
            AS is_last
        FROM task_attempts
    )
    GROUP BY dag_id, run_id
),
days AS (
    SELECT dag_id,
           unnest(generate_series(min(run_end)::DATE, DATE '2024-06-30', INTERVAL 1 DAY))::DATE
               AS report_date
    FROM runs GROUP BY dag_id
)
SELECT dag_id, report_date, count(*) FILTER (run_end::DATE = report_date) AS run_count,
       count(*) FILTER (run_end::DATE = report_date AND passed) AS passed_runs,
       max(run_end) FILTER (passed) AS last_passed_at,
       {seconds("last_passed_at", "(report_date + 1)::TIMESTAMP")} / 3600 AS hours_stale
FROM days JOIN runs USING (dag_id) WHERE run_end::DATE <= report_date GROUP BY dag_id, report_date
"""
