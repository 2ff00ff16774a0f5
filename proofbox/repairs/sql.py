"""What the repair reports return, stated in DuckDB SQL. Tests compare the two."""

from proofbox.failures.sql import (
    ADMIT_FIRST_PER_DAY_SQL,
    VALID_FAILURES_SQL,
    build_diagnosis_sql,
    build_logs_sql,
)
from proofbox.functions.sql import seconds, utc

CHANGE_STATS_SQL = """
SELECT incident_id, count(*) AS files_changed,
       sum(if(regexp_full_match(added, '[0-9]{1,9}'), added, '0')::BIGINT
           + if(regexp_full_match(removed, '[0-9]{1,9}'), removed, '0')::BIGINT)::BIGINT
           AS lines_changed,
       list(path ORDER BY path) AS paths
FROM file_changes GROUP BY incident_id
"""

SCORE_CHANGE_RISK_SQL = f"""
SELECT incident_id, coalesce(files_changed, 0) AS files_changed,
       coalesce(lines_changed, 0) AS lines_changed,
       if(len(risk_reasons) = 0, 'low_risk', 'needs_review') AS risk_level, risk_reasons
FROM (
    SELECT *, if(files_changed > 2, ['too_many_files'], [])
              || if(lines_changed > 80, ['too_many_lines'], [])
              || if(error_type IN ('missing_column', 'compile_error'), [],
                    ['error_type_not_allowed'])
              || if(list_bool_or([NOT starts_with(path, 'models/') FOR path IN paths]),
                    ['path_not_allowed'], []) AS risk_reasons
    FROM incidents LEFT JOIN ({CHANGE_STATS_SQL}) USING (incident_id)
)
"""

INCIDENT_AUDIT_SQL = f"""
SELECT incident_id, dag_id, task_id, run_id, if(validated, scored, NULL) AS risk_level,
       CASE WHEN validated AND scored = 'low_risk' AND merged
            THEN if(retrigger_succeeded, 'fixed_and_verified',
                    'escalated_reverted_after_remerge_failure')
            WHEN validated THEN 'pr_open_needs_review'
            WHEN fixable THEN if(retry_count >= 3, 'escalated_validation_exhausted', NULL)
            ELSE 'escalated_unfixable' END AS final_status,
       if(final_status IN ('fixed_and_verified', 'pr_open_needs_review'), 0, 1) AS exit_code
FROM (
    SELECT incidents.*, risk_level AS scored,
           error_type IN ('missing_column', 'compile_error') AS fixable,
           fixable AND validation_passed AS validated
    FROM incidents JOIN ({SCORE_CHANGE_RISK_SQL}) USING (incident_id)
)
"""

OUTCOMES_BY_WORKFLOW_SQL = f"""
SELECT dag_id, final_status, count(*) AS incident_count FROM ({INCIDENT_AUDIT_SQL}) GROUP BY ALL
"""

REPAIR_FUNNEL_SQL = f"""
SELECT {utc("started_at")}::DATE AS incident_date,
       if(error_type IN ('missing_column', 'compile_error', 'data_quality'), error_type, 'unknown')
           AS error_type,
       count(*) AS incident_count, count(risk_level) AS validated_count,
       count(*) FILTER (risk_level = 'low_risk') AS low_risk_count,
       count(*) FILTER (final_status = 'fixed_and_verified') AS fixed_count,
       count(*) FILTER (final_status = 'escalated_reverted_after_remerge_failure')
           AS reverted_count,
       count(*) - count(final_status) AS unfinished_count,
       avg({seconds("started_at", "ended_at")}) FILTER (final_status = 'fixed_and_verified')
           AS mean_seconds_to_fix
FROM incidents JOIN ({INCIDENT_AUDIT_SQL}) USING (incident_id) GROUP BY ALL
"""

RISK_GATE_TUNING_SQL = f"""
WITH limits AS (
    SELECT max_files, unnest([20, 40, 80, 160]) AS max_lines
    FROM (SELECT unnest([1, 2, 3, 5]) AS max_files)
),
replays AS (
    SELECT *, files_changed <= max_files AND lines_changed <= max_lines
              AND NOT list_contains(risk_reasons, 'path_not_allowed') AS passes
    FROM limits
    LEFT JOIN (FROM incidents JOIN ({SCORE_CHANGE_RISK_SQL}) USING (incident_id))
        ON error_type IN ('missing_column', 'compile_error') AND validation_passed
)
SELECT max_files, max_lines, count(incident_id) AS candidate_count,
       count(*) FILTER (passes) AS passing_count,
       count(*) FILTER (passes AND merged AND retrigger_succeeded) AS known_good,
       count(*) FILTER (passes AND merged AND retrigger_succeeded IS NOT TRUE) AS known_bad,
       count(*) FILTER (passes AND merged IS NOT TRUE) AS untried
FROM replays GROUP BY ALL
"""

REFIX_CHAINS_SQL = """
WITH RECURSIVE parents AS (
    SELECT later.incident_id, min(earlier.incident_id) AS parent_incident_id
    FROM incidents later LEFT JOIN incidents earlier
        ON earlier.dag_id = later.dag_id AND earlier.retrigger_run_id = later.run_id
        AND earlier.started_at < later.started_at
    GROUP BY later.incident_id
),
chains AS (
    SELECT *, incident_id AS root_incident_id, 0 AS depth
    FROM parents WHERE parent_incident_id IS NULL
    UNION ALL
    SELECT parents.*, root_incident_id, depth + 1
    FROM parents JOIN chains ON parents.parent_incident_id = chains.incident_id
)
SELECT *, count(*) OVER (PARTITION BY root_incident_id) AS chain_size FROM chains
"""

_IS_COLUMN = "col_name != '' AND NOT starts_with(col_name, '#')"

SCHEMA_CONTEXT_SQL = f"""
SELECT incident_id, table_name, count(*) FILTER ({_IS_COLUMN}) AS column_count,
       coalesce(string_agg(col_name || ': ' || coalesce(data_type, 'None'), chr(10) ORDER BY row_no)
                    FILTER ({_IS_COLUMN}),
                '(table has no columns / does not exist)') AS listing
FROM described_columns GROUP BY ALL
"""

SCHEMA_DRIFT_SQL = f"""
WITH entries AS (
    SELECT incident_id, table_name, lower(col_name) AS column_name,
           first(data_type ORDER BY row_no) AS data_type, true AS listed
    FROM described_columns WHERE {_IS_COLUMN} GROUP BY ALL
),
pairs AS (
    SELECT incident_id, table_name, dag_id, lag(incident_id) OVER (
        PARTITION BY dag_id, table_name ORDER BY started_at, incident_id) AS previous_incident_id
    FROM (SELECT DISTINCT incident_id, table_name FROM entries) JOIN incidents USING (incident_id)
    QUALIFY previous_incident_id IS NOT NULL
),
later AS (FROM pairs JOIN entries USING (incident_id, table_name)),
earlier AS (
    FROM pairs JOIN (SELECT * RENAME (incident_id AS previous_incident_id) FROM entries)
    USING (previous_incident_id, table_name)
)
SELECT incident_id, table_name, column_name, dag_id, previous_incident_id,
       if(earlier.listed, if(later.listed, 'retyped', 'dropped'), 'added') AS change_kind,
       earlier.data_type AS old_type, later.data_type AS new_type
FROM earlier FULL JOIN later
    USING (incident_id, table_name, column_name, dag_id, previous_incident_id)
WHERE change_kind != 'retyped' OR old_type IS DISTINCT FROM new_type
"""

# DuckDB's edit distance counts bytes, so each character of a pair is first given a one-byte code.
RENAME_CANDIDATES_SQL = f"""
WITH missing AS (
    SELECT incident_id, affected_column
    FROM incidents
    JOIN ({build_diagnosis_sql(build_logs_sql("FROM incidents"))}) USING (dag_id, run_id, task_id, try_number)
    WHERE affected_column IS NOT NULL
),
candidates AS (
    SELECT *, lower(affected_column) AS lost, lower(col_name) AS found,
           array_to_string(list_sort(list_distinct(string_split(lost || found, ''))), '')
               AS letters,
           array_to_string([chr(code::INT + 1) FOR code IN range(length(letters))], '') AS codes
    FROM missing JOIN described_columns USING (incident_id) WHERE {_IS_COLUMN}
)
SELECT DISTINCT ON (incident_id)
       incident_id, affected_column, table_name, col_name AS suggested_column,
       levenshtein(translate(lost, letters, codes), translate(found, letters, codes))::INT
           AS edit_distance
FROM candidates ORDER BY edit_distance, table_name, row_no
"""

LAUNCH_RECONCILIATION_SQL = f"""
SELECT dag_id, task_id, run_id, coalesce(heard, 0) AS deliveries,
       coalesce(admitted, 0) AS admitted_count, coalesce(repairs, 0) AS repair_count,
       CASE WHEN heard IS NULL THEN 'no_event' WHEN admitted_count > repair_count THEN 'launch_lost'
            ELSE 'breaker_bypassed' END AS finding
FROM (
    SELECT dag_id, task_id, run_id, count(*) AS heard, count(*) FILTER (started) AS admitted
    FROM ({ADMIT_FIRST_PER_DAY_SQL}) GROUP BY ALL
)
FULL JOIN (SELECT dag_id, task_id, run_id, count(*) AS repairs FROM incidents GROUP BY ALL)
    USING (dag_id, task_id, run_id)
WHERE admitted_count != repair_count
"""

DIAGNOSIS_AGREEMENT_SQL = f"""
SELECT incidents.error_type AS recorded_type, ruled.error_type AS rule_type,
       count(*) AS incident_count, count(*) FILTER (merged) AS merged_count,
       coalesce(recorded_type IN ('missing_column', 'compile_error'), false)
           AND rule_type = 'data_quality' AS is_unsafe
FROM incidents JOIN ({build_diagnosis_sql(build_logs_sql("FROM incidents"))}) ruled
    USING (dag_id, run_id, task_id, try_number)
WHERE log_source != 'none' GROUP BY recorded_type, rule_type
"""

RETRY_BUDGET_SQL = """
WITH repairs AS (
    SELECT error_type, coalesce(validation_passed, false) AS passed,
           coalesce(retry_count, 0) + passed::BIGINT AS made
    FROM incidents WHERE error_type IN ('missing_column', 'compile_error')
)
SELECT error_type, validations, count(*) AS reached_count,
       count(*) FILTER (passed AND made = validations) AS passed_count,
       passed_count / reached_count AS pass_rate
FROM (SELECT *, unnest(range(1, made + 1)) AS validations FROM repairs)
GROUP BY error_type, validations
"""

INCIDENT_RECORD_SQL = f"""
WITH urls AS (
    SELECT DISTINCT ON (dag_id, task_id, run_id, try_number) *
    FROM ({VALID_FAILURES_SQL}) ORDER BY ts, event_id
),
sections AS (
    SELECT *, regexp_extract(table_name, '^(silver|gold)_', 1) AS layer,
           if(layer = '', '-- source table ' || table_name || ' (bronze) --',
              '-- ref''d model ' || table_name || ' (' || layer || ') --') AS heading
    FROM ({SCHEMA_CONTEXT_SQL})
),
contexts AS (
    SELECT incident_id,
           string_agg(heading || chr(10) || listing, repeat(chr(10), 2) ORDER BY table_name)
               AS schema_context
    FROM sections GROUP BY incident_id
)
SELECT incident_id, dag_id, task_id, run_id, try_number, coalesce(log_url, '') AS log_url,
       log_source, incidents.error_type, ruled.error_type AS log_error_type, affected_model,
       affected_column, schema_context, coalesce(paths, []) AS paths, retry_count,
       previous_attempts, validation_passed, audit.risk_level,
       if(audit.risk_level IS NULL, NULL, risk_reasons) AS risk_reasons, merged, retrigger_run_id,
       retrigger_succeeded, final_status
FROM incidents
JOIN ({build_diagnosis_sql(build_logs_sql("FROM incidents"))}) ruled USING (dag_id, run_id, task_id, try_number)
JOIN ({INCIDENT_AUDIT_SQL}) audit USING (incident_id, dag_id, task_id, run_id)
JOIN ({SCORE_CHANGE_RISK_SQL}) scored USING (incident_id)
LEFT JOIN urls USING (dag_id, run_id, task_id, try_number)
LEFT JOIN ({CHANGE_STATS_SQL}) sized USING (incident_id)
LEFT JOIN contexts USING (incident_id)
"""
