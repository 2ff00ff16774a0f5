"""Small raw tables of dirty data: nulls, duplicates, ties, skewed keys and boundary values.

All data is synthetic, including the names, contact details, card numbers and the deliberately
malformed JSON and log text.
"""

import json
import random
from datetime import timedelta

from tests.support import at

NAMES = [
    "ann",
    " aNN ",
    "o'NEIL",
    "jean-luc  b",
    "ÉVA",
    "žofia\t",
    " li",
    "ミホ",
    "",
    None,
]
PLACES = ["port town", " PORT TOWN ", "île verte", "Бор", "", None]
PRODUCTS = ["Bun", " Bun ", "bun", "Tart", "Éclair", "🥐", "Ｐie", "", None]
SALE_TIMES = [
    "2022-12-31 23:59:59.999999",
    "2023-01-31 00:00",
    "2023-12-31 23:59:59",
    "2024-01-01 00:00",
    "2024-03-20 00:00",
    "2024-03-31 23:30",
    "2024-04-01 00:00",
    "2024-05-30 12:00",
    "2024-05-31 12:00",
    "2024-06-01 00:00",
    "2024-07-05 03:00",
]
REVIEWS = [
    "4 / 5 good",
    "4.25/5",
    "5.9/5",
    "🥐 1,5/5",
    "2.5/5",
    "3/50",
    "2/5 then\n5/5",
    "10/5",
    "on 1/5/2024",
    "7/5",
    "4 out of 5",
    "  3.3/5  ",
    "7\n3.9/5",
    "",
    None,
]
MESSAGES = [
    "[t 1] INFO - step 12 of 340",
    "[unclosed 7",
    "",
    " ",
    "two\nlines",
    "ends in return\r",
    "ends in feed\n",
    "\r\n\r",
    "\x1b[32mready\x1b[0m ✓",
    "ERROR - Failure in test unique_id in model gold_fact_sales",
    "ERROR - [UNRESOLVED_COLUMN] with name `` or with name `Cité` in model silver_customers_v2",
    "ERROR - [UNRESOLVED_COLUMN] with name `total` in model silver_customer_reviews.",
    "ERROR - Compilation Error in model silver_customersé",
    "ERROR - [TABLE_OR_VIEW_NOT_FOUND] with name `gone`",
]
BROKEN_DETAILS = [
    None,
    "",
    "[]",
    "null",
    "task failed",
    '{"dag_id": "a", "task_id": "t", "run_id": "r:1"',
    '{"dag_id": "a", "task_id": "t", "run_id": "r:1"} and more',
    '[{"dag_id": "a", "task_id": "t", "run_id": "r:1"}]',
    '{"dag_id": 7, "task_id": "t", "run_id": "r:1"}',
    '{"inner": {"dag_id": "a"}, "task_id": "t", "run_id": "r:1"}',
]
DAGS, TASKS = ["a", "a", "a", "a#t", "A", "b é"], ["t", "t", "t#t"]
RUNS = ["r:1", "r:1", "r_1", "r+2", 'r"3', "r4", "r5"]


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all twelve raw tables, keyed by table name."""
    rng = random.Random(seed)
    return (
        _generate_sales_tables(rng)
        | _generate_failure_tables(rng)
        | _generate_repair_tables(rng)
    )


def _generate_rows(rng: random.Random, num_rows: int, **choices: list) -> list[dict]:
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(num_rows)
    ]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * (len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _add_sequential_ids(rows: list[dict], id_column: str) -> list[dict]:
    return [row | {id_column: row_id} for row_id, row in enumerate(rows)]


def _deduplicate_by_key(rows: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def _generate_midnight_timestamps(rng: random.Random) -> list:
    """Generate timestamps 15 minutes apart around midnight or noon, some a microsecond later."""
    base_timestamps = [
        at("2024-06-16"),
        at("2024-06-17"),
        at("2024-06-28 12:00"),
        at("2024-06-30 12:00"),
    ]
    return [
        base_ts + timedelta(minutes=15 * step, microseconds=rng.choice([0, 0, 1]))
        for base_ts in base_timestamps
        for step in range(-4, 7)
    ]


def _generate_sales_tables(rng: random.Random) -> dict[str, list[dict]]:
    timestamps = [*map(at, SALE_TIMES), None]
    site_choices = {
        "name": NAMES,
        "city": PLACES,
        "district": PLACES,
        "size": [" s", "XL", None],
        "longitude": [1.5, None],
        "latitude": [-2.25, None],
    }
    tables = {
        "sales_customers": _generate_rows(
            rng,
            60,
            customerid=[*range(-1, 40), None],
            first_name=NAMES,
            last_name=NAMES,
            email_address=[
                *(f"u{n}@a.example" for n in range(40)),
                " U1@A.example",
                "",
                None,
            ],
            phone_number=[
                *(f"+0 55-{n}" for n in range(90)),
                "0551",
                "n/a",
                "n/a",
                None,
            ],
            address=PLACES,
            city=PLACES,
            state=PLACES,
            country=PLACES,
            continent=PLACES,
            postal_zip_code=[" 01 ", None],
            gender=[" F ", "female", "MALE", "Male", "m\t", "", None],
            customer_loyalty_score=[0.0, 99.5, None],
        ),
        "sales_franchises": _generate_rows(
            rng,
            12,
            franchiseid=[*range(8), None],
            zipcode=[" 02 ", None],
            country=PLACES,
            supplierid=[*range(6), None],
            **site_choices,
        ),
        "sales_suppliers": _generate_rows(
            rng,
            8,
            supplierid=[*range(4), None],
            ingredient=[" Rye ", None],
            continent=PLACES,
            approved=["Y", " y ", "N", "yes", "", None],
            **site_choices,
        ),
        "sales_transactions": _generate_rows(
            rng,
            500,
            transactionid=[*range(300), *[7] * 60, None],
            customerid=[*range(-1, 45), *[3] * 22, None],
            franchiseid=[*range(10), *[2] * 5, None],
            datetime=timestamps,
            product=PRODUCTS,
            quantity=[1, 1, 2, 2, 3, 5, 40, 0, -1, None],
            unitprice=[0, 1, 1, 2, 3, 5, 5, -1, None],
            totalprice=[0, 1, 2, 5, 10, 75, -30, None, None],
            paymentmethod=[" Cash", "cash", "CARD", "", None],
            cardnumber=[1000200030000042, 12, -5, None],
        ),
        "media_customer_reviews": _generate_rows(
            rng,
            80,
            new_id=[*range(60), None],
            franchiseid=[*range(1, 10), None],
            review_date=timestamps,
            review=REVIEWS,
        ),
    }
    return {name: _add_duplicates(rng, rows) for name, rows in tables.items()}


def _generate_failure_tables(rng: random.Random) -> dict[str, list[dict]]:
    timestamps = _generate_midnight_timestamps(rng)
    attempt_key_choices = {
        "dag_id": DAGS,
        "task_id": TASKS,
        "run_id": RUNS,
        "try_number": [1, 1, 2, 10],
    }
    payloads = _generate_rows(
        rng,
        150,
        **attempt_key_choices | {"try_number": [1, 2, 10, "2", 2.0, 2**31, None]},
        log_url=["https://logs.example/é?a=1", 5, None],
    )
    envelopes = _generate_rows(
        rng,
        220,
        event_id=range(150),
        ts=timestamps,
        source=["airflow.dbt"] * 9 + ["Airflow.Dbt"],
        detail_type=["DbtTaskFailed"] * 9 + ["DbtTaskRetried"],
        detail=[*map(json.dumps, payloads), *BROKEN_DETAILS * 3],
    )
    log_contents = [
        rng.choice(["\n", "\r\n"]).join(rng.choices(MESSAGES, k=num_messages))
        for num_messages in [1, 2, 2, 3, 3, 4, 4, 299, 400]
    ]
    primary_logs = _generate_rows(
        rng, 50, **attempt_key_choices, content=[*log_contents, "", " ", "\n", None]
    )
    log_lines = []
    for row in _deduplicate_by_key(
        _generate_rows(rng, 70, **attempt_key_choices), *attempt_key_choices
    ):
        sanitized_run_id = row["run_id"].replace(":", "_")
        stream_prefix = (
            f"dag_id={row['dag_id']}/run_id={sanitized_run_id}/task_id={row['task_id']}"
        )
        for line_no in rng.sample(
            range(-5, 2000), rng.choice([1, 1, 2, 2, 3, 3, 4, 5, 320])
        ):
            stream_name = f"{stream_prefix}/attempt={row['try_number']}.log"
            log_lines.append(
                {
                    "stream_name": stream_name,
                    "line_no": line_no,
                    "message": rng.choice(MESSAGES),
                }
            )
    attempts = _generate_rows(
        rng,
        400,
        **attempt_key_choices
        | {"run_id": [*RUNS, "r6", "r7"], "try_number": [0, 1, 1, 2, 3]},
        state=[
            "success",
            "success",
            "failed",
            "failed",
            "Failed",
            "up_for_retry",
            None,
        ],
        started_at=[*timestamps, None],
        ended_at=[*timestamps, None],
        log_url=["https://logs.example/é?a=\\\n", None],
    )
    return {
        "task_attempts": _add_sequential_ids(attempts, "attempt_id"),
        "envelopes": _add_duplicates(
            rng, _deduplicate_by_key(envelopes, "event_id", "ts")
        ),
        "primary_logs": _add_duplicates(
            rng, _deduplicate_by_key(primary_logs, *attempt_key_choices)
        ),
        "log_lines": _add_duplicates(
            rng, _deduplicate_by_key(log_lines, "stream_name", "line_no")
        ),
    }


def _generate_repair_tables(rng: random.Random) -> dict[str, list[dict]]:
    timestamps = _generate_midnight_timestamps(rng)
    flag_values = [True, True, True, False, None]
    incidents = _generate_rows(
        rng,
        120,
        started_at=timestamps,
        ended_at=[*timestamps, None],
        dag_id=DAGS,
        task_id=TASKS,
        run_id=RUNS,
        try_number=[1, 1, 2, 10],
        error_type=[
            *["missing_column", "compile_error"] * 3,
            "data_quality",
            "Timeout",
            None,
        ],
        retry_count=[0, 2, 3, None],
        previous_attempts=[[], ["a note", None], None],
        validation_passed=flag_values,
        merged=flag_values,
        retrigger_run_id=[*RUNS, None],
        retrigger_succeeded=flag_values,
    )
    line_counts = [
        "0",
        "1",
        "007",
        "20",
        "40",
        "41",
        "-",
        "",
        "-3",
        "5\n",
        "1234567890",
        "٣",
    ]
    file_changes = _generate_rows(
        rng,
        200,
        incident_id=range(130),
        added=line_counts,
        removed=line_counts,
        path=[
            *(f"models/{n}.sql" for n in range(12)),
            "Models/a",
            " models/a",
            "models_old/a",
        ],
    )
    described_columns = _generate_rows(
        rng,
        700,
        incident_id=range(130),
        table_name=["shops", "Shops"],
        row_no=range(6),
        col_name=[
            "city",
            "City",
            "cité",
            "total",
            "totals",
            " #id",
            "# Heading",
            "",
            None,
        ],
        data_type=["string", "String", "int", None],
    )
    return {
        "incidents": _add_sequential_ids(incidents, "incident_id"),
        "file_changes": _deduplicate_by_key(file_changes, "incident_id", "path"),
        "described_columns": _deduplicate_by_key(
            described_columns, "incident_id", "table_name", "row_no"
        ),
    }
