"""Edge case tests for column expressions."""

import itertools
import re
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from proofbox.functions import cleaning, dates, log_text, money, ratings, segments
from proofbox.operators.frames import from_records
from tests.support import at, collect_sorted, settings


def evaluate(spark, function, data_types, inputs):
    """Apply a column function to each input tuple and return the results as a list."""
    schema = ", ".join(
        f"c{index} {data_type}" for index, data_type in enumerate(data_types)
    )
    df = from_records(spark, inputs, schema)
    return df.select(function(*df.columns)).toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (
            cleaning.tidy_title,
            "string",
            {" o'neil mary-ANN ": "O'neil Mary-ann", "éA\t": "Éa\t"},
        ),
        (
            cleaning.normalize_gender,
            "string",
            {
                " F ": "Female",
                "MALE": "Male",
                "m\t": "Unknown",
                "": "Unknown",
                None: "Unknown",
            },
        ),
        (
            cleaning.parse_yes_flag,
            "string",
            {" y ": True, "Y": True, "yes": False, None: False},
        ),
        (
            cleaning.mask_card_number,
            "bigint",
            # Synthetic card numbers.
            {
                1000200030000042: "**** **** **** 0042",
                12: "**** **** **** 12",
                None: None,
            },
        ),
        (
            ratings.extract_star_rating,
            "string",
            {
                "4 / 5": 4.0,
                "4.25/5": 5.0,
                "10/5": 0.0,
                "1/5/2024": 1.0,
                "7/5": None,
                None: None,
            },
        ),
        (
            ratings.sentiment_bucket,
            "double",
            {
                4.0: "Positive",
                3.9: "Neutral",
                2.5: "Neutral",
                2.4: "Negative",
                None: "Unrated",
            },
        ),
        (
            ratings.reputation_tier,
            "double",
            {
                4.0: "Strong Reputation",
                2.5: "Mixed Reputation",
                2.49: "Poor Reputation",
                None: "No Reviews",
            },
        ),
        (
            segments.recency_status,
            "int",
            {
                -1: "Active",
                30: "Active",
                31: "At Risk",
                90: "At Risk",
                91: "Churned",
                None: "Churned",
            },
        ),
        (
            segments.value_segment,
            "bigint",
            {
                200: "High Value",
                199: "Medium Value",
                75: "Medium Value",
                None: "Low Value",
            },
        ),
        (
            log_text.message_signature,
            "string",
            {
                "[1:2]  took 30 ms [7]": "took # ms [#]",
                "[open 12": "[open #",
                "[a\nb]": "",
            },
        ),
    ],
)
def test_one_argument_function(spark, function, kind, cases):
    assert evaluate(spark, function, [kind], [(value,) for value in cases]) == list(
        cases.values()
    )


def test_recency_status_accepts_custom_thresholds(spark):
    def get_custom_status(days):
        return segments.recency_status(days, active_days=7, at_risk_days=14)

    assert evaluate(spark, get_custom_status, ["int"], [(7,), (8,), (15,)]) == list(
        segments.RECENCY_STATUSES
    )


def test_price_mismatch(spark):
    cases = {
        (2, 5, 10): False,
        (2, 5, 11): True,
        (2, 5, None): False,
        (2**62, 4, 0): True,
    }
    assert evaluate(spark, money.price_mismatch, ["bigint"] * 3, cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("function", "factor"), [(money.rounded_ratio, 1), (money.rounded_percent, 100)]
)
def test_ratios_match_decimal_half_up_rounding(spark, function, factor):
    pairs = list(itertools.product(range(-210, 211), [-8, 3, 200, 4000, 20000]))
    expected = [
        float(
            (Decimal(numerator * factor) / denominator).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )
        for numerator, denominator in pairs
    ]
    actual = evaluate(spark, function, ["bigint"] * 2, [*pairs, (1, 0), (None, 1)])
    assert actual == [*expected, None, None]


def test_line_functions_match_python_reference_for_all_short_texts(spark):
    texts = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product("é\r\n", repeat=n)
    ]
    split_texts = [re.split(r"\r\n|\r|\n", text) for text in texts]
    lines_per_text = [parts if parts[-1] else parts[:-1] for parts in split_texts]
    inputs = [(text,) for text in texts]
    tails = evaluate(
        spark, lambda text: log_text.last_lines(text, 2), ["string"], inputs
    )
    assert tails == ["\n".join(lines[-2:]) for lines in lines_per_text]
    line_end_counts = evaluate(spark, log_text.count_line_ends, ["string"], inputs)
    assert line_end_counts == [len(parts) - 1 for parts in split_texts]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_date_functions_use_utc_regardless_of_session_time_zone(spark, zone):
    timestamps = [
        at("1969-12-31 23:59:59.999999"),
        at("2024-03-01"),
        at("2024-03-31 23:59:59"),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        date_col = dates.utc_date("ts")
        df = from_records(spark, [(ts,) for ts in timestamps], "ts timestamp").select(
            date_col,
            dates.utc_midnight(dates.month_start(date_col)),
            dates.in_period(F.col("ts"), date(2024, 3, 1), at("2024-03-31 23:59:59")),
        )
        assert collect_sorted(df) == [
            (date(1969, 12, 31), at("1969-12-01"), False),
            (date(2024, 3, 1), at("2024-03-01"), True),
            (date(2024, 3, 31), at("2024-03-01"), False),
        ]


def test_python_date_helpers():
    assert dates.next_month(date(2023, 12, 31)) == date(2024, 1, 1)
    assert dates.next_month(date(2024, 1, 31)) == date(2024, 2, 1)
    offset_datetime = datetime(2024, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert dates.as_utc(offset_datetime).date() == date(2023, 12, 31)
    assert dates.as_utc(date(2024, 1, 1)) == datetime(2024, 1, 1, tzinfo=UTC)
