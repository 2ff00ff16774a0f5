"""Test that sketch estimates are within their error bounds of the exact results."""

import pytest

from proofbox.analytics import queries
from proofbox.models.sql import GOLD_CUSTOMER_LTV_SQL, SILVER_TRANSACTIONS_SQL
from tests.support import collect_sorted, sql_rows

EXACT_REACH_SQL = f"""
SELECT franchise_id, date_trunc('month', transaction_date)::DATE AS sales_month, count(*),
       count(DISTINCT customer_id)
FROM ({SILVER_TRANSACTIONS_SQL}) WHERE transaction_date IS NOT NULL
GROUP BY CUBE (franchise_id, sales_month) HAVING count(*) > 0
"""


def test_approx_reach_is_within_tolerance_at_every_grouping_level(dataset):
    spark, location = dataset
    estimates = collect_sorted(queries.approx_customer_reach(spark, location))
    for actual, expected in zip(
        estimates, sql_rows(EXACT_REACH_SQL, location), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_spend_quantile_rank_error_is_within_one_percent(dataset):
    spark, location = dataset
    spend_by_country: dict[str, list[int]] = {}
    statement = (
        f"SELECT customer_country, lifetime_value FROM ({GOLD_CUSTOMER_LTV_SQL})"
    )
    for country, spend in sql_rows(
        f"{statement} WHERE lifetime_value IS NOT NULL", location
    ):
        spend_by_country.setdefault(country, []).append(spend)

    quantiles = collect_sorted(queries.approx_spend_quantiles(spark, location))
    assert [row[:2] for row in quantiles] == [
        (c, p) for c in spend_by_country for p in (25, 50, 75, 90, 99)
    ]
    for country, percent, customer_count, spend in quantiles:
        values = spend_by_country[country]
        assert customer_count == len(values) and spend in values
        assert 100 * sum(value <= spend for value in values) >= (percent - 1) * len(
            values
        )
        assert 100 * sum(value < spend for value in values) <= (percent + 1) * len(
            values
        )
