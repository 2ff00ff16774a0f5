"""Tests for the silver and gold models, with hand-computed expected results."""

import re
from datetime import UTC, date, datetime

import pytest

from proofbox.models import lineage, marts
from tests.examples import (
    AS_OF,
    BLOCKED_TABLES,
    FRANCHISES,
    SALES,
    create_source_dataframes,
    sale,
)
from tests.support import at, collect_sorted
from tests.test_query_plans import get_query_plan


@pytest.fixture
def model(spark):
    def build_model(name, as_of=AS_OF, **table_overrides):
        return lineage.resolve(
            name,
            create_source_dataframes(spark, BLOCKED_TABLES | table_overrides),
            as_of,
        )

    return build_model


def test_customers_are_cleaned_and_deduplicated(model):
    customers_df = model("silver_customers")
    assert collect_sorted(
        customers_df, "customer_id", "first_name", "full_name", "gender"
    ) == [
        (1, "Ann", "Ann O'neil", "Female"),
        (2, "Jean-luc", None, "Male"),
        (3, "Lee", "Lee Park", "Unknown"),
        (4, "Sam", "Sam Roy", "Unknown"),
    ]


def test_invalid_sales_are_dropped_and_price_mismatches_are_flagged(model):
    sales_df = model("silver_transactions")
    assert collect_sorted(sales_df, "transaction_id") == [(n,) for n in range(1, 8)]
    assert collect_sorted(
        sales_df.filter("has_price_mismatch"), "transaction_id", "total_price"
    ) == [(3, 75)]
    assert "cardnumber" not in sales_df.columns


def test_unmatched_supplier_id_becomes_null(model):
    franchises_df = model("gold_dim_franchises")
    assert collect_sorted(
        franchises_df, "franchise_id", "supplier_id", "supplier_is_approved"
    ) == [
        (10, 1, True),
        (11, 2, False),
        (12, None, None),
        (13, None, None),
        (14, 3, False),
    ]


def test_fact_sales_fans_out_on_duplicate_franchises_but_not_customers(model):
    fact_df = model(
        "gold_fact_sales", sales_franchises=[*FRANCHISES, {"franchiseid": 12}]
    )
    assert collect_sorted(fact_df, "transaction_id") == [
        (n,) for n in (1, 2, 3, 4, 5, 6, 7, 7)
    ]
    assert (
        collect_sorted(fact_df.filter("customer_id = 99"), "customer_name")
        == [(None,)] * 3
    )


def test_franchise_performance(model, either_size):
    sales = [*SALES, sale(11, 1, 10, None, "Bun", 1, 1, 1)]
    performance_df = model("gold_franchise_performance", sales_transactions=sales)
    assert collect_sorted(
        performance_df.drop("franchise_name", "franchise_city", "franchise_country")
    ) == [
        (10, at("2024-04-01"), 75, 7, 1, 1, 75.0, "Bun", 1),
        (10, at("2024-05-01"), 200, 30, 2, 1, 100.0, "Bun", 1),
        (10, None, 1, 1, 1, 1, 1.0, None, 1),
        (11, at("2024-03-01"), 0, 2, 2, 1, 0.0, "Bun", 1),
        (11, at("2024-05-01"), 200, 40, 1, 1, 200.0, "Pie", 1),
        (12, at("2024-05-01"), 25, 5, 1, 1, 25.0, "Pie", 3),
    ]


def test_customer_lifetime_value(model):
    ltv_df = model("gold_customer_ltv")
    assert collect_sorted(ltv_df, "customer_id", *ltv_df.columns[5:]) == [
        (1, 2, 200, 100.0, 30, "Active", "High Value"),
        (2, 1, 75, 75.0, 90, "At Risk", "Medium Value"),
        (3, 2, 0, 0.0, 91, "Churned", "Low Value"),
        (99, 2, 225, 112.5, 31, "At Risk", "High Value"),
    ]
    silver_dfs = map(model, lineage.MODELS["gold_fact_sales"].inputs)
    assert collect_sorted(
        marts.customer_ltv_from_silver(*silver_dfs, AS_OF)
    ) == collect_sorted(ltv_df)


def test_only_skewed_customers_are_repartitioned_by_order(stored, large_data):
    customer_ids = [1] * 500 + list(range(2, 1_502))
    sales = [
        sale(n, customer_id, 10, "2024-01-01", "Bun", 1, 2, 2)
        for n, customer_id in enumerate(customer_ids)
    ]
    sources = stored(BLOCKED_TABLES | {"sales_transactions": sales * 2})
    ltv_df = lineage.resolve("gold_customer_ltv", sources, AS_OF)
    assert re.search(
        r"hashpartitioning\(customer_id#\w+, \d+\), REPARTITION", get_query_plan(ltv_df)
    )
    assert collect_sorted(ltv_df, "customer_id", "total_orders", "lifetime_value") == [
        (1, 500, 2_000),
        *[(customer_id, 1, 4) for customer_id in range(2, 1_502)],
    ]


def test_recency_is_measured_from_today_by_default(model):
    start_date = datetime.now(UTC).date()
    ltv_df = model("gold_customer_ltv", as_of=None).filter("customer_id = 1")
    run_dates = {start_date, datetime.now(UTC).date()}
    assert ltv_df.first().days_since_last_purchase in {
        (d - date(2024, 5, 31)).days for d in run_dates
    }


def test_product_performance_is_sorted_by_revenue_descending(model, either_size):
    assert list(map(tuple, model("gold_product_performance").collect())) == [
        ("Pie", 2, 45, 225, 5.0, 2, 1, 45.0, 1),
        ("Bun", 3, 18, 175, 6.67, 2, 3, 35.0, 2),
        ("Tart", 2, 21, 100, 5.0, 2, 2, 20.0, 3),
    ]


def test_review_sentiment_includes_all_known_franchises(model):
    assert collect_sorted(
        model("gold_review_sentiment").drop("franchise_name", "city", "country")
    ) == [
        (10, 3, 4.97, 3, 0, 0, 0, "Strong Reputation"),
        (11, 3, 2.5, 0, 2, 1, 0, "Mixed Reputation"),
        (12, 3, 0.5, 0, 0, 2, 1, "Poor Reputation"),
        (13, 2, None, 0, 0, 0, 2, "No Reviews"),
        (14, 0, None, 0, 0, 0, 0, "No Reviews"),
    ]


def test_models_depend_only_on_earlier_stages():
    available = set(lineage.get_upstream_sources(lineage.MODELS))
    for stage in lineage.STAGES:
        assert all(available.issuperset(model.inputs) for model in stage)
        available.update(model.name for model in stage)


def test_downstream_selection():
    assert lineage.with_downstream("silver_suppliers") == [
        "silver_suppliers",
        "gold_dim_suppliers",
        "gold_dim_franchises",
    ]
    with pytest.raises(ValueError, match="Unknown model"):
        lineage.with_downstream("silver_typo")
