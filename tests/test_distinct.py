"""Test that distinct counts are exact regardless of how IDs are partitioned into sets."""

import pytest

from proofbox.models import marts
from proofbox.models.lineage import FACT, resolve
from proofbox.operators.distinct import distinct_counts
from proofbox.operators.frames import from_records
from tests.examples import CLEAN_TABLES
from tests.support import collect_sorted
from tests.test_query_plans import get_query_plan


@pytest.mark.parametrize("rows_per_set", [3, 1_000])
def test_distinct_counts_handle_duplicate_and_null_ids(
    spark, either_size, rows_per_set
):
    rows = [("hot", i % 40, i % 7) for i in range(100)]
    rows += [(None, 1, 1), (None, 1, 2), (None, None, 2)] * 2 + [("blank", None, None)]
    df = from_records(spark, rows, "product string, sale bigint, buyer int")
    counts_df = distinct_counts(
        df, ["product"], {"sales": "sale", "buyers": "buyer"}, rows_per_set
    )
    assert counts_df.dtypes[1:] == [("sales", "bigint"), ("buyers", "bigint")]
    assert collect_sorted(counts_df) == [("blank", 0, 0), ("hot", 40, 7), (None, 1, 2)]


@pytest.mark.parametrize(
    "mart", [marts.gold_franchise_performance, marts.gold_product_performance]
)
def test_performance_marts_preaggregate_ids_before_shuffle(
    stored, large_data, monkeypatch, mart
):
    plans, original_reusable = [], marts.reusable

    def record_plan(df):
        plans.append(get_query_plan(df, "simple"))
        return original_reusable(df)

    monkeypatch.setattr(marts, "reusable", record_plan)
    mart(original_reusable(resolve(FACT, stored(CLEAN_TABLES))))
    assert "partial_collect_set(transaction_id" in plans[0]
    assert "Expand" not in plans[0]
