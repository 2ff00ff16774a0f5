"""Test data quality check definitions and verify that audits detect known bad records."""

import pytest

from proofbox.models.silver import silver_customer_reviews, silver_transactions
from proofbox.operators.frames import from_records
from proofbox.quality import audits
from proofbox.quality.suite import ALL_CHECKS, GOLD_CHECKS, SILVER_CHECKS, Check
from tests.examples import REVIEWS, SALES, sale
from tests.support import at, raw_table, collect_sorted


@pytest.fixture
def tables(spark):
    child_rows = [
        (1, "a"),
        (1, "A"),
        (2, "A"),
        (2, ""),
        (3, None),
        (None, "a"),
        (None, "a"),
    ]
    parent_rows = [(1, "a"), (1, "a"), (7, "z"), (7, "z"), (None, None)]
    return {
        "child": from_records(spark, child_rows, "id bigint, code string"),
        "parent": from_records(spark, parent_rows, "id int, code string"),
    }


def test_suite_has_36_checks_with_one_warning():
    assert (
        len(SILVER_CHECKS),
        len(GOLD_CHECKS),
        len({c.name for c in ALL_CHECKS}),
    ) == (16, 20, 36)
    assert [c.column for c in ALL_CHECKS if c.severity == "warn"] == ["supplier_id"]


def test_rejects_unknown_check_type():
    with pytest.raises(ValueError, match="positive"):
        Check("child", "id", "positive")


def test_rejected_and_valid_counts_sum_to_raw_count(spark):
    raw_df = raw_table(spark, "sales_transactions", [*SALES, {}])
    rejected_df = audits.rejected_transactions(raw_df)
    missing_id_reasons = ("no_transaction_id", "no_customer_id", "no_franchise_id")
    assert collect_sorted(rejected_df, "transactionid", "reasons") == [
        (8, ("bad_quantity",)),
        (9, ("bad_unit_price",)),
        (10, ("no_customer_id",)),
        (None, (*missing_id_reasons, "bad_quantity", "bad_unit_price")),
    ]
    assert rejected_df.count() + silver_transactions(raw_df).count() == raw_df.count()


def test_dedupe_keeps_latest_valid_transaction_version(spark):
    versions = [
        sale(1, 1, 10, None, "Bun", 1, 1, 1),
        sale(1, 1, 10, "2024-01-01", "Bun", 1, 1, 1),
        sale(1, 2, 10, "2024-01-02", None, 1, 1, 1),
        sale(1, 2, 10, "2024-01-02", "Tart", 9, 1, None),
        sale(1, 1, 10, "2024-01-03", "Bun", 0, 1, 1),
    ]
    deduped_df = audits.dedupe_transactions(
        silver_transactions(raw_table(spark, "sales_transactions", versions))
    )
    columns = ("transaction_ts", "product", "quantity", "total_price", "copies")
    assert collect_sorted(deduped_df, *columns) == [
        (at("2024-01-02"), "Tart", 9, None, 4)
    ]
    assert collect_sorted(
        audits.dedupe_transactions(deduped_df).drop("copies")
    ) == collect_sorted(deduped_df.drop("copies"))


def test_flags_suspect_ratings(spark):
    reviews_df = silver_customer_reviews(
        raw_table(spark, "media_customer_reviews", REVIEWS)
    )
    assert collect_sorted(audits.doubtful_ratings(reviews_df).drop("franchise_id")) == [
        (1, 5.0, True, False, False, False),
        (2, 5.9, False, False, True, False),
        (4, 3.0, False, True, False, False),
        (5, 2.0, False, False, False, True),
        (6, 0.0, True, False, False, False),
        (7, 1.0, False, True, False, False),
    ]
