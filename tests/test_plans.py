"""Test candidate build diffs and their isolation from production tables."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from proofbox.failures.diagnosis import classify_failures
from proofbox.models.lineage import MODELS, resolve, with_downstream
from proofbox.plans import queries, sql
from proofbox.plans.candidate import diff_customer_ltv
from proofbox.quality.queries import layer_reconciliation
from tests.examples import (
    AS_OF,
    CLEAN_TABLES,
    SALES,
    create_source_dataframes,
)
from tests.support import collect_sorted, write_tables


def make_sources_with_sales(spark, sales):
    return create_source_dataframes(spark, CLEAN_TABLES | {"sales_transactions": sales})


def test_diff_does_not_modify_production_table(spark, warehouse, tmp_path):
    location = write_tables(tmp_path / "raw", CLEAN_TABLES)
    mart_df = resolve(
        "gold_customer_ltv", make_sources_with_sales(spark, SALES[1:]), AS_OF
    )
    production_files = warehouse.publish_table(
        mart_df, "gold_customer_ltv", "gold"
    ).inputFiles()
    assert queries.candidate_build_diff(spark, location, AS_OF).isEmpty()
    diff_df = queries.candidate_build_diff(spark, location, AS_OF, warehouse)
    assert collect_sorted(diff_df, "customer_id", "old_value", "new_value") == [
        (1, 100, 200)
    ]
    assert (
        spark.newSession().table("gold.gold_customer_ltv").inputFiles()
        == production_files
    )


def test_diff_reports_added_changed_and_removed_customers(spark):
    def build_mart(sales):
        return resolve(
            "gold_customer_ltv", make_sources_with_sales(spark, sales), AS_OF
        )

    diff_df = diff_customer_ltv(
        build_mart([*SALES[:3], SALES[4]]), build_mart([SALES[0], SALES[4], SALES[5]])
    )
    assert collect_sorted(
        diff_df, "customer_id", "change_kind", "old_value", "new_value"
    ) == [
        (1, "changed", 200, 100),
        (2, "removed", 75, None),
        (99, "added", None, 200),
    ]
