"""Test the Spark query plan properties required to scale to large inputs."""

import io
import re
from contextlib import redirect_stdout

import pytest

from proofbox.analytics import queries as analytics
from proofbox.analytics import summaries
from proofbox.failures import queries as failures
from proofbox.failures.diagnosis import diagnose_attempts
from proofbox.failures.logs import attach_logs
from proofbox.models.lineage import MODELS, read_model
from proofbox.quality import queries as quality
from proofbox.sources.readers import read_sources
from tests.support import data_folder


@pytest.fixture
def tables():
    return data_folder("sf0.001")


def get_query_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def assert_plan_is_scalable(df):
    plan = get_query_plan(df, "simple")
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|Python|InArrow", plan
    )
    # Only the window over per-slice totals may be unpartitioned, since it has one row per slice.
    unpartitioned_sort_columns = re.findall(
        r"windowspecdefinition\(([^,#]*)[^,]* (?:ASC|DESC)", plan
    )
    assert set(unpartitioned_sort_columns) <= {"_slice"}


@pytest.mark.parametrize("name", MODELS)
def test_model_plans_are_jvm_only_and_distributed(spark, tables, large_data, name):
    assert_plan_is_scalable(read_model(spark, tables, name))


@pytest.mark.parametrize(
    "query",
    [
        analytics.sales_cube,
        analytics.customer_status_migration,
        analytics.reputation_and_revenue,
        failures.admit_first_per_day,
        failures.classify_failures,
    ],
)
def test_report_plans_are_jvm_only_and_distributed(spark, tables, large_data, query):
    assert_plan_is_scalable(query(spark, tables))


def test_validity_filter_is_pushed_down_and_card_number_is_pruned(spark, tables):
    plan = get_query_plan(read_model(spark, tables, "gold_fact_sales"))
    assert (
        "GreaterThan(quantity,0)" in plan and "GreaterThanOrEqual(unitprice,0)" in plan
    )
    assert "cardnumber" not in plan


def test_claim_ledger_pushes_down_timestamp_and_source_filters(spark, tables):
    plan = get_query_plan(failures.claim_ledger(spark, tables))
    assert "GreaterThanOrEqual(ts," in plan and "EqualTo(source," in plan


def test_payloads_and_reviews_are_parsed_once(spark, tables):
    assert (
        get_query_plan(failures.admit_first_per_day(spark, tables), "simple").count(
            "from_json"
        )
        == 1
    )
    assert (
        get_query_plan(quality.doubtful_ratings(spark, tables), "simple").count(
            "split("
        )
        == 1
    )


def test_per_key_limits_apply_before_shuffle(spark, tables):
    assert "partial_min(" in get_query_plan(
        read_model(spark, tables, "silver_customers"), "simple"
    )
    for query in (failures.tail_logs, summaries.latest_reviews):
        assert re.search(
            r"WindowGroupLimit .*Partial",
            get_query_plan(query(spark, tables), "simple"),
        )


def test_selecting_customer_id_prunes_other_columns(spark, tables):
    customer_ids_df = read_model(spark, tables, "silver_customers").select(
        "customer_id"
    )
    assert "ReadSchema: struct<customerid:bigint>" in get_query_plan(customer_ids_df)


def test_reconciliation_scans_raw_sales_once(spark, tables, large_data):
    assert (
        get_query_plan(quality.layer_reconciliation(spark, tables)).count(
            "sales_transactions"
        )
        == 1
    )


def test_sales_cube_reads_materialized_projection(spark, tables, large_data):
    plan = get_query_plan(analytics.sales_cube(spark, tables))
    assert "sales_transactions" not in plan and "payment_method" not in plan


def test_diagnosis_does_not_shuffle_scheduler_log_text(spark, tables, large_data):
    inputs = read_sources(
        spark, tables, ["incidents", "primary_logs", "log_lines"]
    ).values()
    assert "partial_first(log_text" in get_query_plan(attach_logs(*inputs))
    assert "partial_first(log_text" not in get_query_plan(diagnose_attempts(*inputs))


def test_line_counts_and_log_tails_share_one_archive_scan(spark, tables):
    log_tails_df = failures.tail_logs(spark, tables)
    log_tails_df.collect()
    assert "ReusedExchange" in get_query_plan(log_tails_df)
