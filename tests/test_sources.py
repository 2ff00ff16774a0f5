"""Test reading and profiling raw tables."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from proofbox.models.lineage import resolve
from proofbox.operators.frames import from_records
from proofbox.sources import profiling, queries
from proofbox.sources.readers import MissingColumnsError, conform, read_source
from proofbox.sources.schemas import SALES_SOURCES, SOURCE_COLUMNS
from tests.examples import AS_OF, CLEAN_TABLES, create_source_dataframes
from tests.support import at, collect_sorted, settings, sql_rows


@pytest.fixture
def sources(spark):
    return create_source_dataframes(spark, CLEAN_TABLES)


def test_reports_all_missing_columns_in_one_error(sources):
    sources["sales_customers"] = sources["sales_customers"].drop("gender", "state")
    sources["sales_suppliers"] = sources["sales_suppliers"].drop("approved")
    message = "sales_customers lacks state, gender; sales_suppliers lacks approved"
    with pytest.raises(MissingColumnsError, match=message):
        conform(sources)


def test_conform_tolerates_compatible_schema_drift(sources):
    customers_df = sources["sales_customers"]
    drifted_df = customers_df.select(
        F.lit("x").alias("extra"),
        *reversed(customers_df.drop("customerid", "customer_loyalty_score").columns),
        F.col("customerid").cast("int").alias("customerID"),
    )
    conformed_df = conform({"sales_customers": drifted_df})["sales_customers"]
    assert conformed_df.dtypes == customers_df.dtypes
    assert collect_sorted(conformed_df) == collect_sorted(customers_df)


@pytest.mark.parametrize(
    ("kind", "stored", "instant"),
    [
        ("timestamp_ntz", at("2024-03-10 02:30"), at("2024-03-10 02:30")),
        ("date", date(2024, 3, 10), at("2024-03-10")),
    ],
)
def test_timezone_naive_values_are_read_as_utc(spark, kind, stored, instant):
    schema = f"new_id bigint, franchiseid bigint, review_date {kind}, review string"
    reviews_df = from_records(spark, [(1, 1, stored, "")], schema)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        conformed_df = conform({"media_customer_reviews": reviews_df})[
            "media_customer_reviews"
        ]
        assert collect_sorted(conformed_df, "review_date") == [(instant,)]


def test_decimal_prices_preserve_precision(sources):
    price_columns = ("unitprice", "totalprice")
    decimal_prices = {
        name: (F.col(name) / 100).cast("decimal(9,2)") for name in price_columns
    }
    sources["sales_transactions"] = sources["sales_transactions"].withColumns(
        decimal_prices
    )
    mart_df = resolve("gold_customer_ltv", conform(sources), AS_OF).filter(
        "customer_id = 99"
    )
    assert collect_sorted(mart_df, "lifetime_value", "avg_order_value") == [
        (Decimal("2.25"), 1.13)
    ]


def test_reads_source_from_catalog(spark, sources, warehouse):
    warehouse.publish_table(sources["sales_suppliers"], "sales_suppliers", "bronze")
    actual_df = read_source(spark, "sales_suppliers", "catalog:bronze")
    assert collect_sorted(actual_df) == collect_sorted(sources["sales_suppliers"])


def test_validation_reports_schema_drift(sources):
    reviews_df = sources["media_customer_reviews"].toDF(
        "NEW_ID", "franchiseid", "review_date", "a.b"
    )
    report_df = profiling.validate_sources({"media_customer_reviews": reviews_df})
    assert collect_sorted(report_df.drop("table_name")) == [
        ("a.b", "undeclared", 11, False),
        ("franchiseid", "present", 12, False),
        ("new_id", "present", 12, False),
        ("review", "missing", None, False),
        ("review_date", "present", 0, False),
    ]


def test_tables_matching_declared_schema_report_no_drift(dataset):
    spark, location = dataset
    report_df = queries.source_drift(spark, location)
    assert (
        collect_sorted(report_df, "status", "table_usable") == [("present", True)] * 47
    )


def test_sample_rows_does_not_require_sort_order(sources):
    assert profiling.sample_rows(sources["sales_transactions"], 3).count() == 3


def test_column_profile_has_exact_null_counts_and_approx_distinct_counts(dataset):
    spark, location = dataset
    profile = collect_sorted(queries.approx_column_profile(spark, location))
    exact_sql = " UNION ALL ".join(
        f"SELECT '{table}', '{column}', count(*), count(*) - count({column}), "
        f"count(DISTINCT {column}) FROM {table}"
        for table in SALES_SOURCES
        for column in SOURCE_COLUMNS[table]
    )
    for actual, expected in zip(profile, sql_rows(exact_sql, location), strict=True):
        assert actual[:4] == expected[:4]
        assert actual[4] == pytest.approx(expected[4], rel=0.05, abs=2)
