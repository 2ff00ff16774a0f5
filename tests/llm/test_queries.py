"""Test the built-in corpus queries on the sample tables against SQL and held-out labels."""

import pytest

from proofbox.llm import queries, sql
from proofbox.llm.tables import read_table
from tests.support import data_folder, collect_sorted, sql_rows


@pytest.fixture
def sample():
    return data_folder("sf0.01")


def test_near_duplicates_match_sql(spark, sample):
    expected = sql_rows(sql.NEAR_DUPLICATES_SQL, sample)
    assert collect_sorted(queries.near_duplicates(spark, sample)) == expected


def test_url_rules_match_sql(spark, sample):
    rows = collect_sorted(queries.url_verdicts(spark, sample))
    assert [row[:4] for row in rows] == sql_rows(sql.URL_RULES_SQL, sample)
    assert all(queries.URL_RULES.get(row[3], row[4]) == row[4] for row in rows)


def test_detects_all_fully_quoted_benchmark_items(spark, sample):
    contaminated_df = queries.benchmark_leaks(spark, sample).filter("contaminated")
    assert collect_sorted(contaminated_df, "doc_id") == sql_rows(
        sql.QUOTED_ITEMS_SQL, sample
    )


def test_held_out_quality_is_predicted(spark, sample):
    scored_df = queries.quality_scores(spark, sample).filter("held_out")
    labels_df = read_table(spark, sample, "labels")
    rows = collect_sorted(scored_df.join(labels_df, "doc_id"), "predicted", "quality")
    assert (
        sum(prediction == label for prediction, label in rows) >= 0.95 * len(rows) > 50
    )


def test_held_out_languages_are_predicted(spark, sample):
    predictions_df = queries.languages(spark, sample).filter("held_out")
    docs_df = read_table(spark, sample, "documents")
    rows = collect_sorted(predictions_df.join(docs_df, "doc_id"), "lang_pred", "lang")
    assert (
        sum(prediction == label for prediction, label in rows) >= 0.95 * len(rows) > 200
    )
