"""Tests that models beat baselines on held-out data, avoid data leakage and handle tiny inputs."""

import json
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from proofbox.learning import causes, churn, forecast, queries, segments, text
from proofbox.models.lineage import read_model
from proofbox.operators.frames import from_records
from tests.examples import envelope, sale
from tests.support import data_folder, with_sample_dates, collect_sorted, write_tables

TRAINING_QUERIES = [
    queries.learn_failure_classes,
    queries.learn_review_sentiment,
    queries.learn_customer_churn,
    queries.learn_customer_segments,
    queries.forecast_franchise_revenue,
]


@pytest.fixture
def sample():
    return data_folder("sf0.01")


def read_metrics(output_dir):
    return json.loads(
        "".join(path.read_text() for path in output_dir.glob("metrics/*.json"))
    )


def assert_beats_majority_baseline(actual, predicted, margin, output_dir):
    accuracy = (actual == predicted).mean()
    assert accuracy >= actual.value_counts(normalize=True).max() + margin
    assert read_metrics(output_dir)["accuracy"] == pytest.approx(accuracy)


def test_failure_classes(spark, sample, tmp_path):
    result_pdf = queries.learn_failure_classes(spark, sample, str(tmp_path)).toPandas()
    assert result_pdf.incident_id.is_unique and (result_pdf.incident_id % 5 == 0).all()
    assert_beats_majority_baseline(
        result_pdf.actual_type, result_pdf.predicted_type, 0.35, tmp_path
    )
    predicted_fixable = result_pdf.predicted_type.isin(
        ["missing_column", "compile_error"]
    )
    false_fixable_count = (
        predicted_fixable & (result_pdf.actual_type == "data_quality")
    ).sum()
    assert read_metrics(tmp_path)["data_failures_called_fixable"] == false_fixable_count


def test_review_sentiment(spark, sample, tmp_path):
    predictions_df = queries.learn_review_sentiment(spark, sample, str(tmp_path))
    held_out_pdf = predictions_df.where("review_role = 'held_out'").toPandas()
    assert_beats_majority_baseline(
        held_out_pdf.sentiment_bucket, held_out_pdf.predicted_bucket, 0.25, tmp_path
    )

    is_held_out = (F.col("review_id") % 5 == 0) & F.isnotnull("star_rating")
    corrupted_text = F.concat(F.when(is_held_out, "0/5 ").otherwise(""), "review_text")
    corrupted_bucket = F.when(is_held_out, "Negative").otherwise(
        F.col("sentiment_bucket")
    )
    corrupted_df = read_model(spark, sample, "silver_customer_reviews").withColumns(
        {"review_text": corrupted_text, "sentiment_bucket": corrupted_bucket}
    )
    retrained_predictions_df = text.learn_review_sentiment(
        corrupted_df, str(tmp_path / "again")
    )
    columns = ("review_id", "predicted_bucket")
    assert collect_sorted(retrained_predictions_df, *columns) == collect_sorted(
        predictions_df, *columns
    )


def test_churn(spark, sample, tmp_path):
    scores_df = with_sample_dates(queries.learn_customer_churn)(
        spark, sample, str(tmp_path)
    )
    result_pdf = scores_df.toPandas()
    num_churned = result_pdf.churned.sum()
    num_retained = (~result_pdf.churned).sum()
    ranks = result_pdf.churn_probability.rank()[result_pdf.churned]
    auc = (ranks.sum() - num_churned * (num_churned + 1) / 2) / (
        num_churned * num_retained
    )
    assert auc > 0.8
    assert read_metrics(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.005)

    cutoffs = date(2024, 1, 1), date(2024, 3, 31)
    history_df = read_model(spark, sample, "silver_transactions").where(
        "transaction_date < '2024-04-01'"
    )
    history_scores_df = churn.learn_customer_churn(
        history_df, *cutoffs, str(tmp_path / "blind")
    )
    columns = ("customer_id", "churn_probability")
    assert collect_sorted(history_scores_df, *columns) == collect_sorted(
        scores_df, *columns
    )
    with pytest.raises(ValueError, match="outcomes"):
        churn.learn_customer_churn(
            history_df, date(2024, 1, 2), cutoffs[1], str(tmp_path)
        )


def test_forecast(spark, sample, tmp_path):
    forecast_df = with_sample_dates(queries.forecast_franchise_revenue)(
        spark, sample, str(tmp_path)
    )
    result_pdf = forecast_df.orderBy("franchise_id").toPandas()
    errors = {
        "forecast_absolute_error": (
            result_pdf.forecast_revenue - result_pdf.actual_revenue
        )
        .abs()
        .sum(),
        "repeat_absolute_error": (
            result_pdf.previous_revenue - result_pdf.actual_revenue
        )
        .abs()
        .sum(),
    }
    assert errors["forecast_absolute_error"] < errors["repeat_absolute_error"]
    assert read_metrics(tmp_path) == pytest.approx(errors)

    sales_df = read_model(spark, sample, "silver_transactions")
    monthly_revenue_df = sales_df.groupBy(F.trunc("transaction_date", "month")).sum(
        "total_price"
    )
    revenue_by_month = dict(collect_sorted(monthly_revenue_df))
    assert result_pdf.previous_revenue.sum() == revenue_by_month[date(2024, 5, 1)]
    history_df = sales_df.where("transaction_date < '2024-06-01'")
    history_forecast_df = forecast.forecast_franchise_revenue(
        history_df, date(2024, 6, 1), str(tmp_path / "blind")
    )
    assert collect_sorted(history_forecast_df, "franchise_id") == collect_sorted(
        history_df.select("franchise_id").distinct()
    )
    assert np.allclose(
        history_forecast_df.orderBy("franchise_id").toPandas().forecast_revenue,
        result_pdf.forecast_revenue,
    )


def test_segments_are_compact_and_ordered_by_lifetime_value(spark, sample, tmp_path):
    segments_df = with_sample_dates(queries.learn_customer_segments)(
        spark, sample, str(tmp_path)
    )
    result_pdf = segments_df.toPandas()
    log_features = np.log1p(result_pdf[list(segments.RFM_COLUMNS)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(result_pdf.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert result_pdf.groupby("segment").lifetime_value.mean().is_monotonic_increasing
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(result_pdf)), result_pdf.segment - 1
    ]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.4 * (scaled_features.to_numpy() ** 2).sum()

    subset_df = segments_df.where("total_orders = 3")
    assert collect_sorted(
        segments.assign_customer_segments(subset_df.drop("segment"), str(tmp_path))
    ) == collect_sorted(subset_df)


def test_five_distinct_points_produce_five_segments(spark, tmp_path):
    lifetime_values = [0] * 50 + [-3, 1, 2, 3, 10**6]
    rows = [
        (customer_id, 7, 1, value) for customer_id, value in enumerate(lifetime_values)
    ]
    schema = "customer_id int, days_since_last_purchase int, total_orders int, lifetime_value int"
    segments_df = segments.learn_customer_segments(
        from_records(spark, rows, schema), str(tmp_path)
    )
    assert dict(collect_sorted(segments_df, "lifetime_value", "segment")) == {
        -3: 1,
        0: 1,
        1: 2,
        2: 3,
        3: 4,
        10**6: 5,
    }


def test_unknown_failures_cluster_by_distinctive_log_line(spark, either_size):
    # Synthetic logs. All share a wrapper error and a warning, so neither identifies the cause.
    common_prefix = "[t] INFO - begins\n[t] WARNING - slow: 5 ms\n[t] ERROR - task died\n  frame 3\n"
    last_lines = [
        *[f"[t] ERROR - No space left under /scratch/{n}" for n in range(3)],
        "[t] ERROR - Login to db-1.example as 'ann' refused",
        "[t] ERROR - \x1b[31mLogin\x1b[0m to db-22.example as 'lee' refused",
        "",
        *["[t] ERROR - Compilation Error"] * 7,
    ]
    rows = [
        ("d", "r", "t", n, "primary", common_prefix + line)
        for n, line in enumerate(last_lines)
    ]
    logs_df = from_records(
        spark,
        [*rows, ("d", "r", "t", 99, "none", "(no log found)")],
        "dag_id string, run_id string, task_id string, try_number int, "
        "log_source string, log_text string",
    )
    clusters_df = causes.cluster_unknown_failures(logs_df)
    assert collect_sorted(
        clusters_df, "try_number", "cluster_size", "cause", "suggested_marker"
    ) == [
        *[
            (n, 3, "ERROR - No space left under *", "No space left under")
            for n in (0, 1, 2)
        ],
        *[(n, 2, "ERROR - Login to * as * refused", "Login to") for n in (3, 4)],
        (5, 1, "(no telling line)", None),
        (99, 1, "(no log found)", None),
    ]


def test_clustering_uses_cause_on_first_line_of_long_log(spark, tmp_path):
    def make_log_lines(first_line):
        return [first_line, *["[t] INFO - still going"] * 999]

    attempt = {"dag_id": "d", "task_id": "t", "run_id": "r"}
    stream_prefix = "dag_id=d/run_id=r/task_id=t"
    archived_logs = {
        2: make_log_lines("[t] ERROR - Disk 2 is full"),
        3: make_log_lines("[t] ERROR - Compilation Error"),
    }
    tables = {
        "envelopes": [envelope(n, "2024-01-01", try_number=n) for n in (1, 2, 3, 4)],
        "primary_logs": [
            attempt | {"try_number": 1, "content": "\n".join(archived_logs[2])}
        ],
        "log_lines": [
            {
                "stream_name": f"{stream_prefix}/attempt={n}.log",
                "line_no": index,
                "message": message,
            }
            for n, lines in archived_logs.items()
            for index, message in enumerate(lines)
        ],
    }
    clusters_df = queries.cluster_unknown_failures(
        spark, write_tables(tmp_path, tables)
    )
    assert collect_sorted(clusters_df, "try_number", "cause") == [
        (1, "ERROR - Disk # is full"),
        (2, "ERROR - Disk # is full"),
        (4, "(no log found)"),
    ]


@pytest.mark.parametrize("query", [*TRAINING_QUERIES, queries.cluster_unknown_failures])
def test_empty_input_returns_no_rows(spark, empty_location, query):
    assert collect_sorted(with_sample_dates(query)(spark, empty_location)) == []


@pytest.mark.parametrize("query", [*TRAINING_QUERIES, queries.cluster_unknown_failures])
def test_dirty_input_returns_non_null_predictions(spark, untidy_location, query):
    rows = collect_sorted(with_sample_dates(query)(spark, untidy_location))
    assert rows and all(row[-1] is not None for row in rows)


@pytest.mark.parametrize("trained", [False, True])
@pytest.mark.parametrize("query", TRAINING_QUERIES)
def test_predicts_with_zero_or_one_training_example(spark, tmp_path, query, trained):
    ids = [5, 6] if trained else [5]
    attempt = {"dag_id": "d", "task_id": "t", "run_id": "r", "try_number": 1}
    non_training_date = (
        "2024-05-01" if query is queries.forecast_franchise_revenue else "2024-03-01"
    )
    sale_date = "2023-12-01" if trained else non_training_date
    tables = {
        "sales_transactions": [sale(1, 1, 10, sale_date, "Bun", 1, 5, 5)],
        "media_customer_reviews": [
            {"new_id": row_id, "review": "5/5"} for row_id in ids
        ],
        "incidents": [
            attempt | {"incident_id": row_id, "error_type": "unknown"} for row_id in ids
        ],
        "primary_logs": [attempt | {"content": "stopped"}],
    }
    [row] = collect_sorted(
        with_sample_dates(query)(spark, write_tables(tmp_path, tables))
    )
    assert isinstance(row[-1], str) or 0 <= row[-1] <= 5
