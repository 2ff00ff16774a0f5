"""Train a model on the raw tables at a location, and return its predictions.

The model and its metrics are written to ``output``, which defaults to a new folder in the
cluster's shared storage.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from proofbox.failures.events import parse_failure_events, filter_valid_failures
from proofbox.failures.logs import get_full_logs
from proofbox.failures.triage import TRIAGE_SOURCES
from proofbox.functions.dates import today
from proofbox.functions.segments import AT_RISK_DAYS
from proofbox.learning import causes, churn, forecast, segments, text
from proofbox.models.lineage import read_model
from proofbox.models.queries import read_customer_ltv
from proofbox.sinks.folders import new_folder
from proofbox.sources.readers import read_sources

CHURN_HORIZON = timedelta(days=AT_RISK_DAYS)


def learn_failure_classes(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Train a failure log classifier on past diagnoses and evaluate it on held-out incidents."""
    tables = read_sources(
        spark, location, ["incidents", "primary_logs", "log_lines"]
    ).values()
    return text.learn_failure_classes(
        *tables, output or new_folder(spark, "failure-classes")
    )


def learn_review_sentiment(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on rated reviews, then score unrated and held-out reviews."""
    reviews = read_model(spark, location, "silver_customer_reviews")
    return text.learn_review_sentiment(
        reviews, output or new_folder(spark, "sentiment")
    )


def learn_customer_churn(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict churn (no purchase in the 90 days after ``cutoff``), training on the prior 90."""
    sales = read_model(spark, location, "silver_transactions")
    model_dir = output or new_folder(spark, "churn")
    # Default to the latest cutoff whose label window is complete.
    cutoff = cutoff or today() - timedelta(days=1) - CHURN_HORIZON
    return churn.learn_customer_churn(sales, cutoff - CHURN_HORIZON, cutoff, model_dir)


def learn_customer_segments(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    customers = read_customer_ltv(spark, location, as_of)
    return segments.learn_customer_segments(
        customers, output or new_folder(spark, "segments")
    )


def forecast_franchise_revenue(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Forecast each franchise's revenue for a month and compare it with actuals."""
    sales = read_model(spark, location, "silver_transactions")
    model_dir = output or new_folder(spark, "forecast")
    return forecast.forecast_franchise_revenue(sales, month or today(), model_dir)


def cluster_unknown_failures(spark: SparkSession, location: str) -> DataFrame:
    """Cluster failed task attempts that match no rule by likely cause, and suggest new rules."""
    envelopes, primary, archive = read_sources(spark, location, TRIAGE_SOURCES).values()
    failures = filter_valid_failures(parse_failure_events(envelopes))
    return causes.cluster_unknown_failures(get_full_logs(failures, primary, archive))
