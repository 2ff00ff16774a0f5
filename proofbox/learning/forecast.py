"""Forecast each franchise's revenue for a month from its prior monthly revenue."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proofbox.analytics.sales import monthly_revenue, fill_missing_months
from proofbox.functions.dates import in_period, next_month
from proofbox.learning.artifacts import report_metrics, save_and_load
from proofbox.sinks.folders import materialize

# Trailing window sizes, in months, for the mean daily revenue features.
LOOKBACK_MONTHS = (1, 3, 12)


def _build_lag_features(transactions: DataFrame, month: date) -> DataFrame:
    """Build features from prior months only, for each franchise's second month through ``month``."""
    sales = transactions.filter(in_period("transaction_ts", None, next_month(month)))
    franchise_window = Window.partitionBy("franchise_id").orderBy("sales_month")
    days_in_month = F.dayofmonth(F.last_day("sales_month"))
    daily_revenue = F.col("revenue") / days_in_month
    trailing_avgs = [
        F.avg(daily_revenue).over(franchise_window.rowsBetween(-n, -1))
        for n in LOOKBACK_MONTHS
    ]
    return (
        fill_missing_months(monthly_revenue(sales), until=next_month(month))
        .select(
            "franchise_id",
            "sales_month",
            days_in_month.alias("days"),
            F.lag("revenue").over(franchise_window).alias("previous_revenue"),
            F.col("revenue").alias("actual_revenue"),
            daily_revenue.alias("label"),
            F.array(*trailing_avgs).cast("array<double>").alias("features"),
            # Larger franchises have higher variance; downweight them so they don't dominate the fit.
            (1 / (1 + F.abs(trailing_avgs[-1]))).alias("weight"),
        )
        .filter(F.isnotnull("previous_revenue"))
        .withColumn("features", array_to_vector(F.col("features")))
    )


def forecast_franchise_revenue(
    transactions: DataFrame, month: date, artifact_dir: str
) -> DataFrame:
    """Return each franchise's forecast, actual and previous-month revenue for ``month``.

    One autoregressive model is fitted to all franchises' earlier months, so even a franchise with
    a single sale gets a forecast. Its error is reported alongside a naive previous-month baseline.
    """
    month = month.replace(day=1)
    history = materialize(_build_lag_features(transactions, month))
    training_df = history.filter(F.col("sales_month") < month)
    scoring_df = history.filter(F.col("sales_month") == month)
    if training_df.isEmpty():
        predicted_revenue = F.col("previous_revenue")
    else:
        estimator = LinearRegression(fitIntercept=False, weightCol="weight")
        scoring_df = save_and_load(estimator.fit(training_df), artifact_dir).transform(
            scoring_df
        )
        predicted_revenue = F.col("prediction") * F.col("days")
    forecasts = scoring_df.select(
        "franchise_id",
        "previous_revenue",
        "actual_revenue",
        F.greatest(predicted_revenue, F.lit(0.0)).alias("forecast_revenue"),
    )
    actual = F.col("actual_revenue")
    errors = forecasts.agg(
        F.sum(F.abs(F.col("forecast_revenue") - actual)).alias(
            "forecast_absolute_error"
        ),
        F.sum(F.abs(F.col("previous_revenue") - actual)).alias("repeat_absolute_error"),
    )
    report_metrics(transactions.sparkSession, errors.first().asDict(), artifact_dir)
    return forecasts
