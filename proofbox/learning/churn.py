"""Predict customer churn, defined as no purchases in the next 90 days."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.functions.money import sum_or_zero
from proofbox.functions.segments import AT_RISK_DAYS
from proofbox.learning.artifacts import report_metrics, save_and_load
from proofbox.sinks.folders import materialize

LOOKBACK_WINDOWS_DAYS = (30, 90, 180)
DEFAULT_CHURN_PROBABILITY = 0.5


def build_churn_examples(transactions: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build ``features`` and the ``churned`` label per cutoff and customer with a purchase by then.

    Features use only sales up to the cutoff, and the label uses only the following 90 days. All
    cutoffs share a single scan of the transactions.
    """
    age_days = F.datediff("cutoff", "transaction_date")
    past_age_days = F.when(age_days >= 0, age_days)
    recency = F.min(past_age_days)
    tenure = F.max(past_age_days)
    purchase_days = F.count(past_age_days)
    feature_cols = [
        recency,
        tenure,
        purchase_days,
        # Recency relative to the customer's average interval between purchases.
        recency * purchase_days / (tenure + 1),
        F.greatest(sum_or_zero(F.when(age_days >= 0, F.col("spend"))), F.lit(0)),
        *[F.count_if(past_age_days < days) for days in LOOKBACK_WINDOWS_DAYS],
    ]
    return (
        transactions.filter(F.isnotnull("transaction_ts"))
        .groupBy("customer_id", "transaction_date")
        .agg(F.sum("total_price").alias("spend"))
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("cutoff", "customer_id")
        .agg(
            (F.count_if(age_days.between(-AT_RISK_DAYS, -1)) == 0).alias("churned"),
            F.when(purchase_days > 0, F.array(*map(F.log1p, feature_cols))).alias(
                "features"
            ),
        )
        .filter(F.isnotnull("features"))
        .withColumn("features", array_to_vector(F.col("features")))
    )


def learn_customer_churn(
    transactions: DataFrame, train_cutoff: date, score_cutoff: date, artifact_dir: str
) -> DataFrame:
    """Train at one cutoff and predict each customer's ``churn_probability`` at a later one.

    ``churned`` and the reported ROC AUC are valid only once the transactions cover the 90 days
    after ``score_cutoff``.
    """
    if train_cutoff + timedelta(days=AT_RISK_DAYS) > score_cutoff:
        raise ValueError(
            "The training outcomes must all be known by the scoring cut-off"
        )
    examples = materialize(
        build_churn_examples(transactions, [train_cutoff, score_cutoff])
    )
    examples = examples.withColumn("label", F.col("churned").cast("double"))
    training_df = examples.filter(F.col("cutoff") == train_cutoff)
    scoring_df = examples.filter(F.col("cutoff") == score_cutoff)

    if training_df.isEmpty():
        predictions = scoring_df.withColumn(
            "churn_probability", F.lit(DEFAULT_CHURN_PROBABILITY)
        )
        auc = None
    else:
        estimator = LogisticRegression(
            family="binomial", regParam=0.01, maxIter=25, tol=1e-4
        )
        model = save_and_load(estimator.fit(training_df), artifact_dir)
        # Round to suppress nondeterminism from floating-point summation order during training.
        probability = F.round(vector_to_array(F.col("probability"))[1], 6)
        predictions = model.transform(scoring_df).withColumn(
            "churn_probability", probability
        )
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="churn_probability"
        ).evaluate(predictions)
    report_metrics(transactions.sparkSession, {"area_under_roc": auc}, artifact_dir)
    return predictions.select("customer_id", "churned", "churn_probability")
