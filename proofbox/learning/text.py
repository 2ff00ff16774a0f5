"""Bag-of-words text classification for failure logs and unrated reviews."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.failures.diagnosis import DATA_QUALITY, ERROR_TYPES, UNKNOWN, is_fixable
from proofbox.failures.logs import TASK_ATTEMPT_KEY, attach_logs
from proofbox.functions.columns import ColumnOrName
from proofbox.functions.ratings import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    RATING_PATTERN,
    UNRATED,
)
from proofbox.learning.artifacts import load_model, report_metrics, save_and_load
from proofbox.operators.joins import lookup_join
from proofbox.sinks.folders import materialize, write_table

# A run of letters, or one symbol such as an emoji.
WORD_PATTERN = r"\p{L}+|\p{So}"
NUM_HASH_FEATURES = 2**15
# Examples whose id is a multiple of this are held out of training for evaluation.
HOLDOUT_MODULUS = 5


def _tokenize(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def _extract_log_terms(
    attempts: DataFrame, primary: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return each distinct attempt that has a log, with its tail's unique tokens as ``terms``."""

    def tokenize_logs(logs: DataFrame) -> DataFrame:
        return logs.withColumn("terms", F.array_distinct(_tokenize("log_text"))).drop(
            "log_text"
        )

    return attach_logs(attempts, primary, archive, digest=tokenize_logs).filter(
        "log_source != 'none'"
    )


def _hash_features(texts: DataFrame) -> DataFrame:
    """Hash ``terms`` into a ``features`` vector whose size is independent of the vocabulary."""
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(texts).drop("terms")


def _predicted_class(classes: Sequence[str]) -> Column:
    return F.get(F.lit(list(classes)), F.col("prediction").cast("int"))


def _train_and_predict(
    texts: DataFrame,
    classes: Sequence[str],
    default_class: str,
    output_col: str,
    model_dir: str,
) -> DataFrame:
    """Train on the ``terms`` of rows with a ``known_class``, and predict the class of the rest.

    Predictions go in ``output_col`` and are saved alongside the model. If the training set is
    empty, every row gets ``default_class``.
    """
    examples = materialize(_hash_features(texts))
    label = F.array_position(F.lit(list(classes)), F.col("known_class")) - 1
    train_df = examples.filter(F.isnotnull("known_class")).select(
        "features", label.alias("label")
    )
    unlabelled_df = examples.filter(F.isnull("known_class"))
    if train_df.isEmpty():
        predictions = unlabelled_df.withColumn(output_col, F.lit(default_class))
    else:
        estimator = LogisticRegression(family="multinomial", regParam=0.3, maxIter=10)
        scored_df = save_and_load(estimator.fit(train_df), model_dir).transform(
            unlabelled_df
        )
        predictions = scored_df.withColumn(output_col, _predicted_class(classes))
    passthrough_cols = texts.drop("terms", "known_class").columns
    return write_table(
        predictions.select(*passthrough_cols, output_col), model_dir, "predictions"
    )


def learn_failure_classes(
    incidents: DataFrame, primary: DataFrame, archive: DataFrame, model_dir: str
) -> DataFrame:
    """Train an error type classifier on diagnosed incidents' logs and score the held-out ones.

    The metrics count data quality failures misclassified as fixable, the only harmful error.
    """
    terms = _extract_log_terms(incidents, primary, archive)
    labelled_df = incidents.filter(F.col("error_type").isin(*ERROR_TYPES))
    is_train = F.col("incident_id") % HOLDOUT_MODULUS != 0
    texts = lookup_join(labelled_df, terms, TASK_ATTEMPT_KEY, "inner").select(
        "incident_id",
        F.col("error_type").alias("actual_type"),
        F.when(is_train, F.col("error_type")).alias("known_class"),
        "terms",
    )
    predictions = _train_and_predict(
        texts, ERROR_TYPES, UNKNOWN, "predicted_type", model_dir
    )
    is_false_fixable = (F.col("actual_type") == DATA_QUALITY) & is_fixable(
        "predicted_type"
    )
    metrics = predictions.agg(
        F.count("*").alias("held_out"),
        F.avg((F.col("actual_type") == F.col("predicted_type")).cast("int")).alias(
            "accuracy"
        ),
        F.count_if(is_false_fixable).alias("data_failures_called_fixable"),
    )
    report_metrics(incidents.sparkSession, metrics.first().asDict(), model_dir)
    return predictions


def predict_failure_classes(
    failures: DataFrame, primary: DataFrame, archive: DataFrame, model_dir: str
) -> DataFrame:
    """Return the saved model's ``predicted_type`` for each distinct attempt that has a log."""
    model = load_model(LogisticRegressionModel, model_dir)
    scored_df = model.transform(
        _hash_features(_extract_log_terms(failures, primary, archive))
    )
    return scored_df.select(
        *TASK_ATTEMPT_KEY, _predicted_class(ERROR_TYPES).alias("predicted_type")
    )


def learn_review_sentiment(reviews: DataFrame, model_dir: str) -> DataFrame:
    """Train a sentiment classifier on rated reviews, then score unrated and held-out reviews.

    Ratings are stripped from the text first. Bigrams capture phrases such as "far from fresh".
    """
    is_rated = F.col("sentiment_bucket") != UNRATED
    is_train = is_rated & (F.col("review_id") % HOLDOUT_MODULUS != 0)
    tokenized_df = reviews.filter(F.col("review_text") != "").withColumn(
        "words", _tokenize(F.regexp_replace("review_text", RATING_PATTERN, ""))
    )
    texts = (
        NGram(n=2, inputCol="words", outputCol="word_pairs")
        .transform(tokenized_df)
        .select(
            "review_id",
            "franchise_id",
            F.when(is_rated, "held_out").otherwise("unrated").alias("review_role"),
            "sentiment_bucket",
            F.when(is_train, F.col("sentiment_bucket")).alias("known_class"),
            F.concat("words", "word_pairs").alias("terms"),
        )
    )
    predictions = _train_and_predict(
        texts, (POSITIVE, NEUTRAL, NEGATIVE), NEUTRAL, "predicted_bucket", model_dir
    )
    is_correct = F.col("sentiment_bucket") == F.col("predicted_bucket")
    metrics = predictions.filter(is_rated).agg(
        F.count("*").alias("held_out"), F.avg(is_correct.cast("int")).alias("accuracy")
    )
    report_metrics(reviews.sparkSession, metrics.first().asDict(), model_dir)
    return predictions
