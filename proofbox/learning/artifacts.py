"""Save and load training artifacts: ``model`` and ``metrics`` in a job's output folder."""

import logging
from collections.abc import Mapping

from pyspark.ml import Model
from pyspark.sql import SparkSession

from proofbox.functions.records import JSON_OPTIONS
from proofbox.operators.frames import from_records

logger = logging.getLogger(__name__)


def load_model(model_class: type[Model], artifact_dir: str) -> Model:
    """Load the model that a training job saved in ``artifact_dir``."""
    return model_class.load(f"{artifact_dir}/model")


def save_and_load(model: Model, artifact_dir: str) -> Model:
    """Save and reload a fitted model so that scoring uses the persisted version."""
    model.write().overwrite().save(f"{artifact_dir}/model")
    return load_model(type(model), artifact_dir)


def report_metrics(
    spark: SparkSession, metrics: Mapping[str, float | None], artifact_dir: str
) -> None:
    """Log evaluation metrics and write them alongside the model as a single JSON record."""
    logger.info("Metrics of the model in %s: %s", artifact_dir, dict(metrics))
    values = [None if value is None else float(value) for value in metrics.values()]
    metrics_df = from_records(
        spark, [values], ", ".join(f"{name} double" for name in metrics)
    )
    metrics_df.write.mode("overwrite").options(**JSON_OPTIONS).json(
        f"{artifact_dir}/metrics"
    )
