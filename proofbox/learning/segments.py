"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.operators.frames import from_records
from proofbox.sinks.folders import materialize, write_table

RFM_COLUMNS = ("days_since_last_purchase", "total_orders", "lifetime_value")
MODEL_SCHEMA = (
    "means array<double>, spreads array<double>, centres array<array<double>>"
)

# Initialization modes, tried in order until no cluster is empty. Random initialization picks
# distinct points, which the default k-means|| may fail to do on very small inputs.
KMEANS_INIT_MODES = ("k-means||", "random", "random", "random")

Point = Sequence[float]


def _log_transform_features() -> list[Column]:
    return [F.log1p(F.greatest(F.col(col_name), F.lit(0))) for col_name in RFM_COLUMNS]


def _standardize_features(means: Point, stddevs: Point) -> Column:
    feature_stats = zip(_log_transform_features(), means, stddevs, strict=True)
    return F.array(
        *[(x - mean) / std if std else F.lit(0.0) for x, mean, std in feature_stats]
    )


def _nearest_centroid(point: Column, centroids: Sequence[Point]) -> Column:
    """Return the 1-based index of the centroid nearest to ``point``."""
    distances = F.array(
        *[
            sum((point[dim] - x) ** 2 for dim, x in enumerate(centroid))
            for centroid in centroids
        ]
    ).cast("array<double>")
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _sort_centroids_by_ltv(
    points: DataFrame, centroids: Sequence[Point]
) -> list[Point]:
    """Return the centroids of non-empty clusters, sorted by ascending mean lifetime value."""
    cluster_ltv = points.groupBy(
        _nearest_centroid(F.col("point"), centroids).alias("number")
    ).agg((F.sum("spend") / F.sum("customers")).alias("mean_value"))
    ranked = sorted(cluster_ltv.collect(), key=lambda row: (row.mean_value, row.number))
    return [centroids[row.number - 1] for row in ranked]


def _fit_centroids(customers: DataFrame, point: Column, n_segments: int) -> list[Point]:
    """Fit the segment centroids on distinct, weighted points, as many customers share a point."""
    points = materialize(
        customers.groupBy(point.alias("point")).agg(
            F.count("*").alias("customers"), F.sum("lifetime_value").alias("spend")
        )
    )
    sample_points = [row.point for row in points.take(n_segments + 1)]
    if len(sample_points) <= n_segments:
        return _sort_centroids_by_ltv(points, sorted(sample_points))

    train_df = points.withColumn("features", array_to_vector(F.col("point")))
    for seed, init_mode in enumerate(KMEANS_INIT_MODES):
        estimator = KMeans(
            k=n_segments,
            weightCol="customers",
            initMode=init_mode,
            seed=seed,
            maxIter=100,
            tol=0.01,
        )
        fitted = [
            centroid.tolist() for centroid in estimator.fit(train_df).clusterCenters()
        ]
        centroids = _sort_centroids_by_ltv(points, fitted)
        if len(centroids) == n_segments:
            break
    return centroids


def assign_customer_segments(customer_ltv: DataFrame, model_dir: str) -> DataFrame:
    """Add each customer's ``segment`` using the model saved in ``model_dir``.

    Customers with a null RFM feature (no dated sale or no spend) are dropped.
    """
    model = (
        customer_ltv.sparkSession.read.schema(MODEL_SCHEMA)
        .parquet(f"{model_dir}/model")
        .first()
    )
    return (
        customer_ltv.dropna(subset=list(RFM_COLUMNS))
        .withColumn("point", _standardize_features(model.means, model.spreads))
        .withColumn("segment", _nearest_centroid(F.col("point"), model.centres))
        .drop("point")
    )


def learn_customer_segments(
    customer_ltv: DataFrame, model_dir: str, n_segments: int = 5
) -> DataFrame:
    """Fit k-means, save the scaling parameters and centroids, and assign customers to segments.

    The three RFM features are log-transformed and standardized to zero mean and unit variance.
    Segments are numbered from 1 in ascending order of mean lifetime value.
    """
    customers = materialize(customer_ltv.select("customer_id", *RFM_COLUMNS).dropna())
    means, stddevs = customers.agg(
        F.array(*map(F.avg, _log_transform_features())),
        F.array(*map(F.stddev_pop, _log_transform_features())),
    ).first()
    centroids = _fit_centroids(
        customers, _standardize_features(means, stddevs), n_segments
    )
    model = from_records(
        customers.sparkSession, [(means, stddevs, centroids)], MODEL_SCHEMA
    )
    write_table(model, model_dir, "model")
    return assign_customer_segments(customers, model_dir)
