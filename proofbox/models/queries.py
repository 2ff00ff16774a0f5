"""Entry points that build one model from the raw tables at a location, publish it and return it.

Each takes a target warehouse, which defaults to a new one in the cluster's shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from proofbox.models import marts
from proofbox.models.lineage import MODELS, read_model, read_models
from proofbox.models.star import with_franchise
from proofbox.sinks.warehouse import Warehouse


def _publish(name: str, df: DataFrame, warehouse: Warehouse | None) -> DataFrame:
    return MODELS[name].publish(df, warehouse or Warehouse.fresh(df.sparkSession))


def _build(
    name: str, spark: SparkSession, location: str, warehouse: Warehouse | None
) -> DataFrame:
    return _publish(name, read_model(spark, location, name), warehouse)


def read_franchise_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return the fact rows without customer attributes, avoiding the fact's only large join."""
    return with_franchise(
        *read_models(spark, location, "silver_transactions", "silver_franchises")
    )


def read_customer_ltv(
    spark: SparkSession, location: str, as_of: date | None = None
) -> DataFrame:
    """Compute the customer LTV mart without materializing it or the fact table."""
    inputs = read_models(spark, location, *MODELS["gold_fact_sales"].inputs)
    return marts.customer_ltv_from_silver(*inputs, as_of)


def silver_customers(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the view of cleaned, deduplicated customers."""
    return _build("silver_customers", spark, location, warehouse)


def silver_franchises(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the view of cleaned franchises."""
    return _build("silver_franchises", spark, location, warehouse)


def silver_suppliers(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the view of cleaned suppliers with their approval flag."""
    return _build("silver_suppliers", spark, location, warehouse)


def silver_transactions(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the view of valid sales, with card numbers masked and price mismatches flagged."""
    return _build("silver_transactions", spark, location, warehouse)


def silver_customer_reviews(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the view of reviews with their star rating and sentiment."""
    return _build("silver_customer_reviews", spark, location, warehouse)


def gold_dim_customers(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the customer dimension."""
    return _build("gold_dim_customers", spark, location, warehouse)


def gold_dim_suppliers(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the supplier dimension."""
    return _build("gold_dim_suppliers", spark, location, warehouse)


def gold_dim_franchises(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the franchise dimension, including primary supplier attributes."""
    return _build("gold_dim_franchises", spark, location, warehouse)


def gold_fact_sales(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the sales fact table."""
    return _build("gold_fact_sales", spark, location, warehouse)


def gold_review_sentiment(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the franchise reputation scorecard."""
    return _build("gold_review_sentiment", spark, location, warehouse)


def gold_franchise_performance(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the monthly franchise scorecard."""
    inputs = read_models(spark, location, "silver_transactions", "silver_franchises")
    scorecard = marts.franchise_performance_from_silver(*inputs)
    return _publish("gold_franchise_performance", scorecard, warehouse)


def gold_product_performance(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the product scorecard and return it ordered by revenue, descending."""
    scorecard = marts.gold_product_performance(read_franchise_sales(spark, location))
    published_df = _publish("gold_product_performance", scorecard, warehouse)
    return published_df.orderBy("revenue_rank", "product")


def gold_customer_ltv(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Overwrite the LTV table of customers with a purchase. ``as_of`` defaults to today."""
    return _publish(
        "gold_customer_ltv", read_customer_ltv(spark, location, as_of), warehouse
    )
