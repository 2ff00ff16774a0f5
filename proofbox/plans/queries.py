"""Run builds against the raw tables at a given location and return their reports.

These builds use a temporary warehouse, never overwrite production tables, and return a report
whether or not the checks pass. Dates default to today. Scheduled builds use the CLI, which
accepts a target warehouse and reports failed checks through its exit code.
"""

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.functions.money import sum_or_zero
from proofbox.models.lineage import (
    FACT,
    GOLD,
    MODELS,
    SILVER,
    SILVER_MODELS,
    read_models,
)
from proofbox.models.marts import customer_ltv_from_silver
from proofbox.operators.frames import union_all
from proofbox.plans.candidate import diff_customer_ltv
from proofbox.quality.audits import dedupe_transactions
from proofbox.session import run_in_parallel
from proofbox.sinks.folders import new_folder
from proofbox.sinks.warehouse import CI, DEV, Warehouse
from proofbox.sources import profiling
from proofbox.sources.readers import read_sources
from proofbox.sources.schemas import SOURCE_COLUMNS

BRONZE = "bronze"


def candidate_build_diff(
    spark: SparkSession,
    location: str,
    as_of: date | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the customers whose published metrics would change if sales were deduplicated.

    If ``warehouse`` already has a published mart, it is used as the baseline and left unmodified.
    """
    sales, customers, franchises = read_models(spark, location, *MODELS[FACT].inputs)
    live = warehouse or Warehouse.fresh(spark)
    model = "gold_customer_ltv"

    def get_mart(target: Warehouse) -> DataFrame:
        if target is live and live.live_folder(model, GOLD):
            return live.table(model, GOLD)
        transactions = sales if target is live else dedupe_transactions(sales)
        mart = customer_ltv_from_silver(transactions, customers, franchises, as_of)
        return target.publish_table(mart, model, GOLD)

    return diff_customer_ltv(
        *run_in_parallel(spark, get_mart, [live, replace(live, target=CI)])
    )


def _target_metrics(warehouse: Warehouse, model: str) -> DataFrame:
    df = warehouse.spark.table(warehouse.table_name(model, GOLD))
    null_count = F.lit(None).cast("bigint")
    total_orders = (
        sum_or_zero("total_orders") if "total_orders" in df.columns else null_count
    )
    has_status = "customer_status" in df.columns
    active_count = (
        F.count_if(F.col("customer_status") == "Active") if has_status else null_count
    )
    return df.agg(
        F.lit(warehouse.target).alias("target"),
        F.lit(model).alias("model"),
        F.lit(warehouse.catalog).alias("catalog_name"),
        F.lit(warehouse.schema_name(GOLD)).alias("schema_name"),
        F.count("*").alias("row_count"),
        total_orders.alias("total_orders"),
        active_count.alias("active_customers"),
    )
