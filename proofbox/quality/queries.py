"""Predefined data quality checks and audits over the raw tables at a location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.functions.columns import matching_labels
from proofbox.models.lineage import (
    FACT,
    GOLD,
    MODELS,
    read_model,
    read_models,
    resolve,
    get_upstream_sources,
)
from proofbox.models.silver import silver_customers
from proofbox.models.star import CUSTOMER_COLUMNS, FRANCHISE_COLUMNS, with_franchise
from proofbox.operators.frames import is_small, union_all
from proofbox.operators.tasks import small_tasks
from proofbox.quality import audits
from proofbox.quality.suite import ALL_CHECKS, RELATIONSHIPS, SILVER_CHECKS, UNIQUE
from proofbox.session import run_in_parallel
from proofbox.sinks.folders import interim_tables
from proofbox.sinks.warehouse import Warehouse
from proofbox.sources.readers import read_source, read_sources

# Nullable sales columns where a null causes missing data in a downstream mart.
EXPECTED_SALE_COLUMNS = ("product", "transaction_ts", "total_price")

# Fact table columns required by its quality checks and by the mart metrics.
MEASURED_FACT_COLUMNS = (
    *("transaction_id", "transaction_date", "customer_id", "franchise_id"),
    *("product", "quantity", "unit_price", "total_price"),
)

# Accepted values for each (table, column), assuming clean source data.
TIDY_VALUES = {
    ("sales_customers", "gender"): ("Female", "Male", "Unknown"),
    ("sales_suppliers", "approved"): ("Y", "N"),
    ("silver_transactions", "has_price_mismatch"): (False,),
}


def _labels(model: str, column: str) -> list[Column]:
    return [F.lit(model).alias("model"), F.lit(column).alias("column_name")]


def _read_tables(
    spark: SparkSession, location: str, names: set[str]
) -> dict[str, DataFrame]:
    sources = read_sources(spark, location, get_upstream_sources(names))
    return {name: resolve(name, sources) for name in names}


def dedupe_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate transactions resent by point-of-sale systems, keeping the latest version."""
    return audits.dedupe_transactions(
        read_model(spark, location, "silver_transactions")
    )


def rejected_transactions(spark: SparkSession, location: str) -> DataFrame:
    """List the raw transactions dropped during cleaning, with their rejection reasons."""
    return audits.rejected_transactions(
        read_source(spark, "sales_transactions", location)
    )


def layer_reconciliation(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile row counts and revenue across the layers of a warehouse or of the next build."""
    raw_df, franchises_df = read_models(
        spark, location, "sales_transactions", "silver_franchises"
    )
    if warehouse is None:
        return audits.reconcile_next_build(raw_df, franchises_df)
    gold_dfs = [
        warehouse.table(name, GOLD) for name in (FACT, "gold_franchise_performance")
    ]
    return audits.layer_reconciliation(raw_df, *gold_dfs)


def price_mismatch_audit(spark: SparkSession, location: str) -> DataFrame:
    """Summarize price mismatches by franchise and payment method."""
    return audits.price_mismatch_audit(
        read_model(spark, location, "silver_transactions")
    )


def customer_record_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Report the conflicting fields that lose values when customer records are deduplicated."""
    return audits.customer_record_conflicts(
        read_source(spark, "sales_customers", location)
    )


def doubtful_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Flag the reviews whose star rating was probably parsed incorrectly."""
    return audits.doubtful_ratings(
        read_model(spark, location, "silver_customer_reviews")
    )
