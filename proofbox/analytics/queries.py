"""Predefined business reports built from the raw tables at a given location."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.analytics import customers, identity, sales, sketches
from proofbox.functions.dates import today
from proofbox.models.lineage import read_model, read_models
from proofbox.models.queries import read_customer_ltv, read_franchise_sales
from proofbox.sinks.folders import new_folder, write_table


def _read_sales(spark: SparkSession, location: str) -> DataFrame:
    return read_model(spark, location, "silver_transactions")


def sales_cube(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate sales by country, month and product, including all subtotals."""
    return sales.sales_cube(read_franchise_sales(spark, location))


def supplier_exposure(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly revenue exposure to each supplier, with its approval status."""
    model_names = ("silver_transactions", "silver_franchises", "silver_suppliers")
    return sales.supplier_exposure(*read_models(spark, location, *model_names))


def franchise_month_movement(spark: SparkSession, location: str) -> DataFrame:
    """Compute each franchise's month-over-month revenue growth and rank change."""
    return sales.franchise_month_movement(_read_sales(spark, location))


def reputation_and_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return each franchise's monthly sales with its reputation as of the start of the month."""
    model_names = ("silver_transactions", "silver_customer_reviews")
    return sales.reputation_and_revenue(*read_models(spark, location, *model_names))


def customer_top_product(spark: SparkSession, location: str) -> DataFrame:
    """Find each customer's top product by spend, for targeted offers."""
    return customers.customer_top_product(_read_sales(spark, location))


def customer_status_migration(
    spark: SparkSession,
    location: str,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Count customers by recency status transition at each month end."""
    transactions = _read_sales(spark, location)
    last_month = last_month or today()
    earliest_date = F.least(F.min("transaction_date"), F.lit(last_month))
    first_month = first_month or transactions.agg(earliest_date).first()[0]
    return customers.customer_status_migration(transactions, first_month, last_month)


def purchase_cadence(spark: SparkSession, location: str) -> DataFrame:
    """Measure each customer's days between purchases to validate the recency thresholds."""
    return customers.purchase_cadence(_read_sales(spark, location))


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly retention and cumulative revenue per customer by first-purchase cohort."""
    return customers.cohort_retention(_read_sales(spark, location))


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group accounts that share an email address or phone number and sum each group's spend."""
    inputs = read_models(spark, location, "sales_customers", "silver_transactions")
    return identity.customer_identity_groups(*inputs)


def approx_customer_reach(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write HLL sketches per franchise and month, then roll up distinct customer estimates."""
    hll_sketches = sketches.customer_reach_sketches(_read_sales(spark, location))
    stored = write_table(
        hll_sketches, output or new_folder(spark, "reach"), "customer_sketches"
    )
    return sketches.customer_reach(stored)


def approx_spend_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate lifetime spend quantiles per country to help tune the value segment thresholds."""
    return sketches.spend_quantiles(read_customer_ltv(spark, location))


def approx_heavy_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find franchises, customers and products that appear in at least 1% of transaction rows."""
    columns = ("franchise_id", "customer_id", "product")
    return sketches.find_heavy_hitters(_read_sales(spark, location), columns)
