"""Predefined queries for inspecting the raw sales tables at a given location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.sources import profiling
from proofbox.sources.readers import open_tables, read_source
from proofbox.sources.schemas import SALES_SOURCES


def raw_customers(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw customer records and validate them against their declared schema."""
    return read_source(spark, "sales_customers", location)


def source_drift(spark: SparkSession, location: str) -> DataFrame:
    """Compare the raw tables with their declared schemas to detect drift before a build."""
    return profiling.validate_sources(open_tables(spark, location, SALES_SOURCES))


def profile_tables(spark: SparkSession, location: str) -> DataFrame:
    """List every raw table's columns, types and exact row count."""
    return profiling.profile_tables(open_tables(spark, location, SALES_SOURCES))


def approx_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return the null count and approximate distinct count of every raw column."""
    return profiling.profile_columns(open_tables(spark, location, SALES_SOURCES))


def sample_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return the five most recent raw sales transaction rows."""
    sales_df = read_source(spark, "sales_transactions", location)
    return profiling.sample_rows(sales_df, order_by=[F.desc_nulls_last("datetime")])
