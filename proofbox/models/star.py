"""The gold star schema: three dimensions and the sales fact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.operators.frames import fits_broadcast, is_small
from proofbox.operators.joins import lookup_join
from proofbox.operators.tasks import bucket_count

CUSTOMER_COLUMNS = ("customer_id", "customer_name", "customer_country")
FRANCHISE_COLUMNS = (
    "franchise_id",
    "franchise_name",
    "franchise_city",
    "franchise_country",
)


def gold_dim_customers(customers: DataFrame) -> DataFrame:
    """Build the customer dimension, excluding street address and loyalty score."""
    return customers.select(
        "customer_id",
        "full_name",
        "first_name",
        "last_name",
        "email_address",
        "phone_number",
        "city",
        "state",
        "country",
        "continent",
        "postal_zip_code",
        "gender",
    )


def gold_dim_suppliers(suppliers: DataFrame) -> DataFrame:
    """Build the supplier dimension, with the coordinate columns last."""
    coordinate_columns = ("latitude", "longitude")
    return suppliers.select(
        *suppliers.drop(*coordinate_columns).columns, *coordinate_columns
    )


def gold_dim_franchises(franchises: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Join each franchise to its primary supplier, whose id and attributes are null if unknown."""
    supplier_lookup = suppliers.select(
        F.col("supplier_id").alias("named_supplier"),
        "supplier_id",
        "supplier_name",
        F.col("ingredient").alias("primary_ingredient"),
        F.col("is_approved").alias("supplier_is_approved"),
    )
    keyed_franchises = franchises.select(
        *franchises.drop("latitude", "longitude", "supplier_id").columns,
        "latitude",
        "longitude",
        F.col("supplier_id").alias("named_supplier"),
    )
    return lookup_join(keyed_franchises, supplier_lookup, ["named_supplier"]).drop(
        "named_supplier"
    )


def customer_attributes(customers: DataFrame) -> DataFrame:
    """Select the customer columns used by the fact table and marts: id, name and country."""
    return customers.select("customer_id", "full_name", "country").toDF(
        *CUSTOMER_COLUMNS
    )


def with_franchise(df: DataFrame, franchises: DataFrame) -> DataFrame:
    """Add franchise name, city and country. Duplicate franchise ids cause join fan-out."""
    attributes = franchises.select("franchise_id", "franchise_name", "city", "country")
    return lookup_join(df, attributes.toDF(*FRANCHISE_COLUMNS), ["franchise_id"])


def customer_bucket_count(transactions: DataFrame, customers: DataFrame) -> int | None:
    """Return the fact table's number of customer buckets, or None if no shuffle is needed."""
    if fits_broadcast(customer_attributes(customers)) or is_small(transactions):
        return None
    return bucket_count(transactions)


def gold_fact_sales(
    transactions: DataFrame,
    customers: DataFrame,
    franchises: DataFrame,
    buckets: int | None = None,
) -> DataFrame:
    """Enrich sale lines with customer and franchise attributes, and drop the masked card number.

    ``buckets`` partitions the rows by customer for a bucketed write with that many buckets.
    """
    sales = transactions.drop("card_number_masked")
    enriched = lookup_join(
        sales, customer_attributes(customers), ["customer_id"], buckets=buckets
    )
    return with_franchise(enriched, franchises).select(
        "transaction_id",
        "transaction_date",
        "transaction_ts",
        *CUSTOMER_COLUMNS,
        *FRANCHISE_COLUMNS,
        "product",
        "quantity",
        "unit_price",
        "total_price",
        "payment_method",
        "has_price_mismatch",
    )
