"""Identity resolution: link each person's accounts to compute their combined lifetime value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.functions.cleaning import trim_lower
from proofbox.functions.money import sum_or_zero
from proofbox.operators.frames import reusable
from proofbox.operators.graphs import connected_components
from proofbox.operators.joins import lookup_join


def build_account_edges(raw_customers: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) connecting accounts that share an email address or phone number.

    Each account is linked only to the lowest ID with the same contact, so the edge count stays
    linear rather than quadratic, even when millions of accounts share a contact.
    """
    contacts = (
        raw_customers.filter(F.isnotnull("customerid"))
        .select(
            F.col("customerid").alias("a"),
            trim_lower("email_address").alias("email"),
            F.regexp_replace("phone_number", "[^0-9]+", "").alias("phone"),
        )
        .unpivot("a", ["email", "phone"], "kind", "contact")
        .filter(F.col("contact") != "")
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("a").alias("b"), F.max("a").alias("highest"))
        .filter("b < highest")
        .drop("highest")
    )
    return lookup_join(contacts, shared_contacts, ["kind", "contact"], "inner").select(
        "a", "b"
    )


def customer_identity_groups(
    raw_customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each account with its identity group's lowest ID, account count and total spend.

    A group is a connected component of accounts linked by shared contacts. Raw records are used
    because rows dropped by deduplication also contain contact details.
    """
    components = connected_components(build_account_edges(raw_customers)).toDF(
        "customer_id", "leader"
    )
    spend = transactions.groupBy("customer_id").agg(F.sum("total_price").alias("spend"))
    accounts = reusable(
        raw_customers.select(F.col("customerid").alias("customer_id"))
        .dropna()
        .distinct()
        .join(spend, "customer_id", "left")
        .join(components, "customer_id", "left")
        .withColumn("leader", F.coalesce("leader", "customer_id"))
    )
    groups = accounts.groupBy("leader").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        sum_or_zero("spend").alias("group_value"),
    )
    return lookup_join(accounts.drop("spend"), groups, ["leader"]).drop("leader")
