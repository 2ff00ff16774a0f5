"""The silver layer: one cleaned model per raw table.

Only customers are deduplicated. The other models keep duplicates for the data quality checks to
report. They are stateless, so they accept both batch and streaming DataFrames.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.functions.cleaning import (
    mask_card_number,
    normalize_gender,
    parse_yes_flag,
    trim_lower,
    tidy_title,
    trim_upper,
)
from proofbox.functions.dates import utc_date
from proofbox.functions.money import price_mismatch
from proofbox.functions.ratings import extract_star_rating, sentiment_bucket
from proofbox.operators.dedupe import dedupe_by_key, dedupe_rare_repeats


def _title_case_columns(*names: str) -> list[Column]:
    return [tidy_title(name).alias(name) for name in names]


def clean_customer_records(raw: DataFrame) -> DataFrame:
    """Clean customer records and drop those with a null id."""
    first_name = tidy_title("first_name")
    last_name = tidy_title("last_name")
    return raw.filter(F.isnotnull("customerid")).select(
        F.col("customerid").alias("customer_id"),
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        F.concat(first_name, F.lit(" "), last_name).alias("full_name"),
        trim_lower("email_address").alias("email_address"),
        F.trim("phone_number").alias("phone_number"),
        F.trim("address").alias("address"),
        *_title_case_columns("city", "state", "country", "continent"),
        "postal_zip_code",
        normalize_gender("gender").alias("gender"),
        "customer_loyalty_score",
    )


def silver_customers(raw: DataFrame, for_storing: bool = False) -> DataFrame:
    """Clean and deduplicate customers, keeping the record that sorts first for each id.

    ``for_storing`` finds duplicate ids eagerly and shuffles only their records. This is unsafe for
    a view, which must also handle records that arrive later.
    """
    dedupe = dedupe_rare_repeats if for_storing else dedupe_by_key
    return dedupe(clean_customer_records(raw), ["customer_id"])


def silver_franchises(raw: DataFrame) -> DataFrame:
    """Clean franchises and drop those with a null id. Supplier ids are kept even if unmatched."""
    return raw.filter(F.isnotnull("franchiseid")).select(
        F.col("franchiseid").alias("franchise_id"),
        F.trim("name").alias("franchise_name"),
        *_title_case_columns("city", "district"),
        F.trim("zipcode").alias("zipcode"),
        *_title_case_columns("country"),
        trim_upper("size").alias("franchise_size"),
        "longitude",
        "latitude",
        F.col("supplierid").alias("supplier_id"),
    )


def silver_suppliers(raw: DataFrame) -> DataFrame:
    """Clean suppliers, drop those with a null id, and parse the approval flag as a boolean."""
    return raw.filter(F.isnotnull("supplierid")).select(
        F.col("supplierid").alias("supplier_id"),
        F.trim("name").alias("supplier_name"),
        trim_lower("ingredient").alias("ingredient"),
        *_title_case_columns("continent", "city", "district"),
        trim_upper("size").alias("supplier_size"),
        "longitude",
        "latitude",
        parse_yes_flag("approved").alias("is_approved"),
    )


def sale_validation_rules() -> dict[str, Column]:
    """Return the predicates that a raw sale line must satisfy, keyed by rejection reason."""
    return {
        "no_transaction_id": F.isnotnull("transactionid"),
        "no_customer_id": F.isnotnull("customerid"),
        "no_franchise_id": F.isnotnull("franchiseid"),
        "bad_quantity": F.col("quantity") > 0,
        "bad_unit_price": F.col("unitprice") >= 0,
    }


def is_valid_sale() -> Column:
    """Return a predicate that is true if all validation rules pass, and false or null otherwise."""
    return reduce(operator.and_, sale_validation_rules().values())


def silver_transactions(raw: DataFrame) -> DataFrame:
    """Clean valid sale lines and mask card numbers. Price mismatches are flagged, not corrected."""
    return raw.filter(is_valid_sale()).select(
        F.col("transactionid").alias("transaction_id"),
        F.col("customerid").alias("customer_id"),
        F.col("franchiseid").alias("franchise_id"),
        F.col("datetime").alias("transaction_ts"),
        utc_date("datetime").alias("transaction_date"),
        F.trim("product").alias("product"),
        "quantity",
        F.col("unitprice").alias("unit_price"),
        F.col("totalprice").alias("total_price"),
        trim_lower("paymentmethod").alias("payment_method"),
        mask_card_number("cardnumber").alias("card_number_masked"),
        price_mismatch("quantity", "unitprice", "totalprice").alias(
            "has_price_mismatch"
        ),
    )


def silver_customer_reviews(raw: DataFrame) -> DataFrame:
    """Drop reviews with a null id, extract the star rating from the text and derive sentiment."""
    text = F.trim("review")
    reviews = raw.filter(F.isnotnull("new_id")).select(
        F.col("new_id").alias("review_id"),
        F.col("franchiseid").alias("franchise_id"),
        "review_date",
        text.alias("review_text"),
        F.length(text).alias("review_char_length"),
        extract_star_rating("review").alias("star_rating"),
    )
    return reviews.withColumn("sentiment_bucket", sentiment_bucket("star_rating"))
