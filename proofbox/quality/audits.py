"""Audits of the cleaning step: rejected rows, duplicates, discarded values and parsing errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.functions.columns import ColumnOrName, is_true, matching_labels
from proofbox.functions.dates import month_start, utc_date
from proofbox.functions.money import sum_or_zero
from proofbox.functions.ratings import RATING_PATTERN
from proofbox.models.silver import (
    clean_customer_records,
    is_valid_sale,
    sale_validation_rules,
)
from proofbox.operators.dedupe import flag_first, min_row_per_key
from proofbox.operators.frames import reusable, union_all
from proofbox.operators.joins import lookup_join
from proofbox.quality.violations import check_unique

TOP_RATING = 5


def rejected_transactions(raw: DataFrame) -> DataFrame:
    """Return raw transactions that fail validation, with all ``reasons`` and no card numbers."""
    violations = {
        reason: ~is_true(rule) for reason, rule in sale_validation_rules().items()
    }
    return raw.filter(~is_true(is_valid_sale())).select(
        "transactionid",
        "customerid",
        "franchiseid",
        "datetime",
        "quantity",
        "unitprice",
        "totalprice",
        matching_labels(violations).alias("reasons"),
    )


def dedupe_transactions(transactions: DataFrame) -> DataFrame:
    """Return the latest record for each transaction id, with its record count in ``copies``.

    Null timestamps sort last, and ties are broken by the remaining columns.
    """
    return min_row_per_key(
        transactions.drop("copies"),
        ["transaction_id"],
        first_by=[-F.unix_micros("transaction_ts")],
        also=[F.count("*").alias("copies")],
    )


def _aggregate_by_franchise_month(
    df: DataFrame, day: ColumnOrName, **aggs: Column
) -> DataFrame:
    grouped = df.groupBy("franchise_id", month_start(day).alias("sales_month"))
    return grouped.agg(*[expr.alias(name) for name, expr in aggs.items()])


def _raw_and_silver_totals(raw: DataFrame) -> DataFrame:
    return _aggregate_by_franchise_month(
        raw.withColumn("franchise_id", F.col("franchiseid")),
        utc_date("datetime"),
        raw_rows=F.count("*"),
        raw_revenue=sum_or_zero("totalprice"),
        silver_rows=F.count_if(is_valid_sale()),
        silver_revenue=sum_or_zero(F.when(is_valid_sale(), F.col("totalprice"))),
    )


def _is_balanced() -> Column:
    return (
        (F.col("silver_rows") == F.col("fact_rows"))
        & (F.col("silver_revenue") == F.col("fact_revenue"))
        & (F.col("fact_revenue") == F.col("mart_revenue"))
    )


def layer_reconciliation(
    raw: DataFrame, fact: DataFrame, monthly_mart: DataFrame
) -> DataFrame:
    """Reconcile row counts and revenue by franchise and month, from raw sales to the stored mart.

    A group is balanced if nothing is lost or duplicated after cleaning. Each table is read once.
    """
    fact_aggs = {"fact_rows": F.count("*"), "fact_revenue": F.sum("total_price")}
    mart_aggs = {"mart_revenue": F.sum("total_revenue")}
    layer_totals = union_all(
        [
            _raw_and_silver_totals(raw),
            _aggregate_by_franchise_month(fact, "transaction_date", **fact_aggs),
            _aggregate_by_franchise_month(
                monthly_mart, utc_date("sales_month"), **mart_aggs
            ),
        ]
    )
    total_aggs = {name: sum_or_zero(name) for name in layer_totals.columns[2:]}
    reconciled = _aggregate_by_franchise_month(
        layer_totals, "sales_month", **total_aggs
    )
    return reconciled.withColumn("is_balanced", _is_balanced())


def reconcile_next_build(raw: DataFrame, franchises: DataFrame) -> DataFrame:
    """Predict :func:`layer_reconciliation` for the current inputs with a single scan of the sales.

    Each sale fans out to one fact row per matching franchise record, and the mart sums those rows.
    """
    franchise_counts = franchises.groupBy("franchise_id").agg(
        F.count("*").alias("listings")
    )
    fanout = F.coalesce("listings", F.lit(1))
    return (
        _raw_and_silver_totals(raw)
        .join(franchise_counts, "franchise_id", "left")
        .withColumn("fact_rows", F.col("silver_rows") * fanout)
        .withColumn("fact_revenue", F.col("silver_revenue") * fanout)
        .withColumn("mart_revenue", F.col("fact_revenue"))
        .withColumn("is_balanced", _is_balanced())
        .drop("listings")
    )


def price_mismatch_audit(transactions: DataFrame) -> DataFrame:
    """Summarize mismatched and missing totals by franchise and payment method.

    Overcharged and undercharged amounts are null on overflow.
    """
    expected = F.try_multiply("quantity", "unit_price")
    excess = F.try_subtract("total_price", expected)
    shortfall = F.try_subtract(expected, "total_price")
    no_overflow = ~F.bool_or(F.col("has_price_mismatch") & shortfall.isNull())
    return (
        transactions.groupBy("franchise_id", "payment_method")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("has_price_mismatch").alias("mismatched_lines"),
            F.count_if(F.isnull("total_price")).alias("missing_totals"),
            F.try_sum(F.greatest(excess, F.lit(0))).alias("overcharged"),
            F.when(no_overflow, F.try_sum(F.greatest(shortfall, F.lit(0)))).alias(
                "undercharged"
            ),
        )
        .withColumn("mismatch_rate", F.col("mismatched_lines") / F.col("line_count"))
    )


def customer_record_conflicts(raw: DataFrame) -> DataFrame:
    """Return the fields that conflict across a customer's cleaned records, and the retained value.

    Null counts as a distinct value. Only records with duplicate ids are cleaned and compared.
    """
    duplicate_ids = reusable(check_unique(raw, "customerid").select("customerid"))
    records = clean_customer_records(
        lookup_join(raw, duplicate_ids, ["customerid"], "left_semi")
    )
    compared_columns = records.drop(
        "customer_id", "full_name", "customer_loyalty_score"
    ).columns
    unpivoted = flag_first(records, ["customer_id"], "is_kept").unpivot(
        ["customer_id", "is_kept"],
        [F.col(name).cast("string").alias(name) for name in compared_columns],
        "column_name",
        "value",
    )
    return (
        unpivoted.groupBy("customer_id", "column_name", "value")
        .agg(F.count("*").alias("records"), F.bool_or("is_kept").alias("is_kept"))
        .groupBy("customer_id", "column_name")
        .agg(
            F.sum("records").alias("record_count"),
            F.count("*").alias("distinct_values"),
            F.max(F.when(F.col("is_kept"), F.col("value"))).alias("kept_value"),
        )
        .filter("distinct_values > 1")
    )


def doubtful_ratings(reviews: DataFrame) -> DataFrame:
    """Return ratings that are too high, one of several, or likely part of a date or number."""
    prefix = F.col("sides")[0]
    suffix = F.col("sides")[1]
    flags: dict[str, Column] = {
        "cut_before": F.right(prefix, F.lit(2)).rlike(r"[0-9][.,]?\z"),
        "cut_after": suffix.rlike(r"\A[0-9/]"),
        "above_five": F.col("star_rating") > TOP_RATING,
        "several_ratings": suffix.rlike(RATING_PATTERN),
    }
    # Wrap the split in explode so it runs once per review, not once per use in the final filter.
    text_parts = F.explode(F.array(F.split("review_text", RATING_PATTERN, 2)))
    return (
        reviews.withColumn("sides", text_parts)
        .filter(F.size("sides") == 2)
        .withColumns(flags)
        .filter(F.greatest(*flags))
        .select("review_id", "franchise_id", "star_rating", *flags)
    )
