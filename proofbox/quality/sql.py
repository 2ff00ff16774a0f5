"""What the checks and audits return, stated in DuckDB SQL. Tests compare the two."""

from collections.abc import Iterable

from proofbox.functions.sql import month, utc
from proofbox.models.sql import CUSTOMER_RECORDS_SQL, WITH_MODELS, WITH_SILVER
from proofbox.quality.suite import ALL_CHECKS, Check


def _violations_sql(check: Check) -> str:
    model, column = check.model, check.column
    accepted = ", ".join(map(repr, check.values))
    return {
        "unique": f"SELECT 1 FROM {model} GROUP BY {column} HAVING count({column}) > 1",
        "not_null": f"FROM {model} WHERE {column} IS NULL",
        "accepted_values": f"SELECT DISTINCT {column} FROM {model} "
        f"WHERE {column} NOT IN ({accepted})",
        "relationships": f"FROM {model} ANTI JOIN {check.parent} USING ({column}) "
        f"WHERE {column} IS NOT NULL",
    }[check.kind]


def check_results(checks: Iterable[Check]) -> str:
    """A report that runs each check on its own, over the models that the statement has named."""
    return " UNION ALL ".join(f"""
        SELECT '{check.model}' AS model, '{check.column}' AS column_name, '{check.kind}' AS kind,
               '{check.severity}' AS severity, count(*) AS failures,
               if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status
        FROM ({_violations_sql(check)})""" for check in checks)


QUALITY_REPORT_SQL = f"{WITH_MODELS} {check_results(ALL_CHECKS)}"

CHECK_UNIQUE_SQL = f"""{WITH_SILVER}, ids(model, column_name, repeated_id) AS (
    SELECT 'silver_customers', 'customer_id', customer_id FROM silver_customers UNION ALL
    SELECT 'silver_franchises', 'franchise_id', franchise_id FROM silver_franchises UNION ALL
    SELECT 'silver_suppliers', 'supplier_id', supplier_id FROM silver_suppliers UNION ALL
    SELECT 'silver_transactions', 'transaction_id', transaction_id FROM silver_transactions
    UNION ALL SELECT 'silver_customer_reviews', 'review_id', review_id FROM silver_customer_reviews
)
SELECT model, column_name, repeated_id, count(*) AS occurrences
FROM ids GROUP BY ALL HAVING occurrences > 1
"""

CHECK_NOT_NULL_SQL = f"""{WITH_SILVER}
SELECT column_name, transaction_id, customer_id, franchise_id
FROM silver_transactions,
     LATERAL (VALUES ('product', product IS NULL), ('transaction_ts', transaction_ts IS NULL),
                     ('total_price', total_price IS NULL)) holes(column_name, is_hole)
WHERE is_hole
"""

CHECK_ACCEPTED_VALUES_SQL = f"""{WITH_SILVER}, untidy(model, column_name, found_value) AS (
    SELECT 'sales_customers', 'gender', gender FROM sales_customers
    WHERE gender NOT IN ('Female', 'Male', 'Unknown')
    UNION ALL
    SELECT 'sales_suppliers', 'approved', approved FROM sales_suppliers
    WHERE approved NOT IN ('Y', 'N')
    UNION ALL
    SELECT 'silver_transactions', 'has_price_mismatch', 'true' FROM silver_transactions
    WHERE has_price_mismatch
)
SELECT model, column_name, found_value, count(*) AS occurrences FROM untidy GROUP BY ALL
"""

CHECK_RELATIONSHIPS_SQL = f"""{WITH_SILVER}
SELECT 'silver_transactions' AS model, 'customer_id' AS column_name, transaction_id AS row_id,
       customer_id AS missing_id, 'error' AS severity
FROM silver_transactions ANTI JOIN silver_customers USING (customer_id)
UNION ALL
SELECT 'silver_transactions', 'franchise_id', transaction_id, franchise_id, 'error'
FROM silver_transactions ANTI JOIN silver_franchises USING (franchise_id)
UNION ALL
SELECT 'silver_franchises', 'supplier_id', franchise_id, supplier_id, 'warn'
FROM silver_franchises ANTI JOIN silver_suppliers USING (supplier_id) WHERE supplier_id IS NOT NULL
"""

DEDUPE_TRANSACTIONS_SQL = f"""{WITH_SILVER}
SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies FROM silver_transactions
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY transaction_ts DESC NULLS LAST, customer_id, franchise_id, product, quantity,
             unit_price, total_price, payment_method, card_number_masked
)
"""

REJECTED_TRANSACTIONS_SQL = f"""
SELECT transactionid, customerid, franchiseid, {utc("datetime")} AS datetime, quantity, unitprice,
       totalprice,
       if(transactionid IS NULL, ['no_transaction_id'], [])
       || if(customerid IS NULL, ['no_customer_id'], [])
       || if(franchiseid IS NULL, ['no_franchise_id'], [])
       || if(quantity > 0, [], ['bad_quantity'])
       || if(unitprice >= 0, [], ['bad_unit_price']) AS reasons
FROM sales_transactions WHERE len(reasons) > 0
"""

LAYER_RECONCILIATION_SQL = f"""{WITH_MODELS}, money(layer, franchise_id, sales_month, amount) AS (
    SELECT 'raw', franchiseid, {month(utc("datetime"))}, totalprice FROM sales_transactions
    UNION ALL
    SELECT 'silver', franchise_id, {month("transaction_date")}, total_price FROM silver_transactions
    UNION ALL
    SELECT 'fact', franchise_id, {month("transaction_date")}, total_price FROM gold_fact_sales
    UNION ALL
    SELECT 'mart', franchise_id, sales_month::DATE, total_revenue FROM gold_franchise_performance
)
SELECT franchise_id, sales_month,
       count(*) FILTER (layer = 'raw') AS raw_rows,
       coalesce(sum(amount) FILTER (layer = 'raw'), 0)::BIGINT AS raw_revenue,
       count(*) FILTER (layer = 'silver') AS silver_rows,
       coalesce(sum(amount) FILTER (layer = 'silver'), 0)::BIGINT AS silver_revenue,
       count(*) FILTER (layer = 'fact') AS fact_rows,
       coalesce(sum(amount) FILTER (layer = 'fact'), 0)::BIGINT AS fact_revenue,
       coalesce(sum(amount) FILTER (layer = 'mart'), 0)::BIGINT AS mart_revenue,
       silver_rows = fact_rows AND silver_revenue = fact_revenue
           AND silver_revenue = mart_revenue AS is_balanced
FROM money GROUP BY franchise_id, sales_month
"""

PRICE_MISMATCH_AUDIT_SQL = f"""{WITH_SILVER}
SELECT franchise_id, payment_method, count(*) AS line_count,
       count(*) FILTER (has_price_mismatch) AS mismatched_lines,
       count(*) - count(total_price) AS missing_totals,
       sum(greatest(total_price - quantity * unit_price, 0))::BIGINT AS overcharged,
       sum(greatest(quantity * unit_price - total_price, 0))::BIGINT AS undercharged,
       mismatched_lines / line_count AS mismatch_rate
FROM silver_transactions GROUP BY franchise_id, payment_method
"""

_COMPARED_FIELDS = """UNPIVOT INCLUDE NULLS (field FOR column_name IN (
    first_name, last_name, email_address, phone_number, address, city, state, country, continent,
    postal_zip_code, gender))"""

CUSTOMER_RECORD_CONFLICTS_SQL = f"""{WITH_SILVER},
seen AS (FROM ({CUSTOMER_RECORDS_SQL}) {_COMPARED_FIELDS}),
kept AS (FROM silver_customers {_COMPARED_FIELDS})
SELECT customer_id, column_name, count(*) AS record_count,
       count(DISTINCT [seen.field]) AS distinct_values, kept.field AS kept_value
FROM seen JOIN kept USING (customer_id, column_name) GROUP BY ALL HAVING distinct_values > 1
"""

DOUBTFUL_RATINGS_SQL = rf"""{WITH_SILVER}
SELECT review_id, franchise_id, star_rating,
       regexp_matches(around.head, '[0-9][.,]?\z') AS cut_before,
       regexp_matches(around.tail, '\A[0-9/]') AS cut_after,
       star_rating > 5 AS above_five,
       regexp_matches(around.tail, '[0-5](\.[0-9])? */ *5') AS several_ratings
FROM (
    SELECT *, regexp_extract(
        review_text, '(?s)\A(.*?)[0-5](?:\.[0-9])? */ *5(.*)\z', ['head', 'tail']) AS around
    FROM silver_customer_reviews WHERE star_rating IS NOT NULL
)
WHERE cut_before OR cut_after OR above_five OR several_ratings
"""
