"""What the builds report, stated in DuckDB SQL. Tests compare the two."""

from collections.abc import Collection, Iterable

from proofbox.models.lineage import (
    GOLD,
    MODELS,
    MODELS_ON_FACT,
    SILVER_MODELS,
    with_downstream,
)
from proofbox.models.sql import (
    GOLD_CUSTOMER_LTV_SQL,
    GOLD_MODELS_CTES,
    SILVER_CUSTOMER_REVIEWS_SQL,
    SILVER_CUSTOMERS_SQL,
    SILVER_FRANCHISES_SQL,
    SILVER_SUPPLIERS_SQL,
    SILVER_TRANSACTIONS_SQL,
    WITH_MODELS,
    WITH_SILVER,
)
from proofbox.quality.sql import DEDUPE_TRANSACTIONS_SQL, check_results
from proofbox.quality.suite import ALL_CHECKS, GOLD_CHECKS, SILVER_CHECKS
from proofbox.sources.schemas import SOURCE_COLUMNS

_REVENUE_COLUMNS = {
    "silver_transactions": "total_price",
    "gold_fact_sales": "total_price",
    "gold_franchise_performance": "total_revenue",
    "gold_product_performance": "total_revenue",
    "gold_customer_ltv": "lifetime_value",
}


def model_totals(names: Iterable[str]) -> str:
    """Rows and revenue of models that the statement has named."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS model, count(*) AS row_count, "
        f"sum({_REVENUE_COLUMNS.get(name, 'NULL::BIGINT')})::BIGINT AS revenue FROM {name}"
        for name in names
    )


def _scratch_build_sql(selected: Collection[str]) -> str:
    """A model is skipped when any selected model upstream of it has a failing check."""
    upstream = ", ".join(
        f"('{later}', '{name}')"
        for name in selected
        for later in with_downstream(name)[1:]
    )
    parents = ", ".join(
        f"('{c.model}', '{c.column}', '{c.kind}', '{c.parent}')"
        for c in ALL_CHECKS
        if c.parent
    )
    return f"""{WITH_MODELS},
    upstream(model, ancestor) AS (VALUES {upstream}),
    parents(model, column_name, kind, parent) AS (VALUES {parents}),
    results AS ({check_results(check for check in ALL_CHECKS if check.model in selected)}),
    runnable AS (
        FROM results LEFT JOIN parents USING (model, column_name, kind)
        WHERE parent IS NULL OR parent NOT IN (
            SELECT model FROM upstream
            WHERE ancestor IN (SELECT model FROM results WHERE status = 'fail'))
    ),
    verdicts AS (
        SELECT model, count(*) FILTER (status = 'fail') AS failed,
               bool_or(status = 'warn') AS warns,
               model IN (
                   SELECT model FROM upstream
                   WHERE ancestor IN (SELECT model FROM runnable WHERE status = 'fail')) AS skipped
        FROM runnable GROUP BY model
    )
    SELECT model, 'agent_ci_' || split_part(model, '_', 1) AS schema_name,
           if(skipped, 'skipped', if(failed > 0, 'fail', if(warns, 'warn', 'pass'))) AS status,
           if(skipped, NULL, row_count) AS row_count,
           if(skipped, NULL, failed)::INT AS failed_checks
    FROM verdicts JOIN ({model_totals(selected)}) USING (model)
    """


def _dedupe_by_key(statement: str, key: str) -> str:
    return (
        f"SELECT DISTINCT ON ({key}) * FROM ({statement}) ORDER BY ALL ASC NULLS LAST"
    )


BUILD_SILVER_LAYER_SQL = f"{WITH_SILVER} {check_results(SILVER_CHECKS)}"
BUILD_GOLD_LAYER_SQL = f"{WITH_MODELS} {check_results(GOLD_CHECKS)}"

BUILD_DAILY_GATED_SQL = f"""{WITH_MODELS},
silver AS ({check_results(SILVER_CHECKS)}),
gold AS (
    SELECT *, EXISTS (FROM silver WHERE status = 'fail') AS blocked
    FROM ({check_results(GOLD_CHECKS)})
)
SELECT 'silver' AS layer, * FROM silver
UNION ALL
SELECT 'gold', model, column_name, kind, severity, if(blocked, NULL, failures),
       if(blocked, 'skipped', status)
FROM gold
"""

BUILD_SCRATCH_FULL_SQL = _scratch_build_sql(list(MODELS))
BUILD_SCRATCH_DOWNSTREAM_SQL = _scratch_build_sql(with_downstream("silver_customers"))

BUILD_WITH_QUARANTINE_SQL = f"""
WITH silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_franchises AS ({_dedupe_by_key(SILVER_FRANCHISES_SQL, "franchise_id")}),
silver_suppliers AS ({_dedupe_by_key(SILVER_SUPPLIERS_SQL, "supplier_id")}),
silver_customer_reviews AS ({_dedupe_by_key(SILVER_CUSTOMER_REVIEWS_SQL, "review_id")}),
silver_transactions AS (
    FROM ({_dedupe_by_key(SILVER_TRANSACTIONS_SQL, "transaction_id")})
    SEMI JOIN silver_customers USING (customer_id)
    SEMI JOIN silver_franchises USING (franchise_id)
    WHERE product IS NOT NULL
),
{GOLD_MODELS_CTES}
SELECT model, kept.row_count, coalesce(whole.row_count - kept.row_count, 0) AS quarantined_rows,
       kept.revenue
FROM ({model_totals(MODELS)}) kept
LEFT JOIN ({WITH_SILVER} {model_totals(model.name for model in SILVER_MODELS)}) whole USING (model)
"""

CANDIDATE_BUILD_DIFF_SQL = f"""
WITH silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_franchises AS ({SILVER_FRANCHISES_SQL}),
silver_transactions AS ({DEDUPE_TRANSACTIONS_SQL}),
{GOLD_MODELS_CTES}
SELECT customer_id, if(trial.total_orders IS NULL, 'removed', 'changed') AS change_kind,
       live.total_orders AS old_orders, trial.total_orders AS new_orders,
       live.lifetime_value AS old_value, trial.lifetime_value AS new_value,
       live.customer_status AS old_status, trial.customer_status AS new_status,
       live.value_segment AS old_segment, trial.value_segment AS new_segment
FROM ({GOLD_CUSTOMER_LTV_SQL}) live LEFT JOIN gold_customer_ltv trial USING (customer_id)
WHERE (old_orders, old_value, old_status, old_segment)
      IS DISTINCT FROM (new_orders, new_value, new_status, new_segment)
"""


def _target_metrics(target: str, catalog: str, as_of: str) -> str:
    """A customer is active who bought within the 30 days before the target's own date."""
    active = f"count(*) FILTER (DATE '{as_of}' - last_purchase_date <= 30)"
    return " UNION ALL ".join(
        f"SELECT '{target}' AS target, '{name}' AS model, '{catalog}' AS catalog_name, "
        "'gold' AS schema_name, count(*) AS row_count, "
        f"{'coalesce(sum(total_orders), 0)' if model in MODELS_ON_FACT else 'NULL'}::BIGINT "
        f"AS total_orders, ({active if model.is_dated else 'NULL'})::BIGINT AS active_customers "
        f"FROM {name}"
        for name, model in MODELS.items()
        if model.layer == GOLD
    )


BUILD_TARGET_CATALOGS_SQL = f"""{WITH_MODELS}
{_target_metrics("prod", "default", "2024-06-30")}
UNION ALL {_target_metrics("dev", "sandbox", "2024-07-15")}
"""


def _profile(schema: str, name: str) -> str:
    rows = f"{WITH_MODELS if name in MODELS else ''} SELECT * FROM {name}"
    return f"""
    SELECT '{schema}' AS schema_name, '{name}' AS table_name, column_name,
           (row_number() OVER ())::INT AS column_position,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>'
                WHEN 'INTEGER' THEN 'int' ELSE lower(split_part(column_type, ' ', 1))
           END AS data_type,
           (SELECT count(*) FROM ({rows})) AS row_count
    FROM (DESCRIBE {rows})
    """


PROFILE_SCHEMAS_SQL = " UNION ALL ".join(
    [_profile("bronze", name) for name in SOURCE_COLUMNS]
    + [_profile(model.layer, name) for name, model in MODELS.items()]
)
