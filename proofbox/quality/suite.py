"""The warehouse's 36 data quality checks: 16 on silver and 20 on gold."""

from dataclasses import dataclass

from proofbox.functions.cleaning import GENDERS
from proofbox.functions.ratings import REPUTATION_TIERS, SENTIMENTS
from proofbox.functions.segments import RECENCY_STATUSES, VALUE_SEGMENTS

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"
KINDS = (UNIQUE, NOT_NULL, ACCEPTED_VALUES, RELATIONSHIPS)

# Severities: a failed "error" check blocks a build, and a "warn" check never does.
ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Check:
    """A data quality assertion on one column of a model.

    ``values`` lists the allowed values for an accepted-values check. ``parent`` is the model
    referenced by a relationships check, matched on the column of the same name.
    """

    model: str
    column: str
    kind: str
    values: tuple[str | bool, ...] = ()
    parent: str | None = None
    severity: str = ERROR

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(
                f"Unknown kind of check {self.kind!r}; choose from {', '.join(KINDS)}"
            )

    @property
    def name(self) -> str:
        """The check name used in logs."""
        return f"{self.kind}_{self.model}_{self.column}"


def primary_key(model: str, column: str) -> tuple[Check, Check]:
    """Return the unique and not-null checks for a primary key column."""
    return Check(model, column, UNIQUE), Check(model, column, NOT_NULL)


SILVER_CHECKS = (
    *primary_key("silver_customers", "customer_id"),
    Check("silver_customers", "gender", ACCEPTED_VALUES, GENDERS),
    *primary_key("silver_franchises", "franchise_id"),
    # Many franchises reference a missing supplier. Only warn, so that reporting is not blocked.
    Check(
        "silver_franchises",
        "supplier_id",
        RELATIONSHIPS,
        parent="silver_suppliers",
        severity=WARN,
    ),
    *primary_key("silver_suppliers", "supplier_id"),
    *primary_key("silver_transactions", "transaction_id"),
    Check(
        "silver_transactions", "customer_id", RELATIONSHIPS, parent="silver_customers"
    ),
    Check(
        "silver_transactions", "franchise_id", RELATIONSHIPS, parent="silver_franchises"
    ),
    Check("silver_transactions", "has_price_mismatch", ACCEPTED_VALUES, (True, False)),
    *primary_key("silver_customer_reviews", "review_id"),
    Check("silver_customer_reviews", "sentiment_bucket", ACCEPTED_VALUES, SENTIMENTS),
)

GOLD_CHECKS = (
    *primary_key("gold_dim_customers", "customer_id"),
    *primary_key("gold_dim_suppliers", "supplier_id"),
    *primary_key("gold_dim_franchises", "franchise_id"),
    *primary_key("gold_fact_sales", "transaction_id"),
    Check("gold_fact_sales", "customer_id", RELATIONSHIPS, parent="gold_dim_customers"),
    Check(
        "gold_fact_sales", "franchise_id", RELATIONSHIPS, parent="gold_dim_franchises"
    ),
    Check("gold_franchise_performance", "franchise_id", NOT_NULL),
    *primary_key("gold_customer_ltv", "customer_id"),
    Check("gold_customer_ltv", "customer_status", ACCEPTED_VALUES, RECENCY_STATUSES),
    Check("gold_customer_ltv", "value_segment", ACCEPTED_VALUES, VALUE_SEGMENTS),
    *primary_key("gold_product_performance", "product"),
    *primary_key("gold_review_sentiment", "franchise_id"),
    Check(
        "gold_review_sentiment", "reputation_tier", ACCEPTED_VALUES, REPUTATION_TIERS
    ),
)

ALL_CHECKS = (*SILVER_CHECKS, *GOLD_CHECKS)
