"""Customer segmentation by recency and lifetime spend."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from proofbox.functions.columns import ColumnOrName, as_column

# Recency labels, and the maximum days since the last purchase for the first two.
RECENCY_STATUSES = ACTIVE, AT_RISK, CHURNED = ("Active", "At Risk", "Churned")
ACTIVE_DAYS = 30
AT_RISK_DAYS = 90

# Value segment labels, and the minimum lifetime spend for the first two.
VALUE_SEGMENTS = HIGH_VALUE, MEDIUM_VALUE, LOW_VALUE = (
    "High Value",
    "Medium Value",
    "Low Value",
)
HIGH_VALUE_THRESHOLD = 200
MEDIUM_VALUE_THRESHOLD = 75


def recency_status(
    days: ColumnOrName, active_days: int = ACTIVE_DAYS, at_risk_days: int = AT_RISK_DAYS
) -> Column:
    """Classify by days since the last purchase. Thresholds are inclusive; null is churned."""
    days = as_column(days)
    return (
        F.when(days <= active_days, ACTIVE)
        .when(days <= at_risk_days, AT_RISK)
        .otherwise(CHURNED)
    )


def value_segment(
    spend: ColumnOrName,
    high_from: int = HIGH_VALUE_THRESHOLD,
    medium_from: int = MEDIUM_VALUE_THRESHOLD,
) -> Column:
    """Classify by lifetime spend. Thresholds are inclusive; null is low value."""
    spend = as_column(spend)
    return (
        F.when(spend >= high_from, HIGH_VALUE)
        .when(spend >= medium_from, MEDIUM_VALUE)
        .otherwise(LOW_VALUE)
    )
