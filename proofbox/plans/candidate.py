"""Compare customer metrics between a candidate build and the published table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each compared column to its suffix in the output.
COMPARED_METRICS = {
    "total_orders": "orders",
    "lifetime_value": "value",
    "customer_status": "status",
    "value_segment": "segment",
}


def diff_customer_ltv(published: DataFrame, candidate: DataFrame) -> DataFrame:
    """Return the customers added, removed or changed in a candidate lifetime value table."""

    def select_metrics(df: DataFrame, side: str) -> DataFrame:
        return df.select("customer_id", F.struct(*COMPARED_METRICS).alias(side))

    kind = (
        F.when(F.isnull("new"), "removed")
        .when(F.isnull("old"), "added")
        .otherwise("changed")
    )
    metric_columns = [
        F.col(side)[column].alias(f"{side}_{suffix}")
        for column, suffix in COMPARED_METRICS.items()
        for side in ("old", "new")
    ]
    return (
        select_metrics(published, "old")
        .join(select_metrics(candidate, "new"), "customer_id", "full")
        .filter(~F.equal_null("old", "new"))
        .select("customer_id", kind.alias("change_kind"), *metric_columns)
    )
