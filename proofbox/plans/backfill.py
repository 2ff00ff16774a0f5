"""Backfill late-arriving sales into the fact table by overwriting one monthly partition."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from proofbox.functions.dates import in_period, next_month
from proofbox.models.lineage import FACT, GOLD, MONTH_COLUMN, resolve
from proofbox.sinks.warehouse import Warehouse


def backfill_fact_month(
    sources: Mapping[str, DataFrame], warehouse: Warehouse, month: date
) -> DataFrame:
    """Rebuild the partition containing the given date and return the full published fact table.

    Only that month's raw sales are scanned and only its files are replaced, so the backfill is
    idempotent and safe to retry after a partial run. The marts are refreshed by the next build.
    """
    start = month.replace(day=1)
    sales = sources["sales_transactions"].filter(
        in_period("datetime", start, next_month(start))
    )
    fact = resolve(FACT, {**sources, "sales_transactions": sales})
    warehouse.publish_partition(fact, FACT, GOLD, MONTH_COLUMN, start)
    return warehouse.table(FACT, GOLD)
