"""Exact arithmetic on monetary amounts and counts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from proofbox.functions.columns import ColumnOrName, as_column


def _decimal_quotient(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    # Multiplying by Decimal(1) promotes integers to decimal and preserves the scale of decimals.
    return F.try_divide(as_column(dividend) * F.lit(Decimal(1)), divisor)


def rounded_ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide and round half away from zero to two decimal places; null for a zero divisor.

    Rounding uses decimals because a double cannot represent a midpoint such as 201 / 200 exactly.
    """
    return F.round(_decimal_quotient(dividend, divisor), 2).cast("double")


def rounded_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded like :func:`rounded_ratio`."""
    return (F.round(_decimal_quotient(part, whole), 4) * 100).cast("double")


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def price_mismatch(
    quantity: ColumnOrName, unit_price: ColumnOrName, total: ColumnOrName
) -> Column:
    """Check whether ``total != quantity * unit_price``, with no tolerance; false if any is null.

    A product that overflows cannot equal the total, so it counts as a mismatch instead of raising.
    """
    all_non_null = F.isnotnull(quantity) & F.isnotnull(unit_price) & F.isnotnull(total)
    return all_non_null & ~F.try_multiply(quantity, unit_price).eqNullSafe(
        as_column(total)
    )
