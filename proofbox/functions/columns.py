"""General-purpose helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def is_true(flag: ColumnOrName) -> Column:
    """Evaluate a nullable flag, treating null as false."""
    return as_column(flag).eqNullSafe(True)


def nulls_last_key(*cols: ColumnOrName) -> Column:
    """Build an ascending, nulls-last sort key over ``cols`` for ``min`` and ``min_by``.

    The key is a struct that exposes the original values as ``value_0``, ``value_1`` and so on.
    """
    fields = []
    for index, col in enumerate(cols):
        fields += [F.lit(f"null_{index}"), F.isnull(col), F.lit(f"value_{index}"), col]
    return F.named_struct(*fields)


def argmax(label: ColumnOrName, measure: ColumnOrName) -> Column:
    """Aggregate to the label with the highest measure (smallest label on ties, nulls last)."""
    return F.min_by(label, nulls_last_key(F.negative(measure), label))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(cond, label) for label, cond in conditions.items()])
    )


def extract_first_match(text: ColumnOrName, pattern: str) -> Column:
    """Extract capture group 1 of the first match of ``pattern``, or null if there is no match."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
