"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from proofbox.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def as_utc(value: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight, and naive datetimes are treated as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def next_month(day: date) -> date:
    """Return the first day of the following month."""
    return (day.replace(day=1) + timedelta(days=31)).replace(day=1)


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned, fixed-width bucket that contains a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def in_period(timestamp: ColumnOrName, start: date | None, end: date | None) -> Column:
    """Check whether a timestamp is in the half-open interval ``[start, end)``.

    Either bound may be ``None``. The column is compared directly to allow predicate pushdown.
    """
    predicate = F.lit(True)
    if start is not None:
        predicate &= as_column(timestamp) >= F.lit(as_utc(start))
    if end is not None:
        predicate &= as_column(timestamp) < F.lit(as_utc(end))
    return predicate
