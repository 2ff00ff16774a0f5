"""DuckDB SQL equivalents of the column expressions, used in the tests' reference queries."""


def trim_spaces(text: str) -> str:
    """Return SQL that trims regular spaces only; by default DuckDB also trims no-break spaces."""
    return f"trim({text}, ' ')"


def initcap(text: str) -> str:
    """Return SQL that trims and converts each space-separated word to title case."""
    words = f"string_split({trim_spaces(text)}, ' ')"
    return f"array_to_string([upper(word[:1]) || lower(word[2:]) FOR word IN {words}], ' ')"


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def month(day: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"date_trunc('month', {day})::DATE"


def seconds(start: str, end: str) -> str:
    """Return SQL for the duration between two timestamps in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Return SQL for a ratio of integers, rounded exactly to two places, half away from zero."""
    numerator = f"({dividend})::HUGEINT"
    denominator = f"nullif({divisor}, 0)::HUGEINT"
    hundredths = (
        f"((200 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator})))"
    )
    return f"((sign({numerator}) * sign({denominator}) * {hundredths})::DOUBLE / 100)"


def mean_rating_sql(rating: str) -> str:
    """Return a SQL aggregate for the exact mean rating, rounded to two decimal places."""
    return rounded_quotient(f"sum(({rating} * 10)::BIGINT)", f"10 * count({rating})")


def reputation_tier_sql(mean: str) -> str:
    """Return SQL that maps a mean rating to a reputation tier."""
    return f"""CASE WHEN {mean} IS NULL THEN 'No Reviews' WHEN {mean} < 2.5 THEN 'Poor Reputation'
        WHEN {mean} < 4 THEN 'Mixed Reputation' ELSE 'Strong Reputation' END"""


def status(days: str) -> str:
    """Return SQL that maps days since the last purchase to a recency status."""
    return f"if({days} <= 90, if({days} <= 30, 'Active', 'At Risk'), 'Churned')"


def segment(spend: str) -> str:
    """Return SQL that maps lifetime spend to a value segment."""
    return f"if({spend} >= 75, if({spend} >= 200, 'High Value', 'Medium Value'), 'Low Value')"


def gender(text: str) -> str:
    """Return SQL that maps a raw gender string to its canonical value."""
    gender_map = "MAP {'female': 'Female', 'f': 'Female', 'male': 'Male', 'm': 'Male'}"
    return f"coalesce({gender_map}[lower({trim_spaces(text)})], 'Unknown')"


def is_approved_sql(text: str) -> str:
    """Return SQL that checks whether a raw flag is "Y" or "y" after trimming."""
    return f"coalesce({trim_spaces(text)} IN ('Y', 'y'), false)"
