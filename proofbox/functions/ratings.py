"""Extract star ratings from review text and derive sentiment and reputation labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from proofbox.functions.columns import ColumnOrName, as_column, extract_first_match
from proofbox.functions.money import rounded_ratio

# Matches ratings such as "4/5" or "3.5 / 5". It has no word boundaries, so "10/5" parses as 0.
RATING_PATTERN = r"([0-5](?:\.[0-9])?) */ *5"

# Output labels, best first, and the minimum ratings for the top two labels in each set.
SENTIMENTS = POSITIVE, NEUTRAL, NEGATIVE, UNRATED = (
    "Positive",
    "Neutral",
    "Negative",
    "Unrated",
)
REPUTATION_TIERS = (
    "Strong Reputation",
    "Mixed Reputation",
    "Poor Reputation",
    "No Reviews",
)
MIN_GOOD_RATING = 4.0
MIN_FAIR_RATING = 2.5


def extract_star_rating(text: ColumnOrName) -> Column:
    """Extract the first rating in ``text`` as a double, or null if there is none."""
    return extract_first_match(text, RATING_PATTERN).cast("double")


def rating_tenths(rating: ColumnOrName) -> Column:
    """Convert a rating to integer tenths so that sums are exact and order-independent."""
    return F.rint(as_column(rating) * 10).cast("bigint")


def mean_rating(total_tenths: ColumnOrName, rating_count: ColumnOrName) -> Column:
    """Compute the mean rating from summed tenths, to two decimal places; null without ratings."""
    return rounded_ratio(total_tenths, as_column(rating_count) * 10)


def _classify_rating(
    rating: Column, labels: tuple[str, ...], good_from: float, fair_from: float
) -> Column:
    good, fair, poor, unrated = labels
    return (
        F.when(rating.isNull(), unrated)
        .when(rating < fair_from, poor)
        .when(rating < good_from, fair)
        .otherwise(good)
    )


def sentiment_bucket(
    rating: ColumnOrName,
    good_from: float = MIN_GOOD_RATING,
    fair_from: float = MIN_FAIR_RATING,
) -> Column:
    """Map a single review's rating to one of ``SENTIMENTS``."""
    return _classify_rating(as_column(rating), SENTIMENTS, good_from, fair_from)


def reputation_tier(
    avg_rating: ColumnOrName,
    good_from: float = MIN_GOOD_RATING,
    fair_from: float = MIN_FAIR_RATING,
) -> Column:
    """Map a franchise's mean rating to one of ``REPUTATION_TIERS``."""
    return _classify_rating(
        as_column(avg_rating), REPUTATION_TIERS, good_from, fair_from
    )
