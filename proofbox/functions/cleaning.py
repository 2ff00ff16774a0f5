"""Clean manually entered text. Trimming removes spaces only, not tabs or line feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from proofbox.functions.columns import ColumnOrName, as_column

# Canonical gender values, and the lowercase spellings that map to the first two.
GENDERS = FEMALE, MALE, UNKNOWN_GENDER = ("Female", "Male", "Unknown")
FEMALE_SPELLINGS = ("female", "f")
MALE_SPELLINGS = ("male", "m")

# Prefix that replaces the masked digits of a card number.
CARD_MASK = "**** **** **** "
VISIBLE_CARD_DIGITS = 4


def tidy_title(text: ColumnOrName) -> Column:
    """Trim and convert each space-separated word to title case."""
    return F.initcap(F.trim(text))


def trim_lower(text: ColumnOrName) -> Column:
    """Trim and convert to lowercase."""
    return F.lower(F.trim(text))


def trim_upper(text: ColumnOrName) -> Column:
    """Trim and convert to uppercase."""
    return F.upper(F.trim(text))


def normalize_gender(text: ColumnOrName) -> Column:
    """Normalise to one of ``GENDERS``. Null and unrecognised values map to ``UNKNOWN_GENDER``."""
    cleaned = trim_lower(text)
    return (
        F.when(cleaned.isin(*FEMALE_SPELLINGS), FEMALE)
        .when(cleaned.isin(*MALE_SPELLINGS), MALE)
        .otherwise(UNKNOWN_GENDER)
    )


def parse_yes_flag(text: ColumnOrName) -> Column:
    """Return true for "Y" or "y" after trimming. Anything else, even "yes" or null, is false."""
    return trim_upper(text).eqNullSafe("Y")


def mask_card_number(number: ColumnOrName) -> Column:
    """Mask all but the last four characters of a card number, preserving nulls."""
    digits = as_column(number).cast("string")
    return F.concat(F.lit(CARD_MASK), F.right(digits, F.lit(VISIBLE_CARD_DIGITS)))
