"""Column expressions for task log text. LF, CR and CRLF all count as line endings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from proofbox.functions.columns import ColumnOrName


def _normalize_line_endings(text: ColumnOrName) -> Column:
    return F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )


def count_line_ends(text: ColumnOrName) -> Column:
    """Count the line endings in ``text``."""
    normalized = _normalize_line_endings(text)
    return F.octet_length(normalized) - F.octet_length(
        F.replace(normalized, F.lit("\n"))
    )


def last_lines(text: ColumnOrName, n: int) -> Column:
    """Return the last ``n`` lines joined by LF, ignoring a trailing line ending."""
    return F.substring_index(
        F.regexp_replace(_normalize_line_endings(text), r"\n\z", ""), "\n", -n
    )


def message_signature(message: ColumnOrName) -> Column:
    """Normalise a message by stripping a leading "[time]" and replacing each number with "#"."""
    return F.regexp_replace(
        F.regexp_replace(message, r"\A\[[^\]]*\] *", ""), "[0-9]+", "#"
    )
