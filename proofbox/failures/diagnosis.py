"""Rule-based extraction of the error type, affected model and affected column from logs."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.failures.logs import (
    TAIL_LINES,
    TASK_ATTEMPT_KEY,
    attach_logs,
    get_log_tails,
)
from proofbox.functions.columns import (
    ColumnOrName,
    as_column,
    extract_first_match,
    is_true,
)
from proofbox.models.lineage import MODELS
from proofbox.operators.joins import lookup_join

# All error types, and the subset that indicates a code problem and can be repaired automatically.
ERROR_TYPES = MISSING_COLUMN, COMPILE_ERROR, DATA_QUALITY, UNKNOWN = (
    "missing_column",
    "compile_error",
    "data_quality",
    "unknown",
)
FIXABLE_TYPES = (MISSING_COLUMN, COMPILE_ERROR)

# (log marker, error type) pairs in priority order; the first matching rule applies. Data quality
# failures take precedence, because bad data must never be "repaired" by changing code.
DEFAULT_RULES = (
    ("Failure in test", DATA_QUALITY),
    ("UNRESOLVED_COLUMN", MISSING_COLUMN),
    ("PARSE_SYNTAX_ERROR", COMPILE_ERROR),
    ("TABLE_OR_VIEW_NOT_FOUND", COMPILE_ERROR),
    ("Compilation Error", COMPILE_ERROR),
)

COLUMN_PATTERN = "with name `([^`]+)`"


def is_fixable(error_type: ColumnOrName) -> Column:
    """Check whether an error type allows automatic repair; false for null or unlisted types."""
    return is_true(as_column(error_type).isin(*FIXABLE_TYPES))


def classify_failures(
    logs: DataFrame,
    model_names: Iterable[str] = tuple(MODELS),
    rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
) -> DataFrame:
    """Add ``error_type``, ``affected_model``, ``affected_column`` and ``is_fixable``.

    All are derived from ``log_text``. ``affected_column`` is set only for missing-column errors.
    """
    log_text = F.col("log_text")
    matches = [F.when(log_text.contains(marker), label) for marker, label in rules]
    model_pattern = rf"in model ({'|'.join(map(re.escape, model_names))})(?!\w)"
    return logs.withColumn(
        "error_type", F.coalesce(*matches, F.lit(UNKNOWN))
    ).withColumns(
        {
            "affected_model": extract_first_match(log_text, model_pattern),
            "affected_column": F.when(
                F.col("error_type") == MISSING_COLUMN,
                extract_first_match(log_text, COLUMN_PATTERN),
            ),
            "is_fixable": is_fixable("error_type"),
        }
    )


def diagnose_attempts(
    failures: DataFrame, primary: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return the log source and diagnosis for each distinct task attempt in ``failures``."""
    return attach_logs(
        failures,
        primary,
        archive,
        digest=lambda logs: classify_failures(logs).drop("log_text"),
    )


def with_diagnosis(
    failures: DataFrame, primary: DataFrame, archive: DataFrame
) -> DataFrame:
    """Add each row's log source and diagnosis. A log shared by many rows is read once."""
    return lookup_join(
        failures,
        diagnose_attempts(failures, primary, archive),
        TASK_ATTEMPT_KEY,
        "inner",
    )


def errors_before_tail(lines: DataFrame, n: int = TAIL_LINES) -> DataFrame:
    """Find archived logs whose full text gives a different diagnosis than their tail.

    Diagnosis reads only the last ``n`` lines, so a long stack trace can push the root cause out of
    the tail. ``first_line_no`` is the first occurrence of the highest-priority matching marker.
    Markers never span two messages, so full logs are searched without being reassembled.
    """
    message = F.col("message")
    matches = [
        F.when(
            message.contains(marker),
            F.struct(F.lit(rank), "line_no", F.lit(label).alias("kind")),
        )
        for rank, (marker, label) in enumerate(DEFAULT_RULES)
    ]
    full_log_matches = (
        lines.groupBy("stream_name")
        .agg(F.min(F.coalesce(*matches)).alias("finding"))
        .filter(F.isnotnull("finding"))
    )
    return (
        classify_failures(get_log_tails(lines, n))
        .join(full_log_matches, "stream_name")
        .select(
            "stream_name",
            F.col("error_type").alias("tail_error_type"),
            F.col("finding.kind").alias("whole_log_error_type"),
            F.col("finding.line_no").alias("first_line_no"),
        )
        .filter("tail_error_type != whole_log_error_type")
    )
