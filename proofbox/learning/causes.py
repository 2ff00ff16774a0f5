"""Cluster failure logs that match no classification rule by likely root cause."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.failures.diagnosis import UNKNOWN, classify_failures
from proofbox.failures.logs import NO_LOG_TEXT, TASK_ATTEMPT_KEY
from proofbox.functions.log_text import message_signature
from proofbox.operators.dedupe import dedupe_by_key
from proofbox.operators.frames import reusable
from proofbox.operators.joins import lookup_join
from proofbox.sinks.folders import materialize

# Matches lines that are not blank, indented (like stack frames) or logged at INFO or DEBUG level.
NOTABLE_LINE_PATTERN = r"(?md)^(?!(?:\[[^\]\n]*\] *)?(?:INFO|DEBUG)\b)\S.*"
# Matches non-numeric tokens that vary between logs with the same cause: quoted names, identifiers,
# hosts and paths. Uppercase error codes are stable, so they are not matched.
VARIABLE_TOKEN_PATTERN = (
    r"""`[^`]*`|\B'[^']*'\B|"[^"]*"|(?<![^\s(\[])[a-z#-]*+(?:[_./][\w#-]++)++"""
)
ANSI_COLOUR_PATTERN = r"\x1b\[[0-9;]*m"
NO_INFORMATIVE_LINE = "(no telling line)"


def _extract_template(line: str) -> Column:
    signature = message_signature(F.regexp_replace(line, ANSI_COLOUR_PATTERN, ""))
    return F.regexp_replace(signature, VARIABLE_TOKEN_PATTERN, "*")


def _longest_literal_segment(template: str) -> Column:
    parts = F.transform(
        F.split(template, r"[#*]|^[A-Z]+ - "), lambda part: F.trim(part)
    )
    parts_with_length = F.transform(
        parts, lambda part: F.struct(F.length(part), part.alias("text"))
    )
    return F.array_max(parts_with_length)["text"]


def cluster_unknown_failures(logs: DataFrame) -> DataFrame:
    """Assign a cluster to each unclassified attempt, given log chunks from ``get_full_logs``.

    Lines are normalised to templates, which are scored by how often they occur in unclassified
    rather than classified logs. Each log is assigned to its highest-scoring template, so neither
    pairwise comparisons nor a preset cluster count are needed. ``suggested_marker`` is the
    template's longest literal segment, for use in a new classification rule.
    """
    notable_lines = F.regexp_extract_all("log_text", F.lit(NOTABLE_LINE_PATTERN), 0)
    attempt_templates = materialize(
        classify_failures(logs)
        .select(
            *TASK_ATTEMPT_KEY,
            (F.col("error_type") == UNKNOWN).alias("unexplained"),
            F.explode_outer(notable_lines).alias("line"),
        )
        .fillna(NO_INFORMATIVE_LINE, ["line"])
        .groupBy(*TASK_ATTEMPT_KEY, _extract_template("line").alias("cause"))
        .agg(
            F.min("line").alias("evidence"),
            F.bool_and("unexplained").alias("unexplained"),
        )
    )
    attempt_labels = attempt_templates.groupBy(*TASK_ATTEMPT_KEY).agg(
        F.bool_and("unexplained").alias("unexplained")
    )
    occurrences = lookup_join(
        attempt_templates.drop("unexplained"),
        reusable(attempt_labels),
        TASK_ATTEMPT_KEY,
        "inner",
    )
    unclassified_count = F.count_if(
        F.col("unexplained") & (F.col("cause") != NO_INFORMATIVE_LINE)
    )
    total_count = F.count("*")
    template_scores = occurrences.groupBy("cause").agg(
        (unclassified_count * 2 > total_count).alias("is_telling"),
        # Smooth the denominator so a frequent template outranks an equally pure one seen once.
        (unclassified_count / (total_count + 2)).alias("strength"),
    )
    candidates = lookup_join(
        occurrences.filter("unexplained"), reusable(template_scores), ["cause"]
    )
    best_matches = dedupe_by_key(
        candidates,
        TASK_ATTEMPT_KEY,
        [F.desc("is_telling"), F.desc("strength"), "cause"],
    )
    cause = F.when(F.col("is_telling"), F.col("cause")).otherwise(NO_INFORMATIVE_LINE)
    assignments = reusable(best_matches.withColumn("cause", cause))
    has_marker = ~F.col("cause").isin(NO_INFORMATIVE_LINE, NO_LOG_TEXT)
    clusters = assignments.groupBy("cause").agg(
        F.xxhash64("cause").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.when(has_marker, _longest_literal_segment("cause")).alias("suggested_marker"),
    )
    return lookup_join(assignments, reusable(clusters), ["cause"]).select(
        *TASK_ATTEMPT_KEY,
        "cluster_id",
        "cluster_size",
        "cause",
        "suggested_marker",
        "evidence",
    )
