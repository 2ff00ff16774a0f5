"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.operators.frames import from_records

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ra", "to", "vi", "be", "du", "fo", "ga")

# Column names the operators use internally, plus some that require escaping.
CONFLICTING_COLUMN_NAMES = (
    *(
        "count",
        "key",
        "Place",
        "result",
        "seen_before",
        "row",
        "row_key",
        "node",
        "size",
        "tokens",
    ),
    *("features", "label", "span", "source_key", "col", "a.b", "odd `name`"),
)


def words(seed: object, count: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(
    seed: object, num_sentences: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate text made of eight-word sentences."""
    sentences = (" ".join(words((seed, i), 8, syllables)) for i in range(num_sentences))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each conflicting name, with the name as its value."""
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def preserves_conflicting_columns(result: DataFrame) -> bool:
    """Return whether the conflicting columns are unchanged in the first row."""
    row = result.first().asDict()
    return all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_col: str = ""
) -> DataFrame:
    """Create a DataFrame of ID, text, an optional string column and the conflicting columns."""
    schema = "doc_id bigint, text string" + (
        f", {extra_col} string" if extra_col else ""
    )
    return with_conflicting_columns(from_records(spark, rows, schema))


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using label propagation."""
    labels = {node: node for node in ids}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels
