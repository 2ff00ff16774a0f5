"""Tests for source mixing against reference target sizes and the original document text."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from proofbox.llm.mixing import (
    MixConfig,
    mix_sources,
    attach_mix_text,
    permute,
    count_sampled_words,
)
from tests.llm.corpus import documents
from tests.support import LARGE_DATA_SETTINGS, collect_sorted, settings

RECIPE = MixConfig(block_words=16, shard_blocks=32)
DOCUMENTS_PER_SOURCE = {
    "": 2,
    "Z": 40,
    "a": 300,
    "b": 12,
    "empty": 1,
    "é": 60,
    None: 25,
}


def corpus():
    """Yield documents in which each word encodes its document ID and position."""
    sources = [
        name for name, count in DOCUMENTS_PER_SOURCE.items() for _ in range(count)
    ]
    for doc_id, source in enumerate(sources):
        size = 0 if source == "empty" else 5_000 if doc_id == 50 else doc_id * 7 % 45
        yield doc_id, "\t\n".join(
            f"{doc_id}:{position}" for position in range(size)
        ) or None, source


def expected_targets(sizes, weights):
    targets, remaining_weights = {}, dict(weights)
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_sources = [
            name
            for name in remaining_weights
            if scale * remaining_weights[name] > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: scale * weight for name, weight in remaining_weights.items()
            }
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del remaining_weights[name]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, corpus(), "source")


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, RECIPE)


def test_permutation_is_bijective_and_depends_on_key(spark):
    indexes = spark.range(1, 80).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    permuted_cols = [
        permute(F.col("col"), F.col("id"), F.lit(key)).alias(key) for key in "ab"
    ]
    rows = collect_sorted(indexes.select("*", *permuted_cols))
    assert {(size, a) for size, _, a, _ in rows} == {
        (size, index) for size, index, _, _ in rows
    }
    assert sum(a in (index, b) for _, index, a, b in rows) < len(rows) / 10


def test_sources_meet_targets_and_repeat_documents_evenly(mix):
    rows = count_sampled_words(mix).collect()
    assert sorted((row.doc_id, row.size) for row in rows) == [
        (doc_id, len((text or "").split())) for doc_id, text, _ in corpus()
    ]
    sizes, sampled_counts = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = expected_targets(sizes, zip(DOCUMENTS_PER_SOURCE, cycle([5, 2, 1])))
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_counts[row.source] - row.target) <= 0.5
        full_epochs = row.target // max(row.source_size, 1)
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size


def test_blocks_are_fully_packed_and_match_source_text(mix, docs):
    blocks = defaultdict(list)
    for piece in sorted(
        attach_mix_text(mix, docs).collect(), key=lambda piece: piece.position
    ):
        word_positions = range(piece.first_word, piece.first_word + piece.n_words)
        assert piece.text.split(" ") == [
            f"{piece.doc_id}:{position}" for position in word_positions
        ]
        assert len(blocks[piece.shard, piece.slot]) == piece.position
        blocks[piece.shard, piece.slot] += [piece.source] * piece.n_words
    assert sorted(blocks) == [divmod(i, 32) for i in range(len(blocks))]
    assert all(len(set(block)) == 1 and len(block) <= 16 for block in blocks.values())
    assert (
        max(Counter(block[0] for block in blocks.values() if len(block) < 16).values())
        <= 3
    )
    for shard in range(len(blocks) // 32):
        assert len({blocks[shard, slot][0] for slot in range(32)}) >= 3


def test_mix_is_independent_of_partitioning_and_query_plan(spark, mix, docs):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert collect_sorted(
            mix_sources(docs.repartition(5), RECIPE).pieces
        ) == collect_sorted(mix.pieces)


def test_applies_explicit_weights_and_handles_edge_cases(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "c d e f", "y"),
        (3, "", "x"),
        (None, "g", "x"),
    ]
    mix = mix_sources(documents(spark, rows, "source"), MixConfig({"x": 1, None: 1}))
    assert collect_sorted(count_sampled_words(mix)) == [
        (1, 2, 2, 6.0, 6, "x"),
        (2, 4, 4, 0.0, 0, "y"),
        (3, 0, 2, 6.0, 0, "x"),
        (None, 0, 2, 6.0, 0, "x"),
    ]


def test_empty_input_returns_empty_mix(spark):
    assert (
        collect_sorted(count_sampled_words(mix_sources(documents(spark, [], "source"))))
        == []
    )
