"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from proofbox.llm import jaccard, tables
from proofbox.llm.jaccard import drop_near_duplicates, jaccard_components
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    reference_connected_components,
    words,
)
from tests.support import collect_sorted


def brute_force(texts, percent, width):
    def get_shingles(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
        return {tuple(tokens[start : start + width]) for start in starts}

    shingle_sets = dict(enumerate(map(get_shingles, texts)))
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if x and 100 * len(x & y) >= percent * len(x | y)
    ]
    component_ids = reference_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def generate_near_duplicates(seed):
    """Repeatedly copy texts with small edits, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [words((seed, n), rng.randint(8, 90)) for n in range(8)]
    boilerplate = words("boilerplate", 30)
    for _ in range(900):
        text = list(rng.choice(texts))
        position = rng.randrange(len(text) + 1)
        new_words = rng.choices(["a", "B", "b"], k=rng.randint(0, 2))
        text[position : position + rng.randint(0, 3)] = new_words
        texts.append(text + boilerplate if rng.random() < 0.03 else text)
    return [" ".join(text) for text in rng.sample(texts, 350)]


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (90, 2)])
def test_components_match_brute_force(spark, large_data, monkeypatch, percent, width):
    monkeypatch.setattr(jaccard, "TOKENS_PER_GROUP", 150)
    texts = generate_near_duplicates(percent)
    result = jaccard_components(documents(spark, enumerate(texts)), percent, width)
    assert collect_sorted(result) == brute_force(texts, percent, width)


LONG_DOCUMENT_WORDS = words("long", 60_000)
EDGE_CASE_ROWS = [
    (1, "a b c d e f g"),
    (2, "A\tb\nc  d e f g h"),
    (3, "p q r s t u"),
    (4, "p q r s t u v"),
    (5, None),
    (6, ""),
    (7, " \n"),
    (8, "Émile went"),
    (9, "émile went"),
    (10, "Émile WENT"),
    (11, "no\xa0break"),
    (12, "no break"),
    (13, " ".join(LONG_DOCUMENT_WORDS)),
    (14, " ".join(LONG_DOCUMENT_WORDS[10_000:])),
    (15, " ".join(LONG_DOCUMENT_WORDS[:20_000])),
    (16, "twice"),
    (16, "twice"),
    (None, "twice"),
]


def test_links_pairs_at_threshold_and_handles_edge_cases(spark):
    assert collect_sorted(jaccard_components(documents(spark, EDGE_CASE_ROWS))) == [
        *[(1, 3, 1), (2, 4, 1), (3, 2, 3), (4, 3, 4), (5, 0, 5), (6, 0, 6), (7, 0, 7)],
        *[(8, 1, 8), (9, 1, 9), (10, 1, 8), (11, 1, 11), (12, 1, 12)],
        *[
            (13, 59_996, 13),
            (14, 49_996, 13),
            (15, 19_996, 15),
            (16, 1, 16),
            (None, 1, None),
        ],
    ]


def test_keeps_one_document_per_component_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 0)
    base_text = " ".join(words("hot", 60))
    near_duplicates = [
        (100 + n, base_text if n % 2 else f"{base_text} {n}") for n in range(3_000)
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, [*EDGE_CASE_ROWS[:7], *EDGE_CASE_ROWS[-3:], *near_duplicates])
    )
    assert collect_sorted(deduplicated, "doc_id") == [
        (n,) for n in (1, 3, 4, 5, 6, 7, 16, 100, None)
    ]
    assert preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_no_components(spark):
    assert collect_sorted(jaccard_components(documents(spark, []))) == []


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError, match="percentage"):
        jaccard_components(documents(spark, []), percent=0)
