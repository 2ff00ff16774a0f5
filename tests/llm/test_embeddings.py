"""Tests for embedding near-duplicate detection against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from proofbox.llm.embeddings import CellIndex, decode, embedding_components, encode
from proofbox.operators.frames import from_records
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import collect_sorted


def table(spark, rows):
    return with_conflicting_columns(
        from_records(spark, rows, "vec_id bigint, embedding array<double>")
    )


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_links_match_brute_force_with_skewed_cluster_spanning_blocks(spark, large_data):
    rng = np.random.default_rng(0)
    chain = [normalize(rng.normal(size=(60, 16)))]
    for _ in range(4):
        chain.append(rotate_to_cosine(chain[-1], 0.93, rng))
    cluster = rotate_to_cosine(chain[0][[0] * 150], 0.95, rng)
    vectors = rng.permutation(
        np.concatenate([*chain, cluster, cluster[:40], cluster[[0] * 50]])
    )
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    index = CellIndex(probes=3, cell_size=400, block_size=100)
    result = embedding_components(
        table(spark, enumerate(vectors.tolist())), index=index
    )
    assert collect_sorted(result) == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


@pytest.mark.parametrize(
    "index", [CellIndex(), CellIndex(cell_size=256, max_fanout=32)]
)
def test_recall_is_at_least_90_percent_near_threshold(spark, index):
    rng = np.random.default_rng(1)
    originals = normalize(rng.normal(size=(5_000, 64)))
    above_threshold = rotate_to_cosine(originals[:4_000], 0.901, rng)
    below_threshold = rotate_to_cosine(originals[4_000:], 0.899, rng)
    vectors = np.concatenate([originals, above_threshold, below_threshold])
    result = embedding_components(
        table(spark, enumerate(vectors.tolist())), index=index
    )
    dropped = collect_sorted(result.filter("NOT kept"), "vec_id", "component_id")
    assert set(dropped) <= {(5_000 + i, i) for i in range(4_000)}
    assert len(dropped) >= 0.9 * 4_000


def brute_force_link_counts(unit_vectors):
    counts = [
        (chunk @ unit_vectors.T >= 0.9).sum(axis=1) - 1
        for chunk in np.array_split(unit_vectors, 20)
    ]
    return np.concatenate(counts).tolist()


def test_finds_all_links_in_near_duplicate_cluster_spanning_cells(spark):
    rng = np.random.default_rng(3)
    originals = normalize(rng.normal(size=(2_000, 64)))
    vectors = np.concatenate(
        [originals, rotate_to_cosine(originals[[0] * 10_000], 0.995, rng)]
    )
    result = embedding_components(table(spark, enumerate(vectors.tolist())))
    n_links = [row[1] for row in collect_sorted(result)]
    expected = brute_force_link_counts(vectors)
    assert sum(n_links) == sum(expected)
    assert n_links == expected


def test_finds_all_links_when_most_cells_are_pruned(spark):
    vectors = normalize(np.random.default_rng(4).normal(size=(1_500, 3)))
    index = CellIndex(probes=1, cell_size=20, max_fanout=16, block_size=100)
    result = embedding_components(
        table(spark, enumerate(vectors.tolist())), index=index
    )
    assert [row[1] for row in collect_sorted(result)] == brute_force_link_counts(
        vectors
    )


def test_probe_count_grows_logarithmically_with_table_size():
    sizes = [0, 200_000, 400_000, 10**6, 10**9]
    assert [CellIndex().sized_for(size).probes for size in sizes] == [5, 5, 6, 8, 18]


@pytest.mark.parametrize("length", [1, 2, 64, 1_536])
def test_quantization_error_is_within_reported_angle(length):
    rng = np.random.default_rng(length)
    gaussian = rng.normal(size=(300, length))
    heavy_tailed = rng.standard_cauchy((300, length))
    vectors = np.concatenate([gaussian, heavy_tailed])
    decoded, error_bounds = decode([encode(vector) for vector in vectors])
    assert ((decoded * normalize(vectors)).sum(axis=1) >= np.cos(error_bounds)).all()


def test_uses_exact_cosine_within_quantization_error_of_threshold(spark):
    rng = np.random.default_rng(2)
    originals = normalize(rng.normal(size=(200, 64)))
    above_threshold = rotate_to_cosine(originals[:100], 0.9 + 1e-9, rng)
    below_threshold = rotate_to_cosine(originals[100:], 0.9 - 1e-9, rng)
    vectors = np.concatenate([originals, above_threshold, below_threshold])
    result = embedding_components(table(spark, enumerate(vectors.tolist())))
    dropped = collect_sorted(result.filter("NOT kept"), "vec_id", "component_id")
    assert dropped == [(200 + i, i) for i in range(100)]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[(20, [1.0, 0.0]), (20, [1.0, 0.0]), (21, [1.0, -0.0]), (22, [1e300, 1e-300])],
        *[(23, [1.0, 0.0, 0.0]), (24, [-1.0, 0.0]), (None, [1.0, 0.0])],
    ]
    assert collect_sorted(embedding_components(table(spark, rows))) == [
        *[(i, 0, i, True) for i in range(12)],
        *[(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)],
        *[(23, 0, 23, True), (24, 0, 24, True), (None, 0, None, True)],
    ]


def test_empty_input_returns_no_components(spark):
    assert collect_sorted(embedding_components(table(spark, []))) == []
