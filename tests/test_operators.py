"""Test DataFrame operators against brute-force results with skew, ties, duplicates and nulls."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from proofbox.operators.cubes import MASK_BITS, cube_with_distinct_counts
from proofbox.operators.dedupe import (
    dedupe_by_key,
    flag_first,
    limit_per_key,
    top_per_group,
)
from proofbox.operators.frames import fits_broadcast, from_records, is_small
from proofbox.operators.graphs import find_roots, connected_components
from proofbox.operators.joins import LOOKUP_JOIN_TYPES, lookup_join
from proofbox.operators.ranking import exact_percentiles, rank_within, share_of_total
from proofbox.operators.running import max_before, min_before, sum_before
from tests.support import LARGE_DATA_SETTINGS, sort_rows, collect_sorted, settings

_rng = random.Random(1)
ROWS = [
    (
        row_id,
        _rng.choice([0] * 20 + [*range(30), None]),
        _rng.choice([*range(-9, 30), None, 5, 5]),
    )
    for row_id in range(600)
]
ROWS_BY_KEY = {key: [row for row in ROWS if row[1] == key] for _, key, _ in ROWS}


@pytest.fixture
def table(spark):
    return from_records(spark, ROWS, "id bigint, key int, value bigint")


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_counts = Counter(
        row[-1] for row in collect_sorted(df.withColumn("task", F.spark_partition_id()))
    )
    return max(partition_counts.values()) / partition_counts.total()


def test_size_check_respects_broadcast_threshold(spark, table):
    assert is_small(table)
    assert not is_small(spark.range(10**9))
    joined_df = table.join(table.select("id"), "id")
    assert is_small(joined_df) and not fits_broadcast(joined_df)
    with settings(spark, LARGE_DATA_SETTINGS):
        assert not is_small(table)


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_lookup_join_matches_builtin_join(spark, table, large_data, how):
    labels = [
        (0, "hot"),
        (0, "hot again"),
        (1, "cold"),
        (99, "unused"),
        (None, "no key"),
    ]
    lookup_df = from_records(spark, labels, "key bigint, label string")
    assert collect_sorted(
        lookup_join(table, lookup_df, ["key"], how)
    ) == collect_sorted(table.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_lookup_join_handles_small_input_with_large_lookup(spark, table, how):
    lookup_df = spark.range(10, 2_000_000).select(F.floor(F.col("id") / 2).alias("key"))
    assert not fits_broadcast(lookup_df)
    expected_df = table.join(lookup_df.filter("key < 100"), "key", how)
    assert collect_sorted(
        lookup_join(table, lookup_df, ["key"], how)
    ) == collect_sorted(expected_df)


def test_lookup_join_rejects_join_types_incompatible_with_salting(table):
    with pytest.raises(ValueError, match="full"):
        lookup_join(table, table, ["key"], "full")


def test_duplicate_rows_are_distributed_across_partitions(spark, large_data):
    duplicates_df = spark.range(0, 6400, 1, 32).select((F.col("id") % 1).alias("key"))
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        lookup_df = from_records(spark, [(0, "hot")], "key bigint, label string")
        assert get_max_partition_share(duplicates_df.join(lookup_df, "key")) == 1
        assert (
            get_max_partition_share(lookup_join(duplicates_df, lookup_df, ["key"]))
            < 0.2
        )
        assert (
            get_max_partition_share(flag_first(duplicates_df, ["key"], "first")) < 0.2
        )


def test_running_sum_distributes_single_group_across_partitions(spark, large_data):
    df = spark.range(0, 6400, 1, 8).withColumn("key", F.col("id") % 1)
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            get_max_partition_share(sum_before(df, ["key"], ["id"], "id", "sum")) < 0.2
        )


def test_dedupe_keeps_first_row_in_sort_order(table):
    shuffled_df = table.select("key", "value", "id").repartition(5)
    expected = [
        sort_rows((k, v, i) for i, k, v in rows)[0] for rows in ROWS_BY_KEY.values()
    ]
    assert collect_sorted(dedupe_by_key(shuffled_df, ["key"])) == sort_rows(expected)


@pytest.mark.parametrize("max_senders", [1, 400])
def test_limit_per_key_with_and_without_intermediate_stage(table, max_senders):
    limited_df = limit_per_key(
        table.repartition(8, "id"), ["key"], [F.desc("id")], 3, max_senders
    )
    assert collect_sorted(limited_df) == sort_rows(
        row for rows in ROWS_BY_KEY.values() for row in rows[-3:]
    )


def test_flag_first_marks_one_row_among_duplicates(table, either_size):
    duplicates_df = table.drop("id")
    flagged_df = flag_first(duplicates_df, ["key"], "first")
    assert collect_sorted(flagged_df, "key", "value") == collect_sorted(duplicates_df)
    assert collect_sorted(flagged_df.filter("first").drop("first")) == collect_sorted(
        dedupe_by_key(duplicates_df, ["key"])
    )


def test_top_per_group_sorts_nulls_last(spark):
    rows = [
        (1, 5, None),
        (1, 5, "b"),
        (1, 5, "c"),
        (1, None, "a"),
        (2, None, "z"),
        (2, 0, None),
    ]
    df = from_records(spark, rows, "key int, score int, name string")
    assert collect_sorted(top_per_group(df, ["key"], "score", "name")) == [
        (1, 5, "b"),
        (2, 0, None),
    ]


@pytest.mark.parametrize(
    ("operator", "combine", "at_start"),
    [(sum_before, sum, 0), (min_before, min, None), (max_before, max, None)],
)
def test_running_aggregates(table, either_size, operator, combine, at_start):
    def compute_expected(row_id, key):
        preceding_values = [
            v for i, _, v in ROWS_BY_KEY[key] if i > row_id and v is not None
        ]
        return combine(preceding_values) if preceding_values else at_start

    actual_df = operator(table, ["key"], [F.desc("id")], "value", "so_far")
    assert collect_sorted(actual_df) == [
        (i, key, value, compute_expected(i, key)) for i, key, value in ROWS
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_rank_counts_rows_with_higher_values(table, either_size, keys):
    def compute_rank(key, value):
        group_values = [
            v for _, _, v in (ROWS_BY_KEY[key] if keys else ROWS) if v is not None
        ]
        return 1 + sum(value is None or other > value for other in group_values)

    actual_df = rank_within(table, keys, "value", "rank")
    assert collect_sorted(actual_df) == [
        (i, key, value, compute_rank(key, value)) for i, key, value in ROWS
    ]


def test_exact_percentiles(table, either_size):
    percentiles = {"lowest": 1, "median": 50, "high": 95, "highest": 100}
    expected = []
    for key, rows in ROWS_BY_KEY.items():
        values = sorted(value for _, _, value in rows if value is not None)
        indices = [
            math.ceil(len(values) * percent / 100) - 1
            for percent in percentiles.values()
        ]
        expected.append((key, *[values[index] for index in indices]))
    assert collect_sorted(
        exact_percentiles(table, ["key"], "value", percentiles)
    ) == sort_rows(expected)


def test_share_of_total(spark):
    thirds_df = from_records(spark, [(1,), (2,), (None,)], "value bigint")
    assert collect_sorted(share_of_total(thirds_df, "value")) == [
        (1, 33.33),
        (2, 66.67),
        (None, None),
    ]
    zero_sum_df = from_records(spark, [(-1,), (1,)], "value bigint")
    assert collect_sorted(share_of_total(zero_sum_df, "value")) == [
        (-1, None),
        (1, None),
    ]


@pytest.mark.parametrize("mostly_unique", [[], ["id", "value"]])
def test_cube_matches_builtin_cube(table, either_size, mostly_unique):
    df = table.withColumns(
        {"a": F.col("id") % 2, "b": F.nullif(F.col("id") % 3, F.lit(0))}
    )
    dimensions = ["a", "b", "key"]
    expected_df = df.cube(*dimensions).agg(
        F.grouping_id().alias("rolled_up"),
        F.sum("id").alias("total"),
        F.count_distinct("value").alias("values"),
        F.count_distinct("id").alias("ids"),
    )
    distinct_counts = {"values": "value", "ids": "id"}
    actual_df = cube_with_distinct_counts(
        df, dimensions, {"total": "id"}, distinct_counts, mostly_unique
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df, *actual_df.columns)


def test_cube_counts_frequent_values_up_to_bitmask_capacity(spark, large_data):
    df = spark.range(0, MASK_BITS * 3, 1, 1).select(
        (F.col("id") < MASK_BITS).alias("early"),
        (F.col("id") % MASK_BITS).alias("value"),
    )
    actual_df = cube_with_distinct_counts(df, ["early"], {}, {"values": "value"})
    assert collect_sorted(actual_df) == [
        (0, False, MASK_BITS),
        (0, True, MASK_BITS),
        (1, None, MASK_BITS),
    ]


def test_cube_of_empty_input_is_empty(table, either_size):
    empty_df = table.filter("id < 0")
    assert cube_with_distinct_counts(
        empty_df, ["key"], {}, {"values": "value"}
    ).isEmpty()


def test_find_roots_handles_chain_and_star_graphs(spark, either_size):
    chain = [(0, None), *[(node, node - 1) for node in range(1, 40)]]
    star = [(node, 5) for node in range(100, 300)]
    forest_df = from_records(
        spark, [*chain, *star, (-1, None)], "node bigint, parent bigint"
    )
    assert collect_sorted(find_roots(forest_df)) == [
        (-1, -1, 0),
        *[(node, 0, node) for node, _ in chain],
        *[(node, 0, 6) for node, _ in star],
    ]


@pytest.mark.parametrize("chunk_size", [1, 10_000])
def test_connected_components_match_brute_force(spark, large_data, chunk_size):
    rng = random.Random(2)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(2**62, leaf) for leaf in range(-200, -100)],
        *[(rng.randrange(1000, 1150), rng.randrange(1000, 1150)) for _ in range(80)],
        (5000, 5000),
    ]
    rng.shuffle(edges)
    expected: list[set] = []
    for endpoints in map(set, edges):
        overlapping = [group for group in expected if group & endpoints]
        expected = [group for group in expected if not group & endpoints] + [
            endpoints.union(*overlapping)
        ]

    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(chunk_size)}
    ):
        edges_df = from_records(spark, edges, "a bigint, b bigint")
        node_labels = collect_sorted(connected_components(edges_df, chunk_size))
    actual = {
        frozenset(n for n, label in node_labels if label == component_id)
        for _, component_id in node_labels
    }
    assert actual == {frozenset(group) for group in expected if len(group) > 1}
