"""Graph algorithms that handle paths of any length in a logarithmic number of iterations.

Each iteration is materialized to the shared folder, which keeps query plans short and means that
losing an executor only requires retrying its running tasks.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.operators.joins import lookup_join
from proofbox.sinks.folders import materialize

EDGES_PER_CHUNK = 1_000_000


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in a forest (roots have null ``parent``).

    Uses pointer jumping: each iteration links a node to its ancestor's ancestor, doubling the
    distance covered. The graph must be acyclic, and every parent must also appear as a node.
    """
    is_root = F.isnull("parent")
    pointers = materialize(
        nodes.select(
            "node",
            F.coalesce("parent", "node").alias("root"),
            (~is_root).cast("int").alias("depth"),
            is_root.alias("arrived"),
        )
    )
    while not (unresolved := pointers.filter(~F.col("arrived"))).isEmpty():
        ancestors = pointers.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "arrived").alias("ancestor"),
        )
        updated = lookup_join(unresolved, ancestors, ["root"], "inner").select(
            "node",
            "ancestor.root",
            (F.col("depth") + F.col("ancestor.depth")).alias("depth"),
            "ancestor.arrived",
        )
        pointers = materialize(pointers.filter("arrived").unionByName(updated))
    return pointers.drop("arrived")


def _local_union_find(
    chunk_size: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator]:
    """Build a ``mapInArrow`` function that runs union-find on one chunk of edges at a time.

    A node's leader is the node with the lowest priority value in its component within the chunk.
    The functions are nested so they are pickled by value and workers need only NumPy and Arrow.
    """

    def find_leaders(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, priority_a, priority_b = (
            c.to_numpy() for c in pa.Table.from_batches(chunk).columns
        )
        nodes, first_idx, inverse = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        priorities = np.r_[priority_a, priority_b][first_idx]
        order = np.argsort(priorities, kind="stable")
        nodes = nodes[order]
        priorities = priorities[order]
        left, right = np.split(np.argsort(order)[inverse], 2)
        leader = np.arange(len(nodes))
        while (leader[left] != leader[right]).any():
            pair = leader[left], leader[right]
            np.minimum.at(leader, np.maximum(*pair), np.minimum(*pair))
            while (leader != leader[leader]).any():
                leader = leader[leader]
        return pa.record_batch(
            {"node": nodes, "leader": nodes[leader], "priority": priorities[leader]}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk = [*chunk, batch]
            num_edges = num_edges + batch.num_rows
            if num_edges >= chunk_size:
                yield find_leaders(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield find_leaders(chunk)

    return process_partition


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    mapping = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    joined = lookup_join(df, mapping, [column])
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter("a != b").distinct())


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each connected ``node`` to its component's ``leader``, given bigint edges ``a``, ``b``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the nearby node with the lowest hash, removing a constant fraction of the nodes even in a
    long chain. "Nearby" means connected within one chunk, so most iterations remove far more.
    """
    edges = _normalize_edges(edges)
    merges: list[DataFrame] = []
    while num_chunks := math.ceil(edges.count() / chunk_size):
        priorities = [
            F.xxhash64(col, F.lit(len(merges))).alias(f"priority_{col}") for col in "ab"
        ]
        leaders = materialize(
            edges.select("a", "b", *priorities)
            .coalesce(num_chunks)
            .mapInArrow(
                _local_union_find(chunk_size),
                "node bigint, leader bigint, priority bigint",
            )
            .groupBy("node")
            .agg(F.min_by("leader", "priority").alias("leader"))
        )
        merges.append(leaders)
        if num_chunks == 1:
            break
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
        )

    components = merges.pop() if merges else edges.toDF("node", "leader")
    for leaders in reversed(merges):
        components = materialize(_relabel_nodes(leaders, "leader", components))
    return components.select("node", "leader")
