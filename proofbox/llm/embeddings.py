"""Detect near-duplicate vectors by cosine similarity, using a spherical k-means index.

Identical vectors are deduplicated, then each vector is assigned to its nearest cell. The number of
cells grows with the table; if one k-means fit cannot produce that many, cells are split
hierarchically. A pair of cells is pruned only if the angle between their centroids, minus both
radii, rules out a link (a near-duplicate pair), so pruning does not affect recall. Cells are
compared in blocks of bounded size, and each block pair emits only counts and enough links to
preserve connectivity, never all pairs. If the vectors form no tight clusters, few cells are pruned
and the cost is quadratic in the table size.

Only a vector's int8-quantized *code* is shuffled to the other blocks. The quantization error is
bounded, so comparing codes finds candidates with no false negatives. The full vector is shuffled
only to block pairs where it is a candidate, for verification in double precision.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from proofbox.llm.tables import dedupe_by_id, min_id_components
from proofbox.operators.frames import shuffle_partitions, union_all
from proofbox.operators.joins import lookup_join
from proofbox.sinks.folders import Materializer, interim_tables, materialize

MIN_COSINE = 0.9
KMEANS_ITERATIONS = 10
MAX_QUANTIZED_VALUE = 127
VECTOR_KEY = ["long_hash", "short_hash"]

# An index with at most this many cells needs no extra probes.
SMALL_CELL_COUNT = 1_024

# Blocks that each block is paired with per shuffle, which bounds replication of its codes on disk.
PARTNERS_PER_PASS = 12

# Upper bound on the rounding error of a float64 angle, or of one term in a float32 dot product.
ROUNDING_TOLERANCE = 1e-6

# A block pair is keyed by vector dimension and two block ids; ``part`` is the row's own block.
BLOCK_PAIR_KEY = ["length", "first", "second"]
SIDE_FIELDS = "length bigint, first bigint, second bigint, part bigint"


@dataclass(frozen=True)
class CellIndex:
    """Index tuning parameters, which affect performance but never the links found.

    A vector probes ``probes`` cells at each level and is finally assigned to the nearest. About
    ``cell_size`` vectors probe each leaf cell.
    Each k-means fit produces at most ``max_fanout`` cells from a sample of about
    ``samples_per_cell`` vectors per cell. A task handles about ``block_size`` vectors per side.
    """

    probes: int = 5
    cell_size: int = 1_024
    max_fanout: int = 1_024
    samples_per_cell: int = 32
    block_size: int = 2_048

    def n_cells(self, n_vectors: int) -> float:
        """Return the target number of cells for ``n_vectors`` vectors."""
        return max(n_vectors * self.probes / self.cell_size, 1)

    def sized_for(self, n_vectors: int) -> "CellIndex":
        """Return a copy with one extra probe per doubling of cells beyond ``SMALL_CELL_COUNT``.

        More cells mean more boundaries, so a fixed probe count would miss the nearest more often.
        """
        doublings = math.ceil(math.log2(self.n_cells(n_vectors) / SMALL_CELL_COUNT))
        return replace(self, probes=self.probes + max(doublings, 0))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision. Scaling first keeps the squares from overflowing."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def encode(vector: np.ndarray) -> bytes:
    """Quantize a vector's direction to one int8 per component, using max-abs scaling."""
    scaled = vector.astype(np.float64) / np.abs(vector).max()
    return np.rint(scaled * MAX_QUANTIZED_VALUE).astype(np.int8).tobytes()


def decode(codes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Dequantize codes into unit vectors, with an upper bound on each one's angular error."""
    quantized = (
        np.frombuffer(b"".join(codes), np.int8)
        .reshape(len(codes), -1)
        .astype(np.float64)
    )
    norms = np.linalg.norm(quantized, axis=1)
    max_l2_error = math.sqrt(quantized.shape[1]) / 2
    return quantized / norms[:, None], np.arcsin(np.minimum(max_l2_error / norms, 1))


def _quantize_embedding() -> Column:
    @F.arrow_udf("binary")
    def encode_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [encode(vector.values.to_numpy()) for vector in vectors], pa.binary()
        )

    return encode_batch("embedding")


def spherical_k_means(unit_vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit at most ``k`` unit-norm centroids, initialized from the first ``k`` unit vectors."""
    centroids = unit_vectors[:k].copy()
    batches = np.array_split(unit_vectors, math.ceil(len(unit_vectors) / 4_096))
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for batch in batches:
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = _normalize_rows(sums[is_nonzero])
    return centroids


def _partition_cells(
    members: DataFrame, block_size: int, materializer: Materializer
) -> DataFrame:
    """Hash-partition each ``cell`` into blocks, adding ``count``, ``n_parts`` and ``part``."""
    cell_sizes = materializer(members.groupBy("cell").count())
    return (
        lookup_join(members, cell_sizes, ["cell"], "inner")
        .withColumn("n_parts", F.ceil(F.col("count") / block_size))
        .withColumn("part", F.pmod(F.xxhash64("node"), "n_parts"))
    )


def _split_cells(
    assignments: DataFrame, fanout: int, index: CellIndex, materializer: Materializer
) -> DataFrame:
    """Split each cell into up to ``fanout`` cells and give each ``node`` its nearest ``cells``."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        unit_vectors, _ = decode(sample.sort_by("lot")["code"].to_pylist())
        centroids = pa.array(
            [list(map(encode, spherical_k_means(unit_vectors, fanout)))]
        )
        return (
            sample.select(["cell", "n_parts"])
            .slice(0, 1)
            .append_column("centroids", centroids)
        )

    def assign_nearest_cells(block: pa.Table, model: pa.Table) -> pa.Table:
        if not block.num_rows:
            return pa.table({})
        unit_vectors, _ = decode(block["code"].to_pylist())
        centroids = (
            decode(model["centroids"][0].as_py())[0]
            if model.num_rows
            else unit_vectors[:1]
        )
        distances = 1 - unit_vectors @ centroids.T
        nearest = np.argsort(distances, axis=1, kind="stable")[:, : index.probes]
        return pa.table(
            {
                "node": np.repeat(block["node"].to_numpy(), nearest.shape[1]),
                "distance": np.take_along_axis(distances, nearest, axis=1).ravel(),
                "cell": block["cell"][0].as_py() * fanout + nearest.ravel(),
            }
        )

    members = assignments.select("node", "code", F.explode("cells").alias("cell"))
    blocks = _partition_cells(members, index.block_size, materializer)
    models = (
        blocks.withColumn("lot", F.xxhash64("node", "cell"))
        .filter(F.pmod("lot", "count") < fanout * index.samples_per_cell)
        .groupBy("cell")
        .applyInArrow(
            fit_centroids, "cell bigint, n_parts bigint, centroids array<binary>"
        )
        .select("cell", _explode_parts().alias("part"), "centroids")
    )
    cells_by_distance = F.sort_array(F.collect_list(F.struct("distance", "cell")))[
        "cell"
    ]
    return (
        blocks.select("cell", "part", "node", "code")
        .groupBy("cell", "part")
        .cogroup(models.groupBy("cell", "part"))
        .applyInArrow(assign_nearest_cells, "node bigint, distance double, cell bigint")
        .groupBy("node")
        .agg(F.slice(cells_by_distance, 1, index.probes).alias("cells"))
        .join(assignments.drop("cells"), "node")
    )


def _assign_cells(
    vectors: DataFrame, index: CellIndex, materializer: Materializer
) -> DataFrame:
    """Return each ``node`` with its ``code`` and nearest ``cells``.

    Vectors of different dimensions never share a cell.
    """
    n_vectors = vectors.count()
    index = index.sized_for(n_vectors)
    n_cells = index.n_cells(n_vectors)
    n_levels = max(math.ceil(math.log(n_cells, index.max_fanout)), 1)
    root_cells = F.array(F.size("embedding").cast("bigint"))
    assignments = materializer(
        vectors.select(
            "node", _quantize_embedding().alias("code"), root_cells.alias("cells")
        )
    )
    for _ in range(n_levels):
        assignments = materializer(
            _split_cells(
                assignments, math.ceil(n_cells ** (1 / n_levels)), index, materializer
            )
        )
    return assignments


def _explode_parts() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))


def _pack_blocks(
    assignments: DataFrame, block_size: int, materializer: Materializer
) -> DataFrame:
    """Concatenate the cells of each dimension (``length``) and split them into ``n_parts`` blocks.

    Each output row is the slice of one ``cell`` in block ``part``: its ``nodes``, their ``codes``,
    a ``centre``, and a ``radius`` that bounds the angle from the centre to any of their vectors.
    """
    group_cols = ["length", "n_parts", "part", "cell"]

    def pack_cell_slice(rows: pa.Table) -> pa.Table:
        codes = rows["code"].to_pylist()
        unit_vectors, error_bounds = decode(codes)
        vector_sum = unit_vectors.sum(axis=0)
        centroid = encode(vector_sum) if vector_sum.any() else codes[0]
        angles = np.arccos((unit_vectors @ decode([centroid])[0][0]).clip(-1, 1))
        packed = rows.select(group_cols).slice(0, 1).to_pylist()[0] | {
            "nodes": rows["node"].to_pylist(),
            "codes": codes,
            "centre": centroid,
            "radius": float((angles + error_bounds).max()),
        }
        return pa.Table.from_pylist([packed])

    dimension = F.length("code").cast("bigint").alias("length")
    members = assignments.select(
        "node", "code", dimension, F.col("cells")[0].alias("cell")
    )
    dim_window = Window.partitionBy("length")
    cell_sizes = materializer(
        members.groupBy("length", "cell")
        .count()
        .withColumn(
            "offset", F.sum("count").over(dim_window.orderBy("cell")) - F.col("count")
        )
        .withColumn("n_parts", F.ceil(F.sum("count").over(dim_window) / block_size))
    )
    position = F.col("offset") + F.pmod(F.xxhash64("node"), "count")
    schema = (
        "length bigint, n_parts bigint, part bigint, cell bigint, "
        "nodes array<bigint>, codes array<binary>, centre binary, radius double"
    )
    return (
        lookup_join(members, cell_sizes, ["length", "cell"], "inner")
        .withColumn("part", F.floor(position / block_size))
        .groupBy(*group_cols)
        .applyInArrow(pack_cell_slice, schema)
    )


def _group_by_block_pair(df: DataFrame) -> GroupedData:
    return df.repartition(shuffle_partitions(df.sparkSession), *BLOCK_PAIR_KEY).groupBy(
        *BLOCK_PAIR_KEY
    )


def _block_row_indices(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the first and second block of a block pair."""
    parts, first, second = (
        rows[name].to_numpy() for name in ("part", "first", "second")
    )
    return np.flatnonzero(parts == first), np.flatnonzero(parts == second)


def _deduplicate_pairs(rows: pa.Table, match_mask: np.ndarray) -> np.ndarray:
    """Remove self-pairs and mirrored pairs from the mask when a block is paired with itself."""
    return (
        np.triu(match_mask, 1) if rows["first"][0] == rows["second"][0] else match_mask
    )


def _find_candidate_cells(
    blocks: DataFrame, pair_filter: Column, min_cosine: float
) -> DataFrame:
    """For each selected block pair, return the cells that may link to a cell on the other side."""
    max_angle = math.acos(np.clip(min_cosine, -1, 1)) + ROUNDING_TOLERANCE

    def prune_cells(rows: pa.Table) -> pa.Table:
        (centroids, _), (left, right) = decode(
            rows["centre"].to_pylist()
        ), _block_row_indices(rows)
        radii = rows["radius"].to_numpy()
        angles = np.arccos((centroids[left] @ centroids[right].T).clip(-1, 1))
        is_candidate = angles - radii[left, None] - radii[right] <= max_angle
        candidate_idx = np.union1d(
            left[is_candidate.any(1)], right[is_candidate.any(0)]
        )
        return rows.select([*BLOCK_PAIR_KEY, "part", "cell"]).take(candidate_idx)

    block_pairs = (
        blocks.select(
            "length",
            "part",
            "cell",
            "centre",
            "radius",
            _explode_parts().alias("other"),
        )
        .withColumns(
            {"first": F.least("part", "other"), "second": F.greatest("part", "other")}
        )
        .filter(pair_filter)
    )
    return _group_by_block_pair(block_pairs).applyInArrow(
        prune_cells, f"{SIDE_FIELDS}, cell bigint"
    )


def _find_candidate_nodes(
    blocks: DataFrame, pair_filter: Column, min_cosine: float
) -> DataFrame:
    """For each selected block pair, return the nodes whose quantized codes allow a link."""

    def prune_nodes(cells: pa.Table) -> pa.Table:
        nodes, codes = (cells[name].combine_chunks() for name in ("nodes", "codes"))
        rows = cells.select([*BLOCK_PAIR_KEY, "part"]).take(
            nodes.value_parent_indices()
        )
        rows = rows.append_column("node", nodes.flatten())
        (unit_vectors, error_bounds), (left, right) = decode(
            codes.flatten().to_pylist()
        ), _block_row_indices(rows)
        # Cosine error is at most the angular error. Two extra components add both vectors' error
        # bounds to the dot product, giving an upper bound on the true cosine.
        ones = np.ones_like(error_bounds)
        left_matrix = np.column_stack([unit_vectors, error_bounds, ones]).astype(
            np.float32
        )[left]
        right_matrix = np.column_stack([unit_vectors, ones, error_bounds]).astype(
            np.float32
        )[right]
        is_candidate = _deduplicate_pairs(
            rows,
            left_matrix @ right_matrix.T
            >= min_cosine - ROUNDING_TOLERANCE * left_matrix.shape[1],
        )
        return rows.take(
            np.union1d(left[is_candidate.any(1)], right[is_candidate.any(0)])
        )

    cell_contents = blocks.select("part", "cell", "nodes", "codes")
    cells = _find_candidate_cells(blocks, pair_filter, min_cosine).join(
        cell_contents, ["part", "cell"]
    )
    return _group_by_block_pair(cells).applyInArrow(
        prune_nodes, f"{SIDE_FIELDS}, node bigint"
    )


def _verify_candidates(candidates: DataFrame, min_cosine: float) -> DataFrame:
    """Verify the candidates in each block pair by exact cosine similarity.

    Returns each linked ``node``, the root of its local component (``leader``), and ``n_links``.
    """

    def verify_block_pair(rows: pa.Table) -> pa.Table:
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        unit_vectors, (left, right) = _normalize_rows(
            _to_matrix(rows["embedding"])
        ), _block_row_indices(rows)
        left_idx, right_idx = np.nonzero(
            _deduplicate_pairs(
                rows, unit_vectors[left] @ unit_vectors[right].T >= min_cosine
            )
        )
        src, dst = left[left_idx], right[right_idx]

        n_links = np.bincount(
            np.r_[src, dst], copies[np.r_[dst, src]], len(nodes)
        ).astype(np.int64)
        parent = np.arange(len(nodes))
        while (parent[src] != parent[dst]).any():
            edge_parents = parent[src], parent[dst]
            np.minimum.at(parent, np.maximum(*edge_parents), np.minimum(*edge_parents))
            parent = parent[parent]
        node_links = pa.table(
            {"node": nodes, "leader": nodes[parent], "n_links": n_links}
        )
        return node_links.filter(n_links > 0)

    schema = "node bigint, leader bigint, n_links bigint"
    return _group_by_block_pair(candidates).applyInArrow(verify_block_pair, schema)


def _find_links(
    vectors: DataFrame, min_cosine: float, index: CellIndex, materializer: Materializer
) -> DataFrame:
    """Assign vectors to cells, generate candidates for every block pair, and verify them."""
    blocks = materializer(
        _pack_blocks(
            _assign_cells(vectors, index, materializer), index.block_size, materializer
        )
    )
    n_passes = math.ceil(
        (blocks.agg(F.max("n_parts")).first()[0] or 1) / PARTNERS_PER_PASS
    )

    def run_pass(pass_idx: int) -> DataFrame:
        pair_filter = (F.col("first") + F.col("second")) % n_passes == pass_idx
        candidates = materializer(
            _find_candidate_nodes(blocks, pair_filter, min_cosine)
        )
        return materializer(
            _verify_candidates(candidates.join(vectors, "node"), min_cosine)
        )

    return union_all(map(run_pass, range(n_passes)))


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def embedding_components(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    index: CellIndex = CellIndex(),
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns each ``vec_id`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    Two vectors are linked, regardless of their cells, if their cosine similarity in double
    precision is at least ``min_cosine``. The smallest id in a component is its ``component_id`` and
    is the one kept. An ``embedding`` that is null, empty or all zeros, or contains a null or
    non-finite value, has no links. Vectors of different dimensions are never linked.

    Rows are deduplicated by id, keeping the vector that sorts last. A row with a null id has no
    links, has a null component and is kept. Other columns are ignored.
    """
    deduped_df = dedupe_by_id(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    hashed_df = deduped_df.withColumns(
        {
            "long_hash": F.when(_is_valid_embedding(), F.xxhash64("embedding")),
            "short_hash": F.hash("embedding"),
        }
    )
    with interim_tables(deduped_df.sparkSession) as materializer:
        vectors = materializer(
            hashed_df.filter(F.isnotnull("long_hash"))
            .groupBy(*VECTOR_KEY, "embedding")
            .agg(
                F.min("vec_id").cast("bigint").alias("node"),
                F.count("*").alias("copies"),
            )
        )
        links = _find_links(vectors.drop(*VECTOR_KEY), min_cosine, index, materializer)
        node_components = (
            vectors.drop("embedding")
            .join(
                links.groupBy("node").agg(F.sum("n_links").alias("others")),
                "node",
                "left",
            )
            .join(
                min_id_components(links.select("node", "leader").toDF("a", "b")),
                "node",
                "left",
            )
        )
        component_id = F.coalesce("component_id", "node", "vec_id")
        return materialize(
            lookup_join(
                hashed_df.drop("embedding"), node_components, VECTOR_KEY
            ).select(
                "vec_id",
                (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("others")).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )
