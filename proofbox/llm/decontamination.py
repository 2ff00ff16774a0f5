"""Detect benchmark contamination in documents using SimHash over sliding windows.

Each benchmark passage, and each document window of the same length, gets a 64-bit SimHash of its
weighted word shingles. Fingerprints are split into eight blocks. Two fingerprints within Hamming
distance ``radius`` differ by at most ``radius // 8`` bits in some block, so probing each block's
nearby values finds all such pairs (multi-index hashing; Norouzi, Punjani and Fleet, 2012).
Candidates are then verified by the weighted Jaccard similarity of their shingles.

A window is fingerprinted only if enough of its shingles occur in the benchmark for it to pass
verification. This prefilter skips most of the work without affecting the results.

SimHash resolves items that are quoted in full. However, an edited window may fall outside the
radius by chance, and a short fragment of an item, such as a sentence left after deduplication,
does not fill a window. An inverted index therefore maps each shingle to the items containing it.
For unresolved items, a fallback counts shared shingles in every window and searches for exactly
matching word spans, so the radius does not affect recall.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.llm.shingles import shingle_hashes
from proofbox.llm.tables import analyze_text, filter_by_keys, sanitized_text
from proofbox.operators.frames import union_all
from proofbox.sinks.folders import materialize

WORD = re.compile(r"\w+")
BLOCKS, BLOCK_VALUES = 8, 256

# A shingle shared by n items gets this weight divided by n, which down-weights template text.
FULL_WEIGHT = 64

# Window start positions per batch, which bounds memory usage on long texts.
CHUNK_SIZE = 512

# Bytes of benchmark text per index. Each index takes several times that and needs a corpus scan.
BYTES_PER_INDEX = 16 * 2**20

LEAK_FIELDS = "item_id bigint, similarity double, first_word bigint, n_words bigint"


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for detecting benchmark leaks.

    Items of at least ``halves_from`` words are also matched by half-length passages. An exact
    match of ``piece_words`` consecutive words also counts as a leak. Text shared by several items
    is down-weighted, so it needs a proportionally longer match.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 15
    halves_from: int = 26
    piece_words: int = 13

    def shingles(self, text: str) -> np.ndarray:
        """Return the text's shingle hashes in order, ignoring case and punctuation."""
        words = " ".join(WORD.findall(text.casefold())).encode().split()
        return shingle_hashes(words, self.shingle_words)

    def passages(self, n_shingles: int) -> list[tuple[int, int]]:
        """Return the ``(start, size)`` of an item's passages, in shingles.

        These are the full item and, if it is long enough, its first, middle and last half.
        """
        n_words = n_shingles + self.shingle_words - 1
        half = n_shingles - n_words // 2
        if n_words < self.halves_from or half < 1:
            return [(0, n_shingles)]
        return [(0, n_shingles), (0, half), (n_words // 4, half), (n_words // 2, half)]


def simhashes(
    shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash, setting each bit by a weighted vote of its shingles."""
    bits = np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64).view(np.int8)
    votes = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum((2 * bits - 1) * weights[:, None], axis=0, out=votes[1:])
    return np.packbits(votes[starts + sizes] > votes[starts]).view(np.uint64)


def _expand_list_indices(
    offsets: np.ndarray, list_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the selected lists of a flattened (CSR-style) array into their elements.

    Returns each element's parent index in ``list_ids`` and its index in the flattened array.
    """
    starts = offsets[list_ids]
    counts = offsets[list_ids + 1] - starts
    parents = np.repeat(np.arange(len(list_ids)), counts)
    return (
        parents,
        starts[parents]
        + np.arange(len(parents))
        - (np.cumsum(counts) - counts)[parents],
    )


class PassageIndex:
    """An index of benchmark passages, keyed by passage size and fingerprint block."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], rule: ContaminationConfig
    ):
        self.rule = rule
        hashed = [(item_id, rule.shingles(text)) for item_id, text in items]
        self.items = [
            (item_id, shingles) for item_id, shingles in hashed if len(shingles)
        ]
        shingle_sets = {
            shingles.tobytes(): np.unique(shingles) for _, shingles in self.items
        }
        self.vocabulary, item_counts = np.unique(
            np.concatenate([np.empty(0, np.int64), *shingle_sets.values()]),
            return_counts=True,
        )
        self.weights = np.maximum(FULL_WEIGHT // item_counts, 1).astype(np.int8)

        passages = []
        fingerprints = [np.empty(0, np.uint64)]
        min_weights = []
        for item_idx, (_, shingles) in enumerate(self.items):
            spans, weights = rule.passages(len(shingles)), self._weigh(shingles)
            passages += [(item_idx, start, size) for start, size in spans]
            fingerprints.append(simhashes(shingles, weights, *np.array(spans).T))
            min_weights.append(
                min(weights[start : start + size].sum() for start, size in spans)
            )
        self.passages = np.array(passages, np.int64).reshape(-1, 3)
        self.fingerprints = np.concatenate(fingerprints)
        self.sizes = np.unique(self.passages[:, 2])

        slots = self._slots(self.fingerprints, self.passages[:, 2]).ravel()
        self.by_slot = np.argsort(slots) // BLOCKS
        slot_counts = np.bincount(
            slots, minlength=len(self.sizes) * BLOCKS * BLOCK_VALUES
        )
        self.slot_starts = np.r_[0, np.cumsum(slot_counts)].astype(np.int32)
        bit_counts = np.bitwise_count(np.arange(BLOCK_VALUES))
        self.flips = np.flatnonzero(bit_counts <= rule.radius // BLOCKS)

        all_shingles = np.concatenate(
            [np.empty(0, np.int64), *[shingles for _, shingles in self.items]]
        )
        lengths = [len(shingles) for _, shingles in self.items]
        self.holders = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[
            all_shingles.argsort()
        ]
        ends = np.sort(all_shingles).searchsorted(self.vocabulary, "right")
        self.holder_starts = np.r_[0, ends].astype(np.int32)
        self.piece_weight = (
            max(rule.piece_words - rule.shingle_words + 1, 1) * FULL_WEIGHT
        )
        window_thresholds = np.floor(np.array(min_weights) * rule.min_similarity)
        self.least_shared = np.minimum(window_thresholds, self.piece_weight)

    def _look_up(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vocab_idx = self.vocabulary[:-1].searchsorted(shingles)
        return self.vocabulary[vocab_idx] == shingles, vocab_idx

    def _weigh(self, shingles: np.ndarray) -> np.ndarray:
        in_vocab, vocab_idx = self._look_up(shingles)
        return np.where(in_vocab, self.weights[vocab_idx], np.int8(FULL_WEIGHT))

    def _slots(self, fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        tables = self.sizes.searchsorted(sizes)[:, None] * BLOCKS + np.arange(BLOCKS)
        return tables * BLOCK_VALUES + fingerprints.view(np.uint8).reshape(-1, BLOCKS)

    def within_radius(
        self, fingerprints: np.ndarray, sizes: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return same-size (window, passage) index pairs in the Hamming radius, nearest first."""
        slots = (self._slots(fingerprints, sizes)[:, :, None] ^ self.flips).ravel()
        probes, entries = _expand_list_indices(self.slot_starts, slots)
        passages = self.by_slot[entries]
        windows = probes // (BLOCKS * len(self.flips))
        distances = np.bitwise_count(
            fingerprints[windows] ^ self.fingerprints[passages]
        )
        matches = np.column_stack([distances, windows, passages])[
            distances <= self.rule.radius
        ]
        return [match[1:] for match in sorted(set(map(tuple, matches.tolist())))]

    def _candidates(
        self, shingles: np.ndarray, in_vocab: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the window start and passage index of each SimHash candidate pair."""
        for offset in range(0, len(shingles), CHUNK_SIZE):
            chunk_slice = slice(offset, offset + CHUNK_SIZE + self.sizes[-1])
            hits = np.concatenate([[0], np.cumsum(in_vocab[chunk_slice])])
            min_hits = np.floor(self.sizes * self.rule.min_similarity).clip(1)
            if hits[-1] < min_hits[0]:
                continue
            starts = np.arange(min(CHUNK_SIZE, len(hits)))[:, None]
            ends = starts + self.sizes
            is_eligible = (ends < len(hits)) & (
                hits.take(ends, mode="clip") - hits[starts] >= min_hits
            )
            starts, size_idx = np.nonzero(is_eligible)
            sizes = self.sizes[size_idx]
            chunk = shingles[chunk_slice]
            fingerprints = simhashes(chunk, self._weigh(chunk), starts, sizes)
            for window_idx, passage_idx in self.within_radius(fingerprints, sizes):
                yield offset + int(starts[window_idx]), passage_idx

    def similarity(self, left: np.ndarray, right: np.ndarray) -> float:
        """Return the weighted Jaccard similarity of two shingle multisets."""
        shared_counts = Counter(left.tolist()) & Counter(right.tolist())
        shared = np.fromiter(shared_counts.elements(), np.int64)
        shared_weight, left_weight, right_weight = (
            int(self._weigh(bag).sum()) for bag in (shared, left, right)
        )
        return shared_weight / (left_weight + right_weight - shared_weight)

    def _suspects(self, known_shingles: np.ndarray) -> list[int]:
        """Return the indices of items that share enough shingle weight to be leak candidates."""
        vocab_idx = np.unique(self.vocabulary.searchsorted(known_shingles))
        parents, entries = _expand_list_indices(self.holder_starts, vocab_idx)
        item_idx, inverse = np.unique(self.holders[entries], return_inverse=True)
        shared_weights = np.bincount(inverse, self.weights[vocab_idx[parents]])
        return item_idx[shared_weights >= self.least_shared[item_idx]].tolist()

    def _overlapping(
        self, shingles: np.ndarray, hits: np.ndarray, passage: np.ndarray
    ) -> list[int]:
        """Return the start of each window that shares enough weight to possibly match a passage.

        ``hits`` must include every text position that contains one of the passage's shingles.
        """
        hits = hits[np.isin(shingles[hits], passage)]
        size = len(passage)
        prefix_sums = np.r_[0, self._weigh(shingles[hits]).cumsum()]
        min_weight = max(
            math.floor(self._weigh(passage).sum() * self.rule.min_similarity), 1
        )
        if prefix_sums[-1] < min_weight:
            return []
        starts = np.arange(
            max(hits[0] - size + 1, 0), min(hits[-1], len(shingles) - size) + 1
        )
        shared_weights = (
            prefix_sums[hits.searchsorted(starts + size)]
            - prefix_sums[hits.searchsorted(starts)]
        )
        return starts[shared_weights >= min_weight].tolist()

    def _pieces(
        self, shingles: np.ndarray, hits: np.ndarray, item: np.ndarray
    ) -> Iterator[tuple[int, float, int]]:
        """Yield ``(size, similarity, start)`` for each exact span match reaching ``piece_weight``.

        ``hits`` are the text positions that contain one of the item's shingles.
        """
        prefix_sums, positions, runs = (
            [0, *self._weigh(item).cumsum().tolist()],
            defaultdict(list),
            {},
        )
        for j, shingle in enumerate(item.tolist()):
            positions[shingle].append(j)
        for i, shingle in zip(hits.tolist(), shingles[hits].tolist(), strict=True):
            runs = {(i + 1, j + 1): runs.get((i, j), 0) + 1 for j in positions[shingle]}
            for (text_end, item_end), size in runs.items():
                if (
                    prefix_sums[item_end] - prefix_sums[item_end - size]
                    >= self.piece_weight
                ):
                    yield size, 1.0, text_end - size

    def leaks(self, text: str) -> tuple[list[tuple]]:
        """Return the best window for each item found in the text, by length and then similarity.

        If no window matches an item, fall back to its longest qualifying exact span, if any.
        """
        if not self.items:
            return ([],)
        shingles = self.rule.shingles(text)
        best_matches = {}
        in_vocab = self._look_up(shingles)[0]
        if not in_vocab.any():
            return ([],)

        def verify_candidate(
            start: int, item_idx: int, item_start: int, size: int
        ) -> None:
            item_id, item = self.items[item_idx]
            best_score = best_matches.get(item_id, (0, 0.0))[:2]
            if best_score >= (size, 1.0):
                return
            similarity = self.similarity(
                shingles[start : start + size], item[item_start : item_start + size]
            )
            if (
                similarity >= self.rule.min_similarity
                and (size, similarity) > best_score
            ):
                best_matches[item_id] = size, similarity, start

        for start, passage_idx in self._candidates(shingles, in_vocab):
            verify_candidate(start, *self.passages[passage_idx].tolist())
        known_positions = np.flatnonzero(in_vocab)
        known_shingles = shingles[in_vocab]
        for item_idx in self._suspects(known_shingles):
            item_id, item = self.items[item_idx]
            if best_matches.get(item_id, (0, 0.0))[:2] >= (len(item), 1.0):
                continue
            hits = known_positions[np.isin(known_shingles, item)]
            for item_start, size in self.rule.passages(len(item)):
                for start in self._overlapping(
                    shingles, hits, item[item_start : item_start + size]
                ):
                    verify_candidate(start, item_idx, item_start, size)
            if item_id not in best_matches:
                exact_spans = self._pieces(shingles, hits, item)
                if longest := max(exact_spans, key=lambda span: span[0], default=None):
                    best_matches[item_id] = longest
        extra_words = self.rule.shingle_words - 1
        return (
            [
                (item_id, similarity, start, size + extra_words)
                for item_id, (size, similarity, start) in best_matches.items()
            ],
        )


def _row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
    bytes_per_index: int = BYTES_PER_INDEX,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    The corpus is not shuffled. The benchmark is sent to the tasks in shards of about
    ``bytes_per_index``, and shingle weights are computed per shard.
    """
    items = benchmark.select("item_id", sanitized_text().alias("text")).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / bytes_per_index)

    def find_shard_leaks(shard_idx: int) -> DataFrame:
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_idx
        )
        index = PassageIndex(sorted(shard.collect(), key=lambda item: item.text), rule)
        leaks = analyze_text(lambda: index.leaks, f"leaks array<struct<{LEAK_FIELDS}>>")
        doc_leaks = docs.select("doc_id", _row_key(docs).alias("row_key"), leaks)
        return materialize(doc_leaks.select("doc_id", "row_key", F.inline("leaks")))

    return union_all(map(find_shard_leaks, range(n_shards)))


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, highest ``similarity`` and ``leaks``.

    The similarity threshold is inclusive. Null and empty texts are clean, and long texts are not
    truncated. Items that are null or shorter than a shingle never match, and an empty benchmark
    flags nothing. Each row is evaluated on its own text, so ids may be null or duplicated.
    Other columns are ignored.
    """
    leak = F.struct("item_id", "similarity", "first_word", "n_words")
    doc_leaks = (
        find_leaks(docs, benchmark, rule)
        .groupBy("row_key")
        .agg(
            F.max("similarity").alias("best"),
            F.sort_array(F.collect_set(leak)).alias("leaks"),
        )
    )
    return (
        docs.select("doc_id", _row_key(docs).alias("row_key"))
        .join(doc_leaks, "row_key", "left")
        .select(
            "doc_id",
            F.isnotnull("best").alias("contaminated"),
            F.zeroifnull("best").alias("similarity"),
            F.coalesce("leaks", F.array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all columns."""
    contaminated_keys = find_leaks(docs, benchmark, rule).select("row_key")
    return filter_by_keys(docs, _row_key(docs), contaminated_keys, "left_anti")
