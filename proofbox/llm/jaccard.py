"""Exact Jaccard similarity self-join of documents using a token-group matrix.

A document's tokens are the hashes of its word shingles. Similar documents are grouped, and the
matrix stores each group's token union. A document's overlap with that union is an upper bound on
its overlap with any member, so groups that cannot contain a match are pruned (Li, Yu and Koudas,
2021). None of the steps introduces false negatives:

1. Deduplicate identical sets, and prune sets with too many tokens that occur in no other set.
2. Sort the remaining sets' tokens by ascending frequency. Matching sets must share a prefix token
   (prefix filtering; Xiao et al., 2008), so boilerplate is not looked up.
3. Compare each set with the pivot (most typical set) of each of its prefix tokens. The connected
   components of these matches are *families*. No further comparisons are needed within a family,
   however many near-duplicates it contains.
4. Split families into groups of bounded size, and query each set against other families' groups.
"""

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.llm.shingles import shingle_hashes
from proofbox.llm.tables import (
    salt_groups,
    analyze_text,
    filter_by_keys,
    dedupe_by_id,
    min_id_components,
)
from proofbox.operators.graphs import connected_components
from proofbox.operators.joins import lookup_join
from proofbox.sinks.folders import Materializer, interim_tables, materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75
TOKENS_PER_GROUP = 16_384
SET = ["set_key", "n_shingles"]


def shingle_set(text: str, shingle_size: int = SHINGLE_WORDS) -> np.ndarray:
    """Return sorted, distinct shingle hashes, lowercasing A-Z and splitting on ASCII whitespace."""
    words = text.encode().lower().split()
    tokens = np.sort(shingle_hashes(words, min(shingle_size, len(words))))
    return np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])


def _prefilter_sets(
    docs: DataFrame, percent: int, shingle_size: int, checkpoint: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set key and size, and each set's minimum id and ``may_link`` flag.

    A set cannot match if fewer than ``percent`` of its tokens occur in other sets. To prove that,
    it is enough to count its unshared tokens within one hash range, 1.5 times as wide as the
    fraction to be proved. Tokens outside the range are assumed shared, which only weakens pruning.
    """
    sample_fraction = min(1.5 * (100 - percent) / 100, 1)
    max_sampled_hash = int(sample_fraction * 2**64) - 2**63 - 1

    def build_sketch(text: str) -> tuple:
        tokens = shingle_set(text, shingle_size)
        set_key = xxhash.xxh3_64_intdigest(tokens.tobytes()) - 2**63
        return set_key, len(tokens), tokens[tokens <= max_sampled_hash]

    sketch_schema = "set_key bigint, n_shingles bigint, tokens array<bigint>"
    with interim_tables(docs.sparkSession) as temp_checkpoint:
        sketches = temp_checkpoint(
            docs.select("doc_id", analyze_text(lambda: build_sketch, sketch_schema))
        )
        unshared_counts = (
            sketches.select("set_key", F.explode("tokens").alias("token"))
            .groupBy("token")
            .agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last_key"))
            .filter("set_key = last_key")
            .groupBy("set_key")
            .agg(F.count("*").alias("n_private"))
        )
        max_shared = F.col("n_shingles") - F.zeroifnull("n_private")
        distinct_sets = (
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy(*SET)
            .agg(F.min("doc_id").cast("bigint").alias("node"))
            .join(unshared_counts, "set_key", "left")
            .select(
                *SET,
                "node",
                (100 * max_shared >= percent * F.col("n_shingles")).alias("may_link"),
            )
        )
        return checkpoint(sketches.drop("tokens")), checkpoint(distinct_sets)


def _sort_tokens_by_frequency(
    docs: DataFrame, percent: int, shingle_size: int, checkpoint: Materializer
) -> DataFrame:
    """Return each ``node``'s ``size``, shared ``tokens`` (rarest first) and ``typical`` score."""
    tokens = analyze_text(
        lambda: lambda text: (shingle_set(text, shingle_size),), "tokens array<bigint>"
    )
    with interim_tables(docs.sparkSession) as temp_checkpoint:
        token_sets = temp_checkpoint(
            docs.select(F.col("doc_id").cast("bigint").alias("node"), tokens)
        )
        postings = token_sets.withColumn(
            "size", F.size("tokens").cast("bigint")
        ).select("node", "size", F.explode("tokens").alias("token"))
        doc_freqs = temp_checkpoint(
            postings.groupBy("token").count().filter("count > 1")
        )
        sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))[
            "token"
        ]
        return checkpoint(
            lookup_join(postings, doc_freqs.hint("shuffle_hash"), ["token"], "inner")
            .groupBy("node", "size")
            .agg(
                sorted_tokens.alias("tokens"),
                (F.sum("count") / F.col("size")).alias("typical"),
            )
            .filter(F.size("tokens") >= percent * F.col("size") / 100)
        )


def _get_prefix_tokens(token_sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix tokens: those that could be the first it shares with a match.

    ``reach`` is the size of the largest set it could match using the tokens from that position on.
    ``pivot`` is the most typical set with the same token in its prefix.
    """
    prefix_length = (
        F.col("n_shared") - F.ceil(percent * F.col("size") / 100).cast("int") + 1
    )
    n_remaining = (F.col("n_shared") - F.col("place")).cast("bigint")
    prefixes = (
        token_sets.withColumn("n_shared", F.size("tokens"))
        .select(
            "*",
            F.posexplode(F.slice("tokens", 1, prefix_length)).alias("place", "token"),
        )
        .withColumn(
            "reach", F.floor(n_remaining * (100 + percent) / percent) - F.col("size")
        )
        .select("token", "node", "size", "reach", "typical")
    )
    token_stats = prefixes.groupBy("token").agg(
        F.max_by("node", F.struct("typical", -F.col("node"))).alias("pivot"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("furthest"),
        F.count("*").alias("holders"),
    )
    return (
        lookup_join(prefixes, token_stats.filter("holders > 1"), ["token"], "inner")
        .filter(_passes_size_filter())
        .select("token", "node", "size", "reach", "pivot")
    )


def _passes_size_filter() -> Column:
    return (F.col("reach") >= F.col("smallest")) & (F.col("size") <= F.col("furthest"))


def _meets_overlap_threshold(tokens: Column, size: Column, percent: int) -> Column:
    """Check whether the row's set overlaps ``tokens`` enough to match a set of ``size``."""
    overlap = F.size(F.array_intersect(tokens, "tokens")).cast("bigint")
    return (100 + percent) * overlap >= percent * (F.col("size") + size)


def _assign_families(
    token_sets: DataFrame, prefixes: DataFrame, percent: int, checkpoint: Materializer
) -> DataFrame:
    """Assign each ``node`` to a ``family`` and to a group (``part``) within that family."""
    candidate_pairs = checkpoint(
        prefixes.filter("node != pivot").select("node", "pivot").distinct()
    )
    pivots = token_sets.select(
        F.col("node").alias("pivot"), F.struct("size", "tokens").alias("other")
    )
    edges = (
        lookup_join(candidate_pairs, pivots, ["pivot"], "inner")
        .join(token_sets, "node")
        .filter(
            _meets_overlap_threshold(
                F.col("other.tokens"), F.col("other.size"), percent
            )
        )
        .select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    )
    members = checkpoint(
        token_sets.join(connected_components(edges), "node", "left").select(
            "node", "size", F.coalesce("leader", "node").alias("family")
        )
    )
    salted = salt_groups(members, ["family"], "node", TOKENS_PER_GROUP, F.col("size"))
    return checkpoint(salted.select("node", "family", "part"))


def _token_group_matrix(token_sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Build one row per group with its ``members``, their ``smallest`` size and ``token_union``."""
    return (
        token_sets.join(groups, "node")
        .groupBy("family", "part")
        .agg(
            F.collect_list(F.struct("size", "tokens")).alias("members"),
            F.min("size").alias("smallest"),
        )
        .withColumn("token_union", F.array_distinct(F.flatten("members.tokens")))
    )


def _find_cross_family_links(
    token_sets: DataFrame,
    prefixes: DataFrame,
    groups: DataFrame,
    percent: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Query the matrix with every set and return edges between families with matching sets."""
    prefixes = checkpoint(prefixes.join(groups, "node"))

    def get_size_bounds(*keys: str) -> DataFrame:
        return prefixes.groupBy("token", *keys).agg(
            F.min("size").alias("smallest"), F.max("reach").alias("furthest")
        )

    # Join at family level first, so a large family's members never fan out to its own groups.
    candidates = (
        prefixes.select(
            "token", "node", "size", "reach", F.col("family").alias("own_family")
        )
        .join(get_size_bounds("family"), "token")
        .filter((F.col("own_family") > F.col("family")) & _passes_size_filter())
        .drop("smallest", "furthest")
        .join(get_size_bounds("family", "part"), ["token", "family"])
        .filter(_passes_size_filter())
        .select("node", "own_family", "family", "part")
        .distinct()
    )
    group_may_match = _meets_overlap_threshold(
        F.col("token_union"), F.col("smallest"), percent
    )
    any_member_matches = F.exists(
        "members",
        lambda member: _meets_overlap_threshold(
            member["tokens"], member["size"], percent
        ),
    )
    return (
        candidates.join(token_sets, "node")
        .join(_token_group_matrix(token_sets, groups), ["family", "part"])
        .filter(F.when(group_may_match, any_member_matches).otherwise(False))
        .select(F.col("own_family").alias("a"), F.col("family").alias("b"))
    )


def jaccard_components(
    docs: DataFrame, percent: int = MIN_PERCENT, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the connected component's minimum id.

    Two documents match when the Jaccard similarity of their ``shingle_size``-word shingle sets is
    at least ``percent`` (inclusive). Shingles are compared by 64-bit hash. A shorter text forms one
    shingle, long texts are not truncated, and texts that are null or have no words never match.
    Rows are deduplicated by id, keeping the text that sorts last. Rows with a null id never match
    and get a null component. Other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"The similarity is a percentage above 0, not {percent}")
    docs = dedupe_by_id(docs.select("doc_id", "text"))
    with interim_tables(docs.sparkSession) as checkpoint:
        doc_set_keys, distinct_sets = _prefilter_sets(
            docs, percent, shingle_size, checkpoint
        )
        candidate_ids = checkpoint(distinct_sets.filter("may_link").select("node"))
        candidate_docs = filter_by_keys(
            docs, docs["doc_id"], candidate_ids, "left_semi"
        )
        token_sets = _sort_tokens_by_frequency(
            candidate_docs, percent, shingle_size, checkpoint
        )
        prefixes = checkpoint(_get_prefix_tokens(token_sets, percent))
        groups = _assign_families(token_sets, prefixes, percent, checkpoint)
        edges = _find_cross_family_links(
            token_sets, prefixes, groups, percent, checkpoint
        )
        components = min_id_components(edges.union(groups.select("node", "family")))

        set_components = distinct_sets.join(components, "node", "left")
        component_id = F.when(
            F.isnotnull("doc_id"), F.coalesce("component_id", "node", "doc_id")
        )
        return materialize(
            lookup_join(doc_set_keys, set_components, SET).select(
                "doc_id", "n_shingles", component_id.alias("component_id")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = MIN_PERCENT, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns.

    See :func:`jaccard_components`. Rows with a null id or no words are always kept.
    """
    docs = dedupe_by_id(docs)
    duplicates = jaccard_components(docs, percent, shingle_size).filter(
        "doc_id != component_id"
    )
    return filter_by_keys(
        docs, docs["doc_id"], duplicates.select("doc_id"), "left_anti"
    )
