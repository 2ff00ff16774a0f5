"""Weighted source mixing in fixed-length blocks of words. Runs entirely in the JVM.

Each source's documents are concatenated and split into blocks. For every output shard, the number
of slots per source is drawn from a multinomial conditioned on the source totals, so randomness
affects each shard's composition but not the overall weights. A source's slots, numbered across all
shards, are mapped to its blocks by a pseudorandom permutation that changes with each epoch over the
source. Slots and blocks are then joined on the block index.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.llm.tables import dedupe_by_id
from proofbox.operators.frames import shuffle_partitions
from proofbox.operators.joins import lookup_join
from proofbox.operators.running import sum_before
from proofbox.sinks.folders import Materializer, interim_tables, materialize

WORD = r"[^\x20\x09-\x0D]+"
DRAWS_PER_ROW = 4_096


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source to weight (0 for missing sources) or a sequence
    assigned round-robin to the sources in code point order, nulls last. ``share`` is the mix's word
    count as a multiple of the corpus's. Each source is capped at ``max_repeats`` times its own word
    count, and any shortfall is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 1_024
    shard_blocks: int = 1_024
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A materialized mix plan.

    ``documents`` has each document's ``size``, and ``sources`` has each source's ``source_size``
    and ``target``. Each row of ``pieces`` places ``n_words`` of ``doc_id``, starting at
    ``first_word``, at word offset ``position`` in the block identified by ``shard`` and ``slot``.
    All indices are zero-based.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves the source sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which avoids a sort.
    """

    def swap_or_not(value: Column, round_index: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_index), size) - value, size)
        should_swap = F.xxhash64(key, round_index, F.greatest(value, partner)) < 0
        return F.when(should_swap, partner).otherwise(value)

    rounds = F.sequence(F.lit(0), F.ceil(F.log2(size + 1)) + 16)
    return F.aggregate(rounds, index.cast("bigint"), swap_or_not)


def _weigh(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = F.array(*[_source_key(F.lit(name).cast("string")) for name in weights])
        values = F.array(*[F.lit(float(weight)) for weight in weights.values()])
        weight = F.try_element_at(F.map_from_arrays(keys, values), "source_key")
        return sources.withColumn("weight", F.zeroifnull(weight))
    weight_cycle = F.array(*[F.lit(float(weight)) for weight in weights])
    numbered = sum_before(sources, [], ["source_key"], F.lit(1), "number")
    return numbered.withColumn(
        "weight", F.get(weight_cycle, (F.col("number") % len(weights)).cast("int"))
    )


def _compute_targets(
    documents: DataFrame, config: MixConfig, checkpoint: Materializer
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` word count by water-filling.

    Sources reach their caps in order of size divided by weight. Assuming the first k are capped
    gives a candidate rate of words per unit weight for the rest; the true rate is the maximum.
    """
    source_sizes = checkpoint(
        documents.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    )
    word_budget = config.share * (
        source_sizes.agg(F.sum("source_size")).first()[0] or 0
    )
    sources = checkpoint(
        _weigh(source_sizes, config.weights).withColumn(
            "most", F.col("source_size") * config.max_repeats
        )
    )
    total_weight = sources.agg(F.sum("weight")).first()[0] or 0.0

    ordered = sources.filter("weight > 0").withColumn(
        "room", F.col("most") / F.col("weight")
    )
    ordered = sum_before(ordered, [], ["room", "source_key"], "most", "words_before")
    ordered = sum_before(ordered, [], ["room", "source_key"], "weight", "weight_before")
    candidate_rates = F.try_divide(
        word_budget - F.col("words_before"), total_weight - F.col("weight_before")
    )
    words_per_weight = ordered.agg(F.max(candidate_rates)).first()[0] or 0.0
    target = F.least(F.col("most").cast("double"), words_per_weight * F.col("weight"))
    return sources.select("source_key", "source_size", target.alias("target"))


def _assign_draws_to_shards(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Return the assigned ``slots`` and their count, ``n_slots``, per ``shard`` and source.

    Draws are placed in a global pseudorandom order, which is then split into shards.
    """
    total_draws = quotas.agg(F.sum("n_draws")).first()[0] or 1
    last_draw = F.col("first_draw") + F.col("n_draws") - 1
    batch_end = F.least(last_draw, F.col("batch") + DRAWS_PER_ROW - 1)
    return (
        sum_before(quotas, [], ["source_key"], "n_draws", "first_draw")
        .withColumn(
            "batch",
            F.explode(F.sequence("first_draw", last_draw, F.lit(DRAWS_PER_ROW))),
        )
        .repartition(shuffle_partitions(quotas.sparkSession), "batch")
        .select("source_key", F.explode(F.sequence("batch", batch_end)).alias("draw"))
        .withColumn(
            "place", permute(F.col("draw"), F.lit(total_draws), F.lit(config.seed))
        )
        .groupBy("source_key", _div(F.col("place"), config.shard_blocks).alias("shard"))
        .agg(
            F.sort_array(F.collect_list(F.col("place") % config.shard_blocks)).alias(
                "slots"
            )
        )
        .withColumn("n_slots", F.size("slots"))
    )


def _fill_slots(
    sources: DataFrame, config: MixConfig, checkpoint: Materializer
) -> DataFrame:
    """Assign each ``shard`` and ``slot`` a source ``block`` and the ``length`` to take from it.

    A source's trailing partial block comes last in each epoch, and its final draw is truncated at
    the target.
    """
    block_size = config.block_words
    source_size = F.col("source_size")
    target_words = F.round("target").cast("bigint")
    n_blocks = _div(source_size + block_size - 1, block_size)
    n_draws = _div(target_words, source_size) * n_blocks + _div(
        target_words % source_size + block_size - 1, block_size
    )
    quotas = checkpoint(sources.filter(target_words > 0).withColumn("n_draws", n_draws))

    shard_slots = checkpoint(_assign_draws_to_shards(quotas, config))
    shard_slots = checkpoint(
        sum_before(shard_slots, ["source_key"], ["shard"], "n_slots", "earlier")
    )
    draw_index = F.col("earlier") + F.col("nth")
    step, epoch = F.col("step"), F.col("epoch")
    permuted_block = permute(step, F.col("n_full"), F.col("key"))
    return (
        lookup_join(shard_slots, quotas, ["source_key"], "inner")
        .select("*", F.posexplode("slots").alias("nth", "slot"))
        .withColumns(
            {"epoch": _div(draw_index, n_blocks), "step": draw_index % n_blocks}
        )
        .withColumn("n_full", _div(source_size, block_size))
        .withColumn("key", F.xxhash64("source_key", epoch, F.lit(config.seed)))
        .select(
            "shard",
            "slot",
            "source_key",
            F.when(step < F.col("n_full"), permuted_block)
            .otherwise(step)
            .alias("block"),
            F.least(
                F.lit(block_size),
                target_words - epoch * source_size - step * block_size,
            ).alias("length"),
        )
    )


def _pack_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document and ``block`` it spans, with block-relative offset ``starts``."""
    hashed_docs = documents.filter("size > 0").withColumn(
        "lot", F.xxhash64("doc_id", F.lit(config.seed))
    )
    offset = F.col("offset")
    block_size = config.block_words
    blocks = F.sequence(
        _div(offset, block_size), _div(offset + F.col("size") - 1, block_size)
    )
    return (
        sum_before(hashed_docs, ["source_key"], ["lot", "doc_id"], "size", "offset")
        .withColumn("block", F.explode(blocks))
        .withColumn("starts", offset - F.col("block") * block_size)
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> Mix:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``). Only word counts are shuffled.

    Each source contributes its target, rounded to a whole word, and the result is deterministic.
    Null is treated as its own source. Null and empty texts have size 0, and long texts span
    multiple blocks. Rows are deduplicated by id, keeping the text that sorts last. Rows with a null
    id get size 0 because no piece could reference them. Other columns are ignored, and empty input
    produces an empty mix.
    """
    docs = dedupe_by_id(docs.select("doc_id", "text", "source"))
    word_count = F.when(F.isnotnull("doc_id"), F.regexp_count("text", F.lit(WORD)))
    documents = materialize(
        docs.select(
            "doc_id",
            "source",
            _source_key(F.col("source")).alias("source_key"),
            F.zeroifnull(word_count).cast("bigint").alias("size"),
        )
    )
    piece_start = F.greatest("starts", F.lit(0))
    piece_end = F.least(F.col("starts") + F.col("size"), "length")
    with interim_tables(docs.sparkSession) as checkpoint:
        sources = materialize(_compute_targets(documents, config, checkpoint))
        pieces = (
            _fill_slots(sources, config, checkpoint)
            .join(_pack_documents(documents, config), ["source_key", "block"])
            .filter(piece_end > piece_start)
            .select(
                "shard",
                "slot",
                piece_start.alias("position"),
                "source",
                "doc_id",
                (piece_start - F.col("starts")).alias("first_word"),
                (piece_end - piece_start).alias("n_words"),
            )
        )
        return Mix(documents, sources, materialize(pieces))


def count_sampled_words(mix: Mix) -> DataFrame:
    """Count the words sampled from each document (``taken``), including repeats.

    Also returns the document's size and its source's size and target.
    """
    sampled_counts = mix.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return (
        lookup_join(mix.documents, mix.sources, ["source_key"], "inner")
        .join(sampled_counts, "doc_id", "left")
        .withColumn("taken", F.zeroifnull("taken"))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def attach_mix_text(mix: Mix, docs: DataFrame) -> DataFrame:
    """Join the mix's pieces to ``docs`` and add each piece's ``text`` as space-separated words."""
    piece_cols = [name for name in mix.pieces.columns if name != "doc_id"]
    pieces_by_doc = mix.pieces.groupBy("doc_id").agg(
        F.collect_list(F.struct(*piece_cols)).alias("pieces")
    )
    words = F.regexp_extract_all("text", F.lit(WORD), 0)
    piece_words = F.slice(
        "words", (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")
    )
    return (
        dedupe_by_id(docs.select("doc_id", "text"))
        .join(pieces_by_doc.hint("shuffle_hash"), "doc_id")
        .select("doc_id", "pieces", words.alias("words"))
        .select("doc_id", "words", F.inline("pieces"))
        .select("doc_id", *piece_cols, F.concat_ws(" ", piece_words).alias("text"))
    )
