"""Corpus-wide passage deduplication using sliding sentence spans.

One span starts and one ends at every sentence, so spans cover both ends of a duplicated sequence.
Spans are matched by hash across the corpus. The first occurrence, ordered by document id and then
position, is kept, and the sentences of later occurrences are removed.

A passage that starts and ends mid-sentence may not contain a complete span, so the same join also
matches a subset of word *windows*. These are selected by winnowing, which guarantees that every
long passage contains one (Schleimer, Wilkerson and Aiken, 2003).
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from proofbox.llm.shingles import shingle_hashes
from proofbox.llm.tables import (
    analyze_text,
    dedupe_by_id,
    sanitized_text,
    unique_column_name,
)
from proofbox.operators.joins import lookup_join
from proofbox.sinks.folders import interim_tables, materialize

# A sentence ends at a newline, a CJK terminator, or another terminator followed by whitespace.
SENTENCE_END = re.compile(r"""[.!?…。！？\n](?:(?<=[。！？\n])\s*|["'”’»)\]]*\s+)""")
WORD_AND_SPACE = re.compile(r"\S+\s*")

# Overlong sentences are split about every six words, at content-defined points so duplicates align.
MAX_SENTENCE_WORDS = 40
WORDS_PER_CLAUSE = 6

# Up to this many words next to a duplicate passage may match by chance and stay in their sentence.
MAX_OVERHANG_WORDS = 3

RESULT_FIELDS = "text string, removed_sentences bigint, removed_chars bigint"

# (hash, start, end), where start and end are sentence or word indices and end is exclusive.
Span = tuple[int, int, int]


def _split_clauses(sentence: str) -> Iterator[str]:
    start = 0
    for prev_word, word in pairwise(WORD_AND_SPACE.finditer(sentence)):
        bigram = prev_word[0].rstrip() + word[0].rstrip()
        if xxhash.xxh3_64_intdigest(bigram.encode()) % WORDS_PER_CLAUSE == 0:
            yield sentence[start : word.end()]
            start = word.end()
    if start < len(sentence):
        yield sentence[start:]


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so they concatenate to the input."""
    boundaries = [0, *[match.end() for match in SENTENCE_END.finditer(text)], len(text)]
    sentences: list[str] = []
    for start, end in pairwise(boundaries):
        sentence = text[start:end]
        if (
            end - start > 2 * MAX_SENTENCE_WORDS
            and len(sentence.split()) > MAX_SENTENCE_WORDS
        ):
            sentences += _split_clauses(sentence)
        elif sentence:
            sentences.append(sentence)
    return sentences


def _find_duplicate_spans(
    spans: Iterable[Span], seen: set[int]
) -> Iterator[tuple[int, int]]:
    """Yield the range of each span whose hash is already in ``seen``, updating it in place."""
    for span_hash, start, end in spans:
        if span_hash in seen:
            yield start, end
        seen.add(span_hash)


def _word_offsets(text: str) -> np.ndarray:
    """Return the start offset of each word (split on ASCII whitespace), then the text length."""
    codes = np.frombuffer(f" {text}".encode("utf-32-le"), np.uint32)
    is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))


def _trim_to_sentence_boundaries(
    text: str, start: int, end: int, boundaries: list[int]
) -> tuple[int, int]:
    """Trim a character range where it extends only a few words past a sentence boundary."""
    first = min(boundaries[bisect_left(boundaries, start)], end)
    last = max(boundaries[bisect_right(boundaries, end) - 1], start)
    return (
        first if len(text[start:first].split()) <= MAX_OVERHANG_WORDS else start,
        last if len(text[last:end].split()) <= MAX_OVERHANG_WORDS else end,
    )


def _remove_ranges(text: str, ranges: Iterable[tuple[int, int]]) -> str:
    """Remove the given character ranges from ``text``. Ranges may overlap."""
    segments, position = [], 0
    for start, end in sorted(ranges):
        segments.append(text[position:start])
        position = max(position, end)
    return "".join(segments) + text[position:]


@dataclass(frozen=True)
class SpanConfig:
    """Span and window sizes for passage deduplication.

    A span normally has ``sentences`` sentences. It is extended to reach ``min_words``, since short
    sentences repeat by chance, and ends early once it reaches ``enough_words``. A window has
    ``window_words`` words. Every passage of ``passage_words`` words contains a selected window,
    regardless of the surrounding text.
    """

    sentences: int = 3
    min_words: int = 16
    enough_words: int = 24
    window_words: int = 32
    passage_words: int = 50

    def spans(self, sentences: list[str]) -> Iterator[Span]:
        """Yield ``(hash, start, end)`` for each sentence span. Only whitespace is normalized."""
        normalized = [" ".join(sentence.split()).encode() for sentence in sentences]
        offsets = [0, *accumulate([s.count(b" ") + 1 if s else 0 for s in normalized])]
        ranges = set()
        for start in range(len(sentences)):
            shortest = bisect_left(offsets, offsets[start] + self.min_words, start + 1)
            longest = bisect_left(
                offsets, offsets[start] + self.enough_words, start + 1
            )
            end = max(shortest, min(start + self.sentences, longest))
            if end <= len(sentences) and normalized[start]:
                ranges.add((start, end))
        for end in range(1, len(sentences) + 1):
            shortest = bisect_right(offsets, offsets[end] - self.min_words, 0, end) - 1
            longest = (
                bisect_right(offsets, offsets[end] - self.enough_words, 0, end) - 1
            )
            start = min(shortest, max(end - self.sentences, longest))
            if start >= 0 and normalized[start]:
                ranges.add((start, end))
        for start, end in sorted(ranges):
            yield xxhash.xxh3_64_intdigest(
                b" ".join(normalized[start:end])
            ) - 2**63, start, end

    def windows(self, text: str) -> Iterable[Span]:
        """Return ``(hash, start, end)`` for each word window with the minimum hash in a passage."""
        words = text.encode().split()
        if len(words) < self.passage_words:
            return ()
        hashes = shingle_hashes(words, self.window_words)
        n_passages = len(words) - self.passage_words + 1
        min_hashes = np.sort(sliding_window_view(hashes, n_passages).min(axis=0))
        starts = np.flatnonzero(
            min_hashes[min_hashes[:-1].searchsorted(hashes)] == hashes
        )
        columns = hashes[starts], starts, starts + self.window_words
        return zip(*[column.tolist() for column in columns], strict=True)

    def summarize(self, text: str) -> tuple[np.ndarray, bool]:
        """Return the distinct span and window hashes, and whether any repeats within the text."""
        spans = chain(self.spans(split_sentences(text)), self.windows(text))
        hashes = [span_hash for span_hash, _, _ in spans]
        distinct = np.fromiter(set(hashes), np.int64)
        return distinct, len(distinct) < len(hashes)

    def cut(self, text: str, seen_before: Collection[int]) -> tuple[str, int, int]:
        """Return the deduplicated text and the numbers of sentences and characters removed.

        The sentence count covers span matches only; the character count includes window matches.
        """
        sentences = split_sentences(text)
        seen = set(seen_before)
        boundaries = [0, *accumulate(map(len, sentences))]
        spans = _find_duplicate_spans(self.spans(sentences), seen)
        removed = {i for start, end in spans for i in range(start, end)}
        ranges = [(boundaries[i], boundaries[i + 1]) for i in removed]
        if len(removed) < len(sentences) and (
            windows := list(_find_duplicate_spans(self.windows(text), seen))
        ):
            offsets = _word_offsets(text)[np.array(windows)].tolist()
            ranges += [
                _trim_to_sentence_boundaries(text, start, end, boundaries)
                for start, end in offsets
            ]
        deduped_text = _remove_ranges(text, ranges)
        return deduped_text, len(removed), len(text) - len(deduped_text)


def _find_repeats(docs: DataFrame, config: SpanConfig) -> DataFrame:
    """Find documents with duplicate spans, listing the hashes that also occur under a lower id."""
    summary = analyze_text(
        lambda: config.summarize, "spans array<bigint>, repeats_itself boolean"
    )
    with interim_tables(docs.sparkSession) as checkpoint:
        summaries = checkpoint(
            docs.where("doc_id IS NOT NULL").select("doc_id", summary)
        )
        spans = summaries.select("doc_id", F.explode("spans").alias("span"))
        first_occurrences = checkpoint(
            spans.groupBy("span")
            .agg(F.min("doc_id").alias("owner"), F.count("*").alias("holders"))
            .where("holders > 1")
        )
        return materialize(
            lookup_join(
                spans, first_occurrences.hint("shuffle_hash"), ["span"], "inner"
            )
            .where("doc_id != owner")
            .select("doc_id", "span")
            .union(summaries.where("repeats_itself").select("doc_id", F.lit(None)))
            .groupBy("doc_id")
            .agg(F.collect_list("span").alias("seen_before"))
        )


def _remove_spans_from_text(config: SpanConfig, seen_before: Column) -> Column:
    """Return a ``RESULT_FIELDS`` struct with the deduplicated text and removal counts.

    Where ``seen_before`` is null, the result is null and the text is not sent to Python.
    """
    schema = StructType.fromDDL(RESULT_FIELDS)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def dedupe(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = (
            (text.as_py(), seen.as_py())
            for text, seen in zip(texts, spans, strict=True)
        )
        return pa.array(
            [config.cut(text, seen) if text else None for text, seen in rows],
            arrow_type,
        )

    return F.explode(
        F.array(dedupe(F.when(seen_before.isNotNull(), sanitized_text()), seen_before))
    )


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_sentences`` and ``removed_chars``.

    No repeat of a passage of ``config.passage_words`` words is left intact. Only text that occurs
    earlier in the corpus, including in the same document, is removed. The rest is unchanged,
    including whitespace. Null, empty and very short texts have no spans and pass through, and long
    texts are not truncated. Spans are compared by 64-bit hash.

    Rows are deduplicated by id, keeping the text that sorts last. Rows with a null id pass through.
    Other columns are preserved unless their names collide with an output column. Empty input
    produces empty output.
    """
    docs = dedupe_by_id(docs.drop("removed_sentences", "removed_chars"))
    key_col, seen_col, result_col = (
        unique_column_name(docs, name) for name in ("key", "seen_before", "result")
    )
    duplicates = (
        _find_repeats(docs, config).toDF(key_col, seen_col).hint("shuffle_hash")
    )
    result = F.col(result_col)
    return (
        docs.join(duplicates, F.col("doc_id") == F.col(key_col), "left")
        .withColumn(result_col, _remove_spans_from_text(config, F.col(seen_col)))
        .withColumns(
            {
                "text": F.coalesce(result["text"], "text"),
                "removed_sentences": F.zeroifnull(result["removed_sentences"]),
                "removed_chars": F.zeroifnull(result["removed_chars"]),
            }
        )
        .drop(key_col, seen_col, result_col)
    )
