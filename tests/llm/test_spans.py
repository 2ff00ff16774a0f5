"""Test span deduplication against a sequential, single-pass reference implementation."""

import random
import re
from itertools import accumulate, combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from proofbox.llm.shingles import shingle_hashes
from proofbox.llm.spans import SpanConfig, remove_repeated_spans, split_sentences
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    words,
)
from tests.support import collect_sorted


def find_duplicate_window_coverage(text, boundaries, seen):
    word_matches = list(re.finditer(r"(\S+)\s*", text))
    hashes = shingle_hashes([word[1].encode() for word in word_matches], 32).tolist()
    min_hashes = {
        min(hashes[start : start + 19]) for start in range(len(word_matches) - 49)
    }
    for start in [start for start, value in enumerate(hashes) if value in min_hashes]:
        window = word_matches[start : start + 32]
        window_key = ("window", *[word[1] for word in window])
        if window_key in seen:
            first = next((w for w in window[:4] if w.start() in boundaries), window[0])
            last = next(
                (w for w in window[:-5:-1] if w.end() in boundaries), window[-1]
            )
            yield from range(first.start(), last.end())
        seen.add(window_key)


def after(previous_text, text):
    return SpanConfig().cut(text, SpanConfig().summarize(previous_text)[0].tolist())[0]


def brute_force(texts):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        sentences, removed_indices = split_sentences(text), set()
        candidate_spans = [
            (start, end)
            for start, end in combinations(range(len(sentences) + 1), 2)
            if len(" ".join(sentences[start:end]).split())
            >= (16 if end - start >= 3 else 24)
        ]
        for start, end in candidate_spans:
            if (start, end - 1) not in candidate_spans or (
                start + 1,
                end,
            ) not in candidate_spans:
                span = tuple(" ".join(sentences[start:end]).split())
                removed_indices |= set(range(start, end)) if span in seen else set()
                seen.add(span)
        boundaries = [0, *accumulate(map(len, sentences))]
        removed_offsets = {
            offset
            for i in removed_indices
            for offset in range(boundaries[i], boundaries[i + 1])
        }
        removed_offsets.update(find_duplicate_window_coverage(text, boundaries, seen))
        remaining_text = "".join(
            char for offset, char in enumerate(text) if offset not in removed_offsets
        )
        results.append(
            (
                doc_id,
                remaining_text,
                len(removed_indices),
                len(text) - len(remaining_text),
            )
        )
    return results


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*'ab .!\n"。\t', "c d e f g h i j " * 6])).map("".join)
)
def test_sentence_splitting_is_lossless(text):
    assert "".join(split_sentences(text)) == text


def test_detects_sentence_boundaries():
    sentences = ["It costs 2.50! ", '"Why?" ', "No stop\n\n", "好。", "End."]
    assert split_sentences("".join(sentences)) == sentences


def test_matches_sequential_reference(spark, large_data):
    rng = random.Random(7)
    sentence_pool = [
        " ".join(words(n, size)) + "." for n, size in enumerate([1, 2, 5, 7, 9, 14, 30])
    ]
    texts = [
        "".join(
            s + rng.choice([" ", "\n", "  "])
            for s in rng.choices(sentence_pool, k=n % 12)
        )
        for n in range(200)
    ]
    deduplicated_df = remove_repeated_spans(
        documents(spark, reversed(list(enumerate(texts))))
    )
    columns = ("doc_id", "text", "removed_sentences", "removed_chars")
    assert collect_sorted(deduplicated_df, *columns) == brute_force(texts)


def test_removes_only_duplicate_passages(spark):
    passage = generate_text("passage", 7)
    run_on = " ".join(words("run", 120))
    long_text = generate_text("long", 9_000)
    rows = [
        (1, f"{passage}\n{run_on}"),
        (2, f"{long_text} {passage}"),
        (3, f"Before it {run_on} and after it."),
        (4, passage),
        (5, f"{generate_text(5, 3)} {generate_text(5, 3)}"),
        *[(6, "Yes. No. Maybe."), (7, "Yes. No. Maybe."), (8, None), (9, "")],
        *[(10, generate_text(10, 4)), (10, generate_text(10, 4)), (None, passage)],
    ]
    deduplicated_df = remove_repeated_spans(
        documents(spark, [(*row, "old") for row in rows], "removed_chars")
    )
    actual = collect_sorted(deduplicated_df, "doc_id", "text")
    _, without_run_on = actual.pop(2)
    assert without_run_on.startswith("Before it") and len(without_run_on.split()) < 30
    assert actual == [
        *[rows[0], (2, f"{long_text} "), (4, ""), (5, f"{generate_text(5, 3)} ")],
        *rows[5:10],
        (None, passage),
    ]
    assert preserves_conflicting_columns(deduplicated_df)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*" " * 25, ". ", "\n"]), min_size=50, max_size=90),
    st.integers(),
)
def test_removes_fifty_word_duplicates_regardless_of_sentence_boundaries(
    separators, seed
):
    passage = "".join(
        f"copied{seed}x{i}{separator}" for i, separator in enumerate(separators)
    )
    remaining_text = after(
        f"First it stood {passage}in here.", f"Then some text {passage}took it over."
    )
    assert remaining_text.startswith("Then some text ") and remaining_text.endswith(
        "took it over."
    )
    assert remaining_text.count("copied") <= len(separators) - 26


def test_removes_entire_duplicate_span_including_short_trailing_sentences():
    for sizes in [(13, 36, 10), *product([1, 5, 13, 36], repeat=4)]:
        if sum(sizes) >= 16:
            span = "".join(
                f"{' '.join(words(n, size))}. " for n, size in enumerate(sizes)
            )
            assert after(span, span) == ""
            assert (
                after(f"Here. {span}And on.", f"There. {span}No more.")
                == "There. No more."
            )


def test_detects_duplicate_passage_with_different_line_wrapping():
    def generate_wrapped_text(width):
        return "".join(f"w{n}" + " \n"[n % width == 0] for n in range(1, 301))

    assert len(after(generate_wrapped_text(11), generate_wrapped_text(13)).split()) < 50


@pytest.mark.parametrize("seed", range(20))
def test_preserves_partially_matching_sentences_adjacent_to_duplicate(seed):
    shared = f"in the end. {generate_text(seed, 8)} It was a"
    remaining_text = after(
        f"One thing came {shared} surprise.", f"All went well {shared} relief."
    )
    assert remaining_text == "All went well in the end. It was a relief."


def test_truncates_long_single_word_repetition():
    assert len(after("", "and " * 20_000).split()) < 50


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(remove_repeated_spans(documents(spark, [])), "doc_id") == []
