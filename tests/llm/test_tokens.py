"""Test token counts against the tokenizers library."""

import json
import os
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from proofbox.llm.tokens import (
    TOKENIZER_DIR_ENV_VAR,
    count_tokens,
    load_counter,
    find_single_token_strings,
)
from tests.llm.corpus import documents, preserves_conflicting_columns, generate_text
from tests.support import sort_rows, collect_sorted

TOKENIZER_FILES = WORD_BPE, BYTE_BPE = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [
    *"ab1 .'\t\n\r\x1c\x85\xa0\u180e\u200b \u3000\u0301ΣİßÅ漢😀",
    *[
        "'s",
        "'LL",
        "the",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endof",
    ],
]


@cache
def both_ways(file_name):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], file_name)
    )
    counter = load_counter(file_name)
    return (
        counter,
        counter.open(),
        lambda text: len(tokenizer.encode(text, add_special_tokens=False)),
    )


@pytest.mark.parametrize("file_name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
    ).map("".join)
)
def test_counts_match_reference_tokenizer(file_name, text):
    _, count, reference_count = both_ways(file_name)
    assert count(text) == (len(text.encode()), reference_count(text))


def test_whitespace_is_ignored_only_when_it_produces_no_tokens():
    assert [both_ways(name)[0].ignores_spaces for name in TOKENIZER_FILES] == [
        True,
        False,
    ]


def test_counts_stay_exact_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr("proofbox.llm.tokens.REMEMBERED_WORDS", 7)
    counter, _, reference_count = both_ways(WORD_BPE)
    text = generate_text("twice", 20) * 2
    assert counter.open()(text)[1] == reference_count(text)


def test_single_token_strings_exclude_entries_unreachable_by_merges():
    vocabulary = {
        entry: n for n, entry in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    model = models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")])
    assert find_single_token_strings(Tokenizer(model)) == {"a", "b", "c", "ab", "bc"}


def test_rejects_tokenizer_that_cannot_be_applied_per_word(tmp_path):
    definition = json.loads(
        Path(os.environ[TOKENIZER_DIR_ENV_VAR], WORD_BPE).read_text("utf-8")
    )
    definition["normalizer"] = {"type": "Prepend", "prepend": "start "}
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="word by word"):
        load_counter("other.json", str(tmp_path))


def test_counts_full_text_of_every_row(spark):
    counter, _, reference_count = both_ways(WORD_BPE)
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 8_000)),
        (4, "x" * 50_000),
        (None, "é"),
        (None, "é"),
    ]
    counts_df = count_tokens(
        documents(spark, [(*row, "old") for row in rows], "N_Tokens"), counter
    )
    assert collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        (doc_id, len((text or "").encode()), reference_count(text or ""))
        for doc_id, text in rows
    )
    assert preserves_conflicting_columns(counts_df)
    assert count_tokens(documents(spark, []), counter).isEmpty()


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # These bytes are deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT string(unhex('61FF')) AS text")
    assert collect_sorted(
        count_tokens(invalid_df, both_ways(WORD_BPE)[0]), "n_bytes"
    ) == [(4,)]
