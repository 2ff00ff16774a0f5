"""Exact token counting that skips most BPE merges.

Most pre-tokens in natural text are vocabulary entries, but a vocabulary lookup is not enough
because the merges may never produce a given entry. Each entry is therefore encoded once before the
job, and only those that yield a single token take the fast path. Other pre-tokens run full BPE.
"""

import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from proofbox.llm.tables import TextAnalyzer, add_text_features

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
REMEMBERED_WORDS = 2**20
MAX_CACHED_WORD_LENGTH = 64

# Unicode White_Space characters. A pre-token never spans a word and its trailing whitespace.
WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_PATTERN = re.compile(
    f"[{WHITESPACE_CHARS}]*[^{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+"
)

# Checked against a full encode at load time to reject tokenizers that don't work word by word.
PROBE_TEXT = "It's 2,048  tokens:\n\n\tCafe\u0301 ΟΔΟΣ,\xa0 naïve\r\n漢字 (x+=1) \n"


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token."""
    suffix = tokenizer.model.end_of_word_suffix or ""
    entries = {entry.removesuffix(suffix) for entry in tokenizer.get_vocab(False)}
    return frozenset(
        entry for entry in entries if len(tokenizer.model.tokenize(entry)) == 1
    )


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether ASCII whitespace only separates words without affecting the tokens."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return all(
        encode(f"{ws}a{ws}b{ws}") == encode("a") + encode("b")
        for ws in string.whitespace
    )


class _TokenCountCache(dict):
    """Lazily populated cache of token counts per word. Cleared when full."""

    def __init__(self, count_word: Callable[[str], int]):
        self.count_word = count_word

    def __missing__(self, word: bytes) -> int:
        count = self.count_word(word.decode())
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count


@dataclass(frozen=True)
class TokenCounter:
    """A serialized BPE tokenizer and the strings verified to encode to a single token."""

    definition: str
    whole: frozenset[str]
    ignores_spaces: bool

    def words(self, text: str) -> list[bytes]:
        """Split text into words, keeping leading whitespace if it affects tokenization."""
        if self.ignores_spaces:
            return text.encode().split()
        return [word.encode() for word in WORD_PATTERN.findall(text)]

    def open(self) -> TextAnalyzer:
        """Return a function that computes a text's byte and token counts."""
        tokenizer = Tokenizer.from_str(self.definition)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = tokenizer.model.tokenize
        single_tokens = self.whole
        added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        special_re = re.compile(
            "|".join(map(re.escape, sorted(added, reverse=True))) or "(?!)"
        )

        def count_word(word: str) -> int:
            pre_tokens = pre_tokenize(normalize(word))
            return sum(
                [
                    1 if tok in single_tokens else len(tokenize(tok))
                    for tok, _ in pre_tokens
                ]
            )

        cached_count = _TokenCountCache(count_word).__getitem__

        def count_text(text: str) -> tuple[int, int]:
            segments = special_re.split(text)
            counts = [
                sum(map(cached_count, self.words(segment))) for segment in segments
            ]
            return len(text.encode()), sum(counts) + len(segments) - 1

        return count_text


def load_counter(file_name: str, directory: str | None = None) -> TokenCounter:
    """Load a counter from a ``tokenizers`` JSON file in ``directory`` (default ``$TOKENIZER_DIR``).

    Only the driver reads the file. Raises ``ValueError`` for an unsupported tokenizer.
    """
    definition = Path(
        directory or os.environ[TOKENIZER_DIR_ENV_VAR], file_name
    ).read_text("utf-8")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    if (
        not isinstance(model, models.BPE)
        or model.dropout
        or tokenizer.pre_tokenizer is None
    ):
        raise ValueError(
            f"{file_name} is no repeatable byte-pair tokenizer with pre-tokens"
        )
    counter = TokenCounter(
        definition, find_single_token_strings(tokenizer), _ignores_whitespace(tokenizer)
    )
    added = tokenizer.get_added_tokens_decoder().values()
    probe = PROBE_TEXT + "".join(
        f"a{t.content}b {t.content} {t.content.upper()}" for t in added
    )
    if counter.open()(probe)[1] != len(
        tokenizer.encode(probe, add_special_tokens=False)
    ):
        raise ValueError(f"The tokens of {file_name} cannot be counted word by word")
    return counter


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each ``text`` without a shuffle.

    No BOS or EOS token is added, and a special token in the text counts as one token. Null and
    empty texts count as 0, and long texts are not truncated. Rows are counted independently, so ids
    may be null or duplicated. Other columns are preserved unless their names collide with an output
    column.
    """
    return add_text_features(docs, counter.open, "n_bytes bigint, n_tokens bigint")
