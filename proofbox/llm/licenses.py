"""License detection using conditional compression.

Text blocks around keywords are compressed once without a dictionary and once with each template as
a raw Zstandard dictionary. A block that contains the template compresses much better. Templates are
ranked by that size reduction, and candidates are verified with a word-level diff, because an added
"not" or a different version number barely affects the compressed size but changes the meaning.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.llm.license_templates import LICENSE_KEYWORDS, DECISIVE_WORDS, TEMPLATES
from proofbox.llm.tables import add_text_features

WORD = re.compile(r"\d+(?:\.\d+)+|\w+")
COMPRESSION_LEVEL = 6

# A candidate template must save at least this fraction of the bytes it saves on its own text.
MIN_REDUCTION = 0.25

# Maximum fraction of changed words for a match to be confirmed, and for it to be reported as a
# variant for manual review, respectively.
CONFIRMED_CHANGES, VARIANT_CHANGES = 0.1, 0.2

FINDING_FIELDS = (
    "license string, confirmed boolean, start bigint, end bigint, reduction double, "
    "differences array<string>"
)


class Template(NamedTuple):
    """A tokenised template, its dictionary compressor, and the bytes saved on its own text."""

    license: str
    words: list[str]
    compress: Callable[[bytes], bytes]
    own_saving: int


class Finding(NamedTuple):
    """A license match over a span of words. ``agreement`` is matching minus changed words."""

    agreement: int
    confirmed: bool
    reduction: float
    license: str
    first: int
    last: int
    differences: list[str]


def _normalize_word(word: str) -> str:
    return word.lower().removesuffix(".0").replace("licence", "license")


def _build_compressor(dictionary: bytes = b"") -> Callable[[bytes], bytes]:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict if dictionary else None
    ).compress


def diff_against_template(
    template: Sequence[str], block: Sequence[str]
) -> tuple[int, int, list[tuple[Sequence[str], Sequence[str]]]]:
    """Return the best match's first and last word indices and its (expected, found) differences."""
    anchor = SequenceMatcher(None, template, block, autojunk=False).find_longest_match()
    margin = int(VARIANT_CHANGES * len(template))
    window_start = max(anchor.b - anchor.a - margin, 0)
    window = block[window_start : anchor.b - anchor.a + len(template) + margin]
    matches = SequenceMatcher(
        None, template, window, autojunk=False
    ).get_matching_blocks()[:-1]
    if not matches:
        return 0, 0, [(template, [])]
    differences = []
    template_pos = 0
    window_pos = matches[0].b
    for match in matches:
        differences.append(
            (template[template_pos : match.a], window[window_pos : match.b])
        )
        template_pos = match.a + match.size
        window_pos = match.b + match.size
    differences.append((template[template_pos:], []))
    return (
        window_start + matches[0].b,
        window_start + window_pos - 1,
        [pair for pair in differences if any(pair)],
    )


def _verify_match(
    template: Template, block: list[str], offset: int, reduction: float
) -> Finding | None:
    first, last, differences = diff_against_template(template.words, block)
    n_changed = sum(max(len(expected), len(found)) for expected, found in differences)
    if n_changed > VARIANT_CHANGES * len(template.words):
        return None
    missing = [word for expected, _ in differences for word in expected]
    added = [word for _, found in differences for word in found]
    confirmed = (
        n_changed <= CONFIRMED_CHANGES * len(template.words)
        and DECISIVE_WORDS.isdisjoint(missing + added)
        and not any(word[0].isdigit() for word in missing)
    )
    return Finding(
        len(template.words) - len(missing) - n_changed,
        confirmed,
        reduction,
        template.license,
        offset + first,
        offset + last,
        [
            f"{' '.join(expected)} -> {' '.join(found)}".strip()
            for expected, found in differences
        ],
    )


class LicenseScanner:
    """Scans one text at a time for licenses. Templates of similar length share text blocks."""

    def __init__(self, templates: Sequence[tuple[str, str]], keywords: Sequence[str]):
        self.cues = tuple(keywords)
        self.compress = _build_compressor()
        self.by_stride: dict[int, list[Template]] = {}
        for license_id, template_text in templates:
            words = [_normalize_word(word) for word in WORD.findall(template_text)]
            if not any(word.startswith(self.cues) for word in words):
                raise ValueError(f"A template of {license_id} holds none of the cues")
            data = " ".join(words).encode()
            compress = _build_compressor(b" %s " % data)
            bytes_saved = max(len(self.compress(data)) - len(compress(data)), 1)
            stride = max(
                2 ** int((1 + VARIANT_CHANGES) * len(words) + 2).bit_length(), 16
            )
            self.by_stride.setdefault(stride, []).append(
                Template(license_id, words, compress, bytes_saved)
            )

    def rank(self, block: Sequence[str], stride: int) -> list[tuple[float, Template]]:
        """Return the (reduction, template) pairs that meet ``MIN_REDUCTION``, highest first."""
        data = " ".join(block).encode()
        baseline_size = len(self.compress(data))
        reductions = [
            (
                (baseline_size - len(template.compress(data))) / template.own_saving,
                template,
            )
            for template in self.by_stride[stride]
        ]
        candidates = [pair for pair in reductions if pair[0] >= MIN_REDUCTION]
        return sorted(candidates, key=lambda pair: -pair[0])

    def _findings(self, words: list[str]) -> Iterator[Finding]:
        """Yield findings from the two blocks around each keyword.

        Blocks overlap by half, so one of the two contains the entire statement.
        """
        keyword_positions = [
            pos for pos, word in enumerate(words) if word.startswith(self.cues)
        ]
        for stride in self.by_stride:
            offsets = {
                max(pos // stride - lookback, 0) * stride
                for pos in keyword_positions
                for lookback in (0, 1)
            }
            for offset in sorted(offsets):
                block = words[offset : offset + 2 * stride]
                for reduction, template in self.rank(block, stride):
                    if finding := _verify_match(template, block, offset, reduction):
                        yield finding

    def scan(self, text: str) -> tuple[list[tuple]]:
        """Return findings in text order, resolving overlaps by highest ``agreement``."""
        lowercase_text = text.lower()
        if not any(keyword in lowercase_text for keyword in self.cues):
            return ([],)
        word_matches = list(WORD.finditer(text))
        words = [_normalize_word(match[0]) for match in word_matches]
        covered_positions: set[int] = set()
        rows = []
        for finding in sorted(self._findings(words), reverse=True):
            positions = range(finding.first, finding.last + 1)
            if covered_positions.isdisjoint(positions):
                covered_positions.update(positions)
                negated = "not" in words[max(finding.first - 2, 0) : finding.first]
                span = (
                    word_matches[finding.first].start(),
                    word_matches[finding.last].end(),
                )
                confirmed = finding.confirmed and not negated
                rows.append(
                    (
                        finding.license,
                        confirmed,
                        *span,
                        finding.reduction,
                        finding.differences,
                    )
                )
        return (sorted(rows, key=lambda row: row[2]),)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Scan each ``text`` and add its ``findings`` and a sorted array of confirmed ``licenses``.

    Each finding has the license, a confirmed flag, ``start`` and ``end`` character offsets, the
    size reduction, and the word differences. Case, punctuation and line breaks are ignored. Null
    and empty texts have no findings, and long texts are scanned in full. Rows are scanned
    independently, without a shuffle, so ids may be null or duplicated. Other columns are preserved
    unless their names collide with an output column.
    """
    scanned = add_text_features(
        docs,
        lambda: LicenseScanner(templates, keywords).scan,
        f"findings array<struct<{FINDING_FIELDS}>>",
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_distinct(confirmed["license"]))
    )
