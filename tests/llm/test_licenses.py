"""Tests for the license scanner, using license statements embedded in synthetic text."""

import pytest

from proofbox.llm import licenses
from proofbox.llm.license_templates import LICENSE_KEYWORDS, MIT_GRANT, TEMPLATES
from proofbox.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    words,
)
from tests.support import collect_sorted

SCANNER = LicenseScanner(TEMPLATES, LICENSE_KEYWORDS)


def verdicts(text):
    return [
        (name, confirmed, changes)
        for name, confirmed, *_, changes in SCANNER.scan(text)[0]
    ]


@pytest.mark.parametrize(
    ("name", "wording"), TEMPLATES, ids=[name for name, _ in TEMPLATES]
)
def test_detects_every_template_at_any_offset(name, wording):
    for offset in (0, 13, 31, 122):
        text = f"{' '.join(words(offset, offset))}\n{wording.upper()}\n{generate_text(offset, 9)}"
        assert verdicts(text) == [(name, True, [])]


def test_small_changes_are_confirmed_and_listed():
    assert verdicts(MIT_GRANT.replace("any person", "anyone")) == [
        ("MIT", True, ["any person -> anyone"])
    ]


@pytest.mark.parametrize(
    "text",
    [
        MIT_GRANT.replace("hereby granted", "hereby not granted"),
        "Licensed under the Apache License, Version 1.1.",
        "This is not released under the MIT License.",
    ],
)
def test_semantic_changes_are_reported_but_not_confirmed(text):
    assert [confirmed for _, confirmed, _ in verdicts(text)] == [False]


def test_compression_prefilter_matches_exhaustive_comparison(monkeypatch):
    texts = [
        f"{generate_text(n, n % 5)} {wording.replace(' of ', ' from ', 1)} {generate_text(-n, 3)}"
        for n, (_, wording) in enumerate(TEMPLATES)
    ]
    prefiltered_results = list(map(verdicts, texts))
    monkeypatch.setattr(licenses, "MIN_REDUCTION", -100)
    assert prefiltered_results == list(map(verdicts, texts))


def test_rejects_template_without_keywords():
    with pytest.raises(ValueError, match="cues"):
        LicenseScanner([("Own", "do as you please")], LICENSE_KEYWORDS)


def test_scans_full_text_of_every_row(spark):
    long_text = f"{generate_text(1, 9_000)} Licensed under CC BY-NC 4.0."
    multi_license_text = "Released under the MIT Licence. All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, "A licence is reserved."),
        (4, long_text),
        *[(None, multi_license_text)] * 2,
    ]
    scanned = scan_licenses(
        documents(spark, [(*row, "old") for row in rows], "licenses")
    )
    assert collect_sorted(scanned, "doc_id", "licenses") == [
        *[(1, ()), (2, ()), (3, ()), (4, ("CC-BY-NC-4.0",))],
        *[(None, ("LicenseRef-All-Rights-Reserved", "MIT"))] * 2,
    ]
    (finding,) = scanned.filter("doc_id = 4").first().findings
    assert long_text[finding.start : finding.end] == "Licensed under CC BY-NC 4.0"
    assert preserves_conflicting_columns(scanned)
    assert scan_licenses(documents(spark, [])).isEmpty()
