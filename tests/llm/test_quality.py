"""Test the compression-based quality classifier on held-out texts and edge cases."""

import pytest

from proofbox.llm.quality import drop_low_quality, fit_quality_model, score_quality
from proofbox.operators.frames import from_records
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted


def generate_low_quality_text(seed, word_count=60):
    """Generate deliberately noisy text with uppercase words and excess punctuation."""
    return " ".join(f"{word.upper()}!!" for word in words(seed, word_count))


def labels(spark, rows):
    return with_conflicting_columns(
        from_records(spark, rows, "doc_id bigint, quality int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 9) if n % 4 else generate_low_quality_text(n))
        for n in range(900)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(900)]
    edge_case_labels = [(0, 0), (1, 0), (2, None), (None, 1), (900, 0), (5_000, 1)]
    docs_df = documents(spark, [*rows, rows[3], (900, None), (None, "x")])
    return fit_quality_model(
        docs_df, labels(spark, label_rows + edge_case_labels), examples_per_label=500
    )


def test_classifies_held_out_texts(spark, model):
    rows = [
        (
            n,
            (
                generate_text(("new", n), 5)
                if n % 2
                else generate_low_quality_text(("new", n))
            ),
        )
        for n in range(100)
    ]
    filtered_df = drop_low_quality(
        documents(spark, [(*row, "own") for row in rows], "saving"), model, 0.3
    )
    assert collect_sorted(filtered_df, "doc_id", "saving") == [
        (n, "own") for n in range(1, 100, 2)
    ]
    assert preserves_conflicting_columns(filtered_df)


def test_short_text_is_not_rejected(spark, model):
    assert (
        drop_low_quality(documents(spark, [(1, "Kalo mine.")]), model, 0.3).count() == 1
    )


def test_scores_full_text_of_every_row(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 200) + generate_low_quality_text(3, 50_000)),
        *[(None, generate_text(4, 5))] * 2,
    ]
    scored_df = score_quality(
        documents(spark, [(*row, "old") for row in rows], "score"), model
    )
    null, empty, noisy, clean, duplicate = (
        score for _, score in collect_sorted(scored_df, "doc_id", "score")
    )
    assert 0 <= noisy < null == empty < clean == duplicate <= 1
    assert score_quality(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(("marks", "score"), [([], 1 / 2), ([(1, 1)], 2 / 3)])
def test_score_falls_back_to_smoothed_prior_without_both_labels(spark, marks, score):
    docs_df = documents(spark, [(1, "text")])
    scored_df = score_quality(docs_df, fit_quality_model(docs_df, labels(spark, marks)))
    assert scored_df.first().score == pytest.approx(score)


def test_fits_with_one_example_per_label(spark):
    docs_df = documents(
        spark, [(0, generate_low_quality_text(0)), (1, generate_text(1, 5))]
    )
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, labels(spark, [(0, 0), (1, 1)]))
    )
    assert [
        score > 0.5 for _, score in collect_sorted(scored_df, "doc_id", "score")
    ] == [False, True]
