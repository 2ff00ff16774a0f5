"""Tests for language identification on three synthetic languages, two of which are similar."""

import numpy as np
import pytest

from proofbox.llm.language import FtrlParams, fit_language_model, identify_language
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    preserves_conflicting_columns,
    generate_text,
)
from tests.support import collect_sorted

LANGUAGES = {
    "aa": SYLLABLES[:9],
    "bb": SYLLABLES[3:],
    "cc": ("жи", "ло", "ня", "ру", "де"),
}


def generate_labelled_texts(seed, count):
    labels = list(LANGUAGES) * (count // 3)
    return [
        (n, generate_text((seed, n), 1, LANGUAGES[label]), label)
        for n, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "aa"),
        (1, "123", "dd"),
        (2, "kalo", None),
        *[(3, "kalo mine", "aa")] * 200,
    ]
    return fit_language_model(
        documents(spark, generate_labelled_texts("seen", 450) + edge_cases, "lang"),
        sample_size=600,
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    predictions = identify_language(
        documents(spark, generate_labelled_texts("unseen", 300), "lang"), model
    )
    rows = collect_sorted(predictions, "lang", "lang_pred", "score")
    accuracy = np.mean([label == prediction for label, prediction, _ in rows])
    assert model.languages == tuple(LANGUAGES) and accuracy >= 0.97
    assert np.mean([score for _, _, score in rows]) == pytest.approx(accuracy, abs=0.04)


def test_classifies_every_row_using_full_text(spark, model):
    mostly_cc = generate_text(1, 100, LANGUAGES["aa"]) + generate_text(
        2, 9_000, LANGUAGES["cc"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ _ 😀"),
        (4, mostly_cc),
        (None, "漢"),
        (None, "漢"),
    ]
    predictions = identify_language(
        documents(spark, [(*row, "old") for row in rows], "score"), model
    )
    actual = [
        row[1:] for row in collect_sorted(predictions, "doc_id", "lang_pred", "score")
    ]
    assert actual[:3] == [("und", 0.0)] * 3 and actual[3][0] == "cc"
    assert actual[4] == actual[5] and actual[4][0] in LANGUAGES
    assert preserves_conflicting_columns(predictions)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [], "lang")
    model = fit_language_model(empty_df)
    assert identify_language(empty_df, model).isEmpty()
    assert (
        identify_language(documents(spark, [(1, "text")]), model).first().lang_pred
        == "und"
    )


def test_single_ftrl_update_keeps_weak_feature_weight_at_zero():
    ftrl = FtrlParams(alpha=1, beta=1, l1=0.1, l2=0.5)
    state = np.zeros((2, 2, 2))
    ftrl.learn(state, np.array([0, 1]), np.array([1.0, 0.1]), label=0)
    assert ftrl.weights(state).tolist() == [[0.2, -0.2], [0, 0]]
