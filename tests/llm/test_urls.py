"""Test URL rules on handwritten cases and the tree model on held-out data. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from proofbox.llm.queries import URL_RULES
from proofbox.llm.urls import (
    UrlModel,
    apply_rules,
    fit_url_model,
    classify_urls,
    lexical_features,
)
from proofbox.operators.frames import from_records
from tests.llm.corpus import (
    preserves_conflicting_columns,
    with_conflicting_columns,
    words,
)
from tests.support import sort_rows, collect_sorted

CASES = [
    ("http://a.com/x", "a.com", "/x", "com/", "allow"),
    ("http://a.com", "a.com", "", None, None),
    ("http://a.com?to=http://b.net/es/", "a.com", "", None, None),
    (
        "https://M.Example.COM/en/1#top",
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("https://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    (
        "://x.www.example.com/en/",
        "x.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("ftp://net/fr/a\nb?q", "net", "/fr/a\nb", "net/fr/", "block"),
    ("http://É.net:80/es/", "É.net:80", "/es/", None, None),
    *[(url, "", "", None, None) for url in ("a.com/x", "", None, None)],
]


def pages(spark, rows):
    return with_conflicting_columns(
        from_records(spark, rows, "url string, verdict string")
    )


def labelled_urls(seed, count):
    rng = random.Random(seed)
    for i in range(count):
        a, b, c = words((seed, i), 3)
        if i % 3:
            yield f"https://{a}.{rng.choice(['test', 'example'])}/{b}/{c}.html", "allow"
        elif i % 2:
            yield f"https://{a}-{b}.invalid/{c}.exe", "block"
        else:
            yield f"http://{a}.test/{b}.html?id={rng.getrandbits(60)}&s={i}", "block"


def test_longest_matching_rule_takes_precedence(spark):
    result_df = apply_rules(
        pages(spark, [(case[0], "old") for case in CASES]), URL_RULES
    )
    assert collect_sorted(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(CASES)
    with pytest.raises(ValueError, match="rule"):
        apply_rules(result_df, {"com": "allow"})


def test_lexical_features_match_hand_computed_values(spark):
    model = UrlModel(0.5, {"host:c": (0.9, 0.25)})
    features = lexical_features(F.lit("x://a-b.c/1/2.z?p&q#r&s&t&u&v&w&"), model)
    assert spark.range(1).withColumns(features).drop(
        "id"
    ).first().asDict() == pytest.approx(
        {
            **dict(
                length=32, host_length=5, host_depth=2, host_hyphens=1, path_depth=2
            ),
            **dict(digit_ratio=2 / 32, entropy=5 - (4 * 2 + 2 * 1 + 7 * 2.807355) / 32),
            **dict(n_parameters=2, domain_block_rate=0.9, domain_share=0.25),
            **dict(extension_block_rate=0.5, extension_share=0),
        }
    )


def test_model_classifies_held_out_urls_in_jvm_without_overriding_rules(spark):
    model = fit_url_model(
        pages(spark, [*labelled_urls(1, 600), (None, "block"), ("x", None)])
    )
    held_out = dict(labelled_urls(2, 300))
    classified_df = classify_urls(
        pages(spark, [(url, None) for url in held_out]), {}, model
    )
    assert (
        sum(
            held_out[url] == verdict
            for url, verdict in collect_sorted(classified_df, "url", "verdict")
        )
        >= 295
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()

    edge_case_urls = [
        None,
        None,
        "",
        "http://a.test/" + "9é" * 50_000,
        "https://a-b.invalid/c.exe",
    ]
    classified_df = classify_urls(
        pages(spark, [(url, None) for url in edge_case_urls]),
        {"invalid/": "allow"},
        model,
    )
    rows = collect_sorted(classified_df, "rule", "verdict", "block_score")
    assert rows[0][:2] == ("invalid/", "allow") and rows[0][2] > 0.5
    assert [verdict == "block" for _, verdict, _ in rows[1:]] == [
        row[2] > 0.5 for row in rows[1:]
    ]
    assert len(rows) == 5 and preserves_conflicting_columns(classified_df)


@pytest.mark.parametrize(
    ("labelled", "verdict"), [([], "allow"), ([("a", "block")], "block")]
)
def test_model_predicts_constant_without_both_labels(spark, labelled, verdict):
    model = fit_url_model(pages(spark, labelled))
    assert collect_sorted(
        classify_urls(pages(spark, [("b", None)]), {}, model), "verdict"
    ) == [(verdict,)]
    assert classify_urls(pages(spark, []), URL_RULES, model).isEmpty()


def test_allows_url_with_score_at_threshold(spark):
    classified_df = classify_urls(
        pages(spark, [("b", None)]), {}, UrlModel(trees=[0.0])
    )
    assert collect_sorted(classified_df, "block_score", "verdict") == [(0.5, "allow")]
