"""Test the pipeline on a synthetic corpus with one injected case per stage."""

import corpus_pipeline
from proofbox.operators.frames import from_records
from proofbox.sinks.folders import write_table
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
ITEM = " ".join(words("item", 20))
PASSAGE = generate_text("passage", 8)


def write_corpus(spark, data_dir, texts, label_rows):
    rows = [
        (
            doc_id,
            text,
            None,
            "ab"[doc_id % 2] if doc_id else None,
            len(text or ""),
            "own",
        )
        for doc_id, text in texts
    ]
    write_table(
        with_conflicting_columns(from_records(spark, rows, DOCUMENTS)),
        data_dir,
        "documents.parquet",
    )
    write_table(
        from_records(spark, label_rows, "doc_id bigint, quality int"),
        data_dir,
        "labels.parquet",
    )
    benchmark_df = from_records(spark, [(1, ITEM)], "item_id bigint, text string")
    write_table(benchmark_df, data_dir, "benchmark.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = {n: generate_text(n, 12) for n in range(60)} | {
        60: generate_text(60, 4_000)
    }
    low_quality = {
        n: " ".join(f"{word.upper()}!!" for word in words(n, 80))
        for n in range(100, 130)
    }
    injected = {
        200: clean[1],
        201: f"{clean[2]} {generate_text(201, 1)}",
        202: f"{generate_text(202, 9)} {PASSAGE}",
        203: f"{PASSAGE} {generate_text(203, 9)}",
        204: f"{clean[3]} {clean[4]}",
        205: f"{generate_text(205, 5)} {ITEM} {generate_text(206, 5)}",
        None: generate_text("no id", 12),
    }
    texts = [
        *(clean | low_quality | injected).items(),
        (5, clean[5]),
        (300, None),
        (301, ""),
    ]
    data_dir = str(tmp_path)
    write_corpus(
        spark, data_dir, texts, [(n, int(n in clean)) for n in clean | low_quality]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes, remaining_ids = docs_df.dtypes, {doc_id for doc_id, _ in texts}
    expected_removals = [set(low_quality), {200, 201}, {204}, {205}]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_removals, strict=True
    ):
        docs_df, remaining_ids = (
            write_table(stage(spark, docs_df, data_dir), data_dir, name),
            remaining_ids - removed_ids,
        )
        assert {
            doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id")
        } == remaining_ids
        assert docs_df.dtypes == expected_dtypes and preserves_conflicting_columns(
            docs_df
        )

    expected = dict(texts) | {203: generate_text(203, 9)}
    for doc_id, text, n_chars in collect_sorted(docs_df, "doc_id", "text", "n_chars"):
        assert (text, n_chars) == (expected[doc_id], len(expected[doc_id] or ""))

    _, mix_stage = corpus_pipeline.STAGES[-1]
    chunks = collect_sorted(mix_stage(spark, docs_df, data_dir), "doc_id", "text")
    assert all(
        doc_id in remaining_ids and text in expected[doc_id] for doc_id, text in chunks
    )
    total_words = sum(
        len((expected[doc_id] or "").split()) for doc_id in remaining_ids - {None}
    )
    assert abs(sum(len(text.split()) for _, text in chunks) - total_words) <= 1


def test_drops_document_with_benchmark_fragment_left_by_span_deduplication(
    spark, tmp_path
):
    # A synthetic benchmark item whose last sentence continues differently in each document.
    ending = " ".join(words("ending", 14))
    item = f"{generate_text('opening', 4)} {ending}"
    data_dir = str(tmp_path)
    benchmark_df = from_records(spark, [(1, item)], "item_id bigint, text string")
    write_table(benchmark_df, data_dir, "benchmark.parquet")
    rows = [
        (1, f"{item} {generate_text(1, 3)}"),
        (2, f"{item} {generate_text(2, 3)}"),
        (3, generate_text(3, 3)),
    ]
    docs_df = from_records(spark, rows, "doc_id bigint, text string")
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, data_dir)
    assert collect_sorted(deduplicated_df)[1] == (2, f"{ending} {generate_text(2, 3)}")
    assert collect_sorted(
        corpus_pipeline.drop_benchmark_leaks(spark, deduplicated_df, data_dir)
    ) == [rows[2]]


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    write_corpus(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
