"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the location of the other
tables. Every stage except the last preserves its input columns, including any extra ones, and
empty input produces empty output. See the operator docstrings for edge cases.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py LOCATION OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.llm.decontamination import drop_contaminated
from proofbox.llm.jaccard import drop_near_duplicates
from proofbox.llm.mixing import mix_sources, attach_mix_text
from proofbox.llm.quality import drop_low_quality
from proofbox.llm.queries import MIN_QUALITY_SCORE, quality_model
from proofbox.llm.spans import remove_repeated_spans
from proofbox.llm.tables import read_table
from proofbox.session import get_session
from proofbox.sinks.folders import new_folder, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality classifier score below 0.3.

    Each row is scored on its own text, with null treated as empty. If there are no labels, all
    rows are kept.
    """
    return drop_low_quality(docs, quality_model(spark, docs, sf_dir), MIN_QUALITY_SCORE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster.

    Rows with the same ID are deduplicated to one row. Rows with a null ID or no words are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove text spans that appear earlier in the corpus and update ``n_chars``.

    Documents left blank by the removal are dropped. Rows with null or empty input text, or a null
    ID, are kept.
    """
    deduped = remove_repeated_spans(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    updated = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])
        )
    is_unchanged = F.col("removed_chars") == 0
    return (
        deduped.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .select(F.when(is_unchanged, F.col("row")).otherwise(updated).alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, checking each row's text independently."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into shards of 1,024-word blocks, with sources weighted 5:2:1.

    Returns one row per document segment in a block. Rows with a null ID or no words are dropped.
    """
    return attach_mix_text(mix_sources(docs), docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Turn the documents at a location into a training mix, storing each stage as Parquet."""
    staging_dir = new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), staging_dir, name)
    return docs


def main() -> None:
    """Write the mix in training order. The output directory must not already exist."""
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "location", help="where the tables documents, labels and benchmark are"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    mix = run(get_session(), args.location)
    sorted_mix = mix.repartitionByRange("shard").sortWithinPartitions(
        "shard", "slot", "position"
    )
    sorted_mix.write.parquet(args.output)


if __name__ == "__main__":
    main()
