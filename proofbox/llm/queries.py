"""Queries that run the corpus operators on full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.llm.decontamination import flag_contaminated
from proofbox.llm.embeddings import embedding_components
from proofbox.llm.jaccard import jaccard_components
from proofbox.llm.language import fit_language_model, identify_language
from proofbox.llm.licenses import scan_licenses
from proofbox.llm.mixing import mix_sources, count_sampled_words
from proofbox.llm.quality import QualityModel, fit_quality_model, score_quality
from proofbox.llm.spans import remove_repeated_spans
from proofbox.llm.tables import read_table
from proofbox.llm.tokens import count_tokens, load_counter
from proofbox.llm.urls import ALLOW, BLOCK, apply_rules, fit_url_model, classify_urls

MIN_QUALITY_SCORE = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given test fold. Always true for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % n_folds == fold, F.lit(True))


def quality_model(spark: SparkSession, docs: DataFrame, location: str) -> QualityModel:
    """Fit a quality model for ``docs`` on 80% of the labels."""
    return fit_quality_model(
        docs, read_table(spark, location, "labels").filter(~_in_fold(0, 5))
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Mix the sources with weights 5:2:1 and count the words sampled from each document."""
    return count_sampled_words(mix_sources(read_table(spark, location, "documents")))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's quality and flag the 20% held out from training."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return score_quality(docs, quality_model(spark, docs, location)).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity threshold of 0.9 and keep one per cluster."""
    return embedding_components(read_table(spark, location, "embeddings"))


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Allow or block each URL by rule, falling back to a model trained on rule-labeled URLs."""
    pages = read_table(spark, location, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, URL_RULES, fit_url_model(apply_rules(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard_components(read_table(spark, location, "documents"))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items and positions."""
    docs, benchmark = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def texts_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """Remove passages from each document that already occur earlier in the corpus."""
    return remove_repeated_spans(
        read_table(spark, location, "documents").select("doc_id", "text")
    )


def token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the 2,048-token context window."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    counts_df = count_tokens(docs, load_counter(TOKENIZER_FILE)).drop("text")
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language and flag the 25% held out from training."""
    docs = read_table(spark, location, "documents").select("doc_id", "text", "lang")
    held_out = _in_fold(2, 4)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_findings(spark: SparkSession, location: str) -> DataFrame:
    """List the licenses declared in each document, with the position and text of each match."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "licenses", "findings")
