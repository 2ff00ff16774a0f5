"""Text quality scoring based on two compression dictionaries.

One Zstandard dictionary is trained on good text and one on bad text. Text that resembles the good
examples compresses better with the first. The bytes saved per input byte are converted to a
probability by Platt scaling (Platt, 1999), fitted on examples held out from both dictionaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.llm.tables import (
    TextAnalyzer,
    add_text_features,
    sanitized_text,
    unique_column_name,
)
from proofbox.operators.frames import union_all
from proofbox.sinks.folders import interim_tables

LABELS = BAD, GOOD = (0, 1)
EXAMPLES_PER_LABEL = 3_000
COMPRESSION_LEVEL = 3

# The target dictionary size is 10% of the training bytes, within these bounds.
SMALLEST_DICTIONARY = 512
LARGEST_DICTIONARY = 112_640

# Compress in chunks, since a long text would mostly match itself rather than the dictionary.
CHUNK_BYTES = 256
CHUNKS_PER_EXAMPLE = 8

# Very short texts do not compress with either dictionary. To avoid penalizing them, smooth each
# measurement with a prior equivalent to this many bytes of typical text.
PRIOR_BYTES = 64

# Expected log-odds gap between typical good and bad texts. Regularizes the slope so that it stays
# finite when the classes are perfectly separable.
PRIOR_LOG_ODDS = 20


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and a linear mapping from compression saving to the log odds of ``GOOD``."""

    bad_dictionary: bytes = b""
    good_dictionary: bytes = b""
    typical_saving: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def open(self) -> TextAnalyzer:
        """Return a function that computes the fraction of bytes saved by the good dictionary."""
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
                write_content_size=False,
                write_dict_id=False,
            ).compress
            for dictionary in (self.bad_dictionary, self.good_dictionary)
        )

        def compute_saving(text: str) -> tuple[float]:
            data = text.encode()
            chunks = (
                data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)
            )
            saved = sum(
                len(compress_bad(chunk)) - len(compress_good(chunk)) for chunk in chunks
            )
            prior = self.typical_saving * PRIOR_BYTES if data else 0
            return ((saved + prior) / (len(data) + PRIOR_BYTES),)

        return compute_saving


def _score(saving: Column, model: QualityModel) -> Column:
    return (1 + F.tanh((saving * model.slope + model.intercept) / 2)) / 2


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``saving`` and ``score`` (the probability that ``text`` is good) without a shuffle.

    Null and empty texts are scored with a saving of zero. Long texts are not truncated. Rows are
    scored independently, so ids may be null or duplicated, and identical texts get the same score.
    Other columns are preserved unless their names collide with an output column.
    """
    features_df = add_text_features(docs, model.open, "saving double")
    return features_df.withColumn("score", _score(F.col("saving"), model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep rows scoring at least ``min_score`` in :func:`score_quality`, preserving the schema."""
    saving_col = unique_column_name(docs, "saving")
    features_df = add_text_features(docs, model.open, f"{saving_col} double")
    return features_df.filter(_score(F.col(saving_col), model) >= min_score).drop(
        saving_col
    )


def _sample_chunks() -> Column:
    """Sample a few evenly spaced chunks of ``text`` so that no example dominates training."""
    data = sanitized_text().cast("binary")
    stride = F.greatest(
        F.lit(CHUNK_BYTES), (F.length(data) / CHUNKS_PER_EXAMPLE).cast("int")
    )
    starts = [stride * i + 1 for i in range(CHUNKS_PER_EXAMPLE)]
    return F.array(*[F.substring(data, start, CHUNK_BYTES) for start in starts])


def _build_dictionary(chunks: Sequence[bytes]) -> bytes:
    """Train a dictionary on ``chunks``, or concatenate them if there is too little data."""
    size = min(sum(map(len, chunks)) // 10, LARGEST_DICTIONARY)
    if size < SMALLEST_DICTIONARY:
        return b"".join(chunks)
    trained = zstandard.train_dictionary(
        size, list(chunks), k=200, d=8, level=COMPRESSION_LEVEL
    )
    return trained.as_bytes()


def _calibrate(
    savings: Mapping[int, Sequence[float]], counts: Mapping[int, int]
) -> tuple[float, float]:
    """Fit the logistic slope and intercept, reweighting each class to its overall frequency."""
    sizes = np.array([len(savings[label]) for label in LABELS])
    priors = np.array([counts[label] for label in LABELS]) / sum(counts.values())
    weights = np.repeat(priors / sizes * sizes.sum(), sizes)
    targets = np.repeat(LABELS, sizes)
    inputs = np.column_stack([np.r_[savings[BAD], savings[GOOD]], np.ones(sizes.sum())])
    median_gap = np.median(savings[GOOD]) - np.median(savings[BAD])
    penalty = np.diag([(median_gap / PRIOR_LOG_ODDS) ** 2, 0])

    def loss(coefs: np.ndarray) -> float:
        log_loss = np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs)
        return weights @ log_loss + coefs @ penalty @ coefs / 2

    coefs = np.zeros(2)
    for _ in range(30):
        probs = (1 + np.tanh(inputs @ coefs / 2)) / 2
        gradient = inputs.T @ (weights * (probs - targets)) + penalty @ coefs
        hessian = inputs.T * (weights * probs * (1 - probs)) @ inputs + penalty
        step = np.linalg.pinv(hessian) @ gradient
        coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=loss)
    return float(coefs[0]), float(coefs[1])


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, examples_per_label: int = EXAMPLES_PER_LABEL
) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id``, ``quality`` 0 or 1) and the matching documents.

    Samples at most ``examples_per_label`` documents per label by hash. Two thirds train the
    dictionaries and the rest are held out for calibration; duplicate texts go to the same split.
    Null, conflicting and unmatched labels are ignored. If either class is missing, the model
    predicts a constant score: the smoothed fraction of good labels.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(*LABELS))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    with interim_tables(docs.sparkSession) as checkpoint:
        valid_labels = checkpoint(valid_labels.select("doc_id", "label"))
        counts = dict.fromkeys(LABELS, 0) | dict(
            valid_labels.groupBy("label").count().collect()
        )
        if not all(counts.values()):
            return QualityModel(
                intercept=float(np.log((counts[GOOD] + 1) / (counts[BAD] + 1)))
            )

        sampled_labels = union_all(
            valid_labels.filter(F.col("label") == label)
            .orderBy(F.xxhash64("doc_id"))
            .limit(examples_per_label)
            for label in LABELS
        )
        examples = checkpoint(
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            .select("label", "text", F.xxhash64("text").alias("key"))
        )
        chunk_rows = examples.select(
            "label", "key", _sample_chunks().alias("pieces")
        ).collect()
        dictionaries, held_out = [], set()
        for label in LABELS:
            chunks = {row.key: row.pieces for row in chunk_rows if row.label == label}
            held_out.update(sorted(chunks)[1::3])
            train = (
                bytes(c)
                for key in sorted(chunks.keys() - held_out)
                for c in chunks[key]
                if c
            )
            dictionaries.append(_build_dictionary(list(dict.fromkeys(train))))
        model = QualityModel(*dictionaries)
        medians = (
            score_quality(examples, model).groupBy("label").agg(F.median("saving"))
        )
        weighted_sum = sum(
            counts[label] * saving for label, saving in medians.collect()
        )
        model = replace(model, typical_saving=weighted_sum / sum(counts.values()))
        scored = sorted(
            score_quality(examples, model).select("label", "key", "saving").collect()
        )

    savings = {}
    for label in LABELS:
        rows = [row for row in scored if row.label == label]
        held_out_rows = [row for row in rows if row.key in held_out]
        savings[label] = [row.saving for row in held_out_rows or rows]
    slope, intercept = _calibrate(savings, counts)
    return replace(model, slope=slope, intercept=intercept)
