"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are encoded as TF-IDF vectors of hashed 1- to 3-grams. Weights are trained with follow-the-
regularised-leader (FTRL) and L1 and L2 penalties (McMahan et al., 2013): each epoch trains on
shards of the examples in parallel and averages their optimiser states. Temperature scaling, fitted
on a holdout set, converts the logits to calibrated probabilities (Guo et al., 2017).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.llm.tables import (
    TextAnalyzer,
    add_text_features,
    analyze_text,
    sanitized_text,
)
from proofbox.sinks.folders import interim_tables

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
HASH_BITS = 20
MAX_FEATURES = 2**16
MAX_LANGUAGES = 256
SAMPLE_SIZE = 16_000
EXAMPLES_PER_SHARD = 2_000
CALIBRATION_FOLDS = 5
TEMPERATURES = np.geomspace(0.02, 20, 121)

# The golden ratio as a 32-bit fraction, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of the lowercased text and their counts."""
    padded = f" {' '.join(text.lower().split())} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    ngrams = [(code_points + np.uint32(1)) * HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        prefixes = ngrams[-1][:-1]
        ngrams.append(
            ((prefixes ^ (prefixes >> np.uint32(15))) + code_points[offset:])
            * HASH_MULTIPLIER
        )
    return np.unique(
        np.concatenate(ngrams) >> np.uint32(32 - HASH_BITS), return_counts=True
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Vocabulary:
    """Sorted n-gram features (``grams``) and their inverse document frequencies (``rarity``)."""

    grams: np.ndarray
    rarity: np.ndarray

    def vectorize(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's feature indices and L2-normalised sublinear TF-IDF values."""
        ngrams, counts = count_ngrams(text)
        indices = self.grams[:-1].searchsorted(ngrams)
        in_vocabulary = self.grams[indices] == ngrams
        indices = indices[in_vocabulary]
        values = (1 + np.log(counts[in_vocabulary])) * self.rarity[indices]
        return indices, values / (math.sqrt(values @ values) or 1)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate ``alpha``, smoothing ``beta``, elastic-net penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.001
    epochs: int = 2

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute weights from the gradient accumulators; exactly 0 below the L1 threshold."""
        grad_sum, squared_grad_sum = state
        thresholded = np.sign(grad_sum) * np.maximum(np.abs(grad_sum) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(squared_grad_sum)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ):
        """Update ``state`` in place with one training example."""
        active_state = state[:, indices]
        weights = self.weights(active_state)
        errors = _softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        squared_grad_sum = active_state[1] + gradient**2
        active_state[0] += (
            gradient
            - (np.sqrt(squared_grad_sum) - np.sqrt(active_state[1]))
            / self.alpha
            * weights
        )
        active_state[1] = squared_grad_sum
        state[:, indices] = active_state


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` has one row per feature and one column per language."""

    languages: tuple[str, ...] = ()
    vocabulary: Vocabulary | None = None
    weights: np.ndarray | None = None
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated logit for each language."""
        indices, values = self.vocabulary.vectorize(text)
        return values @ self.weights[indices]

    def open(self) -> TextAnalyzer:
        """Return a function that predicts a text's most likely language and its probability."""

        def predict(text: str) -> tuple[str, float]:
            if not self.languages or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0
            probabilities = _softmax(self.logits(text) / self.temperature)
            return self.languages[probabilities.argmax()], float(probabilities.max())

        return predict


def _build_vocabulary(labelled_docs: DataFrame, n_docs: int) -> Vocabulary:
    """Build a vocabulary of the ``MAX_FEATURES`` n-grams with the highest document frequency."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(2**HASH_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_freqs[count_ngrams(text.as_py())[0]] += 1
        ngrams = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"gram": ngrams, "holders": doc_freqs[ngrams]})

    top_ngrams = (
        labelled_docs.select("text")
        .mapInArrow(count_doc_freqs, "gram bigint, holders bigint")
        .groupBy("gram")
        .agg(F.sum("holders").alias("holders"))
        .orderBy(F.desc("holders"), "gram")
        .limit(MAX_FEATURES)
        .toArrow()
        .sort_by("gram")
    )
    idf = 1 + np.log((1 + n_docs) / (1 + top_ngrams["holders"].to_numpy()))
    return Vocabulary(top_ngrams["gram"].to_numpy().astype(np.uint32), idf)


def _run_epoch(
    examples: DataFrame,
    n_shards: int,
    state: np.ndarray,
    vocabulary: Vocabulary,
    ftrl: FtrlParams,
) -> np.ndarray:
    """Train each shard for one epoch starting from ``state``, and return the averaged state."""

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = state.copy()
        shard = shard.sort_by("lot")
        for text, label in zip(shard["text"], shard["label"], strict=True):
            ftrl.learn(local_state, *vocabulary.vectorize(text.as_py()), label.as_py())
        deltas = (local_state - state).ravel()
        indices = np.flatnonzero(deltas)
        return pa.table({"place": indices, "change": deltas[indices]})

    # Decimal sums are order-independent, so reruns are exactly reproducible.
    summed_deltas = (
        examples.withColumn("shard", F.pmod(F.xxhash64("lot"), F.lit(n_shards)))
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "place bigint, change float")
        .groupBy("place")
        .agg(
            F.sum(F.col("change").cast("decimal(18,10)")).cast("double").alias("change")
        )
        .toArrow()
    )
    averaged_state = state.copy()
    averaged_state.ravel()[summed_deltas["place"].to_numpy()] += (
        summed_deltas["change"].to_numpy() / n_shards
    )
    return averaged_state


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Find the temperature that minimises cross-entropy, smoothing labels by one pseudo-example."""
    logits_col = analyze_text(
        lambda: lambda text: (model.logits(text),), "logits array<double>"
    )
    rows = sorted(examples.select("label", logits_col).collect())
    if not rows:
        return 1.0
    logits = np.array([row.logits for row in rows])
    n_languages = len(model.languages)
    targets = np.eye(n_languages)[[row.label for row in rows]]
    targets = (targets * len(rows) + 1 / n_languages) / (len(rows) + 1)

    def cross_entropy(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return float(min(TEMPERATURES, key=cross_entropy))


def fit_language_model(
    docs: DataFrame, sample_size: int = SAMPLE_SIZE, ftrl: FtrlParams = FtrlParams()
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns of ``docs``.

    Document frequencies use all labelled documents. Weights are fitted on up to roughly
    ``sample_size`` untruncated texts, sampled by hash with an equal quota per language and
    deduplicated. Rows with a null language or no letters are ignored. Raises ``ValueError`` if
    there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled_docs = docs.select("lang", sanitized_text().alias("text")).filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(
        sorted(labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return LanguageModel()
    vocabulary = _build_vocabulary(labelled_docs, sum(lang_counts.values()))

    quota_per_lang = max(sample_size // len(lang_counts), 1)
    label = F.array_position(F.lit(list(lang_counts)), F.col("lang")).cast("int") - 1
    n_lang_docs = F.get(F.lit(list(lang_counts.values())), F.col("label"))
    # Languages with very few examples get no holdout, as all are needed for training.
    is_holdout = (F.hash("lot") % CALIBRATION_FOLDS == 0) & (
        n_lang_docs > 2 * CALIBRATION_FOLDS
    )
    with interim_tables(docs.sparkSession) as checkpoint:
        sample = checkpoint(
            labelled_docs.select(
                "text", label.alias("label"), F.xxhash64("text", "lang").alias("lot")
            )
            .filter(F.pmod("lot", n_lang_docs) < quota_per_lang)
            .distinct()
        )
        train_examples = sample.filter(~is_holdout)
        n_shards = max(math.ceil(train_examples.count() / EXAMPLES_PER_SHARD), 1)
        state = np.zeros((2, len(vocabulary.grams), len(lang_counts)), np.float32)
        for _ in range(ftrl.epochs):
            state = _run_epoch(train_examples, n_shards, state, vocabulary, ftrl)
        model = LanguageModel(tuple(lang_counts), vocabulary, ftrl.weights(state))
        return replace(
            model, temperature=_fit_temperature(sample.filter(is_holdout), model)
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` for each full ``text``, without a shuffle.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    had no training data. Ties go to the language that sorts first. Rows are scored independently,
    so ids may be null or duplicated. Other columns are preserved unless their names collide with
    an output column.
    """
    return add_text_features(docs, model.open, "lang_pred string, score double")
