"""Document quality classifier using random-indexing word vectors and a small neural network.

Each word has a fixed, sparse index vector of random signs. Its word vector is the sum of its
neighbours' index vectors across the corpus (Kanerva, Kristoferson and Holst, 2000), so words used
in similar contexts get similar vectors. A text's word vectors are pooled and passed to a two-layer
network, whose output probability is calibrated with temperature scaling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from tallyhouse.llm.blocks import (
    map_blocks,
    offsets_to_slice_ids,
    with_computed_columns,
)
from tallyhouse.llm.corpus import sanitize_text
from tallyhouse.llm.learning import (
    minimize_with_adam,
    fit_temperature,
    hash_to_unit_interval,
    sigmoid,
)
from tallyhouse.llm.words import SPLIT_SYMBOLS_AS_WORDS, HashedWords

# Hash words into buckets so that model size is independent of vocabulary size.
_N_BUCKETS = 2**15
_EMBEDDING_DIM = 48
_NONZEROS_PER_WORD = 3

_N_FEATURES = 2 * _EMBEDDING_DIM + 4
_N_HIDDEN = 32
_BATCH_SIZE = 128
_CALIBRATION_FRACTION = 0.2


@dataclass(frozen=True)
class MLPClassifier:
    """Two-layer network with ReLU hidden units, applied to standardised features."""

    centres: np.ndarray
    spreads: np.ndarray
    layers: list[np.ndarray]  # hidden weights and biases, then output weights and bias
    temperature: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        _, logits = _forward(self.layers, (features - self.centres) / self.spreads)
        return sigmoid(logits / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    """A unit vector for each word bucket, and the network that scores the pooled features."""

    word_vectors: np.ndarray
    network: MLPClassifier


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
) -> QualityModel:
    """Learn word vectors from all of ``docs`` and train the network on the labelled subset.

    ``labels`` must contain ``doc_id`` and the 0/1 column ``label_col``. At most ``max_examples``
    rows are used, with 20% held out for temperature calibration. Null labels and ids are ignored,
    and multiple labels for the same id are averaged. With no training examples, all scores are 0.5.
    """
    vectors = learn_word_vectors(docs)
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("target")
    ).dropna()
    sampled_labels = (
        valid_labels.filter(
            hash_to_unit_interval("doc_id")
            < 2 * max_examples / max(valid_labels.count(), 1)
        )
        .groupBy("doc_id")
        .agg(avg("target").alias("target"))
        .orderBy(hash_to_unit_interval("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = with_computed_columns(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id"),
        sanitize_text(),
        lambda texts: [list(pool_word_vectors(texts, vectors))],
        "features array<float>",
    )
    examples = examples.select(
        hash_to_unit_interval("doc_id", "text").alias("draw"), "features", "target"
    )
    sample = examples.orderBy("draw").limit(max_examples).toArrow()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    return QualityModel(vectors, fit_network(features, sample["target"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1 given the full ``text``, and ``predicted``.

    A score of exactly 0.5 predicts 1. Null or empty text is scored as an all-zero feature vector.
    Duplicate rows get identical results, and empty input produces empty output. Existing columns
    with the output names are replaced.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Round because the low-order bits of a matrix product depend on the rest of the batch.
        scores = model.network.probabilities(
            pool_word_vectors(texts, model.word_vectors)
        ).round(9)
        return scores, (scores >= 0.5).astype(np.int32)

    return with_computed_columns(
        docs, sanitize_text(), score_batch, "score double, predicted int"
    )


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Return the L2-normalised sum of neighbouring words' index vectors for each word bucket."""
    rng = np.random.default_rng(0)
    # Each word has separate index vectors for appearing as a right and as a left neighbour.
    nonzero_dims = rng.integers(
        _EMBEDDING_DIM, size=(2, _NONZEROS_PER_WORD, _N_BUCKETS), dtype=np.int8
    )
    signs = rng.choice(np.array([-1, 1], np.int8), size=nonzero_dims.shape)

    def sum_context_vectors(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sums = np.zeros((_N_BUCKETS, _EMBEDDING_DIM), np.int64)
        for block in blocks:
            buckets, offsets = _hash_words_to_buckets(block["text"])
            bigram_starts = np.flatnonzero(np.diff(offsets_to_slice_ids(offsets)) == 0)
            bigrams = buckets[bigram_starts], buckets[bigram_starts + 1]
            for side, (words, neighbours) in enumerate([bigrams, bigrams[::-1]]):
                for dim, sign in zip(nonzero_dims[side], signs[side].astype(np.int64)):
                    flat_indices = words * _EMBEDDING_DIM + dim[neighbours]
                    np.add.at(sums.reshape(-1), flat_indices, sign[neighbours])
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        yield [nonzero_buckets, *sums[nonzero_buckets].T]

    dim_cols = [f"d{dimension}" for dimension in range(_EMBEDDING_DIM)]
    schema = ", ".join(f"{name} bigint" for name in ["bucket", *dim_cols])
    partial_sums = map_blocks(
        docs.select(sanitize_text().alias("text")), sum_context_vectors, schema
    )
    # Safe to collect: there is at most one row per bucket, regardless of corpus size.
    totals = (
        partial_sums.groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in dim_cols))
        .toArrow()
    )
    vectors = np.zeros((_N_BUCKETS, _EMBEDDING_DIM))
    vectors[totals["bucket"].to_numpy()] = np.column_stack(
        [totals[name] for name in dim_cols]
    )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(norms, 1)).astype(np.float32)


def pool_word_vectors(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Return the mean and standard deviation of each text's word vectors, plus summary features.

    The summary features are the norm of the mean, the log-scaled total and distinct bucket counts,
    and the rate at which a bucket repeats within two positions, which averaging cannot capture.
    """
    buckets, offsets = _hash_words_to_buckets(texts)
    means, mean_squares = np.zeros((2, len(texts), _EMBEDDING_DIM))
    n_distinct, repeat_rates = np.zeros((2, len(texts)))
    for row, words in enumerate(np.split(buckets, offsets[1:-1])):
        distinct, counts = np.unique(words, return_counts=True)
        vectors = word_vectors[distinct].astype(np.float64)
        weights = counts / max(len(words), 1)
        means[row], mean_squares[row] = weights @ vectors, weights @ vectors**2
        is_repeat = (words[2:] == words[1:-1]) | (words[2:] == words[:-2])
        n_distinct[row], repeat_rates[row] = len(distinct), np.count_nonzero(
            is_repeat
        ) / max(len(words), 1)
    stds = np.sqrt(np.maximum(mean_squares - means**2, 0))
    summary = [
        np.linalg.norm(means, axis=1),
        *np.log1p([np.diff(offsets), n_distinct]),
        repeat_rates,
    ]
    return np.column_stack([means, stds, *summary]).astype(np.float32)


def fit_network(features: np.ndarray, targets: np.ndarray) -> MLPClassifier:
    """Train on pre-shuffled examples, holding out the first 20% for temperature calibration."""
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, _N_HIDDEN))
    layers = [hidden_weights, np.zeros(_N_HIDDEN), np.zeros(_N_HIDDEN), np.zeros(1)]
    if not len(targets):
        return MLPClassifier(np.zeros(n_features), np.ones(n_features), layers, 1.0)

    means = features.mean(axis=0, dtype=np.float64)
    stds = features.std(axis=0) + 1e-3
    inputs = (features - means) / stds
    n_holdout = int(_CALIBRATION_FRACTION * len(targets))
    # Regularise smaller training sets more strongly to avoid overfitting to label noise.
    weight_decay = 0.002 + min(10 / len(targets), 0.05)

    def compute_gradients() -> list[np.ndarray]:
        batch_idx = rng.integers(n_holdout, len(targets), _BATCH_SIZE)
        hidden, logits = _forward(layers, inputs[batch_idx])
        logit_grads = (sigmoid(logits) - targets[batch_idx]) / _BATCH_SIZE
        hidden_grads = np.outer(logit_grads, layers[2]) * (hidden > 0)
        return [
            inputs[batch_idx].T @ hidden_grads + weight_decay * layers[0],
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads + weight_decay * layers[2],
            logit_grads.sum(keepdims=True),
        ]

    minimize_with_adam(layers, compute_gradients, n_steps=2_000, rate=0.01)
    temperature = fit_temperature(
        _forward(layers, inputs[:n_holdout])[1], targets[:n_holdout]
    )
    return MLPClassifier(means, stds, layers, temperature)


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def _hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = HashedWords(texts, SPLIT_SYMBOLS_AS_WORDS)
    return (words.hashes & (_N_BUCKETS - 1)).astype(np.intp), words.bounds
