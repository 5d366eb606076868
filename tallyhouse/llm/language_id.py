"""Language identification using error-correcting output codes.

Each language is assigned a codeword. For each bit, a binary classifier over byte n-grams separates
the languages with that bit set from the rest. Loss-weighted decoding (Escalera, Pujol and Radeva,
2010) then finds the nearest codeword, which tolerates a few misclassified bits.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from tallyhouse.llm.blocks import (
    concat_bytes,
    map_blocks,
    sum_slices,
    with_computed_columns,
)
from tallyhouse.llm.corpus import sanitize_text
from tallyhouse.llm.learning import (
    minimize_with_adam,
    log_loss,
    hash_to_unit_interval,
    sigmoid,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_N_BUCKETS = 2**_BUCKET_BITS
_NGRAM_BATCH_SIZE = 2**14

# Use an exhaustive code (one bit per binary split) up to this limit, and a Hadamard code above it.
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 5

# Pseudo-count of neutral n-grams added to each text, to keep confidence low on short texts.
_SMOOTHING_NGRAMS = 20

_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else 32
    for byte in range(256)
)
_TWO_SPACES_UINT16 = 0x2020


@dataclass(frozen=True)
class LanguageModel:
    """Language codewords, per-bit binary classifiers, and their reliability weights."""

    languages: list[str]
    codewords: np.ndarray  # shape (n_languages, n_bits)
    ngram_weights: np.ndarray  # shape (n_buckets, n_bits)
    biases: np.ndarray  # shape (n_bits,)
    trust: (
        np.ndarray
    )  # decoding weights, shape (n_languages, n_bits); each row sums to 1

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert each text's per-bit logits to language probabilities."""
        distances = log_loss(logits, 1) @ (self.trust * self.codewords).T
        distances += log_loss(logits, 0) @ (self.trust * ~self.codewords).T
        # Codewords differ in about half their bits, so double the distance to match a bit's scale.
        odds = np.exp(-2 * (distances - distances.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language, its probability, and its margin over the next."""
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        probs = self.decode(
            _compute_bit_scores(texts, self.ngram_weights) + self.biases
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        second_prob, top_prob = (
            np.sort(np.pad(probs, [(0, 0), (1, 0)]))[:, -2:].T * has_letter
        )
        predicted = np.array(self.languages)[probs.argmax(axis=1)]
        return (
            np.where(has_letter, predicted, UNDETERMINED),
            top_prob,
            top_prob - second_prob,
        )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build one codeword per language. Any two codewords differ in at least half of their bits."""
    rows = np.arange(n_languages)[:, None]
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        return np.arange(1, 2 ** max(n_languages - 1, 0)) >> rows & 1 == 1
    return (
        np.bitwise_count(rows & np.arange(1, 2 ** (n_languages - 1).bit_length())) % 2
        == 1
    )


def fit_language_model(docs: DataFrame, max_examples: int = 10_000) -> LanguageModel:
    """Train a language classifier on rows with a non-null ``lang``, using only ``text`` as input.

    N-grams are counted over all labelled rows, and each bit's weights are the log ratios of n-gram
    frequencies between its two classes. Only the scale, bias and accuracy of each bit are estimated
    from a sample of at most ``max_examples`` rows, stratified evenly by language.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages")
    languages = sorted(doc_counts)
    codewords = build_codewords(len(languages))
    if len(languages) < 2:
        empty_weights = np.zeros((_N_BUCKETS, 0), np.float32)
        return LanguageModel(
            languages, codewords, empty_weights, np.zeros(0), codewords * 1.0
        )

    language_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
    labelled = labelled.select(language_index.alias("language"), "text")
    weights = _compute_log_ratios(_count_ngrams(labelled, len(languages)), codewords)

    sample_fractions = lit(
        [max_examples / len(languages) / doc_counts[lang] for lang in languages]
    )
    sample = labelled.withColumn(
        "draw", hash_to_unit_interval("text") / sample_fractions[col("language")]
    )
    sample = with_computed_columns(
        sample.filter(col("draw") < 1),
        col("text"),
        lambda texts: [list(_compute_bit_scores(texts, weights))],
        "evidence array<double>",
    )
    rows = sample.drop("text").orderBy("draw", "language").limit(max_examples).collect()
    bit_scores = np.array([row.evidence for row in rows]).reshape(-1, weights.shape[1])
    labels = np.array([row.language for row in rows], int)

    scales, biases = _calibrate(bit_scores, codewords[labels])
    n_correct = np.ones(codewords.shape)
    np.add.at(
        n_correct, labels, (bit_scores * scales + biases > 0) == codewords[labels]
    )
    decoding_weights = n_correct / n_correct.sum(axis=1, keepdims=True)
    weights = (weights * scales).astype(np.float32)
    return LanguageModel(languages, codewords, weights, biases, decoding_weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Classify each full ``text``, adding ``lang_pred``, its probability ``score`` and ``ambiguous``.

    A text is ambiguous if its top two probabilities differ by less than ``min_margin``. Ties are
    broken by language name. If the text is null or has no letters, or the model has no languages,
    the result is ``und``, ambiguous, with score 0. Duplicate rows get identical results, empty
    input gives empty output, and existing columns with these names are overwritten.
    """

    def predict(texts: pa.Array) -> tuple[np.ndarray, ...]:
        languages, scores, margins = model.predict(texts)
        return languages, scores, (margins < min_margin) | (scores == 0)

    schema = "lang_pred string, score double, ambiguous boolean"
    return with_computed_columns(docs, sanitize_text(), predict, schema)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the 3-gram and 4-gram at each byte, and each text's offsets.

    N-grams that start with two spaces map to bucket 0, which is ignored. This includes all n-grams
    that span from one text's padding into the next text.
    """
    prefix, suffix, separator = (
        pa.scalar(spaces, texts.type) for spaces in (" ", "   ", "")
    )
    padded = pc.binary_join_element_wise(
        prefix, pc.utf8_lower(texts), suffix, separator
    )
    data, offsets = concat_bytes(padded)
    letters = data.translate(_NON_LETTERS_TO_SPACE) + b"   "
    fourgrams = np.ndarray(len(data), "<u4", letters, strides=(1,)).copy()
    fourgrams *= fourgrams & 0xFFFF != _TWO_SPACES_UINT16
    buckets = np.stack([fourgrams & 0xFFFFFF, fourgrams], axis=1).ravel()
    buckets *= 0x9E3779B1
    buckets >>= 32 - _BUCKET_BITS
    return buckets, 2 * offsets


def _compute_bit_scores(texts: pa.Array, ngram_weights: np.ndarray) -> np.ndarray:
    """Return the smoothed mean n-gram weight for each text and bit."""
    buckets, offsets = _hash_ngrams(texts)
    weight_sums = np.zeros((len(texts), ngram_weights.shape[1]))
    counts = (buckets != 0).astype(np.float32)
    for row, (start, stop) in zip(weight_sums, pairwise(offsets.tolist())):
        for batch_start in range(start, stop, _NGRAM_BATCH_SIZE):
            batch = slice(batch_start, min(batch_start + _NGRAM_BATCH_SIZE, stop))
            row += counts[batch] @ ngram_weights.take(buckets[batch], axis=0)
    return weight_sums / (sum_slices(counts, offsets) + _SMOOTHING_NGRAMS)[:, None]


def _count_ngrams(labelled: DataFrame, n_languages: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        totals = defaultdict(lambda: np.zeros(_N_BUCKETS, np.int64))
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                totals[language.as_py()] += np.bincount(
                    _hash_ngrams(texts)[0], minlength=_N_BUCKETS
                )
        for language, counts in totals.items():
            nonzero_buckets = np.flatnonzero(counts[1:]) + 1
            yield np.full(len(nonzero_buckets), language), nonzero_buckets, counts[
                nonzero_buckets
            ]

    partial_counts = map_blocks(
        labelled, count_partition, "language int, bucket int, n bigint"
    )
    # Safe to collect: at most one row per language and bucket, regardless of corpus size.
    total_counts = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((n_languages, _N_BUCKETS))
    counts[total_counts["language"].to_numpy(), total_counts["bucket"].to_numpy()] = (
        total_counts["n"].to_numpy()
    )
    return counts


def _compute_log_ratios(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return each n-gram's log-likelihood ratio between languages with each bit set and unset."""
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Smooth towards the mean across languages to limit the effect of an unseen n-gram.
    freqs = 0.98 * freqs + 0.02 * freqs.mean(axis=0) + 1e-9
    positive_freqs, negative_freqs = (
        freqs.T @ (mask / mask.sum(axis=0)) for mask in (codewords, ~codewords)
    )
    return np.log(positive_freqs / negative_freqs).astype(np.float32, order="C")


def _calibrate(
    bit_scores: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a scale and bias per bit that map scores to logits, using logistic regression."""
    scales = np.ones(bit_scores.shape[1])
    biases = np.zeros(bit_scores.shape[1])

    def compute_gradients() -> list[np.ndarray]:
        errors = sigmoid(bit_scores * scales + biases) - targets
        # Regularize the bias towards zero so that an uninformative text favours no language.
        return [
            (errors * bit_scores).sum(axis=0) + 0.1 * (scales - 1),
            errors.sum(axis=0) + 0.1 * len(targets) * biases,
        ]

    minimize_with_adam([scales, biases], compute_gradients, n_steps=200, rate=0.1)
    return scales, biases
