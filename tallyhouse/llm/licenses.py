"""Detect license statements with a trained paragraph classifier.

Each paragraph is represented by sparse binary features: the word unigrams and bigrams it shares
with known notices. Classification is multi-label, with one logistic regression per license family
and one for licenses outside those families. Each prediction is then validated by how much of one
of the family's templates the paragraph contains.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, split

from tallyhouse.llm import license_notices as notices
from tallyhouse.llm.blocks import (
    offsets_to_slice_ids,
    sum_slices,
    with_computed_columns,
)
from tallyhouse.llm.corpus import sanitize_text
from tallyhouse.llm.learning import (
    minimize_with_adam,
    fit_temperature,
    hash_to_unit_interval,
    sigmoid,
)
from tallyhouse.llm.words import SPLIT_ON_WHITESPACE_AND_SYMBOLS, HashedWords

PROPRIETARY, UNKNOWN = "proprietary", "unknown"
CLASSES = [*notices.LICENSE_FAMILIES, UNKNOWN]

_EXAMPLES_PER_CLASS = 120
_CALIBRATION_FRACTION = 0.2

# Placeholder for an out-of-vocabulary word in training examples.
_WILDCARD_TOKEN = "anyword"

# Corpus paragraphs matching this pattern may state a license, so they are not used as negatives.
_LEGAL_TERMS_PATTERN = (
    r"(?i)licen[cs]|copyright|r[eé]serv|vorbehalten|public domain|gpl|\bcc[ 0-]|©"
)


@dataclass(frozen=True)
class LicenseModel:
    """The n-gram vocabulary, per-class weights, and templates for each license family."""

    ngrams: pd.Index
    weights: np.ndarray  # shape (n_classes, n_ngrams)
    biases: np.ndarray
    templates: dict[str, list[frozenset[int]]]

    def classify(self, paragraphs: pa.Array) -> Iterator[tuple[int, str, float, float]]:
        """Yield ``(paragraph, class, probability, template_match)`` for each probability >= 0.5."""
        features, offsets = _extract_features(paragraphs, self.ngrams)
        logits = np.column_stack(
            [
                sum_slices(class_weights[features], offsets)
                for class_weights in self.weights
            ]
        )
        probs = sigmoid(logits + self.biases)
        for row, class_index in np.argwhere(probs >= 0.5).tolist():
            row_features = set(features[offsets[row] : offsets[row + 1]].tolist())
            templates = self.templates.get(CLASSES[class_index], [])
            match = max(
                (
                    len(row_features & template) / len(template)
                    for template in templates
                ),
                default=0.0,
            )
            yield row, CLASSES[class_index], float(probs[row, class_index]), match


def fit_license_model(docs: DataFrame, max_examples: int = 1_500) -> LicenseModel:
    """Train on synthetic variants of the known notices, with corpus paragraphs as negatives.

    At most ``max_examples`` paragraphs are sampled from ``docs``. 20% of all examples are held out
    for probability calibration, with a separate temperature for the unknown class.
    """
    rng = random.Random(0)
    texts, labels = zip(*_generate_examples(rng))
    template_texts = {
        family: [*names, *phrases]
        for family, (names, phrases) in notices.LICENSE_FAMILIES.items()
    }
    vocab_texts = [
        part
        for text in chain(texts, *template_texts.values())
        for part in text.split(_WILDCARD_TOKEN)
    ]
    words = HashedWords(pa.array(vocab_texts), SPLIT_ON_WHITESPACE_AND_SYMBOLS)
    ngrams = pd.Index(np.union1d(words.hashes, words.shingles(2)[0]))

    # Augment about half of the notices with features from unrelated corpus text.
    negatives = _sample_negative_examples(docs, ngrams, max_examples) or [frozenset()]
    contexts = [*negatives, *[frozenset()] * len(negatives)]
    augmented = [
        features | rng.choice(contexts)
        for features in _extract_feature_sets(texts, ngrams)
    ]
    examples = [*zip(augmented, labels), *((features, []) for features in negatives)]
    rng.shuffle(examples)

    templates = {
        family: _extract_feature_sets(variants, ngrams)
        for family, variants in template_texts.items()
    }
    return LicenseModel(
        ngrams, *_fit_logistic_regression(examples, len(ngrams)), templates
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_match: float = 0.8
) -> DataFrame:
    """Scan each line of ``text``, adding ``findings`` and their sorted, distinct ``licenses``.

    A finding is ``(line, license, predicted, probability, template_match)``, with zero-based line
    numbers. Its license is the predicted family if the line contains at least ``min_match`` of the
    n-grams in one of that family's templates, and ``unknown`` otherwise. The probability threshold
    of 0.5 is inclusive.

    Null or empty texts have no findings. Duplicate rows get identical results, empty input gives
    empty output, and existing columns with these names are overwritten.
    """

    def scan_batch(texts: pa.Array) -> tuple[list, list]:
        lines = pc.split_pattern(texts, "\n")
        offsets = lines.offsets.to_numpy()
        findings = [[] for _ in range(len(texts))]
        for line, predicted, probability, match in model.classify(lines.values):
            row = np.searchsorted(offsets, line, "right") - 1
            confirmed = predicted if match >= min_match else UNKNOWN
            findings[row].append(
                (line - offsets[row], confirmed, predicted, probability, match)
            )
        return [
            sorted({finding[1] for finding in doc_findings})
            for doc_findings in findings
        ], findings

    finding_schema = "line int, license string, predicted string, probability double, template_match double"
    schema = f"licenses array<string>, findings array<struct<{finding_schema}>>"
    return with_computed_columns(docs, sanitize_text(), scan_batch, schema)


def _extract_features(
    paragraphs: pa.Array, ngrams: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return each paragraph's distinct in-vocabulary n-grams as CSR-style indices and offsets."""
    words = HashedWords(paragraphs, SPLIT_ON_WHITESPACE_AND_SYMBOLS)
    flat_indices = []
    for hashes, offsets in ((words.hashes, words.bounds), words.shingles(2)):
        ngram_indices = ngrams.get_indexer(hashes)
        flat_indices.append(
            (offsets_to_slice_ids(offsets) * len(ngrams) + ngram_indices)[
                ngram_indices >= 0
            ]
        )
    flat_indices = np.sort(np.concatenate(flat_indices))
    rows, features = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(ngrams)
    )
    return features, np.searchsorted(rows, np.arange(len(paragraphs) + 1))


def _extract_feature_sets(
    texts: Sequence[str], ngrams: pd.Index
) -> list[frozenset[int]]:
    features, offsets = _extract_features(pa.array(texts, pa.string()), ngrams)
    return [
        frozenset(indices.tolist()) for indices in np.split(features, offsets[1:-1])
    ]


def _generate_examples(rng: random.Random) -> Iterator[tuple[str, list[str]]]:
    """Yield synthetic ``(text, labels)`` training examples."""
    unknown_names = [
        *notices.OTHER_LICENSE_NAMES,
        *[f"{_WILDCARD_TOKEN} License"] * len(notices.OTHER_LICENSE_NAMES),
    ]
    for label, (names, phrases) in {
        **notices.LICENSE_FAMILIES,
        UNKNOWN: (unknown_names, []),
    }.items():
        for _ in range(_EXAMPLES_PER_CLASS):
            text = rng.choice([*names, *phrases])
            if text in names:
                full_name = (
                    rng.choice(["", "the ", "a "])
                    + text
                    + rng.choice(notices.VERSION_SUFFIXES)
                )
                text = rng.choice(notices.GRANT_TEMPLATES).format(full_name)
            if rng.random() < 0.1:
                yield f"Copyright (c) its authors. All rights reserved. {text}", [
                    label,
                    PROPRIETARY,
                ]
            else:
                yield text, [label]

    # Add hard negatives: a single word from a multi-word name is not a license statement.
    all_names = [
        name for names, _ in notices.LICENSE_FAMILIES.values() for name in names
    ]
    fragments = [
        word for name in all_names for word in name.split() if word not in all_names
    ]
    for _ in range(4 * _EXAMPLES_PER_CLASS):
        sentences = rng.sample(notices.NEGATIVE_EXAMPLES, rng.randint(0, 2))
        yield f" {_WILDCARD_TOKEN} ".join([*sentences, rng.choice(fragments)]), []


def _sample_negative_examples(
    docs: DataFrame, ngrams: pd.Index, limit: int
) -> list[frozenset[int]]:
    """Sample up to ``limit`` paragraphs without legal terms and return their feature sets."""

    def featurize(paragraphs: pa.Array) -> list[pa.Array]:
        features, offsets = _extract_features(paragraphs, ngrams)
        return [pa.LargeListArray.from_arrays(offsets, features)]

    paragraphs = (
        docs.select(sanitize_text().alias("text"))
        .where(hash_to_unit_interval("text") < limit / max(docs.count(), 1))
        .select(explode(split("text", "\n")).alias("text"))
        .where(~col("text").rlike(_LEGAL_TERMS_PATTERN))
        .withColumn("draw", hash_to_unit_interval("text"))
    )
    featurized = with_computed_columns(
        paragraphs, col("text"), featurize, "features array<int>"
    )
    sample = featurized.drop("text").distinct().orderBy("draw").limit(limit)
    return [frozenset(row.features) for row in sample.collect()]


def _fit_logistic_regression(
    examples: Sequence[tuple[frozenset[int], list[str]]], n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one logistic regression per class and return the calibrated weights and biases."""
    inputs = np.zeros((len(examples), n_features), np.float32)
    for row, (features, _) in zip(inputs, examples):
        row[list(features)] = 1
    targets = np.array(
        [[label in labels for label in CLASSES] for _, labels in examples], np.float32
    )
    n_holdout = int(_CALIBRATION_FRACTION * len(examples))
    weights = np.zeros((n_features, len(CLASSES)), np.float32)
    biases = np.full(len(CLASSES), -4, np.float32)

    def compute_gradients() -> list[np.ndarray]:
        errors = sigmoid(inputs[n_holdout:] @ weights + biases) - targets[n_holdout:]
        return [inputs[n_holdout:].T @ errors + 0.1 * weights, errors.sum(axis=0)]

    minimize_with_adam([weights, biases], compute_gradients, n_steps=200, rate=0.2)
    logits = inputs[:n_holdout] @ weights + biases
    holdout_targets = targets[:n_holdout]
    temperatures = np.full(
        len(CLASSES),
        fit_temperature(logits[:, :-1], holdout_targets[:, :-1]),
        np.float32,
    )
    temperatures[-1] = fit_temperature(logits[:, -1], holdout_targets[:, -1])
    return np.ascontiguousarray((weights / temperatures).T), biases / temperatures
