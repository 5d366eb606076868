"""Test the quality classifier's accuracy and calibration on held-out rows."""

import zlib

import numpy as np
import pyarrow as pa

from tallyhouse.llm import quality
from tallyhouse.llm.learning import fit_temperature
from tallyhouse.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents_frame,
    documents_from_texts,
    sample_rows,
    with_conflicting_columns,
)
from tests.samples import make_frame

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_per_class_recall_on_held_out_sample_documents(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    labels = {row["doc_id"]: row["quality"] for row in sample_rows(data_dir, "labels")}
    result = quality_scores(spark, data_dir).collect()
    assert len(result) == len(sample_rows(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    for label in (0, 1):
        class_rows = [row for row in result if labels.get(row.doc_id) == label]
        predictions = [row.predicted for row in class_rows if row.held_out]
        assert np.mean(np.equal(predictions, label)) >= 0.9


def test_words_in_same_context_have_similar_vectors(spark):
    texts = [f"feed{n} {pet} daily{n}" for pet in ("cat", "dog") for n in range(20)]
    vectors = quality.learn_word_vectors(
        documents_from_texts(spark, [*texts, "drive car fast"])
    )
    cat, dog, car = quality.pool_word_vectors(pa.array(["cat", "dog", "car"]), vectors)[
        :, : vectors.shape[1]
    ]
    assert cat @ dog > 0.99 and abs(cat @ car) < 0.5


def test_network_recovers_probabilities_with_nonlinear_decision_boundary():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(8000, 2))
    true_probabilities = 1 / (1 + np.exp(-3 * features[:, 0] * features[:, 1]))
    labels = (rng.random(8000) < true_probabilities) * 1.0
    scores = quality.fit_network(features[:4000], labels[:4000]).probabilities(
        features[4000:]
    )
    assert np.abs(scores - true_probabilities[4000:]).mean() < 0.04


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert 2.8 < fit_temperature(3 * logits, labels) < 3.2


def test_handles_edge_case_rows_and_labels(spark):
    docs = with_conflicting_columns(
        documents_frame(spark, EDGE_CASE_ROWS), "score", "target", "quality"
    )
    labels = [
        (1, 0),
        (2, 0),
        (4, 1),
        (4, 1),
        (5, 0),
        (5, 1),
        (6, None),
        (None, 1),
        (99, 0),
    ]
    model = quality.fit_quality_model(
        docs, with_conflicting_columns(make_frame(spark, labels, LABEL_SCHEMA), "text")
    )
    result = quality.score_quality(docs, model).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    assert result[0].score == result[1].score < 0.5 < result[3].score == result[4].score
    assert len(result) == len(EDGE_CASE_ROWS) and result[0].quality == "kept"


def test_score_defaults_to_half_without_training_data(spark):
    model = quality.fit_quality_model(
        documents_frame(spark, []), make_frame(spark, [], LABEL_SCHEMA)
    )
    assert quality.score_quality(documents_frame(spark, []), model).collect() == []
    assert quality.score_quality(documents_from_texts(spark, ["text"]), model).first()[
        2:
    ] == (0.5, 1)


def test_detects_consecutive_word_repetition_with_same_vocabulary(spark):
    rng = np.random.default_rng(1)
    word_lists = [[f"w{n}" for n in rng.integers(30, size=120)] for _ in range(200)]
    docs = documents_from_texts(
        spark,
        [
            " ".join(words if n % 2 else sorted(words))
            for n, words in enumerate(word_lists)
        ],
    )
    model = quality.fit_quality_model(
        docs, make_frame(spark, [(n, n % 2) for n in range(120)], LABEL_SCHEMA)
    )
    held_out = quality.score_quality(docs.filter("doc_id >= 120"), model).collect()
    assert np.mean([row.predicted == row.doc_id % 2 for row in held_out]) >= 0.95
