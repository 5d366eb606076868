"""Test language identification. The languages generated in these tests are synthetic."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from tallyhouse.llm.queries import predicted_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents_frame,
    documents_from_texts,
    sample_rows,
    with_conflicting_columns,
)
from tests.samples import make_frame

LABELLED_SCHEMA = "text string, lang string"


def generate_language_text(language, rng, n_words=40):
    language_rng = random.Random(language)
    syllables = [
        "".join(language_rng.choices("abcdefghijklmnoprstu", k=2)) for _ in range(25)
    ]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    doc_counts = {f"l{i:02}": 200 if i == 0 else 15 for i in range(12)}
    rows = [
        (generate_language_text(lang, rng), lang)
        for lang, n_docs in doc_counts.items()
        for _ in range(n_docs)
    ]
    return fit_language_model(
        make_frame(spark, [*rows, (None, "l00"), ("unlabelled", None)], LABELLED_SCHEMA)
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    labels = {row["doc_id"]: row["lang"] for row in sample_rows(data_dir, "documents")}
    predictions = predicted_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )


def test_classifies_languages_despite_class_imbalance(spark, model):
    rng = random.Random(2)
    rows = [
        (generate_language_text(lang, rng, 15), lang)
        for lang in model.languages
        for _ in range(10)
    ]
    predictions = identify_languages(
        make_frame(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert (
        np.mean(
            [row.lang_pred == row.lang and not row.ambiguous for row in predictions]
        )
        >= 0.98
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 8, 9, 40])
def test_codewords_differ_in_at_least_half_their_bits(n_languages):
    codewords = build_codewords(n_languages)
    assert min((a != b).mean() for a, b in combinations(codewords, 2)) >= 0.5
    assert codewords.any(axis=0).all() and not codewords.all(axis=0).any()


def test_decoding_corrects_bit_errors_and_scores_ties_equally():
    codewords = build_codewords(16)
    decoder = LanguageModel([], codewords, None, None, np.full(codewords.shape, 1 / 15))
    logits = np.where(codewords, 6.0, -6.0)
    tie_scores = decoder.decode((logits[:1] + logits[1:2]) / 2)[0]
    assert (
        tie_scores[0] == pytest.approx(tie_scores[1])
        and tie_scores[0] > 5 * tie_scores[2]
    )
    logits[:, :3] *= -1
    assert list(decoder.decode(logits).argmax(axis=1)) == list(range(16))


def test_unseen_language_is_flagged_ambiguous(spark, model):
    predictions = identify_languages(
        documents_from_texts(spark, ["Ἐν ἀρχῇ ἦν", "123 ... 🎁"]), model
    ).collect()
    assert [row.lang_pred == "und" for row in predictions] == [False, True]
    assert all(row.ambiguous for row in predictions)


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents_frame(spark, EDGE_CASE_ROWS), "score", "LANG_PRED", "language"
    )
    predictions = identify_languages(docs, model).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0)] * 3
    assert all(
        row.lang_pred in model.languages and 0 < row.score <= 1
        for row in predictions[3:]
    )
    assert predictions[3] == predictions[4] and predictions[0].language == "kept"
    assert identify_languages(documents_frame(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("one", "en")], ("en", 1))]
)
def test_handles_fewer_than_two_training_languages(spark, rows, expected):
    degenerate_model = fit_language_model(make_frame(spark, rows, LABELLED_SCHEMA))
    row = identify_languages(
        documents_from_texts(spark, ["some text"]), degenerate_model
    ).first()
    assert (row.lang_pred, row.score) == expected
