"""Test the corpus pipeline on synthetic documents, including cases that trigger each stage."""

import random
from hashlib import sha256

import pytest

import corpus_pipeline
from tallyhouse.llm.corpus import store
from tests.llm.corpus import with_conflicting_columns
from tests.llm.test_language_id import generate_language_text
from tests.samples import make_frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = [
    "score",
    "ambiguous",
    "original",
    "n_dropped",
    "row",
    "contaminated",
    "component_id",
]

_rng = random.Random(1)
QUESTION = generate_language_text("aa", _rng, 20)
FOOTER = generate_language_text("aa", _rng, 5)
CLEAN_DOCUMENTS = [
    (n, generate_language_text(lang, _rng, 100), lang)
    for n, lang in enumerate(["aa", "bb"] * 5)
]
CLEAN_DOCUMENTS += [
    (10, generate_language_text("aa", _rng, 50_000), None),
    (None, generate_language_text("bb", _rng), "bb"),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark = make_frame(spark, [(1, QUESTION)], "item_id bigint, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, data_dir):
    body = generate_language_text("aa", _rng)
    rows = [
        *CLEAN_DOCUMENTS,
        CLEAN_DOCUMENTS[3],
        (20, None, "aa"),
        (21, "1234 !!", None),
        (22, "", None),
        (30, CLEAN_DOCUMENTS[0][1], "aa"),
        (31, f"{generate_language_text('aa', _rng)}\n{FOOTER}", "aa"),
        (32, f"{body}\n{FOOTER}", "aa"),
        (40, f"{CLEAN_DOCUMENTS[1][1]} more", "bb"),
        (50, f"{generate_language_text('aa', _rng)} {QUESTION}", "aa"),
    ]
    docs = make_frame(
        spark, [(*row, None, len(row[1] or "")) for row in rows], DOCUMENT_SCHEMA
    )
    docs = input_df = with_conflicting_columns(docs, *CONFLICTING_COLUMNS)
    remaining_ids = {row[0] for row in rows}
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = store(stage(spark, docs, data_dir))
        dropped_by_stage.append(
            remaining_ids - {row.doc_id for row in docs.select("doc_id").collect()}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [{20, 21, 22}, {30}, {40}, {50}, set()]

    output_by_id = {row.doc_id: row for row in docs.collect()}
    assert docs.count() == len(output_by_id)
    assert (output_by_id[32].text, output_by_id[32].n_chars) == (body, len(body))
    for doc_id, text, lang in CLEAN_DOCUMENTS:
        assert (output_by_id[doc_id].lang, output_by_id[doc_id].score) == (lang, "kept")
        assert output_by_id[doc_id].decoded_sha256 == sha256(text.encode()).hexdigest()


def test_handles_empty_corpus(spark, data_dir):
    make_frame(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
