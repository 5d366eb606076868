"""Test the corpus queries on the sample tables against reference SQL or tokenizer output."""

import os
import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tests.compare import as_multiset, collect_rows
from tests.llm.corpus import sample_rows, vocabulary_file


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_components, queries.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL),
    ],
    ids=["near duplicates", "benchmark overlap", "lines"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    data_dir = sample_dir("sf0.01")
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(os.path.join(data_dir, f"{name}.parquet")).create_view(
            name
        )
    result = query(spark, data_dir)
    expected = connection.sql(statement)
    expected_types = [
        str(dtype).lower().replace("varchar", "string") for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types))
    assert as_multiset(result) == as_multiset(expected.fetchall())


@pytest.fixture
def texts(sample_dir):
    rows = sample_rows(sample_dir("sf0.001"), "documents")
    return dict(sorted((row["doc_id"], row["text"]) for row in rows))


def test_stored_token_ids_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(vocabulary_file("word_bpe_49k.json"))
    encoded = [
        [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts.values()
    ]
    assert sorted(
        collect_rows(queries.stored_token_ids(spark, sample_dir("sf0.001")))
    ) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in zip(
            texts, accumulate(map(len, encoded), initial=0), encoded
        )
    ]


def test_byte_pair_ids_decode_to_original_text(spark, sample_dir, texts):
    result = queries.byte_pair_round_trip(spark, sample_dir("sf0.001"))
    assert dict(result.select("doc_id", "decoded_sha256").collect()) == {
        doc_id: sha256(text.encode()).hexdigest() for doc_id, text in texts.items()
    }
