"""Test wavelet matrices against NumPy arrays, and token shards against the reference tokenizer."""

from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import blocks, piece_cache, token_shards
from tallyhouse.llm.wavelet import WaveletMatrix
from tests.compare import data_files, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents_frame,
    random_edge_case_texts,
    vocabulary_file,
    with_conflicting_columns,
)

EOS_TOKEN_ID = 2


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("n_ids", [1, 2, 300, 70_000])
def test_wavelet_matrix_queries_match_numpy_array(length, n_ids):
    ids = (np.random.default_rng(length).random(length) ** 4 * n_ids).astype(np.uint32)
    matrix = WaveletMatrix.of(ids)
    assert list(matrix.decode()) == list(matrix.access(np.arange(length))) == list(ids)
    for token in {-1, 0, 1, n_ids, 2**20, *ids[:20].tolist()}:
        expected = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(expected)
        assert list(matrix.occurrences(token)) == list(expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_shards_store_all_token_ids_in_order(
    spark, tmp_path, as_on_a_cluster, monkeypatch, name
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(piece_cache, "N_SLOTS", 64)
    monkeypatch.setattr(piece_cache, "N_IDS", 2000)
    rows = [*enumerate(random_edge_case_texts(300), 10), *EDGE_CASE_ROWS]
    path = str(tmp_path / "shards")
    docs = with_conflicting_columns(
        documents_frame(spark, rows), "start", "bits"
    ).repartition(3)
    token_shards.write_shards(
        docs, path, vocabulary_file(name), EOS_TOKEN_ID, shard_tokens=1500
    )

    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    rows.sort(key=lambda row: (row[0] or -1, row[1]))
    encoded = [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for _, t in rows
    ]
    starts = list(accumulate(map(len, encoded), initial=0))
    assert collect_rows(token_shards.read_documents(spark, path).orderBy("start")) == [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in zip(rows, starts, encoded)
    ]
    assert len(data_files(path)) > 8

    all_tokens = sum(encoded, [])
    target_token = all_tokens[-2]
    counts = dict(
        token_shards.count_tokens(
            spark, path, [EOS_TOKEN_ID, target_token, 60_000]
        ).collect()
    )
    assert counts == {
        token: all_tokens.count(token) for token in (EOS_TOKEN_ID, target_token, 60_000)
    }
    assert sorted(collect_rows(token_shards.find_token(spark, path, target_token))) == [
        (start + offset, doc_id, offset)
        for (doc_id, _), start, ids in zip(rows, starts, encoded)
        for offset, token in enumerate(ids)
        if token == target_token
    ]
    positions = range(0, len(all_tokens), 97)
    result = token_shards.get_tokens_at(spark, path, [-1, *positions, len(all_tokens)])
    assert dict(result.collect()) == {
        position: all_tokens[position] for position in positions
    }


def test_encoder_matches_tokenizer_around_uppercase_and_punctuation():
    tokenizer = Tokenizer.from_file(vocabulary_file("word_bpe_49k.json"))
    fragments = ["", *"aJÉ.,! 1\u030c", "The", "'S", "<|endoftext|>"]
    texts = list(map("".join, product(fragments, repeat=4)))
    encoder = token_shards._Encoder(tokenizer, EOS_TOKEN_ID)
    assert encoder._by_word
    ids, lengths = encoder.encode(pa.array(texts))
    assert [
        sequence.tolist() for sequence in np.split(ids, np.cumsum(lengths)[:-1])
    ] == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]


def test_empty_input_returns_no_documents(spark, tmp_path):
    path = str(tmp_path / "shards")
    token_shards.write_shards(
        documents_frame(spark, []),
        path,
        vocabulary_file("word_bpe_49k.json"),
        EOS_TOKEN_ID,
    )
    assert token_shards.read_documents(spark, path).collect() == []
