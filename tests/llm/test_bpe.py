"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tallyhouse.llm import bpe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents_frame,
    random_edge_case_texts,
    vocabulary_file,
    with_conflicting_columns,
)


@pytest.fixture(
    scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def encoders(request):
    path = vocabulary_file(request.param)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        request.param,
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return bpe.Vocabulary.from_file(path), reference


def unpacked(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_encoding_matches_tiktoken_across_piece_lengths(encoders):
    vocabulary, reference = encoders
    rng = random.Random(1)
    alphabets = ["a", "ab", "etaoinshr", "éß東京ы", "=-", " ", "\n ", "0123"]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in range(140)
    ]
    texts += [
        *random_edge_case_texts(1000),
        *(f"a{chr(codepoint)} {chr(codepoint)} 1" for codepoint in range(0x800)),
    ]
    counts, packed = bpe.BlockEncoder(vocabulary).encode(pa.array(texts))
    expected = [reference.encode_ordinary(text) for text in texts]
    assert list(map(unpacked, packed.to_pylist())) == expected
    assert list(counts) == list(map(len, expected))
    assert vocabulary.decode(packed).to_pylist() == [text.encode() for text in texts]


def test_round_trip_preserves_edge_case_rows(spark, encoders):
    vocabulary, reference = encoders
    docs = with_conflicting_columns(
        documents_frame(spark, EDGE_CASE_ROWS), "token_ids", "decoded"
    )
    actual = bpe.round_trip(docs, vocabulary).collect()
    assert [(row.doc_id, unpacked(row.token_ids), row.decoded) for row in actual] == [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect() == actual
    assert bpe.round_trip(documents_frame(spark, []), vocabulary).collect() == []


@pytest.mark.parametrize("packed", [b"\x01\x00", (60_000).to_bytes(4, "little")])
def test_decode_rejects_truncated_or_unknown_token_ids(encoders, packed):
    with pytest.raises(ValueError, match="four bytes|not in the vocabulary"):
        encoders[0].decode(pa.array([packed]))
