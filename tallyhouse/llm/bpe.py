"""Byte-level BPE encoding and decoding of a text column, using a vocabulary of token ranks.

The token ids of each text are packed into one binary value of little-endian uint32s. No shuffle is
needed, and each worker caches recently seen words to avoid repeating their merges.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tallyhouse.llm.blocks import (
    lengths_to_offsets,
    concat_bytes,
    pack_uint32_slices,
    cache_per_worker,
    with_computed_columns,
)
from tallyhouse.llm.corpus import sanitize_text
from tallyhouse.llm.merge_tree import BpeMerger
from tallyhouse.llm.piece_cache import PieceCache

# The published pre-tokenization pattern that GPT-2 style vocabularies use to split text into pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# With this pattern, every space followed by a non-whitespace character starts a new piece.
# In UTF-8, all non-ASCII whitespace starts with one of these four lead bytes.
_NON_SPACE_LEAD_BYTES = bytes(
    byte > 32 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)


class Vocabulary:
    """A BPE vocabulary of ranked tokens, which must include all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._merger = BpeMerger(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        lines = (
            line.rsplit(b" ", 1)
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning the concatenated token ids and the offsets of each text."""
        pieces_per_text = [self._pattern.findall(text.decode()) for text in texts]
        ids, offsets = self._merger.encode(
            [piece.encode() for pieces in pieces_per_text for piece in pieces]
        )
        return ids, offsets[lengths_to_offsets(list(map(len, pieces_per_text)))]

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to bytes."""
        data, offsets = concat_bytes(packed_ids)
        if (offsets % 4).any():
            raise ValueError("Token ids must take four bytes each")
        ids = np.frombuffer(data, "<u4")
        tokens = self._tokens.take(pa.array(ids, mask=ids >= len(self._tokens)))
        if tokens.null_count:
            raise ValueError("A token id is not in the vocabulary")
        text, token_offsets = concat_bytes(tokens)
        buffers = [None, pa.py_buffer(token_offsets[offsets // 4]), pa.py_buffer(text)]
        return pa.Array.from_buffers(pa.large_binary(), len(packed_ids), buffers)


class BlockEncoder:
    """Encodes blocks of texts word by word, caching the token ids of each word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._cache = PieceCache(vocabulary.encode)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the token count and the packed token ids of each text."""
        data, text_offsets = concat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_non_space = np.frombuffer(data.translate(_NON_SPACE_LEAD_BYTES), bool)
        is_boundary[:-2] = (
            np.frombuffer(data, np.uint8)[:-1] == ord(" ")
        ) & is_non_space[1:]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = self._cache.encode(data, boundaries[:-1], boundaries[1:])
        id_offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
        return np.diff(id_offsets), pack_uint32_slices(ids, id_offsets)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` and add ``n_tokens`` and ``token_ids``, without special tokens.

    Among pairs of equal rank, the leftmost is merged first. Null or empty text produces no ids.
    Duplicate rows get identical results, empty input produces empty output, and existing columns
    with these names are overwritten.
    """
    get_encoder = cache_per_worker(docs.sparkSession, lambda: BlockEncoder(vocabulary))
    schema = "n_tokens bigint, token_ids binary"
    return with_computed_columns(
        docs, sanitize_text(), lambda texts: get_encoder().encode(texts), schema
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``. Null gives empty bytes; an unknown id fails the job."""
    ids = coalesce("token_ids", lit(b""))
    return with_computed_columns(
        encoded_df, ids, lambda block: [vocabulary.decode(block)], "decoded binary"
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in a single UDF, which needs only one Python worker."""
    get_encoder = cache_per_worker(docs.sparkSession, lambda: BlockEncoder(vocabulary))

    def encode_and_decode(texts: pa.Array) -> tuple:
        n_tokens, packed_ids = get_encoder().encode(texts)
        return n_tokens, packed_ids, get_encoder().vocabulary.decode(packed_ids)

    schema = "n_tokens bigint, token_ids binary, decoded binary"
    return with_computed_columns(docs, sanitize_text(), encode_and_decode, schema)
