"""Store the token ids of a corpus as one wavelet matrix per shard.

Each shard is a single-row, Zstandard-compressed Parquet file holding the bit planes, their rank
directories and the document boundaries. Spark commits the files, so a failed task leaves no partial
output. Tokens can be read, counted and located without decoding a shard, and each shard is
processed independently.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from tallyhouse.functions.numbers import build_array_literal
from tallyhouse.llm.blocks import (
    lengths_to_offsets,
    concat_bytes,
    map_blocks,
    pack_uint32_slices,
    cache_per_worker,
)
from tallyhouse.llm.corpus import sanitize_text
from tallyhouse.llm.piece_cache import PieceCache
from tallyhouse.llm.wavelet import BitPlane, WaveletMatrix
from tallyhouse.llm.words import SPLIT_ON_WHITESPACE, find_word_spans

# `part` is the write task's partition id. Each partition stores a range of documents in
# consecutive shards.
_SHARD_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, "
    "doc_lengths array<bigint>, n_planes int, bits binary, ranks binary"
)

# Latin-1 letters, and a pattern matching a word of them with an optional trailing period or comma.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([.,]?)")
_TOKENIZER_PROBE_TEXT = (
    f" Two  words,\tthen\r\n1 2 . . more.\x0b's\x0c{_LETTERS}, {' '.join(_LETTERS)}"
)
_IS_ASCII_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
_IS_PERIOD_OR_COMMA = np.array([code in b".," for code in range(256)])


@dataclass(frozen=True)
class Shard:
    """A loaded shard file. ``start`` is the number of tokens in all preceding shards."""

    start: int
    doc_ids: pa.Array
    doc_bounds: np.ndarray
    tokens: WaveletMatrix


def write_shards(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**21,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids in ``doc_id`` order.

    ``tokenizer_file`` must be in the ``tokenizers`` library format, and ``path`` must not exist.
    A shard is closed at the first document boundary where it has at least ``shard_tokens`` ids.

    A null or empty text produces only the end id. Rows with duplicate ids are all written, sorted
    by text, and null ids come first. Other columns are ignored. An empty DataFrame produces a
    directory with no shards.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    get_encoder = cache_per_worker(
        docs_df.sparkSession, lambda: _Encoder(tokenizer, end_id)
    )

    def build_shards(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encode = get_encoder().encode
        encoded_blocks = (
            (block["doc_id"].to_pylist(), *encode(block["text"])) for block in blocks
        )
        start = 0
        for doc_ids, token_ids, lengths in _group_into_shards(
            encoded_blocks, shard_tokens
        ):
            planes = WaveletMatrix.of(token_ids).planes
            location = (TaskContext.get().partitionId(), start, len(token_ids))
            bits = b"".join(p.bits for p in planes)
            ranks = b"".join(p.ranks for p in planes)
            row = (*location, doc_ids, lengths, len(planes), bits, ranks)
            yield [[value] for value in row]
            start += len(token_ids)

    texts_df = docs_df.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    writer = map_blocks(sorted_df, build_shards, _SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    writer.option("parquet.enable.dictionary", False).parquet(path, compression="zstd")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, token_ids)`` for each stored document.

    ``start`` is the number of tokens in all preceding documents. ``token_ids`` holds little-endian
    unsigned 32-bit integers, including the end id.
    """

    def decode_documents(shard: Shard) -> tuple:
        offsets = shard.doc_bounds
        packed_ids = pack_uint32_slices(shard.tokens.decode(), offsets)
        return shard.doc_ids, shard.start + offsets[:-1], np.diff(offsets), packed_ids

    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return _map_shards(spark, path, decode_documents, schema)


def count_tokens(spark: SparkSession, path: str, token_ids: Sequence[int]) -> DataFrame:
    """Return ``(token_id, n_occurrences)`` for each given id, summed across all shards."""
    unique_ids = sorted(set(token_ids))

    def count_in_shard(shard: Shard) -> tuple:
        return unique_ids, [shard.tokens.count(token_id) for token_id in unique_ids]

    shard_counts_df = _map_shards(
        spark, path, count_in_shard, "token_id bigint, n bigint"
    )
    return shard_counts_df.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))


def find_token(spark: SparkSession, path: str, token_id: int) -> DataFrame:
    """Return ``(position, doc_id, offset)`` for each occurrence of ``token_id``.

    ``position`` is relative to the corpus and ``offset`` is relative to the document.
    """

    def find_in_shard(shard: Shard) -> tuple:
        positions = shard.tokens.occurrences(token_id)
        doc_idx = np.searchsorted(shard.doc_bounds, positions, "right") - 1
        return (
            shard.start + positions,
            shard.doc_ids.take(doc_idx),
            positions - shard.doc_bounds[doc_idx],
        )

    return _map_shards(
        spark, path, find_in_shard, "position bigint, doc_id bigint, offset bigint"
    )


def get_tokens_at(
    spark: SparkSession, path: str, positions: Sequence[int]
) -> DataFrame:
    """Return ``(position, token_id)`` for the given positions, skipping any out of range."""
    unique_positions = np.unique(np.array(positions, np.int64))

    def lookup_tokens(shard: Shard) -> tuple:
        lo, hi = np.searchsorted(
            unique_positions, [shard.start, shard.start + shard.tokens.length]
        )
        return unique_positions[lo:hi], shard.tokens.access(
            unique_positions[lo:hi] - shard.start
        )

    return _map_shards(spark, path, lookup_tokens, "position bigint, token_id bigint")


def _map_shards(
    spark: SparkSession, path: str, shard_fn: Callable[[Shard], Sequence], schema: str
) -> DataFrame:
    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(path)
    # Safe to collect: there is only one row per write task.
    part_sizes = dict(shards_df.groupBy("part").agg(F.sum("n_tokens")).collect())
    part_offsets = accumulate(
        (part_sizes.get(part, 0) for part in range(max(part_sizes, default=0))),
        initial=0,
    )
    start = build_array_literal(part_offsets, LongType())[col("part")] + col(
        "start_in_part"
    )

    def process_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (shard_fn(_open(row)) for block in blocks for row in block.to_pylist())

    return map_blocks(
        shards_df.withColumn("start", start), process_blocks, schema, sized_by="bits"
    )


def _open(row: dict) -> Shard:
    bits, ranks = (
        np.frombuffer(packed, np.uint8).reshape(row["n_planes"], -1)
        for packed in (row["bits"], row["ranks"])
    )
    planes = [
        BitPlane(plane.tobytes(), counts.tobytes())
        for plane, counts in zip(bits, ranks)
    ]
    doc_ids = pa.array(row["doc_ids"], pa.int64())
    tokens = WaveletMatrix(row["n_tokens"], planes)
    return Shard(row["start"], doc_ids, lengths_to_offsets(row["doc_lengths"]), tokens)


def _group_into_shards(
    encoded_blocks: Iterator[tuple], shard_tokens: int
) -> Iterator[tuple]:
    """Regroup blocks of ``(doc_ids, token_ids, lengths)`` into shards of whole documents."""
    doc_ids, doc_tokens, n_tokens = [], [], 0
    for block_doc_ids, token_ids, lengths in encoded_blocks:
        for doc_id, (start, stop) in zip(
            block_doc_ids, pairwise(lengths_to_offsets(lengths).tolist())
        ):
            doc_ids.append(doc_id)
            doc_tokens.append(token_ids[start:stop])
            n_tokens += stop - start
            if n_tokens >= shard_tokens:
                yield doc_ids, np.concatenate(doc_tokens), list(map(len, doc_tokens))
                doc_ids, doc_tokens, n_tokens = [], [], 0
    if doc_tokens:
        yield doc_ids, np.concatenate(doc_tokens), list(map(len, doc_tokens))


class _Encoder:
    """Tokenize blocks of texts, using a word-level fast path where possible.

    If the tokenizer discards whitespace, words can be encoded individually and cached, with the
    same cache entry serving a word at the start or end of a sentence. Most words can also skip
    normalization and pre-tokenization, which cost more than the model itself. The fast path is
    enabled only if it matches the tokenizer's output on a probe text.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        self._tokenizer, self._end_id = tokenizer, end_id
        self._tokenize, self._cache = tokenizer.model.tokenize, PieceCache(
            self._encode_new
        )
        self._spelling = {ord(char): self._as_model_input(char) for char in _LETTERS}
        self._stop_ids = {punct: self._ids(punct) for punct in ".,"}
        self._by_word = self._encode_words(pa.array([_TOKENIZER_PROBE_TEXT]))[
            0
        ].tolist() == self._ids(_TOKENIZER_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with the end id after each text, and the count per text."""
        ids, offsets = (
            self._encode_words(texts) if self._by_word else self._encode_texts(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _as_model_input(self, char: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(char) if normalizer else char
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_with_offsets([self._ids(text) for text in texts.to_pylist()])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = concat_bytes(texts)
        data, starts, ends = _normalize_words(
            data, *find_word_spans(data, text_offsets, SPLIT_ON_WHITESPACE)
        )
        ids, word_offsets = self._cache.encode(data, starts, ends)
        return ids, word_offsets[np.searchsorted(starts, text_offsets)]

    def _encode_new(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_with_offsets([self._word_ids(word.decode()) for word in words])

    def _word_ids(self, word: str) -> list[int]:
        if not (match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return self._ids(word)
        ids = [token.id for token in self._tokenize(match[1].translate(self._spelling))]
        return ids + self._stop_ids[match[2]] if match[2] else ids


def _normalize_words(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Lowercase each word's first letter and split a trailing period or comma into its own word.

    Both apply only next to an ASCII letter, so accents and other combining marks are unaffected.
    """
    codes = np.frombuffer(data, np.uint8).copy()
    multibyte_idx = np.flatnonzero(ends - starts > 1)
    first_pos = starts[multibyte_idx]
    last_pos = ends[multibyte_idx] - 1
    first_bytes = codes[first_pos]
    upper_pos = first_pos[(first_bytes >= ord("A")) & (first_bytes <= ord("Z"))]
    codes[upper_pos[_IS_ASCII_LETTER[codes[upper_pos + 1]]]] += ord("a") - ord("A")

    punct_idx = np.flatnonzero(_IS_PERIOD_OR_COMMA.take(codes[last_pos]))
    punct_idx = punct_idx[_IS_ASCII_LETTER[codes[last_pos[punct_idx] - 1]]]
    word_idx = multibyte_idx[punct_idx]
    split_pos = last_pos[punct_idx]
    return (
        codes.tobytes(),
        np.insert(starts, word_idx + 1, split_pos),
        np.insert(ends, word_idx, split_pos),
    )


def _flatten_with_offsets(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), lengths_to_offsets(
        list(map(len, id_lists))
    )
