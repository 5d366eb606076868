"""Hash the words and word shingles of a block of texts into arrays of 64-bit integers."""

import string

import numpy as np
import pyarrow as pa

from tallyhouse.llm.blocks import (
    lengths_to_offsets,
    concat_bytes,
    concat_ranges,
    offsets_to_slice_ids,
    sum_slices,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_byte_class_table(symbols: int) -> bytes:
    """Map each byte to a class: 0 for whitespace, 1 for alphanumeric or non-ASCII, else ``symbols``."""
    return bytes(
        (
            0
            if char in string.whitespace
            else 1 if char.isalnum() or not char.isascii() else symbols
        )
        for char in map(chr, range(256))
    )


# Byte class tables for splitting text. A word is a maximal run of bytes of the same nonzero class.
SPLIT_ON_WHITESPACE = _build_byte_class_table(symbols=1)
SPLIT_ON_WHITESPACE_AND_SYMBOLS = _build_byte_class_table(symbols=0)
SPLIT_SYMBOLS_AS_WORDS = _build_byte_class_table(symbols=2)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_word_spans(
    data: bytes, text_offsets: np.ndarray, class_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end offset, given the offsets of the texts in ``data``."""
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_idx = np.flatnonzero(byte_classes.take(boundaries[:-1]) != 0)
    return boundaries.take(word_idx), boundaries[1:].take(word_idx)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte chunks: the first chunk of every span, then the rest of longer spans."""
    uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def read_chunks(chunk_starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return uint64_windows[chunk_starts] & _LOW_BYTE_MASKS.take(n_bytes, mode="clip")

    lengths = ends - starts
    hashes = mix64(
        read_chunks(starts, lengths) + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_idx = np.flatnonzero(lengths > 8)
    tail_bounds = lengths_to_offsets((lengths[long_idx] - 1) // 8)
    span_idx = long_idx[offsets_to_slice_ids(tail_bounds)]
    offsets = 8 * concat_ranges(np.ones_like(long_idx), tail_bounds)
    tail_hashes = mix64(
        read_chunks(starts[span_idx] + offsets, lengths[span_idx] - offsets)
    )
    hashes[long_idx] += sum_slices(
        mix64(tail_hashes + hashes[span_idx] + offsets.astype(np.uint64)), tail_bounds
    )
    return hashes


class HashedWords:
    """Word hashes for a block of texts, computed after lowercasing ASCII letters.

    The hashes for text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, texts: pa.Array, class_table: bytes) -> None:
        data, text_offsets = concat_bytes(texts)
        self._data = data.lower()
        self._starts, self._ends = find_word_spans(data, text_offsets, class_table)
        self.bounds = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.bounds)
        self.hashes = hash_spans(self._data, self._starts, self._ends)

    def phrase(self, first: int, stop: int) -> str:
        """Return the words in the range ``[first, stop)``, joined by single spaces."""
        spans = zip(self._starts[first:stop].tolist(), self._ends[first:stop].tolist())
        return b" ".join(self._data[start:end] for start, end in spans).decode()

    def shingles(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and each text's offsets into them.

        Shingles never cross text boundaries. With ``keep_short``, a non-empty text with fewer than
        ``width`` words produces a single shingle.
        """
        hashes = self.hashes
        counts = np.maximum(self.counts - (width - 1), 0)
        for length in range(1, width):
            extended_hashes = hashes * _HASH_MULTIPLIER
            extended_hashes[:-length] += self.hashes[length:]
            if keep_short:
                is_short = (self.counts > 0) & (self.counts <= length)
                short_starts = self.bounds[:-1][is_short]
                extended_hashes[short_starts], counts[is_short] = (
                    hashes[short_starts],
                    1,
                )
            hashes = extended_hashes
        offsets = lengths_to_offsets(counts)
        return mix64(hashes.take(concat_ranges(self.bounds[:-1], offsets))), offsets
