"""Cache token ids per piece of text, since most words in a corpus occur many times."""

from collections.abc import Callable

import numpy as np

from tallyhouse.llm.blocks import lengths_to_offsets, concat_ranges
from tallyhouse.llm.words import hash_spans

# Each array takes 32 MB. The cache is direct-mapped, so a slot collision evicts the existing entry.
N_SLOTS = 2**21
N_IDS = 2**23


class PieceCache:
    """Token id cache, keyed by 64-bit piece hash, that calls ``encode_fn`` only for cache misses.

    ``encode_fn`` must return the concatenated token ids of its pieces and the per-piece offsets.
    """

    def __init__(
        self, encode_fn: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    ) -> None:
        self._encode = encode_fn
        self._clear()

    def encode(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the given spans of ``data``, returning concatenated ids and per-span offsets."""
        if self._n_used >= N_IDS:
            self._clear()
        hashes = hash_spans(data, starts, ends).view(np.int64)
        cached_hashes, locations = self._slots.take(hashes & (N_SLOTS - 1), axis=0).T
        misses = np.flatnonzero(cached_hashes != hashes)

        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        spans = zip(
            starts[misses[first_idx]].tolist(), ends[misses[first_idx]].tolist()
        )
        new_locations = self._keep(
            *self._encode([data[start:end] for start, end in spans])
        )
        self._slots[new_hashes & (N_SLOTS - 1)] = np.column_stack(
            [new_hashes, new_locations]
        )
        locations[misses] = new_locations[inverse]

        offsets = lengths_to_offsets(locations & 0xFFFFFFFF)
        return self._ids.take(concat_ranges(locations >> 32, offsets)), offsets

    def _clear(self) -> None:
        self._slots = np.zeros((N_SLOTS, 2), np.int64)
        self._ids, self._n_used = np.empty(N_IDS, np.uint32), 0

    def _keep(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Append ids to the buffer and return each piece's location as start * 2**32 + length."""
        start, self._n_used = self._n_used, self._n_used + len(ids)
        if self._n_used > len(self._ids):
            self._ids = np.resize(self._ids, self._n_used)
        self._ids[start : self._n_used] = ids
        return (start + offsets[:-1]) << 32 | np.diff(offsets)
