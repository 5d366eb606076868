"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) over one shard of token ids.

There is one bit plane per id bit, most significant first. After each plane the ids are stably
partitioned by that bit, zeros before ones, so equal ids end up contiguous. Rank and select queries
map a position through these partitions without decoding the rest of the sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.blocks import lengths_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BIT_MASKS = np.array([(1 << n) - 1 for n in range(65)], np.uint64)

# Partition ids in batches of this size so that their indices fit in the CPU cache.
_ID_BATCH_SIZE = 2**15


class BitPlane:
    """A bit vector that stores the rank at the start of each 512-bit block (1/16 extra space)."""

    def __init__(self, bits: bytes, ranks: bytes) -> None:
        self.bits, self.ranks = bits, ranks
        self._blocks = np.frombuffer(bits, "<u8").reshape(-1, _BLOCK_WORDS)
        self._ones_before = np.frombuffer(ranks, "<u4").astype(np.int64)
        self.n_ones = int(self._ones_before[-1])

    @classmethod
    def of(cls, flags: np.ndarray) -> BitPlane:
        """Build a bit plane from a boolean array."""
        n_bytes = (len(flags) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        bits = np.packbits(flags, bitorder="little").tobytes().ljust(n_bytes, b"\0")
        popcounts = (
            np.bitwise_count(np.frombuffer(bits, "<u8"))
            .reshape(-1, _BLOCK_WORDS)
            .sum(axis=1)
        )
        return cls(bits, lengths_to_offsets(popcounts).astype("<u4").tobytes())

    def flags(self, length: int) -> np.ndarray:
        """Unpack the first ``length`` bits into a boolean array."""
        packed = np.frombuffer(self.bits, np.uint8)
        return np.unpackbits(packed, count=length, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return np.frombuffer(self.bits, np.uint8)[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        popcounts = np.bitwise_count(self._blocks[block_idx] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self._ones_before[block_idx] + popcounts

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th (0-based) occurrence of ``bit`` for each n in ``ranks``."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block_idx = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block_idx] if bit else ~self._blocks[block_idx]
        remaining = ranks - block_ranks[block_idx]
        row_idx = np.arange(len(ranks))

        popcounts = np.bitwise_count(words)
        cumulative_counts = np.cumsum(popcounts, axis=1, dtype=np.int16)
        word_idx = (cumulative_counts <= remaining[:, None]).sum(axis=1)
        remaining = remaining - (cumulative_counts - popcounts)[row_idx, word_idx]
        flags = np.unpackbits(
            words[row_idx, word_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        bit_offsets = (
            np.cumsum(flags, axis=1, dtype=np.int8) <= remaining[:, None]
        ).sum(axis=1)
        return _BLOCK_BITS * block_idx + 64 * word_idx + bit_offsets


class WaveletMatrix:
    """A packed sequence of ``length`` ids supporting access, count and search without decoding."""

    def __init__(self, length: int, planes: list[BitPlane]) -> None:
        self.length, self.planes = length, planes

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from ``ids``, with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids, planes = ids.astype(np.min_scalar_type(max_id)), []
        for shift in reversed(range(max_id.bit_length())):
            flags = ids & (1 << shift) != 0
            planes.append(BitPlane.of(flags))
            ids = np.concatenate(
                [
                    ids[batch].take(indices)
                    for batch, indices in _iter_stable_partition(flags)
                ]
            )
        return cls(len(ids), planes)

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting each plane's stable partition, last plane first."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            ids[self.length - plane.n_ones :] |= 1 << shift
            restored_ids = np.empty_like(ids)
            for batch, indices in _iter_stable_partition(plane.flags(self.length)):
                restored_ids[batch][indices], ids = (
                    ids[: len(indices)],
                    ids[len(indices) :],
                )
            ids = restored_ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = 2 * ids + bits
            positions = self._follow(plane, bits, positions)
        return ids

    def count(self, token_id: int) -> int:
        """Return the number of occurrences of ``token_id``."""
        start, stop = self._last_range(token_id)
        return int(stop - start)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        positions = np.arange(*self._last_range(token_id))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token_id >> shift & 1
            positions = plane.select(
                bit, positions - bit * (self.length - plane.n_ones)
            )
        return positions

    def _last_range(self, token_id: int) -> np.ndarray:
        """Return the ``[start, stop)`` range that holds ``token_id`` after the final partition."""
        bounds = np.array(
            [0, self.length if 0 <= token_id < 2 ** len(self.planes) else 0]
        )
        for level, plane in enumerate(self.planes, 1):
            bounds = self._follow(
                plane, token_id >> (len(self.planes) - level) & 1, bounds
            )
        return bounds

    def _follow(
        self, plane: BitPlane, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ranks = plane.rank(positions)
        return np.where(bits, self.length - plane.n_ones + ranks, positions - ranks)


def _iter_stable_partition(flags: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``(batch slice, indices within the batch)`` for all zeros, then for all ones."""
    for mask in (~flags, flags):
        for start in range(0, max(len(flags), 1), _ID_BATCH_SIZE):
            batch = slice(start, start + _ID_BATCH_SIZE)
            yield batch, mask[batch].nonzero()[0]
