"""Partition-based signatures for an exact Jaccard similarity join.

Implements the scheme of Deng, Li, Wen and Feng (2015). Two similar sets differ in at most ``h``
tokens. The token universe is hash-partitioned into segments, and each set allocates ``h + 1``
probes across its segments, one or two per probed segment. The first probe finds sets with an
identical segment, and the second finds sets whose segment has one token more or fewer. By the
pigeonhole principle, every similar set is found by at least one probe.

The number of segments depends on set size, so sizes are grouped into bands. Each pair is matched
in the band of its smaller set.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.words import SPLIT_ON_WHITESPACE, HashedWords, mix64

_BAND_RATIO = Fraction(3, 2)

# Allocate more segments than probes so that a set can skip its empty and high-frequency segments.
_SEGMENTS_PER_PROBE = 1.15


class Band(NamedTuple):
    """Segment and probe counts for a set within one size band."""

    band: int
    n_segments: int
    n_probes: int


class SimilarityScheme:
    """Signature scheme for matching ``width``-word shingle sets at Jaccard >= ``threshold``."""

    def __init__(self, width: int, threshold: float) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]"
            )
        self.width = width
        self.threshold = Fraction(str(threshold))
        self._above, self._below = self.threshold.as_integer_ratio()
        self._salts: dict[int, np.ndarray] = {}
        self._tops = [4]
        while self._tops[-1] < 2**31:
            self._tops.append(
                math.ceil(self._tops[-1] * max(_BAND_RATIO, 1 / self.threshold))
            )

    def is_similar(self, n_shared: int, size_sum: int) -> bool:
        """Check if two sets meet the threshold, given their intersection size and summed sizes."""
        return self._below * n_shared >= self._above * (size_sum - n_shared)

    def token_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct shingle hashes of each text in ascending order."""
        tokens, offsets = HashedWords(texts, SPLIT_ON_WHITESPACE).shingles(
            self.width, keep_short=True
        )
        spans = list(pairwise(offsets.tolist()))
        for start, stop in spans:
            tokens[start:stop].sort()
        is_first = np.ones(len(tokens) + 1, bool)
        is_first[1:-1] = tokens[1:] != tokens[:-1]
        is_first[offsets] = True
        return (tokens[start:stop][is_first[start:stop]] for start, stop in spans)

    def bands(self, size: int) -> list[Band]:
        """Return the band for a set size, plus the band below if it could contain a match."""
        if not size:
            return []
        band_idx = bisect_left(self._tops, size)
        bands = [self._band(band_idx, size, self._largest_partner(size))]
        if band_idx and size <= self._largest_partner(self._tops[band_idx - 1]):
            bands.append(self._band(band_idx - 1, size, self._tops[band_idx - 1]))
        return bands

    def signatures(self, tokens: np.ndarray, band: Band) -> np.ndarray:
        """Return one signature per segment, hashing the segment's position and its tokens."""
        if band.band not in self._salts:
            segment_keys = np.arange(band.n_segments, dtype=np.uint64) + (
                (band.band + 1) << 40
            )
            self._salts[band.band] = mix64(segment_keys)
        signatures = self._salts[band.band].copy()
        np.add.at(signatures, _assign_segments(tokens, band), tokens)
        return signatures

    def neighbourhood(self, tokens: np.ndarray, band: Band) -> tuple[np.ndarray, ...]:
        """Return the signatures of all full segments and their single-token deletion variants.

        The result is the parallel arrays ``(segment, signature, is_reduced, is_empty)``.
        """
        full_signatures = self.signatures(tokens, band)
        token_segments = _assign_segments(tokens, band)
        segments = np.concatenate([np.arange(band.n_segments), token_segments])
        signatures = np.concatenate(
            [full_signatures, full_signatures[token_segments] - tokens]
        )
        is_reduced = np.arange(len(segments)) >= band.n_segments
        is_empty = signatures == self._salts[band.band][segments]
        return segments, signatures.view(np.int64), is_reduced, is_empty

    def _largest_partner(self, size: int) -> int:
        return size * self._below // self._above

    def _n_probes(self, size: int, other_size: int) -> int:
        """Return the maximum symmetric difference between similar sets of these sizes, plus one."""
        return (size + other_size) * (self._below - self._above) // (
            self._below + self._above
        ) + 1

    def _band(self, band_idx: int, size: int, max_other_size: int) -> Band:
        upper_bound = self._tops[band_idx]
        max_probes = self._n_probes(upper_bound, self._largest_partner(upper_bound))
        n_segments = math.ceil(_SEGMENTS_PER_PROBE * max_probes) + 1
        return Band(band_idx, n_segments, self._n_probes(size, max_other_size))


def _assign_segments(tokens: np.ndarray, band: Band) -> np.ndarray:
    return ((tokens >> 32) * band.n_segments >> 32).view(np.int64)
