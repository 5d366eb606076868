"""Byte-pair encoding (BPE) merges backed by a segment tree.

Each byte position in a piece has a leaf storing the rank of the pair that starts there, with the
position as a tie-breaker. Each internal node stores the minimum of its children, so the root is the
leftmost pair with the lowest rank. A merge updates three leaves: the merged token, the removed
token and the nearest remaining token on the left. Encoding an n-byte piece is therefore O(n log n).
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from tallyhouse.llm.blocks import lengths_to_offsets

# Each node is packed as rank * 2**32 + position.
_POSITION_MASK = 2**32 - 1
_NO_RANK = 2**30
_NO_PAIR = _NO_RANK << 32
_REMOVED = -1

# Pieces are merged in batches using trees of these widths. Longer pieces are too rare to batch.
_TREE_WIDTHS = (4, 8, 16, 32, 64)
_LEAF_BATCH_SIZE = 2**16


class BpeMerger:
    """Encodes pieces of text as token ids, using a vocabulary where a token's rank is its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.array(list(pair_ranks), np.int64))
        self._pair_ranks = np.array([*pair_ranks.values(), _NO_RANK])

    def encode(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty pieces, returning concatenated token ids and per-piece offsets."""
        data = b"".join(pieces)
        offsets = lengths_to_offsets(list(map(len, pieces)))
        starts, lengths = offsets[:-1], np.diff(offsets)
        byte_ids = self._byte_ids[np.frombuffer(data, np.uint8)]

        # Store each id at its token's first byte. Pieces already in the vocabulary skip merging.
        ids = np.full(len(data), _REMOVED)
        ids[starts] = [self._ranks.get(piece, _REMOVED) for piece in pieces]
        buckets = np.where(
            ids[starts] == _REMOVED, np.searchsorted(_TREE_WIDTHS, lengths, "right"), -1
        )
        for bucket, width in enumerate(_TREE_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            batch_size = _LEAF_BATCH_SIZE // width
            for batch_start in range(0, len(piece_indices), batch_size):
                batch = piece_indices[batch_start : batch_start + batch_size, None]
                is_byte = np.arange(width) < lengths[batch]
                positions = (starts[batch] + np.arange(width))[is_byte]
                tokens = np.full(is_byte.shape, _REMOVED)
                tokens[is_byte] = byte_ids[positions]
                ids[positions] = self.merge_many(tokens)[is_byte]
        for piece_idx in np.flatnonzero(buckets == len(_TREE_WIDTHS)):
            ids[offsets[piece_idx] : offsets[piece_idx + 1]] = self.merge_one(
                pieces[piece_idx]
            )

        is_token_start = ids != _REMOVED
        return ids[is_token_start], lengths_to_offsets(is_token_start)[offsets]

    def merge_one(self, piece: bytes) -> list[int]:
        """Merge a piece of any length, returning the token id starting at each byte, or -1."""
        n = len(piece)
        tokens = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        next_pos = list(range(1, n + 2))
        prev_pos = list(range(-1, n))
        tree = [_NO_PAIR] * (2 * n)

        def update_leaf(position: int) -> None:
            value = _NO_PAIR
            if tokens[position] != _REMOVED and next_pos[position] < n:
                pair = piece[position : next_pos[next_pos[position]]]
                value = self._ranks.get(pair, _NO_RANK) << 32 | position
            node = n + position
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1

        for position in range(n):
            update_leaf(position)
        while tree[1] < _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            tokens[left], tokens[right] = tree[1] >> 32, _REMOVED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (right, left, max(prev_pos[left], 0)):
                update_leaf(position)
        return tokens

    def merge_many(self, rows: np.ndarray) -> np.ndarray:
        """Vectorised :meth:`merge_one` that applies one merge per row in each iteration.

        Each row holds byte ids and must end with at least one -1 as padding.
        """
        n_rows, width = rows.shape
        tokens = rows.ravel()
        positions = np.arange(len(tokens))
        # Trailing padding prevents pairs from crossing row boundaries.
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)

        def compute_leaves(indices: np.ndarray) -> np.ndarray:
            pair_indices = self._pairs.get_indexer(
                tokens[indices] << 32 | tokens[next_pos[indices]]
            )
            return self._pair_ranks[pair_indices] << 32 | indices

        # All trees share one array per level. Node i of level k covers positions from i * 2**k.
        levels = [compute_leaves(positions)]
        while len(levels[-1]) > n_rows:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        while len(roots := levels[-1][levels[-1] < _NO_PAIR]):
            left = roots & _POSITION_MASK
            right = next_pos[left]
            tokens[left], tokens[right] = roots >> 32, _REMOVED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            nodes = np.concatenate([right, left, prev_pos[left]])
            levels[0][nodes] = compute_leaves(nodes)
            for children, parents in zip(levels, levels[1:]):
                min_values = np.minimum(children[nodes], children[nodes ^ 1])
                nodes >>= 1
                parents[nodes] = min_values
        return tokens.reshape(n_rows, width)
