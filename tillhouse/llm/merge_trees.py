"""Apply byte-pair encoding (BPE) merges, using a segment tree to select each merge.

The tree has one leaf per byte position in a piece, which packs the position together with the rank
of the token pair starting there. Each internal node stores the minimum of its children, so the
root identifies the leftmost lowest-rank pair. A merge updates three leaves: those of the two
merged tokens and of the preceding token. A piece of n bytes therefore takes O(n log n).

Tokens form a circular doubly linked list with at least one padding position, so piece boundaries
need no special handling. A token's id is its rank.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tillhouse.llm.arrays import ranges

NO_TOKEN = (1 << 24) - 1
"""Sentinel for a position where no token starts, and for the rank of an unmergeable pair."""

MIN_SIDE_BY_SIDE = 48
"""Minimum number of same-size trees for vectorization to outweigh NumPy's per-step overhead."""

MAX_LEAVES_PER_BATCH = 1 << 17


class PairRanks:
    """Lookup table from each mergeable token pair to the rank of the merged token."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._by_pair = {
            ranks[token[:split]] << 24 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self._by_pair), dtype=np.int64)
        self._ranks = np.array([*self._by_pair.values(), NO_TOKEN])

    def of_one(self, left: int, right: int) -> int:
        return self._by_pair.get(left << 24 | right, NO_TOKEN)

    def of_many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 24 | right)]


def merge_pieces(
    tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ranks: PairRanks
) -> None:
    """Apply BPE merges in place to the pieces of ``tokens`` given by ``starts`` and ``sizes``.

    A merged token is stored at its first byte's position; its other positions get ``NO_TOKEN``.
    """
    heights = np.frexp(sizes)[1]
    for height in np.unique(heights).tolist():
        width = 1 << height
        piece_ids = np.flatnonzero(heights == height)
        batch_size = max(1, MAX_LEAVES_PER_BATCH // width)
        for batch in np.split(piece_ids, range(batch_size, len(piece_ids), batch_size)):
            positions = ranges(starts[batch], sizes[batch])
            leaves = ranges(width * np.arange(len(batch)), sizes[batch])
            padded = np.full(len(batch) * width, NO_TOKEN)
            padded[leaves] = tokens[positions]
            if len(batch) >= MIN_SIDE_BY_SIDE:
                _merge_vectorized(padded, height, ranks)
            else:
                for piece in padded.reshape(-1, width):
                    piece[:] = _merge_single_piece(piece.tolist(), height, ranks)
            tokens[positions] = padded[leaves]


def _merge_single_piece(tokens: list[int], height: int, ranks: PairRanks) -> list[int]:
    width = 1 << height
    next_pos = [*range(1, width), 0]
    prev_pos = [width - 1, *range(width - 1)]

    def encode_leaf(position: int) -> int:
        return (
            ranks.of_one(tokens[position], tokens[next_pos[position]]) << height
            | position
        )

    tree = [0] * width + [encode_leaf(position) for position in range(width)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while (rank := tree[1] >> height) != NO_TOKEN:
        left = tree[1] & (width - 1)
        right = next_pos[left]
        tokens[left], tokens[right] = rank, NO_TOKEN
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[right]] = left
        for position in (prev_pos[left], left, right):
            node = width + position
            tree[node] = encode_leaf(position)
            while node > 1 and tree[node >> 1] != (
                minimum := min(tree[node], tree[node ^ 1])
            ):
                node >>= 1
                tree[node] = minimum
    return tokens


def _merge_vectorized(tokens: np.ndarray, height: int, ranks: PairRanks) -> None:
    """Merge many equal-width pieces in place, applying one merge per piece at each step.

    ``levels[0]`` holds the leaves of all trees and ``levels[height]`` their roots.
    """
    positions = np.arange(len(tokens))
    next_pos = np.roll(positions.reshape(-1, 1 << height), -1, axis=1).ravel()
    prev_pos = np.roll(positions.reshape(-1, 1 << height), 1, axis=1).ravel()

    def encode_leaves(indexes: np.ndarray) -> np.ndarray:
        return ranks.of_many(tokens[indexes], tokens[next_pos[indexes]]) << 32 | indexes

    levels = [encode_leaves(positions)]
    for _ in range(height):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

    roots = levels[height]
    while len(best_pairs := roots[roots >> 32 != NO_TOKEN]):
        left = best_pairs & 0xFFFFFFFF
        right = next_pos[left]
        tokens[left], tokens[right] = best_pairs >> 32, NO_TOKEN
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[right]] = left
        nodes = np.concatenate((prev_pos[left], left, right))
        levels[0][nodes] = values = encode_leaves(nodes)
        for child_level, parent_level in zip(levels, levels[1:]):
            values = np.minimum(values, child_level[nodes ^ 1])
            nodes >>= 1
            parent_level[nodes] = values
