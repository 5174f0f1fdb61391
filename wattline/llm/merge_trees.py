"""Byte-pair merging with a segment tree over the byte positions of each piece of text.

Each leaf packs the rank of the pair starting at its position into the high bits and the position
into the low bits. Internal nodes store the minimum of their children, so the root is the leftmost
pair with the lowest rank. Active positions form a doubly linked list. A merge updates three leaves
(the merged token, the removed right token and the left neighbour), so a piece of n bytes costs
O(n log n) even for repetitive input.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from wattline.llm.workers import flatten_binary_array

# Sentinel for an empty position or a pair that can't be merged. Sorts after every rank.
_NO_TOKEN = 1 << 30
_LEAF_BITS = 32
_LEAF_MASK = (1 << _LEAF_BITS) - 1
_FINISHED = _NO_TOKEN << _LEAF_BITS

_LEAVES_PER_BATCH = 1 << 16
_MIN_VECTORIZED_ROWS = 32


class PairRanks:
    """Lookup table from a pair of adjacent tokens to the rank of their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._by_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self._by_pair), dtype=np.int64)
        self._ranks = np.array([*self._by_pair.values(), _NO_TOKEN])

    def of_one(self, left: int, right: int) -> int:
        return self._by_pair.get(left << 32 | right, _NO_TOKEN)

    def of_many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]


def merge_pieces(pieces: pa.Array, ranks: PairRanks) -> pa.Array:
    """Encode each byte string as a list of token ids by applying byte-pair merges."""
    data, offsets = flatten_binary_array(pieces)
    lengths = np.diff(offsets)
    tokens = ranks.of_byte[data]
    heights = np.frexp(lengths)[1]
    for height in np.unique(heights).tolist():
        piece_indices = np.flatnonzero(heights == height)
        columns = np.arange(1 << height)
        batch_size = max(1, _LEAVES_PER_BATCH >> height)
        for batch in np.split(
            piece_indices, range(batch_size, len(piece_indices), batch_size)
        ):
            is_valid = columns < lengths[batch, None]
            positions = (offsets[batch, None] + columns)[is_valid]
            leaves = np.full(is_valid.shape, _NO_TOKEN)
            leaves[is_valid] = tokens[positions]
            tokens[positions] = _merge_rows(leaves, height, ranks)[is_valid]
    active_positions = np.flatnonzero(tokens != _NO_TOKEN)
    token_offsets = np.searchsorted(active_positions, offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        token_offsets, tokens[active_positions].astype(np.int32)
    )


def _merge_rows(leaves: np.ndarray, height: int, ranks: PairRanks) -> np.ndarray:
    """Merge each row of tokens, leaving ``_NO_TOKEN`` in the positions of removed tokens.

    Each row ends in at least one ``_NO_TOKEN``, which makes its linked list circular. Large
    batches are vectorized across rows; small batches are faster one row at a time.
    """
    num_rows, width = leaves.shape
    nodes = np.arange(num_rows * 2 * width).reshape(num_rows, 2 * width)
    tokens = np.hstack([leaves, leaves])
    next_indices = nodes + 1
    prev_indices = nodes - 1
    prev_indices[:, width] = nodes[:, -1]

    tree = np.empty_like(nodes)
    pair_ranks = ranks.of_many(leaves.ravel(), np.roll(leaves, -1, axis=1).ravel())
    tree[:, width:] = pair_ranks.reshape(leaves.shape) << _LEAF_BITS | nodes[:, width:]
    for level in reversed(range(height)):
        children = tree[:, 2 << level : 4 << level]
        tree[:, 1 << level : 2 << level] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )

    arrays = [array.ravel() for array in (tree, tokens, next_indices, prev_indices)]
    roots = nodes[:, 1]
    if num_rows >= _MIN_VECTORIZED_ROWS:
        merge = _make_merge_step(*arrays, height, np.minimum, ranks.of_many)
        while (roots := roots[tree.take(roots) < _FINISHED]).size:
            merge(tree.take(roots))
    else:
        views = [memoryview(array) for array in arrays]
        merge = _make_merge_step(*views, height, min, ranks.of_one)
        for root in roots.tolist():
            while (best_pair := views[0][root]) < _FINISHED:
                merge(best_pair)
    return tokens[:, width:]


def _make_merge_step(
    tree,
    tokens,
    next_indices,
    prev_indices,
    height: int,
    min_fn: Callable,
    rank_fn: Callable,
) -> Callable:
    """Return a merge function that takes one root value, or an array of distinct roots' values."""

    def update(leaf, rank) -> None:
        node = leaf & ((2 << height) - 1)
        row_offset = leaf - node
        tree[leaf] = value = rank << _LEAF_BITS | leaf
        for _ in range(height):
            value = min_fn(value, tree[leaf ^ 1])
            node = node >> 1
            leaf = row_offset + node
            tree[leaf] = value

    def merge(best_pair) -> None:
        left_pos = best_pair & _LEAF_MASK
        token = best_pair >> _LEAF_BITS
        prev_pos = prev_indices[left_pos]
        right_pos = next_indices[left_pos]
        next_pos = next_indices[right_pos]
        tokens[left_pos], tokens[right_pos] = token, _NO_TOKEN
        next_indices[left_pos], prev_indices[next_pos] = next_pos, left_pos
        update(right_pos, _NO_TOKEN)
        update(left_pos, rank_fn(token, tokens[next_pos]))
        update(prev_pos, rank_fn(tokens[prev_pos], token))

    return merge
