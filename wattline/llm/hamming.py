"""Sliding-window SimHash fingerprints and an index for Hamming radius search."""

from collections.abc import Iterator, Sequence

import numpy as np

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


def window_fingerprints(
    features: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """For each window size, yield the SimHash of every sliding window over the 64-bit features.

    The 64 vote counters are packed into machine words. Their prefix sums overflow into adjacent
    counters, but the differences are exact because a single window's votes fit in a counter.
    """
    counter_dtype = np.min_scalar_type(max(window_sizes))
    bits = np.unpackbits(features.view(np.uint8), bitorder="little").astype(
        counter_dtype, copy=False
    )
    packed = bits.reshape(-1, 64).view(np.uint64)
    prefix_sums = np.zeros((len(features) + 1, packed.shape[1]), np.uint64)
    np.cumsum(packed, axis=0, out=prefix_sums[1:])
    votes = np.empty_like(prefix_sums)
    is_set = np.empty((len(prefix_sums), 64), bool)
    for size in window_sizes:
        num_windows = max(len(prefix_sums) - size, 0)
        np.subtract(
            prefix_sums[size:], prefix_sums[:num_windows], out=votes[:num_windows]
        )
        np.greater(
            votes[:num_windows].view(counter_dtype), size // 2, out=is_set[:num_windows]
        )
        yield np.packbits(is_set[:num_windows], bitorder="little").view(np.uint64)


class HammingIndex:
    """Multi-index hashing over 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within ``radius`` bits are within ``radius // 4`` bits in at least one of their
    four blocks. Each entry is indexed under every block value within that distance of its own, so
    four table lookups find all matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            starts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append((counts > 0, starts, entries))

    def search(self, queries: np.ndarray) -> set[tuple[int, int, int]]:
        """Return (query index, entry index, Hamming distance) for all pairs within the radius."""
        matches = set()
        for block, (occupied, starts, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(occupied.take(block))
            keys = block.take(hits).astype(np.intp)
            ends = starts.take(keys + 1)
            counts = ends - starts.take(keys)
            query_indices = np.repeat(hits, counts)
            table_offsets = np.repeat(ends - np.cumsum(counts), counts) + np.arange(
                len(query_indices)
            )
            entry_indices = entries.take(table_offsets)
            distances = np.bitwise_count(
                queries.take(query_indices) ^ self._fingerprints.take(entry_indices)
            )
            within_radius = np.flatnonzero(distances <= self._radius)
            if within_radius.size:
                matches.update(
                    zip(
                        *(
                            column[within_radius].tolist()
                            for column in (query_indices, entry_indices, distances)
                        )
                    )
                )
        return matches


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T.copy()
