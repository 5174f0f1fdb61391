"""Detect benchmark items in documents to keep test data out of the training set.

A document matches an item if an item-sized window contains enough of its weighted shingles,
ignoring case, punctuation and whitespace. Each item is indexed by enough of its rarest shingles
that a window with none of them can't reach the threshold (prefix filtering). Candidate documents
are compared with the item at every word offset, so no match is missed, wherever the edits occur.

The search is map-only: document texts and windows are never shuffled. The benchmark is broadcast
in blocks of bounded size, with one pass over the documents per block.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from wattline.llm.frames import create_literal_df, exclude_by_ids
from wattline.llm.hamming import window_fingerprints
from wattline.llm.words import mix64, word_ids
from wattline.llm.workers import apply_text_udf, utf8
from wattline.operators.lookup import LookupTable
from wattline.session import checkpointed

_FILTER_BITS = 22
_SHINGLE_BASE = 0x9E3779B97F4A7C15
# Differences in normalized weight below this value may be floating-point rounding errors.
_FLOAT_TOLERANCE = 1e-10
_MATCH_SCHEMA = (
    "doc_id long, item_id long, similarity double, word_offset long, distance long"
)


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and search settings for benchmark items.

    Similarity is the fraction of the item's shingle weight found in the window, counting repeats.
    A shingle shared by n items has weight 1/n, which down-weights boilerplate instructions.

    A benchmark block ends once it reaches ``block_words`` words, which bounds its index size.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    block_words: int = 250_000


class BenchmarkItem(NamedTuple):
    item_id: int | None
    words: np.ndarray
    shingle_weights: np.ndarray


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the best match, if any, of each benchmark item (``item_id``, ``text``) in each row.

    The columns are ``doc_id``, ``item_id``, ``similarity``, the ``word_offset`` of the first best
    window, and the Hamming ``distance`` between its SimHash and the item's. A text shorter than an
    item is compared as a whole. Items and texts never match if they are null, a single word or
    shorter than a shingle. Benchmark items are deduplicated.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), utf8("text").alias("text"))
    blocks = _iter_item_blocks(
        _compute_item_weights(benchmark, config.shingle_words), config.block_words
    )
    indexes = (
        spark.sparkContext.broadcast(ItemIndex(block, config)) for block in blocks
    )
    block_matches = (
        texts.mapInArrow(partial(_match_partition, index=index), _MATCH_SCHEMA)
        for index in indexes
    )
    return reduce(
        DataFrame.union, block_matches, create_literal_df(spark, [], _MATCH_SCHEMA)
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``contaminated``, sorted matching ``item_ids`` and max ``similarity`` per ``doc_id``.

    Rows with the same id, including null, are treated as one document.
    """
    matches = find_benchmark_matches(docs, benchmark, config)
    return (
        matches.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (F.count("similarity") > 0).alias("contaminated"),
            sort_array(collect_set("item_id")).alias("item_ids"),
            coalesce(F.max("similarity"), lit(0.0)).alias("similarity"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match a benchmark item, including all rows with the same ``doc_id``."""
    return exclude_by_ids(docs, find_benchmark_matches(docs, benchmark, config))


class ItemIndex:
    """Inverted index over a block of items. Every match contains at least one indexed shingle."""

    def __init__(self, items: Sequence[BenchmarkItem], config: MatchConfig) -> None:
        self._items, self._matching = list(items), config
        self._bags = [_ShingleBag(item, config.shingle_words) for item in items]
        keys = [bag.keys(config.min_similarity) for bag in self._bags]
        item_indices = np.repeat(np.arange(len(keys)), list(map(len, keys)))
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = item_indices[order]
        self._may_be_key = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_key[keys >> (64 - _FILTER_BITS)] = True

    def matches(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[int, int | None, float, int, int]]:
        """Yield (text index, item id, similarity, word offset, Hamming distance) for each match."""
        for text_index, words in enumerate(map(word_ids, texts)):
            if len(words) >= max(self._matching.shingle_words, 2):
                yield from ((text_index, *match) for match in self._matches_in(words))

    def _matches_in(
        self, words: np.ndarray
    ) -> Iterator[tuple[int | None, float, int, int]]:
        width = self._matching.shingle_words
        min_similarity = self._matching.min_similarity
        shingles = _shingle_hashes(words, width)
        if not (candidates := self._candidates(shingles)):
            return
        offsets = np.argsort(shingles, kind="stable")
        shingles = shingles[offsets]
        for item_index in candidates:
            if (
                start := self._bags[item_index].best_start(
                    shingles, offsets, min_similarity
                )
            ) is not None:
                item = self._items[item_index]
                window = words[start : start + len(item.words)]
                if (
                    similarity := shingle_similarity(item, window, width)
                ) >= min_similarity:
                    distance = (_simhash(window) ^ _simhash(item.words)).bit_count()
                    yield item.item_id, similarity, start, distance

    def _candidates(self, shingles: np.ndarray) -> list[int]:
        """Return the positions of the items indexed by any of the given shingles."""
        prefiltered = shingles[self._may_be_key[shingles >> (64 - _FILTER_BITS)]]
        keys = prefiltered[
            self._keys.take(self._keys.searchsorted(prefiltered), mode="clip")
            == prefiltered
        ]
        if not keys.size:
            return []
        entries = _expand_runs(*_find_runs(self._keys, np.unique(keys)))
        return np.unique(self._owners[entries]).tolist()


class _ShingleBag:
    """An item's distinct shingles, with their counts and normalized weight per occurrence."""

    def __init__(self, item: BenchmarkItem, width: int) -> None:
        hashes = _shingle_hashes(item.words, width)
        self._hashes, first_indices, self._counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        self._shares = item.shingle_weights[first_indices] / item.shingle_weights.sum()
        self._size = len(hashes)

    def keys(self, min_similarity: float) -> np.ndarray:
        """Return the rarest shingles whose combined weight exceeds ``1 - min_similarity``."""
        order = np.argsort(-self._shares, kind="stable")
        cumulative_weights = np.cumsum((self._shares * self._counts)[order])
        return self._hashes[
            order[
                : cumulative_weights.searchsorted(1 - min_similarity + _FLOAT_TOLERANCE)
                + 1
            ]
        ]

    def best_start(
        self, shingles: np.ndarray, offsets: np.ndarray, min_similarity: float
    ) -> int | None:
        """Return the start of the first best window, given a text's sorted shingles and offsets.

        Return None if even the whole text falls below ``min_similarity``.
        """
        run_starts, run_lengths = _find_runs(shingles, self._hashes)
        if (
            self._shares * np.minimum(run_lengths, self._counts)
        ).sum() < min_similarity - _FLOAT_TOLERANCE:
            return None
        hits = _expand_runs(run_starts, run_lengths)
        shingle_indices = np.repeat(np.arange(len(run_lengths)), run_lengths)
        # A hit scores in a window unless earlier hits there already reach its count in the item.
        earlier_hits = hits - self._counts[shingle_indices]
        last_saturated = np.where(
            earlier_hits >= run_starts[shingle_indices],
            offsets.take(earlier_hits, mode="clip"),
            -1,
        )
        range_starts = np.maximum(offsets[hits] - self._size, last_saturated) + 1
        range_ends = offsets[hits] + 1
        window_starts, inverse = np.unique(
            np.concatenate([range_starts, range_ends]), return_inverse=True
        )
        weights = self._shares[shingle_indices]
        similarities = np.cumsum(
            np.bincount(inverse, np.concatenate([weights, -weights]))
        )
        return int(
            window_starts[
                np.argmax(similarities >= similarities.max() - _FLOAT_TOLERANCE)
            ]
        )


def shingle_similarity(
    item: BenchmarkItem, window: np.ndarray, shingle_words: int
) -> float:
    """Return the fraction of the item's shingle weight found in the window."""
    remaining_counts = Counter(_shingles(window, shingle_words))
    missing_weight = 0.0
    for shingle, weight in zip(
        _shingles(item.words, shingle_words), item.shingle_weights.tolist()
    ):
        if remaining_counts[shingle]:
            remaining_counts[shingle] -= 1
        else:
            missing_weight += weight
    return round(1 - missing_weight / float(item.shingle_weights.sum()), 12)


def _shingles(words: np.ndarray, width: int) -> Iterator[tuple[int, ...]]:
    word_list = words.tolist()
    return zip(*(word_list[offset:] for offset in range(width)))


def _shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    count = len(words) - width + 1
    columns = (words[offset : offset + count] for offset in range(width))
    return reduce(lambda hashes, column: hashes * _SHINGLE_BASE + column, columns)


def _find_runs(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each value's run in a sorted array."""
    starts = sorted_array.searchsorted(values)
    return starts, sorted_array.searchsorted(values, side="right") - starts


def _expand_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand runs into a flat array of the indices they cover."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def _simhash(words: np.ndarray) -> int:
    bigram_hashes = mix64(3 * words[:-1] + words[1:])
    return next(window_fingerprints(bigram_hashes, [len(bigram_hashes)])).item()


def _match_partition(
    batches: Iterator[pa.RecordBatch], index: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if matches := list(index.value.matches(batch["text"].to_pylist())):
            row_indices, item_ids, similarities, offsets, distances = map(
                list, zip(*matches)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "item_id": pa.array(item_ids, pa.int64()),
                    "similarity": similarities,
                    "word_offset": offsets,
                    "distance": distances,
                }
            )


def _compute_item_weights(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct item with its ``words`` and shingle ``weights``."""

    def tokenize(texts: pa.Array) -> pa.Array:
        ids = [word_ids(text).view(np.int64) for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.int64()))

    words = apply_text_udf(benchmark.sparkSession, tokenize, "array<long>").alias(
        "words"
    )
    items = checkpointed(benchmark.select(col("item_id").cast("long"), words))
    items = items.filter(size("words") >= max(shingle_words, 2))
    items = items.withColumn("wording", xxhash64("words"))

    starts = sequence(lit(1), size("words") - shingle_words + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice("words", start, shingle_words))
    )
    shingles = items.select("wording", posexplode(hashes).alias("at", "shingle"))
    item_counts = shingles.groupBy("shingle").agg(
        count_distinct("wording").alias("items")
    )
    indexed_weight = struct("at", (1 / coalesce("items", lit(1))).alias("weight"))
    weights = (
        LookupTable(item_counts.filter(col("items") > 1), ["shingle"])
        .join_to(shingles)
        .groupBy("wording")
        .agg(sort_array(collect_set(indexed_weight))["weight"].alias("weights"))
    )
    return items.distinct().join(weights, "wording")


def _iter_item_blocks(
    items: DataFrame, block_words: int
) -> Iterator[list[BenchmarkItem]]:
    """Stream items to the driver in blocks of bounded size, sorted deterministically by length."""
    items = checkpointed(items.withColumn("length", size("words")))
    num_partitions = (items.agg(F.sum("length")).first()[0] or 0) // block_words + 1
    sort_columns = ("length", "wording", "item_id")
    sorted_items = items.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    block, word_count = [], 0
    for row in sorted_items.toLocalIterator(prefetchPartitions=True):
        words = np.array(row.words, np.int64).view(np.uint64)
        block.append(BenchmarkItem(row.item_id, words, np.array(row.weights)))
        word_count += len(words)
        if word_count >= block_words:
            yield block
            block, word_count = [], 0
    if block:
        yield block
