"""Exact token counting with a two-tier cache that avoids most tokenizer calls.

Each task looks up pre-token lengths first in a broadcast hash table of frequent pre-tokens, then
in a per-worker LRU cache, which runs the tokenizer on a miss. Counting requires no shuffle. The
table only affects performance, so it can be reused across corpora.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from wattline.llm.pretokens import PreTokenizer
from wattline.llm.words import mix64
from wattline.llm.workers import (
    flatten_binary_array,
    apply_text_udf,
    prepare_workers,
    utf8,
)

MAX_KEY_BYTES = 15
MISSING = -1

_CACHE_ENTRIES = 1 << 18
_MAX_CACHED_PRETOKEN_LENGTH = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SUMMARY_SCHEMA = "summary array<struct<pretoken binary, count long>>"


class LengthTable:
    """An open-addressing hash table from short pre-tokens to token counts, 17 bytes per slot.

    Keys pack the pre-token's bytes and size into two 64-bit words, so there are no false positives.
    """

    def __init__(self, lengths: dict[bytes, int]) -> None:
        lengths = {
            key: length for key, length in lengths.items() if len(key) <= MAX_KEY_BYTES
        }
        num_slots = 2 << len(lengths).bit_length()
        self._low, self._high = np.zeros((2, num_slots), np.uint64)
        self._lengths = np.full(num_slots, MISSING, np.int8)
        low, high = _keys(pa.array(list(lengths), pa.large_binary()))
        for slot, *entry in zip(
            self._home(low, high).tolist(), low, high, lengths.values()
        ):
            while self._lengths[slot] != MISSING:
                slot = (slot + 1) % num_slots
            self._low[slot], self._high[slot], self._lengths[slot] = entry

    def lookup(self, pretokens: pa.Array) -> np.ndarray:
        """Return each pre-token's length in tokens, or ``MISSING`` if it isn't in the table."""
        low, high = _keys(pretokens)
        lengths = np.full(len(pretokens), MISSING, np.int64)
        pending_rows = np.arange(len(pretokens))
        slots = self._home(low, high)
        while pending_rows.size:
            stored = self._lengths[slots]
            is_hit = (self._low[slots] == low[pending_rows]) & (
                self._high[slots] == high[pending_rows]
            )
            lengths[pending_rows[is_hit]] = stored[is_hit]
            collisions = np.flatnonzero(~is_hit & (stored != MISSING))
            pending_rows = pending_rows[collisions]
            slots = (slots[collisions] + 1) % len(self._lengths)
        return lengths

    def _home(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (mix64(low + 31 * high) & (len(self._lengths) - 1)).astype(np.intp)


class TokenCounter:
    """A token counter with a two-tier cache. Each worker reuses its copy and cache across tasks."""

    def __init__(
        self, tokenizer: PreTokenizer, frequent_pretokens: Iterable[bytes] = ()
    ) -> None:
        self._tokenizer = tokenizer
        self._table = LengthTable(
            {pretoken: tokenizer.length(pretoken) for pretoken in frequent_pretokens}
        )

    def __getstate__(self) -> dict:
        return {"_tokenizer": self._tokenizer, "_table": self._table}

    def count(self, texts: pa.Array) -> np.ndarray:
        pretokens, offsets = self._tokenizer.split(_decode_texts(texts))
        lengths = self._table.lookup(pretokens)
        miss_indices = np.flatnonzero(lengths == MISSING)
        misses = pretokens.take(miss_indices).dictionary_encode()
        cached = self._cached_length
        uncached = self._tokenizer.length
        miss_lengths = [
            (
                cached(pretoken)
                if len(pretoken) <= _MAX_CACHED_PRETOKEN_LENGTH
                else uncached(pretoken)
            )
            for pretoken in misses.dictionary.to_numpy(zero_copy_only=False)
        ]
        lengths[miss_indices] = np.array(miss_lengths, np.int64)[
            misses.indices.to_numpy()
        ]
        return np.diff(np.concatenate([[0], np.cumsum(lengths)])[offsets])

    @cached_property
    def _cached_length(self) -> Callable[[bytes], int]:
        return lru_cache(_CACHE_ENTRIES)(self._tokenizer.length)


def find_frequent_pretokens(
    docs: DataFrame, tokenizer: PreTokenizer, capacity: int = 100_000
) -> list[bytes]:
    """Return the approximate top ``capacity`` short pre-tokens by frequency across all texts.

    Each task keeps a running top-k summary and emits it as one row. The summaries are merged in
    two stages, which avoids shuffling by pre-token and collects at most ``capacity`` entries.
    """
    prepare_workers(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    summarize = partial(
        _summarize_texts, tokenizer=sc.broadcast(tokenizer), capacity=capacity
    )
    merge = partial(_merge_summaries, capacity=capacity)
    summaries = docs.select(utf8("text").alias("text")).mapInArrow(
        summarize, _SUMMARY_SCHEMA
    )
    for num_partitions in (math.isqrt(16 * sc.defaultParallelism), 1):
        summaries = summaries.repartition(num_partitions).mapInArrow(
            merge, _SUMMARY_SCHEMA
        )
    return pc.list_flatten(
        summaries.select("summary.pretoken").toArrow()[0]
    ).to_pylist()


def with_token_counts(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each row's full text; both are 0 for null text.

    BOS and EOS tokens aren't counted, and no truncation or padding is applied.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(counter)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(counter_bc.value.count(texts))

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    n_tokens = apply_text_udf(docs.sparkSession, count_tokens, "long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


def _keys(pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each pre-token into a low word (bytes 0-7) and a high word (bytes 8-14, then the size).

    Pre-tokens longer than ``MAX_KEY_BYTES`` never match a stored key.
    """
    data, offsets = flatten_binary_array(pretokens)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), MAX_KEY_BYTES + 1)
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    word_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    low = word_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    high = word_view[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    return low, high | sizes.astype(np.uint64) << 56


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode() for text in texts.to_pylist()]


def _summarize_texts(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, capacity: int
) -> Iterator[pa.RecordBatch]:
    def count_pretokens(batch: pa.RecordBatch) -> pa.StructArray:
        counts = tokenizer.value.split(_decode_texts(batch["text"]))[0].value_counts()
        return counts.filter(
            pc.less_equal(pc.binary_length(counts.field(0)), MAX_KEY_BYTES)
        )

    return _aggregate_top_k(map(count_pretokens, batches), capacity)


def _merge_summaries(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    return _aggregate_top_k((batch["summary"].flatten() for batch in batches), capacity)


def _aggregate_top_k(
    partial_counts: Iterable[pa.StructArray], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Sum (pre-token, count) pairs into one row, keeping the top ``capacity`` after each batch."""
    schema = pa.schema({"pretoken": pa.binary(), "count": pa.int64()})
    top_k = schema.empty_table()
    for counts in partial_counts:
        combined = pa.concat_tables(
            [top_k, pa.table(counts.flatten(), names=schema.names).cast(schema)]
        )
        totals = combined.group_by("pretoken", use_threads=False).aggregate(
            [("count", "sum")]
        )
        top_indices = np.argsort(-totals["count_sum"].to_numpy(), kind="stable")[
            :capacity
        ]
        top_k = totals.take(top_indices).rename_columns(schema.names)
    if len(top_k):
        entries = top_k.to_struct_array().combine_chunks()
        yield pa.record_batch(
            {"summary": pa.ListArray.from_arrays([0, len(top_k)], entries)}
        )
