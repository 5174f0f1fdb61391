"""Near-duplicate detection using SimHash and the pigeonhole principle.

A fingerprint is split into ``max_distance + key_blocks`` blocks. Two fingerprints that differ in at
most ``max_distance`` bits agree on at least ``key_blocks`` whole blocks, so joining on every
combination of that many blocks finds all near-duplicate pairs (Manku, Jain and Das Sarma, 2007).

Texts are read once and only fingerprints are shuffled. Identical fingerprints are deduplicated
first. Buckets that are still large are split into tiles, and pairs are compared within each tile.
This connects most of a large near-duplicate cluster, so only fingerprints outside the bucket's
largest component need cross-tile comparison. Tasks emit a spanning forest of the verified edges
rather than all pairs.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wattline.llm.components import (
    connected_components,
    compute_spanning_edges,
    sparsify_edges,
)
from wattline.llm.frames import keep_by_ids, exclude_by_ids
from wattline.llm.workers import apply_text_udf, prepare_workers
from wattline.operators.lookup import LookupTable
from wattline.session import checkpointed

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_EDGES_PER_BATCH = 1 << 19
_ROWS_PER_STRIP = 32
_SMALL_TILE_SIZE = 32
_FINGERPRINTS_PER_TASK = 200_000
_BUCKET_KEY = ["choice", "bits"]

_TileComparator = Callable[..., Iterator[np.ndarray]]


@dataclass(frozen=True)
class SimHashConfig:
    """``shingle_words`` and ``max_distance`` determine the result; the rest only tune performance.

    More ``key_blocks`` mean more keys per fingerprint and fewer random collisions. The default
    gives 35 keys of 27 bits: buckets of a few hundred for tens of billions of documents.
    """

    shingle_words: int = 4
    max_distance: int = 4
    key_blocks: int = 3
    tile_size: int = 1_024

    def key_masks(self) -> list[int]:
        """Return a signed 64-bit mask for every combination of ``key_blocks`` blocks."""
        num_blocks = self.max_distance + self.key_blocks
        blocks = [
            (1 << 64 * (i + 1) // num_blocks) - (1 << 64 * i // num_blocks)
            for i in range(num_blocks)
        ]
        masks = [
            sum(combination) for combination in combinations(blocks, self.key_blocks)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Only A-Z are lower-cased and words are split only on ASCII whitespace. A text shorter than
    ``shingle_words`` forms a single shingle; a text without words returns zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        shifted_words = (
            words[i : i + _SHINGLES_PER_BATCH] for i in range(start, start + width)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def group_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Assign each input row to a connected component of near-duplicate fingerprints.

    The columns are ``doc_id``, ``fingerprint`` (a signed long), ``component_id`` (the group's
    smallest id; null only if all its ids are null), ``component_size`` and ``is_representative``.
    Null, empty and blank texts have fingerprint zero and so share a group.
    """
    fingerprint_col = _fingerprint_column(docs.sparkSession, config).alias(
        "fingerprint"
    )
    doc_fingerprints = checkpointed(docs.select("doc_id", fingerprint_col))
    distinct_fingerprints = checkpointed(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("rows")
        )
    )
    clustered = _with_root(
        distinct_fingerprints, cluster_fingerprints(distinct_fingerprints, config)
    )

    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint")
    groups = clustered.groupBy("root").agg(
        F.min(sort_key).alias("leader"), F.sum("rows").alias("size")
    )
    members = LookupTable(groups.filter(col("size") > 1), ["root"]).join_to(
        clustered, "inner"
    )
    grouped = LookupTable(
        members.select("fingerprint", "leader", "size"), ["fingerprint"]
    ).join_to(doc_fingerprints)
    representative = coalesce("leader", sort_key)
    return grouped.select(
        "doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
        (representative == sort_key).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, even if ids are duplicated."""
    groups = checkpointed(group_near_duplicates(docs, config))
    non_unique_ids = checkpointed(
        groups.groupBy("doc_id").count().filter(col("count") > 1)
    )
    near_duplicate_ids = groups.filter(~col("is_representative")).select("doc_id")
    deduplicated = exclude_by_ids(
        docs, near_duplicate_ids.union(non_unique_ids.select("doc_id"))
    )
    if non_unique_ids.isEmpty():
        return deduplicated

    # These ids aren't unique, so match their rows on a composite key of id and fingerprint.
    key = f"key_{uuid.uuid4().hex}"
    fingerprint_col = _fingerprint_column(docs.sparkSession, config).alias(
        "fingerprint"
    )
    keyed = keep_by_ids(docs, non_unique_ids).withColumn(
        key, struct("doc_id", fingerprint_col)
    )
    representatives = groups.filter("is_representative").select(
        struct("doc_id", "fingerprint").alias(key)
    )
    return deduplicated.union(
        keyed.dropDuplicates([key])
        .join(representatives.distinct(), key, "semi")
        .drop(key)
    )


def cluster_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Cluster distinct fingerprints into near-duplicate components, as ``node`` and ``root``.

    The root is the component's smallest fingerprint and isn't listed as a node.
    """
    bucketed = _assign_buckets(fingerprints, config)
    bucket_sizes = bucketed.groupBy(_BUCKET_KEY).agg(
        ceil(count("*") / config.tile_size).alias("tiles")
    )
    skewed_buckets = checkpointed(bucket_sizes.filter(col("tiles") > 1))
    tile_counts = LookupTable(skewed_buckets, _BUCKET_KEY)
    tiles = _group_into_tiles(
        tile_counts.join_to(bucketed), _assign_tile(coalesce("tiles", lit(1)))
    )
    candidate_tiles = tiles.filter(size("members") > 1).select("members")
    roots = connected_components(
        _build_edges(candidate_tiles, _find_edges_within_tiles, config)
    )
    if skewed_buckets.isEmpty():
        return roots

    skewed_rows = _with_root(tile_counts.join_to(bucketed, "inner"), roots)
    cross_edges = _build_edges(
        find_candidate_tile_pairs(skewed_rows, config.tile_size),
        _find_edges_between_tiles,
        config,
    )
    return connected_components(cross_edges.union(roots))


def find_candidate_tile_pairs(skewed_rows: DataFrame, tile_size: int) -> DataFrame:
    """Return the tile pairs (``left``, ``right``) that may contain an edge between two components.

    ``skewed_rows`` holds each ``fingerprint`` of a bucket with its current ``root``. Outliers, the
    fingerprints outside the bucket's largest component, fill the first tiles, which are paired
    with every tile. The remaining tiles are already connected, so aren't paired with each other.
    """
    skewed_rows = checkpointed(skewed_rows.select(*_BUCKET_KEY, "fingerprint", "root"))
    largest = F.max(struct("count", "root"))
    component_sizes = skewed_rows.groupBy(*_BUCKET_KEY, "root").count()
    layouts = component_sizes.groupBy(_BUCKET_KEY).agg(
        largest["root"].alias("main_root"),
        ceil(largest["count"] / tile_size).alias("main_tiles"),
        ceil((F.sum("count") - largest["count"]) / tile_size).alias("stray_tiles"),
    )
    tile, main_tiles, outlier_tiles = map(col, ("tile", "main_tiles", "stray_tiles"))
    candidates = LookupTable(layouts.filter(outlier_tiles > 0), _BUCKET_KEY).join_to(
        skewed_rows, "inner"
    )
    is_outlier = col("root") != col("main_root")
    tile_index = when(is_outlier, _assign_tile(outlier_tiles)).otherwise(
        outlier_tiles + _assign_tile(main_tiles)
    )
    tiles = checkpointed(
        _group_into_tiles(candidates, tile_index, main_tiles, outlier_tiles)
    )

    left = tiles.filter(tile < outlier_tiles).select(
        *_BUCKET_KEY,
        tile.alias("row"),
        explode(sequence(tile, outlier_tiles + main_tiles - 1)).alias("column"),
        col("members").alias("left"),
    )
    right = tiles.select(
        *_BUCKET_KEY,
        explode(sequence(lit(0), least(tile, outlier_tiles - 1))).alias("row"),
        tile.alias("column"),
        col("members").alias("right"),
    )
    # Force a sort-merge join: a broadcast join would leave all of a tile's pairs in one task.
    return left.join(right.hint("merge"), [*_BUCKET_KEY, "row", "column"]).select(
        "left", "right"
    )


def _assign_buckets(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Explode fingerprints to one row per block combination (``choice``) with its masked ``bits``."""
    keys = (col("fingerprint").bitwiseAND(lit(mask)) for mask in config.key_masks())
    # Each fingerprint explodes into dozens of rows, which Spark can't predict when sizing partitions.
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    repartitioned = fingerprints.repartition(
        max(parallelism, fingerprints.count() // _FINGERPRINTS_PER_TASK)
    )
    return repartitioned.select(
        "fingerprint", posexplode(array(*keys)).alias(*_BUCKET_KEY)
    )


def _group_into_tiles(
    bucketed: DataFrame, tile: Column, *extra_cols: Column
) -> DataFrame:
    grouped = bucketed.groupBy(*_BUCKET_KEY, *extra_cols, tile.alias("tile"))
    return grouped.agg(collect_list("fingerprint").alias("members"))


def _assign_tile(tiles: Column) -> Column:
    """Hash a fingerprint to a tile, salted by ``choice`` so each bucket compares different pairs."""
    return pmod(xxhash64("fingerprint", "choice"), tiles)


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _build_edges(
    tiles: DataFrame, comparator: _TileComparator, config: SimHashConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the pairs that ``comparator`` finds in the tile columns."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            num_pending = 0
            for new_edges in comparator(*batch.columns, config.max_distance):
                edges.append(new_edges)
                num_pending += new_edges.shape[1]
                if num_pending > _EDGES_PER_BATCH:
                    edges = [compute_spanning_edges(np.hstack(edges))]
                    num_pending = 0
            yield pa.record_batch(
                list(compute_spanning_edges(np.hstack(edges))), names=["a", "b"]
            )

    prepare_workers(tiles.sparkSession)
    return tiles.mapInArrow(verify_candidates, "a long, b long")


def _find_edges_within_tiles(
    tiles: pa.Array, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield edges within tiles. Small tiles are concatenated; cross-tile matches are still valid."""
    is_small = tiles.value_lengths().to_numpy() <= _SMALL_TILE_SIZE
    flattened = tiles.filter(is_small).flatten().to_numpy()
    large_tiles = tiles.filter(~is_small)
    for offset in range(1, _SMALL_TILE_SIZE):
        distances = np.bitwise_count(
            (flattened[:-offset] ^ flattened[offset:]).view(np.uint64)
        )
        matches = np.flatnonzero(distances <= max_distance)
        yield np.array([flattened[matches], flattened[matches + offset]])
    yield from _find_edges_between_tiles(large_tiles, large_tiles, max_distance)


def _find_edges_between_tiles(
    lefts: pa.Array, rights: pa.Array, max_distance: int
) -> Iterator[np.ndarray]:
    for left, right in zip(
        *(tiles.to_numpy(zero_copy_only=False) for tiles in (lefts, rights))
    ):
        yield sparsify_edges(
            left, right, _hamming_distances(left, right) <= max_distance
        )


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Hamming distance matrix in row strips whose 64-bit XORs fit in the CPU cache."""
    distances = np.empty((len(left), len(right)), np.uint8)
    for start in range(0, len(left), _ROWS_PER_STRIP):
        strip = slice(start, start + _ROWS_PER_STRIP)
        np.bitwise_count(
            (left[strip, None] ^ right).view(np.uint64), out=distances[strip]
        )
    return distances


def _fingerprint_column(spark: SparkSession, config: SimHashConfig) -> Column:
    def simhash(texts: pa.Array) -> pa.Array:
        values = [fingerprint(text, config.shingle_words) for text in texts.to_pylist()]
        return pa.array(values, pa.int64())

    return apply_text_udf(spark, simhash, "long")
