import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.build import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_docs,
    prose,
    replace_words,
)
from wattline.llm.components import (
    connected_components,
    compute_spanning_edges,
    sparsify_edges,
)
from wattline.llm.queries import simhash_groups
from wattline.llm.simhash import (
    SimHashConfig,
    cluster_fingerprints,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
    find_candidate_tile_pairs,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def smallest_reachable(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def non_root_assignments(nodes, edges) -> list[tuple[int, int]]:
    return sorted(
        (n, root) for n, root in smallest_reachable(nodes, edges).items() if n != root
    )


def test_fingerprint_matches_reference_implementation():
    for text in [*EDGE_CASE_TEXTS, "a b c d e", "a " * 9, prose(0, 70_000)]:
        assert fingerprint((text or "").encode(), 4) % 2**64 == reference_simhash(text)


@given(st.sets(st.integers(0, 63), max_size=4), st.integers(1, 4))
def test_similar_fingerprints_always_share_a_bucket_key(flipped_bits, key_blocks):
    flip_mask = sum(1 << bit for bit in flipped_bits)
    assert any(
        flip_mask & mask == 0
        for mask in SimHashConfig(key_blocks=key_blocks).key_masks()
    )


@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15))))
def test_spanning_edges_preserve_components(edges):
    spanning_edges = compute_spanning_edges(np.array(edges, np.int64).reshape(-1, 2).T)
    assert list(map(tuple, spanning_edges.T.tolist())) == non_root_assignments(
        range(-15, 16), edges
    )


@pytest.mark.parametrize("density", [0, 0.01, 0.5, 1])
@pytest.mark.parametrize("first_right", [0, 500])
def test_sparsify_edges_bounds_edge_count_and_preserves_components(
    density, first_right
):
    left = np.arange(150)
    right = first_right + np.arange(150)
    adjacency = np.random.default_rng(0).random((150, 150)) < density
    adjacency &= np.equal.outer(left % 3, right % 4)
    all_edges = [(left[row], right[column]) for row, column in np.argwhere(adjacency)]
    sparse_edges = sparsify_edges(left, right, adjacency).T.tolist()
    assert non_root_assignments(range(650), sparse_edges) == non_root_assignments(
        range(650), all_edges
    )
    assert len(sparse_edges) <= 5 * 300


def test_connected_components_handles_long_chains_and_star_graph(spark):
    shuffled = random.Random(0).sample(range(100), 100)
    edges = [*zip(shuffled, shuffled[1:]), *((n, n + 1) for n in range(100, 200))]
    edges += [(400, n) for n in range(300, 401)]
    roots = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert collect_sorted(roots) == non_root_assignments(range(401), edges)


def test_tiling_oversized_buckets_preserves_components(spark, without_broadcasts):
    rng = random.Random(1)
    base_value = rng.getrandbits(63)
    flips = (rng.sample(range(30), rng.randrange(8)) for _ in range(300))
    values = {base_value ^ sum(1 << bit for bit in bits) for bits in flips}
    similar_pairs = [
        (a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 4
    ]
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    assignments = collect_sorted(
        cluster_fingerprints(fingerprints_df, SimHashConfig(tile_size=16))
    )
    assert assignments == non_root_assignments(values, similar_pairs)
    assert len(set(smallest_reachable(values, similar_pairs).values())) > 1
    assert len(assignments) < len(similar_pairs)


def test_clusters_pairs_split_across_tiles(spark):
    # Every pair differs in each of the four upper blocks, so it shares only the oversized bucket.
    rng = random.Random(2)
    base_values = [rng.getrandbits(51) << 12 for _ in range(100)]
    values = [
        *base_values,
        *(value ^ (1 << 15 | 1 << 30 | 1 << 45 | 1 << 60) for value in base_values),
    ]
    similar_pairs = [
        (a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 4
    ]
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    roots = cluster_fingerprints(
        fingerprints_df, SimHashConfig(key_blocks=1, tile_size=8)
    )
    assert len(similar_pairs) == 100
    assert collect_sorted(roots) == non_root_assignments(values, similar_pairs)


def test_skips_comparisons_within_largest_component(spark):
    connected = range(400)
    singletons = range(1_000, 1_003)
    rows = [(0, bits, member, 0) for bits in (7, 8) for member in connected]
    rows += [(0, 7, singleton, singleton) for singleton in singletons]
    buckets_df = make_df(
        spark, "choice int, bits bigint, fingerprint bigint, root bigint", rows
    )
    tile_pairs = collect_sorted(
        find_candidate_tile_pairs(buckets_df, tile_size=16), "left", "right"
    )
    candidate_pairs = [
        pair for left, right in tile_pairs for pair in product(left, right)
    ]
    assert sorted(candidate_pairs) == list(
        product(singletons, [*connected, *singletons])
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text, other_text = prose(1, 2_000), prose(2)
    rows = [
        (5, text),
        (3, replace_words(text, 7)),
        (None, text),
        (8, other_text),
        (8, other_text),
    ]
    rows += [(8, prose(3)), (None, prose(4)), (11, None), (10, " "), (12, "")]
    conflicting_cols = dict.fromkeys(
        ["fingerprint", "count", "listed_id", "root"], lit("kept")
    )
    docs = documents(spark, rows).withColumns(conflicting_cols)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(map(rows.index, collect_sorted(deduped_df, "doc_id", "text"))) == [
        1,
        3,
        5,
        6,
        8,
    ]


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(make_numbered_docs(spark, [])).isEmpty()


def test_simhash_job_matches_all_pairs_comparison(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    hashes = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in docs}
    similar_pairs = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    expected = [
        (n, f"{hashes[n]:016x}", root)
        for n, root in smallest_reachable(hashes, similar_pairs).items()
    ]
    groups = simhash_groups(spark, sample)
    assert collect_sorted(groups, "doc_id", "fingerprint", "component_id") == sorted(
        expected
    )
