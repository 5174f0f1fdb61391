import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.build import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_docs,
    prose,
    replace_words,
)
from wattline.llm.decontamination import (
    BenchmarkItem,
    ItemIndex,
    MatchConfig,
    find_benchmark_matches,
    flag_contaminated,
    drop_contaminated,
    shingle_similarity,
)
from wattline.llm.hamming import HammingIndex, window_fingerprints
from wattline.llm.queries import benchmark_contamination
from wattline.llm.words import word_ids


def benchmark(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def build_item_index(texts: list[str]) -> ItemIndex:
    words = [word_ids(text.encode()) for text in texts]
    return ItemIndex(
        [BenchmarkItem(n, w, np.ones(len(w) - 4)) for n, w in enumerate(words)],
        MatchConfig(),
    )


@pytest.mark.parametrize("sizes", [[1, 2, 7, 255], [3, 300, 700]])
def test_window_fingerprints_equal_bitwise_majority_of_features(sizes):
    features = np.random.default_rng(0).integers(2**64, size=600, dtype=np.uint64)
    features[200:550] = features[0]
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & 1
    for size, actual in zip(sizes, window_fingerprints(features, sizes)):
        majorities = (
            2 * bits[i : i + size].sum(axis=0) > size for i in range(601 - size)
        )
        assert actual.tolist() == [
            sum(1 << int(b) for b in np.flatnonzero(m)) for m in majorities
        ]


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    entries = rng.integers(2**64, size=40, dtype=np.uint64).repeat(2)
    flip_masks = [
        sum(1 << int(b) for b in rng.choice(64, n % 14, replace=False))
        for n in range(800)
    ]
    queries = np.tile(entries, 10) ^ np.array(flip_masks, np.uint64)
    distances = np.bitwise_count(queries[:, None] ^ entries)
    expected = {
        (q, e, distances[q, e]) for q, e in zip(*np.nonzero(distances <= radius))
    }
    assert HammingIndex(entries, radius).search(queries) == expected


def test_finds_all_verbatim_items_and_most_edited_items():
    items = [prose(seed, 5 + seed) for seed in range(300)]
    index = build_item_index(items)

    def find_item_ids(passages: dict[int, str]) -> set[int]:
        texts = [
            f"{prose(-n - 400)} {passage} {prose(900 + n)}"
            for n, passage in passages.items()
        ]
        return {
            item_id
            for _, item_id, *_ in index.matches([text.encode() for text in texts])
        }

    assert find_item_ids(dict(enumerate(items))) == set(range(300))
    # One word in 26 is the highest edit rate that keeps similarity at or above 0.8.
    edited = {
        n: replace_words(items[n], *range(13, n - 10, 26)) for n in range(30, 300)
    }
    assert len(find_item_ids(edited)) >= 0.9 * len(edited)
    assert find_item_ids(dict.fromkeys(range(100), "")) == set()


def brute_force_best_window(item: BenchmarkItem, text: bytes) -> tuple[float, int]:
    words, size = word_ids(text), len(item.words)
    starts = range(max(len(words) - size, 0) + 1)
    similarities = [
        shingle_similarity(item, words[start : start + size], 5) for start in starts
    ]
    return max(similarities), int(np.argmax(similarities))


@pytest.mark.parametrize("surrounding_words", [0, 30])
@pytest.mark.parametrize("lost_end", ["first", "last"])
def test_finds_quotes_truncated_by_a_fifth_at_either_end(lost_end, surrounding_words):
    for seed in range(100):
        text = prose(seed, 29 + 5 * (seed % 16))
        words, ids = text.split(), word_ids(text.encode())
        num_dropped = (len(words) - 4) // 5
        quote = words[num_dropped:] if lost_end == "first" else words[:-num_dropped]
        prefix, suffix = (
            prose(base + seed, surrounding_words) for base in (1000, 2000)
        )
        document = " ".join([prefix, *quote, suffix]).encode()
        expected = brute_force_best_window(
            BenchmarkItem(0, ids, np.ones(len(ids) - 4)), document
        )
        assert [
            match[2:4] for match in build_item_index([text]).matches([document])
        ] == [expected]


@pytest.mark.parametrize("least", [0.3, 0.6, 0.8, 1.0])
def test_repeated_and_weighted_shingles_match_brute_force_search(least):
    rng = np.random.default_rng(0)

    # Use a two-word vocabulary so that shingles repeat within and across texts.
    def make_random_text(max_words: int) -> bytes:
        return " ".join(rng.choice(["ka", "lo"], rng.integers(5, max_words))).encode()

    item_texts = [make_random_text(25) for _ in range(20)]
    texts = [*(make_random_text(70) for _ in range(30)), b"", *item_texts[:3]]
    items = [
        BenchmarkItem(n, w, 1 / (1 + w[:-4] % 7))
        for n, w in enumerate(map(word_ids, item_texts))
    ]
    pairs = [
        (text_idx, item.item_id, *brute_force_best_window(item, text))
        for text_idx, text in enumerate(texts)
        for item in items
    ]
    matches = ItemIndex(items, MatchConfig(min_similarity=least)).matches(texts)
    assert sorted(match[:4] for match in matches) == [
        pair for pair in pairs if pair[2] >= least
    ]


def test_finds_truncated_item_as_standalone_document():
    items = [prose(seed, 54) for seed in range(20)]
    texts = [" ".join(item.split()[1:-1]).encode() for item in items]
    matches = build_item_index(items).matches([*texts, b"", b"word", b"two words"])
    assert sorted(match[:4] for match in matches) == [
        (n, n, 0.96, 0) for n in range(20)
    ]


def test_item_split_across_two_documents_does_not_match():
    words = prose(1, 40).split()
    halves = [" ".join(half).encode() for half in (words[:20], words[20:])]
    assert list(build_item_index([" ".join(words)]).matches(halves)) == []


@pytest.mark.parametrize("block_words", [250_000, 50])
def test_matches_report_word_offset_and_exact_similarity(spark, block_words):
    first = prose(1, 54)
    second = prose(2, 20)
    third = prose(3, 400)
    too_short = [(4, None), (5, "a")]
    items = benchmark(
        spark, [(1, first), (1, first), (None, second), (3, third), *too_short]
    )
    texts = [
        f"one two three {first.upper().replace(' ', ' !  ')} {second}",
        replace_words(first, 20),
        replace_words(first, 10, 20, 30, 40),
        f"{prose(4, 100_000)} {third}",
        *EDGE_CASE_TEXTS,
    ]
    matches = find_benchmark_matches(
        make_numbered_docs(spark, texts), items, MatchConfig(block_words=block_words)
    )
    assert collect_sorted(
        matches, "doc_id", "item_id", "similarity", "word_offset"
    ) == [
        (0, None, 1.0, 57),
        (0, 1, 1.0, 3),
        (1, 1, 0.9, 0),
        (3, 3, 1.0, 100_000),
    ]


def test_instruction_shared_by_many_items_is_not_flagged(spark):
    instruction = prose(1, 100)
    items = benchmark(
        spark, [(n, f"{instruction} {prose(n, 8)}") for n in range(10, 30)]
    )
    docs = make_numbered_docs(
        spark, [f"{instruction} {prose(99, 50)}", f"{instruction} {prose(12, 50)}"]
    )
    assert collect_sorted(flag_contaminated(docs, items)) == [
        (0, False, [], 0.0),
        (1, True, [12], 1.0),
    ]


def test_drop_contaminated_preserves_clean_rows(spark):
    item = prose(1, 30)
    rows = [(1, item), (1, item), (None, item), (2, prose(2)), (2, prose(2)), (3, None)]
    docs = documents(spark, rows).withColumns(
        {"item_id": lit("a"), "listed_id": lit("b")}
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, item)]))
    assert collect_sorted(clean_df) == [(*row, "a", "b") for row in rows[3:]]


def test_empty_inputs_produce_no_matches(spark):
    assert (
        drop_contaminated(
            make_numbered_docs(spark, [prose(1)]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert flag_contaminated(
        make_numbered_docs(spark, []), benchmark(spark, [(1, prose(1))])
    ).isEmpty()


def test_contamination_job_matches_substring_search(spark, sample):
    def load_normalized_texts(table: str, id_col: str) -> dict[int, str]:
        rows = pq.read_table(f"{sample}/{table}.parquet").to_pylist()
        return {
            row[id_col]: re.sub(r"[\W_]+", " ", f" {row['text']} ".casefold())
            for row in rows
        }

    docs = load_normalized_texts("documents", "doc_id")
    items = load_normalized_texts("benchmark", "item_id")
    expected = [
        (n, [m for m in sorted(items) if items[m] in docs[n]]) for n in sorted(docs)
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        collect_sorted(benchmark_contamination(spark, sample), "doc_id", "item_ids")
        == expected
    )
