import math
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.build import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    make_numbered_docs,
    prose,
    replace_words,
)
from wattline.llm.imatch import build_lexicon, likeness, signatures, with_fingerprints
from wattline.llm.words import word_ids

TEXTS = [prose(seed) for seed in range(200)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(make_numbered_docs(spark, TEXTS))


def test_lexicon_excludes_common_and_rare_terms(spark):
    texts = ["all some some few once", "ALL, Some few", "all some", "all", None, "all"]
    lexicon_df = build_lexicon(make_numbered_docs(spark, texts), min_idf=0.5, max_idf=5)
    some_id, few_id = word_ids(b"some few").view(np.int64).tolist()
    assert collect_sorted(lexicon_df, "documents", "term", "idf") == [
        (2, few_id, pytest.approx(math.log(3))),
        (3, some_id, pytest.approx(math.log(2))),
    ]
    assert collect_sorted(
        build_lexicon(make_numbered_docs(spark, texts), 0.5, 1), "term"
    ) == [(some_id,)]


def test_fingerprint_ignores_order_repeats_case_and_non_lexicon_terms(spark, lexicon):
    reordered = " ".join(sorted(TEXTS[0].upper().split() * 2))
    texts = [TEXTS[0], reordered, f"{TEXTS[0]} unheardof ka lo", TEXTS[1]]
    *equivalent, unrelated = collect_column_by_id(
        with_fingerprints(make_numbered_docs(spark, texts), lexicon), "fingerprint"
    )
    assert len(set(equivalent)) == 1
    assert not set(equivalent[0].split()[:10]) & set(unrelated.split())


@pytest.mark.parametrize(("exact", "near"), [(100, 0), (50, 50), (0, 100), (100, 500)])
def test_duplicates_remain_similar_in_heavily_duplicated_corpus(spark, exact, near):
    # Synthetic near-duplicates: each has one word replaced and one unique word appended.
    near_duplicates = [
        f"{replace_words(TEXTS[0], n % 120)} copy{n}" for n in range(near)
    ]
    skewed_lexicon = build_lexicon(
        make_numbered_docs(spark, [*TEXTS, *[TEXTS[0]] * exact, *near_duplicates])
    )
    spliced_text = " ".join(TEXTS[0].split()[:60] + TEXTS[1].split()[:60])
    candidates = [
        TEXTS[0].upper().replace(" ", "  "),
        replace_words(TEXTS[0], 7),
        spliced_text,
        TEXTS[1],
    ]
    pairs = make_numbered_docs(spark, candidates).withColumn("original", lit(TEXTS[0]))
    fingerprinted_df = with_fingerprints(
        pairs, skewed_lexicon, {"a": "original", "b": "text"}
    )
    similarities = collect_column_by_id(
        fingerprinted_df.withColumn("likeness", likeness("a", "b")), "likeness"
    )
    reformatted, edited, spliced, unrelated = similarities
    assert reformatted == 1
    assert edited > 0.8 > spliced > 0.1 > unrelated
    common_terms = word_ids(b"ka lo mi").view(np.int64).tolist()
    assert skewed_lexicon.filter(col("term").isin(common_terms)).isEmpty()


def test_lexicon_keeps_terms_when_all_documents_are_duplicates(spark):
    terms = np.unique(word_ids(TEXTS[0].encode()).view(np.int64)).tolist()
    lexicon = build_lexicon(make_numbered_docs(spark, [TEXTS[0]] * 20))
    assert sorted(row.term for row in lexicon.collect()) == terms


def test_texts_without_lexicon_terms_fall_back_to_content_hash(spark, lexicon):
    docs = make_numbered_docs(spark, [None, "", "unheardof"])
    digests = [sha256(text).hexdigest() for text in (b"", b"", b"unheardof")]
    assert (
        collect_column_by_id(with_fingerprints(docs, lexicon), "fingerprint") == digests
    )
    empty_lexicon = build_lexicon(docs.limit(0))
    assert (
        collect_column_by_id(with_fingerprints(docs, empty_lexicon), "fingerprint")
        == digests
    )
    assert with_fingerprints(docs.limit(0), lexicon).isEmpty()


@pytest.mark.parametrize("size", [40, 600])
def test_likeness_estimates_jaccard_similarity(spark, size):
    rng = np.random.default_rng(size)
    similarities = [0.0, 0.3, 0.6, 0.9, 1.0]

    def make_signature_pair(similarity: float) -> tuple[float, str, str]:
        terms = rng.integers(-(2**63), 2**63, size)
        num_shared = round(similarity * size)
        halves = np.array_split(terms[num_shared:], 2)
        return similarity, *(
            signatures(np.sort([*terms[:num_shared], *half])) for half in halves
        )

    pairs = make_df(
        spark,
        "share double, a string, b string",
        map(make_signature_pair, similarities * 200),
    )
    means = collect_sorted(pairs.groupBy("share").agg(avg(likeness("a", "b"))))
    assert [mean for _, mean in means] == pytest.approx(similarities, abs=0.08)


def test_join_fallback_matches_broadcast_lexicon_result(spark, lexicon, request):
    rows = [
        *enumerate([*TEXTS[:5], *EDGE_CASE_TEXTS, prose(7, 80_000)]),
        (None, TEXTS[0]),
        (0, TEXTS[0]),
    ]
    conflicting_cols = dict.fromkeys(
        ["fingerprint", "term", "terms", "signed", "_salt"], lit(1)
    )
    docs = documents(spark, rows).withColumns(conflicting_cols)
    broadcast_df = with_fingerprints(docs, lexicon)
    request.getfixturevalue("without_broadcasts")
    joined_df = with_fingerprints(docs, lexicon)
    assert joined_df.dtypes == broadcast_df.dtypes
    assert collect_sorted(joined_df) == collect_sorted(broadcast_df)
