"""I-Match document fingerprints with randomized lexicons (Kolcz, Chowdhury and Alspector, 2004).

The *lexicon* contains the terms that are neither too common to distinguish texts nor so rare that
they are noise. A *signature* hashes a text's sorted distinct terms from one subset of the lexicon,
and the *fingerprint* lists the signatures of all subsets that contain any of the text's terms.

The first subset is the whole lexicon, as in plain I-Match. The rest are independent random samples
whose sampling rate decays geometrically. An edit only changes the signatures whose subset contains
an edited term, so the number of matching signatures measures similarity at any text length.
"""

import math
import uuid
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode_outer,
    lit,
    log,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
)
from xxhash import xxh64_hexdigest

from wattline.functions.columns import ColumnOrName
from wattline.llm.words import mix64, word_ids
from wattline.llm.workers import apply_text_udf, prepare_workers, utf8
from wattline.operators.lookup import fits_broadcast, salted_join
from wattline.session import checkpointed

NUM_SUBSETS = 64
SUBSET_DECAY_RATE = 0.88

_SIGNATURE_DIGITS = 12
# A text at or above this ratio of common terms may be one of the duplicates that made them common.
_COMMON_TERM_RATIO_THRESHOLD = 0.75
# A term is in a subset if its id times the subset's odd multiplier is at most the threshold.
_HASH_MULTIPLIERS = (mix64(np.arange(1, NUM_SUBSETS + 1, dtype=np.uint64)) | 1)[:, None]
_HASH_THRESHOLDS = np.array(
    [int(2**64 * SUBSET_DECAY_RATE**i) - 1 for i in range(NUM_SUBSETS)], np.uint64
)[:, None]


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.3, max_idf: float = 11.5, min_documents: int = 2
) -> DataFrame:
    """Return the ``term`` ids whose ``idf``, ln(rows / rows with the term), is within the bounds.

    The defaults keep terms that occur in 0.001% to 10% of all rows and in at least two rows, which
    bounds the lexicon size as the corpus grows. Terms are case-insensitive runs of letters and
    digits. All rows are counted, including duplicate and empty ones.

    A large cluster of exact or near duplicates makes all of its own terms common, which would
    leave it with no lexicon terms. Common terms are therefore recounted without the rows that they
    dominate, and any that are no longer common stay in the lexicon regardless of their ``idf``.
    """
    prepare_workers(docs.sparkSession)
    texts_df = docs.select(utf8("text").alias("text"))
    terms_df = checkpointed(
        texts_df.mapInArrow(_count_document_frequencies, "term long, documents long")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .withColumn("idf", log(docs.count() / col("documents")))
        .filter((col("idf") <= max_idf) & (col("documents") >= min_documents))
    )
    common_terms_df = _refine_common_terms(
        texts_df, terms_df.filter(col("idf") < min_idf), min_idf
    )
    return checkpointed(terms_df.join(broadcast(common_terms_df), "term", "left_anti"))


def with_fingerprints(
    df: DataFrame, lexicon: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a ``fingerprint`` column for ``text``, or one per output-to-input entry in ``columns``.

    A text without lexicon terms falls back to the SHA-256 of its bytes, so it only matches exact
    duplicates. Null is treated as the empty string. A small enough lexicon is broadcast to avoid a
    shuffle. A larger one is joined, with the same result.
    """
    columns = columns or {"fingerprint": "text"}
    spark = df.sparkSession
    terms_df = lexicon.select("term")
    if not fits_broadcast(terms_df):
        for output_col, text_col in columns.items():
            df = _with_joined_fingerprint(df, terms_df, output_col, text_col)
        return df

    prepare_workers(spark)
    broadcast_lexicon = spark.sparkContext.broadcast(
        np.sort(terms_df.toArrow()["term"].to_numpy())
    )

    def imatch(text_lists: pa.Array) -> pa.Array:
        """Fingerprint each distinct text once per batch, across all input columns."""
        texts = text_lists.values.dictionary_encode()
        terms = map(_distinct_terms, texts.dictionary.to_pylist())
        fingerprints = pa.array(
            (
                signatures(_filter_to_lexicon(ids, broadcast_lexicon.value))
                for ids in terms
            ),
            pa.string(),
        )
        return pa.ListArray.from_arrays(
            text_lists.offsets, fingerprints.take(texts.indices)
        )

    fingerprints = arrow_udf(imatch, "array<string>")(
        array(*map(utf8, columns.values()))
    )
    fingerprint_cols = (
        coalesce(fingerprints[i], _digest(text_col))
        for i, text_col in enumerate(columns.values())
    )
    return df.withColumns(dict(zip(columns, fingerprint_cols)))


def likeness(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two texts' lexicon terms; equal fingerprints score 1.

    Across all subsets, texts with similarity J share ln(1 - J) / ln(SUBSET_DECAY_RATE) signatures
    on average. The estimate solves this for J.
    """
    left_sigs = split(left, " ")
    right_sigs = split(right, " ")
    num_shared = size(array_intersect(left_sigs, right_sigs))
    return when(left_sigs == right_sigs, 1.0).when(
        left_sigs != right_sigs, 1 - F.pow(lit(SUBSET_DECAY_RATE), num_shared)
    )


def signatures(terms: np.ndarray) -> str | None:
    """Return the space-separated signatures of sorted distinct lexicon terms, or None if empty."""
    subset_ids, term_indices = np.nonzero(
        terms.view(np.uint64) * _HASH_MULTIPLIERS <= _HASH_THRESHOLDS
    )
    term_bytes = terms[term_indices].tobytes()
    offsets = (
        terms.itemsize * np.searchsorted(subset_ids, np.arange(NUM_SUBSETS + 1))
    ).tolist()
    hashes = [
        xxh64_hexdigest(term_bytes[start:end], subset_id)[:_SIGNATURE_DIGITS]
        for subset_id, (start, end) in enumerate(zip(offsets, offsets[1:]))
        if start < end
    ]
    return " ".join(hashes) or None


def _with_joined_fingerprint(
    df: DataFrame, terms: DataFrame, output_col: str, text: str
) -> DataFrame:
    """Add a fingerprint column by joining to the lexicon, keying each text by its digest.

    Both joins are salted to handle skew from common terms and large clusters of duplicates.
    """

    def extract_terms(texts: pa.Array) -> pa.Array:
        return pa.array(map(_distinct_terms, texts.to_pylist()), pa.list_(pa.int64()))

    def compute_signatures(term_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(signatures, term_lists.to_numpy(zero_copy_only=False)), pa.string()
        )

    key_col, row_col = (f"{prefix}_{uuid.uuid4().hex}" for prefix in ("key", "row"))
    term_ids = apply_text_udf(df.sparkSession, extract_terms, "array<long>", text)
    doc_terms_df = df.select(_digest(text).alias(key_col), term_ids.alias("terms"))
    doc_terms_df = doc_terms_df.select(key_col, explode_outer("terms").alias("term"))
    signatures_df = (
        salted_join(doc_terms_df, terms, ["term"], "left_semi")
        .groupBy(key_col)
        .agg(
            arrow_udf(compute_signatures, "string")(
                sort_array(collect_set("term"))
            ).alias("signed")
        )
    )
    keyed_df = df.select(_digest(text).alias(key_col), struct("*").alias(row_col))
    output_row = (
        col(row_col).withField(output_col, coalesce("signed", key_col)).alias("row")
    )
    return (
        salted_join(keyed_df, signatures_df, [key_col], "left")
        .select(output_row)
        .select("row.*")
    )


def _refine_common_terms(
    texts_df: DataFrame, common: DataFrame, min_idf: float
) -> DataFrame:
    """Return the ``common`` terms that remain common after excluding the texts they dominate.

    There are at most exp(min_idf) times as many as in an average text, so they are broadcast.
    """
    term_ids = np.sort(common.select("term").toArrow()["term"].to_numpy())
    count_terms = partial(
        _count_common_terms,
        common=texts_df.sparkSession.sparkContext.broadcast(term_ids),
    )
    counts_df = checkpointed(
        texts_df.mapInArrow(count_terms, "term long, documents long")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"))
    )
    is_total = col("term").isNull()
    num_docs = counts_df.filter(is_total).agg(F.sum("documents")).first()[0] or 0
    return counts_df.filter(
        ~is_total & (col("documents") > num_docs * math.exp(-min_idf))
    ).select("term")


def _count_common_terms(
    batches: Iterator[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Count each common term's document frequency in texts below the common-term ratio threshold.

    An extra row with a null term holds the total number of those texts.
    """
    doc_freqs = np.zeros(len(common.value), np.int64)
    num_docs = 0
    for batch in batches:
        for terms in map(_distinct_terms, batch["text"].to_pylist()):
            common_terms = _filter_to_lexicon(terms, common.value)
            if len(common_terms) < _COMMON_TERM_RATIO_THRESHOLD * len(terms):
                doc_freqs[common.value.searchsorted(common_terms)] += 1
                num_docs += 1
    term_ids = pa.array([*common.value.tolist(), None], pa.int64())
    yield pa.record_batch(
        [term_ids, np.append(doc_freqs, num_docs)], names=["term", "documents"]
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = np.concatenate(
            [_distinct_terms(text) for text in batch["text"].to_pylist()]
        )
        yield pa.record_batch(
            list(np.unique_counts(terms)), names=["term", "documents"]
        )


def _distinct_terms(text: bytes) -> np.ndarray:
    terms = np.sort(word_ids(text).view(np.int64))
    return np.concatenate([terms[:1], terms[1:][terms[1:] != terms[:-1]]])


def _filter_to_lexicon(terms: np.ndarray, sorted_lexicon: np.ndarray) -> np.ndarray:
    if not sorted_lexicon.size:
        return terms[:0]
    return terms[
        sorted_lexicon.take(np.searchsorted(sorted_lexicon, terms), mode="clip")
        == terms
    ]


def _digest(text: str) -> Column:
    return sha2(utf8(text), 256)
