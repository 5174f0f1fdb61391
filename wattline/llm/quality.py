"""A quality classifier: pooled random-indexing word vectors fed into a two-layer network.

Each token hashes to a bucket with a sparse random *index vector*. Its *word vector* is that index
vector plus the normalized sum of its neighbours' index vectors in the training texts, so tokens
with similar contexts get similar vectors. A document's features are its mean word vector and the
mean absolute difference from the preceding vectors, which captures repetition that a mean hides.

Scoring is one pass over the documents with no shuffle. The model has a fixed size of 16 MB.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, xxhash64

from wattline.llm.network import MLPClassifier, fit_network
from wattline.llm.words import token_ids
from wattline.llm.workers import apply_text_udf, prepare_workers, utf8
from wattline.session import checkpointed

QUALITY_THRESHOLD = 0.3

_NUM_HASH_BUCKETS = 1 << 16
_EMBEDDING_DIM = 64
_INDEX_SIGNS = (1, -1, 1, -1)
_CONTEXT_TOKENS = 2
_POOLING_BATCH_SIZE = 4_096
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class QualityModel:
    word_vectors: np.ndarray
    network: MLPClassifier

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        return self.network.probabilities(embed_texts(texts, self.word_vectors))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    hidden_units: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1, keyed by ``doc_id``) from text alone.

    At most ``max_examples`` labelled documents are sampled by a hash of their id, so the model
    doesn't depend on row order. Only their pooled vectors are collected. Null ids and labels are
    skipped; duplicate ids resolve to the minimum label and the maximum text.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    sample_hash = xxhash64("doc_id", lit(seed))
    labelled = checkpointed(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    # Pre-filter by hash so that only likely candidates reach the single task that applies the limit.
    sample_fraction = (2 * max_examples + 100) / max(labelled.count(), 1)
    candidates = labelled.filter(sample_hash / 2.0**64 + 0.5 <= sample_fraction)
    sampled = candidates.orderBy(sample_hash).limit(max_examples)
    examples = checkpointed(
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .repartition(_TRAINING_TASKS)
    )
    vectors = _train_word_vectors(examples)
    vectors_bc = spark.sparkContext.broadcast(vectors)

    def embed_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(embed_texts(texts.to_pylist(), vectors_bc.value)),
            pa.list_(pa.float64()),
        )

    features_col = apply_text_udf(spark, embed_batch, "array<double>").alias("features")
    table = (
        examples.select(sample_hash.alias("rank"), "label", features_col)
        .toArrow()
        .sort_by("rank")
    )
    vectors_bc.unpersist()
    features = _as_matrix(table["features"], 2 * _EMBEDDING_DIM)
    network = fit_network(features, table["label"].to_numpy(), hidden_units, seed)
    return QualityModel(vectors, network)


def with_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Rows are scored independently. A null or blank text is scored as the zero vector.
    """
    scored = docs.withColumn("score", _score_column(docs.sparkSession, model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.filter(_score_column(docs.sparkSession, model) >= threshold)


def embed_texts(texts: Iterable[bytes], word_vectors: np.ndarray) -> np.ndarray:
    """Return one feature row per text: its mean word vector followed by its mean delta.

    A token's delta is the element-wise minimum of its absolute differences from the previous two
    vectors, so that repeated words are detected even when separated by punctuation.
    """
    rows = []
    for buckets in map(_token_buckets, texts):
        vector_sum, delta_sum = np.zeros((2, _EMBEDDING_DIM))
        padded = np.concatenate([[0, 0], buckets])
        for start in range(0, len(buckets), _POOLING_BATCH_SIZE):
            vectors = word_vectors.take(
                padded[start : start + _POOLING_BATCH_SIZE + 2], axis=0
            )
            current = vectors[2:]
            vector_sum += current.sum(axis=0)
            delta_sum += np.minimum(
                np.abs(current - vectors[1:-1]), np.abs(current - vectors[:-2])
            ).sum(axis=0)
        rows.append(np.concatenate([vector_sum, delta_sum]) / max(len(buckets), 1))
    return np.reshape(rows, (-1, 2 * _EMBEDDING_DIM))


def _score_column(spark: SparkSession, model: QualityModel) -> Column:
    model_bc = spark.sparkContext.broadcast(model)

    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model_bc.value.scores(texts.to_pylist()))

    return apply_text_udf(spark, quality_score, "double")


def _train_word_vectors(examples: DataFrame) -> np.ndarray:
    """Compute each bucket's word vector: its unit index vector plus its normalized context sum."""
    sum_exprs = (
        F.sum(col("context")[dim]).cast("float") for dim in range(_EMBEDDING_DIM)
    )
    context_sums = (
        examples.select(utf8("text").alias("text"))
        .mapInArrow(_sum_contexts, "slot long, context array<long>")
        .groupBy("slot")
        .agg(array(*sum_exprs).alias("context"))
        .toArrow()
    )
    vectors = np.zeros((_NUM_HASH_BUCKETS, _EMBEDDING_DIM), np.float32)
    for positions, sign in zip(_index_positions(), _INDEX_SIGNS):
        vectors[np.arange(_NUM_HASH_BUCKETS), positions] = sign / np.sqrt(
            len(_INDEX_SIGNS)
        )
    contexts = _as_matrix(context_sums["context"], _EMBEDDING_DIM)
    norms = np.linalg.norm(contexts, axis=1, keepdims=True)
    vectors[context_sums["slot"].to_numpy()] += contexts / np.maximum(norms, 1)
    return vectors


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each token's index vector to the context vectors of its neighbouring tokens."""
    sums = np.zeros((_NUM_HASH_BUCKETS, _EMBEDDING_DIM), np.int64)
    offsets = range(1, _CONTEXT_TOKENS + 1)
    for batch in batches:
        for buckets in map(_token_buckets, batch["text"].to_pylist()):
            left = [buckets[:-offset] for offset in offsets]
            right = [buckets[offset:] for offset in offsets]
            rows = np.concatenate(left + right)
            neighbours = np.concatenate(right + left)
            for positions, sign in zip(_index_positions(), _INDEX_SIGNS):
                np.add.at(
                    sums.reshape(-1),
                    rows * _EMBEDDING_DIM + positions[neighbours],
                    sign,
                )
    nonzero_buckets = np.flatnonzero(sums.any(axis=1))
    contexts = pa.FixedSizeListArray.from_arrays(
        sums[nonzero_buckets].ravel(), _EMBEDDING_DIM
    )
    yield pa.record_batch(
        {"slot": nonzero_buckets, "context": contexts.cast(pa.list_(pa.int64()))}
    )


def _token_buckets(text: bytes) -> np.ndarray:
    return (token_ids(text) % _NUM_HASH_BUCKETS).astype(np.int64)


@cache
def _index_positions() -> np.ndarray:
    """Return the dimension of each ``_INDEX_SIGNS`` entry per bucket, distinct within a bucket."""
    dimensions = np.tile(
        np.arange(_EMBEDDING_DIM, dtype=np.uint8), (_NUM_HASH_BUCKETS, 1)
    )
    return (
        np.random.default_rng(0)
        .permuted(dimensions, axis=1)[:, : len(_INDEX_SIGNS)]
        .T.copy()
    )


def _as_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)
