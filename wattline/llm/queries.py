"""Jobs that run the corpus operators on a corpus directory with production settings.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations`` as
``<name>.parquet``. Tokenizer files come from ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha1,
    sha2,
    size,
)

from wattline.llm.archive_reader import read_index, read_records, with_originals
from wattline.llm.archive_writer import write_packages
from wattline.llm.bpe import Vocabulary, with_round_trip
from wattline.llm.decontamination import flag_contaminated
from wattline.llm.frames import read_table
from wattline.llm.licenses import (
    aggregate_document_licenses,
    detect_license_paragraphs,
    train_license_model,
)
from wattline.llm.pretokens import load_tokenizer
from wattline.llm.quality import QualityModel, train_quality_model, with_quality_score
from wattline.llm.simhash import group_near_duplicates
from wattline.llm.token_counts import (
    TokenCounter,
    find_frequent_pretokens,
    with_token_counts,
)
from wattline.llm.urls import ALLOW, BLOCK, UrlRule, is_symbol_spam, classify_urls
from wattline.session import new_run_folder

CONTEXT_TOKENS = 4_096
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families whose notices appear in each document."""
    docs = read_table(spark, data_dir, "documents")
    return aggregate_document_licenses(
        docs, detect_license_paragraphs(docs, train_license_model(spark))
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to ZIP-packaged WARC files, read them back and return record metadata."""
    packages = write_packages(
        read_table(spark, data_dir, "pages"), new_run_folder(spark)
    )
    return read_records(with_originals(read_index(packages))).select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = load_tokenizer(
        _resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    counts = with_token_counts(
        docs, TokenCounter(tokenizer, find_frequent_pretokens(docs, tokenizer))
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to its host's symbol spam rate."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, pages.select("url", is_symbol_spam("html").alias("is_bad")), URL_RULES
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenized(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_quality_score(docs, quality_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, with digests for downstream verification."""
    vocabulary = Vocabulary.from_file(
        _resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return with_round_trip(docs, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the corpus labels, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _resolve_tokenizer_path(filename: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
