import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.build import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_numbered_docs, prose
from wattline.llm.pretokens import load_tokenizer
from wattline.llm.queries import token_counts
from wattline.llm.token_counts import (
    MAX_KEY_BYTES,
    MISSING,
    LengthTable,
    TokenCounter,
    find_frequent_pretokens,
    with_token_counts,
)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def reference_token_counter(path: str):
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(
    scope="module",
    params=[SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"],
)
def tokenizers(request, tokenizer_dir):
    path = str(tokenizer_dir / request.param)
    return load_tokenizer(path), reference_token_counter(path)


@given(
    st.dictionaries(st.binary(max_size=20), st.integers(1, 16)), st.lists(st.binary())
)
def test_length_table_finds_only_stored_keys_within_size_limit(lengths, extra_keys):
    lookup_keys = [*lengths, *extra_keys, *(key + b"\0" for key in lengths)]
    actual = LengthTable(lengths).lookup(pa.array(lookup_keys, pa.binary()))
    short_entries = {
        key: length for key, length in lengths.items() if len(key) <= MAX_KEY_BYTES
    }
    assert actual.tolist() == [short_entries.get(key, MISSING) for key in lookup_keys]


@settings(deadline=None)
@given(st.lists(st.text("the ▁\n\r.1é<s>/", max_size=30) | st.text(), max_size=6))
def test_batch_counts_match_reference_tokenizer(tokenizers, texts):
    tokenizer, reference_count = tokenizers
    counter = TokenCounter(tokenizer, tokenizer.split(texts[:2])[0].to_pylist())
    counts = counter.count(pa.array([text.encode() for text in texts], pa.binary()))
    assert counts.tolist() == [reference_count(text) for text in texts]


def test_counts_edge_case_and_long_texts_without_shuffle(spark, tokenizers):
    tokenizer, reference_count = tokenizers
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ab" * 5_000, prose(0, 30_000)]
    docs = make_numbered_docs(spark, texts).withColumns(
        {"n_tokens": lit("x"), "summary": lit(0)}
    )
    counts_df = with_token_counts(
        docs, TokenCounter(tokenizer, find_frequent_pretokens(docs, tokenizer))
    )
    expected = [
        (n, len((t or "").encode()), reference_count(t)) for n, t in enumerate(texts)
    ]
    assert collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens") == expected
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_finds_frequent_pretokens_across_partitions(spark, tokenizer_dir):
    tokenizer = load_tokenizer(str(tokenizer_dir / SENTENCEPIECE_MODEL))
    docs = make_numbered_docs(
        spark, [f"often often less less often rare{n}" for n in range(20)]
    )
    assert find_frequent_pretokens(docs.repartition(4), tokenizer, capacity=2) == [
        b" often",
        b" less",
    ]
    assert find_frequent_pretokens(docs.limit(0), tokenizer) == []
    assert with_token_counts(docs.limit(0), TokenCounter(tokenizer)).isEmpty()


def test_token_count_job_flags_documents_over_limit(spark, sample, tokenizer_dir):
    reference_count = reference_token_counter(str(tokenizer_dir / SENTENCEPIECE_MODEL))
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    count_rows = (
        (doc["doc_id"], len(doc["text"].encode()), reference_count(doc["text"]))
        for doc in docs
    )
    expected = sorted((*row, row[-1] > 4096) for row in count_rows)
    assert any(over_limit for *_, over_limit in expected)
    assert collect_sorted(token_counts(spark, sample)) == expected
