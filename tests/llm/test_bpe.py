import base64
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.build import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_numbered_docs,
    prose,
)
from wattline.llm.bpe import Vocabulary, with_decoded, with_round_trip, with_token_ids
from wattline.llm.merge_trees import PairRanks, merge_pieces
from wattline.llm.queries import bpe_round_trip

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return Vocabulary.from_file(str(tokenizer_dir / "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library_ids(tokenizer_dir):
    lines = map(
        bytes.split, (tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def naive_bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in piece]
    while True:
        pairs = enumerate(left + right for left, right in zip(parts, parts[1:]))
        candidates = [(ranks[pair], pos) for pos, pair in pairs if pair in ranks]
        if not candidates:
            return [ranks[part] for part in parts]
        _, pos = min(candidates)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(st.text("ab", max_size=20), max_size=6),
    st.sampled_from([1, 40]),
)
def test_merge_pieces_matches_naive_bpe(tokens, pieces, num_copies):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    pieces = [piece.encode() for piece in pieces] * num_copies
    merged = merge_pieces(pa.array(pieces, pa.binary()), PairRanks(ranks))
    assert merged.to_pylist() == [naive_bpe_merge(piece, ranks) for piece in pieces]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text("'strevmldA1 .\n\t\u00a0\u3000é语", max_size=25) | st.text(), max_size=8
    )
)
def test_batch_encoding_matches_tiktoken(vocabulary, library_ids, texts):
    utf8_texts = pa.array([text.encode() for text in texts], pa.binary())
    token_ids = vocabulary.encode(utf8_texts)
    assert token_ids.to_pylist() == [library_ids(text) for text in texts]
    assert vocabulary.decode(token_ids) == utf8_texts


def test_round_trip_preserves_edge_case_and_long_texts(spark, vocabulary, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 20_000,
        " " * 5_000 + "z",
        prose(0, 100_000),
    ]
    docs = make_numbered_docs(spark, texts).withColumns(
        {"token_ids": lit(1), "decoded": lit(2)}
    )
    rows = (
        with_decoded(with_token_ids(docs, vocabulary), vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in rows] == [library_ids(text) for text in texts]
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    docs = spark.sql("SELECT 1 AS doc_id, cast(X'61FF62' AS string) AS text")
    assert collect_column_by_id(with_round_trip(docs, vocabulary), "decoded") == [
        "a\ufffdb".encode()
    ]


def test_unknown_token_ids_decode_to_replacement_character(spark):
    df = spark.sql(
        "FROM VALUES (1, array(97, 256, -1, null)), (2, null) AS t(doc_id, token_ids)"
    )
    decoded = collect_column_by_id(with_decoded(df, Vocabulary(BYTE_RANKS)), "decoded")
    assert decoded == ["a\ufffd\ufffd\ufffd".encode(), b""]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert with_round_trip(make_numbered_docs(spark, []), vocabulary).isEmpty()


def test_bpe_round_trip_hashes_token_ids_and_decoded_text(spark, sample, library_ids):
    def make_expected_row(doc: dict) -> tuple:
        token_ids = library_ids(doc["text"])
        digests = (
            sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, token_ids)), doc["text"])
        )
        return doc["doc_id"], len(token_ids), *digests

    expected = sorted(
        map(make_expected_row, pq.read_table(f"{sample}/documents.parquet").to_pylist())
    )
    assert collect_sorted(bpe_round_trip(spark, sample)) == expected
