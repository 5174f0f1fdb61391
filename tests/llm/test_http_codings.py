"""Tests for HTTP body decoding. All bodies are synthetic, and some are deliberately corrupted."""

import gzip
import zlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from wattline.llm.http_codings import parse_codings, decode_body

BODY = "<p>grüße\r\n0\r\n\r\n</p>".encode() * 30_000
COMPRESSED = {
    "gzip": gzip.compress(BODY),
    "deflate": zlib.compress(BODY),
    "br": pa.compress(BODY, "brotli", asbytes=True),
    "zstd": pa.compress(BODY, "zstd", asbytes=True),
}


def test_content_codings_come_before_transfer_codings():
    headers = {"transfer-encoding": "Chunked", "content-encoding": "identity, br,gzip"}
    assert parse_codings(headers) == ("br", "gzip", "chunked")
    assert parse_codings({}) == ()


@pytest.mark.parametrize("coding", COMPRESSED)
def test_decompresses_body_unless_corrupted_or_too_large(coding):
    compressed = COMPRESSED[coding]
    assert decode_body(compressed, (coding,), len(BODY)) == (BODY, ())
    assert decode_body(compressed, (coding,), len(BODY) - 1) == (compressed, (coding,))
    for corrupted in (compressed[: len(compressed) // 2], b"<p>never compressed</p>"):
        assert decode_body(corrupted, (coding,), len(BODY)) == (corrupted, (coding,))


def test_decoding_stops_at_an_unknown_coding():
    assert decode_body(COMPRESSED["gzip"], ("other", "gzip"), len(BODY)) == (
        BODY,
        ("other",),
    )


@given(st.lists(st.binary(min_size=1)))
def test_chunked_decoding_requires_terminating_chunk(parts):
    chunks = b"".join(b"%x;note=1\r\n%b\r\n" % (len(part), part) for part in parts)
    complete = chunks + b"0\r\nTrailer: x\r\n\r\n"
    assert decode_body(complete, ("chunked",), 0) == (b"".join(parts), ())
    for truncated in (chunks, chunks + b"ffffffffffff\r\nshort"):
        assert decode_body(truncated, ("chunked",), 0) == (truncated, ("chunked",))
