"""Decode the transfer and content codings of HTTP bodies stored by crawlers."""

import re
from collections.abc import Mapping

import pyarrow as pa

# Maps HTTP codings to PyArrow codecs. The gzip codec also reads the zlib format used by "deflate".
_CODECS = {
    "gzip": "gzip",
    "x-gzip": "gzip",
    "deflate": "gzip",
    "br": "brotli",
    "zstd": "zstd",
}
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_READ_BUFFER_BYTES = 1 << 18


def parse_codings(headers: Mapping[str, str]) -> tuple[str, ...]:
    """Return the codings listed in the headers, in the order they were applied."""
    raw_codings = (
        f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}"
    )
    return tuple(
        name
        for name in raw_codings.lower().replace(",", " ").split()
        if name != "identity"
    )


def decode_body(
    body: bytes, codings: tuple[str, ...], max_bytes: int
) -> tuple[bytes, tuple[str, ...]]:
    """Decode the body as far as possible and return it with any remaining codings.

    Decoding stops if a coding is unsupported, the data is corrupt or the decompressed size would
    exceed ``max_bytes``. This avoids data loss and protects workers from decompression bombs.
    """
    while codings:
        coding = codings[-1]
        decoded = (
            _decode_chunked(body)
            if coding == "chunked"
            else _decompress(body, coding, max_bytes)
        )
        if decoded is None:
            break
        body, codings = decoded, codings[:-1]
    return body, codings


def _decode_chunked(body: bytes) -> bytes | None:
    decoded, offset = bytearray(), 0
    while header := _CHUNK_HEADER_PATTERN.match(body, offset):
        start = header.end()
        end = header.end() + int(header[1], 16)
        if start == end:
            return bytes(decoded)
        if not body.startswith(b"\r\n", end):
            break
        decoded += body[start:end]
        offset = end + 2
    return None


def _decompress(body: bytes, coding: str, max_bytes: int) -> bytes | None:
    if coding not in _CODECS:
        return None
    decoded = bytearray()
    try:
        with pa.CompressedInputStream(pa.BufferReader(body), _CODECS[coding]) as stream:
            while len(decoded) <= max_bytes and (
                chunk := stream.read(_READ_BUFFER_BYTES)
            ):
                decoded += chunk
    except OSError:
        return None
    return bytes(decoded) if len(decoded) <= max_bytes else None
