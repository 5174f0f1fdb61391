"""Serialize and parse individual WARC 1.1 records, and format their CDXJ index lines."""

import gzip
import json
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

from wattline.llm.http_codings import parse_codings, decode_body
from wattline.llm.zip_directory import CorruptArchiveError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 4
_STATUS_LINE = re.compile(r"HTTP/\S+ +([0-9]{3})\b")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_URI_PARTS = re.compile(r"(?:[^:/?#]*://)?(?:www\.)?([^/?#]*)([^#]*)")


class Record(NamedTuple):
    """A WARC record's headers (keyed by lowercase name) and payload (HTTP body or whole block).

    ``codings`` are the HTTP codings applied to the payload, such as gzip and chunked, in order.
    """

    headers: dict[str, str]
    payload: bytes
    content_type: str | None
    http_status: int | None = None
    codings: tuple[str, ...] = ()

    def decoded(self, max_bytes: int) -> "Record":
        payload, codings = decode_body(self.payload, self.codings, max_bytes)
        return self._replace(payload=payload, codings=codings)


def encode_target_uri(url: str | None) -> str:
    """Percent-encode URL characters that would terminate a header or an index field."""
    return (
        _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url) if url else "about:blank"
    )


def format_record(
    headers: Mapping[str, object], payload: bytes, full_size: int
) -> bytes:
    """Build a gzipped record for an HTML response of ``full_size`` bytes, omitting null headers."""
    block = _HTTP_HEADER_TEMPLATE.format(full_size).encode() + _BLANK_LINE + payload
    content_headers = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    fields = {**headers, **content_headers}.items()
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    record = _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])
    return gzip.compress(record, _GZIP_LEVEL, mtime=0)


def parse_record(data: bytes) -> Record:
    """Parse one record, optionally gzipped. Content-Length, not a delimiter, bounds the payload."""
    try:
        record = gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(f"a record can't be inflated: {error}") from error
    version, headers, rest = _split_message(record)
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(rest)
    ):
        raise CorruptArchiveError("the indexed range doesn't hold a whole WARC record")
    block = rest[: int(length)]
    if not headers.get("content-type", "").startswith("application/http"):
        return Record(headers, block, headers.get("content-type"))
    first_line, http_headers, body = _split_message(block)
    status = int(match[1]) if (match := _STATUS_LINE.match(first_line)) else None
    return Record(
        headers,
        body,
        http_headers.get("content-type"),
        status,
        parse_codings(http_headers),
    )


def format_index_line(uri: str, timestamp: str, fields: Mapping[str, object]) -> bytes:
    """Format a CDXJ line. Its key reverses the URI's host so that a site's pages sort together."""
    host, rest = _URI_PARTS.match(uri.lower()).groups()
    key = f"{','.join(reversed(host.split('.')))}){rest or '/'}"
    return f"{key} {timestamp} {json.dumps({'url': uri, **fields})}\n".encode()


def _split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its first line, headers and remaining bytes."""
    head, _, rest = message.partition(_BLANK_LINE)
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    return (
        first_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        rest,
    )
