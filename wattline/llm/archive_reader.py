"""Read WARC records directly from ZIP packages such as WACZ files, without extracting them.

``read_index`` builds a table of byte ranges using only the packages' ZIP directories and indexes.
Filter that table as needed; ``read_records`` then fetches only those ranges in parallel, so a large
package is split across many tasks and fetching a few pages takes only a few reads. ::

    entries = with_originals(read_index(find_packages(spark, "s3a://crawl/2024")))
    pages = read_records(entries.where(F.col("url").contains("example.org")))
"""

import gzip
import io
import json
import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache, partial
from itertools import groupby, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, replace, struct, url_decode, when
from pyspark.sql.pandas.types import from_arrow_schema

from wattline.llm.warc import Record, parse_record
from wattline.llm.workers import prepare_workers
from wattline.llm.zip_directory import (
    DEFLATED,
    STORED,
    CorruptArchiveError,
    ZipMember,
    members,
)
from wattline.operators.lookup import LookupTable
from wattline.session import checkpointed

_RANGE_FIELDS = {"package": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_ENTRY_SCHEMA = pa.schema(
    _RANGE_FIELDS | dict.fromkeys(["url", "timestamp", "mime", "digest"], pa.string())
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "refers_to": pa.int64(),
        "http_status": pa.int32(),
        "content_type": pa.string(),
        "codings": pa.list_(pa.string()),
        "payload": pa.binary(),
    }
)
_INDEX_NAME_PATTERN = re.compile(r".*\.cdxj?(\.gz)?")
_ENTRY_BATCH_SIZE = 10_000
_STRIPE_BYTES = 1 << 20
_TASK_BYTES = 128 << 20
_PAYLOAD_BATCH_BYTES = 4 << 20


def find_packages(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Recursively list the ``package`` paths under a folder without opening any files."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    decoded_path = url_decode(replace("path", lit("+"), lit("%2B")))
    return files.select(decoded_path.alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return the ``package``, ``offset``, ``length`` and index fields of each indexed record.

    The index fields are ``url``, ``timestamp``, ``mime`` and ``digest``. Indexes are CDXJ members
    and may be uncompressed, deflated or gzipped. A package that is corrupt, has no index, or has
    ZIP-compressed archives raises ``CorruptArchiveError``; records are never skipped silently.
    """
    spark = packages.sparkSession
    prepare_workers(spark)
    paths = packages.select("package").dropna().distinct()
    repartitioned = paths.repartition(spark.sparkContext.defaultParallelism)
    return checkpointed(
        repartitioned.mapInArrow(_read_index_batches, from_arrow_schema(_ENTRY_SCHEMA))
    )


def with_originals(entries: DataFrame) -> DataFrame:
    """Add ``original`` to revisits: the byte range of a same-digest response in any package."""
    is_revisit = col("mime").eqNullSafe("warc/revisit")
    revisit_digests = entries.where(is_revisit).select("digest").distinct()
    responses = entries.where(~is_revisit).groupBy("digest")
    originals = responses.agg(F.min(struct(*_RANGE_FIELDS)).alias("original")).join(
        revisit_digests, "digest"
    )
    joined = LookupTable(originals, ["digest"]).join_to(entries.drop("original"))
    return joined.withColumn("original", when(is_revisit, col("original")))


def read_records(
    entries: DataFrame, decode: bool = True, max_inflated_bytes: int = 64 << 20
) -> DataFrame:
    """Fetch the entries' records, coalescing reads that start in the same 1 MiB package stripe.

    The columns are ``page_id`` (null if the record has none), ``url``, ``record_type``,
    ``record_id``, ``date``, ``refers_to``, ``http_status``, ``content_type``, ``codings`` and
    ``payload``. A revisit gets the payload of its ``original`` and that record's page id in
    ``refers_to``; both are null if it has no original.

    With ``decode``, HTTP payloads are dechunked and decompressed. A payload that is corrupt or
    would exceed ``max_inflated_bytes`` stays encoded; ``codings`` lists the remaining encodings.
    """
    spark = entries.sparkSession
    prepare_workers(spark)
    # Size tasks by record bytes; by default Spark would size them by the small index entries.
    (total_bytes,) = entries.agg(F.sum("length")).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (total_bytes or 0) // _TASK_BYTES
    )
    read = partial(_read_record_batches, decode=decode, max_bytes=max_inflated_bytes)
    return (
        entries.select(*_RANGE_FIELDS, *{"original"}.intersection(entries.columns))
        .repartition(num_partitions, "package", floor(col("offset") / _STRIPE_BYTES))
        .sortWithinPartitions("package", "offset")
        .mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))
    )


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and a path within it."""
    if path.startswith("/"):
        path = f"file:{path}"
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _read_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packages = (
        package for batch in batches for package in batch["package"].to_pylist()
    )
    entries = (
        entry for package in packages for entry in _read_package_entries(package)
    )
    while rows := list(islice(entries, _ENTRY_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _read_package_entries(package: str) -> Iterator[dict]:
    with _error_context(package), _open_package(package) as file:
        yield from (
            entry | {"package": package} for entry in _read_indexed_ranges(file)
        )


def _read_indexed_ranges(file: pa.NativeFile) -> Iterator[dict]:
    """Yield the entries of all indexes, with offsets relative to the start of the package."""
    unencrypted = [member for member in members(file) if not member.is_encrypted]
    indexes = [
        member for member in unencrypted if _INDEX_NAME_PATTERN.fullmatch(member.name)
    ]
    if not indexes:
        raise CorruptArchiveError("it has no index")
    archives = {
        member.name.removeprefix("archive/"): (
            member.data_offset(file),
            member.stored_size,
        )
        for member in unencrypted
        if member.method == STORED and ".warc" in member.name
    }
    for line in (line for index in indexes for line in _read_member_lines(file, index)):
        if line.isspace() or line.startswith(b"!meta "):
            continue
        _, timestamp, fields = line.split(b" ", 2)
        entry = json.loads(fields)
        start, size = archives.get(entry["filename"].removeprefix("archive/"), (0, 0))
        offset = int(entry["offset"])
        length = int(entry["length"])
        if not 0 <= offset < offset + length <= size:
            raise CorruptArchiveError(
                f"{entry['filename']} is missing, too short or not stored"
            )
        yield entry | {
            "timestamp": timestamp.decode(),
            "offset": start + offset,
            "length": length,
        }


def _read_member_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    stream = file.get_stream(member.data_offset(file), member.stored_size)
    if member.method == DEFLATED:
        stream = _DeflateReader(stream)
    elif member.method != STORED:
        raise CorruptArchiveError(
            f"{member.name} has the unknown compression {member.method}"
        )
    buffered = io.BufferedReader(stream, 1 << 20)
    return (
        gzip.GzipFile(fileobj=buffered, mode="rb")
        if member.name.endswith(".gz")
        else buffered
    )


class _DeflateReader(io.RawIOBase):
    """A reader that decompresses a raw deflate stream in bounded chunks."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                len(buffer)
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not decompressed and not self._inflater.eof:
                raise CorruptArchiveError("an index is cut off")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_record_batches(
    batches: Iterator[pa.RecordBatch], decode: bool, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    def parse(record_bytes: bytes) -> Record:
        record = parse_record(record_bytes)
        return record.decoded(max_bytes) if decode else record

    rows, batch_bytes = [], 0
    for row in _fetch_records(
        (entry for batch in batches for entry in batch.to_pylist()), parse
    ):
        rows.append(row)
        batch_bytes += len(row["payload"] or b"")
        if batch_bytes >= _PAYLOAD_BATCH_BYTES or len(rows) == _ENTRY_BATCH_SIZE:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _fetch_records(
    entries: Iterator[dict], parse: Callable[[bytes], Record]
) -> Iterator[dict]:
    """Yield record rows with one read per stripe. Entries must be sorted by package and offset."""
    open_cached = lru_cache(16)(_open_package)

    @lru_cache(8)
    def read_original(package: str, offset: int, length: int) -> Record:
        with _error_context(package):
            return parse(open_cached(package).read_at(length, offset))

    stripes = groupby(
        entries, lambda entry: (entry["package"], entry["offset"] // _STRIPE_BYTES)
    )
    for (package, _), stripe in stripes:
        ranges = [
            (e["offset"], e["offset"] + e["length"], e.get("original")) for e in stripe
        ]
        base_offset = ranges[0][0]
        buffer = open_cached(package).read_at(
            max(end for _, end, _ in ranges) - base_offset, base_offset
        )
        for start, end, original_range in ranges:
            with _error_context(f"{package} at {start}"):
                record = parse(buffer[start - base_offset : end - base_offset])
            yield _row(record, original_range and read_original(**original_range))


def _row(record: Record, original: Record | None) -> dict:
    row = {
        "page_id": _page_id(record),
        "url": record.headers.get("warc-target-uri"),
        "record_type": record.headers.get("warc-type"),
        "record_id": record.headers.get("warc-record-id"),
        "date": record.headers.get("warc-date"),
        "http_status": record.http_status,
    }
    if row["record_type"] != "revisit":
        return row | _content_fields(record)
    if original is None:
        return row | {"payload": None}
    return row | _content_fields(original) | {"refers_to": _page_id(original)}


def _content_fields(record: Record) -> dict:
    return {
        name: getattr(record, name) for name in ("content_type", "codings", "payload")
    }


def _page_id(record: Record) -> int | None:
    return int(record.headers["page-id"]) if "page-id" in record.headers else None


@contextmanager
def _error_context(place: str) -> Iterator[None]:
    try:
        yield
    except CorruptArchiveError as error:
        raise CorruptArchiveError(f"{place}: {error}") from error


def _open_package(package: str) -> pa.NativeFile:
    fs, path = locate(package)
    return fs.open_input_file(path)
