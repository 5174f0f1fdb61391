"""Write web pages as ZIP packages, each containing a WARC file and its index.

The layout follows WACZ: ``archive/data.warc.gz`` is stored uncompressed in the ZIP file, with each
record gzipped individually, so ``indexes/index.cdx`` can address records by byte range.
"""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, struct

from wattline.llm.archive_reader import locate
from wattline.llm.warc import (
    REVISIT_PROFILE,
    format_record,
    format_index_line,
    encode_target_uri,
)
from wattline.llm.workers import prepare_workers, utf8
from wattline.operators.lookup import LookupTable
from wattline.sources.folders import Folder

_ARCHIVE_NAME = "data.warc.gz"
_EMPTY_PAGES_JSONL = (
    b'{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}\n'
)
_MANIFEST = "_packages"
_STAGING_DIR = "_drafts"
# Limit the records per package because its index is sorted in memory.
_MAX_RECORDS = 200_000


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1_000,
    package_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per page to a new folder and return the package paths.

    ``pages`` must have the columns ``page_id``, ``url`` and ``html``. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: rows with the highest id become responses, and
    the rest become revisits that reference one of them and have no payload. Null ids sort lowest,
    null HTML is treated as empty, and a null or empty URL becomes ``about:blank``.

    Each task attempt writes its own staging files. Only files from attempts that Spark commits are
    added to the manifest and moved into the folder, so readers never see partial or duplicate
    packages. Files from uncommitted attempts remain in ``<folder>/_drafts``.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    folder = Folder(spark, folder).path
    df = pages.select(col("page_id").cast("long"), "url", utf8("html").alias("payload"))
    df = df.withColumn("digest", sha2("payload", 256))
    originals = (
        df.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.max(struct("page_id", "url")).alias("original"),
        )
        .filter(col("copies") > 1)
        .drop("copies")
    )
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write = partial(
        _write_partition, folder=folder, captured_at=captured_at, limit=package_bytes
    )
    packages = (
        LookupTable(originals, ["digest"])
        .join_to(df)
        .mapInArrow(write, "package string")
    )
    packages.write.parquet(f"{folder}/{_MANIFEST}/list")
    committed = written_packages(spark, folder)
    committed.mapInArrow(_publish_partition, committed.schema).write.save(
        format="noop", mode="append"
    )
    return committed


def written_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the path of each ``package`` that ``write_packages`` committed to the folder."""
    return spark.read.schema("package string").parquet(f"{folder}/{_MANIFEST}/list")


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, captured_at: datetime, limit: int
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    fs, path = locate(folder)
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.wacz"
        fs.create_dir(f"{path}/{_STAGING_DIR}")
        _write_package(
            fs,
            _staging_path(f"{path}/{name}"),
            chain([first_page], pages),
            captured_at,
            limit,
        )
        yield pa.record_batch({"package": [f"{folder}/{name}"]})


def _publish_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move staged packages to their final paths. Retries skip packages that were already moved."""
    for batch in batches:
        for fs, path in map(locate, batch["package"].to_pylist()):
            if not fs.get_file_info(path).is_file:
                fs.move(_staging_path(path), path)
        yield batch


def _staging_path(package: str) -> str:
    folder, _, name = package.rpartition("/")
    return f"{folder}/{_STAGING_DIR}/{name}.draft"


def _write_package(
    fs: FileSystem, path: str, pages: Iterator[dict], captured_at: datetime, limit: int
) -> None:
    """Stream pages into one package until it is full. Never seeks, so any storage backend works."""
    with fs.open_output_stream(path) as stream, zipfile.ZipFile(stream, "w") as package:
        with package.open(f"archive/{_ARCHIVE_NAME}", "w", force_zip64=True) as archive:
            index, archive_digest = _write_records(archive, pages, captured_at, limit)
        digests = {f"archive/{_ARCHIVE_NAME}": archive_digest}
        for name, content in {
            "indexes/index.cdx": index,
            "pages/pages.jsonl": _EMPTY_PAGES_JSONL,
        }.items():
            package.writestr(name, content, zipfile.ZIP_DEFLATED)
            digests[name] = hashlib.sha256(content).hexdigest()
        package.writestr("datapackage.json", _build_datapackage_json(package, digests))


def _write_records(
    archive: BinaryIO, pages: Iterator[dict], captured_at: datetime, limit: int
) -> tuple[bytes, str]:
    """Write WARC records and return their sorted index and the SHA-256 of the bytes written."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    offset = 0
    archive_hash = hashlib.sha256()
    for page in pages:
        headers = _headers(page, date)
        is_revisit = headers["WARC-Type"] == "revisit"
        payload = b"" if is_revisit else page["payload"]
        record = format_record(headers, payload, len(page["payload"]))
        entry = {
            "mime": "warc/revisit" if is_revisit else "text/html",
            "digest": headers["WARC-Payload-Digest"],
            "filename": _ARCHIVE_NAME,
            "offset": offset,
            "length": len(record),
        }
        index_lines.append(
            format_index_line(headers["WARC-Target-URI"], timestamp, entry)
        )
        archive_hash.update(record)
        offset += archive.write(record)
        if offset >= limit or len(index_lines) == _MAX_RECORDS:
            break
    return b"".join(sorted(index_lines)), archive_hash.hexdigest()


def _build_datapackage_json(
    package: zipfile.ZipFile, digests: Mapping[str, str]
) -> str:
    resources = [
        {
            "name": path.rpartition("/")[2],
            "path": path,
            "hash": f"sha256:{digest}",
            "bytes": package.getinfo(path).file_size,
        }
        for path, digest in digests.items()
    ]
    return json.dumps(
        {"profile": "data-package", "wacz_version": "1.1.1", "resources": resources}
    )


def _headers(page: dict, date: str) -> dict[str, object]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    original = page["original"]
    if original is None or original["page_id"] == page["page_id"]:
        return headers
    return headers | {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, page["digest"], date),
        "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    capture_hash = hashlib.sha1(
        f"{page['page_id']} {digest} {date} {page['url']}".encode()
    )
    return f"<{uuid.UUID(bytes=capture_hash.digest()[:16], version=5).urn}>"
