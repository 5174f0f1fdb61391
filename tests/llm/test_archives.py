"""Web archive tests. All pages and archives are synthetic, and some are deliberately corrupt."""

import gzip
import json
import zipfile
from hashlib import sha256
from importlib import resources
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.build import make_df, collect_sorted
from tests.compare import assert_same_rows, run_duckdb_sql
from tests.llm.corpus import prose
from wattline.llm.archive_reader import (
    find_packages,
    read_index,
    read_records,
    with_originals,
)
from wattline.llm.archive_writer import write_packages, written_packages
from wattline.llm.queries import archive_round_trip
from wattline.llm.warc import format_record, parse_record
from wattline.llm.zip_directory import CorruptArchiveError, members

PAGES_SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
UNCOMPRESSED_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n http://a.example/\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def write_third_party_package(
    path: Path,
    method: int = zipfile.ZIP_STORED,
    offset: int = 7,
    record: bytes = UNCOMPRESSED_RECORD,
) -> None:
    """Write a third-party-style package: an uncompressed WARC, gzipped index and ZIP comment."""
    entry = {"filename": "a.warc", "offset": str(offset), "length": str(len(record))}
    index = f"!meta 0 {{}}\nexample,a)/ 20240101000000 {json.dumps(entry)}\n\n"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        package.writestr("archive/a.warc", b"ignored" + record, method)
        package.writestr("indexes/index.cdx.gz", gzip.compress(index.encode()))
        package.comment = b"PK\x05\x06 is not the end of this file"


def round_trip(pages_df, folder: Path, **options):
    return read_records(
        with_originals(read_index(write_packages(pages_df, str(folder), **options)))
    )


@pytest.mark.parametrize("zip64_from", [2**31 - 1, 10])
def test_locates_members_in_zip_and_zip64_archives(tmp_path, monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"empty": b"", "größer.txt": b"a" * 300, "tiny": b"b"}
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        for name, content in contents.items():
            package.writestr(name, content)
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()) == (zip64_from == 10)
    with pa.OSFile(str(tmp_path / "a.zip")) as file:
        actual = {
            m.name: file.read_at(m.stored_size, m.data_offset(file))
            for m in members(file)
        }
    assert actual == contents


def test_locates_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as sparse_file:
        sparse_file.seek(5 << 30)
        with zipfile.ZipFile(sparse_file, "w") as package:
            package.writestr("far", "away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = members(file)
        assert member.header_offset == 5 << 30
        assert file.read_at(4, member.data_offset(file)) == b"away"


@pytest.mark.parametrize("content", [b"", b"PK\x05\x06", b"not a ZIP file" * 10])
def test_rejects_non_zip_files(content):
    with pytest.raises(CorruptArchiveError):
        list(members(pa.BufferReader(content)))


def test_parses_warc_like_payload_and_rejects_corrupt_records():
    record = format_record(
        {"WARC-Type": "response"}, UNCOMPRESSED_RECORD, len(UNCOMPRESSED_RECORD)
    )
    assert parse_record(record).payload == UNCOMPRESSED_RECORD
    for corrupt_record in (record[:-9], UNCOMPRESSED_RECORD[:-6], b"hello"):
        with pytest.raises(CorruptArchiveError):
            parse_record(corrupt_record)


def test_round_trip_resolves_revisits_across_packages(
    spark, tmp_path, without_broadcasts
):
    url = "http://a.example/"
    long_text = prose(1, 300_000)
    rows = [
        (1, url, LARGE),
        (9, url, LARGE),
        (9, url, LARGE),
        (None, url, LARGE),
        (2, url, SMALL),
    ]
    rows += [
        (3, url, SMALL),
        (4, None, None),
        (-5, "a b\r\nWARC-Type: x", ""),
        (6, url, long_text),
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, rows).withColumns(
        dict.fromkeys(["digest", "original"], lit(1))
    )
    records_df = round_trip(pages_df, tmp_path / "a folder+%", package_bytes=1)
    assert len(list(tmp_path.glob("*/*.wacz"))) == len(rows)
    assert collect_sorted(
        records_df, "page_id", "url", "record_type", "refers_to", "payload"
    ) == [
        (None, url, "revisit", 9, LARGE.encode()),
        (-5, "a%20b%0D%0AWARC-Type:%20x", "response", None, b""),
        (1, url, "revisit", 9, LARGE.encode()),
        (2, url, "response", None, SMALL.encode()),
        (3, url, "response", None, SMALL.encode()),
        (4, "about:blank", "response", None, b""),
        (6, url, "response", None, long_text.encode()),
        *[(9, url, "response", None, LARGE.encode())] * 2,
    ]


def test_packages_are_valid_zip_files_and_orphan_files_are_ignored(spark, tmp_path):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n, f"http://www.a.example/{n}", LARGE) for n in (1, 2)]
    )
    write_packages(pages_df.coalesce(1), str(tmp_path))
    (path,) = tmp_path.glob("*.wacz")
    with zipfile.ZipFile(path) as package:
        warc = gzip.decompress(package.read("archive/data.warc.gz"))
        assert package.read("indexes/index.cdx").startswith(b"example,a)/1 ")
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            content = package.read(resource["path"])
            assert resource["hash"] == f"sha256:{sha256(content).hexdigest()}"
            assert resource["bytes"] == len(content)
    revisit, response = (
        parse_record(b"WARC/1.1" + part) for part in warc.split(b"WARC/1.1")[1:]
    )
    assert (revisit.payload, response.payload) == (b"", LARGE.encode())
    assert revisit.headers["warc-refers-to"] == response.headers["warc-record-id"]

    (tmp_path / "from-a-lost-executor.wacz").write_bytes(path.read_bytes()[:100])
    index_df = read_index(written_packages(spark, str(tmp_path)))
    unresolved_df = read_records(index_df.filter(col("url").endswith("/1")))
    assert collect_sorted(unresolved_df, "page_id", "refers_to", "payload") == [
        (1, None, None)
    ]


def test_finds_and_reads_third_party_packages(spark, tmp_path):
    write_third_party_package(tmp_path / "a b+c.zip")
    records_df = read_records(read_index(find_packages(spark, str(tmp_path))))
    assert collect_sorted(records_df, "page_id", "url", "record_type", "payload") == [
        (None, "http://a.example/", "resource", b"hello")
    ]


def test_http_response_decoding_respects_options(spark, tmp_path):
    compressed = gzip.compress(b"<p>gone</p>")
    chunked = b"%x\r\n%b\r\n0\r\n\r\n" % (len(compressed), compressed)
    http_response = (
        b"HTTP/1.1 404 Not Found\r\ncontent-type: text/html\r\nContent-Encoding: gzip\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n%b" % chunked
    )
    record = (
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\n"
        b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(http_response), http_response)
    )
    write_third_party_package(tmp_path / "crawl.wacz", record=record)
    index_df = read_index(find_packages(spark, str(tmp_path)))

    def collect_records(**options) -> list[tuple]:
        columns = ("http_status", "content_type", "codings", "payload")
        return collect_sorted(read_records(index_df, **options), *columns)

    assert collect_records() == [(404, "text/html", [], b"<p>gone</p>")]
    assert collect_records(max_inflated_bytes=5) == [
        (404, "text/html", ["gzip"], compressed)
    ]
    assert collect_records(decode=False) == [
        (404, "text/html", ["gzip", "chunked"], chunked)
    ]


@pytest.mark.parametrize("fault", [{"method": zipfile.ZIP_DEFLATED}, {"offset": 8}])
def test_range_read_error_includes_package_name(spark, tmp_path, fault):
    write_third_party_package(tmp_path / "faulty.wacz", **fault)
    with pytest.raises(
        Exception, match="faulty.wacz: a.warc is missing, too short or not stored"
    ):
        read_index(find_packages(spark, str(tmp_path)))


def test_empty_input_writes_no_packages(spark, tmp_path):
    assert round_trip(make_df(spark, PAGES_SCHEMA, []), tmp_path).isEmpty()
    assert not list(tmp_path.glob("*.wacz"))


def test_archive_round_trip_matches_reference_sql(spark, sample, tmp_path):
    pages_df = spark.read.parquet(f"{sample}/pages.parquet")
    duplicates_df = pages_df.withColumn("page_id", -1 - col("page_id"))
    pages_df.union(duplicates_df).write.parquet(f"{tmp_path}/pages.parquet")
    sql = (resources.files("wattline.llm") / "sql" / "archived_records.sql").read_text()
    assert_same_rows(
        archive_round_trip(spark, str(tmp_path)), run_duckdb_sql(tmp_path, sql)
    )
