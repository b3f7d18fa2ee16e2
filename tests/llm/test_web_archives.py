"""Tests for web archive round trips and compatibility with standard ZIP and gzip tools."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import defaultdict
from datetime import datetime

import pyarrow as pa
import pytest

from perkmill.llm import queries, web_archives
from perkmill.llm.tasks import warc
from perkmill.llm.tasks.zip_directory import CorruptArchiveError, read_directory
from tests.llm import plain
from tests.llm.rows import create_df_with_extra_columns
from tests.support import assert_rows_equal, data_dir, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2025, 1, 2, 3, 4, 5)

# Synthetic pages, including a URL with an injected header and a body that mimics a WARC record.
EDGE_CASE_PAGES = [
    *(
        (100 + i, f"http://a.example/{i}", text)
        for i, text in enumerate(plain.EDGE_CASE_TEXTS)
    ),
    *((page_id, None, "<p>copy</p>") for page_id in [1, 2, 2, 9, 9, None]),
    (20, "http://b.example/ä b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (None, "", "no id"),
]


def expected_records(pages, min_revisit_bytes=0):
    page_ids_by_payload = defaultdict(list)
    for page_id, _, html in pages:
        page_ids_by_payload[(html or "").encode()].append(page_id)
    for payload, page_ids in page_ids_by_payload.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        max_page_id = max(
            (page_id for page_id in page_ids if page_id is not None), default=None
        )
        for page_id in page_ids:
            if page_id == max_page_id or len(payload) < min_revisit_bytes:
                yield page_id, payload, digest, "response", None
            else:
                yield page_id, payload, digest, "revisit", max_page_id


def write_archives_and_read_index(spark, folder, pages, **options):
    web_archives.write_archives(
        create_df_with_extra_columns(spark, PAGES_SCHEMA, pages),
        str(folder),
        CAPTURE_TIME,
        **options,
    )
    return web_archives.read_index(web_archives.list_archives(spark, str(folder)))


def build_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, (data, compression) in members.items():
            archive.writestr(name, data, compression)
    return buffer.getvalue()


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, least_bytes):
    options = {"revisit_from_bytes": least_bytes, "archive_bytes": 1500}
    index_df = write_archives_and_read_index(
        spark, tmp_path, EDGE_CASE_PAGES, **options
    )
    records_df = web_archives.resolve_revisits(web_archives.read_records(index_df))
    actual_df = records_df.select(
        "page_id", "payload", "payload_digest", "record_type", "refers_to"
    )
    assert_rows_equal(actual_df, list(expected_records(EDGE_CASE_PAGES, least_bytes)))
    assert len(list(tmp_path.glob("*.wacz"))) > 3


def test_archives_support_url_lookup_and_standard_tools(spark, tmp_path):
    index_df = write_archives_and_read_index(spark, tmp_path, EDGE_CASE_PAGES[:6])
    matched_df = web_archives.read_records(
        index_df.filter("url = 'http://a.example/3'")
    )
    assert collect_tuples(matched_df, "page_id", "payload") == [(103, b"one")]
    warc_bytes = b""
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as archive:
            assert archive.testzip() is None
            warc_bytes += gzip.decompress(archive.read("archive/data.warc.gz"))
    assert warc_bytes.count(b"\r\nWARC-Date: 2025-01-02T03:04:05Z\r\n") == 6


def test_empty_input_produces_no_records(spark, tmp_path):
    records_df = web_archives.read_records(
        write_archives_and_read_index(spark, tmp_path, [])
    )
    assert web_archives.resolve_revisits(records_df).count() == 0


@pytest.mark.parametrize("zip64_from", [0, 150, 2**31])
@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06" * 20])
def test_reads_central_directory_with_and_without_zip64(
    monkeypatch, zip64_from, comment
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {
        "a": (b"x" * 200, zipfile.ZIP_STORED),
        "é/b": (b"y" * 500, zipfile.ZIP_DEFLATED),
        "c": (b"", zipfile.ZIP_STORED),
    }
    content = build_zip(members, comment)
    assert (b"PK\x06\x06" in content) == (zip64_from < 2**31)
    file = pa.BufferReader(content)
    actual = {name: member.read(file) for name, member in read_directory(file).items()}
    assert actual == {name: data for name, (data, _) in members.items()}


def test_reads_third_party_archive_with_uncompressed_records_and_gzipped_index():
    headers = b"warc-type: resource\r\nWARC-Record-ID: <a>\r\nContent-Length: 2"
    record = b"WARC/1.0\r\n" + headers + b"\r\n\r\nhi"
    entry = {
        "url": "u",
        "filename": "x.warc",
        "offset": "3",
        "length": str(len(record)),
    }
    index = gzip.compress(f"u 2025 {json.dumps(entry)}\n".encode())
    content = build_zip(
        {"archive/x.warc": (b"..." + record, 0), "indexes/index.cdx.gz": (index, 0)}
    )
    (parsed_entry,) = warc.read_index_entries(pa.BufferReader(content))
    assert (
        warc.parse_record(content[parsed_entry["offset"] :][: parsed_entry["length"]])[
            "payload"
        ]
        == b"hi"
    )


def test_corrupt_archives_raise_error():
    # Both inputs are intentionally corrupted.
    for truncated_zip in (b"", build_zip({"a": (b"x", 0)})[:-1]):
        with pytest.raises(CorruptArchiveError):
            read_directory(pa.BufferReader(truncated_zip))
    headers = (
        "WARC-Type: response\r\nWARC-Record-ID: <a>\r\nWARC-Payload-Digest: sha1:AAAA"
    )
    with pytest.raises(CorruptArchiveError):
        warc.parse_record(
            f"WARC/1.1\r\n{headers}\r\nContent-Length: 1\r\n\r\nx".encode()
        )


def test_round_trip_query_returns_all_pages(spark):
    pages = collect_tuples(plain.table("pages"), "page_id", "url", "html")
    expected = [
        (page_id, len(payload), *rest)
        for page_id, payload, *rest in expected_records(pages)
    ]
    assert_rows_equal(queries.warc_round_trip(spark, data_dir()), expected)
