"""Read and write WARC 1.1 records in WACZ-style ZIP packages with a CDXJ index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import posixpath
import string
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa

from perkmill.llm.tasks.zip_directory import STORED, CorruptArchiveError, read_directory

_RECORDS_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 1
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_package(
    file: pa.NativeFile, pages: Iterator[dict], captured_at: datetime, target_bytes: int
) -> None:
    """Write pages until the records and index reach ``target_bytes``, leaving the rest unconsumed.

    Each record is a separate gzip member, stored in the ZIP file without further compression, so
    any record can be read directly from its offset.
    """
    index_lines = []
    offset = 0
    index_bytes = 0
    checksum = hashlib.sha256()
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    with zipfile.ZipFile(file, "w") as package:
        with package.open(_RECORDS_MEMBER, "w", force_zip64=True) as warc_file:
            for page in pages:
                uri = quote(page["url"] or "about:blank", safe=string.punctuation)
                record = gzip.compress(
                    _serialize_record(page, uri, warc_date), _GZIP_LEVEL, mtime=0
                )
                warc_file.write(record)
                checksum.update(record)
                index_lines.append(
                    _format_index_line(uri, timestamp, offset, len(record))
                )
                offset += len(record)
                index_bytes += len(index_lines[-1])
                if offset + index_bytes >= target_bytes:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(_INDEX_MEMBER, index, zipfile.ZIP_DEFLATED)
        resources = [
            _resource_descriptor(_RECORDS_MEMBER, offset, checksum.hexdigest()),
            _resource_descriptor(
                _INDEX_MEMBER, len(index), hashlib.sha256(index).hexdigest()
            ),
        ]
        manifest = {"profile": "data-package", "resources": resources}
        package.writestr("datapackage.json", json.dumps(manifest))


def read_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    """Yield each indexed record's ``url``, with its ``offset`` and ``length`` in the ZIP file."""
    members = read_directory(file)
    data_offsets = {
        name.removeprefix("archive/"): member.data_offset(file)
        for name, member in members.items()
        if name.startswith("archive/") and member.method == STORED
    }
    for name, member in members.items():
        if name.startswith("indexes/") and name.removesuffix(".gz").endswith(
            (".cdx", ".cdxj")
        ):
            content = member.read(file)
            index = gzip.decompress(content) if name.endswith(".gz") else content
            for line in filter(None, index.splitlines()):
                entry = json.loads(line.split(b" ", 2)[2])
                if entry["filename"] not in data_offsets:
                    raise CorruptArchiveError(
                        f"{entry['filename']} is missing or not stored as it is"
                    )
                offset = data_offsets[entry["filename"]] + int(entry["offset"])
                yield {
                    "url": entry["url"],
                    "offset": offset,
                    "length": int(entry["length"]),
                }


def parse_record(raw: bytes) -> dict:
    """Parse a plain or gzipped record into its fields and payload, verifying any SHA-1 digest."""
    record = raw if raw.startswith(b"WARC/") else zlib.decompress(raw, _GZIP_WBITS)
    header_end = record.index(_BLANK_LINE)
    lines = (
        line.partition(":") for line in record[:header_end].decode().split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip() for name, _, value in lines}
    start = header_end + len(_BLANK_LINE)
    payload = record[start : start + int(headers["content-length"])]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]

    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    is_revisit = headers["warc-type"] == "revisit"
    digest = expected_digest if is_revisit else _base32(hashlib.sha1(payload).digest())
    if algorithm == "sha1" and digest != expected_digest:
        raise CorruptArchiveError(
            f"record {headers['warc-record-id']} does not match its digest"
        )
    return {
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "original_id": headers.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def _serialize_record(page: dict, uri: str, warc_date: str) -> bytes:
    digest = _base32(page["digest"])
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}"
    )
    block = (
        http_headers.encode()
        + _BLANK_LINE
        + (b"" if page["is_revisit"] else page["payload"])
    )
    headers = {
        "WARC-Type": "revisit" if page["is_revisit"] else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["is_revisit"]:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["original"], digest)
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic ID so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _format_index_line(uri: str, timestamp: str, offset: int, length: int) -> str:
    host, _, path = uri.lower().split("://", 1)[-1].partition("/")
    sort_key = f"{','.join(reversed(host.split('.')))})/{path}"
    name = posixpath.basename(_RECORDS_MEMBER)
    entry = {"url": uri, "filename": name, "offset": offset, "length": length}
    return f"{sort_key} {timestamp} {json.dumps(entry)}\n"


def _resource_descriptor(path: str, size: int, sha256: str) -> dict:
    name = posixpath.basename(path)
    return {"name": name, "path": path, "bytes": size, "hash": f"sha256:{sha256}"}


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
