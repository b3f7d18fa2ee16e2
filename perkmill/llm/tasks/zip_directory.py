"""Locate ZIP members with a few range reads, following the ZIP specification (APPNOTE.TXT)."""

from __future__ import annotations

import struct
import zlib
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Each record's signature and the layout of its fixed-size part, skipping unused fields.
_EOCD = b"PK\x05\x06", struct.Struct("<10xHIIH")
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<32xQQQ")
_CENTRAL_DIRECTORY_HEADER = b"PK\x01\x02", struct.Struct("<10xH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")

_ZIP64_EXTRA_ID = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_LENGTH = 0xFFFF


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated, corrupted or not in the expected format."""


class ZipMember(NamedTuple):
    """A central directory entry."""

    method: int
    crc32: int
    size: int
    stored_size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data, which requires reading its local header."""
        header_size = _LOCAL_HEADER[1].size
        field_lengths = _unpack_record(
            _LOCAL_HEADER, file.read_at(header_size, self.header_offset)
        )
        return self.header_offset + header_size + sum(field_lengths)

    def read(self, file: pa.NativeFile) -> bytes:
        """Read the full content of a stored or deflated member and verify its CRC-32."""
        content = file.read_at(self.stored_size, self.data_offset(file))
        if self.method == DEFLATED:
            content = zlib.decompress(content, -zlib.MAX_WBITS)
        if zlib.crc32(content) != self.crc32:
            raise CorruptArchiveError("a member does not match its checksum")
        return content


def read_directory(file: pa.NativeFile) -> dict[str, ZipMember]:
    """Return the members of a ZIP or ZIP64 file, keyed by name."""
    count, length, offset = _locate_central_directory(file)
    directory = file.read_at(length, offset)
    pos = 0
    members = {}
    for _ in range(count):
        method, crc32, stored_size, size, *lengths, header_offset = _unpack_record(
            _CENTRAL_DIRECTORY_HEADER, directory, pos
        )
        name_offset = pos + _CENTRAL_DIRECTORY_HEADER[1].size
        extra_offset = name_offset + lengths[0]
        extra = directory[extra_offset : extra_offset + lengths[1]]
        name = directory[name_offset:extra_offset].decode(errors="replace")
        members[name] = ZipMember(
            method,
            crc32,
            *_resolve_zip64_values([size, stored_size, header_offset], extra),
        )
        pos = name_offset + sum(lengths)
    return members


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, length and offset."""
    signature, layout = _EOCD
    locator_length = _ZIP64_EOCD_LOCATOR[1].size
    tail_length = min(file.size(), locator_length + layout.size + _MAX_COMMENT_LENGTH)
    tail = file.read_at(tail_length, file.size() - tail_length)
    # The signature may also occur in the archive comment. The real record's comment ends at EOF.
    pos = tail_length - layout.size + 1
    while pos > 0 and (pos := tail.rfind(signature, 0, pos + len(signature) - 1)) >= 0:
        *directory_info, comment_length = layout.unpack_from(tail, pos)
        if pos + layout.size + comment_length != tail_length:
            continue
        if pos < locator_length or not tail.startswith(
            _ZIP64_EOCD_LOCATOR[0], pos - locator_length
        ):
            return tuple(directory_info)
        (offset,) = _unpack_record(_ZIP64_EOCD_LOCATOR, tail, pos - locator_length)
        return _unpack_record(_ZIP64_EOCD, file.read_at(_ZIP64_EOCD[1].size, offset))
    raise CorruptArchiveError("no central directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace overflow sentinels, in order, with the 64-bit values from the ZIP64 extra field."""
    pos = 0
    while _ZIP64_SENTINEL in values and pos + 4 <= len(extra):
        tag, length = struct.unpack_from("<HH", extra, pos)
        if tag == _ZIP64_EXTRA_ID:
            zip64_values = iter(struct.unpack_from(f"<{length // 8}Q", extra, pos + 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + length
    return values


def _unpack_record(
    record: tuple[bytes, struct.Struct], content: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record
    if not content.startswith(signature, offset) or len(content) < offset + layout.size:
        raise CorruptArchiveError(f"expected a record {signature!r}")
    return layout.unpack_from(content, offset)
