"""Locate ZIP members using range reads of the central directory, with ZIP64 support."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Record signatures and layouts of the ZIP file format. Unused fields are skipped as padding.
_END_MARK = b"PK\x05\x06"
_END = struct.Struct("<4sH4xHIIH")
_LOCATOR_MARK = b"PK\x06\x07"
_LOCATOR = struct.Struct("<4s4xQ4x")
_END64_MARK = b"PK\x06\x06"
_END64 = struct.Struct("<4s12xI12xQQQ")
_ENTRY_MARK = b"PK\x01\x02"
_ENTRY = struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL_MARK = b"PK\x03\x04"
_LOCAL = struct.Struct("<4s22xHH")
_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 1 << 0, 1 << 11


class CorruptArchiveError(ValueError):
    """Raised when an archive or record is malformed or doesn't match its index."""


@dataclass(frozen=True)
class ZipMember:
    name: str
    method: int
    is_encrypted: bool
    stored_size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the member's data offset. Requires reading its variable-length local header."""
        header = file.read_at(_LOCAL.size, self.header_offset)
        return (
            self.header_offset + _LOCAL.size + sum(_unpack(_LOCAL_MARK, _LOCAL, header))
        )


def members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the central directory entries, reading only the end of the file."""
    count, size, offset = _locate_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(count):
        flags, method, stored_size, file_size, *lengths, header_offset = _unpack(
            _ENTRY_MARK, _ENTRY, directory, pos
        )
        name_end = pos + _ENTRY.size + lengths[0]
        name = directory[pos + _ENTRY.size : name_end]
        extra = directory[name_end : name_end + lengths[1]]
        _, stored_size, header_offset = _resolve_zip64_values(
            [file_size, stored_size, header_offset], extra
        )
        encoding = "utf-8" if flags & _UTF8_FLAG else "cp437"
        yield ZipMember(
            name.decode(encoding),
            method,
            bool(flags & _ENCRYPTED_FLAG),
            stored_size,
            header_offset,
        )
        pos += _ENTRY.size + sum(lengths)


def _locate_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(file.size(), _LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = _find_end_record(tail)
    disk_number, *directory_info, _ = _unpack(_END_MARK, _END, tail, pos)
    if pos >= _LOCATOR.size and tail.startswith(_LOCATOR_MARK, pos - _LOCATOR.size):
        (offset,) = _unpack(_LOCATOR_MARK, _LOCATOR, tail, pos - _LOCATOR.size)
        disk_number, *directory_info = _unpack(
            _END64_MARK, _END64, file.read_at(_END64.size, offset)
        )
    if disk_number or sum(directory_info[1:]) > file.size():
        raise CorruptArchiveError("the ZIP directory lies outside this file")
    return directory_info


def _find_end_record(tail: bytes) -> int:
    """Return the offset of the end of central directory record in ``tail``.

    The signature may also appear in a comment, so accept only a record whose comment ends at EOF.
    """
    pos = len(tail)
    while (pos := tail.rfind(_END_MARK, 0, pos)) >= 0:
        comment_size = len(tail) - pos - _END.size
        if comment_size >= 0 and _END.unpack_from(tail, pos)[-1] == comment_size:
            return pos
    raise CorruptArchiveError(
        "no ZIP end record: the file is cut off or isn't a ZIP file"
    )


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace each 32-bit overflow sentinel with the next value from the ZIP64 extra field."""
    zip64_values, pos = [], 0
    while pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = list(struct.unpack_from(f"<{size // 8}Q", extra, pos + 4))
        pos += 4 + size
    if values.count(_ZIP64_SENTINEL) > len(zip64_values):
        raise CorruptArchiveError("a ZIP entry lacks its 64-bit sizes")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]


def _unpack(
    signature: bytes, layout: struct.Struct, data: bytes, offset: int = 0
) -> tuple[int, ...]:
    if len(data) < offset + layout.size or not data.startswith(signature, offset):
        raise CorruptArchiveError(f"expected the ZIP record {signature!r}")
    return layout.unpack_from(data, offset)[1:]
