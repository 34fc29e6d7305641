"""Parse the central directory at the end of a ZIP file without reading member data."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record layouts and their signatures. Unused fields are skipped as padding.
_END = struct.Struct("<4s6xHIIH")
_END_MARK = b"PK\x05\x06"
_LOCATOR = struct.Struct("<4s4xQ4x")
_LOCATOR_MARK = b"PK\x06\x07"
_END64 = struct.Struct("<4s28xQQQ")
_END64_MARK = b"PK\x06\x06"
_ENTRY = struct.Struct("<4s4xHH8xIIHHH8xI")
_ENTRY_MARK = b"PK\x01\x02"
_LOCAL = struct.Struct("<4s22xHH")
_LOCAL_MARK = b"PK\x03\x04"
_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_UTF8_FLAG = 0x800


class ZipMember(NamedTuple):
    """An archive member stored as ``size`` bytes at offset ``start``, compressed with ``method``."""

    name: str
    method: int
    start: int
    size: int


def read_directory(archive: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members of a ZIP or ZIP64 file. Raises ``ValueError`` if the file is corrupt."""
    n_entries, directory_size, directory_offset = _locate_directory(archive)
    directory = archive.read_at(directory_size, directory_offset)
    pos = 0
    for _ in range(n_entries):
        entry = _unpack_record(_ENTRY, _ENTRY_MARK, directory, pos)
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = entry
        pos += _ENTRY.size
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        extra = directory[pos + name_len : pos + name_len + extra_len]
        pos += name_len + extra_len + comment_len
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        local_lengths = _unpack_record(
            _LOCAL, _LOCAL_MARK, archive.read_at(_LOCAL.size, header_offset)
        )
        yield ZipMember(
            name,
            method,
            header_offset + _LOCAL.size + sum(local_lengths),
            compressed_size,
        )


def _locate_directory(archive: pa.NativeFile) -> tuple[int, ...]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(archive.size(), _LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = archive.read_at(tail_size, archive.size() - tail_size)
    pos = tail_size - _END.size + len(_END_MARK)
    # The comment may also contain the signature. The real record's comment ends exactly at EOF.
    while pos > 0 and (pos := tail.rfind(_END_MARK, 0, pos)) >= 0:
        *directory_info, comment_len = _unpack_record(_END, _END_MARK, tail, pos)
        if pos + _END.size + comment_len != tail_size:
            continue
        if pos < _LOCATOR.size or not tail.startswith(
            _LOCATOR_MARK, pos - _LOCATOR.size
        ):
            return tuple(directory_info)
        (offset,) = _unpack_record(_LOCATOR, _LOCATOR_MARK, tail, pos - _LOCATOR.size)
        return _unpack_record(_END64, _END64_MARK, archive.read_at(_END64.size, offset))
    raise ValueError("not a ZIP file, or one that is cut off")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values listed in order in the ZIP64 extra field."""
    n_sentinels = values.count(_ZIP64_SENTINEL)
    while n_sentinels and len(extra) >= 4:
        field_id, length = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(struct.unpack_from(f"<{n_sentinels}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values


def _unpack_record(
    record: struct.Struct, signature: bytes, data: bytes, offset: int = 0
) -> tuple[int, ...]:
    if len(data) < offset + record.size or not data.startswith(signature, offset):
        raise ValueError(f"damaged ZIP file: expected the record {signature!r}")
    return record.unpack_from(data, offset)[1:]
