"""Locate ZIP file members using range reads, following PKWARE's APPNOTE, sections 4.3 and 4.5."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and struct format of each record type. Unused fields are skipped as padding.
_EOCD = b"PK\x05\x06", "<4x H 4x H I I H"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4x 4x Q 4x"
_ZIP64_EOCD = b"PK\x06\x06", "<4x 12x I 12x Q Q Q"
_CENTRAL_HEADER = b"PK\x01\x02", "<4x 4x H H 4x I I I H H H 8x I"
_LOCAL_HEADER = b"PK\x03\x04", "<4x 22x H H"

_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11
_CHUNK_BYTES = 1 << 18


class Member(NamedTuple):
    """A ZIP entry whose raw, possibly compressed data spans ``size`` bytes from ``offset``."""

    name: str
    method: int
    offset: int
    size: int
    crc: int


def _unpack_record(spec: tuple[bytes, str], data: bytes, pos: int = 0) -> tuple:
    signature, layout = spec
    if not data.startswith(signature, pos) or len(data) < pos + struct.calcsize(layout):
        raise ValueError(f"damaged ZIP file: expected a record {signature!r}")
    return struct.unpack_from(layout, data, pos)


def _record_size(spec: tuple[bytes, str]) -> int:
    return struct.calcsize(spec[1])


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        file.size(),
        _record_size(_ZIP64_LOCATOR) + _record_size(_EOCD) + _MAX_COMMENT_BYTES,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature may also appear in the comment. The real EOCD record's comment ends at EOF.
    pos = len(tail) - _record_size(_EOCD) + 1
    while (pos := tail.rfind(_EOCD[0], 0, max(pos + 3, 0))) >= 0:
        disk, *directory, comment_size = _unpack_record(_EOCD, tail, pos)
        if pos + _record_size(_EOCD) + comment_size == len(tail):
            break
    else:
        raise ValueError("not a ZIP file: it has no end of central directory")
    pos -= _record_size(_ZIP64_LOCATOR)
    if pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], pos):
        (offset,) = _unpack_record(_ZIP64_LOCATOR, tail, pos)
        disk, *directory = _unpack_record(
            _ZIP64_EOCD, file.read_at(_record_size(_ZIP64_EOCD), offset)
        )
    if disk:
        raise ValueError("ZIP files that span several disks are not supported")
    return tuple(directory)


def _apply_zip64_extra(fields: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace the fields that overflowed 32 bits with their values from the ZIP64 extra block."""
    zip64_values, pos = iter(()), 0
    while pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA_ID:
            zip64_values = iter(struct.unpack_from(f"<{size // 8}Q", extra, pos + 4))
        pos += 4 + size
    return [
        next(zip64_values, field) if field == _ZIP64_SENTINEL else field
        for field in fields
    ]


def list_members(file: pa.NativeFile) -> list[Member]:
    """List all members from the central directory and local headers, without reading their data."""
    count, size, offset = _find_directory(file)
    directory = file.read_at(size, offset)
    members = []
    pos = 0
    for _ in range(count):
        flags, method, crc, compressed_size, file_size, *lengths, header_offset = (
            _unpack_record(_CENTRAL_HEADER, directory, pos)
        )
        name_pos = pos + _record_size(_CENTRAL_HEADER)
        extra_pos = name_pos + lengths[0]
        pos = name_pos + sum(lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, compressed_size, header_offset = _apply_zip64_extra(
            (file_size, compressed_size, header_offset), extra
        )
        local_lengths = _unpack_record(
            _LOCAL_HEADER, file.read_at(_record_size(_LOCAL_HEADER), header_offset)
        )
        data_offset = header_offset + _record_size(_LOCAL_HEADER) + sum(local_lengths)
        members.append(Member(name, method, data_offset, compressed_size, crc))
    return members


def inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress chunks incrementally, with support for concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("a compressed stream is cut off")


def read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a stored or deflated member's content in chunks, verifying its checksum at the end."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} uses the unsupported compression method {member.method}"
        )
    end = member.offset + member.size
    starts = range(member.offset, end, _CHUNK_BYTES)
    chunks = (file.read_at(min(_CHUNK_BYTES, end - start), start) for start in starts)
    crc = 0
    for chunk in (
        inflate(chunks, -zlib.MAX_WBITS) if member.method == DEFLATED else chunks
    ):
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"damaged ZIP file: {member.name} fails its checksum")
