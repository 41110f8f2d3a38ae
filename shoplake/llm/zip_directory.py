"""Locate the members of a ZIP file by reading only its central directory.

Record layouts follow PKWARE's APPNOTE.TXT, section 4.3. Sizes and offsets come from the central
directory, so members written with trailing data descriptors do not need to be scanned.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
RAW_DEFLATE = -zlib.MAX_WBITS
GZIP = zlib.MAX_WBITS | 16

# The signature and struct layout of each record type. Unused fields are skipped as padding.
_EOCD = b"PK\x05\x06", struct.Struct("<4s8xIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<4s36xQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA = 1
_UTF8_FLAG = 1 << 11
_BLOCK_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when archive data does not conform to the expected format."""


@dataclass(frozen=True)
class Member:
    """A central directory entry."""

    name: str
    method: int
    header_offset: int
    stored_size: int


def list_members(file: pa.NativeFile) -> list[Member]:
    """Return the members in central directory order."""
    size, offset = _locate_directory(file)
    directory = read_range(file, offset, size)
    members, pos = [], 0
    while pos < size:
        flags, method, stored_size, file_size, *lengths, header_offset = _unpack_fields(
            _CENTRAL_HEADER, directory, pos
        )
        name_start = pos + _CENTRAL_HEADER[1].size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        zip64_fields = _zip64_values(directory[extra_start : extra_start + lengths[1]])
        _, stored_size, header_offset = (
            next(zip64_fields, value) if value == _ZIP64_SENTINEL else value
            for value in (file_size, stored_size, header_offset)
        )
        members.append(Member(name, method, header_offset, stored_size))
        pos = name_start + sum(lengths)
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of the member's data.

    Reads the local header, which may be longer than the central directory header.
    """
    size = _LOCAL_HEADER[1].size
    lengths = _unpack_fields(
        _LOCAL_HEADER, read_range(file, member.header_offset, size)
    )
    return member.header_offset + size + sum(lengths)


def read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Read the uncompressed content of a stored or deflated member in blocks."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    start = data_offset(file, member)
    end = start + member.stored_size
    offsets = range(start, end, _BLOCK_BYTES)
    blocks = (
        read_range(file, offset, min(_BLOCK_BYTES, end - offset)) for offset in offsets
    )
    return blocks if member.method == STORED else inflate(blocks, RAW_DEFLATE)


def inflate(blocks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one stream or several concatenated streams."""
    decompressor = zlib.decompressobj(wbits)
    for block in blocks:
        while block:
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(block)
            block = decompressor.unused_data
    if not decompressor.eof:
        raise ArchiveError("compressed data ends too early")


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read exactly `size` bytes starting at `offset`."""
    if offset + size > file.size():
        raise ArchiveError("a range lies beyond the end of the file")
    return file.read_at(size, offset)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Read the directory's size and offset from the end of central directory (EOCD) records."""
    (signature, eocd_layout), locator_size = _EOCD, _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + eocd_layout.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)
    pos = max(0, len(tail) - eocd_layout.size + len(signature))
    # The ZIP comment may contain the signature too; only the real record's comment ends at EOF.
    while (pos := tail.rfind(signature, 0, pos)) >= 0:
        size, offset, comment_size = _unpack_fields(_EOCD, tail, pos)
        if pos + eocd_layout.size + comment_size != len(tail):
            continue
        if pos < locator_size or not tail.startswith(
            _ZIP64_LOCATOR[0], pos - locator_size
        ):
            return size, offset
        (zip64_offset,) = _unpack_fields(_ZIP64_LOCATOR, tail, pos - locator_size)
        return _unpack_fields(
            _ZIP64_EOCD, read_range(file, zip64_offset, _ZIP64_EOCD[1].size)
        )
    raise ArchiveError("no ZIP directory found")


def _unpack_fields(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record_format
    if not data.startswith(signature, offset) or offset + layout.size > len(data):
        raise ArchiveError(f"a record that should start with {signature} is damaged")
    return layout.unpack_from(data, offset)[1:]


def _zip64_values(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        content = extra[4 : 4 + size]
        extra = extra[4 + size :]
        if tag == _ZIP64_EXTRA:
            yield from struct.unpack_from(f"<{len(content) // 8}Q", content)
