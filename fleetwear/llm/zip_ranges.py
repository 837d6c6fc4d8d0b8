"""Locate and read ZIP members using range reads, with ZIP64 support."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _Record(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, content: bytes, position: int = 0) -> tuple[int, ...]:
        if len(content) < position + self.size or not content.startswith(
            self.signature, position
        ):
            raise ArchiveError(
                f"A record with the signature {self.signature!r} is missing."
            )
        return struct.unpack_from(self.layout, content, position)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(file.read_at(self.size, offset))


# ZIP record signatures and struct formats. Unused fields are skipped as pad bytes.
_END = _Record(b"PK\x05\x06", "<10xHIIH")
_END64_LOCATOR = _Record(b"PK\x06\x07", "<8xQ4x")
_END64 = _Record(b"PK\x06\x06", "<32xQQQ")
_DIRECTORY_ENTRY = _Record(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _Record(b"PK\x03\x04", "<26xHH")

_MAX_COMMENT = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_FIELD = 1
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_CHUNK_BYTES = 2**20


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or cannot be read without extraction."""


class Member(NamedTuple):
    """A central directory entry. ``size`` is the member's compressed size in bytes."""

    method: int
    size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """Parse the central directory and return its members keyed by name."""
    num_entries, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    position = 0
    members = {}
    for _ in range(num_entries):
        flags, method, compressed_size, file_size, *lengths, header_offset = (
            _DIRECTORY_ENTRY.unpack(directory, position)
        )
        name_start = position + _DIRECTORY_ENTRY.size
        extra_start = name_start + lengths[0]
        position = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"The member {name} is encrypted.")
        _, compressed_size, header_offset = _apply_zip64_extra(
            (file_size, compressed_size, header_offset),
            directory[extra_start : extra_start + lengths[1]],
        )
        members[name] = Member(method, compressed_size, header_offset)
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local header may differ in length from its directory entry."""
    return (
        member.header_offset
        + _LOCAL_HEADER.size
        + sum(_LOCAL_HEADER.read(file, member.header_offset))
    )


def member_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the non-empty lines of a stored or deflated member, reading it in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"Compression method {member.method} is not supported.")
    decompress = (
        zlib.decompressobj(-zlib.MAX_WBITS).decompress
        if member.method == DEFLATED
        else bytes
    )
    start, remainder = data_offset(file, member), b""
    for offset in range(0, member.size, _CHUNK_BYTES):
        *lines, remainder = (
            remainder
            + decompress(
                file.read_at(min(_CHUNK_BYTES, member.size - offset), start + offset)
            )
        ).split(b"\n")
        yield from filter(None, lines)
    if remainder:
        yield remainder


def _locate_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    tail_length = min(file.size(), _END64_LOCATOR.size + _END.size + _MAX_COMMENT)
    tail = file.read_at(tail_length, file.size() - tail_length)
    position = tail.rfind(
        _END.signature, 0, max(tail_length - _END.size + len(_END.signature), 0)
    )
    # The signature can also appear in the archive comment. The real EOCD record is followed only by its comment.
    while (
        position >= 0
        and position + _END.size + _END.unpack(tail, position)[-1] != tail_length
    ):
        position = tail.rfind(_END.signature, 0, position)
    if position < 0:
        raise ArchiveError(
            "There is no central directory; the file is cut off or no ZIP file."
        )
    locator_position = position - _END64_LOCATOR.size
    if locator_position >= 0 and tail.startswith(
        _END64_LOCATOR.signature, locator_position
    ):
        return _END64.read(file, *_END64_LOCATOR.unpack(tail, locator_position))
    return _END.unpack(tail, position)[:-1]


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field."""
    if _ZIP64_SENTINEL not in values:
        return values
    while len(extra) >= 4:
        field_id, length = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return tuple(
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            )
        extra = extra[4 + length :]
    raise ArchiveError("A directory entry lacks its ZIP64 field.")
