"""List and read the members of a ZIP or ZIP64 file using range reads."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
CHUNK_BYTES = 1 << 20

# ZIP record layouts. Unused fields are skipped as pad bytes.
_END_RECORD = struct.Struct("<4sH4xHLLH")
_ZIP64_LOCATOR = struct.Struct("<4s4xQ4x")
_ZIP64_END_RECORD = struct.Struct("<4s12xL12xQQQ")
_CENTRAL_HEADER = struct.Struct("<4s4xHH4xLLLHHH8xL")
_LOCAL_HEADER = struct.Struct("<4s22xHH")
_EXTRA_HEADER = struct.Struct("<HH")

_SIGNATURES = {
    _END_RECORD: b"PK\x05\x06",
    _ZIP64_LOCATOR: b"PK\x06\x07",
    _ZIP64_END_RECORD: b"PK\x06\x06",
    _CENTRAL_HEADER: b"PK\x01\x02",
    _LOCAL_HEADER: b"PK\x03\x04",
}
_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_ID = 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11


class CorruptArchiveError(ValueError):
    """Raised when a package, index or record is malformed or unsupported."""


class ZipMember(NamedTuple):
    """A ZIP entry. ``start`` and ``size`` give the byte range of its raw data in the file."""

    name: str
    method: int
    checksum: int
    start: int
    size: int


def list_members(file: pa.NativeFile) -> list[ZipMember]:
    """Parse the central directory, reading each member's local header to find its data offset."""
    count, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(count):
        fields = _unpack_record(_CENTRAL_HEADER, directory, pos)
        flags, method, checksum, compressed_size, file_size, *lengths, header_offset = (
            fields
        )
        name_pos = pos + _CENTRAL_HEADER.size
        extra_pos = name_pos + lengths[0]
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        extras = directory[extra_pos : extra_pos + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_fields(
            [file_size, compressed_size, header_offset], extras
        )
        local_lengths = _unpack_record(
            _LOCAL_HEADER, file.read_at(_LOCAL_HEADER.size, header_offset)
        )
        start = header_offset + _LOCAL_HEADER.size + sum(local_lengths)
        members.append(ZipMember(name, method, checksum, start, compressed_size))
        pos = name_pos + sum(lengths)
    return members


def read_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield a member's decompressed content in chunks, verifying the CRC-32 after the last one."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} has the unknown compression {member.method}"
        )
    end = member.start + member.size
    starts = range(member.start, end, CHUNK_BYTES)
    chunks = (file.read_at(min(CHUNK_BYTES, end - start), start) for start in starts)
    checksum = 0
    for chunk in chunks if member.method == STORED else inflate(chunks, gzip=False):
        checksum = zlib.crc32(chunk, checksum)
        yield chunk
    if checksum != member.checksum:
        raise CorruptArchiveError(f"{member.name} fails its checksum")


def inflate(chunks: Iterable[bytes], gzip: bool) -> Iterator[bytes]:
    """Decompress a raw deflate stream or concatenated gzip streams.

    Output chunks never exceed ``CHUNK_BYTES``, regardless of the compression ratio.
    """
    wbits = 16 + zlib.MAX_WBITS if gzip else -zlib.MAX_WBITS
    decompressor = None
    for chunk in chunks:
        has_more = bool(chunk)
        while has_more:
            if not decompressor or decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            try:
                output = decompressor.decompress(chunk, CHUNK_BYTES)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"a member cannot be decompressed: {error}"
                ) from error
            yield output
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            has_more = bool(chunk) or (
                len(output) == CHUNK_BYTES and not decompressor.eof
            )
    if decompressor and not decompressor.eof:
        raise CorruptArchiveError("a compressed member is cut short")


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    length = min(
        file.size(), _ZIP64_LOCATOR.size + _END_RECORD.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(length, file.size() - length)
    # The ZIP comment may contain the signature, so require the record to end exactly at EOF.
    pos = len(tail)
    while (pos := tail.rfind(_SIGNATURES[_END_RECORD], 0, pos)) >= 0:
        trailing_bytes = len(tail) - pos - _END_RECORD.size
        if (
            trailing_bytes >= 0
            and _unpack_record(_END_RECORD, tail, pos)[-1] == trailing_bytes
        ):
            break
    else:
        raise CorruptArchiveError("the file has no central directory")

    disk, *directory, _ = _unpack_record(_END_RECORD, tail, pos)
    locator_pos = pos - _ZIP64_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_SIGNATURES[_ZIP64_LOCATOR], locator_pos):
        (end_offset,) = _unpack_record(_ZIP64_LOCATOR, tail, locator_pos)
        disk, *directory = _unpack_record(
            _ZIP64_END_RECORD, file.read_at(_ZIP64_END_RECORD.size, end_offset)
        )
    if disk:
        raise CorruptArchiveError("the file is one part of a split archive")
    return tuple(directory)


def _resolve_zip64_fields(fields: list[int], extras: bytes) -> list[int]:
    """Replace fields that overflowed 32 bits with their values from the ZIP64 extra field."""
    if not (num_overflowed := fields.count(_ZIP64_SENTINEL)):
        return fields
    pos = 0
    while pos + _EXTRA_HEADER.size <= len(extras):
        header_id, size = _EXTRA_HEADER.unpack_from(extras, pos)
        pos += _EXTRA_HEADER.size
        if header_id == _ZIP64_EXTRA_ID and 8 * num_overflowed <= min(
            size, len(extras) - pos
        ):
            zip64_values = iter(struct.unpack_from(f"<{num_overflowed}Q", extras, pos))
            return [
                next(zip64_values) if field == _ZIP64_SENTINEL else field
                for field in fields
            ]
        pos += size
    raise CorruptArchiveError("a ZIP64 extra field is missing")


def _unpack_record(layout: struct.Struct, data: bytes, pos: int = 0) -> tuple[int, ...]:
    if len(data) < pos + layout.size or not data.startswith(_SIGNATURES[layout], pos):
        raise CorruptArchiveError(
            f"a record that starts with {_SIGNATURES[layout]!r} is missing"
        )
    return layout.unpack_from(data, pos)[1:]
