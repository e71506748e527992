"""Serialize WARC records (ISO 28500) and recover valid records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

VERSION_LINE = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_START = re.compile(VERSION_LINE.pattern + b"|" + re.escape(GZIP_MAGIC))
MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 31
SUPPORTED_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

READ_CHUNK_BYTES = 2**13
MAX_HEADER_BYTES = 2**24
MAX_RECORD_BYTES = 2**30


class Record(NamedTuple):
    """A validated record, with the file offset and length of the record or its gzip member."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the reason validation failed at its start."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest and omitting None-valued headers."""
    digest_header = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest())
    }
    fields = {**headers, **digest_header, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def compress_gzip_member(data: bytes, level: int) -> bytes:
    """Compress ``data`` into a single gzip member that can be decompressed independently."""
    return zlib.compress(data, level, GZIP_WBITS)


def format_sha1_digest(digest: bytes) -> str:
    """Format a digest as ``sha1:<base32>``, the usual notation in WARC headers."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def digest_to_hex(labelled_digest: str) -> str | None:
    """Convert a base16 or base32 ``algorithm:value`` digest to hex, or None if unparseable."""
    algorithm, _, value = labelled_digest.partition(":")
    if algorithm.lower() not in SUPPORTED_DIGEST_ALGORITHMS:
        return None
    value = value.rstrip("=").upper()
    try:
        if len(value) == 2 * hashlib.new(algorithm.lower()).digest_size:
            return bytes.fromhex(value).hex()
        return base64.b32decode(value + "=" * (-len(value) % 8)).hex()
    except ValueError:
        return None


def parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse the fields after the first line, lowercasing names and keeping the last duplicate."""
    unfolded = (
        header_bytes.replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
        .decode(errors="replace")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def recover_records(
    file: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges of a seekable file, plain or gzipped per record.

    A record must have a version line, a type, a content length that ends at a blank line, and a
    matching block digest if it declares one. A gzip member must also pass its CRC check. After a
    failure, scanning resumes one byte past the record's start, so an incorrect length cannot cause
    later records to be skipped. Only one record or member is held in memory at a time; any that
    exceeds ``max_record_bytes`` is reported as a corrupt range.
    """
    file_size = file.seek(0, io.SEEK_END)
    offset = 0
    corrupt_range = None
    while offset < file_size:
        try:
            records = _read_records_at(file, offset, file_size, max_record_bytes)
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
            offset = _find_next_record_start(file, offset + 1, file_size)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=offset - corrupt_range.offset)
        yield from records
        offset, corrupt_range = file.tell(), None
    if corrupt_range:
        yield corrupt_range._replace(length=file_size - corrupt_range.offset)


def _read_records_at(
    file: BinaryIO, offset: int, file_size: int, max_record_bytes: int
) -> list[Record]:
    """Read the plain record or gzip member at ``offset``, leaving the file positioned after it."""
    file.seek(offset)
    if file.read(len(GZIP_MAGIC)) != GZIP_MAGIC:
        return [_read_plain_record(file, offset, file_size, max_record_bytes)]
    data = _inflate(file, offset, max_record_bytes)
    buffer, records = io.BytesIO(data), []
    while buffer.tell() < len(data):
        record = _read_plain_record(buffer, buffer.tell(), len(data), max_record_bytes)
        records.append(
            Record(offset, file.tell() - offset, record.headers, record.block)
        )
    return records


def _inflate(file: BinaryIO, offset: int, max_record_bytes: int) -> bytes:
    file.seek(offset)
    decompressor = zlib.decompressobj(GZIP_WBITS)
    parts = []
    remaining_bytes = max_record_bytes
    while not decompressor.eof:
        if not (chunk := file.read(READ_CHUNK_BYTES)):
            raise _CorruptRecordError("truncated gzip member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
        if (remaining_bytes := remaining_bytes - len(parts[-1])) < 0:
            raise _CorruptRecordError("record too large")
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(parts)


def _read_plain_record(
    file: BinaryIO, offset: int, file_size: int, max_record_bytes: int
) -> Record:
    headers = parse_headers(_read_header(file, offset))
    if "warc-type" not in headers:
        raise _CorruptRecordError("no record type")
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        raise _CorruptRecordError("no content length")
    content_length = int(headers["content-length"])
    if file.tell() + content_length + len(BLANK_LINE) > file_size:
        raise _CorruptRecordError("truncated record")
    if content_length > max_record_bytes:
        raise _CorruptRecordError("record too large")
    block = file.read(content_length)
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    expected_digest = headers.get("warc-block-digest", "")
    algorithm = expected_digest.partition(":")[0].lower()
    if algorithm in SUPPORTED_DIGEST_ALGORITHMS:
        if hashlib.new(algorithm, block).hexdigest() != digest_to_hex(expected_digest):
            raise _CorruptRecordError("wrong block digest")
    return Record(offset, file.tell() - offset, headers, block)


def _read_header(file: BinaryIO, offset: int) -> bytes:
    """Read the version line and headers, leaving the file positioned at the content block."""
    file.seek(offset)
    buffer = file.read(READ_CHUNK_BYTES)
    if not VERSION_LINE.match(buffer):
        raise _CorruptRecordError("no version line")
    while (header_end := buffer.find(BLANK_LINE)) < 0:
        if len(buffer) > MAX_HEADER_BYTES or not (chunk := file.read(len(buffer))):
            raise _CorruptRecordError("truncated headers")
        buffer += chunk
    if _overlaps_next_record(buffer[:header_end]):
        raise _CorruptRecordError("truncated headers")
    file.seek(offset + header_end + len(BLANK_LINE))
    return buffer[:header_end]


def _overlaps_next_record(header_bytes: bytes) -> bool:
    """Return whether a truncated header runs into the next record.

    A URL can end like a version line, so a malformed or duplicate field is also required.
    """
    if not VERSION_LINE.search(header_bytes, 1):
        return False
    fields = header_bytes.split(b"\r\n")[1:]
    return len(parse_headers(header_bytes)) < len(fields) or not all(
        b":" in field for field in fields
    )


def _find_next_record_start(file: BinaryIO, offset: int, file_size: int) -> int:
    """Return the offset of the next candidate gzip member or version line, else the file size."""
    while offset < file_size:
        file.seek(offset)
        match = RECORD_START.search(
            file.read(READ_CHUNK_BYTES + MAX_START_MARKER_BYTES)
        )
        if match and match.start() < READ_CHUNK_BYTES:
            return offset + match.start()
        offset += READ_CHUNK_BYTES
    return file_size
