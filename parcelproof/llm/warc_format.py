"""WARC (ISO 28500) record serialization and corruption-tolerant archive parsing."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MEMBER = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MEMBER) + b"|" + _VERSION_LINE.pattern)
_MAX_SIGNATURE_BYTES = len(b"WARC/1.1\r\n")
BLANK_LINE = b"\r\n\r\n"

_READ_CHUNK_BYTES = 2**13
_MAX_HEADER_BYTES = 2**20


class Record(NamedTuple):
    """A parsed record and its byte range in the archive. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range that contains no valid record, and its first validation error."""

    offset: int
    length: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message names the failed check."""


def labelled_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length to the given headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([head.encode(), BLANK_LINE, block, BLANK_LINE])


def gzip_member(record: bytes) -> bytes:
    compressor = zlib.compressobj(3, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def recover_records(
    archive: BinaryIO, max_bytes: int, inflate: bool = True
) -> Iterator[Record | Gap]:
    """Yield the valid records of a seekable archive, and the gaps between them, in order.

    Records are limited to ``max_bytes`` and may be uncompressed or, with ``inflate``, in gzip
    members. After a validation failure, scanning resumes one byte past the start of the failed
    record, since a corrupt length cannot be trusted to locate the next one. Corruption inside an
    intact gzip member is reported with that member's byte range.
    """
    size = archive.seek(0, io.SEEK_END)
    offset, gap = 0, None
    while offset < size:
        archive.seek(offset)
        is_gzip_member = inflate and archive.read(len(_GZIP_MEMBER)) == _GZIP_MEMBER
        archive.seek(offset)
        try:
            if is_gzip_member:
                entries = _read_member(archive, max_bytes)
            else:
                entries = [_read_plain(archive, size, max_bytes)]
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_record_start(archive, offset + 1, size)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from entries
        offset, gap = offset + entries[0].length, None
    if gap:
        yield gap._replace(length=size - gap.offset)


def _read_member(archive: BinaryIO, max_bytes: int) -> list[Record | Gap]:
    offset = archive.tell()
    content, length = _inflate(archive, max_bytes)
    entries = recover_records(io.BytesIO(content), max_bytes, inflate=False)
    return [entry._replace(offset=offset, length=length) for entry in entries]


def _inflate(archive: BinaryIO, max_bytes: int) -> tuple[bytes, int]:
    """Return the content and compressed length of the gzip member at the current offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    length = 0
    while not decompressor.eof:
        compressed = archive.read(_READ_CHUNK_BYTES)
        if not compressed:
            raise _CorruptRecordError("truncated gzip member")
        length += len(compressed)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
        if len(content) > max_bytes:
            raise _CorruptRecordError("record too large")
    if not _VERSION_LINE.search(content):
        raise _CorruptRecordError("no version line")
    return bytes(content), length - len(decompressor.unused_data)


def _read_plain(archive: BinaryIO, size: int, max_bytes: int) -> Record:
    offset = archive.tell()
    if not _VERSION_LINE.fullmatch(archive.read(_MAX_SIGNATURE_BYTES)):
        raise _CorruptRecordError("no version line")
    headers = _read_headers(archive)
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        raise _CorruptRecordError("no content length")
    if "warc-type" not in headers or "warc-record-id" not in headers:
        raise _CorruptRecordError("no record type or id")

    # Check the record terminator first, so that a corrupt length never causes a large read.
    start = archive.tell()
    length = int(headers["content-length"])
    if start + length + len(BLANK_LINE) > size:
        raise _CorruptRecordError("truncated record")
    archive.seek(start + length)
    if archive.read(len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    if length > max_bytes:
        raise _CorruptRecordError("record too large")
    archive.seek(start)
    block = archive.read(length)
    _check_digest(headers.get("warc-block-digest", ""), block)
    return Record(offset, start + length + len(BLANK_LINE) - offset, headers, block)


def _read_headers(archive: BinaryIO) -> dict[str, str]:
    headers = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := archive.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if not line.endswith(b"\r\n"):
            raise _CorruptRecordError("malformed header")
        if name and text[0] in " \t":
            headers[name] += f" {text.strip()}"
            continue
        name, colon, value = text.partition(":")
        name, value = name.lower(), value.strip()
        # A duplicate WARC-Type means the headers were truncated and run into the next record's.
        if not colon or (name == "warc-type" and name in headers):
            raise _CorruptRecordError("malformed header")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _check_digest(digest_header: str, block: bytes) -> None:
    """Verify a base32 or hex digest. Skip the check if it is missing or its algorithm unknown."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        base32_digest = base64.b32encode(digest).decode().lower()
        if expected.rstrip("=") not in (digest.hex(), base32_digest.rstrip("=")):
            raise _CorruptRecordError("wrong block digest")


def _find_next_record_start(archive: BinaryIO, offset: int, size: int) -> int:
    """Find the next gzip signature or version line from ``offset``; return ``size`` if none."""
    for start in range(offset, size, _READ_CHUNK_BYTES):
        archive.seek(start)
        if match := _RECORD_START.search(
            archive.read(_READ_CHUNK_BYTES + _MAX_SIGNATURE_BYTES)
        ):
            return start + match.start()
    return size
