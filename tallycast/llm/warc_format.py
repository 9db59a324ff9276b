"""Encode WARC 1.1 records as separate gzip members and read them starting from any byte offset."""

import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_PEEK_BYTES = 4096
_READ_BYTES = 1 << 20
_MAX_HEADER_BYTES = 64 << 20
# Deflate stores incompressible data, such as an archive nested in a payload, verbatim in blocks of up to this size.
_STORED_BLOCK_BYTES = 65_535


class GzipMember(NamedTuple):
    """The byte range ``[offset, end)``, holding a record, or corrupt data if ``headers`` is ``None``."""

    offset: int
    end: int
    headers: dict[str, str] | None = None
    block: bytes = b""


def compress_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record and compress it as a single gzip member."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP
    )


def extract_payload(member: GzipMember) -> bytes:
    """Return the record's content block with any HTTP headers stripped."""
    if member.headers.get("content-type", "").startswith("application/http"):
        return member.block.partition(_BLANK_LINE)[2]
    return member.block


class _CandidateMember:
    """A possible gzip member, decompressed lazily as it is read."""

    def __init__(self, read_file: Callable[[int, int], bytes], offset: int):
        self._read_file = read_file
        self._offset = offset
        self._inflater = zlib.decompressobj(_GZIP)

    @property
    def end(self) -> int | None:
        """The member's end offset, or ``None`` until its checksum has been read."""
        return self._offset if self._inflater.eof else None

    def read(self, size: int) -> bytes:
        """Read up to ``size`` decompressed bytes. Raises ``zlib.error`` on corrupt data."""
        inflater, chunks = self._inflater, []
        while size > 0 and not inflater.eof:
            data = self._read_file(
                self._offset, min(size + _PEEK_BYTES, _READ_BYTES // 16)
            )
            chunks.append(inflater.decompress(data, min(size, _READ_BYTES)))
            if not data and not chunks[-1]:
                break
            self._offset += len(data) - len(
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            size -= len(chunks[-1])
        return b"".join(chunks)


def _parse_headers(raw_headers: bytes) -> dict[str, str] | None:
    """Parse headers into a dict keyed by lowercase name. Return ``None`` unless they have a type and a valid length."""
    _, *lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    return (
        headers
        if "warc-type" in headers and length.isdecimal() and len(length) < 20
        else None
    )


def _decode(candidate: _CandidateMember) -> tuple[dict[str, str], bytes] | None:
    """Return the headers and content block, or ``None`` if the candidate is not exactly one record.

    The headers are parsed first, and their content length limits further decompression. A false positive, or an
    archive compressed as a single gzip stream, is therefore rejected without being loaded into memory.
    """
    prefix = candidate.read(_PEEK_BYTES)
    if not prefix.startswith(b"WARC/"):
        return None
    while (
        _BLANK_LINE not in prefix
        and len(prefix) < _MAX_HEADER_BYTES
        and (chunk := candidate.read(len(prefix)))
    ):
        prefix += chunk
    raw_headers, _, body = prefix.partition(_BLANK_LINE)
    if not (headers := _parse_headers(raw_headers)):
        return None
    length = int(headers["content-length"])
    body += candidate.read(length + _PEEK_BYTES - len(body))
    return (
        (headers, body[:length])
        if candidate.end and len(body) >= length and not body[length:].strip()
        else None
    )


class WarcReader:
    """A buffered reader for a compressed WARC file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def _read(self, offset: int, size: int) -> bytes:
        pos = offset - self._buffer_start
        if pos < 0 or pos + min(size, self._size - offset) > len(self._buffer):
            self._buffer, self._buffer_start, pos = (
                self._file.read_at(max(size, _READ_BYTES), offset),
                offset,
                0,
            )
        return self._buffer[pos : pos + size]

    def _record_at(self, offset: int) -> GzipMember | None:
        """Return the record at ``offset``, or ``None`` if its gzip header, checksum or WARC headers are invalid."""
        candidate = _CandidateMember(self._read, offset)
        try:
            decoded = _decode(candidate)
        except zlib.error:
            return None
        return decoded and GzipMember(offset, candidate.end, *decoded)

    def _next_record(self, offset: int, limit: int) -> GzipMember | None:
        """Scan for the gzip magic bytes and return the first valid record that starts in ``[offset, limit)``."""
        while offset < limit:
            window = self._read(offset, _PEEK_BYTES + len(GZIP_MAGIC))
            pos = window.find(GZIP_MAGIC)
            if (
                pos >= 0
                and offset + pos < limit
                and (record := self._record_at(offset + pos))
            ):
                return record
            offset += _PEEK_BYTES if pos < 0 else pos + 1
        return None

    def _is_outermost(self, record: GzipMember) -> bool:
        """Check that ``record`` is not nested in a payload: contiguous records reach EOF or exceed a stored block."""
        last = record
        while (
            last
            and last.end < self._size
            and last.end - record.offset <= _STORED_BLOCK_BYTES
        ):
            last = self._record_at(last.end)
        return last is not None

    def _entry_point(self, start: int, end: int) -> int:
        """Find a top-level record boundary from which a forward scan reaches every record starting in the range."""
        lookback = 0
        while lookback < start:
            record = self._next_record(start - lookback, end)
            if record is None:
                return end
            if self._is_outermost(record):
                return record.offset
            lookback = 2 * lookback + _STORED_BLOCK_BYTES
        return 0

    def members(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield the records that start in ``[start, end)``, even if they extend past ``end``.

        Each corrupt byte range is reported once, by the split that owns the preceding record or the start of the file.
        """
        end = min(end, self._size)
        offset = self._entry_point(start, end)
        in_split = start == 0
        while offset < end or (in_split and offset < self._size):
            record = self._next_record(offset, self._size)
            next_offset = record.offset if record else self._size
            if in_split and next_offset > offset:
                yield GzipMember(offset, next_offset)
            if next_offset >= end:
                return
            offset = record.end
            in_split = record.offset >= start
            if in_split:
                yield record
