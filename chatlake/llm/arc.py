"""Read the legacy ARC web archive format, versions 1 and 2.

An archive is a sequence of records, each made up of a header line ending in the content length, the
content block, and a newline. The first record, whose URL starts with ``filedesc://``, declares the
header format version.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from gzip import BadGzipFile
from io import BytesIO
from typing import BinaryIO, NamedTuple

MAX_RECORD_BYTES = 1 << 30
DESCRIPTION_SCHEME = "filedesc://"

_MAX_HEADER_BYTES = 1 << 20
# Legacy crawlers left spaces in URLs and content types, and wrote dates with fewer or more than 14 digits.
_SHARED_FIELDS = (
    rb"(?>(?P<url>.+?) (?P<address>\S+) (?P<date>\d{12,18}) )(?P<content_type>.*?) "
)
_VERSION_2_FIELDS = rb"(?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+) (?P<filename>\S+) "
_LENGTH_FIELD = rb"(?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_SHARED_FIELDS + _LENGTH_FIELD),
    2: re.compile(_SHARED_FIELDS + _VERSION_2_FIELDS + _LENGTH_FIELD),
}
_VERSIONS = {b"1 ": 1, b"2 ": 2}


class ArcRecord(NamedTuple):
    """A parsed ARC record. ``offset`` is in uncompressed bytes, and ``fields`` maps header field names to values."""

    offset: int
    version: int
    captured: datetime
    fields: dict[str, str]
    block: bytes


class CorruptSpan(NamedTuple):
    """The start offset of an unparseable byte range, and the reason parsing failed."""

    offset: int
    reason: str


class _PushbackReader:
    """A stream reader that tracks its byte offset and supports pushback."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream = stream
        self.returned = BytesIO()
        self.offset = 0

    def read(self, size: int) -> bytes:
        data = self.returned.read(size)
        data += self.stream.read(size - len(data))
        self.offset += len(data)
        return data

    def read_line(self) -> bytes:
        line = self.returned.readline(_MAX_HEADER_BYTES)
        if not line.endswith(b"\n"):
            line += self.stream.readline(_MAX_HEADER_BYTES - len(line))
        self.offset += len(line)
        return line

    def take_back(self, data: bytes) -> None:
        self.returned = BytesIO(data + self.returned.read())
        self.offset -= len(data)


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptSpan]:
    """Yield the records of an ARC stream, which may concatenate archives of different versions.

    If a header does not match the current version, or a block does not end at a newline, parsing
    resumes at the next valid header line. A decompression error stops iteration.
    """
    reader = _PushbackReader(stream)
    version = 1
    in_corrupt_span = False
    offset = 0
    try:
        while line := reader.read_line():
            if line.strip():
                record = _read_record(reader, line, offset, version)
                if isinstance(record, ArcRecord):
                    version = record.version
                if isinstance(record, ArcRecord) or not in_corrupt_span:
                    yield record
                in_corrupt_span = isinstance(record, CorruptSpan)
            offset = reader.offset
    except (EOFError, BadGzipFile, zlib.error):
        yield CorruptSpan(offset, "broken compression")


def _read_record(
    reader: _PushbackReader, line: bytes, offset: int, version: int
) -> ArcRecord | CorruptSpan:
    is_filedesc = line.startswith(DESCRIPTION_SCHEME.encode())
    header = _HEADER_PATTERNS[1 if is_filedesc else version].fullmatch(line)
    if not header:
        return CorruptSpan(offset, f"no version {version} header")
    captured_at = _instant(header["date"].decode())
    length = int(header["length"])
    if not captured_at or length > MAX_RECORD_BYTES:
        return CorruptSpan(
            offset, "impossible length" if captured_at else "impossible date"
        )

    block = reader.read(length)
    terminator = reader.read(1)
    # ARC writers differ on whether the filedesc record's length includes its trailing newline.
    if len(block) < length or not (is_filedesc or terminator in (b"", b"\n")):
        reader.take_back(block + terminator)
        return CorruptSpan(offset, "wrong length")
    if is_filedesc:
        reader.take_back(terminator)
        version = _VERSIONS.get(block[:2])
        header = version and _HEADER_PATTERNS[version].fullmatch(line)
        if not header:
            return CorruptSpan(offset, "unknown version")
    fields = {
        name: value.decode(errors="replace")
        for name, value in header.groupdict().items()
    }
    return ArcRecord(offset, version, captured_at, fields, block)


def _instant(digits: str) -> datetime | None:
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}").replace(
            tzinfo=UTC
        )
    except ValueError:
        return None
