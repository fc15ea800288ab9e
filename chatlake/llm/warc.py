"""Write and read the records of WARC 1.1 web archives (ISO 28500)."""

from __future__ import annotations

import re
from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote

HTTP_RESPONSE = "application/http; msgtype=response"
# The standard profile URI for a revisit record whose payload equals that of an earlier record.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (with the closing blank line) and payload. Other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _HEADER_END_PATTERN.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def escape_target_uri(url: str) -> str:
    """Percent-encode spaces and control characters in the URL."""
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)


def digest_label(data: bytes) -> str:
    """Return the SHA-1 digest of the data in WARC format, ``sha1:<base32>``."""
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def digest_hex(label: str | None) -> str | None:
    """Convert a :func:`digest_label` to unprefixed hexadecimal. Return ``None`` for any other digest format."""
    return (
        b32decode(label[5:]).hex()
        if label and re.fullmatch("sha1:[A-Z2-7]{32}", label)
        else None
    )


def serialize_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting empty headers and adding the block digest and content length."""
    headers = {
        **headers,
        "WARC-Block-Digest": digest_label(block),
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its block. Raise an error on a malformed archive."""
    for line in filter(bytes.strip, stream):
        if not line.startswith(b"WARC/1."):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers, name = {}, ""
        while field := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if field[0] in " \t":
                headers[name] += " " + field.strip(" \t")
            else:
                name, _, value = field.partition(":")
                headers[name := name.lower()] = value.strip(" \t")
        length = int(headers.get("content-length", ""))
        block = stream.read(length)
        if len(block) < length:
            raise ValueError("a WARC record is cut off")
        yield headers, block
