"""Encode and decode modified UTF-8, the text encoding used in chat payloads.

It differs from UTF-8 in two ways: NUL is encoded as ``C0 80``, and a character above U+FFFF is
encoded as a UTF-16 surrogate pair, three bytes per surrogate. Text without these characters passes
through unchanged; other text is split into segments and transcoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    conv,
    is_valid_utf8,
    length,
    lit,
    lpad,
    octet_length,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    transform,
    try_validate_utf8,
    unhex,
    when,
)

_ASTRAL = r"\x{10000}-\x{10FFFF}"
_SPECIAL_CHAR_PATTERN = rf"[\x00{_ASTRAL}]"
_TEXT_SEGMENT_PATTERN = rf"{_SPECIAL_CHAR_PATTERN}|[^\x00{_ASTRAL}]+"

# Byte patterns, matched against data decoded as Latin-1.
_SURROGATE_PAIR = r"\xED[\xA0-\xAF][\x80-\xBF]\xED[\xB0-\xBF][\x80-\xBF]"
_BYTE_SEGMENT_PATTERN = rf"{_SURROGATE_PAIR}|\xC0\x80|[\xC0\xED]|[^\xC0\xED]+"
_FORBIDDEN_BYTE = r"[\x00\xF0-\xFF]"

# The six-byte encoding of U+10000, and the bit fields of (code point - 0x10000): (offset, width, encoded offset).
_FIRST_SURROGATE_PAIR = 0xEDA080EDB080
_SURROGATE_BIT_FIELDS = ((16, 4, 32), (10, 6, 24), (6, 4, 8), (0, 6, 0))


def encoded_length(text: Column) -> Column:
    """Return the byte length of the text in modified UTF-8."""
    nul_count = regexp_count(text, lit(r"\x00"))
    astral_count = regexp_count(text, lit(f"[{_ASTRAL}]"))
    return octet_length(text) + nul_count + astral_count * 2


def encode(text: Column) -> Column:
    """Encode text as modified UTF-8 bytes."""

    def encode_segment_hex(segment: Column) -> Column:
        code_point = F.ascii(segment).cast("bigint")
        pair_bits = sum(
            _move_bits(code_point - 0x10000, offset, width, pair_offset)
            for offset, width, pair_offset in _SURROGATE_BIT_FIELDS
        )
        return (
            when(code_point == 0, "C080")
            .when(code_point > 0xFFFF, F.hex(pair_bits + _FIRST_SURROGATE_PAIR))
            .otherwise(F.hex(segment))
        )

    segments = regexp_extract_all(text, lit(_TEXT_SEGMENT_PATTERN), 0)
    transcoded = unhex(array_join(transform(segments, encode_segment_hex), ""))
    return when(text.rlike(_SPECIAL_CHAR_PATTERN), transcoded).otherwise(
        text.cast("binary")
    )


def decode(data: Column) -> Column:
    """Decode modified UTF-8 bytes to text; null if the encoding is invalid."""

    def decode_segment_hex(segment: Column) -> Column:
        hex_digits = F.hex(F.encode(segment, "ISO-8859-1"))
        pair_bits = conv(hex_digits, 16, 10).cast("bigint")
        code_point = (
            sum(
                _move_bits(pair_bits, pair_offset, width, offset)
                for offset, width, pair_offset in _SURROGATE_BIT_FIELDS
            )
            + 0x10000
        )
        char = F.decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
        is_surrogate_pair = segment.startswith("\xed") & (length(segment) == 6)
        return (
            when(is_surrogate_pair, F.hex(char))
            .when(segment == "\xc0\x80", "00")
            .otherwise(hex_digits)
        )

    utf8_text = data.cast("string")
    latin1_text = F.decode(data, "ISO-8859-1")
    segments = regexp_extract_all(latin1_text, lit(_BYTE_SEGMENT_PATTERN), 0)
    transcoded = unhex(array_join(transform(segments, decode_segment_hex), "")).cast(
        "string"
    )
    return when(
        is_valid_utf8(utf8_text),
        when(~utf8_text.rlike(_SPECIAL_CHAR_PATTERN), utf8_text),
    ).when(~latin1_text.rlike(_FORBIDDEN_BYTE), try_validate_utf8(transcoded))


def _move_bits(value: Column, source: int, width: int, target: int) -> Column:
    return shiftleft(shiftright(value, source).bitwiseAND(2**width - 1), target)
