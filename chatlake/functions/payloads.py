"""Serialize and deserialize the binary payloads in cell stores.

A gift payload is the amount as a signed big-endian 32-bit integer. A chat payload is the message
count in the same format, followed by each message's byte length (two bytes, unsigned, big-endian)
and its text in modified UTF-8. Decoders return null for corrupt payloads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    concat,
    conv,
    element_at,
    flatten,
    forall,
    isnotnull,
    least,
    lit,
    lpad,
    octet_length,
    raise_error,
    shiftleft,
    shiftright,
    size,
    substring,
    transform,
    unhex,
    when,
)

from chatlake.functions import modified_utf8
from chatlake.functions.columns import bind, column

INT_BYTES = 4
MAX_MESSAGE_BYTES = 65535

_LENGTH_BYTES = 2
_MESSAGES_PER_BLOCK = 256


def pack_int(value: Column | str) -> Column:
    """Encode an integer as four big-endian bytes in two's complement."""
    return unhex(
        lpad(F.hex(column(value).cast("bigint").bitwiseAND(2**32 - 1)), 8, "0")
    )


def unpack_int(payload: Column | str) -> Column:
    """Decode the first four bytes as a signed integer; null if the payload is too short."""
    signed = shiftright(shiftleft(_read_unsigned(payload, 0, INT_BYTES), 32), 32)
    return when(F.length(payload) >= INT_BYTES, signed.cast("int"))


def fits_cell(text: Column | str) -> Column:
    """Return true if the message's encoded length fits in the two-byte length prefix."""
    text = column(text)
    fits_worst_case = octet_length(text) <= MAX_MESSAGE_BYTES // 2
    return fits_worst_case | (modified_utf8.encoded_length(text) <= MAX_MESSAGE_BYTES)


def pack_messages(messages: Column | str) -> Column:
    """Encode an array of messages as a chat payload. Fails if any message exceeds ``MAX_MESSAGE_BYTES``."""

    def build_frame_hex(data: Column) -> Column:
        frame = concat(lpad(F.hex(F.length(data)), 2 * _LENGTH_BYTES, "0"), F.hex(data))
        length_error = raise_error(
            f"a message takes more than {MAX_MESSAGE_BYTES} bytes"
        )
        return when(F.length(data) <= MAX_MESSAGE_BYTES, frame).otherwise(length_error)

    frames = transform(transform(messages, modified_utf8.encode), build_frame_hex)
    return concat(pack_int(size(messages)), unhex(array_join(frames, "")))


def first_message(payload: Column | str) -> Column:
    """Decode the first message of a chat payload, ignoring the message count and any remaining bytes."""
    payload = column(payload)
    start = INT_BYTES + _LENGTH_BYTES
    length = _message_length(payload, INT_BYTES)
    text = bind(substring(payload, start + 1, length), modified_utf8.decode)
    return when(F.length(payload) >= length + start, text)


def unpack_messages(payload: Column | str) -> Column:
    """Decode all messages of a chat payload; null if it is corrupt.

    A valid payload has a count of at least one, followed by exactly that many decodable messages
    and no trailing bytes.
    """
    messages = transform(bind(column(payload), _split_messages), modified_utf8.decode)
    return bind(messages, lambda decoded: when(forall(decoded, isnotnull), decoded))


def _split_messages(payload: Column) -> Column:
    """Split a payload into encoded messages; null if its count and lengths do not match its size.

    Each length prefix determines the next offset, so the payload must be scanned sequentially.
    Appending to an array copies it; scanning in blocks limits that cost for cells with many messages.
    """
    payload_size = F.length(payload)

    def next_offset(offset: Column) -> Column:
        start = offset + _LENGTH_BYTES
        return when(start <= payload_size, start + _message_length(payload, offset))

    def next_block_offset(offset: Column) -> Column:
        return aggregate(
            array_repeat(lit(0), _MESSAGES_PER_BLOCK),
            offset,
            lambda acc, _: next_offset(acc),
        )

    def compute_offsets(count: Column) -> Column:
        def scan_block(start: Column, block_index: Column) -> Column:
            messages_in_block = least(
                count - block_index * _MESSAGES_PER_BLOCK, lit(_MESSAGES_PER_BLOCK)
            )
            return _scan_offsets(start, messages_in_block - 1, next_offset)

        block_offsets = _scan_offsets(
            lit(INT_BYTES),
            ((count - 1) / _MESSAGES_PER_BLOCK).cast("int"),
            next_block_offset,
        )
        count_in_range = count.between(2, payload_size / _LENGTH_BYTES)
        return when(count == 1, lit([INT_BYTES])).when(
            count_in_range, flatten(transform(block_offsets, scan_block))
        )

    def extract_messages(offsets: Column) -> Column:
        messages = transform(
            offsets,
            lambda offset: substring(
                payload, offset + _LENGTH_BYTES + 1, _message_length(payload, offset)
            ),
        )
        return when(next_offset(element_at(offsets, -1)) == payload_size, messages)

    return bind(bind(unpack_int(payload), compute_offsets), extract_messages)


def _scan_offsets(
    start: Column, steps: Column, advance: Callable[[Column], Column]
) -> Column:
    """Return ``start`` and the next ``steps`` offsets, computed by repeatedly applying ``advance``."""
    return aggregate(
        array_repeat(lit(0), steps),
        array(start),
        lambda acc, _: array_append(acc, advance(element_at(acc, -1))),
    )


def _message_length(payload: Column, offset: Column | int) -> Column:
    return _read_unsigned(payload, offset, _LENGTH_BYTES).cast("int")


def _read_unsigned(payload: Column | str, offset: Column | int, width: int) -> Column:
    return conv(F.hex(substring(payload, offset + 1, width)), 16, 10).cast("bigint")
