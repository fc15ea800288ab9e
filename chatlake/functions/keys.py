"""Build and parse cell store row keys: ``bucket^bj_id^yyyyMMdd-HHmmss.SSS``, in UTC.

The bucket is a salt that distributes broadcasts across the key space. A broadcaster ID may contain
the separator, so keys are always split on the first and last separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    length,
    lit,
    right,
    shiftright,
    split,
    struct,
    substr,
    substring,
    substring_index,
    timestamp_millis,
    to_csv,
    transform,
    try_to_timestamp,
    unix_millis,
    when,
)

from chatlake.functions.columns import column

SEPARATOR = "^"
TIME_FORMAT = "yyyyMMdd-HHmmss.SSS"

_KEY_PREFIX_PATTERN = r"(?s)\A[0-9]{1,9}\^.*\^"
_KEY_PATTERN = _KEY_PREFIX_PATTERN + r"[0-9]{8}-[0-9]{6}\.[0-9]{3}\z"


def string_hash(text: Column | str) -> Column:
    """Compute Java's ``String.hashCode`` (base 31 over UTF-16 code units) as an unsigned 32-bit integer."""

    def update_hash(acc: Column, code_point: Column) -> Column:
        high = shiftright(code_point - 0x10000, 10) + 0xD800
        low = code_point % 0x400 + 0xDC00
        return (
            when(code_point < 0x10000, acc * 31 + code_point).otherwise(
                (acc * 31 + high) * 31 + low
            )
            % 2**32
        )

    code_points = transform(split(text, ""), lambda char: F.ascii(char))
    return aggregate(code_points, lit(0).cast("bigint"), update_hash)


def hash_bucket(hash_value: Column, buckets: Column | int) -> Column:
    """Map a :func:`string_hash` value to a bucket."""
    return (hash_value % 2**31 % buckets).cast("int")


def broadcast_hash(bj_id: Column | str, start_time: Column | str) -> Column:
    """Compute the hash that determines a broadcast's bucket."""
    return string_hash(concat(bj_id, lit(SEPARATOR), column(start_time).cast("string")))


def salt_bucket(bj_id: Column | str, start_time: Column | str, buckets: int) -> Column:
    """Return a broadcast's salt bucket, from 0 to ``buckets - 1``."""
    if buckets < 1:
        raise ValueError(f"the bucket count must be positive, not {buckets}")
    return (
        lit(0)
        if buckets == 1
        else hash_bucket(broadcast_hash(bj_id, start_time), buckets)
    )


def format_key_time(ms: Column | str) -> Column:
    """Format epoch milliseconds for a row key. Uses ``to_csv`` because ``date_format`` takes no time zone."""
    return to_csv(
        struct(timestamp_millis(ms)),
        {"timestampFormat": TIME_FORMAT, "timeZone": "UTC"},
    )


def build_row_key(
    bj_id: Column | str, start_time: Column | str, ms: Column | str, buckets: int = 1
) -> Column:
    """Build the row key for a record with event time ``ms`` in the broadcast ``(bj_id, start_time)``."""
    bucket = salt_bucket(bj_id, start_time, buckets).cast("string")
    return concat(bucket, lit(SEPARATOR), bj_id, lit(SEPARATOR), format_key_time(ms))


def key_bucket(key: Column | str) -> Column:
    """Extract the bucket number; null if it is invalid or the key has fewer than two separators."""
    return when(
        column(key).rlike(_KEY_PREFIX_PATTERN), _bucket_text(key).try_cast("int")
    )


def key_broadcaster(key: Column | str) -> Column:
    """Extract the broadcaster ID between the first and last separators; null if there are fewer than two."""
    prefix_length = length(_bucket_text(key))
    suffix_length = length(substring_index(key, SEPARATOR, -1))
    id_length = length(key) - prefix_length - suffix_length - 2
    return when(id_length >= 0, substring(key, prefix_length + 2, id_length))


def key_time(key: Column | str) -> Column:
    """Extract the timestamp as epoch milliseconds; null if the key is invalid.

    A valid key has a bucket of one to nine digits and ends with a valid timestamp in 1970 or later.
    """
    time_text = right(key, lit(len(TIME_FORMAT)))
    utc_timestamp = try_to_timestamp(
        concat(time_text, lit("Z")), lit(TIME_FORMAT + "X")
    )
    return when(
        column(key).rlike(_KEY_PATTERN) & (time_text >= "1970"),
        unix_millis(utc_timestamp),
    )


def resalt_key(key: Column | str, family: Column | str, buckets: int) -> Column:
    """Recompute the key's salt for a new bucket count. Keys without a broadcaster ID are unchanged."""
    key = column(key)
    bj_id = key_broadcaster(key)
    suffix = substr(key, length(_bucket_text(key)) + 1)
    salted_key = concat(salt_bucket(bj_id, family, buckets).cast("string"), suffix)
    return when(bj_id.isNotNull(), salted_key).otherwise(key)


def _bucket_text(key: Column | str) -> Column:
    return substring_index(key, SEPARATOR, 1)
