"""Arithmetic on epoch milliseconds. Dates are in UTC and all divisions round down."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    timestamp_millis,
    try_multiply,
    try_subtract,
    unix_date,
    when,
)

from chatlake.functions.columns import column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# The first millisecond of year 1 and the last millisecond of year 9999.
MIN_TIME_MS = -62135596800000
MAX_TIME_MS = 253402300799999

# 1 January 1970 was a Thursday.
_EPOCH_WEEKDAY = 3
_MIN_BIGINT, _MAX_BIGINT = -(2**63), 2**63 - 1


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    value = column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start``, clamped to the bigint range so an extreme timestamp cannot fail the job."""
    return coalesce(
        try_subtract(end, start), _saturation_bound(column(end) > column(start))
    )


def period_start_ms(period: Column | str, length_ms: int) -> Column:
    """Return the first millisecond of a period indexed by :func:`floor_div`, clamped to the bigint range."""
    return coalesce(
        try_multiply(period, lit(length_ms)), _saturation_bound(column(period) > 0)
    )


def second_of(ms: Column | str) -> Column:
    """Convert epoch milliseconds to epoch seconds."""
    return floor_div(ms, SECOND_MS)


def ms_to_timestamp(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside years 1 to 9999."""
    ms = column(ms)
    return when(ms.between(MIN_TIME_MS, MAX_TIME_MS), timestamp_millis(ms))


def utc_date(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date; null outside years 1 to 9999."""
    return _epoch_day_to_date(floor_div(ms, DAY_MS))


def date_start_ms(date: Column | str) -> Column:
    """Return the start of a date in epoch milliseconds."""
    return unix_date(date).cast("bigint") * DAY_MS


def week_index(ms: Column | str) -> Column:
    """Return the index of the Monday-to-Sunday week containing ``ms``; consecutive weeks differ by one."""
    return floor_div(floor_div(ms, DAY_MS) + _EPOCH_WEEKDAY, 7)


def week_start_date(week: Column | str) -> Column:
    """Return the start date of a week indexed by :func:`week_index`."""
    return _epoch_day_to_date(column(week) * 7 - _EPOCH_WEEKDAY)


def _saturation_bound(is_positive: Column) -> Column:
    return when(is_positive, _MAX_BIGINT).when(~is_positive, _MIN_BIGINT)


def _epoch_day_to_date(epoch_day: Column) -> Column:
    in_range = epoch_day.between(MIN_TIME_MS // DAY_MS, MAX_TIME_MS // DAY_MS)
    return when(in_range, date_from_unix_date(epoch_day.cast("int")))
