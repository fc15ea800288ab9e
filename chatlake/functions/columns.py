"""Helpers for composing Column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    concat_ws,
    explode,
    get,
    isnotnull,
    sha2,
    sort_array,
    substring,
    transform,
)


def column(col: Column | str) -> Column:
    """Convert a column name or expression to a Column."""
    return F.col(col) if isinstance(col, str) else col


def all_not_null(*col_names: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, map(isnotnull, col_names))


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that selecting it evaluates it only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, which
    would re-split a log line for each validated field. Generator output is not inlined.
    """
    return explode(array(expr))


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass the result to ``func``, however many times ``func`` references it."""
    return transform(array(expr), func)[0]


def sorted_distinct(values: Column) -> Column:
    """Sort and deduplicate an array of non-null values. Avoids ``array_distinct``, which is quadratic on structs."""

    def deduplicate(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, index: ~value.eqNullSafe(get(sorted_values, index - 1)),
        )

    return bind(sort_array(values), deduplicate)


def descending_key(col: Column | str) -> Column:
    """Return an integer sort key that reverses the order of ``col`` without overflowing."""
    return bitwise_not(col)


def content_id(*col_names: str) -> Column:
    """Hash non-null columns into a deterministic 128-bit ID, so retried tasks produce the same IDs."""
    content = concat_ws(":", *(F.hex(F.col(name).cast("string")) for name in col_names))
    return substring(sha2(content, 256), 1, 32)
