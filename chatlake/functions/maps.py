"""Helpers for building map columns and converting them to arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    collect_list,
    isnotnull,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
)


def collect_map(key: Column | str, value: Column | str) -> Column:
    """Aggregate rows with distinct keys into a map sorted by key, skipping null values."""
    entry = when(isnotnull(value), struct(key, value))
    return map_from_entries(sort_array(collect_list(entry)))


def sorted_entries(map_col: Column | str, key_field: str, value_field: str) -> Column:
    """Convert a map to an array of ``(key_field, value_field)`` structs, sorted by key."""
    return transform(
        sort_array(map_entries(map_col)),
        lambda entry: struct(
            entry["key"].alias(key_field), entry["value"].alias(value_field)
        ),
    )
