"""Range joins between points in time and closed intervals that avoid large per-key Cartesian products."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    count,
    explode,
    isnull,
    least,
    length,
    lit,
    sequence,
    when,
)

from chatlake.functions.columns import all_not_null
from chatlake.functions.times import elapsed
from chatlake.operators.joins import lookup_join, estimate_total_bytes
from chatlake.operators.ordered import build_ordered_groups, running_max
from chatlake.sources.scratch import materialize

# Up to this many intervals per key, a direct join and filter is cheaper than indexing by time block.
MAX_DIRECT_JOIN_INTERVALS = 32


class IntervalStats(NamedTuple):
    """The maximum number of intervals per key and the estimated total size in bytes."""

    most_per_key: int
    size: int


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each point to the intervals with the same key where ``start_col <= time_col <= end_col``.

    If any key has many intervals, each interval is indexed by a few time blocks of roughly its own
    length, and each point probes only the block containing it at each level. The cost then scales
    with the output size, whether intervals span milliseconds or decades.
    """
    intervals = intervals.filter(all_not_null(*keys) & (col(start_col) <= col(end_col)))
    in_range = col(time_col).between(col(start_col), col(end_col))
    max_per_key, intervals_bytes = compute_interval_stats(intervals, keys)
    if max_per_key <= MAX_DIRECT_JOIN_INTERVALS:
        return lookup_join(points, intervals, keys, at_most=intervals_bytes).filter(
            in_range
        )

    # Only every fourth level is used, so blocks are between a quarter of and four times the interval's length.
    block_level = least(length_bits(start_col, end_col) + 1, lit(60)).bitwiseAND(~3)
    indexed = intervals.withColumn("_level", block_level)
    indexed = indexed.withColumn(
        "_block", explode(sequence(block_index(start_col), block_index(end_col)))
    )
    points = lookup_join(points, intervals, keys, "semi", at_most=intervals_bytes)
    return join_blocks(points, indexed, keys, time_col).filter(in_range)


def merge_overlapping(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge each key's overlapping intervals, including those that share an endpoint, into disjoint intervals."""
    valid_intervals = intervals.filter(col(start_col) <= col(end_col)).select(
        *keys, start_col, end_col
    )
    starts_new_group = isnull("_reach") | (col(start_col) > col("_reach"))
    return (
        build_ordered_groups(
            valid_intervals, keys, [start_col, end_col], drop_copies=True
        )
        .add(_reach=running_max(end_col, including_own=False))
        .add(_opened=running_max(when(starts_new_group, col(start_col))))
        .rows()
        .groupBy(*keys, col("_opened").alias(start_col))
        .agg(F.max(end_col).alias(end_col))
    )


def compute_interval_stats(intervals: DataFrame, keys: Sequence[str]) -> IntervalStats:
    """Compute the maximum interval count per key and the table's estimated size in bytes."""
    key_stats = intervals.groupBy(*keys).agg(
        count("*").alias("_count"), estimate_total_bytes(intervals).alias("_size")
    )
    max_per_key, total_bytes = key_stats.agg(F.max("_count"), F.sum("_size")).first()
    return IntervalStats(max_per_key or 0, total_bytes or 0)


def join_blocks(
    points: DataFrame, indexed: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each point to the ``indexed`` rows with the same key whose ``_level`` and ``_block`` contain it."""
    indexed = materialize(indexed)
    (levels,) = indexed.agg(collect_set("_level")).first()
    probes = points.withColumn(
        "_level", explode(lit(sorted(levels) or [0]))
    ).withColumn("_block", block_index(time_col))
    return lookup_join(probes, indexed, [*keys, "_level", "_block"]).drop(
        "_level", "_block"
    )


def block_index(time_col: Column | str) -> Column:
    """Return the index of the block containing ``time_col``. The ``_level`` column sets the width to ``2 ** _level``."""
    return call_function("shiftright", time_col, "_level")


def length_bits(start_col: Column | str, end_col: Column | str) -> Column:
    """Return the bit length of an interval's duration."""
    return length(F.bin(elapsed(start_col, end_col)))
