"""Nearest-interval join that handles skewed keys and arbitrarily overlapping intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    shiftright,
    struct,
    transform,
    try_add,
    try_subtract,
    when,
)

from chatlake.functions.columns import descending_key, all_not_null
from chatlake.functions.times import elapsed
from chatlake.operators.intervals import (
    MAX_DIRECT_JOIN_INTERVALS,
    block_index,
    compute_interval_stats,
    join_blocks,
    length_bits,
)
from chatlake.operators.joins import lookup_join, materialize_with_size
from chatlake.operators.ordered import build_ordered_groups, running_min
from chatlake.sources.scratch import materialize


def join_nearest_interval(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
    label_col: str,
) -> DataFrame:
    """Add to each point the ``label_col`` of the nearest interval with the same key, and the ``distance`` to it.

    The distance is ``max(start_col - time_col, time_col - end_col, 0)``. Ties are broken by latest
    start, then by smallest label. Both columns are null if the key has no intervals.

    For keys with few intervals, each point is compared with all of them. For hot keys, it is compared
    with a logarithmic number of candidates that are guaranteed to include the nearest.
    """
    intervals = intervals.filter(
        all_not_null(*keys, start_col, end_col, label_col)
    ).select(*keys, start_col, end_col, label_col)
    max_per_key, intervals_bytes = compute_interval_stats(intervals, keys)
    interval = struct(
        col(start_col).alias("start"),
        col(end_col).alias("end"),
        col(label_col).alias("label"),
    )
    intervals = intervals.select(*keys, interval.alias("_interval"))

    def with_candidates(
        df: DataFrame,
        candidates: DataFrame,
        join_keys: Sequence[str],
        max_bytes: int | None,
    ) -> DataFrame:
        candidate_lists = candidates.groupBy(*join_keys).agg(
            collect_list("_interval").alias("_candidates")
        )
        return lookup_join(df, candidate_lists, join_keys, "left", max_bytes)

    if max_per_key <= MAX_DIRECT_JOIN_INTERVALS:
        points = with_candidates(points, intervals, keys, intervals_bytes)
    else:
        hot_keys, hot_keys_bytes = materialize_with_size(
            intervals.groupBy(*keys)
            .count()
            .filter(f"count > {MAX_DIRECT_JOIN_INTERVALS}")
        )
        hot_points, cold_points = (
            lookup_join(points, hot_keys, keys, how, hot_keys_bytes)
            for how in ("semi", "anti")
        )
        hot_intervals, cold_intervals = (
            lookup_join(intervals, hot_keys, keys, how, hot_keys_bytes)
            for how in ("semi", "anti")
        )
        hot_times = materialize(hot_points.select(*keys, time_col).distinct())
        hot_intervals = materialize(hot_intervals.distinct())
        hot_candidates = materialize(
            _find_adjacent_candidates(
                hot_times, hot_intervals, keys, time_col
            ).unionByName(
                _find_containing_candidates(hot_times, hot_intervals, keys, time_col)
            )
        )
        points = with_candidates(
            cold_points, cold_intervals, keys, intervals_bytes
        ).unionByName(
            with_candidates(hot_points, hot_candidates, [*keys, time_col], None)
        )

    nearest = array_min(
        transform(
            "_candidates", lambda candidate: _distance_sort_key(candidate, time_col)
        )
    )
    return points.withColumns(
        {label_col: nearest["label"], "distance": nearest["distance"]}
    ).drop("_candidates")


def _distance_sort_key(interval: Column, time_col: str) -> Column:
    """Return a struct that orders intervals by distance, then latest start, then label."""
    return struct(
        greatest(
            elapsed(time_col, interval["start"]),
            elapsed(interval["end"], time_col),
            lit(0),
        ).alias("distance"),
        descending_key(interval["start"]).alias("age"),
        interval["label"].alias("label"),
    )


def _find_adjacent_candidates(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """For each point, find the latest-ending interval with an earlier midpoint and the earliest-starting of the rest."""
    interval = col("_interval")
    start = interval["start"]
    end = interval["end"]
    label = interval["label"]
    # Overflow-safe floor of the mean. Points sort first on ties, so a midpoint of t + 0.5 still follows a point at t.
    midpoint = start.bitwiseAND(end) + shiftright(start.bitwiseXOR(end), 1)
    timeline = points.unionByName(
        intervals.withColumn(time_col, midpoint), allowMissingColumns=True
    )

    def build_sort_key(*order_by: Column) -> Column:
        return when(interval.isNotNull(), struct(*order_by, label, interval))

    with_neighbours = build_ordered_groups(timeline, keys, [time_col, "_interval"]).add(
        _left=running_min(build_sort_key(descending_key(end), descending_key(start))),
        _right=running_min(build_sort_key(start), backwards=True),
    )
    candidates = array_compact(array("_left._interval", "_right._interval"))
    return (
        with_neighbours.rows()
        .filter(interval.isNull())
        .select(*keys, time_col, explode(candidates).alias("_interval"))
    )


def _find_containing_candidates(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Find candidate intervals that contain each point, using a segment tree decomposition.

    An interval is covered by its first and last fully contained block at each level. Each block keeps
    only the interval that wins the tie-break, and a point falls in one block per level.
    """
    interval = col("_interval")
    start, end = interval["start"], interval["end"]
    # A boundary block is fully contained only if the timestamp just outside the interval is in a different block.
    first_block = block_index(start) + block_index(start).eqNullSafe(
        block_index(try_subtract(start, lit(1)))
    ).cast("int")
    last_block = block_index(end) - block_index(end).eqNullSafe(
        block_index(try_add(end, lit(1)))
    ).cast("int")
    blocks = (
        intervals.filter(start <= end)
        .withColumn("_level", explode(sequence(lit(0), length_bits(start, end))))
        .filter(first_block <= last_block)
        .withColumn("_block", explode(array(first_block, last_block)))
        .groupBy(*keys, "_level", "_block")
        .agg(
            min_by(interval, struct(descending_key(start), interval["label"])).alias(
                "_interval"
            )
        )
    )
    return join_blocks(points, blocks, keys, time_col)
