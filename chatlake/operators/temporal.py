"""Temporal joins and window aggregations. The two sides of a join must not share non-key column names."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from chatlake.functions.columns import all_not_null
from chatlake.functions.times import floor_div
from chatlake.operators.joins import (
    lookup_join,
    materialize_with_size,
    many_to_many_skew_join,
    tile_rows,
    tiled_join,
)
from chatlake.operators.ordered import (
    build_ordered_groups,
    running_max,
    running_min,
    running_sum,
)
from chatlake.sources.scratch import materialize

# Columns that :func:`with_sliding_window` uses to partition and order the rows of each key.
CHUNK, PLACE = "_chunk", "_place"

_TIMELINE_ORDER = ("_at", "_side", "_id")


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    before: int,
    after: int,
    is_new_col: str | None = None,
) -> DataFrame:
    """Join on ``keys`` where ``-before <= right_time_col - left_time_col <= after``. Both sides are deduplicated.

    Time is bucketed into bins as wide as the band, and the bin is added to the join key; skewed bins are
    split across tasks. Each left row is replicated to the bins its band overlaps (at most two), and right
    rows outside those bins are filtered out first, so put the smaller table on the left.

    If ``is_new_col`` names a non-null boolean column on both sides, only pairs with at least one new row
    are generated. That column is dropped from the result.
    """
    bin_width = before + after + 1
    join_keys = [*keys, "_bin"]
    lower_bound = col(left_time_col) - before
    upper_bound = col(left_time_col) + after
    overlapping_bins = explode(
        sequence(floor_div(lower_bound, bin_width), floor_div(upper_bound, bin_width))
    )
    left, left_count = materialize_with_size(left.distinct())
    left = left.withColumn("_bin", overlapping_bins)
    right = lookup_join(
        right.withColumn("_bin", floor_div(right_time_col, bin_width)),
        left,
        join_keys,
        "semi",
        at_most=2 * left_count,
    )
    right = materialize(right.distinct())
    if is_new_col:
        # Replicate each right row per left-side flag value it should match, so two old rows never share a join key.
        matching_flags = explode(
            when(col(is_new_col), lit([True, False])).otherwise(lit([True]))
        )
        pairs = many_to_many_skew_join(
            left, right.withColumn(is_new_col, matching_flags), [*join_keys, is_new_col]
        ).drop(is_new_col)
    else:
        pairs = many_to_many_skew_join(left, right, join_keys)
    return pairs.filter(col(right_time_col).between(lower_bound, upper_bound)).drop(
        "_bin"
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: tuple[str, str],
    right_order: tuple[str, str],
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time; nulls if unmatched.

    Each order is a ``(time column, ID column)`` pair. Both sides are deduplicated.
    """
    right_cols = [
        *right_order,
        *(name for name in right.columns if name not in (*keys, *right_order)),
    ]
    latest = running_max(when(col("_side") == 0, struct(*right_cols)))
    timeline = _union_timeline(right, right_order, left, left_order)
    joined = (
        build_ordered_groups(timeline, keys, _TIMELINE_ORDER, drop_copies=True)
        .add(_latest=latest)
        .rows()
    )
    return joined.filter(col("_side") == 1).select(*left.columns, "_latest.*")


def count_at_or_after(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: tuple[str, str],
    right_order: tuple[str, str],
) -> DataFrame:
    """For each left row, count the right rows with the same key at or after its time.

    Adds the count as ``onward_count`` and the earliest such time as ``onward_first``, without generating
    row pairs. Each order is a ``(time column, ID column)`` pair. Both sides are deduplicated.
    """
    is_right = col("_side") == 1
    timeline = _union_timeline(
        left, left_order, right.select(*keys, *right_order), right_order
    )
    with_counts = build_ordered_groups(
        timeline, keys, _TIMELINE_ORDER, drop_copies=True
    ).add(
        onward_count=running_sum(is_right.cast("int"), backwards=True),
        onward_first=running_min(when(is_right, col("_at")), backwards=True),
    )
    return (
        with_counts.rows()
        .filter(~is_right)
        .select(*left.columns, "onward_count", "onward_first")
    )


def join_at_or_after(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: tuple[str, str],
    right_order: tuple[str, str],
) -> DataFrame:
    """Join each left row to all right rows with the same key at or after its time.

    Each order is a ``(time column, ID column)`` pair. With both sides numbered in time order, the
    join matrix is triangular. It is split into tiles, and only tiles containing a match are joined.
    Each tile has its own join key, so even a single hot key is distributed across all tasks.
    """
    is_right = col("_side") == 1
    numbered = materialize(
        build_ordered_groups(
            _union_timeline(left, left_order, right, right_order), keys, _TIMELINE_ORDER
        )
        .add(
            _lefts=running_sum((~is_right).cast("int")),
            _rights=running_sum(is_right.cast("int"), backwards=True),
        )
        .rows()
    )

    def get_tile_id(count_col: str) -> Column:
        return floor_div(col(count_col) - 1, tile_rows(left.sparkSession))

    def explode_tile_ids(count_col: str) -> Column:
        return explode(
            when(
                col(count_col) > 0,
                sequence(lit(0).cast("bigint"), get_tile_id(count_col)),
            )
        )

    left_tiled = numbered.filter(~is_right).withColumns(
        {"_row": get_tile_id("_lefts"), "_column": explode_tile_ids("_rights")}
    )
    right_tiled = numbered.filter(is_right).withColumns(
        {"_row": explode_tile_ids("_lefts"), "_column": get_tile_id("_rights")}
    )
    tile_keys = ["_row", "_column"]
    pairs = tiled_join(
        left_tiled.select(*left.columns, *tile_keys),
        right_tiled.select(*right.columns, *tile_keys),
        [*keys, *tile_keys],
    )
    return pairs.filter(col(right_order[0]) >= col(left_order[0])).drop(*tile_keys)


def with_sliding_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    before: int,
    after: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add window columns that look at most ``before`` back and ``after`` ahead on the integer ``time_col``.

    ``build_columns`` receives a time-ordered window spec and sets range frames on it; a column may reference
    earlier ones. Time is split into chunks, and rows near a boundary are replicated to the adjacent chunk.
    With one row per key and time, this bounds the size of every window partition regardless of key skew.

    Further windows partitioned by the keys, ``CHUNK`` and any other columns need no extra shuffle.
    ``num_partitions`` is the number of partitions to distribute the chunks across; by default Spark decides.
    """
    chunk_size = chunk_length(before, after)
    offset = pmod(col(time_col), lit(chunk_size))
    chunk_shifts = sequence(
        floor_div(offset - after, chunk_size), floor_div(offset + before, chunk_size)
    )
    replicated = df.withColumn("_shift", explode(chunk_shifts)).withColumns(
        {
            CHUNK: floor_div(time_col, chunk_size) + col("_shift"),
            PLACE: offset - col("_shift") * chunk_size,
        }
    )
    if num_partitions:
        replicated = replicated.repartition(num_partitions, *keys, CHUNK)
    for name, expr in build_columns(
        Window.partitionBy(*keys, CHUNK).orderBy(PLACE)
    ).items():
        replicated = replicated.withColumn(name, expr)
    return replicated.filter(col("_shift") == 0).drop("_shift", CHUNK, PLACE)


def chunk_length(before: int, after: int) -> int:
    """Return the length of the time chunks used by :func:`with_sliding_window`."""
    return 32 * (before + after + 1)


def range_sum(value_col: str, window: WindowSpec, start: int, end: int) -> Column:
    """Sum over the range frame from offset ``start`` to ``end``, inclusive; 0 if it has no values.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums takes linear time.
    """

    def cumulative_sum(offset: int) -> Column:
        return coalesce(
            F.sum(value_col).over(
                window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            lit(0),
        )

    return cumulative_sum(end) - cumulative_sum(start - 1)


def _union_timeline(
    first: DataFrame,
    first_order: tuple[str, str],
    second: DataFrame,
    second_order: tuple[str, str],
) -> DataFrame:
    """Union both inputs into a timeline where ``first`` sorts first on time ties. Rows with a null time are dropped."""

    def to_events(df: DataFrame, order_by: tuple[str, str], side: int) -> DataFrame:
        time_col, id_col = order_by
        return df.filter(all_not_null(time_col)).withColumns(
            {"_at": col(time_col), "_side": lit(side), "_id": col(id_col)}
        )

    return to_events(first, first_order, 0).unionByName(
        to_events(second, second_order, 1), allowMissingColumns=True
    )
