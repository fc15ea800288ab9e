"""Skew-resistant window functions over ordered groups of any size.

A standard window processes each group in a single task. This module uses a bounded sample to detect
hot groups that are too large for one task and splits them into contiguous segments. The window runs
per segment, and results are combined across segments using one summary row per segment. The data is
shuffled once, and without hot groups the plan is that of a standard window::

    build_ordered_groups(chat, ["user_id"], ["chat_now", "chat_id"]).add(before=previous_row("bj_id")).rows()

Segment boundaries are materialized before use, so a recomputed task assigns every row to the same
segment. They affect only partitioning, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from chatlake.functions.columns import column, evaluate_once, sorted_distinct
from chatlake.functions.times import floor_div
from chatlake.operators.joins import broadcast_if_small
from chatlake.session import get_shuffle_partitions, task_rows
from chatlake.sources.scratch import materialize

# Caps the number of segment boundaries and summary rows, regardless of input size.
MAX_SEGMENTS = 16384

_SEGMENTS_PER_TASK = 8
_SAMPLES_PER_SEGMENT = 16
_HOT = "_hot"
_SEGMENT = "_segment"


class SegmentedWindowFunction(NamedTuple):
    """A window function that can be computed per segment and merged across segments.

    ``own`` computes the value within a segment, and ``summary`` aggregates a whole segment, given its
    sort key. ``inherited`` computes the other segments' contribution using a window over the group's
    summaries, and ``combine`` merges the segment-local and inherited values into the final result.
    """

    own: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    inherited: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False
    counts_copies: bool = False


def running_sum(
    value: Column | str, backwards: bool = False
) -> SegmentedWindowFunction:
    """Sum the current and all preceding rows (following rows if ``backwards``); 0 if all are null."""
    window_fn = _running_aggregate(
        column(value), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b), backwards
    )
    return window_fn._replace(counts_copies=True)


def running_min(
    value: Column | str, backwards: bool = False
) -> SegmentedWindowFunction:
    """Compute the minimum over the current and all preceding rows (following rows if ``backwards``)."""
    return _running_aggregate(column(value), F.min, least, backwards)


def running_max(
    value: Column | str, including_own: bool = True
) -> SegmentedWindowFunction:
    """Compute the maximum over all preceding rows, plus the current row if ``including_own``."""
    return _running_aggregate(
        column(value), F.max, greatest, last_row=0 if including_own else -1
    )


def position() -> SegmentedWindowFunction:
    """Compute the zero-based row number within each group."""
    running_count = running_sum(lit(1))
    return running_count._replace(
        combine=lambda local, inherited: running_count.combine(local, inherited) - 1
    )


def previous_row(*columns: str) -> SegmentedWindowFunction:
    """Return the previous row's columns as a struct, or null for the first row of a group."""
    return _adjacent_row(struct(*columns), lag, max_by)


def next_row(*columns: str) -> SegmentedWindowFunction:
    """Return the next row's columns as a struct, or null for the last row of a group."""
    return _adjacent_row(struct(*columns), lead, min_by)


def _running_aggregate(
    value: Column,
    agg_fn: Callable,
    combine_fn: Callable,
    backwards: bool = False,
    last_row: int = 0,
) -> SegmentedWindowFunction:
    return SegmentedWindowFunction(
        own=lambda window: agg_fn(value).over(
            window.rowsBetween(Window.unboundedPreceding, last_row)
        ),
        summary=lambda _: agg_fn(value),
        inherited=lambda summary, summary_window: agg_fn(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=combine_fn,
        backwards=backwards,
    )


def _adjacent_row(
    value: Column, offset_fn: Callable, boundary_agg_fn: Callable
) -> SegmentedWindowFunction:
    return SegmentedWindowFunction(
        own=lambda window: offset_fn(value).over(window),
        summary=lambda sort_key: boundary_agg_fn(value, sort_key),
        inherited=lambda summary, summary_window: offset_fn(summary).over(
            summary_window
        ),
        combine=coalesce,
    )


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    drop_copies: bool = False,
    weight: str | None = None,
) -> OrderedGroups:
    """Group rows by ``keys`` and sort each group by ``order_by``, ascending with nulls first.

    ``order_by`` must uniquely identify each distinct row within a group. With ``drop_copies``, rows
    are deduplicated in the window's shuffle, or before it if the sample shows a heavily duplicated
    row. Otherwise, heavily duplicated rows can be pre-aggregated by summing the ``weight`` column.
    The input is scanned more than once, so materialize it if it is expensive to compute.
    """
    groups = OrderedGroups(
        df, tuple(keys), tuple(order_by), segmented=False, has_copies=drop_copies
    )
    row_count = df.count()
    if row_count <= task_rows(df.sparkSession):
        return groups
    boundaries_df = materialize(
        _choose_segment_boundaries(df, keys, order_by, row_count)
    )
    has_duplicate_boundaries = size(sorted_distinct(col("_cuts"))) < size("_cuts")
    max_boundaries, has_duplicate_skew = boundaries_df.agg(
        F.max(size("_cuts")), bool_or(has_duplicate_boundaries)
    ).first()
    if not max_boundaries:
        return groups
    if has_duplicate_skew and drop_copies:
        df, drop_copies = df.distinct(), False
    elif has_duplicate_skew and weight:
        df = df.groupBy(*df.drop(weight).columns).agg(F.sum(weight).alias(weight))
    df = _assign_segment_ids(
        df.join(broadcast(boundaries_df), list(keys), "left"), order_by, max_boundaries
    )
    return replace(groups, frame=df, segmented=True, has_copies=drop_copies)


def _choose_segment_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], row_count: int
) -> DataFrame:
    """Return the sorted segment start keys, ``_cuts``, for each group larger than about one segment."""
    spark = df.sparkSession
    num_tasks = min(row_count / task_rows(spark), get_shuffle_partitions(spark))
    num_segments = min(int(num_tasks * _SEGMENTS_PER_TASK), MAX_SEGMENTS, row_count)
    stride = min(_SAMPLES_PER_SEGMENT, row_count // num_segments)
    return (
        df.select(*keys, *order_by)
        .sample(stride * num_segments / row_count, seed=0)
        .withColumn(
            "_place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(col("_place") % stride == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*order_by))).alias("_cuts"))
    )


def _assign_segment_ids(
    df: DataFrame, order_by: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Assign each row a segment ID by binary search over ``_cuts``, unrolled to stay within codegen."""
    df = df.withColumns({_HOT: isnotnull("_cuts"), _SEGMENT: lit(0)})
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_id = col(_SEGMENT) + 2**bit
        boundary_reached = get("_cuts", candidate_id - 1) <= struct(*order_by)
        df = df.withColumn(
            _SEGMENT, when(boundary_reached, candidate_id).otherwise(col(_SEGMENT))
        )
    # Block predicate pushdown: a pushed-down filter would triple in size at each search step.
    return df.drop("_cuts").withColumn(_SEGMENT, evaluate_once(col(_SEGMENT)))


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame prepared for window operations by :func:`build_ordered_groups`."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    segmented: bool
    has_copies: bool

    def add(self, **steps: SegmentedWindowFunction) -> OrderedGroups:
        """Add a column per window function. Each call rescans the hot groups, so pass independent functions together."""
        window_columns = {
            name: window_fn.own(self._window(window_fn.backwards))
            for name, window_fn in steps.items()
        }
        df = self._distinct().withColumns(window_columns)
        if self.segmented:
            df = df.join(
                broadcast_if_small(self._inheritance(steps)),
                list(self._partition),
                "left",
            )
        else:
            df = df.withColumn(
                "_inherited", struct(*(lit(None).alias(name) for name in steps))
            )
        combined_columns = {
            name: window_fn.combine(col(name), col("_inherited")[name])
            for name, window_fn in steps.items()
        }
        return replace(
            self,
            frame=df.withColumns(combined_columns).drop("_inherited"),
            has_copies=False,
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self._distinct().drop(_HOT, _SEGMENT)

    def lists(self, **columns: str) -> DataFrame:
        """Return one row per group with its keys and an ordered array of values for each given column.

        Each segment is sorted independently, then the arrays are concatenated. An output row still
        holds an entire group; use :meth:`pages` if that could be too large.
        """
        df = self._distinct()
        if not self.segmented:
            return self._collect(df, self.keys, columns)
        regular_groups_df = self._collect(
            df.filter(~col(_HOT)), self._partition, columns
        ).drop(_HOT, _SEGMENT)
        hot_groups_df = (
            self._collect(df.filter(_HOT), self._partition, columns)
            .groupBy(*self.keys)
            .agg(sort_array(collect_list(struct(_SEGMENT, *columns))).alias("_parts"))
            .select(
                *self.keys, *(flatten(f"_parts.{name}").alias(name) for name in columns)
            )
        )
        return regular_groups_df.unionByName(hot_groups_df)

    def pages(self, page_column: str, page_size: int, **columns: str) -> DataFrame:
        """Like :meth:`lists`, but paginate into rows of at most ``page_size`` values, numbered from 0 in ``page_column``."""
        paged_df = (
            self.add(**{page_column: position()})
            .rows()
            .withColumn(page_column, floor_div(page_column, page_size))
        )
        return self._collect(paged_df, (*self.keys, page_column), columns)

    @property
    def _partition(self) -> tuple[str, ...]:
        return (*self.keys, _HOT, _SEGMENT) if self.segmented else self.keys

    def _window(self, backwards: bool = False) -> WindowSpec:
        return _window(self._partition, self.order, backwards)

    def _distinct(self) -> DataFrame:
        if not self.has_copies:
            return self.frame
        is_first = row_number().over(self._window()) == rank().over(self._window())
        return self.frame.withColumn("_first", is_first).filter("_first").drop("_first")

    def _inheritance(self, steps: Mapping[str, SegmentedWindowFunction]) -> DataFrame:
        """Return one row per hot-group segment, with the other segments' contributions in the ``_inherited`` struct."""
        df = (
            self._distinct()
            if any(window_fn.counts_copies for window_fn in steps.values())
            else self.frame
        )
        summary_columns = (
            window_fn.summary(struct(*self.order)).alias(name)
            for name, window_fn in steps.items()
        )
        inherited_columns = (
            window_fn.inherited(
                col(name), _window(self.keys, [_SEGMENT], window_fn.backwards)
            ).alias(name)
            for name, window_fn in steps.items()
        )
        summaries_df = df.filter(_HOT).groupBy(*self._partition).agg(*summary_columns)
        return summaries_df.select(
            *self._partition, struct(*inherited_columns).alias("_inherited")
        )

    def _collect(
        self, df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
    ) -> DataFrame:
        item = struct(*dict.fromkeys([*self.order, *columns.values()]))
        collected_df = df.groupBy(*keys).agg(
            sort_array(collect_list(item)).alias("_items")
        )
        return collected_df.select(
            *keys,
            *(col(f"_items.{source}").alias(name) for name, source in columns.items()),
        )


def _window(
    keys: Sequence[str], order_by: Sequence[str], backwards: bool
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*map(desc if backwards else asc, order_by))
