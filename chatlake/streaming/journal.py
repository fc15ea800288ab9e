"""Deduplication state for streams that must stay exact however late a row or its duplicate arrives.

A watermark would drop late rows, and without one Spark's state store would accumulate the whole
history on the executors. A journal stores it as append-only Parquet instead, with only the required
columns, partitioned by event day. Its files are range-partitioned and sorted by time, and a batch
reads only the time ranges that its own rows fall in.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    isnull,
    lit,
    try_add,
    when,
)

from chatlake.functions.times import HOUR_MS, floor_div
from chatlake.operators.joins import (
    lookup_join,
    materialize_with_size,
    measure,
    estimate_total_bytes,
)
from chatlake.session import get_broadcast_threshold
from chatlake.sources.scratch import materialize
from chatlake.sources.table import Table, day_partition

# Above this limit, time ranges are merged across their smallest gaps to keep the filter short.
_MAX_TIME_RANGES = 32


class DeduplicatedBatch(NamedTuple):
    """A batch's new records (``fresh``) and the records of previous batches in the same time ranges (``earlier``).

    ``size`` is the measured size of the batch, and therefore an upper bound on the size of ``fresh``.
    """

    fresh: DataFrame
    earlier: DataFrame
    size: int

    def related(self, join_keys: Sequence[str]) -> DataFrame:
        """Return the earlier records that match a new record on ``join_keys``."""
        return lookup_join(
            self.earlier, self.fresh, join_keys, "semi", at_most=self.size
        )


def append_new_records(
    batch_df: DataFrame,
    batch_id: int,
    journal_path: str,
    key_cols: Sequence[str],
    time_col: str,
    reach_ms: int = 0,
    source_filters: Sequence[Column] = (),
) -> DeduplicatedBatch:
    """Append the records whose ``key_cols`` are not yet in the table at ``journal_path``.

    Duplicates must have the same ``time_col``. If the first key column increases in arrival order, the
    duplicate lookup skips the journal's older files. If it increases independently in several source logs,
    ``source_filters`` has a predicate for each, and every record must match one. ``earlier`` also covers times
    within ``reach_ms`` (less than a day) of the batch's. Retrying a batch returns the same result.
    """
    table = Table(
        batch_df.sparkSession, journal_path, key=[time_col], dated_by=time_col
    )
    if not table.exists():
        table.clear(batch_df.schema)

    batch_df = materialize(batch_df.distinct())
    source_filters = source_filters or [lit(True)]
    hourly_stats = _summarize_hours(
        batch_df, key_cols[0], source_filters, time_col, reach_ms
    ).collect()
    batch_size = sum(h.size for h in hourly_stats)
    days = {day for h in hourly_stats for day in h.days}
    history_df = table.read(lambda part: part.day in days and part.batch != batch_id)
    history_df = history_df.filter(
        _time_range_filter(
            time_col, sorted((h.low, h.high) for h in hourly_stats if h.low is not None)
        )
    )
    if batch_size:
        candidates_df = history_df.filter(
            _min_id_filter(key_cols[0], source_filters, hourly_stats)
        ).select(*key_cols)
        seen_df, seen_size = _find_existing_keys(candidates_df, batch_df, batch_size)
        table.append(
            lookup_join(batch_df, seen_df, key_cols, "anti", at_most=seen_size).select(
                *batch_df.columns
            ),
            batch_id,
        )
    return DeduplicatedBatch(
        table.read(lambda part: part.batch == batch_id), history_df, batch_size
    )


def _find_existing_keys(
    candidates_df: DataFrame, batch_df: DataFrame, batch_size: int
) -> tuple[DataFrame, int]:
    """Return the keys to exclude from a batch of ``batch_size`` bytes, and an upper bound on their size.

    Semi-joining the candidates to the batch usually leaves few enough to broadcast. For a large batch
    this needs a shuffle, so the result is materialized, or the join is skipped if they are already small enough.
    """
    threshold = get_broadcast_threshold(batch_df.sparkSession)
    if batch_size > threshold and (candidates_size := measure(candidates_df)) <= max(
        threshold, 0
    ):
        return candidates_df, candidates_size
    seen_df = lookup_join(
        candidates_df, batch_df, candidates_df.columns, "semi", at_most=batch_size
    )
    return (
        materialize_with_size(seen_df)
        if batch_size > threshold
        else (seen_df, batch_size)
    )


def _min_id_filter(
    id_col: str, source_filters: Sequence[Column], hourly_stats: Sequence[Row]
) -> Column:
    """Build a predicate matching records whose ID is at least their source's minimum in ``hourly_stats``."""
    ids_by_source = zip(*(h.lowest_ids for h in hourly_stats), strict=True)
    min_ids = (min(set(ids) - {None}, default=None) for ids in ids_by_source)
    return reduce(
        or_,
        (
            in_source & (col(id_col) >= min_id)
            for in_source, min_id in zip(source_filters, min_ids, strict=True)
        ),
    )


def _summarize_hours(
    batch_df: DataFrame,
    id_col: str,
    source_filters: Sequence[Column],
    time_col: str,
    reach_ms: int,
) -> DataFrame:
    """Compute statistics for each hour with records. As with day partitions, out-of-range hours are grouped together."""
    low, high = (
        coalesce(try_add(time_col, lit(offset_ms)), time_col)
        for offset_ms in (-reach_ms, reach_ms)
    )
    hour = when(day_partition(time_col) >= 0, floor_div(time_col, HOUR_MS))
    return batch_df.groupBy(hour, col(time_col) < 0).agg(
        estimate_total_bytes(batch_df).alias("size"),
        array(
            *(F.min(when(in_source, col(id_col))) for in_source in source_filters)
        ).alias("lowest_ids"),
        F.min(low).alias("low"),
        F.max(high).alias("high"),
        concat(*(collect_set(day_partition(ts)) for ts in (low, time_col, high))).alias(
            "days"
        ),
    )


def _time_range_filter(time_col: str, time_ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a predicate matching nulls and the sorted ``time_ranges``. It may also match gaps between ranges."""
    split_indices = sorted(
        range(1, len(time_ranges)),
        key=lambda i: time_ranges[i - 1][1] - time_ranges[i][0],
    )
    bounds = (
        [0, *sorted(split_indices[: _MAX_TIME_RANGES - 1]), len(time_ranges)]
        if time_ranges
        else []
    )
    predicates = (
        col(time_col).between(time_ranges[start][0], time_ranges[end - 1][1])
        for start, end in pairwise(bounds)
    )
    return reduce(or_, predicates, isnull(time_col))
