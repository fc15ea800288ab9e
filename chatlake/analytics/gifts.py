"""Gift analytics by donor and broadcaster. Zero and negative amounts are included as is; sums are 64-bit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    inline,
    isnotnull,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
)

from chatlake.analytics.records import select_complete_rows, tagged_union
from chatlake.functions.maps import collect_map
from chatlake.functions.times import second_of
from chatlake.operators.ordered import build_ordered_groups, running_sum
from chatlake.operators.ranking import top_k
from chatlake.schemas import PARTICIPANT_KEY
from chatlake.sources.scratch import materialize

_TIME_ORDER = ("now_time", "gift_id")


def donor_totals(gifts: DataFrame) -> DataFrame:
    """Return the total ``balloons`` that each user gave each broadcaster."""
    unique_gifts = select_complete_rows(
        gifts, ["bj_id", "user_id", "balloon_num", "gift_id"]
    ).distinct()
    return unique_gifts.groupBy("bj_id", "user_id").agg(
        F.sum("balloon_num").alias("balloons")
    )


def top_donors(gifts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each broadcaster's top donors, with the latest nickname on their gifts to that broadcaster."""
    latest_nick = max_by(
        "user_nick", when(isnotnull("user_nick"), struct(*_TIME_ORDER))
    )
    donors = (
        select_complete_rows(
            gifts, ["bj_id", "user_id", "balloon_num", *_TIME_ORDER], ["user_nick"]
        )
        .distinct()
        .groupBy("bj_id", "user_id")
        .agg(
            latest_nick.alias("user_nick"),
            F.sum("balloon_num").alias("balloons"),
            count("*").alias("gift_count"),
        )
    )
    ranked = top_k(
        donors, ["bj_id"], [desc("balloons"), "user_id"], limit, "donor_rank"
    )
    return ranked.select(
        "bj_id", "donor_rank", "user_id", "user_nick", "balloons", "gift_count"
    )


def donor_gift_history(gifts: DataFrame, large_gift_threshold: int = 5) -> DataFrame:
    """Collect gift amounts, running totals, large amounts and nicknames per donor and broadcast, in time order."""
    valid_gifts = select_complete_rows(
        gifts, [*PARTICIPANT_KEY, *_TIME_ORDER, "balloon_num"], ["user_nick"]
    )
    return (
        build_ordered_groups(
            valid_gifts, PARTICIPANT_KEY, _TIME_ORDER, drop_copies=True
        )
        .add(total=running_sum("balloon_num"))
        .lists(amounts="balloon_num", running_totals="total", nicks="user_nick")
        .select(
            *PARTICIPANT_KEY,
            "amounts",
            "running_totals",
            F.filter("amounts", lambda amount: amount > large_gift_threshold).alias(
                "large_amounts"
            ),
            element_at("running_totals", -1).alias("balloons"),
            array_join("nicks", ",").alias("nick_trail"),
        )
    )


def donor_matrix_slices(gifts: DataFrame, page_size: int | None = None) -> DataFrame:
    """Return the row and column slices of the donor-by-broadcaster matrix of totals.

    ``entries`` lists each id on the other axis with its total, sorted by id; ``map_from_entries``
    converts it to a map. If a broadcaster has too many donors for one row, set ``page_size``: each
    row then holds at most that many entries and has a ``page_no``.
    """

    def build_slice_key(axis: str, slice_col: str, other_col: str) -> Column:
        return struct(
            lit(axis).alias("axis"),
            col(slice_col).alias("slice_id"),
            col(other_col).alias("other_id"),
        )

    both_axes = array(
        build_slice_key("user", "user_id", "bj_id"),
        build_slice_key("broadcaster", "bj_id", "user_id"),
    )
    entries = materialize(donor_totals(gifts)).select(inline(both_axes), "balloons")
    entries = entries.withColumn("entry", struct("other_id", "balloons"))
    slices = build_ordered_groups(entries, ["axis", "slice_id"], ["other_id"])
    return (
        slices.pages("page_no", page_size, entries="entry")
        if page_size
        else slices.lists(entries="entry")
    )


def merge_last_gift_maps(
    old_gifts: DataFrame, new_gifts: DataFrame, stale_before_ms: int
) -> DataFrame:
    """Build each donor's map from broadcaster to last gift time in seconds, applying updates and pruning stale entries.

    An entry from ``new_gifts`` overrides one from ``old_gifts`` even if its timestamp is earlier.
    Entries before ``stale_before_ms`` are then removed and counted in ``removed_count``. Both steps
    run per entry, so only the retained entries are collected into a map.
    """
    required_cols = ["user_id", "bj_id", "now_time"]
    all_gifts = tagged_union(
        "version",
        {
            "old": select_complete_rows(old_gifts, required_cols),
            "new": select_complete_rows(new_gifts, required_cols),
        },
    )
    last_new_ms = F.max(when(col("version") == "new", col("now_time")))
    entries = all_gifts.groupBy("user_id", "bj_id").agg(
        coalesce(last_new_ms, F.max("now_time")).alias("last_ms")
    )
    is_stale = col("last_ms") < stale_before_ms
    return entries.groupBy("user_id").agg(
        collect_map("bj_id", when(~is_stale, second_of("last_ms"))).alias("entries"),
        count_if(is_stale).alias("removed_count"),
    )


def gift_quantiles(gifts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each broadcaster's median, 90th and 99th percentile gift amount using mergeable summaries."""
    quantiles = percentile_approx(
        "balloon_num", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    by_broadcaster = (
        select_complete_rows(gifts, ["bj_id", "balloon_num", "gift_id"])
        .distinct()
        .groupBy("bj_id")
    )
    quantile_cols = (
        quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])
    )
    return by_broadcaster.agg(count("*").alias("gift_count"), *quantile_cols)
