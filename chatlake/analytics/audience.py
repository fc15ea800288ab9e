"""Broadcast audience analytics: size, sessions, retention and transitions between broadcasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chatlake.analytics.gifts import donor_totals
from chatlake.analytics.records import union_activity, select_complete_rows
from chatlake.functions.columns import descending_key, all_not_null
from chatlake.functions.times import (
    MINUTE_MS,
    elapsed,
    floor_div,
    date_start_ms,
    week_start_date,
    utc_date,
    week_index,
)
from chatlake.operators.graphs import page_rank
from chatlake.operators.ordered import build_ordered_groups, previous_row
from chatlake.operators.overlap import find_overlapping_sets
from chatlake.operators.ranking import zip_by_position
from chatlake.schemas import BROADCAST_KEY, PARTICIPANT_KEY
from chatlake.sources.scratch import materialize

# 2^14 registers give a standard error under 1%. Sketches of small audiences stay small and exact.
_SKETCH_BITS = 14


def summarize_broadcasts(chat: DataFrame, gifts: DataFrame) -> DataFrame:
    """Return one row per broadcast with chat and gift totals, user counts, peak viewers and last title.

    Pre-aggregating per user turns three distinct counts into plain sums. Duplicates do not affect
    peak viewers or the last title, so titles are excluded from the deduplication shuffle.
    """
    events = union_activity(chat, gifts).filter(all_not_null(*BROADCAST_KEY))
    has_messages = col("messages") > 0
    has_gifts = col("gifts") > 0
    has_user_id = isnotnull("user_id")
    counts = (
        events.select(*PARTICIPANT_KEY, "is_gift", "record_id", "balloon_num")
        .distinct()
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            count_if(~col("is_gift")).alias("messages"),
            count_if("is_gift").alias("gifts"),
            F.sum("balloon_num").alias("balloons"),
        )
        .groupBy(*BROADCAST_KEY)
        .agg(
            F.sum("messages").alias("message_count"),
            count_if(has_user_id & has_messages).alias("chatter_count"),
            F.sum("gifts").alias("gift_count"),
            count_if(has_user_id & has_gifts).alias("donor_count"),
            count_if(has_user_id & has_gifts & ~has_messages).alias(
                "silent_donor_count"
            ),
            zeroifnull(F.sum("balloons")).alias("balloons"),
        )
    )
    title_order = when(
        ~col("is_gift") & all_not_null("b_title", "time_ms"),
        struct("time_ms", "record_id"),
    )
    peak_and_title = events.groupBy(*BROADCAST_KEY).agg(
        F.max("all_viewer").alias("peak_viewers"),
        max_by("b_title", title_order).alias("last_title"),
    )
    return counts.join(peak_and_title, list(BROADCAST_KEY))


def sessionize(
    chat: DataFrame, gifts: DataFrame, gap_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Group chat and gifts into sessions per user and broadcaster, splitting at gaps longer than ``gap_ms``.

    No such gap fits inside a time slot of ``gap_ms``, so each slot is pre-aggregated. Each window
    partition then holds at most one row per slot, regardless of the user's message volume.
    """
    keys = ["user_id", "bj_id"]
    slots = (
        select_complete_rows(
            union_activity(chat, gifts),
            [*keys, "time_ms"],
            ["is_gift", "record_id", "balloon_num"],
        )
        .distinct()
        .groupBy(*keys, floor_div("time_ms", gap_ms).alias("slot"))
        .agg(
            F.min("time_ms").alias("start_ms"),
            F.max("time_ms").alias("end_ms"),
            count_if(~col("is_gift")).alias("message_count"),
            count_if("is_gift").alias("gift_count"),
            zeroifnull(F.sum("balloon_num")).alias("balloons"),
        )
    )
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    exceeds_gap = elapsed(lag("end_ms").over(slot_window), "start_ms") > gap_ms
    totals = (
        F.sum(name).alias(name) for name in ("message_count", "gift_count", "balloons")
    )
    return (
        slots.withColumn("after_pause", exceeds_gap)
        .withColumn("session", count_if("after_pause").over(slot_window))
        .groupBy(*keys, "session")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *totals,
        )
        .drop("session")
    )


def weekly_cohort_retention(chat: DataFrame, gifts: DataFrame) -> DataFrame:
    """Compute weekly retention per broadcaster, with cohorts defined by each user's first active week there."""
    keys = ["bj_id", "user_id"]
    events = select_complete_rows(union_activity(chat, gifts), [*keys, "time_ms"])
    active_weeks = events.select(*keys, week_index("time_ms").alias("week")).distinct()
    # Both windows hold at most one row per calendar week in each partition.
    cohorts = active_weeks.withColumn(
        "cohort", F.min("week").over(Window.partitionBy(*keys))
    )
    cohort_size = F.max("count").over(Window.partitionBy("bj_id", "cohort"))
    return (
        cohorts.groupBy("bj_id", "cohort", "week")
        .count()
        .select(
            "bj_id",
            week_start_date("cohort").alias("cohort_week"),
            (col("week") - col("cohort")).try_cast("int").alias("week_offset"),
            col("count").alias("active_count"),
            (col("count") / cohort_size).alias("retention"),
        )
    )


def channel_sets(
    chat: DataFrame, gifts: DataFrame, home_bj_id: str, page_size: int = 2
) -> DataFrame:
    """Return each user's broadcasters as sorted arrays, for a profile page on the channel of ``home_bj_id``.

    ``chatted`` and ``gifted`` are the two sets, with their union ``all_channels`` and difference
    ``chat_only``. ``other_channels`` excludes ``home_bj_id``, ``gifted_first`` lists gifted channels
    first, and ``second_page`` is the second ``page_size`` entries of ``all_channels``. Only one entry
    per broadcaster is collected, regardless of the user's message volume.
    """
    user_channels = (
        select_complete_rows(
            union_activity(chat, gifts), ["user_id", "bj_id", "is_gift"]
        )
        .groupBy("user_id", "bj_id")
        .agg(bool_or(~col("is_gift")).alias("chats"), bool_or("is_gift").alias("gives"))
        .groupBy("user_id")
        .agg(sort_array(collect_list(struct("bj_id", "chats", "gives"))).alias("all"))
    )
    channels = col("all.bj_id")
    gifted = F.filter("all", lambda channel: channel["gives"])["bj_id"]
    chat_only = F.filter("all", lambda channel: ~channel["gives"])["bj_id"]
    return user_channels.select(
        "user_id",
        F.filter("all", lambda channel: channel["chats"])["bj_id"].alias("chatted"),
        gifted.alias("gifted"),
        channels.alias("all_channels"),
        chat_only.alias("chat_only"),
        array_remove(channels, home_bj_id).alias("other_channels"),
        concat(gifted, chat_only).alias("gifted_first"),
        F.slice(channels, page_size + 1, page_size).alias("second_page"),
    )


def align_chatter_donor_rankings(chat: DataFrame, gifts: DataFrame) -> DataFrame:
    """Join each broadcaster's chatter and donor rankings by position, truncating to the shorter ranking."""
    message_counts = (
        select_complete_rows(chat, ["bj_id", "user_id", "chat_id"])
        .distinct()
        .groupBy("bj_id", "user_id")
        .count()
    )
    chatters = materialize(message_counts.toDF("bj_id", "chatter_id", "message_count"))
    donors = materialize(donor_totals(gifts).withColumnRenamed("user_id", "donor_id"))
    zipped = zip_by_position(
        ["bj_id"],
        "rank_pos",
        (
            chatters.withColumn("chat_standing", descending_key("message_count")),
            ["chat_standing", "chatter_id"],
        ),
        (
            donors.withColumn("gift_standing", descending_key("balloons")),
            ["gift_standing", "donor_id"],
        ),
    )
    return zipped.select(
        "bj_id", "rank_pos", "chatter_id", "message_count", "donor_id", "balloons"
    )


def shared_audiences(chat: DataFrame) -> DataFrame:
    """Return broadcaster pairs with at least two chatters in common, and the Jaccard index of their audiences."""
    audiences = chat.filter(isnotnull("bj_id") & (col("user_id") != "")).select(
        "bj_id", "user_id"
    )
    jaccard = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    pairs = find_overlapping_sets(audiences.toDF("set_id", "member")).select(
        "set_a", "set_b", "shared", jaccard
    )
    return pairs.toDF("bj_a", "bj_b", "shared_count", "jaccard")


def chatter_transitions(chat: DataFrame) -> DataFrame:
    """Count broadcaster changes between a user's consecutive messages, as edges ``(source, target, weight)``."""
    messages = select_complete_rows(chat, ["user_id", "bj_id", "chat_now", "chat_id"])
    histories = build_ordered_groups(
        messages, ["user_id"], ["chat_now", "chat_id"], drop_copies=True
    )
    transitions = (
        histories.add(before=previous_row("bj_id"))
        .rows()
        .select("before.bj_id", "bj_id")
        .toDF("source", "target")
    )
    return (
        transitions.filter("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def broadcaster_pagerank(chat: DataFrame, iterations: int = 20) -> DataFrame:
    """Rank broadcasters by running PageRank over :func:`chatter_transitions`."""
    nodes = (
        select_complete_rows(chat, ["bj_id", "user_id", "chat_now"])
        .select(col("bj_id").alias("node"))
        .distinct()
    )
    return page_rank(nodes, chatter_transitions(chat), iterations).withColumnRenamed(
        "node", "bj_id"
    )


def daily_chatter_sketches(chat: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of each broadcaster's chatters for each ``chat_day``.

    User ids are hashed first because the sketch would ignore an empty string.
    """
    by_day = select_complete_rows(chat, ["bj_id", "user_id", "chat_now"]).groupBy(
        "bj_id", utc_date("chat_now").alias("chat_day")
    )
    return by_day.agg(hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS).alias("sketch"))


def estimate_distinct_chatters(sketches: DataFrame) -> DataFrame:
    """Estimate each broadcaster's distinct chatters per day and per week using only the daily sketches."""
    day = col("chat_day")
    week_start = week_start_date(week_index(date_start_ms(day)))
    spans = explode(create_map(lit("day"), day, lit("week"), week_start)).alias(
        "span", "span_start"
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("chatter_count")
    return (
        sketches.select("bj_id", "sketch", spans)
        .groupBy("bj_id", "span", "span_start")
        .agg(estimate)
    )
