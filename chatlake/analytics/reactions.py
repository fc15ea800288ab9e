"""Correlate gifts with the surrounding chat messages. Offsets are differences of whole epoch seconds."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnotnull,
    isnull,
    rank,
    row_number,
    struct,
    when,
)

from chatlake.analytics.records import union_activity, select_complete_rows
from chatlake.functions.times import (
    SECOND_MS,
    elapsed,
    floor_div,
    second_of,
    period_start_ms,
)
from chatlake.operators.joins import lookup_join, materialize_with_size
from chatlake.operators.temporal import (
    CHUNK,
    PLACE,
    as_of_join,
    band_join,
    chunk_length,
    count_at_or_after,
    range_sum,
    with_sliding_window,
)
from chatlake.schemas import BROADCAST_KEY, PARTICIPANT_KEY
from chatlake.session import task_rows
from chatlake.sources.scratch import materialize

# A broadcast is skewed if this many time chunks the size of its largest would not fit in one task.
_CHUNKS_PER_TASK = 8


def filter_complete_gifts(gifts: DataFrame) -> DataFrame:
    """Return gifts with a non-null donor, broadcast, time and id, along with their amount."""
    return select_complete_rows(
        gifts, [*PARTICIPANT_KEY, "now_time", "gift_id"], ["balloon_num"]
    )


def filter_complete_messages(chat: DataFrame) -> DataFrame:
    """Return messages with a non-null author, broadcast, time and id, along with their text."""
    return select_complete_rows(
        chat, [*PARTICIPANT_KEY, "chat_now", "chat_id"], ["chat_text"]
    )


def range_join_messages(
    gifts: DataFrame,
    messages: DataFrame,
    before_s: int,
    after_s: int,
    new: str | None = None,
) -> DataFrame:
    """Join gifts to their donor's messages at offsets ``-before_s`` to ``after_s``. Duplicates count once.

    If ``new`` names a boolean column in both inputs, only pairs with a new gift or a new message are returned.
    """
    gifts = gifts.withColumn("gift_s", second_of("now_time"))
    messages = messages.withColumn("chat_s", second_of("chat_now"))
    offset = (col("chat_s") - col("gift_s")).cast("int").alias("offset_s")
    pairs = band_join(
        gifts, messages, PARTICIPANT_KEY, "gift_s", "chat_s", before_s, after_s, new
    )
    return pairs.select(
        "gift_id", "chat_id", "user_id", offset, "balloon_num", "chat_text"
    )


def donor_messages_around(
    chat: DataFrame, gifts: DataFrame, seconds: int = 20
) -> DataFrame:
    """Join each gift to the messages its donor sent within ``seconds`` before or after it."""
    return range_join_messages(
        filter_complete_gifts(gifts), filter_complete_messages(chat), seconds, seconds
    )


def donor_last_message(chat: DataFrame, gifts: DataFrame) -> DataFrame:
    """As-of join each gift to its donor's most recent message in the broadcast, with unbounded lookback."""
    valid_gifts = filter_complete_gifts(gifts).drop("balloon_num")
    joined = as_of_join(
        valid_gifts,
        filter_complete_messages(chat),
        PARTICIPANT_KEY,
        ("now_time", "gift_id"),
        ("chat_now", "chat_id"),
    )
    return joined.select(
        "gift_id",
        "chat_id",
        "chat_text",
        elapsed("chat_now", "now_time").alias("gap_ms"),
    )


def donor_message_stats_since(
    chat: DataFrame, gifts: DataFrame, lookback_s: int = 20
) -> DataFrame:
    """Return the donor's message count and first chat time in the broadcast since ``lookback_s`` before each gift."""
    from_ms = period_start_ms(second_of("now_time") - lookback_s, SECOND_MS)
    valid_gifts = filter_complete_gifts(gifts).select(
        *PARTICIPANT_KEY, "gift_id", from_ms.alias("from_ms")
    )
    counts = count_at_or_after(
        valid_gifts,
        filter_complete_messages(chat),
        PARTICIPANT_KEY,
        ("from_ms", "gift_id"),
        ("chat_now", "chat_id"),
    )
    return counts.select("gift_id", "onward_count", "onward_first").toDF(
        "gift_id", "message_count", "first_chat_ms"
    )


def room_reactions(chat: DataFrame, gifts: DataFrame, seconds: int = 20) -> DataFrame:
    """For every gift, how many messages the others wrote in the ``seconds`` before and after its own second.

    Messages are summed along the time axis, for the whole room and for the donor alone; the reaction
    is the difference. No gift is ever paired with a message. The records are shuffled once, by
    broadcast and chunk of time. Broadcasts that are too crowded for that are counted per second first.
    """
    events = union_activity(chat, filter_complete_gifts(gifts))
    events = select_complete_rows(
        events, [*PARTICIPANT_KEY, "time_ms"], ["is_gift", "record_id", "balloon_num"]
    )
    events = events.withColumn("second", second_of("time_ms"))

    chunk = floor_div("second", chunk_length(seconds, seconds)).alias("chunk")
    chunk_counts = materialize(events.groupBy(*BROADCAST_KEY, chunk).count())
    is_skewed = col("count") > task_rows(chat.sparkSession) / _CHUNKS_PER_TASK
    unskewed_count, has_skew = chunk_counts.agg(
        F.sum(when(~is_skewed, col("count"))), bool_or(is_skewed)
    ).first()
    if not has_skew:
        return _reactions_from_records(events, seconds, unskewed_count or 0)
    skewed_keys, size = materialize_with_size(
        chunk_counts.filter(is_skewed).select(*BROADCAST_KEY).distinct()
    )
    unskewed, skewed = (
        lookup_join(events, skewed_keys, BROADCAST_KEY, how, at_most=size)
        for how in ("anti", "semi")
    )
    return _reactions_from_records(unskewed, seconds, unskewed_count or 0).unionByName(
        _reactions_from_counts(skewed, seconds)
    )


def _reactions_from_records(
    events: DataFrame, seconds: int, row_count: int
) -> DataFrame:
    """Deduplicate and compute the room and donor sums in one shuffle of at most ``row_count`` records."""
    spark = events.sparkSession
    # Each task sorts its rows twice, by time and by user, so it gets half the usual row count.
    num_partitions = max(
        ceil(2 * row_count / task_rows(spark)), spark.sparkContext.defaultParallelism
    )
    gift_ms = when(col("is_gift"), col("time_ms") % SECOND_MS).alias("gift_ms")
    records = events.select(
        *PARTICIPANT_KEY, "second", "record_id", gift_ms, "balloon_num"
    )

    def build_window_columns(room_window: WindowSpec) -> dict[str, Column]:
        dedup_window = room_window.orderBy(
            PLACE, "user_id", "record_id", "gift_ms", "balloon_num"
        )
        user_window = Window.partitionBy(*BROADCAST_KEY, CHUNK, "user_id").orderBy(
            PLACE
        )
        return {
            "is_first": row_number().over(dedup_window) == rank().over(dedup_window),
            "messages": (col("is_first") & isnull("gift_ms")).cast("int"),
            "gift_id": when(col("is_first") & isnotnull("gift_ms"), col("record_id")),
            "room_before": range_sum("messages", room_window, -seconds, -1),
            "room_after": range_sum("messages", room_window, 1, seconds),
            "before_count": col("room_before")
            - range_sum("messages", user_window, -seconds, -1),
            "after_count": col("room_after")
            - range_sum("messages", user_window, 1, seconds),
        }

    windowed = with_sliding_window(
        records,
        BROADCAST_KEY,
        "second",
        seconds,
        seconds,
        build_window_columns,
        num_partitions,
    )
    return select_complete_rows(
        windowed, ["gift_id"], ["balloon_num", "before_count", "after_count"]
    )


def _reactions_from_counts(events: DataFrame, seconds: int) -> DataFrame:
    """Compute reactions from per-second message counts, which takes more shuffles but bounds the rows per window."""
    per_user = materialize(
        events.select(*PARTICIPANT_KEY, "second", "is_gift", "record_id")
        .distinct()
        .groupBy(*PARTICIPANT_KEY, "second")
        .agg(
            count_if(~col("is_gift")).alias("messages"),
            F.max("is_gift").alias("has_gift"),
        )
    )
    per_room = per_user.groupBy(*BROADCAST_KEY, "second").agg(
        F.sum("messages").alias("messages"), F.max("has_gift").alias("has_gift")
    )

    def sum_around_gifts(
        counts: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        def build_window_columns(window: WindowSpec) -> dict[str, Column]:
            before = range_sum("messages", window, -seconds, -1)
            after = range_sum("messages", window, 1, seconds)
            return {output_col: struct(before.alias("before"), after.alias("after"))}

        return (
            with_sliding_window(
                counts, keys, "second", seconds, seconds, build_window_columns
            )
            .filter("has_gift")
            .select(*keys, "second", output_col)
        )

    return (
        events.filter("is_gift")
        .distinct()
        .join(
            sum_around_gifts(per_room, BROADCAST_KEY, "room"),
            [*BROADCAST_KEY, "second"],
        )
        .join(
            sum_around_gifts(per_user, PARTICIPANT_KEY, "own"),
            [*PARTICIPANT_KEY, "second"],
        )
        .select(
            col("record_id").alias("gift_id"),
            "balloon_num",
            (col("room.before") - col("own.before")).alias("before_count"),
            (col("room.after") - col("own.after")).alias("after_count"),
        )
    )
