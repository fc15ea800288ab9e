"""Chat message analytics: ordering, repetition, bursts and text statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    asc_nulls_last,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    length,
    lit,
    posexplode,
    repeat,
    size,
    split,
    struct,
    upper,
    zip_with,
)

from chatlake.analytics.records import select_complete_rows
from chatlake.functions.columns import descending_key, evaluate_once
from chatlake.functions.text import split_characters
from chatlake.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    elapsed,
    floor_div,
    period_start_ms,
)
from chatlake.operators.ordered import OrderedGroups, next_row, build_ordered_groups
from chatlake.operators.ranking import number_rows, top_k
from chatlake.operators.sketches import find_frequent_items
from chatlake.operators.temporal import range_sum, with_sliding_window
from chatlake.schemas import BROADCAST_KEY, PARTICIPANT_KEY

_TIME_ORDER = ("chat_now", "chat_id")


def same_millisecond_messages(chat: DataFrame) -> DataFrame:
    """Count and concatenate messages per broadcast, user and millisecond. Duplicates are included, as in a cell."""
    keys = [*PARTICIPANT_KEY, "chat_now"]
    messages = select_complete_rows(chat, keys, ["chat_id", "chat_text"]).withColumn(
        "copies", lit(1)
    )
    grouped = build_ordered_groups(messages, keys, ["chat_id"], weight="copies").lists(
        texts="chat_text", counts="copies"
    )
    return grouped.select(
        *keys,
        aggregate(
            "counts", lit(0).cast("bigint"), lambda total, count: total + count
        ).alias("message_count"),
        array_join(zip_with("texts", "counts", repeat), "").alias("joined_text"),
    )


def with_next_message(chat: DataFrame) -> DataFrame:
    """Return each message with the same user's next message in that broadcast, and the gap between them."""
    return (
        _group_by_participant(chat)
        .add(next=next_row("chat_id", "chat_text", "chat_now"))
        .rows()
        .select(
            "chat_id",
            "chat_text",
            col("next.chat_id").alias("next_chat_id"),
            col("next.chat_text").alias("next_text"),
            elapsed("chat_now", "next.chat_now").alias("gap_ms"),
        )
    )


def build_transcripts(
    chat: DataFrame, page_size: int | None = None, separator: str = ", "
) -> DataFrame:
    """Concatenate each user's messages in a broadcast in time order.

    Spark limits a single value to 2 GB. If a bot could exceed that, set ``page_size``: each row
    then holds at most that many messages and has a ``page_no``.
    """
    groups = _group_by_participant(chat.filter(col("chat_text").isNotNull()))
    texts = (
        groups.pages("page_no", page_size, texts="chat_text")
        if page_size
        else groups.lists(texts="chat_text")
    )
    summary = {
        "message_count": size("texts").cast("bigint"),
        "transcript": array_join("texts", separator),
    }
    return texts.withColumns(summary).drop("texts")


def assign_row_numbers(chat: DataFrame) -> DataFrame:
    """Assign consecutive row numbers to all records, ordered by broadcaster, time and id with nulls last."""
    order_cols = ["bj_id", *_TIME_ORDER]
    numbered = number_rows(
        chat.select(*order_cols).distinct(),
        [asc_nulls_last(name) for name in order_cols],
        "record_pos",
    )
    return numbered.select("chat_id", "record_pos", "bj_id", "chat_now")


def repeated_texts(chat: DataFrame) -> DataFrame:
    """Find texts sent more than once in a broadcast. Many senders suggest an audience chant; few suggest spam."""
    return (
        select_complete_rows(chat, [*PARTICIPANT_KEY, *_TIME_ORDER, "chat_text"])
        .distinct()
        .groupBy(*BROADCAST_KEY, "chat_text")
        .agg(
            F.count("*").alias("message_count"),
            count_distinct("user_id").alias("user_count"),
            F.min("chat_now").alias("first_ms"),
            F.max("chat_now").alias("last_ms"),
        )
        .filter("message_count > 1")
    )


def detect_floods(
    chat: DataFrame, min_messages: int = 5, window_ms: int = 10 * SECOND_MS
) -> DataFrame:
    """Find users who sent at least ``min_messages`` messages to a broadcast within ``window_ms``.

    A message's ``burst`` is the user's message count in the trailing window that ends at that message.
    """
    per_ms = (
        select_complete_rows(chat, [*PARTICIPANT_KEY, *_TIME_ORDER])
        .distinct()
        .groupBy(*PARTICIPANT_KEY, "chat_now")
        .count()
    )
    lookback_ms = window_ms - 1
    return (
        with_sliding_window(
            per_ms,
            PARTICIPANT_KEY,
            "chat_now",
            lookback_ms,
            0,
            lambda window: {"burst": range_sum("count", window, -lookback_ms, 0)},
        )
        .filter(col("burst") >= min_messages)
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            F.max("burst").alias("max_burst"),
            F.sum("count").alias("flagged_count"),
            F.min("chat_now").alias("first_flag_ms"),
        )
    )


def detect_highlights(
    chat: DataFrame,
    max_peaks: int = 3,
    window_ms: int = MINUTE_MS,
    step_ms: int = 10 * SECOND_MS,
) -> DataFrame:
    """Find each broadcast's peak chat windows, for creating highlight clips.

    Windows start at every multiple of ``step_ms``. A peak has the highest message count of all windows
    that overlap it, with ties going to the earlier window, so each burst is reported once.

    A window whose last step is empty cannot outrank the previous one. So only windows that end in a
    non-empty step are candidates, and of the other overlapping windows only the earliest needs checking.
    """
    steps, remainder = divmod(window_ms, step_ms)
    if remainder or steps < 2:
        raise ValueError("the window must be a whole number of steps, and at least two")
    lookback = steps - 1

    def build_window_metrics(window: WindowSpec) -> dict[str, Column]:
        return {
            "message_count": range_sum("count", window, -lookback, 0),
            "earliest_rival": range_sum("count", window, -2 * lookback, -lookback),
            "best": F.min(struct(descending_key("message_count"), "step")).over(
                window.rangeBetween(-lookback, lookback)
            ),
        }

    per_step = (
        select_complete_rows(chat, [*BROADCAST_KEY, *_TIME_ORDER])
        .groupBy(*BROADCAST_KEY, floor_div("chat_now", step_ms).alias("step"))
        .agg(count_distinct("chat_id").alias("count"))
    )
    candidates = with_sliding_window(
        per_step, BROADCAST_KEY, "step", 2 * lookback, lookback, build_window_metrics
    )
    peaks = candidates.filter("step = best.step and message_count > earliest_rival")
    ranked = top_k(
        peaks, BROADCAST_KEY, [desc("message_count"), "step"], max_peaks, "peak_rank"
    )
    window_start = period_start_ms(col("step") - lookback, step_ms).alias(
        "window_start_ms"
    )
    return ranked.select(*BROADCAST_KEY, "peak_rank", window_start, "message_count")


def text_length_stats(chat: DataFrame) -> DataFrame:
    """Return the row count, distinct text count and most frequent text per text length. Duplicates are included."""
    text_counts = select_complete_rows(chat, ["chat_text"]).groupBy("chat_text").count()
    return text_counts.groupBy(length("chat_text").alias("text_length")).agg(
        F.sum("count").alias("message_count"),
        F.count("*").alias("distinct_count"),
        F.min(struct(descending_key("count"), "chat_text"))["chat_text"].alias(
            "top_text"
        ),
        F.max("count").alias("top_count"),
    )


def character_counts(chat: DataFrame) -> DataFrame:
    """Count each code point in upper-cased chat, and the messages that contain it. Duplicates are included."""
    characters = select_complete_rows(chat, ["chat_text"]).select(
        evaluate_once(split_characters(upper("chat_text"))).alias("all")
    )
    # Append the distinct characters to the full array to compute both counts in one pass.
    exploded = characters.select(
        size("all").alias("length"), posexplode(concat("all", array_distinct("all")))
    )
    return exploded.groupBy(F.ascii("col").alias("code_point")).agg(
        count_if(col("pos") < col("length")).alias("occurrences"),
        count_if(col("pos") >= col("length")).alias("message_count"),
    )


def frequent_words(
    chat: DataFrame, min_support: float = 0.002, max_error: float = 0.0004
) -> DataFrame:
    """Find space-separated words with a relative frequency of at least ``min_support``, accurate to ``max_error``."""
    words = chat.select(explode(split("chat_text", " ")).alias("word")).filter(
        col("word") != ""
    )
    return find_frequent_items(words, min_support, max_error).toDF(
        "word", "occurrences", "total_words"
    )


def _group_by_participant(chat: DataFrame) -> OrderedGroups:
    messages = select_complete_rows(
        chat, [*PARTICIPANT_KEY, *_TIME_ORDER], ["chat_text"]
    )
    return build_ordered_groups(
        messages, PARTICIPANT_KEY, _TIME_ORDER, drop_copies=True
    )
