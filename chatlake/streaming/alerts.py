"""Streaming jobs that append alerts and gift context for moderators and broadcasters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from chatlake.analytics.reactions import (
    range_join_messages,
    filter_complete_gifts,
    filter_complete_messages,
)
from chatlake.analytics.records import union_activity, select_complete_rows
from chatlake.functions.times import SECOND_MS
from chatlake.operators.joins import lookup_join, measure
from chatlake.schemas import PARTICIPANT_KEY
from chatlake.sources.scratch import materialize
from chatlake.sources.table import Table
from chatlake.streaming.journal import append_new_records
from chatlake.streaming.runner import start


def stream_watch_list(
    chat: DataFrame, requests: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append an alert per request and message with matching nicknames. The target is also the deduplication journal."""
    requests = select_complete_rows(requests, ["user_nick", "request_id"])
    requests_size = measure(requests)
    detail_cols = ["chat_id", "bj_id", "user_id", "chat_now", "chat_text"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = lookup_join(
            batch_df, requests, ["user_nick"], at_most=requests_size
        ).select("request_id", *detail_cols)
        append_new_records(
            alerts_df, batch_id, target, ["chat_id", "request_id"], "chat_now"
        )

    return start(
        select_complete_rows(chat, ["user_nick"], detail_cols),
        target,
        process_batch,
        every,
    )


def stream_gift_context(
    gifts: DataFrame,
    chat: DataFrame,
    target: str,
    seconds: int = 20,
    every: str | None = None,
) -> StreamingQuery:
    """Append each gift joined to the messages its donor sent in the same second or the preceding ``seconds``.

    Each pair is emitted exactly once, by the batch in which the second of its two records arrives.
    """

    def split_events(events_df: DataFrame, is_new: bool) -> tuple[DataFrame, DataFrame]:
        gifts_df = events_df.filter("is_gift").withColumnsRenamed(
            {"record_id": "gift_id", "time_ms": "now_time"}
        )
        messages_df = events_df.filter("not is_gift").withColumnsRenamed(
            {"record_id": "chat_id", "time_ms": "chat_now"}
        )
        flag = {"is_new": lit(is_new)}
        return filter_complete_gifts(gifts_df).withColumns(
            flag
        ), filter_complete_messages(messages_df).withColumns(flag)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        margin_ms = (seconds + 1) * SECOND_MS
        sources = [col("is_gift"), ~col("is_gift")]
        deduped = append_new_records(
            batch_df,
            batch_id,
            f"{target}/journal",
            ["record_id", "is_gift"],
            "time_ms",
            margin_ms,
            sources,
        )
        new_gifts_df, new_messages_df = split_events(deduped.fresh, is_new=True)
        old_gifts_df, old_messages_df = split_events(
            materialize(deduped.related(PARTICIPANT_KEY)), is_new=False
        )
        gifts_df = new_gifts_df.unionByName(old_gifts_df)
        messages_df = new_messages_df.unionByName(old_messages_df)
        pairs_df = range_join_messages(gifts_df, messages_df, seconds, 0, new="is_new")
        Table(batch_df.sparkSession, target).append(pairs_df.drop("offset_s"), batch_id)

    return start(
        union_activity(filter_complete_messages(chat), filter_complete_gifts(gifts)),
        target,
        process_batch,
        every,
    )
