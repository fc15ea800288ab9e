"""Running aggregates that stay exact despite duplicates and arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from chatlake.analytics.records import select_complete_rows
from chatlake.functions.columns import all_not_null
from chatlake.functions.times import (
    DAY_MS,
    MINUTE_MS,
    floor_div,
    period_start_ms,
    utc_date,
)
from chatlake.schemas import BROADCAST_KEY
from chatlake.sources.stores import MinuteMetrics, get_quarantine_table
from chatlake.sources.table import INCOMING_DIR, Table
from chatlake.streaming.journal import append_new_records
from chatlake.streaming.runner import start


def stream_minute_figures(
    chat: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of message counts, distinct chatters and peak viewers per broadcast and minute.

    Distinct counts cannot be updated from stored aggregates, so each batch recomputes the affected
    minutes from the journal.
    """
    table = MinuteMetrics(chat.sparkSession, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped = append_new_records(
            batch_df, batch_id, f"{target}/journal", ["chat_id"], "minute_ms"
        )
        affected_df = deduped.fresh.unionByName(deduped.related(table.key))
        metrics_df = affected_df.groupBy(*table.key).agg(
            count("*").alias("message_count"),
            count_distinct("user_id").alias("chatter_count"),
            F.max("all_viewer").alias("peak_viewers"),
        )
        table.add_layer(metrics_df, batch_id)

    messages_df = select_complete_rows(
        chat, [*BROADCAST_KEY, "chat_now"], ["chat_id", "user_id", "all_viewer"]
    )
    messages_df = messages_df.withColumn(
        "minute_ms", period_start_ms(floor_div("chat_now", MINUTE_MS), MINUTE_MS)
    ).drop("chat_now")
    return start(messages_df, target, process_batch, every)


def stream_daily_gifts(
    gifts: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of gift totals per broadcaster and UTC day. Incomplete gifts are quarantined.

    Each batch adds its new gifts to the stored totals. Each total records its ``last_batch``, so
    that a retried batch is not counted twice.
    """
    required_cols = ["bj_id", "now_time", "balloon_num"]
    key_cols = ["bj_id", "day_ms"]
    day_start = period_start_ms(floor_div("now_time", DAY_MS), DAY_MS)
    table = Table(gifts.sparkSession, target, key=key_cols, dated_by="day_ms")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_quarantine_table(table).append(
            batch_df.filter(~all_not_null(*required_cols)), batch_id
        )
        valid_df = (
            select_complete_rows(batch_df, required_cols, ["gift_id"])
            .withColumn("day_ms", day_start)
            .drop("now_time")
        )
        new_gifts_df = append_new_records(
            valid_df, batch_id, f"{target}/journal", ["gift_id"], "day_ms"
        ).fresh
        totals_df = new_gifts_df.groupBy(*key_cols).agg(
            utc_date("day_ms").alias("gift_day"),
            count("*").alias("gift_count"),
            F.sum("balloon_num").alias("balloons"),
            F.max("balloon_num").alias("largest_gift"),
            lit(batch_id).cast("bigint").alias("last_batch"),
        )
        table.merge(table.stage(totals_df), _idempotent_sum())

    return start(gifts, target, process_batch, every)


def _idempotent_sum() -> Column:
    """Merge the stored and incoming totals, or keep the stored total if it already includes the batch."""
    agg_funcs = {
        "gift_day": F.max,
        "gift_count": F.sum,
        "balloons": F.sum,
        "largest_gift": F.max,
        "last_batch": F.max,
    }
    merged = struct(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
    return when(F.min("last_batch") < F.max("last_batch"), merged).otherwise(
        min_by(struct(*agg_funcs), INCOMING_DIR)
    )
