"""Real-time alerts for spikes in a broadcast's chat rate.

Spark's watermark follows the maximum event time, so one future-dated record would make all others
late. The stream therefore keeps its own clock: the median event time of the most recently arrived
records. It is robust to outliers and behaves the same live and in a replay.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import median_low
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, nvl, when
from pyspark.sql.streaming import StreamingQuery

from chatlake.analytics.records import select_complete_rows
from chatlake.functions.times import (
    HOUR_MS,
    MIN_TIME_MS,
    MINUTE_MS,
    SECOND_MS,
    elapsed,
    floor_div,
    period_start_ms,
)
from chatlake.operators.temporal import range_sum, with_sliding_window
from chatlake.schemas import BROADCAST_KEY
from chatlake.sources.scratch import materialize
from chatlake.sources.stores import get_quarantine_table
from chatlake.sources.table import Table
from chatlake.streaming.journal import append_new_records
from chatlake.streaming.runner import start

LATENESS_MS = MINUTE_MS
MAX_LEAD_MS = HOUR_MS
CLOCK_SAMPLE_SIZE = 101


class _EventTimeClock(NamedTuple):
    """The stream's event time (``now``) and a sample of the latest arrivals' IDs and timestamps (``witnesses``)."""

    now: int = MIN_TIME_MS
    witnesses: Sequence[Sequence[int]] = ()

    def after(self, batch_df: DataFrame) -> _EventTimeClock:
        latest_rows = (
            batch_df.select("chat_id", "chat_now")
            .orderBy(desc("chat_id"))
            .take(CLOCK_SAMPLE_SIZE)
        )
        sample = sorted(set(map(tuple, [*self.witnesses, *latest_rows])))[
            -CLOCK_SAMPLE_SIZE:
        ]
        if len(sample) < CLOCK_SAMPLE_SIZE:
            return _EventTimeClock(self.now, sample)
        return _EventTimeClock(
            max(self.now, median_low(time_ms for _, time_ms in sample)), sample
        )

    def contradicts(self) -> Column:
        """Match records that arrived before all sampled records but are over ``MAX_LEAD_MS`` ahead of the clock."""
        min_sample_id, _ = self.witnesses[0]
        return (col("chat_id") < min_sample_id) & (
            elapsed(lit(self.now), "chat_now") > MAX_LEAD_MS
        )


def stream_spikes(
    chat: DataFrame,
    target: str,
    slot_s: int = 10,
    baseline_slots: int = 12,
    factor: float = 4.0,
    min_messages: int = 6,
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert when a broadcast's message count in one slot reaches ``factor`` times its trailing average.

    The alert is emitted by the batch that crosses the threshold, not when the slot closes. A slot alerts at most
    once, and only after its broadcast has a full baseline. Records more than a minute behind the clock are too
    late for a real-time alert and are dropped. Those that later arrivals show to be over an hour ahead are
    quarantined. The state holds the last minute's records and a count per broadcast and baseline slot.
    """
    slot_ms = slot_s * SECOND_MS
    messages_df = select_complete_rows(chat, [*BROADCAST_KEY, "chat_now", "chat_id"])
    messages_df = messages_df.withColumns(
        {"slot": floor_div("chat_now", slot_ms), "messages": lit(1).cast("bigint")}
    )
    state = Table(chat.sparkSession, f"{target}/recent")
    if not state.exists():
        state.clear(messages_df.schema, batch=None, clock=_EventTimeClock())

    def compute_baseline(window: WindowSpec) -> dict[str, Column]:
        return {
            "usual_count": range_sum("message_count", window, -baseline_slots, -1)
            / baseline_slots
        }

    def is_open(clock: _EventTimeClock, lookback_slots: int = 0) -> Column:
        return col("slot") >= (clock.now - LATENESS_MS) // slot_ms - lookback_slots

    def detect_spikes(recent_df: DataFrame) -> DataFrame:
        counts_df = recent_df.groupBy(*BROADCAST_KEY, "slot").agg(
            F.sum("messages").alias("message_count")
        )
        is_spike = col("message_count") >= greatest(
            lit(min_messages), col("usual_count") * factor
        )
        has_baseline = period_start_ms(col("slot") - baseline_slots, slot_ms) >= col(
            "b_start_time"
        )
        return with_sliding_window(
            counts_df, BROADCAST_KEY, "slot", baseline_slots, 0, compute_baseline
        ).filter(is_spike & has_baseline)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = state.version()
        if version.properties["batch"] == batch_id:
            return
        batch_df = materialize(batch_df.distinct())
        state_df = state.read()
        prev_clock = _EventTimeClock(*version.properties["clock"])
        clock = prev_clock.after(batch_df)
        is_future_dated = (
            nvl(clock.contradicts(), lit(False))
            if clock.now > prev_clock.now
            else lit(False)
        )
        get_quarantine_table(Table(state.spark, target)).append(
            state_df.filter(is_future_dated).drop("slot", "messages"), batch_id
        )

        recent_df = materialize(
            batch_df.filter(is_open(prev_clock))
            .unionByName(state_df.filter(~is_future_dated))
            .distinct()
        )
        alerts_df = (
            detect_spikes(recent_df)
            .filter(is_open(prev_clock))
            .withColumn("slot_ms", period_start_ms("slot", slot_ms))
        )
        alerts_df = alerts_df.select(
            *BROADCAST_KEY, "slot_ms", "message_count", "usual_count"
        )
        append_new_records(
            alerts_df, batch_id, target, ["slot_ms", *BROADCAST_KEY], "slot_ms"
        )

        # A closed slot accepts no more records, so it no longer needs deduplication keys.
        dedup_keys = (
            when(is_open(clock), col(name)).alias(name)
            for name in ("chat_now", "chat_id")
        )
        retained_groups = recent_df.filter(is_open(clock, baseline_slots)).groupBy(
            *BROADCAST_KEY, *dedup_keys, "slot"
        )
        state.overwrite(
            retained_groups.agg(F.sum("messages").alias("messages")),
            batch=batch_id,
            clock=clock,
        )
        state.purge()

    return start(messages_df, target, process_batch, every)
