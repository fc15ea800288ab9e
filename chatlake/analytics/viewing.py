"""Estimate broadcast watch time from the viewer counts included in chat and gift records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lead, least, lit, sequence

from chatlake.analytics.records import union_activity, select_complete_rows
from chatlake.functions.times import HOUR_MS, MAX_TIME_MS, MINUTE_MS, floor_div
from chatlake.operators.temporal import with_sliding_window
from chatlake.schemas import BROADCAST_KEY


def watch_time(
    chat: DataFrame, gifts: DataFrame, max_fill_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Compute covered milliseconds, viewer-milliseconds and time-weighted average viewers per broadcast and hour.

    A sample is the maximum viewer count in one millisecond. It is forward-filled to the next sample for at most
    ``max_fill_ms``; the rest of a longer gap is not imputed. Negative counts and out-of-range times are ignored.
    """
    event_time = col("time_ms")
    records = select_complete_rows(
        union_activity(chat, gifts), [*BROADCAST_KEY, "time_ms", "all_viewer"]
    )
    is_valid = (col("all_viewer") >= 0) & event_time.between(
        greatest("b_start_time", lit(0)), MAX_TIME_MS
    )
    samples = (
        records.filter(is_valid)
        .groupBy(*BROADCAST_KEY, "time_ms")
        .agg(F.max("all_viewer").alias("viewers"))
    )
    samples = with_sliding_window(
        samples,
        BROADCAST_KEY,
        "time_ms",
        0,
        max_fill_ms,
        lambda window: {"next_ms": lead(event_time).over(window)},
    )

    end_ms = least("next_ms", event_time + max_fill_ms)
    hours = sequence(floor_div(event_time, HOUR_MS) * HOUR_MS, end_ms - 1, lit(HOUR_MS))
    duration_ms = least(end_ms, col("hour_ms") + HOUR_MS) - greatest(
        event_time, "hour_ms"
    )
    return (
        samples.withColumn("hour_ms", explode(hours))
        .groupBy(*BROADCAST_KEY, "hour_ms")
        .agg(
            F.sum(duration_ms).alias("covered_ms"),
            F.sum(duration_ms * col("viewers")).alias("viewer_ms"),
        )
        .withColumn("average_viewers", col("viewer_ms") / col("covered_ms"))
    )
