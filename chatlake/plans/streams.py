"""Plans that replay the logs through a streaming job, restarting it for each delivery, and return its output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatlake.plans.common import with_hex_payload
from chatlake.sources.datasets import read_dataset
from chatlake.sources.scratch import new_scratch_path
from chatlake.sources.stores import open_table
from chatlake.streaming import alerts, spikes, stores, totals
from chatlake.streaming.runner import replay

# The column that defines arrival order in each table. Log files are appended to concurrently.
_ARRIVAL_ORDER_COLUMNS = {
    "chat_lines": "line_no",
    "chat_log": "chat_id",
    "gift_log": "gift_id",
}


def stream_chat_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the chat lines into a cell store and return its cells."""
    return with_hex_payload(
        _run_replay(spark, data_dir, stores.stream_cells, "chat_lines").drop("origins")
    )


def stream_nick_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain nickname usage windows from the stream of chat records."""
    return _run_replay(spark, data_dir, stores.stream_nick_windows, "chat_log").drop(
        "entry_id"
    )


def stream_chat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute chat and audience metrics for each broadcast."""
    return _run_replay(spark, data_dir, totals.stream_minute_figures, "chat_log")


def stream_daily_gift_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily gift totals for each broadcaster."""
    return _run_replay(spark, data_dir, totals.stream_daily_gifts, "gift_log").drop(
        "day_ms", "last_batch"
    )


def stream_gift_chat_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each gift to the messages its donor sent shortly before it."""
    return _run_replay(
        spark, data_dir, alerts.stream_gift_context, "gift_log", "chat_log"
    )


def stream_nickname_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for messages sent under the requested nicknames."""
    job = partial(
        alerts.stream_watch_list,
        requests=read_dataset(spark, data_dir, "nick_requests"),
    )
    return _run_replay(spark, data_dir, job, "chat_log")


def stream_live_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for spikes in a broadcast's chat rate."""
    return _run_replay(spark, data_dir, spikes.stream_spikes, "chat_log")


def _run_replay(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery], *tables: str
) -> DataFrame:
    target = new_scratch_path(spark, "stream")
    replay(
        partial(job, target=target),
        [
            (read_dataset(spark, data_dir, name), _ARRIVAL_ORDER_COLUMNS[name])
            for name in tables
        ],
    )
    return open_table(spark, target).read()
