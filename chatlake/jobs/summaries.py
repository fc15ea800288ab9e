"""Daily HyperLogLog sketches for estimating distinct chatters over any date range without rescanning the chat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_union_agg, struct

from chatlake.analytics.audience import daily_chatter_sketches
from chatlake.functions.times import date_start_ms
from chatlake.sources.table import Table


def merge_chatter_sketches(chat: DataFrame, target: str) -> DataFrame:
    """Merge the chat's daily sketches into the table at ``target`` and return the full table.

    Adding a user to a sketch is idempotent, so late-arriving and duplicate records are safe.
    """
    table = Table(
        chat.sparkSession,
        target,
        key=["chat_day", "bj_id"],
        dated_by=date_start_ms("chat_day"),
    )
    table.merge(
        table.stage(daily_chatter_sketches(chat)),
        struct(hll_union_agg("sketch").alias("sketch")),
    )
    return table.read()
