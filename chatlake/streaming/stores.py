"""Streaming updates to the chat store and nickname index. Each batch appends a layer without reading existing rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chatlake.analytics.cells import with_cell_address, aggregate_cell
from chatlake.analytics.nicknames import nick_windows
from chatlake.analytics.records import select_complete_rows
from chatlake.jobs.indexing import with_entry_ids
from chatlake.jobs.load import create_store
from chatlake.schemas import CELL_KEY, NICK_KEY
from chatlake.sources.logs import CHAT_FORMAT, parse_log_materialized
from chatlake.sources.stores import NickIndex, get_quarantine_table
from chatlake.streaming.runner import start


def stream_cells(
    lines: DataFrame,
    target: str,
    buckets: int | None = None,
    every: str | None = None,
    number: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Load a stream of chat lines into a cell store, quarantining those that cannot be loaded.

    ``number`` adds a file name and line number to input that lacks them. The messages of one cell
    may arrive in different batches, or after a bulk load. Cells therefore store the source file and
    line of each message, which are used to order late messages and drop duplicates.
    """
    store = create_store(lines.sparkSession, target, buckets or 1)
    buckets = store.buckets(buckets)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        chat_df, rejected_df = parse_log_materialized(
            number(batch_df) if number else batch_df, CHAT_FORMAT, for_cells=True
        )
        get_quarantine_table(store).append(rejected_df, batch_id)
        cells_df = (
            with_cell_address(chat_df, buckets)
            .groupBy(*CELL_KEY)
            .agg(aggregate_cell(origins=True).alias("cell"))
        )
        store.add_layer(cells_df.select(*CELL_KEY, "cell.*"), batch_id)

    return start(lines, target, process_batch, every)


def stream_nick_windows(
    chat: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Extend the nickname index's time windows from a stream of chat records, which may arrive out of order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        NickIndex(batch_df.sparkSession, target).add_layer(
            with_entry_ids(nick_windows(batch_df)), batch_id
        )

    return start(
        select_complete_rows(chat, [*NICK_KEY, "chat_now"]),
        target,
        process_batch,
        every,
    )
