"""Read-only jobs that log a summary of their results before returning them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatlake.analytics.audits import files_per_source
from chatlake.analytics.lookups import preview_messages, find_broadcast_messages_by_nick
from chatlake.jobs.common import logger
from chatlake.sources.scratch import materialize


def report_inventory(inventory: DataFrame) -> DataFrame:
    """Log the file count and total bytes per source, and return the file inventory."""
    inventory = materialize(inventory)
    for source, file_count, total_bytes in sorted(
        files_per_source(inventory).collect()
    ):
        logger.info("%s: %d files, %d bytes", source, file_count, total_bytes)
    return inventory


def report_scan(cells: DataFrame) -> DataFrame:
    """Log a scan's cell count and return the cells. An empty result usually means a mistyped family or user."""
    if count := cells.count():
        logger.info("the scan found %d cells", count)
    else:
        logger.warning("the scan found no cells")
    return cells


def look_up_nick(
    index: DataFrame, cells: DataFrame, nick: str, preview_limit: int = 3
) -> DataFrame:
    """Return messages from a nickname's users in the broadcasts where they used it, and log the first few by user id."""
    messages = materialize(find_broadcast_messages_by_nick(index, cells, nick))
    for message in preview_messages(messages, preview_limit).collect():
        logger.info("%r said %r", message.user_id, message.chat_text)
    return messages
