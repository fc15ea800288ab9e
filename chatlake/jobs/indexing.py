"""Build and maintain the nickname and film search indexes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from chatlake.analytics.nicknames import donor_nicks, last_seen, nick_windows
from chatlake.functions.columns import content_id
from chatlake.jobs.common import WriteResult, report_table_size, quarantine_rejects
from chatlake.schemas import NICK_KEY
from chatlake.sources.csv import infer_columns, parse_csv
from chatlake.sources.logs import CHAT_FORMAT, GIFT_FORMAT, parse_log_materialized
from chatlake.sources.stores import NickIndex
from chatlake.sources.table import PINNED, Table

# Schema of a film catalog file, in column order.
FILM_COLUMNS = {
    "film_id": "bigint",
    "name": "string",
    "genre": "string",
    "released": "date",
    "run_minutes": "int",
    "rating": "double",
    "subtitled": "boolean",
}


def with_entry_ids(entries: DataFrame) -> DataFrame:
    """Add a deterministic ``entry_id`` to nickname entries, which must have distinct keys."""
    return entries.select(content_id(*NICK_KEY).alias("entry_id"), "*")


def store_nick_index(entries: DataFrame, target: str) -> WriteResult:
    """Overwrite the nickname index at ``target`` with ``entries``."""
    index = NickIndex(entries.sparkSession, target)
    index.overwrite(entries, **{PINNED: []})
    return report_table_size(index, "entries")


def build_chat_index(lines: DataFrame, target: str) -> WriteResult:
    """Index each user's chat nicknames and their usage windows. Malformed lines are quarantined."""
    chat = quarantine_rejects(
        parse_log_materialized(lines, CHAT_FORMAT), Table(lines.sparkSession, target)
    )
    return store_nick_index(with_entry_ids(nick_windows(chat)), target)


def build_gift_index(lines: DataFrame, target: str) -> WriteResult:
    """Index the nicknames used to send gifts. Malformed lines are quarantined."""
    gifts = quarantine_rejects(
        parse_log_materialized(lines, GIFT_FORMAT), Table(lines.sparkSession, target)
    )
    return store_nick_index(with_entry_ids(donor_nicks(gifts)), target)


def store_last_seen(lines: DataFrame, target: str) -> WriteResult:
    """Overwrite ``target`` with the latest chat time per user and nickname. Malformed lines are quarantined."""
    table = Table(lines.sparkSession, target)
    table.overwrite(
        last_seen(quarantine_rejects(parse_log_materialized(lines, CHAT_FORMAT), table))
    )
    return report_table_size(table, "nicknames")


def merge_chat_index(lines: DataFrame, target: str) -> DataFrame:
    """Merge nickname windows from new chat lines into the index, one entry per user, nickname and broadcast start.

    Only days with new windows, duplicates or null nicknames are rewritten. Returns the index with a
    ``found_in`` column: ``index``, ``lines`` or ``both``. The comparison only runs if the result is used.
    """
    index = open_complete_index(lines.sparkSession, target)
    existing_counts = index.read().groupBy(*NICK_KEY).count()
    chat = quarantine_rejects(
        parse_log_materialized(lines, CHAT_FORMAT), index, keep_earlier=True
    )
    index.rewrite(
        index.days_of(existing_counts.filter((col("count") > 1) | isnull("user_nick"))),
        compacted,
    )
    staged_version = index.stage(with_entry_ids(nick_windows(chat)))
    index.merge(staged_version, index.combined())
    staged_df = index.read(version=staged_version)

    join_keys = list(NICK_KEY)
    joined_df = (
        index.read()
        .join(existing_counts, join_keys, "left")
        .join(staged_df.select(*join_keys, lit(True).alias("seen")), join_keys, "left")
    )
    found_in = (
        when(isnull("seen"), "index").when(isnull("count"), "lines").otherwise("both")
    )
    return joined_df.select(
        "entry_id",
        *join_keys,
        "nick_start_ms",
        "nick_end_ms",
        found_in.alias("found_in"),
    )


def compacted(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by ``NICK_KEY``, keeping the smallest ID and merging their windows. Drops null nicknames."""
    grouped = entries.filter(isnotnull("user_nick")).groupBy(*NICK_KEY)
    return grouped.agg(
        F.min("entry_id").alias("entry_id"), *_window_bounds_aggs()
    ).select(*entries.columns)


def clear_index(spark: SparkSession, target: str) -> None:
    """Truncate an index. It remains readable and keeps its schema."""
    Table(spark, target).clear(**{PINNED: []})


def compact_index(spark: SparkSession, target: str) -> WriteResult:
    """Truncate and reload the nickname index, removing duplicates left by reruns.

    The truncated index pins the version containing its entries, so if the job is interrupted
    between the two steps, the next run reloads from that version.
    """
    index = NickIndex(spark, target)
    current_version = index.version()
    source_versions = [
        *current_version.properties.get(PINNED, []),
        current_version.number,
    ]
    index.clear(**{PINNED: source_versions})
    entries = reduce(
        DataFrame.unionByName,
        (index.read(version=index.version(number)) for number in source_versions),
    )
    return store_nick_index(compacted(entries), target)


def open_complete_index(spark: SparkSession, target: str) -> Table:
    """Open the nickname index, first finishing any interrupted compaction so that all entries are present."""
    index = NickIndex(spark, target)
    if index.version().properties.get(PINNED):
        compact_index(spark, target)
    return index


def load_csv_index(
    lines: DataFrame, target: str, schema: Mapping[str, str] | None = None
) -> WriteResult:
    """Overwrite a search index with CSV records. Lines with invalid quoting are quarantined.

    If ``schema`` is omitted, column names come from the header and types are inferred from the values.
    """
    index = Table(lines.sparkSession, target)
    records = quarantine_rejects(
        parse_csv(lines, schema or infer_columns(lines)), index
    )
    index.overwrite(
        records.select(content_id("file_name", "line_no").alias("entry_id"), "*")
    )
    return report_table_size(index, "entries")


def _window_bounds_aggs() -> tuple[Column, Column]:
    return F.min("nick_start_ms").alias("nick_start_ms"), F.max("nick_end_ms").alias(
        "nick_end_ms"
    )
