"""Index search, and message lookup by nickname as a single distributed join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count_distinct

from chatlake.analytics.scans import prefilter_columns, scan, scan_columns, with_text
from chatlake.functions.text import normalize_nick, has_word
from chatlake.functions.times import second_of
from chatlake.operators.fuzzy import match_within_one_edit
from chatlake.operators.intervals import interval_join, merge_overlapping
from chatlake.operators.joins import lookup_join, materialize_with_size
from chatlake.operators.nearest import join_nearest_interval
from chatlake.schemas import CELL_COLUMN_KEY
from chatlake.sources.scratch import materialize


def search(
    index: DataFrame, field: str, term: str | None = None, by_word: bool = False
) -> DataFrame:
    """Return the entries whose ``field`` equals ``term``, or all entries if ``term`` is None.

    With ``by_word``, match ``term`` as a whole word within the field, ignoring ASCII case.
    """
    if term is None:
        return index
    return index.filter(has_word(field, term) if by_word else col(field) == term)


def for_each_entry(entries: DataFrame, action: Callable[[Row], None]) -> None:
    """Run an action, such as logging, on every entry. It runs on the executors and is repeated on task retries."""
    entries.foreach(action)


def find_broadcast_messages_by_nick(
    index: DataFrame, cells: DataFrame, nick: str
) -> DataFrame:
    """Return all messages, under any nickname, from users of ``nick`` in the broadcasts where they used it."""
    messages = with_text(
        scan_columns(cells, with_cell_column(search(index, "user_nick", nick)))
    )
    return messages.select("user_id", "col_family", "row_key", "ts_ms", "chat_text")


def preview_messages(messages: DataFrame, limit: int = 3) -> DataFrame:
    """Return the first ``limit`` messages of a lookup result, ordered by user id."""
    return messages.orderBy("user_id", "col_family", "row_key").limit(limit)


def find_messages_in_nick_windows(
    index: DataFrame,
    cells: DataFrame,
    nick: str,
    family: str,
    include_end: bool = False,
) -> DataFrame:
    """Return the messages in one column family sent while using ``nick``, once per matching index entry.

    Times are compared in whole seconds. The second in which a window ends is excluded unless
    ``include_end`` is set.
    """
    windows = search(index, "user_nick", nick).select(
        "entry_id",
        "user_nick",
        col("user_id").alias("qualifier"),
        second_of("nick_start_ms").alias("first_s"),
        (second_of("nick_end_ms") - (0 if include_end else 1)).alias("last_s"),
    )
    family_cells = scan(cells, family).withColumn("second", second_of("ts_ms"))
    messages = with_text(
        interval_join(
            family_cells, windows, ["qualifier"], "second", "first_s", "last_s"
        )
    )
    return messages.select(
        "entry_id", "user_nick", "user_id", "row_key", "ts_ms", "chat_text"
    )


def find_requested_entries(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Return the index entries for the requested nicknames."""
    return lookup_join(index, requests, ["user_nick"], "semi")


def lookup_cells_by_nick(
    requests: DataFrame, index: DataFrame, cells: DataFrame
) -> DataFrame:
    """For each request, return the cells written while its nickname was in use, at millisecond precision.

    Each nickname is looked up once, however often it is requested. Its windows are merged before
    the join, so the much larger result needs no deduplication.
    """
    entries = with_cell_column(find_requested_entries(requests, index))
    windows = materialize(
        merge_overlapping(
            entries, ["user_nick", *CELL_COLUMN_KEY], "nick_start_ms", "nick_end_ms"
        )
    )
    cells = prefilter_columns(cells, windows)
    messages = with_text(
        interval_join(
            cells, windows, CELL_COLUMN_KEY, "ts_ms", "nick_start_ms", "nick_end_ms"
        )
    )
    columns = ["user_id", "col_family", "row_key", "ts_ms", "chat_text"]
    results = lookup_join(
        messages.select("user_nick", *columns), requests, ["user_nick"]
    )
    return results.select("request_id", *columns)


def fuzzy_match_nicks(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Fuzzy-match each request against the indexed nicknames, returning each match with its user count.

    Matching ignores leading and trailing spaces and ASCII case, and allows an edit distance of one.
    """
    queries = requests.select(
        "request_id", normalize_nick("user_nick").alias("wanted")
    ).filter(col("wanted") != "")
    nicks = index.groupBy("user_nick").agg(
        count_distinct("user_id").alias("user_count")
    )
    nicks = materialize(
        nicks.withColumn("known", normalize_nick("user_nick")).filter(
            col("known") != ""
        )
    )
    similar_pairs = match_within_one_edit(
        queries.select("wanted"), nicks.select("known")
    )
    matches, size = materialize_with_size(similar_pairs.join(nicks, "known"))
    results = lookup_join(queries, matches, ["wanted"], at_most=size)
    return results.select("request_id", "user_nick", "distance", "user_count")


def enrich_gifts_with_nicks(gift_cells: DataFrame, index: DataFrame) -> DataFrame:
    """Enrich each stored gift with the nickname from its donor's nearest index window in that broadcast."""
    gifts = gift_cells.select("row_key", *CELL_COLUMN_KEY, "ts_ms")
    windows = with_cell_column(index)
    enriched = join_nearest_interval(
        gifts,
        windows,
        CELL_COLUMN_KEY,
        "ts_ms",
        "nick_start_ms",
        "nick_end_ms",
        "user_nick",
    )
    enriched = enriched.withColumnsRenamed(
        {"qualifier": "user_id", "distance": "distance_ms"}
    )
    return enriched.select(
        "row_key", "col_family", "user_id", "user_nick", "distance_ms"
    )


def with_cell_column(entries: DataFrame) -> DataFrame:
    """Add the cell column (``col_family`` and ``qualifier``) that each index entry references."""
    return entries.withColumns(
        {"col_family": col("b_start_time").cast("string"), "qualifier": col("user_id")}
    )
