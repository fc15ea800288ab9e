"""Plans for building, compacting and querying the nickname index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake.analytics import lookups, nicknames
from chatlake.analytics.records import union_activity
from chatlake.jobs import indexing, reports
from chatlake.plans.common import (
    DEFAULT_FAMILY,
    DEFAULT_NICK,
    DEFAULT_SECOND_NICK,
    read_chat_and_gift_logs,
    create_index_copy,
)
from chatlake.sources.datasets import read_broadcasts, read_dataset, read_family
from chatlake.sources.scratch import new_scratch_path


def build_chat_nick_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nickname index from the chat files."""
    lines = read_dataset(spark, data_dir, "chat_lines")
    return indexing.build_chat_index(lines, new_scratch_path(spark, "nick-index")).rows


def build_gift_nick_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nickname index from the gift files."""
    lines = read_dataset(spark, data_dir, "gift_lines")
    return indexing.build_gift_index(lines, new_scratch_path(spark, "nick-index")).rows


def compact_nick_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the nickname index with duplicates removed."""
    return indexing.compact_index(spark, create_index_copy(spark, data_dir)).rows


def merge_nick_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the chat files into the nickname index and return its usage windows."""
    lines = read_dataset(spark, data_dir, "chat_lines")
    return indexing.merge_chat_index(lines, create_index_copy(spark, data_dir)).drop(
        "entry_id"
    )


def nick_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last-seen time per user, nickname and broadcast in the chat files."""
    return indexing.store_last_seen(
        read_dataset(spark, data_dir, "chat_lines"),
        new_scratch_path(spark, "last-seen"),
    ).rows


def search_nick_index(
    spark: SparkSession,
    data_dir: str,
    field: str = "user_nick",
    term: str | None = "velu",
    by_word: bool = True,
) -> DataFrame:
    """Return the index entries matching ``term``, which defaults to a fan club tag."""
    return lookups.search(_read_nick_index(spark, data_dir), field, term, by_word)


def lookup_nick_by_broadcast(
    spark: SparkSession, data_dir: str, nick: str = DEFAULT_NICK
) -> DataFrame:
    """Return messages from a nickname's users in the broadcasts where they used it, and log the first three."""
    return reports.look_up_nick(
        _read_nick_index(spark, data_dir),
        _read_chat_for_nick(spark, data_dir, nick),
        nick,
    )


def preview_nick_lookup(
    spark: SparkSession, data_dir: str, nick: str = DEFAULT_NICK, limit: int = 3
) -> DataFrame:
    """Return the first ``limit`` messages of a nickname lookup by broadcast, ordered by user ID."""
    messages = lookups.find_broadcast_messages_by_nick(
        _read_nick_index(spark, data_dir),
        _read_chat_for_nick(spark, data_dir, nick),
        nick,
    )
    return lookups.preview_messages(messages, limit)


def lookup_nick_in_window(
    spark: SparkSession,
    data_dir: str,
    nick: str = DEFAULT_SECOND_NICK,
    family: str = DEFAULT_FAMILY,
) -> DataFrame:
    """Return the messages in one column family that users sent while using a nickname."""
    cells = read_family(spark, data_dir, "chat_cells", family)
    return lookups.find_messages_in_nick_windows(
        _read_nick_index(spark, data_dir), cells, nick, family
    )


def lookup_nick_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, return the messages that users sent while using the requested nickname."""
    requests = read_dataset(spark, data_dir, "nick_requests")
    index = _read_nick_index(spark, data_dir)
    cells = read_broadcasts(
        spark, data_dir, "chat_cells", lookups.find_requested_entries(requests, index)
    )
    return lookups.lookup_cells_by_nick(requests, index, cells)


def fuzzy_nick_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each request against the indexed nicknames."""
    return lookups.fuzzy_match_nicks(
        read_dataset(spark, data_dir, "nick_requests"),
        _read_nick_index(spark, data_dir),
    )


def attribute_gifts_to_nicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored gift with its donor's most likely nickname."""
    return lookups.enrich_gifts_with_nicks(
        read_dataset(spark, data_dir, "gift_cells"), _read_nick_index(spark, data_dir)
    )


def user_nick_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's indexed nicknames in order of use."""
    return nicknames.nick_lists(_read_nick_index(spark, data_dir))


def nick_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each user's nickname usage periods from the chat log."""
    return nicknames.nick_history(read_dataset(spark, data_dir, "chat_log"))


def shared_nick_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who used the same nickname at the same time."""
    return nicknames.find_nick_overlaps(_read_nick_index(spark, data_dir))


def alias_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of accounts linked by shared nicknames in either log."""
    return nicknames.alias_groups(
        union_activity(*read_chat_and_gift_logs(spark, data_dir))
    )


def alias_hops(
    spark: SparkSession, data_dir: str, nick: str = DEFAULT_NICK
) -> DataFrame:
    """Find the accounts reachable from a nickname through shared nicknames in the index."""
    return nicknames.find_linked_accounts(_read_nick_index(spark, data_dir), nick)


def _read_nick_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "nick_index")


def _read_chat_for_nick(spark: SparkSession, data_dir: str, nick: str) -> DataFrame:
    return read_broadcasts(
        spark,
        data_dir,
        "chat_cells",
        lookups.search(_read_nick_index(spark, data_dir), "user_nick", nick),
    )
