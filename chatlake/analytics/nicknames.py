"""Nickname usage history and the accounts linked by shared nicknames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    when,
)

from chatlake.analytics.records import select_complete_rows
from chatlake.operators.graphs import connected_components, hop_distances
from chatlake.operators.intervals import interval_join, merge_overlapping
from chatlake.operators.joins import lookup_join, materialize_with_size
from chatlake.operators.ordered import (
    next_row,
    build_ordered_groups,
    previous_row,
    running_sum,
)
from chatlake.schemas import NICK_KEY
from chatlake.sources.scratch import materialize


def nick_windows(chat: DataFrame) -> DataFrame:
    """Return the first and last chat time per user, nickname and broadcast start."""
    grouped = select_complete_rows(chat, [*NICK_KEY, "chat_now"]).groupBy(*NICK_KEY)
    return grouped.agg(
        F.min("chat_now").alias("nick_start_ms"), F.max("chat_now").alias("nick_end_ms")
    )


def last_seen(chat: DataFrame) -> DataFrame:
    """Return the last chat time per user, nickname and broadcast start."""
    return nick_windows(chat).select(
        *NICK_KEY, col("nick_end_ms").alias("last_seen_ms")
    )


def donor_nicks(gifts: DataFrame) -> DataFrame:
    """Return the distinct nicknames under which each user sent gifts, per broadcast start."""
    return select_complete_rows(gifts, NICK_KEY).distinct()


def nick_lists(index: DataFrame) -> DataFrame:
    """List each user's nicknames in order of use: ``nicks`` has one per index entry, ``distinct_nicks`` is deduplicated."""
    entries = select_complete_rows(
        index, ["user_nick"], ["user_id", "b_start_time", "nick_start_ms", "entry_id"]
    )
    order_cols = ["b_start_time", "untimed", "nick_start_ms", "user_nick", "entry_id"]
    entries = entries.withColumn("untimed", isnull("nick_start_ms"))
    user_nicks = build_ordered_groups(entries, ["user_id"], order_cols).lists(
        nicks="user_nick"
    )
    return user_nicks.withColumn("distinct_nicks", array_distinct("nicks"))


def nick_history(chat: DataFrame) -> DataFrame:
    """Group each user's consecutive messages under one nickname into numbered periods.

    Reusing an old nickname starts a new period. ``replaced_ms`` is the next period's start, null for the current one.
    """
    messages = select_complete_rows(
        chat, ["user_id", "user_nick", "chat_now", "chat_id"]
    )
    nick_changed = ~col("user_nick").eqNullSafe(col("before.user_nick"))
    replaced_at = when(
        col("after.user_nick") != col("user_nick"), col("after.chat_now")
    )
    return (
        build_ordered_groups(
            messages, ["user_id"], ["chat_now", "chat_id"], drop_copies=True
        )
        .add(before=previous_row("user_nick"), after=next_row("user_nick", "chat_now"))
        .add(period_no=running_sum(nick_changed.cast("int")))
        .rows()
        .groupBy("user_id", "period_no", "user_nick")
        .agg(
            F.min("chat_now").alias("first_ms"),
            F.max("chat_now").alias("last_ms"),
            F.max(replaced_at).alias("replaced_ms"),
            count("*").alias("message_count"),
        )
    )


def find_nick_overlaps(index: DataFrame) -> DataFrame:
    """Find pairs of users who used the same nickname concurrently, with the first and last time of overlap.

    Two windows overlap if and only if one starts inside the other, so an interval join avoids
    pairing all users of a popular nickname. Each user's own windows are merged first so that they
    do not match each other.
    """
    entries = index.filter(col("user_nick") != "")
    windows = materialize(
        merge_overlapping(
            entries, ["user_nick", "user_id"], "nick_start_ms", "nick_end_ms"
        )
    )
    later_windows = windows.toDF("user_nick", "later_user", "later_start", "later_end")
    return (
        interval_join(
            later_windows,
            windows,
            ["user_nick"],
            "later_start",
            "nick_start_ms",
            "nick_end_ms",
        )
        .filter(col("user_id") != col("later_user"))
        .groupBy(
            "user_nick",
            least("user_id", "later_user").alias("user_a"),
            greatest("user_id", "later_user").alias("user_b"),
        )
        .agg(
            F.min("later_start").alias("first_ms"),
            F.max(least("nick_end_ms", "later_end")).alias("last_ms"),
        )
    )


def alias_groups(user_nicks: DataFrame) -> DataFrame:
    """Group users into connected components linked by shared nicknames.

    Each user gets the component's smallest user id as ``component_id``, plus its user and nickname counts.
    To avoid all-pairs edges, each nickname's users form a star graph around the smallest user id (``owner``).
    """
    pairs = materialize(_drop_empty_identifiers(user_nicks).distinct())
    owners, owners_size = materialize_with_size(
        pairs.groupBy("user_nick").agg(
            F.min("user_id").alias("owner"), count("*").alias("users")
        )
    )
    edges = lookup_join(
        pairs, owners.filter("users > 1"), ["user_nick"], at_most=owners_size
    )
    labels = connected_components(edges.select("user_id", "owner").toDF("a", "b")).toDF(
        "user_id", "component"
    )

    nick_counts = owners.groupBy(col("owner").alias("user_id")).agg(
        count("*").alias("nicks")
    )
    users = (
        pairs.select("user_id")
        .distinct()
        .join(nick_counts, "user_id", "left")
        .join(labels, "user_id", "left")
    )
    members = materialize(
        users.withColumn("component", coalesce("component", "user_id"))
    )
    components = members.groupBy("component").agg(
        F.min("user_id").alias("component_id"),
        count("*").alias("user_count"),
        F.sum("nicks").alias("nick_count"),
    )
    return lookup_join(members, components, ["component"]).select(
        "user_id", "component_id", "user_count", "nick_count"
    )


def find_linked_accounts(index: DataFrame, nick: str) -> DataFrame:
    """Find all users reachable from ``nick`` via shared nicknames, with the hop count and last linking nickname."""
    memberships = _drop_empty_identifiers(index).toDF("member", "group")
    return hop_distances(memberships, nick).toDF("user_id", "hop_count", "via_nick")


def _drop_empty_identifiers(user_nicks: DataFrame) -> DataFrame:
    """Drop rows with an empty user id or nickname, which would link unrelated users."""
    return user_nicks.filter((col("user_id") != "") & (col("user_nick") != "")).select(
        "user_id", "user_nick"
    )
