"""Plans that scan a single broadcast's column family in the cell stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import transform_values

from chatlake.analytics import scans, wide
from chatlake.functions.maps import sorted_entries
from chatlake.jobs.reports import report_scan
from chatlake.plans.common import (
    DEFAULT_FAMILY,
    DEFAULT_SECOND_USER,
    DEFAULT_USER,
    read_chat_and_gift_family,
    with_hex_payload,
)
from chatlake.sources.datasets import read_family


def scan_user_chat(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    user: str = DEFAULT_USER,
) -> DataFrame:
    """Return a user's messages and log the number of matching cells."""
    cells = report_scan(
        scans.scan(read_family(spark, data_dir, "chat_cells", family), family, user)
    )
    return scans.with_text(cells).select("row_key", "user_id", "chat_text")


def scan_user_gifts(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    user: str = DEFAULT_USER,
) -> DataFrame:
    """Return a user's gifts and log the number of matching cells."""
    cells = report_scan(
        scans.scan(read_family(spark, data_dir, "gift_cells", family), family, user)
    )
    return scans.with_amount(cells).select("row_key", "user_id", "balloon_num")


def scan_first_rows(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    limit: int = 4,
    user: str | None = None,
) -> DataFrame:
    """Return the messages for the first ``limit`` row keys."""
    cells = scans.first_rows(
        scans.scan(read_family(spark, data_dir, "chat_cells", family), family, user),
        limit,
    )
    return scans.with_text(cells).select("row_key", "user_id", "ts_ms", "chat_text")


def user_chat_time_range(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    user: str = DEFAULT_USER,
    start_s: int = 1685534400,
    end_s: int = 1685541600,
) -> DataFrame:
    """Return a user's messages from ``start_s`` up to ``end_s``, both in epoch seconds."""
    cells = scans.scan(read_family(spark, data_dir, "chat_cells", family), family, user)
    return scans.with_text(scans.scan_time_range(cells, start_s, end_s)).select(
        "row_key", "ts", "chat_text"
    )


def user_chat_at_second(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    user: str = DEFAULT_USER,
    second: int = 1685538000,
) -> DataFrame:
    """Return a user's messages in the given epoch second."""
    cells = scans.scan(read_family(spark, data_dir, "chat_cells", family), family, user)
    return scans.with_text(scans.scan_second(cells, second)).select(
        "row_key", "ts", "chat_text"
    )


def user_activity_union(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    user: str = DEFAULT_USER,
) -> DataFrame:
    """Return the union of a user's gift and chat cells."""
    return with_hex_payload(
        scans.user_activity(
            *read_chat_and_gift_family(spark, data_dir, family), family, user
        )
    )


def gift_lookback_join(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    user: str = DEFAULT_USER,
) -> DataFrame:
    """Join each of a user's gifts to all their messages from 20 seconds before the gift onwards."""
    chat, gifts = (
        scans.scan(cells, family, user)
        for cells in read_chat_and_gift_family(spark, data_dir, family)
    )
    return scans.gifts_with_later_chat(chat, gifts)


def chat_wide_view(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    view: str = "wide_chat",
) -> DataFrame:
    """Create a named wide chat view and return its rows, with maps as sorted arrays and payloads hex-encoded."""
    wide_rows = wide.create_wide_view(
        read_family(spark, data_dir, "chat_cells", family), family, view
    )
    hex_entries = transform_values("entries", lambda _, payload: F.hex(payload))
    return wide_rows.withColumn(
        "entries", sorted_entries(hex_entries, "user_id", "payload_hex")
    )


def unfold_chat_wide_view(
    spark: SparkSession, data_dir: str, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Explode the wide chat rows back into cells."""
    wide_rows = wide.to_wide_rows(
        read_family(spark, data_dir, "chat_cells", family), family
    )
    return with_hex_payload(wide.explode_wide_rows(wide_rows, family))


def wide_view_user_columns(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    first_user: str = DEFAULT_USER,
    second_user: str = DEFAULT_SECOND_USER,
) -> DataFrame:
    """Pivot two users' messages into one column per user, across all rows."""
    users = {"first_user_text": first_user, "second_user_text": second_user}
    return wide.pivot_user_messages(
        read_family(spark, data_dir, "chat_cells", family), family, users
    )


def gift_row_user_ids(
    spark: SparkSession, data_dir: str, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Return the donor user IDs in each row."""
    return wide.row_users(read_family(spark, data_dir, "gift_cells", family), family)


def sql_over_chat_and_gifts(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    sql: str = wide.USER_PRESENCE_SQL,
) -> DataFrame:
    """Run SQL against the wide views of both stores. The default query reports rows and balloons per user."""
    wide.create_store_views(*read_chat_and_gift_family(spark, data_dir, family), family)
    return spark.sql(sql)
