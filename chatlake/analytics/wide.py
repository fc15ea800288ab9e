"""Wide-row views of a column family: one row per row key, with a column per user.

A row key identifies a broadcaster and a millisecond, so a row's width is the number of users
active in that millisecond.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    when,
)

from chatlake.analytics.scans import scan
from chatlake.functions.maps import collect_map
from chatlake.functions.payloads import first_message
from chatlake.functions.times import ms_to_timestamp

# Summarizes each user's activity in a broadcast. Requires the views registered by ``create_store_views``.
USER_PRESENCE_SQL = """
WITH entries AS (
    SELECT row_key, ts, user_id, true AS is_chat, NULL AS amount
    FROM chat LATERAL VIEW explode(map_keys(entries)) AS user_id
    UNION ALL
    SELECT row_key, ts, user_id, false, gift_amount(payload)
    FROM gifts LATERAL VIEW explode(entries) AS user_id, payload
), user_rows AS (
    SELECT user_id, bool_or(is_chat) AS chatted, bool_or(NOT is_chat) AS gave, sum(amount) AS amount,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM entries
    GROUP BY row_key, user_id
)
SELECT user_id, count_if(chatted) AS chat_rows, count_if(gave) AS gift_rows, count_if(chatted AND gave) AS shared_rows,
       coalesce(sum(amount), 0) AS balloons, min(first_ts) AS first_ts, max(last_ts) AS last_ts
FROM user_rows
GROUP BY user_id
"""

_GIFT_AMOUNT_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION gift_amount(payload BINARY) RETURNS INT
RETURN CASE WHEN length(payload) >= 4
    THEN int(shiftright(shiftleft(bigint(conv(hex(substr(payload, 1, 4)), 16, 10)), 32), 32)) END
"""


def to_wide_rows(cells: DataFrame, family: str) -> DataFrame:
    """Return one row per row key, with the user-to-payload map ``entries`` and the latest timestamp ``ts``."""
    entries = collect_map("qualifier", "payload")
    return (
        scan(cells, family)
        .groupBy("row_key")
        .agg(entries.alias("entries"), ms_to_timestamp(F.max("ts_ms")).alias("ts"))
    )


def create_wide_view(cells: DataFrame, family: str, view_name: str) -> DataFrame:
    """Create or replace a temp view of :func:`to_wide_rows`, for SQL lookups such as ``entries['some_user']``."""
    to_wide_rows(cells, family).createOrReplaceTempView(view_name)
    return cells.sparkSession.table(view_name)


def create_store_views(
    chat_cells: DataFrame, gift_cells: DataFrame, family: str
) -> None:
    """Register the wide views ``chat`` and ``gifts`` for one family, and the SQL function ``gift_amount(payload)``."""
    create_wide_view(chat_cells, family, "chat")
    create_wide_view(gift_cells, family, "gifts")
    chat_cells.sparkSession.sql(_GIFT_AMOUNT_SQL)


def explode_wide_rows(wide_df: DataFrame, family: str) -> DataFrame:
    """Explode wide rows back into cells, each with its row key, family, qualifier and payload."""
    return wide_df.select(
        "row_key",
        lit(family).alias("col_family"),
        explode("entries").alias("qualifier", "payload"),
    )


def row_users(cells: DataFrame, family: str) -> DataFrame:
    """Return each row's sorted users as the array ``user_list`` and the comma-separated string ``user_ids``."""
    rows = (
        scan(cells, family)
        .groupBy("row_key")
        .agg(sort_array(collect_list("qualifier")).alias("user_list"))
    )
    return rows.withColumn("user_ids", array_join("user_list", ","))


def pivot_user_messages(
    cells: DataFrame, family: str, users: Mapping[str, str]
) -> DataFrame:
    """Return each chat row's ``user_count`` and one column per name in ``users`` with that user's first message.

    Only the selected users' payloads are decoded and shuffled; no map is built.
    """
    is_selected = col("qualifier").isin(*users.values())
    grouped = (
        scan(cells, family)
        .withColumn("_text", when(is_selected, first_message("payload")))
        .groupBy("row_key")
    )
    text_cols = (
        F.max(when(col("qualifier") == user, col("_text"))).alias(name)
        for name, user in users.items()
    )
    return grouped.agg(count("*").alias("user_count"), *text_cols)
