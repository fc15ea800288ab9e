"""Filtered scans of a cell table. Predicates are pushed down to Parquet; only matching cells are decoded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chatlake.analytics.records import tagged_union
from chatlake.functions.payloads import first_message, unpack_int
from chatlake.functions.times import SECOND_MS, ms_to_timestamp, second_of
from chatlake.operators.joins import lookup_join
from chatlake.operators.temporal import join_at_or_after
from chatlake.schemas import CELL_COLUMN_KEY

_MAX_FILTER_VALUES = 1000


def scan(cells: DataFrame, family: str, user: str | None = None) -> DataFrame:
    """Return the cells of one column family, optionally filtered to one user's column."""
    cells = cells.filter(col("col_family") == family)
    return cells if user is None else cells.filter(col("qualifier") == user)


def scan_columns(cells: DataFrame, column_keys: DataFrame) -> DataFrame:
    """Return the cells whose ``(col_family, qualifier)`` is in ``column_keys``, or no rows if it is empty."""
    return lookup_join(
        prefilter_columns(cells, column_keys), column_keys, CELL_COLUMN_KEY, "semi"
    )


def prefilter_columns(cells: DataFrame, column_keys: DataFrame) -> DataFrame:
    """Return a superset of the cells matching ``column_keys``, using predicates that let Parquet skip row groups.

    Families and users are each filtered with an IN list if there are few values, and by min/max range otherwise.
    """
    key_rows = column_keys.select(*CELL_COLUMN_KEY).take(_MAX_FILTER_VALUES + 1)
    for name in CELL_COLUMN_KEY:
        rows = (
            key_rows
            if len(key_rows) <= _MAX_FILTER_VALUES
            else column_keys.select(name).distinct().take(_MAX_FILTER_VALUES + 1)
        )
        if len(rows) <= _MAX_FILTER_VALUES:
            cells = cells.filter(col(name).isin({row[name] for row in rows}))
        else:
            cells = cells.filter(
                col(name).between(*column_keys.agg(F.min(name), F.max(name)).first())
            )
    return cells


def first_rows(cells: DataFrame, limit: int) -> DataFrame:
    """Return all cells for the ``limit`` smallest row keys."""
    last_key = (
        cells.select("row_key")
        .distinct()
        .orderBy("row_key")
        .limit(limit)
        .agg(F.max("row_key"))
    )
    return cells.filter(col("row_key") <= last_key.scalar())


def scan_time_range(
    cells: DataFrame, start_s: int | None, end_s: int | None
) -> DataFrame:
    """Return the cells in the epoch-second range ``[start_s, end_s)``. ``None`` leaves that end unbounded."""
    if start_s is not None:
        cells = cells.filter(col("ts_ms") >= start_s * SECOND_MS)
    return cells if end_s is None else cells.filter(col("ts_ms") < end_s * SECOND_MS)


def scan_second(cells: DataFrame, second: int) -> DataFrame:
    """Return the cells within one epoch second."""
    return scan_time_range(cells, second, second + 1)


def with_text(cells: DataFrame) -> DataFrame:
    """Add ``user_id``, the timestamp ``ts`` and ``chat_text`` (the first message, null if malformed) to chat cells."""
    return _with_user_and_timestamp(cells).withColumn(
        "chat_text", first_message("payload")
    )


def with_amount(cells: DataFrame) -> DataFrame:
    """Add ``user_id``, the timestamp ``ts`` and ``balloon_num`` (the amount, null if malformed) to gift cells."""
    return _with_user_and_timestamp(cells).withColumn(
        "balloon_num", unpack_int("payload")
    )


def column_view(cells: DataFrame, family: str, user: str) -> DataFrame:
    """Return one user's column as a flat table ``(row_key, payload, ts)``, without decoding the payload."""
    return _with_user_and_timestamp(scan(cells, family, user)).select(
        "row_key", "payload", "ts"
    )


def user_activity(
    chat_cells: DataFrame, gift_cells: DataFrame, family: str, user: str
) -> DataFrame:
    """Union one user's cells from both stores; ``kind`` is ``star`` for gifts and ``chat`` for messages."""
    columns = ["row_key", "ts_ms", "payload"]
    gifts, chat = (
        scan(cells, family, user).select(*columns) for cells in (gift_cells, chat_cells)
    )
    return tagged_union("kind", {"star": gifts, "chat": chat})


def gifts_with_later_chat(
    chat_cells: DataFrame, gift_cells: DataFrame, lookback_s: int = 20
) -> DataFrame:
    """Join each gift cell to all chat cells of the same column, starting ``lookback_s`` seconds before the gift."""
    gifts = with_amount(gift_cells).select(
        *CELL_COLUMN_KEY,
        col("row_key").alias("gift_key"),
        col("ts_ms").alias("gift_ms"),
        "balloon_num",
        (second_of("ts_ms") - lookback_s).alias("from_s"),
    )
    chat = with_text(chat_cells).select(
        *CELL_COLUMN_KEY,
        col("row_key").alias("chat_key"),
        col("ts_ms").alias("chat_ms"),
        "chat_text",
        second_of("ts_ms").alias("chat_s"),
    )
    pairs = join_at_or_after(
        gifts, chat, CELL_COLUMN_KEY, ("from_s", "gift_key"), ("chat_s", "chat_key")
    )
    return pairs.select(
        "gift_key", "chat_key", "gift_ms", "chat_ms", "balloon_num", "chat_text"
    )


def _with_user_and_timestamp(cells: DataFrame) -> DataFrame:
    return cells.withColumns(
        {"user_id": col("qualifier"), "ts": ms_to_timestamp("ts_ms")}
    )
