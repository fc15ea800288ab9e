"""Helpers for filtering and combining log records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from chatlake.functions.columns import all_not_null


def select_complete_rows(
    df: DataFrame, required_cols: Sequence[str], optional_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a null in any of ``required_cols``, then select those columns and ``optional_cols``.

    Duplicate records match in every column, so if the id is selected, a plain ``distinct`` removes
    them. That uses a hash aggregation, whereas ``dropDuplicates`` on the id would sort.
    """
    return df.filter(all_not_null(*required_cols)).select(
        *required_cols, *optional_cols
    )


def tagged_union(tag_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, with each row's source table name in a leading ``tag_col`` column. Missing columns are null."""
    tagged = (df.select(lit(name).alias(tag_col), "*") for name, df in tables.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)


def union_activity(chat: DataFrame, gifts: DataFrame) -> DataFrame:
    """Union the chat and gift logs, with the common columns ``is_gift``, ``record_id`` and ``time_ms``."""
    chat = chat.withColumnsRenamed({"chat_id": "record_id", "chat_now": "time_ms"})
    gifts = gifts.withColumnsRenamed({"gift_id": "record_id", "now_time": "time_ms"})
    return chat.withColumn("is_gift", lit(False)).unionByName(
        gifts.withColumn("is_gift", lit(True)), allowMissingColumns=True
    )
