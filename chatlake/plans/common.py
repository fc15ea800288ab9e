"""Defaults and helpers shared by several plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.sources.datasets import read_dataset, read_family
from chatlake.sources.scratch import new_scratch_path
from chatlake.sources.stores import CellStore, NickIndex

# Default broadcast, user and date parameters for plans.
DEFAULT_FAMILY = "1685531263000"
DEFAULT_BROADCASTER = "lanternmoth9"
DEFAULT_USER = "mossfinch42"
DEFAULT_SECOND_USER = "tidewren7"
DEFAULT_NICK = "PlumKettle"
DEFAULT_SECOND_NICK = "뭉게솥별"
HISTORY_END_MS = 1684713600000


def with_hex_payload(df: DataFrame) -> DataFrame:
    """Replace ``payload`` with a printable, hex-encoded ``payload_hex`` column."""
    return df.withColumn("payload", F.hex("payload")).withColumnRenamed(
        "payload", "payload_hex"
    )


def read_chat_and_gift_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the chat log and the gift log."""
    return read_dataset(spark, data_dir, "chat_log"), read_dataset(
        spark, data_dir, "gift_log"
    )


def read_chat_and_gift_stores(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Read the ``chat`` and ``gift`` cell stores, keyed by store name."""
    return {
        store: read_dataset(spark, data_dir, f"{store}_cells")
        for store in ("chat", "gift")
    }


def read_chat_and_gift_family(
    spark: SparkSession, data_dir: str, family: str
) -> tuple[DataFrame, DataFrame]:
    """Read one column family from both the chat store and the gift store."""
    return read_family(spark, data_dir, "chat_cells", family), read_family(
        spark, data_dir, "gift_cells", family
    )


def create_store_copy(spark: SparkSession, data_dir: str, store: str) -> str:
    """Copy the ``chat`` or ``gift`` store to scratch space and return the copy's path."""
    store_copy = CellStore(spark, new_scratch_path(spark, f"{store}-store"))
    store_copy.overwrite(read_dataset(spark, data_dir, f"{store}_cells"))
    return store_copy.root


def create_index_copy(spark: SparkSession, data_dir: str) -> str:
    """Copy the nickname index to scratch space and return the copy's path."""
    index_copy = NickIndex(spark, new_scratch_path(spark, "nick-index"))
    index_copy.overwrite(read_dataset(spark, data_dir, "nick_index"))
    return index_copy.root
