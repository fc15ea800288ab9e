"""Load data into cell stores. Column families are derived from the cells and need not be declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, max_by, struct, when
from pyspark.sql.types import StructType

from chatlake.analytics.cells import (
    with_cell_address,
    gifts_to_cells,
    aggregate_cell,
    resalt_cells,
)
from chatlake.jobs.common import (
    WriteResult,
    purge,
    report_table_size,
    quarantine_rejects,
)
from chatlake.schemas import CELL_KEY, CELLS
from chatlake.sources.logs import CHAT_FORMAT, GIFT_FORMAT, parse_log_materialized
from chatlake.sources.stores import CellStore
from chatlake.sources.table import INCOMING_DIR, TableVersion


def store_cells(cells: DataFrame, target: str, buckets: int = 1) -> WriteResult:
    """Overwrite the store at ``target`` with ``cells``, whose row keys must already be salted for ``buckets``."""
    store = CellStore(cells.sparkSession, target)
    return _publish(store, store.stage(cells), buckets)


def create_store(spark: SparkSession, target: str, buckets: int = 1) -> CellStore:
    """Open the store at ``target``, creating an empty one if it does not exist."""
    store = CellStore(spark, target)
    if not store.exists():
        store.clear(StructType.fromDDL(CELLS), buckets=buckets)
    return store


def load_chat(lines: DataFrame, target: str, buckets: int = 1) -> WriteResult:
    """Bulk-load chat lines into a new store, one column family per broadcast start. Unloadable lines are quarantined."""
    validation = parse_log_materialized(lines, CHAT_FORMAT, for_cells=True)
    return store_chat(
        quarantine_rejects(validation, CellStore(lines.sparkSession, target)),
        target,
        buckets,
    )


def load_gifts(lines: DataFrame, target: str, buckets: int = 1) -> WriteResult:
    """Bulk-load gift lines into a new store, one column family per broadcast start. Malformed lines are quarantined."""
    return store_gifts(
        quarantine_rejects(
            parse_log_materialized(lines, GIFT_FORMAT),
            CellStore(lines.sparkSession, target),
        ),
        target,
        buckets,
    )


def store_chat(chat: DataFrame, target: str, buckets: int = 1) -> WriteResult:
    """Overwrite the store at ``target`` with cells built from validated chat records."""
    store = CellStore(chat.sparkSession, target)
    return _publish(store, _stage_chat(chat, store, buckets), buckets)


def store_gifts(gifts: DataFrame, target: str, buckets: int = 1) -> WriteResult:
    """Overwrite the store at ``target`` with cells built from validated gift records."""
    return store_cells(gifts_to_cells(gifts, buckets), target, buckets)


def upsert_chat(
    lines: DataFrame, target: str, family: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Upsert chat lines into an existing store, using one column family per broadcast start or a fixed ``family``.

    New cells are staged in the store's sort order and then merged. On a key conflict, the cell with the
    later timestamp is kept in full and ties go to the incoming cell, so reloading files is idempotent.

    Returns the store's cells with an ``outcome`` column: ``inserted``, ``replaced`` or ``kept``. The
    comparison only runs if the result is used.
    """
    store = CellStore(lines.sparkSession, target)
    existing_df = store.read()
    buckets = store.buckets(buckets)
    purge(store)
    chat = quarantine_rejects(
        parse_log_materialized(lines, CHAT_FORMAT, for_cells=True),
        store,
        keep_earlier=True,
    )
    staged_version = _stage_chat(chat, store, buckets, family)
    value_struct = struct(*existing_df.drop(*CELL_KEY).columns)
    store.merge(staged_version, max_by(value_struct, struct("ts_ms", INCOMING_DIR)))
    return _with_outcomes(store.read(), existing_df, store.read(version=staged_version))


def resalt(cells: DataFrame, target: str, buckets: int) -> WriteResult:
    """Rewrite cells with a new bucket count to distribute writes and scans. ``target`` may be the source store."""
    return store_cells(resalt_cells(cells, buckets), target, buckets)


def _publish(
    store: CellStore, staged_version: TableVersion, buckets: int
) -> WriteResult:
    store.publish(staged_version, buckets=buckets)
    purge(store)
    return report_table_size(store, "cells")


def _stage_chat(
    chat: DataFrame, store: CellStore, buckets: int, family: str | None = None
) -> TableVersion:
    """Pack and sort cells in one shuffle, staging them in a new folder so data staged by earlier runs is never read."""
    return store.stage(with_cell_address(chat, buckets, family), aggregate_cell())


def _with_outcomes(
    merged_df: DataFrame, existing_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    joined_df = merged_df
    for ts_alias, cells in {"old_ms": existing_df, "new_ms": staged_df}.items():
        joined_df = joined_df.join(
            cells.select(*CELL_KEY, col("ts_ms").alias(ts_alias)),
            list(CELL_KEY),
            "left",
        )
    is_replaced = col("new_ms") >= col("old_ms")
    outcome = (
        when(isnull("old_ms"), "inserted")
        .when(is_replaced, "replaced")
        .otherwise("kept")
    )
    return joined_df.select(*existing_df.columns, outcome.alias("outcome"))
