"""Migrate cells from a fixed column family to the per-broadcast families used by lookups and exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from chatlake.analytics.records import tagged_union
from chatlake.functions.columns import content_id
from chatlake.functions.keys import key_broadcaster
from chatlake.jobs.common import purge
from chatlake.operators.joins import lookup_join, materialize_with_size
from chatlake.operators.temporal import as_of_join
from chatlake.schemas import CELL_KEY
from chatlake.sources.scratch import materialize
from chatlake.sources.stores import CellStore

_START_TIME_PATTERN = r"\A[1-9][0-9]{0,17}\z"


def migrate_family(
    spark: SparkSession, stores: Mapping[str, str], family: str
) -> DataFrame:
    """Move each cell in ``family`` to its broadcaster's latest broadcast as of the cell's timestamp.

    Broadcast start times are derived from the column families of all given stores. Each store is updated
    atomically, and only the affected day partitions are rewritten.

    Returns all cells with an ``outcome`` column: ``moved``, ``unplaced`` (no matching broadcast),
    ``blocked`` (the target cell key already exists) or ``kept`` (the cell is in another family).
    """
    cell_stores = {name: CellStore(spark, root) for name, root in stores.items()}
    cells = tagged_union(
        "store",
        {name: store.read().select(*CELL_KEY) for name, store in cell_stores.items()},
    )
    broadcast_cells = cells.filter(
        col("col_family").rlike(_START_TIME_PATTERN) & (col("col_family") != family)
    )
    start_times = broadcast_cells.select(
        key_broadcaster("row_key").alias("bj_id"), col("col_family").alias("target")
    )
    start_times = materialize(
        start_times.dropna()
        .distinct()
        .withColumn("start_ms", col("target").cast("bigint"))
    )
    return tagged_union(
        "store",
        {
            name: _migrate(store, family, start_times)
            for name, store in cell_stores.items()
        },
    )


def _migrate(store: CellStore, family: str, start_times: DataFrame) -> DataFrame:
    plan, size = materialize_with_size(_plan_migration(store, family, start_times))

    def remap_family(cells: DataFrame) -> DataFrame:
        return cells.withColumn("col_family", coalesce("target", "col_family")).drop(
            "target"
        )

    moves = plan.filter(isnotnull("target"))
    affected_days = store.days_of(moves.drop("target").unionByName(remap_family(moves)))
    store.rewrite(
        affected_days,
        lambda cells: remap_family(
            lookup_join(cells, moves, CELL_KEY, "left", at_most=size)
        ),
    )
    purge(store)
    cells = lookup_join(
        store.read(), remap_family(plan), CELL_KEY, "left", at_most=size
    ).fillna("kept", "outcome")
    return cells.select(
        "row_key", "col_family", "qualifier", "ts_ms", "payload", "outcome"
    )


def _plan_migration(store: CellStore, family: str, start_times: DataFrame) -> DataFrame:
    """Return the key and ``outcome`` of each cell in the family, plus its ``target`` family if it moves."""
    cell_id = content_id("row_key", "qualifier").alias("cell_id")
    cells = store.read_family(family).select(
        *CELL_KEY, "ts_ms", cell_id, key_broadcaster("row_key").alias("bj_id")
    )
    candidates = as_of_join(
        cells, start_times, ["bj_id"], ("ts_ms", "cell_id"), ("start_ms", "target")
    )
    candidates, size = materialize_with_size(candidates.select(*CELL_KEY, "target"))

    join_keys = ["target", "row_key", "qualifier"]
    conflicts = lookup_join(
        store.read().select(*CELL_KEY).toDF(*join_keys),
        candidates,
        join_keys,
        "semi",
        at_most=size,
    )
    flagged = candidates.join(
        conflicts.withColumn("taken", lit(True)), join_keys, "left"
    )
    outcome = (
        when(isnull("target"), "unplaced")
        .when(col("taken"), "blocked")
        .otherwise("moved")
    )
    target = when(isnull("taken"), col("target"))
    return flagged.select(*CELL_KEY, outcome.alias("outcome"), target.alias("target"))
