"""Offload finished broadcasts from the cell stores to typed Parquet archives.

Each archive is an append-only Parquet directory with a sibling quarantine directory. Only missing rows
are appended, and cells are deleted from a store only after they are verified in the archive or the
quarantine. The job is therefore idempotent and safe to rerun after an interruption at any point.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, explode, expr, zeroifnull

from chatlake.analytics.cells import cells_to_amounts, cells_to_messages
from chatlake.analytics.records import tagged_union
from chatlake.jobs.common import purge
from chatlake.jobs.export import quarantine_path
from chatlake.operators.joins import lookup_join, materialize_with_size
from chatlake.schemas import CELL_KEY
from chatlake.sources.files import Folder
from chatlake.sources.logs import ValidationResult
from chatlake.sources.stores import CellStore


class _OffloadSpec(NamedTuple):
    """A source store, its archive path, its cell decoder, and the SQL expression summed over archived rows."""

    store: CellStore
    archive: str
    decode: Callable[[DataFrame], ValidationResult]
    measure: str


def offload_finished(
    spark: SparkSession,
    chat_store: str,
    gift_store: str,
    chat_archive: str,
    gift_archive: str,
    cutoff_ms: int,
) -> DataFrame:
    """Archive and delete the column families that have no cell at or after ``cutoff_ms`` in either store.

    Returns the archived, quarantined and remaining counts for each store and each family it originally
    contained. ``archived_total`` is the sum of gift amounts or message bytes.
    """
    specs = {
        "chat": _OffloadSpec(
            CellStore(spark, chat_store),
            str(chat_archive),
            cells_to_messages,
            "octet_length(chat_text)",
        ),
        "gift": _OffloadSpec(
            CellStore(spark, gift_store),
            str(gift_archive),
            cells_to_amounts,
            "balloon_num",
        ),
    }
    cells = tagged_union(
        "store", {name: spec.store.read() for name, spec in specs.items()}
    )
    finished = (F.max("ts_ms") < cutoff_ms).alias("finished")
    families, size = materialize_with_size(
        cells.groupBy("col_family").agg(collect_set("store").alias("in"), finished)
    )

    def filter_finished(df: DataFrame, how: str = "semi") -> DataFrame:
        return lookup_join(
            df, families.filter("finished"), ["col_family"], how, at_most=size
        ).select(*df.columns)

    archived = {name: _archive(spec, filter_finished) for name, spec in specs.items()}
    for store, *_ in specs.values():
        store.rewrite(
            store.days_of(filter_finished(store.read())),
            lambda df: filter_finished(df, "anti"),
        )
        purge(store)

    summaries = tagged_union(
        "store",
        {
            name: _summarize_offload(spec, archived[name])
            for name, spec in specs.items()
        },
    )
    store_families = families.select(
        explode("in").alias("store"), "col_family", "finished"
    )
    return store_families.join(summaries, ["store", "col_family"])


def _archive(
    spec: _OffloadSpec, filter_finished: Callable[[DataFrame], DataFrame]
) -> ValidationResult:
    """Archive finished families, verify that no cell is missing, and return their archived and quarantined rows."""
    finished_cells = filter_finished(spec.store.read()).select(
        *CELL_KEY, "ts_ms", "payload"
    )
    records, corrupt_cells = spec.decode(finished_cells)
    archived = ValidationResult(
        _append_missing_rows(
            records.withColumnRenamed("user_id", "qualifier"),
            spec.archive,
            filter_finished,
        ),
        _append_missing_rows(
            corrupt_cells, quarantine_path(spec.archive), filter_finished
        ),
    )
    archived_keys = archived.accepted.select(*CELL_KEY, "ts_ms").union(
        archived.rejected.select(*CELL_KEY, "ts_ms")
    )
    if (
        missing := finished_cells.select(*archived_keys.columns)
        .join(archived_keys, archived_keys.columns, "anti")
        .first()
    ):
        raise RuntimeError(
            f"{spec.archive} lacks the cell {tuple(missing)}; nothing was removed"
        )
    return archived


def _append_missing_rows(
    df: DataFrame, folder: str, filter_finished: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    spark = df.sparkSession

    def read_archived() -> DataFrame:
        return filter_finished(spark.read.schema(df.schema).parquet(folder))

    missing = (
        df.join(read_archived(), df.columns, "anti")
        if Folder(spark, folder).names("*.parquet")
        else df
    )
    missing.sortWithinPartitions(*CELL_KEY).write.mode("append").parquet(
        folder, compression="gzip"
    )
    if not df.join(read_archived(), df.columns, "anti").isEmpty():
        raise RuntimeError(
            f"{folder} does not hold all that was written to it; nothing was removed"
        )
    return read_archived()


def _summarize_offload(spec: _OffloadSpec, archived: ValidationResult) -> DataFrame:
    rows_by_location = {
        "archived_rows": archived.accepted.select(
            "col_family", expr(spec.measure).alias("value")
        ),
        "quarantined_cells": archived.rejected.select("col_family"),
        "cells_left": spec.store.read().select("col_family"),
    }
    counts = (
        count_if(col("place") == location).alias(location)
        for location in rows_by_location
    )
    total = zeroifnull(F.sum("value")).alias("archived_total")
    return (
        tagged_union("place", rows_by_location)
        .groupBy("col_family")
        .agg(*counts, total)
    )
