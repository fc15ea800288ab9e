"""Delete cells and index entries from the stores, by retention cutoff or erasure request.

Only the affected day partitions are rewritten. Superseded directories are deleted if this run wrote
them. Directories from earlier runs keep the deleted data on disk until their owner removes them.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, isnull, xxhash64

from chatlake.analytics.records import tagged_union
from chatlake.jobs.common import logger, purge
from chatlake.jobs.indexing import open_complete_index
from chatlake.operators.joins import lookup_join, materialize_with_size, measure
from chatlake.sources.scratch import materialize
from chatlake.sources.stores import CellStore
from chatlake.sources.table import Table


def expire_cells(
    spark: SparkSession, stores: Mapping[str, str], cutoff_ms: int
) -> DataFrame:
    """Delete cells older than ``cutoff_ms`` from the given stores, dropping any column family left empty.

    Returns per-family statistics comparing each store before and after the deletion.
    """
    return tagged_union(
        "store",
        {
            name: _expire(CellStore(spark, root), cutoff_ms)
            for name, root in stores.items()
        },
    )


def _expire(store: CellStore, cutoff_ms: int) -> DataFrame:
    expired = store.read().filter(col("ts_ms") < cutoff_ms)
    store.rewrite(
        store.days_of(expired), lambda cells: cells.filter(col("ts_ms") >= cutoff_ms)
    )
    retained = store.read().select("col_family", col("ts_ms").alias("kept_ms"))
    family_stats = materialize(
        retained.unionByName(expired.select("col_family"), allowMissingColumns=True)
        .groupBy("col_family")
        .agg(
            count_if(isnull("kept_ms")).alias("expired_count"),
            count("kept_ms").alias("kept_count"),
            F.min("kept_ms").alias("oldest_kept_ms"),
            (count("kept_ms") == 0).alias("dropped"),
        )
    )
    purge(store)
    return family_stats


def erase_users(
    requests: DataFrame, index: str, chat_store: str, gift_store: str, record: str
) -> DataFrame:
    """Delete all cells and index entries of users who ever used a requested nickname.

    The affected user ids and their row counts are first written to the audit table ``record``, which
    is also returned. They cannot be recovered from the index once deletion starts, so a run with an
    existing audit table resumes that erasure. Raises ``ValueError`` if it was written for different requests.
    """
    spark = requests.sparkSession
    index_target = _ErasureTarget(open_complete_index(spark, index), "user_id")
    targets = {
        "entry_count": index_target,
        "chat_cell_count": _ErasureTarget(CellStore(spark, chat_store), "qualifier"),
        "gift_cell_count": _ErasureTarget(CellStore(spark, gift_store), "qualifier"),
    }
    audit_table = Table(spark, record)
    fingerprint = _fingerprint(requests)
    if audit_table.exists():
        if audit_table.version().properties.get("requests") != fingerprint:
            raise ValueError(
                f"{record} records the erasure of other requests; give a new record"
            )
        logger.info("finishing the erasure recorded in %s", record)
    else:
        matches = lookup_join(
            index_target.table.read().select("user_nick", "user_id"),
            requests,
            ["user_nick"],
            "semi",
        )
        audit_table.overwrite(
            _count_rows(matches.select("user_id").distinct(), targets),
            requests=fingerprint,
        )

    users = audit_table.read().select("user_id")
    size = measure(users)
    for target in targets.values():
        target.erase(users, size)
    return audit_table.read()


class _ErasureTarget(NamedTuple):
    """A table containing user data, and the name of its user id column."""

    table: Table
    owner: str

    def rows_of(self, users: DataFrame, size: int) -> DataFrame:
        """Return the ``user_id`` and ``day`` of each row that belongs to one of the given users."""
        user_days = (
            self.table.read().select(self.owner, self.table.day).toDF("user_id", "day")
        )
        return lookup_join(user_days, users, ["user_id"], "semi", at_most=size)

    def erase(self, users: DataFrame, size: int) -> None:
        affected_days = {
            day
            for (day,) in self.rows_of(users, size).select("day").distinct().collect()
        }
        self.table.rewrite(
            affected_days,
            lambda df: lookup_join(
                df, users.toDF(self.owner), [self.owner], "anti", size
            ),
        )
        purge(self.table)


def _fingerprint(requests: DataFrame) -> list[int]:
    """Return an order-independent fingerprint of the distinct requested nicknames."""
    nicks = requests.select("user_nick").dropna().distinct()
    return list(nicks.agg(count("*"), bit_xor(xxhash64("user_nick"))).first())


def _count_rows(users: DataFrame, targets: Mapping[str, _ErasureTarget]) -> DataFrame:
    """Count each user's rows in each target table, with one column per key in ``targets``."""
    users, size = materialize_with_size(users)
    user_rows = tagged_union(
        "holding",
        {name: target.rows_of(users, size) for name, target in targets.items()},
    )
    return user_rows.groupBy("user_id").agg(
        *(count_if(col("holding") == name).alias(name) for name in targets)
    )
