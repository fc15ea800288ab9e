"""Equi-joins that broadcast tables after a size check and otherwise salt hot keys to mitigate skew."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    try_divide,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from chatlake.functions.columns import all_not_null
from chatlake.session import get_broadcast_threshold, get_shuffle_partitions, task_rows
from chatlake.sources.scratch import materialize

# A key outside the top 4096 has at most 1/4096 of the rows, which adaptive query execution can balance.
MAX_HOT_KEYS = 4096

_SAMPLES_PER_TASK = 32
_SALTS_PER_TASK = 4
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 12


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes when broadcast."""

    def estimate_payload_bytes(field: StructField) -> Column:
        if isinstance(field.dataType, StringType | BinaryType):
            return zeroifnull(octet_length(field.name))
        if isinstance(field.dataType, AtomicType):
            return lit(0)
        return zeroifnull(octet_length(to_json(field.name)))

    fixed_bytes = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(rows.schema)).cast(
        "bigint"
    )
    return sum(map(estimate_payload_bytes, rows.schema), fixed_bytes)


def estimate_total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression summing :func:`estimate_row_bytes`. It is 0 only for empty input."""
    return coalesce(F.sum(estimate_row_bytes(rows)), lit(0))


def measure(rows: DataFrame) -> int:
    """Evaluate :func:`estimate_total_bytes` for the DataFrame."""
    return rows.agg(estimate_total_bytes(rows)).first()[0]


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its size from :func:`estimate_total_bytes`."""
    materialized = materialize(rows)
    return materialized, measure(materialized)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``keys`` using an inner, left, semi or anti join.

    The lookup table's size is estimated first, unless the upper bound ``at_most`` (in bytes) is
    already within the broadcast threshold. A small lookup is broadcast, so ``rows`` is not shuffled.
    Otherwise the hot keys of ``rows`` are salted and the matching lookup rows are replicated per salt.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = list(keys)
    is_filtering_join = how in ("semi", "anti")
    if is_filtering_join:
        lookup = lookup.select(*keys)
    if _is_broadcastable(lookup, at_most):
        return rows.join(broadcast(lookup), keys, how)
    return _salted_join(
        rows, lookup.distinct() if is_filtering_join else lookup, keys, how
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize ``lookup`` and add a broadcast hint if it fits the threshold, or a sort-merge hint otherwise."""
    materialized = materialize(lookup)
    return (
        broadcast(materialized)
        if _is_broadcastable(materialized, None)
        else materialized.hint("merge")
    )


def many_to_many_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two materialized tables whose join keys may be heavily skewed on both sides.

    A key whose output exceeds the target rows per task is split into a grid of tiles.
    """
    spark, keys = left.sparkSession, list(keys)
    tagged_keys = left.select(*keys, lit(True).alias("_left")).unionByName(
        right.select(*keys, lit(False).alias("_left"))
    )
    count_exprs = count_if("_left").alias("_row"), count_if(~col("_left")).alias(
        "_column"
    )
    key_counts = (
        tagged_keys.filter(all_not_null(*keys)).groupBy(*keys).agg(*count_exprs)
    )
    max_tiles_per_axis = lit(get_shuffle_partitions(spark) * _SALTS_PER_TASK)
    tiles_per_axis = {
        axis: least(ceil(col(axis) / tile_rows(spark)), max_tiles_per_axis)
        for axis in ("_row", "_column")
    }
    hot_keys = key_counts.filter(
        col("_row") > try_divide(lit(task_rows(spark)), "_column")
    )
    grids, grids_bytes = materialize_with_size(hot_keys.withColumns(tiles_per_axis))
    if not grids_bytes:
        return left.join(right, keys)

    def assign_tiles(
        rows: DataFrame, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        tiled = lookup_join(rows, grids, keys, "left", at_most=grids_bytes).fillna(
            1, list(tiles_per_axis)
        )
        tiled = tiled.withColumn(
            hash_axis, pmod(xxhash64(*rows.columns), col(hash_axis))
        )
        return tiled.withColumn(
            replication_axis, explode(sequence(lit(0), col(replication_axis) - 1))
        )

    return tiled_join(
        assign_tiles(left, "_row", "_column"),
        assign_tiles(right, "_column", "_row"),
        [*keys, *tiles_per_axis],
    ).drop(*tiles_per_axis)


def tile_rows(spark: SparkSession) -> int:
    """Return the row count per side of a tile, chosen so that its join output fits the target rows per task."""
    return isqrt(task_rows(spark))


def tiled_join(
    left: DataFrame, right: DataFrame, tile_keys: Sequence[str]
) -> DataFrame:
    """Sort-merge join both sides on ``tile_keys`` across all shuffle partitions.

    The output is far larger than the inputs. Without an explicit repartition, Spark would size the
    join by its input and run it on only a few tasks.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    return left.repartition(num_partitions, *tile_keys).join(
        right.repartition(num_partitions, *tile_keys).hint("merge"), list(tile_keys)
    )


def _is_broadcastable(lookup: DataFrame, at_most: int | None) -> bool:
    threshold = get_broadcast_threshold(lookup.sparkSession)
    return threshold >= 0 and (
        (at_most is not None and at_most <= threshold) or measure(lookup) <= threshold
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    hot_keys = broadcast(_find_hot_keys(rows, keys))
    num_salts = coalesce("_salts", lit(1))
    # Derive the salt from the row's content so that it is deterministic across task retries.
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(F.hash(*rows.columns), num_salts)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Use a sample to find keys that exceed the target rows per task, with each key's salt count in ``_salts``."""
    spark = rows.sparkSession
    samples_per_task = min(_SAMPLES_PER_TASK, task_rows(spark))
    sample_counts = (
        rows.select(*keys)
        .sample(samples_per_task / task_rows(spark), seed=0)
        .groupBy(*keys)
        .count()
    )
    hot_keys = (
        sample_counts.filter(col("count") > samples_per_task)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    num_tasks = least(
        col("count") / samples_per_task, lit(get_shuffle_partitions(spark))
    )
    return materialize(
        hot_keys.select(
            *keys, (num_tasks * _SALTS_PER_TASK).cast("int").alias("_salts")
        )
    )
