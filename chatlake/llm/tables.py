"""Helpers for intermediate tables, keys and joins shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, substring, unhex

from chatlake.sources.files import write_parquet
from chatlake.sources.scratch import new_scratch_path, scratch_scope

_INPUT_PREFIX = "given:"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame by writing it to the shared scratch directory and reading it back.

    Upstream shuffle files are no longer needed, so they are cleaned up unless the session config disables it.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "rows")
    is_cleanup_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if is_cleanup_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        write_parquet(rows, path, compression="zstd")
    finally:
        if is_cleanup_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
    return spark.read.schema(rows.schema).parquet(path)


def stores_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and delete its intermediate scratch tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(rows.sparkSession, "rows")
        with scratch_scope(rows.sparkSession):
            return store(step(rows, *args, **kwargs), path)

    return wrapper


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over the same keys, which may be skewed.

    Adaptive query execution cannot split a skewed join directly on top of an aggregation. Once materialized,
    the aggregate is broadcast if its files are small; otherwise a hot key's rows are split across tasks.
    """
    return rows.join(store(agg_df), list(join_keys), how)


def prefix_input_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Prefix the input columns to avoid name collisions, and add the working columns.

    Unlike struct fields, unused prefixed columns are pruned before any shuffle.
    """
    prefixed_columns = (
        _quoted_column(name).alias(_INPUT_PREFIX + name) for name in rows.columns
    )
    return rows.select(
        *prefixed_columns,
        *(value.alias(name) for name, value in working_columns.items()),
    )


def input_column(name: str) -> Column:
    """Reference a column renamed by :func:`prefix_input_columns` using its original name."""
    return _quoted_column(_INPUT_PREFIX + name)


def restore_input_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`prefix_input_columns` and add the result columns, replacing input columns of the same name."""
    rows = (
        rows.withColumns(
            {_INPUT_PREFIX + name: value for name, value in results.items()}
        )
        if results
        else rows
    )
    names = [
        name.removeprefix(_INPUT_PREFIX)
        for name in rows.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    return rows.select(*(input_column(name).alias(name) for name in names))


def text_digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 digest. Null is hashed as the empty string."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def _quoted_column(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
