"""Per-group and global ranking and row numbering."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from chatlake.operators.ordered import build_ordered_groups, position
from chatlake.sources.scratch import materialize

# monotonically_increasing_id stores the per-partition row index in its low bits and the partition ID above them.
_ROW_BITS = 33


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a one-based rank in ``rank_col``.

    Spark applies the limit in every map task before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so no task receives an entire hot group.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add consecutive, zero-based global row numbers without moving the data to a single partition.

    The data is range-partitioned, sorted, numbered per partition and materialized. Only the row count
    of each shuffle partition is collected to the driver, to compute the partition offsets.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(index_col, monotonically_increasing_id())
    )
    partition_id = shiftright(index_col, _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    return indexed_df.withColumn(
        index_col, lit(list(offsets))[partition_id] + col(index_col) % 2**_ROW_BITS
    )


def zip_by_position(
    keys: Sequence[str], index_col: str, *tables: tuple[DataFrame, Sequence[str]]
) -> DataFrame:
    """Join ``(df, order_by)`` inputs on ``keys`` and row number, truncating each key to its shortest input."""
    joined, *others = (
        build_ordered_groups(df, keys, order_by).add(**{index_col: position()}).rows()
        for df, order_by in tables
    )
    for other in others:
        joined = joined.join(other, [*keys, index_col])
    return joined
