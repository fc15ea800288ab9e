"""Single-pass frequent-item estimation in bounded memory."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
)

from chatlake.sources.scratch import materialize

# A sketch tracking n items has a per-item count error below 6 / n of its input size, even for items it omits.
_SKETCH_ERROR = 6
_MERGING_TASKS = 256


def find_frequent_items(
    items: DataFrame, min_support: float, error: float
) -> DataFrame:
    """Find values of a single-column DataFrame with a relative frequency of at least ``min_support``.

    Returns ``(item, count, total)``. There are no false negatives, and no item below
    ``min_support - 2 * error`` is reported. ``count`` is off by at most ``error * total``, and
    ``total`` is exact. Each task keeps a frequent-items sketch, so the long tail is never shuffled,
    and the sketches are merged in parallel.
    """
    if not 0 < 2 * error < min_support:
        raise ValueError("the error must be positive and less than half the share")
    max_items_tracked = lit(ceil(_SKETCH_ERROR / error))
    sketches = materialize(
        items.toDF("item")
        .filter(isnotnull("item"))
        .withColumn("merger", spark_partition_id() % _MERGING_TASKS)
        .groupBy("merger")
        .agg(
            call_function(
                "approx_top_k", "item", max_items_tracked, max_items_tracked
            ).alias("found"),
            count("*").alias("seen"),
        )
    )
    (total,) = sketches.agg(F.sum("seen")).first()
    return (
        sketches.select(inline("found"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"), lit(total).cast("bigint").alias("total"))
        .filter(col("count") >= col("total") * (min_support - error))
    )
