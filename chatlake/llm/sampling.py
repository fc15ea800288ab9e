"""Deterministic sampling and holdout splits for model training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from chatlake.llm.tables import store
from chatlake.operators.ranking import top_k


def held_out(id_col: str = "doc_id") -> Column:
    """Return true for the third of ids held out for model evaluation. Null ids are never held out."""
    return (crc32(col(id_col).cast("string")) % 3).eqNullSafe(1)


def sample_texts(df: DataFrame, limit: int, by: str | None = None) -> DataFrame:
    """Sample up to ``limit`` rows with distinct texts, overall or per ``by`` group, adding their hash as ``draw``.

    Selection depends only on the texts, and duplicates do not make a text more likely to be sampled.
    Only hashes are ranked. The caller must bound the number of groups, which determines the broadcast size.
    """
    keys = ["draw", by] if by else ["draw"]
    hashed_df = df.withColumn("draw", xxhash64("text", *keys[1:]))
    distinct_keys = hashed_df.select(*keys).distinct()
    sampled_keys = (
        top_k(distinct_keys, [by], ["draw"], limit, "rank")
        if by
        else distinct_keys.orderBy("draw").limit(limit)
    )
    matched_df = hashed_df.join(
        broadcast(store(sampled_keys.select(*keys))), keys, "semi"
    )
    return matched_df.groupBy(*keys).agg(
        *(F.min(name).alias(name) for name in hashed_df.drop(*keys).columns)
    )


def collect_sample(df: DataFrame) -> pa.Table:
    """Collect rows derived from :func:`sample_texts` to the driver, in an order independent of partitioning."""
    return df.toArrow().sort_by("draw")
