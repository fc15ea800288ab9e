"""Exact overlaps between sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from chatlake.operators.joins import (
    lookup_join,
    materialize_with_size,
    tile_rows,
    tiled_join,
)
from chatlake.sources.scratch import materialize


def find_overlapping_sets(memberships: DataFrame) -> DataFrame:
    """Find pairs of sets that share at least two members, given ``(set_id, member)`` rows.

    Returns ``set_a < set_b``, their ``size_a`` and ``size_b``, and the ``shared`` count.

    A member of nearly every set, such as a bot, would cause a near cross join. To avoid this, each
    set's most frequent member is excluded from candidate generation (prefix filtering; Chaudhuri,
    Ganti and Kaushik, 2006). Two sets with two common members still match on the less frequent one.
    Of a pair's excluded members, only the less frequent can be shared, which one lookup checks.
    """
    memberships, membership_count = materialize_with_size(
        memberships.select("set_id", "member").distinct()
    )
    frequencies = memberships.groupBy("member").agg(count("*").alias("spread"))
    with_frequency = materialize(
        lookup_join(memberships, frequencies, ["member"], at_most=membership_count)
    )
    set_stats, set_count = materialize_with_size(
        with_frequency.groupBy("set_id").agg(
            count("*").alias("size"), F.max(struct("spread", "member")).alias("held")
        )
    )
    shared_members = with_frequency.filter(col("spread") > 1)
    prefix_members = lookup_join(
        shared_members, set_stats, ["set_id"], at_most=set_count
    ).filter("member != held.member")

    pairs = materialize(
        _generate_set_pairs(prefix_members.select("set_id", "member", "spread"))
        .groupBy("set_a", "set_b")
        .count()
    )
    for side in "ab":
        side_stats = set_stats.toDF(f"set_{side}", f"size_{side}", f"held_{side}")
        pairs = lookup_join(pairs, side_stats, [f"set_{side}"], at_most=set_count)
    lookup_set_id = when(col("held_a") <= col("held_b"), col("set_b")).otherwise(
        col("set_a")
    )
    pairs = pairs.withColumns(
        {"member": least("held_a", "held_b")["member"], "set_id": lookup_set_id}
    )
    shared_count = col("count") + col("spread").isNotNull().cast("int")
    return (
        pairs.join(shared_members, ["set_id", "member"], "left")
        .select("set_a", "set_b", "size_a", "size_b", shared_count.alias("shared"))
        .filter(col("shared") >= 2)
    )


def _generate_set_pairs(prefix_members: DataFrame) -> DataFrame:
    """Emit one ``set_a < set_b`` row per shared prefix member, tiling the self-join for frequent members."""
    num_blocks = ceil(col("spread") / tile_rows(prefix_members.sparkSession))
    block_id = pmod(xxhash64("set_id"), num_blocks)
    all_block_ids = explode(sequence(lit(0), num_blocks - 1))

    def build_join_side(set_col: str, tile_row: Column, tile_col: Column) -> DataFrame:
        return prefix_members.select(
            "member",
            col("set_id").alias(set_col),
            tile_row.alias("row"),
            tile_col.alias("column"),
        )

    left = build_join_side("set_a", block_id, all_block_ids)
    right = build_join_side("set_b", all_block_ids, block_id)
    return tiled_join(left, right, ["member", "row", "column"]).filter(
        col("set_a") < col("set_b")
    )
