"""Link items that share a hash bucket, without materializing each bucket's candidate pairs.

Items that share a bucket are assigned to a *tile*: two blocks of bounded size that one task compares
as a matrix. Similar items share many buckets, but each pair is compared in at most one tile, so links
can be counted locally. A tile emits a row per linked item with its link count and one edge that keeps
its component connected. A very large cluster of near-duplicates is split across many tiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chatlake.llm.groups import group_bounds
from chatlake.llm.tables import join_aggregate, store
from chatlake.session import get_shuffle_partitions

BLOCK_ROWS = 2048
TILE_KEY = ["left_home", "left_block", "right_home", "right_block"]
LINK_SCHEMA = "node bigint, n_links bigint, root bigint"

_MIN_BLOCK_ROWS = 32
_LEFT, _BOTH, _RIGHT = -1, 0, 1


class Tile(NamedTuple):
    """The batch row indices on each side of a tile, and a boolean mask of the selected pairs."""

    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray

    def narrowed(self, mask: np.ndarray) -> Tile:
        """Return a tile with only the pairs also set in ``mask``, dropping rows that have no pairs left."""
        pairs = self.pairs & mask
        left_mask = pairs.any(axis=1)
        right_mask = pairs.any(axis=0)
        return Tile(
            self.left[left_mask],
            self.right[right_mask],
            pairs[left_mask][:, right_mask],
        )


def assign_tiles(entries_df: DataFrame) -> DataFrame:
    """Convert ``(node, bucket, load)`` rows into tile assignments: a ``node``, its tile key and its ``side``.

    ``load`` is the fraction of a block that the node occupies. Each node is assigned a large nearby bucket
    as its ``home``, which groups a cluster under one key without transitively merging clusters. For each
    pair of home buckets, only the nodes that share a bucket with the other group are compared.
    """
    bucket_sizes_df = entries_df.groupBy("bucket").count().filter("count > 1")
    members_df = _assign_largest_bucket(
        entries_df,
        bucket_sizes_df.select("bucket", struct("count", "bucket").alias("home")),
    )
    members_df = _assign_largest_bucket(
        members_df.drop("home"),
        members_df.groupBy("bucket").agg(F.max("home").alias("home")),
    )
    members_df = members_df.withColumn("home", col("home.bucket"))

    bucket_homes_df = members_df.select("bucket", col("home").alias("other")).distinct()
    pair_key = {
        "left_home": least("home", "other"),
        "right_home": greatest("home", "other"),
    }
    candidates_df = join_aggregate(members_df, bucket_homes_df, ["bucket"]).withColumns(
        pair_key
    )
    candidates_df = store(
        candidates_df.select(
            "node", "load", *pair_key, (col("home") <= col("other")).alias("host")
        ).distinct()
    )
    return _split_into_blocks(candidates_df)


def _assign_largest_bucket(
    entries_df: DataFrame, candidate_homes_df: DataFrame
) -> DataFrame:
    joined_df = join_aggregate(entries_df, candidate_homes_df, ["bucket"])
    return store(
        joined_df.withColumn("home", F.max("home").over(Window.partitionBy("node")))
    )


def _block_counts(candidates_df: DataFrame) -> DataFrame:
    """Compute the block count for each side of a home bucket pair, capping each tile at one task's share of all pairs."""

    def side_size(on_side: Column) -> Column:
        return struct(
            count_if(on_side).alias("nodes"),
            F.sum(when(on_side, col("load"))).alias("load"),
        )

    size_aggs = side_size(col("host")).alias("hosts"), side_size(~col("host")).alias(
        "guests"
    )
    home_pairs_df = store(
        candidates_df.groupBy("left_home", "right_home").agg(*size_aggs)
    )
    pairs_per_node = when(col("guests.nodes") > 0, col("guests.nodes")).otherwise(
        col("hosts.nodes") / 2
    )
    (total_pairs,) = home_pairs_df.agg(
        zeroifnull(F.sum(col("hosts.nodes") * pairs_per_node))
    ).first()
    rows_per_block = max(
        sqrt(total_pairs / get_shuffle_partitions(candidates_df.sparkSession)),
        _MIN_BLOCK_ROWS,
    )

    def count_blocks(side: Column) -> Column:
        return ceil(greatest(side["load"], side["nodes"] / rows_per_block))

    right_size = when(col("guests.nodes") > 0, col("guests")).otherwise(col("hosts"))
    return home_pairs_df.withColumns(
        {
            "left_blocks": count_blocks(col("hosts")),
            "right_blocks": count_blocks(right_size),
        }
    )


def _split_into_blocks(candidates_df: DataFrame) -> DataFrame:
    in_left_home = col("host")
    is_self_pair = col("left_home") == col("right_home")
    left_blocks = col("left_blocks")
    right_blocks = col("right_blocks")
    node_block = pmod(
        xxhash64("node"), when(in_left_home, left_blocks).otherwise(right_blocks)
    )
    opposite_blocks = sequence(
        lit(0), when(in_left_home, right_blocks).otherwise(left_blocks) - 1
    )
    assignments_df = candidates_df.join(
        _block_counts(candidates_df), ["left_home", "right_home"]
    ).withColumn("faced", explode(opposite_blocks))
    opposite_block = col("faced")
    on_left = when(is_self_pair, node_block <= opposite_block).otherwise(in_left_home)
    return assignments_df.select(
        "node",
        "left_home",
        when(on_left, node_block).otherwise(opposite_block).alias("left_block"),
        "right_home",
        when(on_left, opposite_block).otherwise(node_block).alias("right_block"),
        when(is_self_pair & (node_block == opposite_block), _BOTH)
        .when(on_left, _LEFT)
        .otherwise(_RIGHT)
        .alias("side"),
    )


def iter_tiles(batch: pa.RecordBatch) -> Iterator[Tile]:
    """Yield the tiles in a batch of complete tiles, each selecting every pair of distinct nodes once."""
    sides = batch["side"].to_numpy()
    for start, stop in pairwise(group_bounds(batch, TILE_KEY)):
        rows = np.arange(start, stop)
        tile_sides = sides[start:stop]
        left = rows[tile_sides != _RIGHT]
        right = rows[tile_sides != _LEFT]
        pairs = (
            left[:, None] < right
            if tile_sides[0] == _BOTH
            else np.ones((len(left), len(right)), bool)
        )
        if pairs.any():
            yield Tile(left, right, pairs)


def summarize_links(batch: pa.RecordBatch, tiles: Iterable[Tile]) -> pa.RecordBatch:
    """Aggregate tiles of linked pairs into :data:`LINK_SCHEMA` rows, weighting each link by the other node's ``copies``."""
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    summaries = [np.empty((3, 0), np.int64)]
    for left, right, adjacency in tiles:
        left_roots, right_roots = _component_roots(adjacency | (left[:, None] == right))
        summaries.append(
            np.stack([nodes[left], adjacency @ copies[right], nodes[left[left_roots]]])
        )
        summaries.append(
            np.stack(
                [
                    nodes[right],
                    np.einsum("i,ij", copies[left], adjacency),
                    nodes[left[right_roots]],
                ]
            )
        )
    return pa.record_batch(
        list(np.concatenate(summaries, axis=1)), names=["node", "n_links", "root"]
    )


def _component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite adjacency matrix with the lowest row index in its connected component."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in range(len(adjacency)):
        frontier = [root] if row_roots[root] < 0 else []
        while len(frontier):
            row_roots[frontier] = root
            new_columns = adjacency[frontier].any(axis=0) & (column_roots < 0)
            column_roots[new_columns] = root
            unvisited = np.flatnonzero(row_roots < 0)
            frontier = unvisited[adjacency[np.ix_(unvisited, new_columns)].any(axis=1)]
    return row_roots, column_roots
