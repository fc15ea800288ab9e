"""Tests that tiles cover each candidate pair exactly once and stay bounded regardless of bucket size."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa

from chatlake.llm.groups import rebatch_by_group
from chatlake.llm.linking import TILE_KEY, assign_tiles, iter_tiles
from tests.support import frame


def test_candidate_pairs_appear_once_in_bounded_tiles(spark):
    rng = Random(0)
    buckets = [rng.sample(range(150), 100) for _ in range(6)] + [
        rng.sample(range(400), 3) for _ in range(150)
    ]
    entries = [
        (node, bucket, 1 / 10) for bucket, nodes in enumerate(buckets) for node in nodes
    ]
    assignments = assign_tiles(
        frame(spark, "node bigint, bucket bigint, load double", entries)
    )
    (assignments,) = (
        assignments.orderBy(*TILE_KEY).toArrow().combine_chunks().to_batches()
    )

    nodes = assignments["node"].to_pylist()
    pair_counts = Counter()
    for left, right, pair_mask in iter_tiles(assignments):
        assert max(pair_mask.shape) <= 25
        pair_counts.update(
            frozenset([nodes[left[row]], nodes[right[column]]])
            for row, column in np.argwhere(pair_mask)
        )
    assert set(pair_counts.values()) == {1}
    assert set(pair_counts) >= {
        frozenset(pair) for nodes in buckets for pair in combinations(nodes, 2)
    }


def test_single_bucket_splits_into_enough_tiles_for_all_tasks(spark):
    single_bucket_df = spark.range(1000).selectExpr(
        "id AS node", "0L AS bucket", "0.0001D AS load"
    )
    tile_sizes = [
        row["count"]
        for row in assign_tiles(single_bucket_df).groupBy(*TILE_KEY).count().collect()
    ]
    assert len(tile_sizes) >= 8
    assert max(tile_sizes) < 600


def test_rebatch_keeps_each_group_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3], [4])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ] == [[1], [2, 2, 2], [3], [4]]
