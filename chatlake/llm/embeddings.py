"""Detect near-duplicate embeddings using locality-sensitive hashing on E8 lattices.

Identical vectors are counted and deduplicated first. Each vector is indexed in its home cell of every hash
table and probes the nearest neighbouring cells. Index entries hold a compact sketch instead of the vector,
which is used to filter out chance collisions. The remaining candidates are verified by exact cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import acos, ceil, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, isnotnull, lit

from chatlake.functions.columns import evaluate_once
from chatlake.llm.arrays import lengths_to_offsets, parent_indices
from chatlake.llm.classes import (
    deduplicate_by_digest,
    cluster_linked_items,
    with_clusters,
)
from chatlake.llm.groups import map_groups
from chatlake.llm.lattice import LatticeIndex
from chatlake.llm.linking import (
    BLOCK_ROWS,
    LINK_SCHEMA,
    TILE_KEY,
    Tile,
    assign_tiles,
    summarize_links,
    iter_tiles,
)
from chatlake.llm.tables import join_aggregate, store, stores_only_result

_SKETCH_COLUMNS = [f"signs_{word}" for word in range(4)]
_SKETCH_BITS = 64 * len(_SKETCH_COLUMNS)
# At the threshold, a pair's Hamming distance exceeds its mean by this many standard deviations with probability < 1e-5.
_SKETCH_DEVIATIONS = 4.6


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster rows ``(vec_id, embedding)`` by linking pairs with float64 cosine similarity of at least ``threshold``.

    Adds ``n_links``, the number of other rows linked directly; ``class_id``, the minimum ``vec_id`` in the
    cluster; and ``kept``, which flags that row. There are no false positives. A true link is found with probability
    about ``recall`` at the threshold, and higher above it. Each task compares blocks of up to ``block_rows`` rows.

    Returns one row per input row. Vectors that are null, empty or zero, or have a null or non-finite component,
    are never linked, nor are vectors of different dimensions. Null ids sort last, and ties between different
    vectors are broken by digest. Rows with the same id and vector are linked and share the same ``kept`` value.
    Empty input yields empty output. Input columns are preserved unless one of the three output columns overwrites them.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall lie between 0 and 1")
    digest = _digest(col("embedding"))
    hashed = vectors.select(
        col("vec_id").cast("bigint").alias("id"),
        evaluate_once(digest).alias("digest"),
        "embedding",
    )
    clusters = _find_clusters(
        hashed.filter(isnotnull("digest")), threshold, recall, block_rows
    )
    return with_clusters(vectors, "vec_id", digest, clusters)


@stores_only_result
def _find_clusters(
    vectors: DataFrame, threshold: float, recall: float, block_rows: int
) -> DataFrame:
    items = deduplicate_by_digest(vectors, "embedding")
    index = LatticeIndex.for_search(items.count(), threshold, recall)
    entries = _filter_by_sketch(items, index, threshold, block_rows)
    tile_rows = assign_tiles(entries.withColumn("load", lit(1 / block_rows)))

    tile_rows = tile_rows.join(items.select("node", "copies", "embedding"), "node")
    return cluster_linked_items(
        items,
        map_groups(
            tile_rows,
            TILE_KEY,
            partial(_verify_pairs, threshold=threshold),
            LINK_SCHEMA,
        ),
    )


def _flatten_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened float64 components, with nulls as NaN, and the length of each vector."""
    values = embeddings.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return values, pc.list_value_length(embeddings).fill_null(0).to_numpy()


def _digest(embedding: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if it is null, empty, zero or non-finite."""

    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        values, lengths = _flatten_embeddings(embeddings)
        row_indices = parent_indices(lengths)
        offsets = lengths_to_offsets(lengths)
        is_valid = np.zeros(len(lengths), bool)
        is_valid[row_indices[values != 0]] = True
        is_valid[row_indices[~np.isfinite(values)]] = False
        digests = [
            xxhash.xxh3_128_digest(values[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ]
        return pa.array(digests, pa.binary(), mask=~is_valid)

    return arrow_udf(hash_embeddings, "binary")(embedding)


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and vectors per dimension, scaling each vector by a power of two so squaring cannot overflow."""
    values, lengths = _flatten_embeddings(embeddings)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = values[lengths_to_offsets(lengths)[rows, None] + np.arange(length)]
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _assign_cells(
    batches: Iterator[pa.RecordBatch], index: LatticeIndex
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, matrix in _group_by_dimension(batch["embedding"]):
            cells = index.cells(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
            hyperplanes = np.random.default_rng(index.seed).standard_normal(
                (matrix.shape[1], _SKETCH_BITS)
            )
            sketches = np.packbits(matrix @ hyperplanes > 0, axis=1).view(np.int64)
            vector_idx, _, probe_idx = np.indices(cells.shape).reshape(3, -1)
            entries = {
                "node": batch["node"].take(rows[vector_idx]),
                "bucket": cells.ravel(),
                "resident": probe_idx == 0,
            }
            yield pa.record_batch(
                entries
                | {
                    name: words[vector_idx]
                    for name, words in zip(_SKETCH_COLUMNS, sketches.T)
                }
            )


@stores_only_result
def _shared_cell_entries(
    items: DataFrame, index: LatticeIndex, block_rows: int
) -> DataFrame:
    """Return all entries of home cells with multiple entries, flagging cells over ``block_rows`` as ``crowded``."""
    schema = ", ".join(
        [
            "node bigint, bucket bigint, resident boolean",
            *(f"{name} bigint" for name in _SKETCH_COLUMNS),
        ]
    )
    entries = store(
        items.select("node", "embedding").mapInArrow(
            partial(_assign_cells, index=index), schema
        )
    )
    cells = entries.groupBy("bucket").agg(
        count("*").alias("count"), F.max("resident").alias("inhabited")
    )
    is_oversized = (col("count") > block_rows).alias("crowded")
    return join_aggregate(
        entries,
        cells.filter("inhabited AND count > 1").select("bucket", is_oversized),
        ["bucket"],
    )


@stores_only_result
def _filter_by_sketch(
    items: DataFrame, index: LatticeIndex, threshold: float, block_rows: int
) -> DataFrame:
    """Keep entries that share a cell with a similar sketch, plus all entries of cells larger than ``block_rows``.

    Comparing a cell's sketches takes quadratic time in a single task, so oversized cells go straight to tiling.
    """
    flip_prob = acos(threshold) / pi
    max_distance = ceil(
        _SKETCH_BITS * flip_prob
        + _SKETCH_DEVIATIONS * sqrt(_SKETCH_BITS * flip_prob * (1 - flip_prob))
    )
    entries = _shared_cell_entries(items, index, block_rows)
    left, right = (
        entries.filter("NOT crowded").alias(name) for name in ("own", "other")
    )
    join_condition = expr(
        "own.bucket = other.bucket AND own.node != other.node AND (own.resident OR other.resident)"
    )
    hamming_distance = sum(
        expr(f"bit_count(own.{name} ^ other.{name})") for name in _SKETCH_COLUMNS
    )
    candidates = left.join(
        right.hint("merge"), join_condition & (hamming_distance <= max_distance), "semi"
    )
    return candidates.unionByName(entries.filter("crowded")).select("node", "bucket")


def _verify_pairs(seats: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    lengths = pc.list_value_length(seats["embedding"]).to_numpy()
    matrices = {}
    positions = np.empty(len(seats), int)
    for rows, matrix in _group_by_dimension(seats["embedding"]):
        matrices[matrix.shape[1]], positions[rows] = matrix, np.arange(len(rows))

    def verify_tile(tile: Tile) -> Tile:
        similarity = np.zeros(tile.pairs.shape)
        for length in set(lengths[tile.left].tolist()):
            rows = lengths[tile.left] == length
            columns = lengths[tile.right] == length
            left = matrices[length][positions[tile.left[rows]]]
            right = matrices[length][positions[tile.right[columns]]]
            squared_norm_products = np.outer(
                (left**2).sum(axis=1), (right**2).sum(axis=1)
            )
            similarity[np.ix_(rows, columns)] = (
                left @ right.T / np.sqrt(squared_norm_products)
            )
        return tile.narrowed(similarity >= threshold)

    return summarize_links(seats, map(verify_tile, iter_tiles(seats)))
