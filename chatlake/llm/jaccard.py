"""Self-join documents on the Jaccard similarity of their word shingles, with Bayesian pruning.

Identical texts are counted and deduplicated first. MinHash LSH generates candidate pairs, whose sketches are
compared incrementally so a pair can be pruned once it is unlikely to reach the threshold. Texts are re-read
only for the remaining pairs, which are verified on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, nvl

from chatlake.llm import minhash
from chatlake.llm.arrays import (
    concat_bytes,
    list_array,
    chunk_text_batches,
    text_slices,
)
from chatlake.llm.classes import (
    deduplicate_by_digest,
    cluster_linked_items,
    with_clusters,
)
from chatlake.llm.groups import map_groups
from chatlake.llm.linking import (
    BLOCK_ROWS,
    LINK_SCHEMA,
    TILE_KEY,
    Tile,
    assign_tiles,
    summarize_links,
    iter_tiles,
)
from chatlake.llm.shingles import shingle_hashes
from chatlake.llm.tables import (
    input_column,
    prefix_input_columns,
    store,
    stores_only_result,
    text_digest,
    restore_input_columns,
)
from chatlake.operators.ranking import top_k

TOLERANCE = 1e-5

_BLOCK_SHINGLES = 1_000_000


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = TOLERANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have Jaccard similarity of at least ``threshold``.

    Adds ``n_links``, the number of other documents linked directly; ``class_id``, the minimum ``doc_id``
    in the cluster; and ``kept``, which flags that document. There are no false positives. The false negative
    rate is about ``tolerance`` at the threshold, and much lower above it. Each task compares blocks
    of up to about ``block_rows`` texts, or fewer if the texts are long or other tasks would be idle.

    Returns one row per input row. Null and empty texts are kept and never linked. A text shorter than a shingle
    counts as one shingle, and long texts are not truncated. Null ids sort last, and ties between different
    texts are broken by digest. Rows with the same id and text are linked and share the same ``kept`` value.
    Empty input yields empty output. Input columns are preserved unless one of the three output columns overwrites them.
    """
    clusters = _find_clusters(docs, threshold, shingle_words, tolerance, block_rows)
    return with_clusters(docs, "doc_id", text_digest("text"), clusters)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return exactly one row per :func:`cluster_by_jaccard` cluster, with only the input columns.

    Ties between rows with the same id and text are broken by the remaining columns, ascending as strings.
    """
    duplicates = _find_clusters(
        docs, threshold, shingle_words, TOLERANCE, BLOCK_ROWS
    ).filter("digest != first.digest")
    keyed_docs = prefix_input_columns(docs, digest=text_digest("text"))
    has_text = nvl(input_column("text") != "", lit(False))
    order = [
        input_column("doc_id").asc_nulls_last(),
        *(input_column(name).cast("string") for name in docs.drop("text").columns),
    ]
    distinct_docs = top_k(keyed_docs.filter(has_text), ["digest"], order, 1, "rank")
    return restore_input_columns(
        distinct_docs.join(duplicates, "digest", "anti")
    ).union(restore_input_columns(keyed_docs.filter(~has_text)))


@stores_only_result
def _find_clusters(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    tolerance: float,
    block_rows: int,
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 < tolerance < 1 and shingle_words > 0):
        raise ValueError(
            "threshold and tolerance lie between 0 and 1, and a shingle has at least one word"
        )
    texts = docs.filter(col("text") != "").select(
        col("doc_id").cast("bigint").alias("id"),
        text_digest("text").alias("digest"),
        "text",
    )
    sketch = partial(
        _compute_sketches,
        shingle_words=shingle_words,
        band_rows=minhash.choose_rows_per_band(threshold, tolerance),
    )
    schema = "id bigint, digest binary, shingles bigint, buckets array<bigint>, sketch binary"
    items = deduplicate_by_digest(
        texts.mapInArrow(sketch, schema), "shingles", "buckets", "sketch"
    )

    load = greatest(col("shingles") / _BLOCK_SHINGLES, lit(1 / block_rows)).alias(
        "load"
    )
    tile_rows = assign_tiles(
        items.select("node", load, explode("buckets").alias("bucket"))
    )
    tile_rows = tile_rows.join(
        items.select("node", "digest", "copies", "sketch"), "node"
    )
    mismatch_limits = minhash.compute_mismatch_limits(threshold, tolerance)
    candidates = store(
        map_groups(
            tile_rows,
            TILE_KEY,
            partial(_prune_candidates, allowed=mismatch_limits),
            tile_rows.schema,
        )
    )

    verify = partial(
        _verify_pairs,
        allowed=mismatch_limits,
        threshold=threshold,
        shingle_words=shingle_words,
    )
    candidate_texts = candidates.join(
        texts.select("digest", "text").dropDuplicates(["digest"]), "digest"
    )
    return cluster_linked_items(
        items, map_groups(candidate_texts, TILE_KEY, verify, LINK_SCHEMA)
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, band_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches):
        shingles, offsets = shingle_hashes(batch["text"], shingle_words)
        signatures = minhash.compute_signatures(shingles, offsets)
        buckets = minhash.compute_lsh_buckets(signatures, band_rows)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "digest": batch["digest"],
                "shingles": np.diff(offsets),
                "buckets": list_array(
                    buckets.ravel(), np.full(len(batch), buckets.shape[1])
                ),
                "sketch": pa.array(
                    map(bytes, minhash.pack_sketches(signatures)), pa.binary()
                ),
            }
        )


def _candidate_tiles(seats: pa.RecordBatch, allowed: Sequence[int]) -> Iterator[Tile]:
    sketches = np.frombuffer(concat_bytes(seats["sketch"])[0], np.uint8).reshape(
        len(seats), -1
    )
    for tile in iter_tiles(seats):
        candidate_mask = minhash.prune_candidate_pairs(
            sketches[tile.left], sketches[tile.right], tile.pairs, allowed
        )
        if candidate_mask.any():
            yield tile.narrowed(candidate_mask)


def _prune_candidates(seats: pa.RecordBatch, allowed: Sequence[int]) -> pa.RecordBatch:
    """Keep rows with a candidate pair left after pruning. Recomputing the pairs later is cheaper than shuffling them."""
    has_candidate = np.zeros(len(seats), bool)
    for tile in _candidate_tiles(seats, allowed):
        has_candidate[tile.left] = has_candidate[tile.right] = True
    return seats.filter(has_candidate)


def _verify_pairs(
    seats: pa.RecordBatch, allowed: Sequence[int], threshold: float, shingle_words: int
) -> pa.RecordBatch:
    shingle_sets = []
    for chunk in text_slices(seats["text"]):
        shingles, offsets = shingle_hashes(seats["text"][chunk], shingle_words)
        shingle_sets += [
            _distinct(shingles[start:stop]) for start, stop in pairwise(offsets)
        ]

    def verify_tile(tile: Tile) -> Tile:
        similarity = minhash.jaccard_matrix(
            [shingle_sets[row] for row in tile.left],
            [shingle_sets[row] for row in tile.right],
        )
        return tile.narrowed(similarity >= threshold)

    return summarize_links(seats, map(verify_tile, _candidate_tiles(seats, allowed)))


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]
