"""Tests checking lattice hashing against E8 geometry and brute-force comparison of synthetic vectors."""

from __future__ import annotations

import numpy as np

from chatlake.llm.embeddings import cluster_embeddings
from chatlake.llm.lattice import ROOTS, LatticeIndex, nearest_points
from tests.llm.corpus import cluster_by_brute_force
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_points(points)
    assert len(ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all()
    assert ((nearest - nearest[:, :1]) % 1 == 0).all()
    assert ((points - nearest) @ ROOTS.T).max() <= 1


def test_large_index_maintains_recall_and_multiprobe_reduces_table_count():
    rng = np.random.default_rng(0)
    index = LatticeIndex.for_search(10_000_000, 0.9, recall=0.97)
    vectors = normalize_vectors(rng.standard_normal((500, 64)))
    cells = index.cells(vectors)
    neighbor_cells = index.cells(rotate_vectors(rng, vectors, 0.9))
    assert (
        (cells == neighbor_cells[:, :, :1]) | (neighbor_cells == cells[:, :, :1])
    ).any(axis=(1, 2)).mean() >= 0.93
    assert (cells[1:] == cells[:-1, :, :1]).any(axis=(1, 2)).mean() < 0.01
    assert (
        index.tables
        < LatticeIndex.for_search(10_000_000, 0.9, recall=0.97, probes=0).tables / 2
    )


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    above, below = np.split(normalize_vectors(rng.standard_normal((800, 64))), 2)
    vectors = np.concatenate(
        [
            above,
            rotate_vectors(rng, above, 0.900001),
            below,
            rotate_vectors(rng, below, 0.899999),
        ]
    )
    result_df = cluster_embeddings(
        spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    )
    link_counts = np.array(
        [row.n_links for row in result_df.orderBy("vec_id").collect()]
    )
    assert link_counts[:800].mean() >= 0.95
    assert not link_counts[800:].any()


def test_clusters_and_link_counts_match_brute_force(session):
    rng = np.random.default_rng(2)
    centers = normalize_vectors(rng.standard_normal((100, 24)))
    dense_cluster = rotate_vectors(rng, centers[[0] * 120], 0.985)
    vectors = np.concatenate(
        [
            centers,
            dense_cluster,
            dense_cluster[:9],
            7 * centers[1:4],
            rotate_vectors(rng, centers[5:30], 0.97),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    similarities = normalize_vectors(vectors) @ normalize_vectors(vectors).T
    result_df = cluster_embeddings(
        session.createDataFrame(list(zip(ids, vectors.tolist())), VECTORS_SCHEMA),
        block_rows=16,
    )
    expected = cluster_by_brute_force(ids, lambda i, j: similarities[i, j] >= 0.9)
    assert_same_rows(result_df.drop("embedding").collect(), expected)


def test_invalid_vectors_stay_unlinked_and_null_or_duplicate_ids_count_separately(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2 + [[1.0, 1.0, 0.0]]
    similar_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
    ]
    rows = [
        (*row, "mine", "replaced")
        for row in [*enumerate(invalid_vectors), *similar_rows]
    ]
    result_df = cluster_embeddings(
        spark.createDataFrame(rows, f"{VECTORS_SCHEMA}, digest string, kept string")
    )
    assert_same_rows(
        result_df.select("vec_id", "digest", "class_id", "n_links", "kept").collect(),
        [(vec_id, "mine", vec_id, 0, True) for vec_id in range(len(invalid_vectors))]
        + [(vec_id, "mine", 20, 3, vec_id == 20) for vec_id, _ in similar_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(spark.createDataFrame([], VECTORS_SCHEMA)).collect() == []
