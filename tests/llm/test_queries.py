"""Query tests on the sample tables, checked against reference implementations or the held-out third of the data."""

from __future__ import annotations

import re
from hashlib import sha256
from html import unescape
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from chatlake.llm import queries
from chatlake.llm.statements import BENCHMARK_CONTAMINATION_SQL
from tests.llm.corpus import cluster_by_brute_force, find_repeated_spans, get_shingles
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def columns(folder: str, table: str, *names: str) -> list[list]:
    return [
        column.to_pylist()
        for column in pq.read_table(
            f"{folder}/{table}.parquet", columns=list(names)
        ).columns
    ]


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = dict(zip(*columns(folder, "labels", "doc_id", "toxic")))
    rows = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) and 0 <= row.score <= 1
        for row in rows
    )
    eval_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    y_true, y_pred = np.array(eval_pairs).T
    assert y_true[y_pred == 1].mean() >= 0.95
    assert y_pred[y_true == 1].mean() >= 0.88


def test_language_detection_accuracy_on_held_out_documents(spark, folder):
    languages = dict(zip(*columns(folder, "documents", "doc_id", "lang")))
    rows = queries.document_languages(spark, folder).filter("held_out").collect()
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in rows]) >= 0.99


def test_source_mix_includes_all_documents(spark, folder):
    (ids,) = columns(folder, "documents", "doc_id")
    assert sorted(
        row.doc_id
        for row in queries.source_mix(spark, folder).filter("epoch = 0").collect()
    ) == sorted(ids)


def test_contamination_matches_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(BENCHMARK_CONTAMINATION_SQL).fetchall()
    assert any(contaminated for *_, contaminated in expected)
    assert_same_rows(queries.benchmark_contamination(spark, folder).collect(), expected)


def test_repeated_passages_match_brute_force(spark, folder):
    ids, texts = columns(folder, "documents", "doc_id", "text")
    expected = []
    for doc_id, data, spans in zip(
        ids, map(str.encode, texts), find_repeated_spans(texts, 200)
    ):
        deduplicated = bytearray(data)
        for start, stop in reversed(spans):
            del deduplicated[start:stop]
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(deduplicated),
                len(spans),
                sha256(deduplicated).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, folder).collect(), expected)


def test_near_duplicate_documents_match_brute_force(spark, folder):
    ids, texts = columns(folder, "documents", "doc_id", "text")
    shingle_sets = [set(map(hash, get_shingles(text))) for text in texts]

    def is_near_duplicate(i: int, j: int) -> bool:
        small, large = sorted((shingle_sets[i], shingle_sets[j]), key=len)
        return 5 * len(small) >= 4 * len(large) and 9 * len(small & large) >= 4 * (
            len(small) + len(large)
        )

    assert_same_rows(
        queries.near_duplicate_documents(spark, folder).collect(),
        cluster_by_brute_force(ids, is_near_duplicate),
    )


def test_near_duplicate_embeddings_match_brute_force(spark, folder):
    ids, vectors = columns(folder, "embeddings", "vec_id", "embedding")
    vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T
    result_df = queries.near_duplicate_embeddings(spark, folder).select(
        "vec_id", "component_id", "n_links", "kept"
    )
    assert_same_rows(
        result_df.collect(),
        cluster_by_brute_force(ids, lambda i, j: similarities[i, j] >= 0.9),
    )


def test_page_texts_match_article_content(spark, folder):
    expected = []
    for page_id, url, html in zip(*columns(folder, "pages", "page_id", "url", "html")):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]+>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, folder).collect(), expected)
