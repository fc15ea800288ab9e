"""Tests that each pipeline stage removes only the content it targets. All texts are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chatlake.llm.tables import store
from tests.llm.corpus import mutate_text, random_text
from tests.support import make_arrow_table, assert_same_rows

EXTRA_COLUMNS = ["score", "predicted", "kept", "n_links", "spans", "n_hit", "row"]
INPUT_SCHEMA = (
    "doc_id bigint, text string, source string, n_chars bigint, "
    + ", ".join(f"{name} string" for name in EXTRA_COLUMNS)
)


def make_document(doc_id: int | None, text: str | None) -> tuple:
    return (
        doc_id,
        text,
        ["web", "web", "books", None][(doc_id or 0) % 4],
        text and len(text) or 0,
        *EXTRA_COLUMNS,
    )


@pytest.fixture
def folder_with(tmp_path):
    def write_inputs(documents: list, labels: list, benchmark: list) -> str:
        pq.write_table(
            make_arrow_table(INPUT_SCHEMA, documents), tmp_path / "documents.parquet"
        )
        pq.write_table(
            make_arrow_table("doc_id bigint, toxic int", labels),
            tmp_path / "labels.parquet",
        )
        pq.write_table(
            make_arrow_table("item_id bigint, text string", benchmark),
            tmp_path / "benchmark.parquet",
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_processes_previous_stage_output(spark, folder_with):
    rng = Random(7)
    passage = random_text(rng, 60)
    benchmark_text = random_text(rng, 12)
    clean = [make_document(n, random_text(rng, 120)) for n in range(200)]
    clean += [
        make_document(200, None),
        make_document(201, ""),
        make_document(None, "no id"),
        make_document(202, random_text(rng, 50_000)),
    ]
    toxic = [
        make_document(
            300 + n,
            f"{random_text(rng, 40)} idiot {random_text(rng, 9)} worthless scum",
        )
        for n in range(30)
    ]
    duplicates = [
        clean[0],
        make_document(400, clean[1][1]),
        make_document(401, mutate_text(rng, clean[2][1], 1)),
    ]
    prefixes = [f"{random_text(rng, 100)}{n}" for n in range(3)]
    with_repeats = [
        make_document(500 + n, prefix + passage) for n, prefix in enumerate(prefixes)
    ] + [make_document(503, passage)]
    trimmed = [make_document(500 + n, prefix) for n, prefix in enumerate(prefixes)]
    contaminated = [make_document(600, f"{random_text(rng, 50)} {benchmark_text}")]

    all_docs = clean + contaminated + with_repeats + duplicates + toxic
    data_dir = folder_with(
        all_docs,
        [(row[0], int(row in toxic)) for row in clean[:99] + toxic],
        [(1, benchmark_text)],
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_by_stage = [
        clean + contaminated + with_repeats + duplicates,
        clean + contaminated + with_repeats,
        clean + contaminated + trimmed,
        clean + trimmed,
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_dtypes = docs_df.dtypes
        docs_df = store(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        assert_same_rows(docs_df.collect(), expected)
    mix_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert_same_rows(
        mix_df.filter("epoch = 0").select(*docs_df.columns).collect(), clean + trimmed
    )


def test_empty_input_returns_empty_mix(spark, folder_with):
    mix_df = corpus_pipeline.run(spark, folder_with([], [], []))
    assert mix_df.collect() == []
    assert "position" in mix_df.columns
