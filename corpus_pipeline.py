"""Build a training mix from raw documents: filter toxicity, deduplicate, remove repeated passages and decontaminate.

Each stage takes the session, the previous stage's output, and the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves the input columns,
regardless of their names. Null and empty texts pass through all stages, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from chatlake.functions.columns import evaluate_once
from chatlake.llm.decontamination import mark_contamination
from chatlake.llm.jaccard import drop_near_duplicates
from chatlake.llm.mixing import mix_sources, compute_temperature_weights
from chatlake.llm.queries import read_table
from chatlake.llm.repeats import kept_text, mark_repeats
from chatlake.llm.sampling import held_out
from chatlake.llm.tables import (
    input_column,
    prefix_input_columns,
    store,
    restore_input_columns,
)
from chatlake.llm.toxicity import score_toxicity, train_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. The held-out third is excluded from training."""
    model = train_toxicity_model(
        docs.filter(~held_out()),
        read_table(spark, sf_dir, "labels").filter(~held_out()),
    )
    return restore_input_columns(
        score_toxicity(_pack_operator_input(docs), model).filter("predicted = 0")
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 200 bytes, recompute ``n_chars``, and drop documents that become blank."""
    trimmed_df = mark_repeats(_pack_operator_input(docs)).withColumn(
        "text", evaluate_once(kept_text(col("text"), col("spans")))
    )
    is_unchanged = size("spans") == 0
    overrides = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        overrides["n_chars"] = when(is_unchanged, input_column("n_chars")).otherwise(
            length
        )
    return restore_input_columns(
        trimmed_df.filter(is_unchanged | col("text").rlike(r"\S")), **overrides
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return restore_input_columns(
        mark_contamination(
            _pack_operator_input(docs), read_table(spark, sf_dir, "benchmark")
        ).filter("n_hit = 0")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return an ordered, temperature-weighted mix that downweights large sources and oversamples small ones."""
    return mix_sources(docs, compute_temperature_weights(docs)).orderBy("position")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_class),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _pack_operator_input(docs: DataFrame) -> DataFrame:
    """Expose ``doc_id`` and ``text``, and prefix all input columns to avoid collisions with operator output."""
    return prefix_input_columns(docs, doc_id=col("doc_id"), text=col("text"))
