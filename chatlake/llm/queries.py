"""Queries that run each operator with its default parameters on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from chatlake.llm.decontamination import mark_contamination
from chatlake.llm.embeddings import cluster_embeddings
from chatlake.llm.jaccard import cluster_by_jaccard
from chatlake.llm.language import identify_languages, train_language_model
from chatlake.llm.mixing import mix_sources, compute_temperature_weights
from chatlake.llm.repeats import kept_bytes, mark_repeats
from chatlake.llm.sampling import held_out
from chatlake.llm.templates import extract_main_text
from chatlake.llm.toxicity import score_toxicity, train_toxicity_model
from chatlake.llm.words import word_count


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the texts or labels of the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs.filter(~held_out()),
        read_table(spark, data_dir, "labels").filter(~held_out()),
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a training order for the documents that downweights large sources without excluding any."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_temperature_weights(docs))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the matched item ids."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", word_count("text").alias("n_words")
    )
    return mark_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining bytes."""
    marked_docs = mark_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return marked_docs.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(kept_bytes(col("text"), col("spans")), 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cluster_by_jaccard(docs).drop("text")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and link count at a cosine similarity threshold of 0.9."""
    clusters = cluster_embeddings(
        read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    is_representative = col("vec_id").eqNullSafe(col("class_id"))
    return clusters.select(
        "vec_id",
        "n_links",
        col("class_id").alias("component_id"),
        is_representative.alias("kept"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in characters."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
