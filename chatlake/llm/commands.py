"""Entry points for running the operators on tables and files. Inputs are Parquet unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chatlake.llm import archives, language, mixing, preferences, toxicity
from chatlake.llm.archive_files import list_archives
from chatlake.llm.decontamination import mark_contamination
from chatlake.llm.embeddings import cluster_embeddings
from chatlake.llm.jaccard import cluster_by_jaccard
from chatlake.llm.repeats import kept_text, mark_repeats
from chatlake.llm.templates import extract_main_text


def convert_arc(
    spark: SparkSession, arc_files: str, target: str, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Convert the ARC files in a directory or matching a glob to WARC files in a new directory."""
    return archives.convert_arc_to_warc(
        list_archives(spark, arc_files), target, min_revisit_bytes
    )


def read_warc(spark: SparkSession, warc_files: str, payloads: bool = True) -> DataFrame:
    """Read records from the WARC files in a directory or matching a glob."""
    return archives.read_warc_files(list_archives(spark, warc_files), payloads)


def extract_text(spark: SparkSession, pages: str) -> DataFrame:
    """Extract the main text of each page and drop its HTML."""
    return extract_main_text(spark.read.parquet(pages)).drop("html")


def identify_languages(spark: SparkSession, documents: str, examples: str) -> DataFrame:
    """Predict each document's language using a model trained on examples with ``text`` and ``lang``."""
    model = language.train_language_model(spark.read.parquet(examples))
    return language.identify_languages(spark.read.parquet(documents), model)


def score_toxicity(
    spark: SparkSession,
    documents: str,
    labels: str | None = None,
    threshold: float = 0.7,
) -> DataFrame:
    """Score documents for toxicity using weak supervision and optional labels ``(doc_id, toxic)``."""
    docs = spark.read.parquet(documents)
    model = toxicity.train_toxicity_model(
        docs, spark.read.parquet(labels) if labels else None
    )
    return toxicity.score_toxicity(docs, model, threshold)


def link_documents(
    spark: SparkSession, documents: str, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity."""
    return cluster_by_jaccard(spark.read.parquet(documents), threshold, shingle_words)


def link_embeddings(
    spark: SparkSession, embeddings: str, threshold: float = 0.9, recall: float = 0.99
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity."""
    return cluster_embeddings(spark.read.parquet(embeddings), threshold, recall)


def cut_repeats(spark: SparkSession, documents: str, min_bytes: int = 200) -> DataFrame:
    """Remove repeated passages from documents and report their spans."""
    marked = mark_repeats(spark.read.parquet(documents), min_bytes)
    return marked.withColumn("text", kept_text(col("text"), col("spans")))


def find_quotations(
    spark: SparkSession, documents: str, benchmark: str, window: int = 10, slop: int = 0
) -> DataFrame:
    """Flag document passages that match benchmark items."""
    return mark_contamination(
        spark.read.parquet(documents), spark.read.parquet(benchmark), window, slop
    )


def mix_sources(
    spark: SparkSession,
    documents: str,
    weights: list[str] | None = None,
    block_size: int = 8,
    size_column: str | None = None,
    repeat: bool = True,
) -> DataFrame:
    """Assign documents positions in a mix using ``weights`` such as "web=7 books=3" (default: temperature-scaled)."""
    docs = spark.read.parquet(documents)
    size = col(size_column) if size_column else None
    parsed_weights = {
        source: int(weight)
        for source, _, weight in (spec.rpartition("=") for spec in weights or [])
    }
    return mixing.mix_sources(
        docs,
        parsed_weights or mixing.compute_temperature_weights(docs, size=size),
        block_size,
        size,
        repeat,
    )


def format_preferences(
    spark: SparkSession, chosen: str, rejected: str, vocabulary: str | None = None
) -> DataFrame:
    """Format chosen and rejected turns as prompts with paired, masked completions."""
    turn_dfs = spark.read.parquet(chosen), spark.read.parquet(rejected)
    return preferences.format_preferences(
        *turn_dfs, preferences.load_tokenizer(vocabulary)
    )


COMMANDS = (
    convert_arc,
    read_warc,
    extract_text,
    identify_languages,
    score_toxicity,
    link_documents,
    link_embeddings,
    cut_repeats,
    find_quotations,
    mix_sources,
    format_preferences,
)
