"""Build a persistent full-text index of chat messages and search it with BM25 ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    first,
    lit,
    log,
    posexplode,
    struct,
)

from chatlake.analytics.records import select_complete_rows
from chatlake.functions.text import ascii_lower, tokenize
from chatlake.jobs.common import WriteResult, purge, report_table_size
from chatlake.operators.joins import lookup_join, materialize_with_size
from chatlake.sources.scratch import materialize, scratch_scope
from chatlake.sources.table import Table

# BM25 parameters: term frequency saturation (k1) and document length normalization (b).
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def build_text_index(chat: DataFrame, target: str) -> WriteResult:
    """Build an inverted index of the deduplicated messages, ignoring ASCII case and replacing any existing index.

    Postings are sorted by word, so searches skip unrelated data and frequent words span multiple files.
    They are published last and reference the matching version of the messages table. Rows for both
    tables are counted before sorting, so that partition size does not grow with the input.
    """
    postings, messages = _open_index_tables(chat.sparkSession, target)
    first_message = first(struct("bj_id", "user_id", "chat_text"))
    records = select_complete_rows(chat, ["chat_id", "chat_text"], ["bj_id", "user_id"])
    staged_messages = messages.stage(records, first_message, records.count())

    with scratch_scope(chat.sparkSession):
        tokenized = messages.read(version=staged_messages).select(
            "chat_id", tokenize(ascii_lower("chat_text")).alias("words")
        )
        tokenized = materialize(tokenized.withColumn("length", F.size("words"))).filter(
            "length > 0"
        )
        message_count, mean_length, word_count = tokenized.agg(
            count("*"), avg("length"), F.sum("length")
        ).first()
        tokens = tokenized.select(
            "chat_id", "length", posexplode("words").alias("place", "word")
        )
        posting_stats = struct(
            count("*").alias("occurrences"),
            *(F.min(name).alias(name) for name in ("length", "place")),
        )
        staged_postings = postings.stage(tokens, posting_stats, word_count)

    messages.publish(staged_messages)
    postings.publish(
        staged_postings,
        messages=messages.version().number,
        message_count=message_count,
        mean_length=mean_length,
    )
    for table in (postings, messages):
        purge(table)
    return report_table_size(postings, "postings")


def search_chat(
    spark: SparkSession, index: str, search_words: Sequence[str]
) -> DataFrame:
    """Return every message containing any search word, with its ``matched_words`` count and BM25 ``score``."""
    postings, messages = _open_index_tables(spark, index)
    version = postings.version()
    query_terms = [ascii_lower(lit(word)) for word in search_words]
    matched_postings = postings.read(version=version).filter(
        col("word").isin(query_terms)
    )
    # Small enough to broadcast: one row per search word.
    doc_frequencies = broadcast(
        matched_postings.groupBy("word").agg(count("*").alias("holders"))
    )

    message_count, mean_length = (
        lit(version.properties[name]) for name in ("message_count", "mean_length")
    )
    idf = log(1 + (message_count - col("holders") + 0.5) / (col("holders") + 0.5))
    length_norm = SATURATION * (
        1 - LENGTH_WEIGHT + LENGTH_WEIGHT * col("length") / mean_length
    )
    term_score = (
        idf * (SATURATION + 1) * col("occurrences") / (col("occurrences") + length_norm)
    )
    hits, size = materialize_with_size(
        matched_postings.join(doc_frequencies, "word")
        .groupBy("chat_id")
        .agg(
            count("*").cast("int").alias("matched_words"),
            F.sum(term_score).alias("score"),
        )
    )
    indexed_messages = messages.read(
        version=messages.version(version.properties["messages"])
    )
    return lookup_join(indexed_messages, hits, ["chat_id"], at_most=size)


def _open_index_tables(spark: SparkSession, index: str) -> tuple[Table, Table]:
    return Table(spark, index, key=["word", "chat_id"]), Table(
        spark, f"{index}/messages", key=["chat_id"]
    )
