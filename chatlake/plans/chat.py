"""Plans for chat log analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chatlake.analytics import audits, chat
from chatlake.jobs import search
from chatlake.sources.datasets import read_dataset
from chatlake.sources.scratch import new_scratch_path


def concat_cell_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and concatenate the messages that a user sent in the same millisecond."""
    return chat.same_millisecond_messages(read_dataset(spark, data_dir, "chat_log"))


def next_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each message with the same user's next message in the broadcast."""
    return chat.with_next_message(read_dataset(spark, data_dir, "chat_log"))


def user_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a transcript per user and broadcast."""
    return chat.build_transcripts(read_dataset(spark, data_dir, "chat_log"))


def user_transcript_pages(
    spark: SparkSession, data_dir: str, page_size: int = 20
) -> DataFrame:
    """Build user transcripts in pages of at most ``page_size`` messages."""
    return chat.build_transcripts(read_dataset(spark, data_dir, "chat_log"), page_size)


def number_chat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to all chat records."""
    return chat.assign_row_numbers(read_dataset(spark, data_dir, "chat_log"))


def repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated messages in each broadcast, such as chants and copy-paste spam."""
    return chat.repeated_texts(read_dataset(spark, data_dir, "chat_log"))


def chat_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who sent five or more messages to a broadcast within ten seconds."""
    return chat.detect_floods(read_dataset(spark, data_dir, "chat_log"))


def chat_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three busiest minutes of each broadcast."""
    return chat.detect_highlights(read_dataset(spark, data_dir, "chat_log"))


def message_length_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messages by text length."""
    return chat.text_length_stats(read_dataset(spark, data_dir, "chat_log"))


def chat_character_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each character in chat."""
    return chat.character_counts(read_dataset(spark, data_dir, "chat_log"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words across all chat."""
    return chat.frequent_words(read_dataset(spark, data_dir, "chat_log"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, missing-timestamp and late-arriving chat records per broadcaster."""
    return audits.late_arrivals(read_dataset(spark, data_dir, "chat_log"))


def rank_chat_search(
    spark: SparkSession,
    data_dir: str,
    words: Sequence[str] = ("wuhu", "velu", "ㅋㅋㅋ"),
) -> DataFrame:
    """Build a text index of all chat and return messages matching any of ``words``, scored by relevance."""
    index = search.build_text_index(
        read_dataset(spark, data_dir, "chat_log"), new_scratch_path(spark, "text-index")
    )
    return search.search_chat(spark, index.table.root, words)
