"""Plans for broadcast and audience analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake.analytics import audience, viewing
from chatlake.jobs.summaries import merge_chatter_sketches
from chatlake.plans.common import DEFAULT_BROADCASTER, read_chat_and_gift_logs
from chatlake.sources.datasets import read_dataset
from chatlake.sources.scratch import new_scratch_path


def broadcast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize chat, gift and audience metrics in one row per broadcast."""
    return audience.summarize_broadcasts(*read_chat_and_gift_logs(spark, data_dir))


def hourly_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute watch time and average audience size per broadcast and hour."""
    return viewing.watch_time(*read_chat_and_gift_logs(spark, data_dir))


def viewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize activity per user and broadcaster."""
    return audience.sessionize(*read_chat_and_gift_logs(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for each broadcaster's new users."""
    return audience.weekly_cohort_retention(*read_chat_and_gift_logs(spark, data_dir))


def user_channel_sets(
    spark: SparkSession, data_dir: str, home: str = DEFAULT_BROADCASTER
) -> DataFrame:
    """Return the sets of broadcasters that each user chats with and donates to."""
    return audience.channel_sets(*read_chat_and_gift_logs(spark, data_dir), home)


def zip_chatter_donor_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each broadcaster's chatters and donors, and align the two lists by rank."""
    return audience.align_chatter_donor_rankings(
        *read_chat_and_gift_logs(spark, data_dir)
    )


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chatters shared by pairs of broadcasters."""
    return audience.shared_audiences(read_dataset(spark, data_dir, "chat_log"))


def broadcaster_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank broadcasters by PageRank over chatter transitions between them."""
    return audience.broadcaster_pagerank(read_dataset(spark, data_dir, "chat_log"))


def approx_distinct_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each broadcaster's daily and weekly distinct chatters from stored daily sketches."""
    chat = read_dataset(spark, data_dir, "chat_log")
    return audience.estimate_distinct_chatters(
        merge_chatter_sketches(chat, new_scratch_path(spark, "chatter-sketches"))
    )
