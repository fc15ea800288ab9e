"""Plans that train machine learning models on the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake.jobs.common import logger
from chatlake.models import donors, recommend, segments, topics
from chatlake.plans.common import HISTORY_END_MS, read_chat_and_gift_logs
from chatlake.sources.datasets import read_dataset
from chatlake.sources.scratch import materialize


def predict_next_week_donors(
    spark: SparkSession, data_dir: str, cut_ms: int = HISTORY_END_MS
) -> DataFrame:
    """Predict each chatter's probability of donating in the week starting at the cutoff, and log evaluation metrics."""
    chat, gifts = read_chat_and_gift_logs(spark, data_dir)
    scores = materialize(
        donors.with_outcome(donors.score_donors(chat, gifts, cut_ms), gifts, cut_ms)
    )
    logger.info(
        "donor scores on the following week: %s", donors.evaluate_scores(scores)
    )
    return scores


def cluster_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by chat volume, cross-channel activity and donations."""
    return segments.segment_users(*read_chat_and_gift_logs(spark, data_dir))


def recommend_broadcasters(
    spark: SparkSession, data_dir: str, cut_ms: int = HISTORY_END_MS
) -> DataFrame:
    """Recommend five new broadcasters per user from pre-cutoff data, and log the post-cutoff hit rate."""
    chat = read_dataset(spark, data_dir, "chat_log")
    recommendations = materialize(recommend.recommend(chat, cut_ms))
    logger.info(
        "hit rate of the suggestions on later chat: %s",
        recommend.hit_rate(recommendations, chat, cut_ms),
    )
    return recommendations


def discover_chat_topics(
    spark: SparkSession, data_dir: str, count: int = 8
) -> DataFrame:
    """Fit a topic model on chat and return each broadcast's topic distribution."""
    return topics.broadcast_topics(read_dataset(spark, data_dir, "chat_log"), count)
