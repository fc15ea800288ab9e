"""Plans for gift log analytics and chat activity around gifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake.analytics import audits, gifts, reactions
from chatlake.functions.maps import sorted_entries
from chatlake.plans.common import read_chat_and_gift_logs
from chatlake.sources.datasets import read_dataset
from chatlake.sources.logs import GIFT_FORMAT, parse_log


def top_donors_per_broadcaster(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` donors for each broadcaster."""
    return gifts.top_donors(read_dataset(spark, data_dir, "gift_log"), count)


def donor_gift_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gift lists and running totals per donor and broadcast."""
    return gifts.donor_gift_history(read_dataset(spark, data_dir, "gift_log"))


def gift_matrix_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each donor's gift totals by broadcaster, and each broadcaster's by donor."""
    return gifts.donor_matrix_slices(read_dataset(spark, data_dir, "gift_log"))


def gift_matrix_pages(
    spark: SparkSession, data_dir: str, page_size: int = 20
) -> DataFrame:
    """Return the gift matrix slices in pages of at most ``page_size`` entries."""
    return gifts.donor_matrix_slices(
        read_dataset(spark, data_dir, "gift_log"), page_size
    )


def donor_map_update(
    spark: SparkSession, data_dir: str, stale_before_ms: int = 1684108800000
) -> DataFrame:
    """Upsert each donor's latest gift per broadcaster from the gift files and prune stale entries."""
    new_gifts = parse_log(
        read_dataset(spark, data_dir, "gift_lines"), GIFT_FORMAT
    ).accepted
    last_gift_maps = gifts.merge_last_gift_maps(
        read_dataset(spark, data_dir, "gift_log"), new_gifts, stale_before_ms
    )
    return last_gift_maps.withColumn(
        "entries", sorted_entries("entries", "bj_id", "last_gift_s")
    )


def approx_gift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of gift size per broadcaster."""
    return gifts.gift_quantiles(read_dataset(spark, data_dir, "gift_log"))


def gift_overwrite_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gifts in each broadcast that would overwrite each other in a cell store."""
    return audits.overwrite_loss(read_dataset(spark, data_dir, "gift_log"))


def gift_chat_band_join(
    spark: SparkSession, data_dir: str, seconds: int = 20
) -> DataFrame:
    """Join each gift to its donor's messages within ``seconds`` before or after it."""
    return reactions.donor_messages_around(
        *read_chat_and_gift_logs(spark, data_dir), seconds
    )


def gift_last_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each gift to its donor's latest message as of the gift time."""
    return reactions.donor_last_message(*read_chat_and_gift_logs(spark, data_dir))


def gift_lookback_counts(
    spark: SparkSession, data_dir: str, lookback_s: int = 20
) -> DataFrame:
    """For each gift, count its donor's messages from ``lookback_s`` seconds before the gift onwards."""
    return reactions.donor_message_stats_since(
        *read_chat_and_gift_logs(spark, data_dir), lookback_s
    )


def gift_room_reaction(
    spark: SparkSession, data_dir: str, seconds: int = 20
) -> DataFrame:
    """Measure other users' chat activity within ``seconds`` before and after each gift."""
    return reactions.room_reactions(*read_chat_and_gift_logs(spark, data_dir), seconds)
