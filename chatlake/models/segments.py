"""User segmentation by message, channel and gift counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_distinct,
    count_if,
    lit,
    log1p,
    when,
)

from chatlake.analytics.records import union_activity, select_complete_rows
from chatlake.sources.scratch import materialize

_METRIC_COLUMNS = ("message_count", "channel_count", "gift_count")


def compute_user_metrics(chat: DataFrame, gifts: DataFrame) -> DataFrame:
    """Count each user's messages, distinct broadcasters chatted with, and gifts."""
    return (
        select_complete_rows(
            union_activity(chat, gifts), ["user_id"], ["bj_id", "is_gift", "record_id"]
        )
        .distinct()
        .groupBy("user_id")
        .agg(
            count_if(~col("is_gift")).alias("message_count"),
            count_distinct(when(~col("is_gift"), col("bj_id"))).alias("channel_count"),
            count_if("is_gift").alias("gift_count"),
        )
    )


def segment_users(
    chat: DataFrame, gifts: DataFrame, num_segments: int = 4, num_runs: int = 2
) -> DataFrame:
    """Return :func:`compute_user_metrics` with a k-means ``segment``, numbered from least to most active.

    Metrics are log-scaled. Many users have identical metrics, so the model is fitted on the
    distinct points, weighted by user count. The lowest-cost model of ``num_runs`` fits is used.
    """
    users = materialize(compute_user_metrics(chat, gifts))
    feature_vector = array_to_vector(array(*map(log1p, _METRIC_COLUMNS)))
    weighted_points = materialize(
        users.groupBy(*_METRIC_COLUMNS).count().withColumn("features", feature_vector)
    )
    # Spark's k-means fails unless initialization finds k distinct points, and each init step may find only one.
    k = min(num_segments, weighted_points.count())
    if k < 2:
        return users.withColumn("segment", lit(0))
    k_means = KMeans(k=k, initSteps=k, weightCol="count", maxIter=100, tol=2e-3)
    models = (k_means.setSeed(seed).fit(weighted_points) for seed in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    activity_levels = [centroid.sum() for centroid in best_model.clusterCenters()]
    clusters_by_activity = sorted(
        range(len(activity_levels)), key=activity_levels.__getitem__
    )
    segment = (array_position(lit(clusters_by_activity), col("prediction")) - 1).cast(
        "int"
    )
    return best_model.transform(users.withColumn("features", feature_vector)).select(
        *users.columns, segment.alias("segment")
    )
