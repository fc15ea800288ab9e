"""Predict which chat users will send a gift in the coming week."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    lit,
    log1p,
    percentile,
    signum,
    var_pop,
    when,
)

from chatlake.analytics.records import union_activity, select_complete_rows
from chatlake.functions.times import DAY_MS, WEEK_MS, elapsed, floor_div
from chatlake.sources.scratch import materialize

_DAYS_PER_WEEK = 7
# Regularisation strength as an equivalent number of users. It stabilises small datasets and fades on large ones.
_PRIOR_USERS = 50


class EvaluationMetrics(NamedTuple):
    """Metrics for how well scores predict outcomes. ROC AUC is only defined if both classes are present."""

    area_under_roc: float | None
    squared_error: float | None
    constant_squared_error: float | None


def score_donors(chat: DataFrame, gifts: DataFrame, cutoff_ms: int) -> DataFrame:
    """Predict the probability (``score``) that each user who chatted before ``cutoff_ms`` donates in the next week.

    A logistic regression is trained on the last week before the cutoff, with features as of that week's start,
    and is then applied at the cutoff. No later records are used.
    """
    events = select_complete_rows(
        union_activity(chat, _filter_paid_gifts(gifts)),
        ["user_id", "time_ms"],
        ["is_gift", "record_id"],
    )
    daily_activity = materialize(
        events.filter(col("time_ms") < cutoff_ms)
        .select(
            "user_id",
            "is_gift",
            "record_id",
            floor_div(elapsed(lit(cutoff_ms), "time_ms"), DAY_MS).alias("day"),
        )
        .distinct()
        .groupBy("user_id", "day")
        .agg(
            count_if(~col("is_gift")).alias("messages"),
            count_if("is_gift").alias("gifts"),
        )
    )
    # Use a percentile rather than the minimum, because a few records have timestamps from decades ago.
    first_day = daily_activity.agg(percentile("day", 0.02)).first()[0] or -1

    training_df = materialize(
        _build_examples(daily_activity, first_day, today=-_DAYS_PER_WEEK)
    )
    scoring_df = _build_examples(daily_activity, first_day, today=0)
    num_users, num_donors = training_df.agg(
        F.count("*"), count_if(col("label") > 0)
    ).first()
    if num_donors in (0, num_users):
        return scoring_df.select(
            "user_id", lit((num_donors + 1) / (num_users + 2)).alias("score")
        )
    model = LogisticRegression(
        regParam=_PRIOR_USERS / num_users, maxIter=25, tol=1e-4
    ).fit(training_df)
    return model.transform(scoring_df).select(
        "user_id", vector_to_array(col("probability"))[1].alias("score")
    )


def with_outcome(scores: DataFrame, gifts: DataFrame, cutoff_ms: int) -> DataFrame:
    """Add ``gave`` to the scores: whether the user donated in the week starting at ``cutoff_ms``."""
    gifts_in_week = _filter_paid_gifts(gifts).filter(
        col("now_time").between(cutoff_ms, cutoff_ms + WEEK_MS - 1)
    )
    donors = gifts_in_week.select("user_id", lit(True).alias("gave")).distinct()
    return scores.join(donors, "user_id", "left").fillna({"gave": False})


def evaluate_scores(predictions: DataFrame) -> EvaluationMetrics:
    """Evaluate the scores against the outcomes added by :func:`with_outcome`."""
    predictions = predictions.withColumn("label", col("gave").cast("double"))
    mse, baseline_mse = predictions.agg(
        avg((col("score") - col("label")) ** 2), var_pop("label")
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(predictions)
        if baseline_mse
        else None
    )
    return EvaluationMetrics(auc, mse, baseline_mse)


def _filter_paid_gifts(gifts: DataFrame) -> DataFrame:
    return gifts.filter(col("balloon_num") > 0)


def _build_examples(
    daily_activity: DataFrame, first_day: float, today: int
) -> DataFrame:
    """Build each known chat user's ``features`` before ``today``, and a ``label`` for donating on or after it.

    Full-history counts are normalised to weekly rates, so they are comparable across history lengths.
    """
    days_ago = today - col("day")
    history_weeks = max(today - first_day, 1) / _DAYS_PER_WEEK

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    counts = [col("gifts"), signum("gifts"), col("messages"), signum("messages")]
    history_features = [
        log1p(sum_if(count, days_ago > 0) / history_weeks) for count in counts
    ]
    last_week_features = [
        log1p(sum_if(count, days_ago.between(1, _DAYS_PER_WEEK))) for count in counts
    ]
    return (
        daily_activity.groupBy("user_id")
        .agg(
            array_to_vector(array(*history_features, *last_week_features)).alias(
                "features"
            ),
            signum(sum_if(col("gifts"), days_ago <= 0)).alias("label"),
            sum_if(col("messages"), days_ago > 0).alias("messages"),
        )
        .filter("messages > 0")
        .drop("messages")
    )
