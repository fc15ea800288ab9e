"""Broadcaster recommendations based on popularity among users who share a home broadcaster.

Each visit contributes to two rankings, and each user is joined to only the top of two rankings.
The cost is therefore linear in the number of visits: there is no self-join of a user's
broadcasters and no cross join between users and broadcasters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    log,
    sequence,
    signum,
    struct,
    when,
)

from chatlake.functions.columns import descending_key, all_not_null
from chatlake.operators.joins import lookup_join, materialize_with_size
from chatlake.operators.ordered import build_ordered_groups, position
from chatlake.operators.ranking import top_k
from chatlake.sources.scratch import materialize

_VISIT_KEYS = ["user_id", "bj_id"]
_RANKING_KEYS = ["site_wide", "home"]


def recommend(chat: DataFrame, cutoff_ms: int, k: int = 5) -> DataFrame:
    """Recommend the top ``k`` unvisited broadcasters to each user who chatted before ``cutoff_ms``.

    A user's home broadcaster is the one with the most broadcasts they chatted in, with IDF weighting
    to favour small channels. Candidates are ranked by how many users with the same home chat with
    them. The site-wide ranking is the fallback, so every user gets a full list as long as enough
    unvisited broadcasters remain.
    """
    history = _filter_attributable_chat(chat).filter(col("chat_now") < cutoff_ms)
    visits, visits_bytes = materialize_with_size(
        history.select(*_VISIT_KEYS, "b_start_time")
        .distinct()
        .groupBy(*_VISIT_KEYS)
        .count()
    )
    audience_sizes = visits.groupBy("bj_id").agg(count("*").alias("audience"))
    enriched_visits = materialize(
        lookup_join(visits, audience_sizes, ["bj_id"], at_most=visits_bytes)
    )
    affinity = col("count") * log(visits.count() / col("audience"))
    users, users_bytes = materialize_with_size(
        enriched_visits.groupBy("user_id").agg(
            F.max(struct(affinity, "bj_id"))["bj_id"].alias("home"),
            count("*").alias("known"),
        )
    )
    rankings, rankings_bytes = _build_popularity_rankings(
        lookup_join(enriched_visits, users, ["user_id"], at_most=users_bytes)
    )

    # If a user has visited n broadcasters, the top n + k of a ranking include at least k unvisited ones.
    positions = explode(sequence(lit(0), col("known") + (k - 1)))
    user_positions = _explode_ranking_scopes(users).withColumn("place", positions)
    candidates = (
        lookup_join(
            user_positions, rankings, [*_RANKING_KEYS, "place"], at_most=rankings_bytes
        )
        .groupBy(*_VISIT_KEYS)
        .agg(F.min(struct("site_wide", "place")).alias("standing"))
        .join(visits, _VISIT_KEYS, "anti")
    )
    return top_k(candidates, ["user_id"], ["standing"], k, "rec_rank").select(
        "user_id", "rec_rank", "bj_id"
    )


def hit_rate(
    recommendations: DataFrame, chat: DataFrame, cutoff_ms: int
) -> float | None:
    """Return the fraction of users with a new visit whose new visits include a recommended broadcaster.

    A visit is new if its first message is at or after ``cutoff_ms``. Only users and broadcasters
    seen before the cutoff are evaluated.
    """
    visits, visits_bytes = materialize_with_size(
        _filter_attributable_chat(chat)
        .groupBy(*_VISIT_KEYS)
        .agg(F.min("chat_now").alias("first_ms"))
    )
    history = visits.filter(col("first_ms") < cutoff_ms)
    holdout = visits.filter(col("first_ms") >= cutoff_ms)
    for key in _VISIT_KEYS:
        holdout = lookup_join(holdout, history, [key], "semi", at_most=visits_bytes)
    user_hits = (
        holdout.join(recommendations, _VISIT_KEYS, "left")
        .groupBy("user_id")
        .agg(signum(count("rec_rank")).alias("hit"))
    )
    return user_hits.agg(avg("hit")).first()[0]


def _filter_attributable_chat(chat: DataFrame) -> DataFrame:
    return chat.filter(all_not_null("bj_id") & (col("user_id") != ""))


def _explode_ranking_scopes(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its ``home`` ranking and once for the ``site_wide`` ranking."""
    exploded = df.withColumn("site_wide", explode(lit([False, True])))
    return exploded.withColumn(
        "home", when(col("site_wide"), "").otherwise(col("home"))
    )


def _build_popularity_rankings(visits: DataFrame) -> tuple[DataFrame, int]:
    """Return each broadcaster's ``place`` in every ranking where it has a visitor, and the table's size in bytes."""
    grouped_visits = _explode_ranking_scopes(visits).groupBy(*_RANKING_KEYS, "bj_id")
    popularity = grouped_visits.agg(
        descending_key(count("*")).alias("by_votes"),
        descending_key(F.max("audience")).alias("by_size"),
    )
    ranked = build_ordered_groups(
        materialize(popularity), _RANKING_KEYS, ["by_votes", "by_size", "bj_id"]
    ).add(place=position())
    return materialize_with_size(ranked.rows().select(*_RANKING_KEYS, "place", "bj_id"))
