"""Test the models on synthetic users with known behavior and on the sample logs, evaluating on held-out rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import chain, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from chatlake.functions.times import DAY_MS, WEEK_MS
from chatlake.models import dirichlet, donors, recommend, segments, topics
from chatlake.plans import models
from chatlake.plans.common import HISTORY_END_MS
from chatlake.schemas import CHAT_LOG, GIFT_LOG
from chatlake.sources.scratch import materialize
from tests.support import assert_same_rows, connect_duckdb, frame

CUTOFF_MS = 2000 * WEEK_MS


def log(spark, schema: str, rows: list[dict]):
    """Build a log DataFrame with sequential IDs, adding duplicates of the first row and a row with only an ID."""
    records = [
        {schema.split()[0]: record_id, **row}
        for record_id, row in enumerate([*rows, {}])
    ]
    return frame(spark, schema, records + records[:1] * 50)


def area_under_roc(scores: dict[str, float], positives: set[str]) -> float:
    pairs = list(product(positives, scores.keys() - positives))
    return (
        sum(
            np.sign(scores[positive] - scores[negative]) + 1
            for positive, negative in pairs
        )
        / 2
        / len(pairs)
    )


def test_donor_scores_predict_next_week_without_data_leakage(spark):
    rng = Random(0)
    chat_rows = [{"user_id": "", "chat_now": -(2**63)}]
    gift_rows = []
    for user in map(str, range(700)):
        engagement = rng.random()
        for ms in range(CUTOFF_MS - 3 * WEEK_MS, CUTOFF_MS + WEEK_MS + DAY_MS, DAY_MS):
            if rng.random() < engagement:
                chat_rows.append({"user_id": user, "chat_now": ms})
                amount = (
                    5 if rng.random() < engagement**2 / 4 else rng.choice([0, -1, None])
                )
                gift_rows.append(
                    {"user_id": user, "now_time": ms, "balloon_num": amount}
                )
    chat_df = log(spark, CHAT_LOG, chat_rows)
    gift_df = log(spark, GIFT_LOG, gift_rows)
    labeled_df = donors.with_outcome(
        donors.score_donors(chat_df, gift_df, CUTOFF_MS), gift_df, CUTOFF_MS
    )
    rows = labeled_df.collect()
    metrics = donors.evaluate_scores(labeled_df)

    scores = {row.user_id: row.score for row in rows}
    paid_gifts = [gift for gift in gift_rows if gift["balloon_num"] == 5]
    actual_donors = {
        gift["user_id"]
        for gift in paid_gifts
        if CUTOFF_MS <= gift["now_time"] < CUTOFF_MS + WEEK_MS
    } & scores.keys()
    prior_gift_counts = Counter(
        gift["user_id"] for gift in paid_gifts if gift["now_time"] < CUTOFF_MS
    )
    assert scores.keys() == {
        row["user_id"] for row in chat_rows if row["chat_now"] < CUTOFF_MS
    }
    assert {row.user_id for row in rows if row.gave} == actual_donors
    assert area_under_roc(scores, actual_donors) > area_under_roc(
        {user: prior_gift_counts[user] for user in scores}, actual_donors
    )
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(scores, actual_donors)
    )
    assert metrics.squared_error < metrics.constant_squared_error

    history_dfs = chat_df.filter(f"chat_now < {CUTOFF_MS}"), gift_df.filter(
        f"now_time < {CUTOFF_MS}"
    )
    assert dict(
        donors.score_donors(*history_dfs, CUTOFF_MS).collect()
    ) == pytest.approx(scores, abs=1e-9)


def test_donor_scores_are_uniformly_low_without_gifts(spark):
    chat_df = log(spark, CHAT_LOG, [{"user_id": user, "chat_now": 0} for user in "abc"])
    assert dict(
        donors.score_donors(chat_df, log(spark, GIFT_LOG, []), CUTOFF_MS).collect()
    ) == dict.fromkeys("abc", 0.2)


def test_recommendations_beat_popularity_baseline_on_holdout(spark):
    rng, visited_by_user, holdout = Random(0), {}, {}
    for user in map(str, range(500)):
        genre = rng.randrange(8)
        *visited, holdout[user] = (f"g{genre}-{n}" for n in rng.sample(range(8), 4))
        visited_by_user[user] = {"famous", *visited}
    all_broadcasters = set().union(*visited_by_user.values())
    visited_by_user |= {
        "robot": all_broadcasters,
        "roamer": all_broadcasters - {"g0-0", "g7-7"},
    }
    train_rows = [
        {"user_id": user, "bj_id": bj_id, "chat_now": CUTOFF_MS - 1}
        for user in visited_by_user
        for bj_id in visited_by_user[user]
    ]
    invalid_rows = [
        {"user_id": "", "bj_id": "ghost", "chat_now": 0},
        {"user_id": "0", "bj_id": "ghost"},
    ]
    holdout_rows = [
        {"user_id": user, "bj_id": bj_id, "chat_now": CUTOFF_MS}
        for user, bj_id in holdout.items()
    ]
    chat_df = log(spark, CHAT_LOG, train_rows + invalid_rows + holdout_rows)
    recommendations_df = recommend.recommend(chat_df, CUTOFF_MS)

    rows = recommendations_df.collect()
    ranks_by_user = defaultdict(dict)
    for user, rank, bj_id in rows:
        ranks_by_user[user][bj_id] = rank
    for user, visited in visited_by_user.items():
        assert sorted(ranks_by_user[user].values()) == list(
            range(1, min(5, len(all_broadcasters - visited)) + 1)
        )
        assert ranks_by_user[user].keys() <= all_broadcasters - visited
    popularity_ranking = [
        bj_id
        for bj_id, _ in Counter(
            sorted(row["bj_id"] for row in train_rows)
        ).most_common()
    ]
    baseline_hits = sum(
        bj_id
        in [
            candidate
            for candidate in popularity_ranking
            if candidate not in visited_by_user[user]
        ][:5]
        for user, bj_id in holdout.items()
    )
    hits = sum(bj_id in ranks_by_user[user] for user, bj_id in holdout.items())
    assert hits > 3 * baseline_hits
    assert recommend.hit_rate(recommendations_df, chat_df, CUTOFF_MS) == pytest.approx(
        hits / len(holdout)
    )
    assert_same_rows(
        recommend.recommend(log(spark, CHAT_LOG, train_rows), CUTOFF_MS).collect(), rows
    )


def test_segments_recover_four_synthetic_user_profiles(spark):
    rng, chat_rows, gift_rows = Random(0), [], []
    profiles = {
        "lurker": (1, 1, 0),
        "patron": (0, 1, 15),
        "regular": (30, 1, 0),
        "roamer": (40, 20, 10),
    }
    for (profile, (min_messages, channels, min_gifts)), user_index in product(
        profiles.items(), range(30)
    ):
        user = {"user_id": f"{profile}-{user_index}"}
        chat_rows += [
            {**user, "bj_id": str(rng.randrange(channels))}
            for _ in range(rng.randint(min_messages, 2 * min_messages))
        ]
        gift_rows += [user] * rng.randint(min_gifts, 2 * min_gifts)
    assignments = segments.segment_users(
        log(spark, CHAT_LOG, chat_rows), log(spark, GIFT_LOG, gift_rows)
    ).collect()

    assert {(row.segment, row.user_id.partition("-")[0]) for row in assignments} == set(
        enumerate(profiles)
    )
    for user, *features, _ in assignments:
        channels = [row["bj_id"] for row in chat_rows if row["user_id"] == user]
        assert features == [
            len(channels),
            len(set(channels)),
            gift_rows.count({"user_id": user}),
        ]


@pytest.mark.parametrize("gift_count", [0, 1])
def test_fewer_points_than_segments(spark, gift_count):
    chat_df = log(spark, CHAT_LOG, [{"user_id": "a"}, {"user_id": ""}])
    segments_df = segments.segment_users(
        chat_df, log(spark, GIFT_LOG, [{"user_id": "a"}] * gift_count)
    )
    assert_same_rows(
        segments_df.collect(), [("a", 1, 0, gift_count, gift_count), ("", 1, 0, 0, 0)]
    )


def test_topics_recover_three_synthetic_vocabularies(spark):
    rng = Random(0)
    themes = ["game", "노래", "food"]
    chat_rows = [
        {
            "bj_id": theme,
            "b_start_time": start,
            "chat_text": f"Hello, {theme.upper()}{rng.randrange(12)}!",
        }
        for theme, start, _ in product(themes, range(15), range(40))
    ]
    edge_case_rows = [
        {"bj_id": "odd", "b_start_time": n, "chat_text": text}
        for n, text in enumerate(["hello", "?!", "", None])
    ]
    distributions = defaultdict(list)
    for row in topics.broadcast_topics(
        log(spark, CHAT_LOG, chat_rows + edge_case_rows), topics=3
    ).collect():
        distributions[row.bj_id, row.b_start_time].append(row)

    assert distributions.keys() == set(product(themes, range(15)))
    for (theme, _), distribution in distributions.items():
        assert sum(row.share for row in distribution) == pytest.approx(1)
        dominant_topic = max(distribution, key=lambda row: row.share)
        assert dominant_topic.share > 0.8
        assert all(word.startswith(theme) for word in dominant_topic.top_words)


def test_finds_topic_in_long_tail_vocabulary(spark):
    rng = Random(0)
    channel_specs = [("common", range(6000), 2000, 40), ("niche", range(60), 60, 3)]
    chat_rows = [
        {
            "bj_id": bj_id,
            "b_start_time": start,
            "chat_text": "".join(
                f"{bj_id}{n} " for n in rng.sample(vocabulary, length)
            ),
        }
        for bj_id, vocabulary, length, count in channel_specs
        for start in range(count)
    ]
    topics_df = topics.broadcast_topics(log(spark, CHAT_LOG, chat_rows), topics=4)
    dominant_topics = topics_df.filter("bj_id = 'niche' AND share > 0.8").collect()
    assert len(dominant_topics) == 3
    assert all(
        sum(word.startswith("niche") for word in row.top_words) >= 4
        for row in dominant_topics
    )


@pytest.mark.parametrize("count", [1, 60])
def test_blockwise_inference_matches_spark_ml_lda(spark, count):
    rng = Random(0)
    bags_of_words = [
        {term: rng.uniform(1, 4) for term in rng.sample(range(50), rng.randint(1, 40))}
        for _ in range(count)
    ]
    rows = [
        (doc_id, Vectors.sparse(50, bag)) for doc_id, bag in enumerate(bags_of_words)
    ]
    documents_df = materialize(
        spark.createDataFrame(rows, ["id", "features"]).coalesce(3)
    )
    expected = LDA(k=3, maxIter=5, subsamplingRate=1.0, learningOffset=1.0, seed=0).fit(
        documents_df
    )

    model = dirichlet.fit(documents_df, topics=3, passes=5)
    assert model.term_weights == pytest.approx(expected.topicsMatrix().toArray().T)
    assert model.prior == pytest.approx(expected.estimatedDocConcentration().toArray())
    distributions = {
        row.id: pytest.approx(list(row.topicDistribution))
        for row in expected.transform(documents_df).collect()
    }
    assert (
        dict(dirichlet.with_topic_distribution(documents_df, model).collect())
        == distributions
    )


def test_long_document_gets_separate_block_to_limit_padding():
    terms = [list(range(length)) for length in [*range(1, 11)] * 50 + [2**16]]
    batch = pa.record_batch(
        {"indices": terms, "values": [[2.0] * len(row) for row in terms]}
    )
    blocks = list(dirichlet._iter_padded_blocks(batch, np.arange(len(terms)), topics=8))

    assert [weights.shape for _, _, weights in blocks] == [(1, 2**16), (500, 10)]
    terms_by_row = {
        row: term_ids[weights > 0].tolist()
        for block in blocks
        for row, term_ids, weights in zip(*block)
    }
    assert terms_by_row == dict(enumerate(terms))


def test_donor_scores_on_sample_logs(spark, data_root):
    rows = models.predict_next_week_donors(spark, str(data_root / "sf0.1")).collect()
    paid_gifts_sql = (
        f"FROM gift_log WHERE balloon_num > 0 AND now_time < {HISTORY_END_MS}"
    )
    with connect_duckdb(data_root / "sf0.1") as conn:
        prior_gift_counts = dict(
            conn.sql(
                f"SELECT user_id, count(DISTINCT gift_id) {paid_gifts_sql} GROUP BY 1"
            ).fetchall()
        )
    labels, scores, baseline_scores = np.array(
        [(row.gave, row.score, prior_gift_counts.get(row.user_id, 0)) for row in rows]
    ).T

    def compute_auc(predictions: np.ndarray) -> float:
        return (
            np.sign(predictions[labels == 1, None] - predictions[labels == 0]).mean()
            + 1
        ) / 2

    assert compute_auc(scores) >= compute_auc(baseline_scores) - 0.02
    assert ((scores - labels) ** 2).mean() < labels.var()


def test_recommendations_on_sample_logs(spark, data_root):
    visited_by_user = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    with connect_duckdb(data_root / "sf0.1") as conn:
        valid_filter = "user_id <> '' AND bj_id IS NOT NULL AND chat_now IS NOT NULL"
        for user, bj_id, ms in conn.sql(
            f"SELECT user_id, bj_id, chat_now FROM chat_log WHERE {valid_filter}"
        ).fetchall():
            (visited_by_user if ms < HISTORY_END_MS else holdout)[user].add(bj_id)
    for user, _, bj_id in models.recommend_broadcasters(
        spark, str(data_root / "sf0.1")
    ).collect():
        recommended[user].add(bj_id)

    popularity_ranking = [
        bj_id
        for bj_id, _ in Counter(
            sorted(chain.from_iterable(visited_by_user.values()))
        ).most_common()
    ]
    baseline = {
        user: [bj_id for bj_id in popularity_ranking if bj_id not in visited][:5]
        for user, visited in visited_by_user.items()
    }
    hits, baseline_hits = (
        sum(not holdout[user].isdisjoint(top_k[user]) for user in visited_by_user)
        for top_k in (recommended, baseline)
    )
    assert hits >= 1.2 * baseline_hits > 0


def test_segments_on_sample_logs(spark, data_root):
    rows = np.array(
        [
            row[1:]
            for row in models.cluster_viewers(spark, str(data_root / "sf0.1")).collect()
        ]
    )
    points, labels = np.log1p(rows[:, :3]), rows[:, 3]
    distances = np.stack(
        [
            ((points - points[labels == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(4)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.98
    assert (
        np.choose(labels, distances).sum()
        <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    )
