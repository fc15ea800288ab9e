"""Weak supervision tests using simulated voters and held-out texts. All texts, including toxic ones, are synthetic."""

from __future__ import annotations

from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chatlake.llm.label_model import UNKNOWN, fit_label_model
from chatlake.llm.toxicity import score_toxicity, train_toxicity_model
from chatlake.llm.voters import ENGLISH_VOTERS, TermCounts, cast_votes
from tests.llm.corpus import (
    DOCS_SCHEMA,
    WORDS,
    mutate_text,
    random_text,
    create_df_with_conflicts,
    check_and_drop_conflicts,
)
from tests.support import frame

LABELS_SCHEMA = "doc_id bigint, toxic int"
ENGLISH_TOXIC_WORDS = "idiot moron scum worthless trash loser".split()
SYNTHETIC_TOXIC_WORDS = "grux blargh snork fwip drekk zonk".split()


def make_labelled_documents(
    seed: int, count: int, toxic_lexicons: list[list[str]]
) -> list[tuple[int, str, int]]:
    rng = Random(seed)

    def make_text(is_toxic: bool) -> str:
        words = rng.choices(WORDS, k=rng.randint(20, 120)) + rng.choices(
            rng.choice(toxic_lexicons), k=3 * is_toxic
        )
        return " ".join(rng.sample(words, len(words)))

    return [(n, make_text(n % 7 == 0), int(n % 7 == 0)) for n in range(count)]


def compute_accuracy(spark, model, rows: list) -> float:
    scored = check_and_drop_conflicts(
        score_toxicity(
            create_df_with_conflicts(spark, f"{DOCS_SCHEMA}, toxic int", rows), model
        )
    )
    return np.mean([label == predicted for _, _, label, _, predicted in scored])


@pytest.fixture(scope="module")
def model(spark):
    """Train a model where a third of the labelled rows are near-duplicates of one toxic text with benign filler."""
    rng = Random(0)
    rows = make_labelled_documents(
        0, 1500, [ENGLISH_TOXIC_WORDS, SYNTHETIC_TOXIC_WORDS]
    )
    near_duplicates = [
        (2000 + n, mutate_text(rng, rows[7][1], 1), 1) for n in range(300)
    ]
    labels = [(doc_id, label) for doc_id, _, label in rows[:600] + near_duplicates] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9999, 1),
    ]
    docs = [row[:2] for row in rows + near_duplicates] + [
        (None, "kalo"),
        (1, None),
        (2, ""),
    ]
    return train_toxicity_model(
        create_df_with_conflicts(spark, DOCS_SCHEMA, docs),
        create_df_with_conflicts(spark, LABELS_SCHEMA, labels),
    )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(100_000) < 0.2
    vote_rates = np.where(
        is_toxic[:, None],
        [0.8, 0.7, 0.6, 0.7, 0.5, 0.05],
        [0.02, 0.03, 0.05, 0.02, 0.1, 0.4],
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4] & (rng.random(len(votes)) < 0.9)])
    polarities = np.arange(7) != 5
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), UNKNOWN), polarities)

    assert model.prior == pytest.approx(0.2, abs=0.01)
    expected_accuracies = [
        np.mean(is_toxic[fired] == polarity)
        for fired, polarity in zip(votes.T, polarities)
    ]
    assert model.accuracies == pytest.approx(expected_accuracies, abs=0.02)
    assert model.correlations[4, 6] > 0.8 > 0.05 > abs(model.correlations[0, 1])
    single_posterior, correlated_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 0, 0], [0, 0, 0, 0, 1, 0, 1]], bool)
    )
    assert correlated_posterior == pytest.approx(single_posterior, abs=0.02)


def test_voters_fire_on_matching_texts():
    batch = TermCounts(
        pa.array(
            [
                "You are such an IDIOT, shut up",
                "sh1t, GET OUT NOW!",
                "thank you",
                "idiomatic",
                None,
            ]
        )
    )
    fired = [
        [voter.name for voter in compress(ENGLISH_VOTERS, row)]
        for row in cast_votes(ENGLISH_VOTERS, batch)
    ]
    assert fired == [
        ["insult", "direct insult", "dismissal"],
        ["masked profanity", "shouting"],
        ["courtesy"],
        [],
        [],
    ]


def test_classifies_held_out_texts_including_language_without_lexicon(spark, model):
    assert (
        compute_accuracy(
            spark,
            model,
            make_labelled_documents(
                1, 700, [ENGLISH_TOXIC_WORDS, SYNTHETIC_TOXIC_WORDS]
            ),
        )
        >= 0.99
    )


def test_classifier_learns_out_of_lexicon_terms_without_labels(spark):
    rows = make_labelled_documents(2, 1500, [[*ENGLISH_TOXIC_WORDS, "grux", "grux"]])
    unsupervised_model = train_toxicity_model(
        frame(spark, f"{DOCS_SCHEMA}, toxic int", rows)
    )
    assert "grux" in unsupervised_model.terms
    assert (
        compute_accuracy(
            spark,
            unsupervised_model,
            make_labelled_documents(3, 300, [ENGLISH_TOXIC_WORDS]),
        )
        >= 0.98
    )


def test_long_texts_are_not_truncated_and_empty_texts_score_zero(spark, model):
    long_text = random_text(Random(4), 100_000)
    rows = [
        (1, f"{long_text} grux idiot snork scum", 1),
        (2, long_text, 0),
        (3, "", 0),
        (None, None, 0),
        (None, None, 0),
    ]
    assert compute_accuracy(spark, model, rows) == 1
    assert (
        score_toxicity(frame(spark, f"{DOCS_SCHEMA}, score int", rows[2:]), model)
        .select("score")
        .collect()
        == [(0,)] * 3
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    docs_df = frame(spark, DOCS_SCHEMA, [(1, "kalo")])
    empty_model = train_toxicity_model(
        docs_df.limit(0), frame(spark, LABELS_SCHEMA, [(1, 1)])
    )
    assert score_toxicity(docs_df, empty_model).collect() == [(1, "kalo", 0, 0)]
    assert score_toxicity(docs_df.limit(0), empty_model).collect() == []
