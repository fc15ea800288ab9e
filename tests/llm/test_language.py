"""Tests for language identification on held-out texts in synthetic languages."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from chatlake.llm.ftrl import SparseRows, fit_ftrl, fit_temperature, softmax
from chatlake.llm.language import identify_languages, train_language_model
from tests.llm.corpus import (
    random_text,
    vocabulary,
    create_df_with_conflicts,
    check_and_drop_conflicts,
)
from tests.support import frame

LABELLED_SCHEMA = "lang string, text string"
LANGUAGES = {
    "aa": vocabulary("ka lo mi ne su ta"),
    "bb": vocabulary("ka lo mi sch ung ä"),
    "cc": vocabulary("별 구 름 솥 빛"),
}


def texts(seed: int, **counts: int) -> list[tuple[str, str]]:
    rng = Random(seed)
    return [
        (lang, random_text(rng, rng.randint(6, 40), LANGUAGES[lang]))
        for lang in counts
        for _ in range(counts[lang])
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "unlabelled"),
        ("zz", None),
        ("zz", "123"),
        *[("bb", "ka lo ung")] * 500,
    ]
    return train_language_model(
        create_df_with_conflicts(
            spark, LABELLED_SCHEMA, texts(0, aa=900, bb=150, cc=30) + edge_case_rows
        ),
        max_rows=300,
    )


def test_identifies_held_out_texts_with_calibrated_confidence(spark, model):
    rows = check_and_drop_conflicts(
        identify_languages(
            create_df_with_conflicts(
                spark, LABELLED_SCHEMA, texts(1, aa=100, bb=100, cc=100)
            ),
            model,
        )
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert np.mean([lang == predicted for lang, _, predicted, _ in rows]) >= 0.99
    assert 0.9 < np.mean([score for *_, score in rows]) < 1


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    rng = Random(2)
    mixed_text = (
        random_text(rng, 2000, LANGUAGES["aa"][:2])
        + " "
        + random_text(rng, 300_000, LANGUAGES["cc"])
    )
    rows = [
        ("cc", mixed_text),
        ("bb", "SCHUNG ÄSCH"),
        ("und", None),
        ("und", ""),
        ("und", "12 ?! 🎈"),
    ] * 2
    predictions = identify_languages(
        frame(spark, "score string, text string", rows), model
    ).collect()
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in rows]
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)


def test_handles_empty_and_single_row_inputs(spark):
    docs = frame(spark, LABELLED_SCHEMA, [("aa", "a")])
    assert identify_languages(docs, train_language_model(docs.limit(0))).collect() == [
        ("aa", "a", "und", 0)
    ]
    single_row_model = train_language_model(docs)
    assert identify_languages(docs, single_row_model).collect() == [
        ("aa", "a", "aa", 1)
    ]
    assert identify_languages(docs.limit(0), single_row_model).collect() == []


def test_l1_regularization_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=900)
    features = np.column_stack([labels, rng.integers(3, 200, size=900)]).ravel()
    rows = SparseRows(features, np.ones(1800), np.full(900, 2))
    weights = fit_ftrl(rows, np.eye(3)[labels], 200, rate=1.0, l1=3.0, l2=0.1, epochs=2)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert not weights[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
