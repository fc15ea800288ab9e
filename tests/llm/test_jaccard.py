"""Tests checking the Jaccard similarity join against brute-force comparison of synthetic texts."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chatlake.llm import minhash
from chatlake.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from chatlake.llm.shingles import shingle_hashes, split_words
from chatlake.llm.words import extract_words
from tests.llm.corpus import (
    DOCS_SCHEMA,
    cluster_by_brute_force,
    mutate_text,
    random_text,
    get_shingles,
    create_df_with_conflicts,
    check_and_drop_conflicts,
    words_of,
)
from tests.support import assert_same_rows, frame


def test_spark_and_arrow_tokenizers_agree(spark):
    texts = [" Hello, WORLD_2 ", "ÉCOLE été 별🎈", "a\0b\x7fc@d[e`f{g", "?!", "", None]
    expected = list(map(words_of, texts))
    assert [
        row[0]
        for row in frame(spark, DOCS_SCHEMA, list(enumerate(texts)))
        .select(extract_words("text"))
        .collect()
    ] == expected
    vocabulary, word_ids, lengths = split_words(pa.array(["skipped", *texts])[1:])
    assert vocabulary.take(word_ids).to_pylist() == sum(expected, [])
    assert lengths.tolist() == list(map(len, expected))


def test_jaccard_matrix_returns_exact_similarities():
    rng = Random(0)
    sets = [
        set(rng.sample(range(30), 20) + rng.sample(range(30, 5000), rng.randrange(60)))
        for _ in range(150)
    ]
    arrays = [np.array(sorted(values), np.uint64) for values in sets]
    expected = [
        [len(left & right) / len(left | right) for right in sets[60:]]
        for left in sets[:70]
    ]
    assert minhash.jaccard_matrix(arrays[:70], arrays[60:]).tolist() == expected


def test_pruning_drops_dissimilar_pairs_early_and_keeps_pairs_at_threshold():
    def compute_pass_rate(overlap: int, steps: int) -> float:
        texts = [
            " ".join(f"w{n}x{position + shift}" for position in range(94))
            for shift in (0, 90 - overlap)
            for n in range(300)
        ]
        left, right = np.split(
            minhash.pack_sketches(
                minhash.compute_signatures(*shingle_hashes(pa.array(texts), 5))
            ),
            2,
        )
        mismatch_limits = minhash.compute_mismatch_limits(0.8, 1e-5)[:steps]
        return (
            minhash.prune_candidate_pairs(
                left, right, np.eye(300, dtype=bool), mismatch_limits
            ).sum()
            / 300
        )

    assert compute_pass_rate(overlap=80, steps=minhash.STEPS) == 1
    assert compute_pass_rate(overlap=15, steps=1) < 0.02
    assert (
        compute_pass_rate(overlap=60, steps=minhash.STEPS)
        < 0.02
        < compute_pass_rate(overlap=60, steps=1)
    )


def test_clusters_and_link_counts_match_brute_force(session):
    rng = Random(2)
    texts = [random_text(rng, rng.randint(1, 80)) for _ in range(40)]
    for num_variants, num_words in [(120, 150), (25, 60), (3, 20_000), (2, 100)]:
        base_text = random_text(rng, num_words)
        texts += [
            mutate_text(rng, base_text, rng.randint(0, 4)) for _ in range(num_variants)
        ]
    chain_words = random_text(rng, 300).split()
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 200, 10)]
    texts += ["One, two!", "one two", "?!", "?!", "!?", "", "", None, None]
    ids = rng.sample(range(-500, 500), len(texts))
    shingle_sets = [get_shingles(text) if text else set() for text in texts]

    def is_linked(i: int, j: int) -> bool:
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and 5 * overlap >= 4 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    result_df = cluster_by_jaccard(
        create_df_with_conflicts(session, DOCS_SCHEMA, list(zip(ids, texts))),
        block_rows=16,
    ).drop("text")
    assert_same_rows(
        check_and_drop_conflicts(result_df), cluster_by_brute_force(ids, is_linked)
    )


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b", "1"),
        (5, "a b", "3"),
        (5, "a b", "2"),
        (5, "other", "4"),
        (None, "c", "5"),
        (None, "c", "5"),
    ]
    rows += [(7, None, "6"), (7, None, "6")]
    deduplicated_df = drop_near_duplicates(
        frame(spark, f"{DOCS_SCHEMA}, kept string", rows)
    )
    assert_same_rows(deduplicated_df.collect(), rows[2:5] + rows[6:])


def test_handles_empty_input_and_rejects_too_low_threshold(spark):
    assert cluster_by_jaccard(frame(spark, DOCS_SCHEMA, [])).collect() == []
    with pytest.raises(ValueError, match="cannot find"):
        cluster_by_jaccard(frame(spark, DOCS_SCHEMA, []), threshold=0.01)
