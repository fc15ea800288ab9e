"""Tests for repeated passage detection against brute-force substring counts. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chatlake.llm import prefix_free, repeats
from chatlake.llm.arrays import concat_bytes, concat_ranges
from chatlake.llm.groups import map_groups
from chatlake.llm.repeats import kept_bytes, kept_text, mark_repeats
from chatlake.session import task_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    mutate_text,
    random_text,
    find_repeated_spans,
    create_df_with_conflicts,
    check_and_drop_conflicts,
)
from tests.support import assert_same_rows, frame

PARTS = [b"a", b"ab", b"\0" * 9, b"the quick brown fox"]


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=30)), st.integers(8, 70))
def test_prefix_free_parsing_identifies_unique_suffixes(texts, depth):
    data, offsets = concat_bytes(pa.array(map(b"".join, texts), pa.binary()))
    starts, stops, triggers = prefix_free.parse_phrases(data, offsets, depth)
    suffixes = [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - depth + 1)
    ]
    assert concat_ranges(starts, stops - starts).tolist() == suffixes
    if suffixes:
        phrases = pa.array(
            [data[start:end] for start, end in zip(starts, triggers)], pa.binary()
        )
        continuations = pa.array(
            [data[start : end - 1 + depth] for start, end in zip(triggers, stops)]
        )
        rows, trigger_distances = np.nonzero(
            prefix_free.mark_unique_suffixes(phrases, continuations, depth)
        )
        counts = Counter(data[pos : pos + depth] for pos in suffixes)
        assert sorted(triggers[rows] - trigger_distances) == [
            pos for pos in suffixes if counts[data[pos : pos + depth]] == 1
        ]


def test_spans_match_brute_force(session):
    rng = Random(1)
    base_text = random_text(rng, 150)
    passage = random_text(rng, 40)
    long_text = random_text(rng, 30_000)
    duplicate_text = random_text(rng, 60)
    letters = "".join(rng.choices("abcdefgh", k=600))
    texts = [
        *(mutate_text(rng, base_text, rng.randint(0, 6)) for _ in range(40)),
        *(
            f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}"
            for _ in range(30)
        ),
        *(
            f"<{letters[:200]}>",
            f"[{letters[:200]}]",
            f"<{letters[200:399]}>",
            f"[{letters[200:399]}]",
        ),
        *(letters[400:500], letters[500:], f"({letters[400:]})"),
        *(
            f"{long_text} {long_text[1000:1400]}",
            "x" * 200,
            "y" * 201,
            "ab" * 3000,
            "é" * 150,
            "",
            None,
            "short",
            "short",
        ),
    ]
    rows = [
        *enumerate(texts),
        (None, mutate_text(rng, base_text, 3)),
        (None, random_text(rng, 50)),
        (0, duplicate_text),
        (0, duplicate_text),
    ]
    expected = zip(rows, find_repeated_spans([text for _, text in rows], 200))
    actual = check_and_drop_conflicts(
        mark_repeats(create_df_with_conflicts(session, DOCS_SCHEMA, rows))
    )
    assert_same_rows(actual, [(*row, spans) for row, spans in expected])


@pytest.mark.parametrize("min_bytes", [12, 200])
def test_splits_skewed_shard_without_changing_results(strained, monkeypatch, min_bytes):
    max_shard_sizes = []

    def spy_map_groups(shards_df, keys, *args):
        max_shard_sizes.append(
            shards_df.groupBy(*keys).count().agg(F.max("count")).first()[0]
        )
        return map_groups(shards_df, keys, *args)

    monkeypatch.setattr(repeats, "map_groups", spy_map_groups)
    rng = Random(2)
    shared_line = "".join(rng.choices("abcdefgh", k=190))
    texts = [
        f"{random_text(rng, rng.randrange(20))}{shared_line}{random_text(rng, rng.randrange(20))}"
        for _ in range(300)
    ]
    marked_df = mark_repeats(
        frame(strained, DOCS_SCHEMA, list(enumerate(texts))), min_bytes
    ).drop("text")
    assert_same_rows(
        marked_df.collect(), list(enumerate(find_repeated_spans(texts, min_bytes)))
    )
    assert 0 < max(max_shard_sizes) <= task_rows(strained)


def test_merges_adjacent_spans_and_overwrites_existing_spans_column(spark):
    rows = [
        (1, "0123456789abcdefghij", ""),
        (2, "0123456789", ""),
        (3, "abcdefghij-0123456789", ""),
    ]
    marked_df = mark_repeats(
        frame(spark, f"{DOCS_SCHEMA}, spans string", rows), min_bytes=10
    ).drop("text")
    assert_same_rows(
        marked_df.collect(), [(1, [(0, 20)]), (2, [(0, 10)]), (3, [(0, 10), (11, 21)])]
    )


def test_partial_utf8_characters_are_kept_in_bytes_and_dropped_from_text(spark):
    rows = [("aé-èz", [(2, 5)]), ("gone", [(0, 4)]), ("whole", []), (None, [])]
    marked_df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, stop: int>>"
    )
    result_df = marked_df.select(
        *(
            remove_spans(col("text"), col("spans"))
            for remove_spans in (kept_bytes, kept_text)
        )
    )
    assert result_df.collect() == [
        (b"a\xc3\xa8z", "az"),
        (b"", ""),
        (b"whole", "whole"),
        (b"", None),
    ]


def test_handles_empty_input_and_rejects_small_min_bytes(spark):
    assert mark_repeats(frame(spark, DOCS_SCHEMA, [])).collect() == []
    with pytest.raises(ValueError, match="at least 8"):
        mark_repeats(frame(spark, DOCS_SCHEMA, []), min_bytes=7)
