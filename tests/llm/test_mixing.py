"""Tests for the Pfair schedule's lag bound and for source mixing on synthetic data."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from chatlake.llm.mixing import (
    mix_sources,
    build_pfair_schedule,
    compute_temperature_weights,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, create_df_with_conflicts
from tests.support import frame

SOURCE_DOCS_SCHEMA = "doc_id bigint, source string, text string"
ROWS = [
    *((n, "hot", "x" * (n % 7)) for n in range(300)),
    *((n, "small", None) for n in range(300, 311)),
    *[(400, None, "twice")] * 2,
    (400, None, "long " * 200_000),
    *((None, None, f"nameless {n}") for n in range(20)),
    (500, "unwanted", ""),
]
WEIGHTS = {"hot": 5, "small": 3, None: 2, "absent": 4, "unwanted": 0}


def assert_within_one_block(schedule: list, weights: dict) -> None:
    block_counts = Counter()
    for slot, source in enumerate(schedule, 1):
        block_counts[source] += 1
        for name, weight in weights.items():
            assert (
                abs(block_counts[name] - Fraction(slot * weight, sum(weights.values())))
                < 1
            )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_schedule_lag_is_less_than_one_block(weights):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(build_pfair_schedule(weights))
        for slot in slots
    }
    assert_within_one_block(
        [source_by_slot[slot] for slot in range(sum(weights))] * 2,
        dict(enumerate(weights)),
    )


def test_mix_includes_all_documents_and_every_prefix_matches_weights(session):
    mix = (
        mix_sources(
            create_df_with_conflicts(session, SOURCE_DOCS_SCHEMA, ROWS),
            WEIGHTS,
            block_size=4,
        )
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in mix] == list(range(len(mix)))
    assert all(
        row.release <= row.slot == row.position // 4 < row.deadline for row in mix
    )
    assert all(row[name] == name for row in mix for name in CONFLICTING_COLUMNS)
    assert len({(row.slot, row.source) for row in mix}) == len(mix) // 4
    assert_within_one_block(
        [row.source for row in mix[::4]], {"hot": 5, "small": 3, None: 2}
    )
    assert Counter(row[:3] for row in mix if row.epoch == 0) == Counter(ROWS[:-1])
    sample_counts = Counter(row.doc_id for row in mix if row.source == "small").values()
    assert max(sample_counts) - min(sample_counts) <= 1


def test_order_depends_on_seed_not_partitioning(spark):
    def collect_mix(num_partitions: int, seed: int) -> list:
        docs_df = frame(spark, SOURCE_DOCS_SCHEMA, ROWS).repartition(num_partitions)
        return (
            mix_sources(docs_df, WEIGHTS, block_size=2, repeat=False, seed=seed)
            .orderBy("position")
            .collect()
        )

    baseline = collect_mix(1, seed=0)
    assert baseline == collect_mix(5, seed=0) != collect_mix(1, seed=1)
    assert [(row.position, row.epoch) for row in baseline] == [
        (position, 0) for position in range(len(baseline))
    ]
    assert sum(row.source == "small" for row in baseline) == 10


def test_blocks_support_custom_size_expression(spark):
    docs_df = frame(
        spark,
        SOURCE_DOCS_SCHEMA,
        [(n, "long", "x" * 20) for n in range(100)]
        + [(n, "short", "x") for n in range(900)],
    )
    mix_df = mix_sources(
        docs_df, {"long": 1, "short": 1}, block_size=100, size=length("text")
    )
    sizes = dict(mix_df.groupBy("source").agg(F.sum(length("text"))).collect())
    assert sizes == {"long": 2000, "short": 1900}


def test_temperature_weights_empty_input_and_weight_validation(spark):
    docs_df = frame(spark, SOURCE_DOCS_SCHEMA, [(1, "a", "")] * 9 + [(2, None, "")])
    assert compute_temperature_weights(docs_df, exponent=0.5) == {"a": 7500, None: 2500}
    assert (
        mix_sources(
            docs_df.limit(0), compute_temperature_weights(docs_df.limit(0))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(docs_df, {"a": 0.5})
