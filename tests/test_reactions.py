"""Compare message counts around gifts with brute-force results, with and without skew. All records are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest

from chatlake.analytics.reactions import room_reactions
from chatlake.session import TASK_ROWS_KEY
from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_stage_metrics,
)

CHAT_SCHEMA = (
    "bj_id string, b_start_time bigint, user_id string, chat_now bigint, chat_id bigint"
)
GIFTS_SCHEMA = "bj_id string, b_start_time bigint, user_id string, now_time bigint, gift_id bigint, balloon_num int"


def records(seed: int, count: int) -> list[tuple]:
    """Generate rows spanning a chunk boundary, skewed towards one broadcast, with nulls, duplicates and reused IDs."""
    rng = Random(seed)
    rooms = [("busy", 0)] * 6 + [("busy", 1), ("", 0), (None, 0), ("busy", None)]
    users = ["ann", "bob", "", None]
    rows = [
        (*rng.choice(rooms), rng.choice(users), rng.randint(-40_000, 40_000), n)
        for n in range(count)
    ]
    edge_cases = [
        (None, -1),
        (5, None),
        (1, -2),
        (2, -2),
        (-1, -2),
        (-1000, -3),
        (2**63 - 1, -4),
        (-(2**63), -5),
    ]
    return (
        rows
        + rows[::3]
        + [
            (bj_id, 0, "ann", *ts_and_id)
            for bj_id in ("busy", "")
            for ts_and_id in edge_cases
        ]
    )


@pytest.mark.parametrize("task_rows", [200_000, 400], ids=["calm", "one-crowded"])
def test_reactions_count_messages_from_other_users(spark, task_rows):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, task_rows)
    chat = records(1, 400)
    gifts = [(*row, None if row[2] == "bob" else 7) for row in records(2, 80)]
    messages = {
        (row[:2], row[2], row[3] // 1000, row[4]) for row in chat if None not in row[:4]
    }

    def build_expected_row(gift: tuple) -> tuple:
        offsets = [
            second - gift[3] // 1000
            for room, user, second, _ in messages
            if room == gift[:2] and user != gift[2]
        ]
        return (
            *gift[4:],
            sum(-20 <= offset < 0 for offset in offsets),
            sum(0 < offset <= 20 for offset in offsets),
        )

    actual_df = room_reactions(
        frame(session, CHAT_SCHEMA, chat), frame(session, GIFTS_SCHEMA, gifts)
    )
    assert_same_rows(
        actual_df.collect(),
        [build_expected_row(gift) for gift in set(gifts) if None not in gift[:5]],
    )


def test_unskewed_input_uses_one_shuffle_and_two_sorts(spark):
    actual_df = room_reactions(
        frame(spark, CHAT_SCHEMA, records(1, 50)),
        frame(spark, GIFTS_SCHEMA, [("busy", 0, "ann", 5, 1, 7)]),
    )
    assert re.findall(
        r"^\(\d+\) (\w*(?:Exchange|Sort|Join))", get_physical_plan(actual_df), re.M
    ) == ["Exchange", "Sort", "Sort"]


def test_heavily_duplicated_input_is_deduplicated_before_shuffle(spark):
    duplicates_df = frame(spark, CHAT_SCHEMA, [("bj", 0, "bob", 0, 1)] * 30_000)
    gifts_df = frame(spark, GIFTS_SCHEMA, [("bj", 0, "ann", 1000, 1, 7)])
    actual = []
    stages = collect_stage_metrics(
        spark, lambda: actual.extend(room_reactions(duplicates_df, gifts_df).collect())
    )
    assert actual == [(1, 7, 1, 0)]
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 100
