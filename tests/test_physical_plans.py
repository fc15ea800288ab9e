"""Test the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest

from chatlake.analytics.scans import scan_columns
from chatlake.functions.times import DAY_MS
from chatlake.jobs.load import store_cells
from chatlake.plans.catalog import PLANS
from chatlake.plans.common import (
    DEFAULT_FAMILY,
    DEFAULT_NICK,
    DEFAULT_SECOND_NICK,
    DEFAULT_USER,
)
from chatlake.schemas import CELLS
from chatlake.sources.datasets import read_dataset
from tests.awkward_data import write_tables
from tests.support import FAMILY_MS, frame, get_physical_plan, row_key


@pytest.fixture
def plan(spark, awkward_dir):
    return lambda name: get_physical_plan(PLANS[name](spark, str(awkward_dir)))


def test_scan_pushes_down_family_user_and_time_filters(plan):
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan("user_chat_time_range"))
    for predicate in (
        f"EqualTo(col_family,{DEFAULT_FAMILY})",
        f"EqualTo(qualifier,{DEFAULT_USER})",
        "LessThan(ts_ms",
    ):
        assert predicate in pushed_filters


def test_small_lookup_pushes_down_family_and_qualifier_filters(spark, awkward_dir):
    lookup_df = frame(
        spark, "col_family string, qualifier string", [("7", "ann"), ("8", "bob")]
    )
    physical_plan = get_physical_plan(
        scan_columns(read_dataset(spark, str(awkward_dir), "chat_cells"), lookup_df)
    )
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", physical_plan)
    assert "In(col_family" in pushed_filters
    assert "In(qualifier" in pushed_filters


@pytest.mark.parametrize(
    "name",
    ["list_families", "audit_nick_index", "gift_lookback_counts", "viewer_sessions"],
)
def test_unused_text_and_payload_columns_are_pruned(plan, name):
    schemas = re.findall(r"ReadSchema: (.*)", plan(name))
    assert schemas
    assert not re.search("payload|chat_text", " ".join(schemas))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("audit_row_keys", 0),
        ("lookup_nick_in_window", 0),
        ("next_chat", 1),
        ("gift_last_chat", 1),
    ],
)
def test_number_of_shuffles(plan, name, shuffles):
    assert len(re.findall(r"^\(\d+\) Exchange", plan(name), re.MULTILINE)) == shuffles


@pytest.mark.parametrize("name", ["top_donors_per_broadcaster", "chat_highlights"])
def test_rankings_apply_partial_limit_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "gift_lookback_join",
        "gift_chat_band_join",
        "shared_nick_overlaps",
        "number_chat_records",
    ],
)
def test_plan_avoids_nested_loops_single_partitions_and_python_udfs(plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|EvalPython", plan(name)
    )


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Create a data directory with synthetic chat cells in five daily partitions, only one of which is indexed."""
    index_rows = [
        (nick, DEFAULT_USER, nick, FAMILY_MS, 0, 9000)
        for nick in (DEFAULT_NICK, DEFAULT_SECOND_NICK)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("lake"),
        {"nick_index": index_rows, "nick_requests": [(1, DEFAULT_NICK)]},
    )
    cells = [
        (row_key("bj", 1), str(FAMILY_MS + day * DAY_MS), DEFAULT_USER, 1, b"")
        for day in range(5)
    ]
    store_cells(frame(spark, CELLS, cells), data_dir / "chat_cells")
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    ["scan_user_chat", "chat_wide_view", "lookup_nick_in_window", "lookup_nick_batch"],
)
def test_plan_prunes_day_partitions(spark, lake, name):
    result_df = PLANS[name](spark, lake)
    assert result_df.count() == 1
    assert re.findall(r"day_no=(\d+)", " ".join(result_df.inputFiles())) == [
        str(FAMILY_MS // DAY_MS)
    ]


def test_batch_lookup_pushes_down_family_filter(plan):
    assert re.search(r"PushedFilters: .*In\(col_family", plan("lookup_nick_batch"))
