"""Compare operators with brute-force results on skewed random data, where a third of the rows share one key."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from os.path import commonprefix
from random import Random
from time import monotonic

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from chatlake.operators import graphs, intervals, ordered, ranking, temporal
from chatlake.operators.fuzzy import MAX_SHORT_LENGTH, match_within_one_edit
from chatlake.operators.joins import lookup_join, measure
from chatlake.operators.nearest import join_nearest_interval
from chatlake.operators.overlap import find_overlapping_sets
from chatlake.session import BROADCAST_THRESHOLD_KEY, TASK_ROWS_KEY
from tests.support import assert_same_rows, frame, get_physical_plan

LEFT_SCHEMA = "key string, left_at bigint, left_id bigint"
RIGHT_SCHEMA = "key string, right_at bigint, right_id bigint"
INTERVALS_SCHEMA = "key string, start bigint, end bigint, label string"
KEY_AND_ORDER_COLUMNS = (["key"], ("left_at", "left_id"), ("right_at", "right_id"))


def random_events(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    keys = ["hot"] * 4 + ["", *"abcdef", f"only{seed}"]
    return [
        (rng.choice(keys), rng.randint(-40, 40), event_id) for event_id in range(count)
    ]


def random_intervals(count: int) -> list[tuple]:
    """Generate intervals of widely varying lengths, including zero-length and reversed ones."""
    rng = Random(count)
    lengths = [-9, -1, 0, 0, 0, 0, 1, 1, 2, 3]
    rows = [
        (key, ts * 9, ts * 9 + rng.choice(lengths), rng.choice("xyz"))
        for key, ts, _ in random_events(3, count)
    ]
    return [
        *rows,
        ("hot", -(2**63), -30, "w"),
        ("hot", 25, 2**63 - 1, "w"),
        ("hot", -7, 6, "w"),
    ]


def group_by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(set(rows)):
        groups[row[0]].append(row)
    return groups


@pytest.fixture(scope="module")
def wide(spark):
    """Return a session that exposes skew: many shuffle partitions, with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, 1000)
    session.conf.set(BROADCAST_THRESHOLD_KEY, -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def max_task_row_fraction(df) -> float:
    """Return the fraction of rows in the largest partition. Summing the last column stops Spark from pruning it."""
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.sum(df.columns[-1]))
        .collect()
    )
    sizes = [size for _, size, _ in partition_stats]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("copies", [1, 150])
def test_ordered_window_functions_match_brute_force(session, copies):
    rows = random_events(1, 300)
    groups = ordered.build_ordered_groups(
        frame(session, LEFT_SCHEMA, rows + rows[:20] + rows[:1] * copies),
        ["key"],
        ["left_at", "left_id"],
        drop_copies=True,
    )
    actual = groups.add(
        place=ordered.position(),
        total=ordered.running_sum("left_id"),
        record=ordered.running_max("left_id", including_own=False),
        least_ahead=ordered.running_min("left_id", backwards=True),
        before=ordered.previous_row("left_id"),
        after=ordered.next_row("left_id"),
    )
    expected = []
    for group in group_by_key(rows).values():
        ids = [row[2] for row in group]
        neighbours = [None, *((row_id,) for row_id in ids), None]
        for n, row in enumerate(group):
            running_aggs = (sum(ids[: n + 1]), max(ids[:n], default=None), min(ids[n:]))
            expected.append((*row, n, *running_aggs, neighbours[n], neighbours[n + 2]))
    assert_same_rows(actual.rows().collect(), expected)


def test_ordered_groups_collect_into_lists_and_pages(session):
    rows = random_events(1, 300)
    groups = ordered.build_ordered_groups(
        frame(session, LEFT_SCHEMA, rows), ["key"], ["left_at", "left_id"]
    )
    ids_by_key = {
        key: [row[2] for row in group] for key, group in group_by_key(rows).items()
    }
    assert dict(groups.lists(ids="left_id").collect()) == ids_by_key
    expected_pages = [
        (key, n // 7, ids[n : n + 7])
        for key, ids in ids_by_key.items()
        for n in range(0, len(ids), 7)
    ]
    assert_same_rows(groups.pages("page", 7, ids="left_id").collect(), expected_pages)


def test_skewed_group_with_equal_timestamps_is_spread_across_partitions(wide):
    df = wide.range(30_000).selectExpr("if(id % 3 = 0, 0, id) key", "0 at", "id")
    assert max_task_row_fraction(df.repartition("key")) > 1 / 3
    numbered_df = (
        ordered.build_ordered_groups(df, ["key"], ["at", "id"])
        .add(place=ordered.position())
        .rows()
    )
    assert max_task_row_fraction(numbered_df) < 0.1


def test_query_planning_is_fast_with_max_segments(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, 10)
    session.conf.set("spark.sql.shuffle.partitions", ordered.MAX_SEGMENTS)
    groups = ordered.build_ordered_groups(
        session.range(30_000).selectExpr("id div 29000 key", "id"), ["key"], ["id"]
    )
    session.conf.set("spark.sql.shuffle.partitions", 8)
    numbered_df = groups.add(place=ordered.position()).rows()
    start_time = monotonic()
    get_physical_plan(numbered_df)
    assert monotonic() - start_time < 20
    assert_same_rows(
        numbered_df.collect(), [(n // 29000, n, n % 29000) for n in range(30_000)]
    )


def test_skewed_join_key_is_spread_across_partitions(wide):
    df = wide.range(30_000).selectExpr("if(id % 3 = 0, 0, id) key", "id")
    assert (
        max_task_row_fraction(
            lookup_join(
                df, wide.range(30_000).selectExpr("id key", "id value"), ["key"]
            )
        )
        < 0.1
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_builtin_join(session, how):
    df = frame(session, LEFT_SCHEMA, [*random_events(1, 200), (None, 0, -1)])
    lookup_df = frame(session, RIGHT_SCHEMA, random_events(2, 12))
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


def test_lookup_join_chooses_broadcast_by_byte_size_not_row_count(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, "9KB")
    df = frame(session, LEFT_SCHEMA, random_events(1, 10))
    small_df, large_df = (
        frame(session, "key string, text string", [("hot", "x" * length)])
        for length in (10, 10_000)
    )
    assert measure(large_df) - measure(small_df) == 9990
    assert "_salt" not in get_physical_plan(lookup_join(df, small_df, ["key"]))
    assert "_salt" in get_physical_plan(lookup_join(df, large_df, ["key"]))


def test_number_rows(wide):
    rows = random_events(1, 500)
    numbered_df = ranking.number_rows(
        frame(wide, LEFT_SCHEMA, rows), ["key", "left_at", "left_id"], "place"
    )
    assert_same_rows(
        numbered_df.collect(),
        [(*row, position) for position, row in enumerate(sorted(rows))],
    )


def test_zip_by_position_truncates_to_shortest_table(spark):
    column_values = {"a": "zyx", "b": "qp", "c": "1234"}
    tables = [
        (frame(spark, f"key int, {name} string", [(1, c) for c in values]), [name])
        for name, values in column_values.items()
    ]
    zipped_df = ranking.zip_by_position(["key"], "place", *tables)
    assert_same_rows(
        zipped_df.collect(), [(1, 0, "x", "p", "1"), (1, 1, "y", "q", "2")]
    )


def test_temporal_joins_match_brute_force(session):
    left_rows = random_events(1, 90)
    right_rows = random_events(2, 240)
    left_df = frame(session, LEFT_SCHEMA, left_rows)
    right_df = frame(session, RIGHT_SCHEMA, right_rows)
    pairs = [
        (*left, *right[1:])
        for left, right in product(left_rows, right_rows)
        if left[0] == right[0]
    ]

    in_band_df = temporal.band_join(
        left_df, right_df, ["key"], "left_at", "right_at", before=3, after=5
    )
    assert_same_rows(
        in_band_df.collect(), [pair for pair in pairs if -3 <= pair[3] - pair[1] <= 5]
    )

    forward_pairs = [pair for pair in pairs if pair[3] >= pair[1]]
    assert_same_rows(
        temporal.join_at_or_after(left_df, right_df, *KEY_AND_ORDER_COLUMNS).collect(),
        forward_pairs,
    )

    forward_times = {
        left: [pair[3] for pair in forward_pairs if pair[:3] == left]
        for left in left_rows
    }
    counts = [
        (*left, len(times), min(times, default=None))
        for left, times in forward_times.items()
    ]
    assert_same_rows(
        temporal.count_at_or_after(
            left_df, right_df.union(right_df), *KEY_AND_ORDER_COLUMNS
        ).collect(),
        counts,
    )

    backward_matches = {
        left: [pair[3:] for pair in pairs if pair[:3] == left and pair[3] <= left[1]]
        for left in left_rows
    }
    latest_matches = [
        (*left, *max(matches, default=(None, None)))
        for left, matches in backward_matches.items()
    ]
    assert_same_rows(
        temporal.as_of_join(
            left_df.union(left_df), right_df, *KEY_AND_ORDER_COLUMNS
        ).collect(),
        latest_matches,
    )


def test_incremental_band_join_excludes_pairs_of_old_rows(session):
    null_rows = [(None, 0, 300), ("hot", None, 301)]
    left_rows = random_events(1, 90)
    right_rows = random_events(2, 240)
    left_df = frame(session, LEFT_SCHEMA, 2 * left_rows + null_rows).withColumn(
        "new", col("left_id") % 3 == 0
    )
    right_df = frame(session, RIGHT_SCHEMA, 2 * right_rows + null_rows).withColumn(
        "new", col("right_id") % 2 == 0
    )
    pairs = [
        (*left, *right[1:])
        for left, right in product(left_rows, right_rows)
        if left[0] == right[0]
    ]
    expected = [
        pair
        for pair in pairs
        if -3 <= pair[3] - pair[1] <= 5 and 0 in (pair[2] % 3, pair[4] % 2)
    ]
    assert_same_rows(
        temporal.band_join(
            left_df, right_df, ["key"], "left_at", "right_at", 3, 5, "new"
        ).collect(),
        expected,
    )


def test_sliding_sums_cross_chunk_boundaries(spark):
    rows = [("hot", ts, ts % 7) for ts in Random(0).sample(range(-400, 400), 600)]

    def build_aggregates(axis):
        return {"sum": temporal.range_sum("left_id", axis, -2, 1)}

    actual_df = temporal.with_sliding_window(
        frame(spark, LEFT_SCHEMA, rows), ["key"], "left_at", 2, 1, build_aggregates
    )
    assert_same_rows(
        actual_df.collect(),
        [(*row, sum(v for _, ts, v in rows if -2 <= ts - row[1] <= 1)) for row in rows],
    )


@pytest.mark.parametrize("count", [30, 150], ids=["few", "crowded"])
def test_interval_joins_match_brute_force(session, count):
    points = random_events(1, 300)
    interval_rows = random_intervals(count)
    join_args = (
        frame(session, LEFT_SCHEMA, points),
        frame(session, INTERVALS_SCHEMA, interval_rows),
        ["key"],
        "left_at",
        "start",
        "end",
    )
    expected_contained, expected_nearest = [], []
    for key, ts, event_id in points:
        candidates = [row[1:] for row in interval_rows if row[0] == key]
        expected_contained += [
            (key, ts, event_id, start, end, label)
            for start, end, label in candidates
            if start <= ts <= end
        ]
        sort_keys = [
            (max(start - ts, ts - end, 0), -start, label)
            for start, end, label in candidates
        ]
        distance, _, label = min(sort_keys, default=(None, None, None))
        expected_nearest.append((key, ts, event_id, label, distance))
    assert_same_rows(intervals.interval_join(*join_args).collect(), expected_contained)
    assert_same_rows(
        join_nearest_interval(*join_args, "label").collect(), expected_nearest
    )


def test_merge_overlapping(session):
    interval_rows, merged = random_intervals(300), []
    for key, start, end, _ in sorted(row for row in interval_rows if row[1] <= row[2]):
        if merged and merged[-1][0] == key and start <= merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([key, start, end])
    actual_df = intervals.merge_overlapping(
        frame(session, INTERVALS_SCHEMA, interval_rows), ["key"], "start", "end"
    )
    assert_same_rows(actual_df.collect(), merged)


def test_fuzzy_match_finds_all_pairs_within_one_edit(spark):
    def is_within_one_edit(a: str, b: str) -> bool:
        prefix_len = len(commonprefix([a, b]))
        return any(
            a[prefix_len + skip_a :] == b[prefix_len + skip_b :]
            for skip_a, skip_b in product((0, 1), repeat=2)
        )

    strings = {
        "".join(letters)
        for length in range(5)
        for letters in product("a별🎈", repeat=length)
    }
    for length in (MAX_SHORT_LENGTH, MAX_SHORT_LENGTH + 1, 65536):
        base_text = "".join(Random(length).choices("a별🎈", k=length))
        for position, num_deleted, inserted in product(
            (0, 3, 4, length // 2, length - 1, length), (0, 1), ("", "z")
        ):
            strings.add(
                base_text[:position] + inserted + base_text[position + num_deleted :]
            )
    df = frame(spark, "text string", [(string,) for string in strings])
    expected = [
        (a, b, int(a != b))
        for a, b in product(strings, repeat=2)
        if is_within_one_edit(a, b)
    ]
    assert_same_rows(match_within_one_edit(df, df).collect(), expected)


def test_overlap_counts_include_member_shared_by_all_sets(session):
    rng = Random(0)
    sets = {
        set_id: {0, *rng.sample(range(1, 30), rng.randrange(6))} for set_id in range(40)
    }
    df = frame(
        session,
        "set_id int, member int",
        [(set_id, member) for set_id in sets for member in sets[set_id]] * 2,
    )
    pairs = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
    ]
    assert_same_rows(
        find_overlapping_sets(df).collect(), [pair for pair in pairs if pair[-1] >= 2]
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = Random(0).sample(range(2000), 2000)
    star = range(2000, 2500)
    edges = [*pairwise(chain), *((star[-1], leaf) for leaf in star)]
    components = defaultdict(set)
    for node, component in graphs.connected_components(
        frame(spark, "a int, b int", edges)
    ).collect():
        components[component].add(node)
    assert sorted(components.values(), key=min) == [set(chain), set(star)]


def test_hop_distances_use_shortest_path_in_cycle(spark):
    cycle = [(f"m{n}", f"g{(n + step) % 7}") for n in range(7) for step in (0, 1)]
    large_group = [
        (member, "crowd") for member in ["m1", "m2", *(f"c{n}" for n in range(200))]
    ]
    memberships_df = frame(
        spark,
        "member string, group string",
        [*cycle, *cycle, *large_group, ("apart", "alone")],
    )
    expected = [
        ("m0", 0, "g0"),
        ("m6", 0, "g0"),
        ("m1", 1, "g1"),
        ("m5", 1, "g6"),
        ("m4", 2, "g5"),
        ("m3", 3, "g3"),
    ]
    expected += [(member, 2, "crowd") for member, _ in large_group[1:]]
    assert_same_rows(graphs.hop_distances(memberships_df, "g0").collect(), expected)


def test_page_rank_with_dangling_and_isolated_nodes(spark):
    nodes = "abcde"
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("d", "a", 1)]
    out_weights = sum(
        (Counter({source: weight}) for source, _, weight in edges), Counter()
    )
    scores = dict.fromkeys(nodes, 1 / 5)
    for _ in range(8):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes if node not in out_weights) / 5
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {node: 0.15 / 5 + 0.85 * contributions[node] for node in nodes}
    nodes_df = frame(spark, "node string", [(node,) for node in nodes])
    actual_df = graphs.page_rank(
        nodes_df, frame(spark, "source string, target string, weight int", edges), 8
    )
    assert dict(actual_df.collect()) == pytest.approx(scores, rel=1e-12)


def test_band_join_spreads_skewed_bin_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, -1)
    left_df = session.range(500).selectExpr(
        "'hot' AS key", "0L AS left_at", "id AS left_id"
    )
    right_df = session.range(20_000).selectExpr(
        "'hot' AS key", "0L AS right_at", "id AS right_id"
    )
    joined_df = temporal.band_join(
        left_df, right_df, ["key"], "left_at", "right_at", 20, 20
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000_000
    assert max(partition_sizes) <= 2 * sum(partition_sizes) / 8


@pytest.mark.parametrize(("length", "broadcasts"), [(1, 2), (50_000, 1)])
def test_segment_carryover_is_broadcast_only_below_threshold(spark, length, broadcasts):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, 20)
    session.conf.set(BROADCAST_THRESHOLD_KEY, "100k")
    df = session.range(200).selectExpr(
        "'hot' AS key", "id", f"repeat('x', {length}) AS text"
    )
    with_next_df = (
        ordered.build_ordered_groups(df, ["key"], ["id"])
        .add(after=ordered.next_row("text"))
        .rows()
    )
    assert (
        len(
            re.findall(
                r"^\(\d+\) BroadcastExchange",
                get_physical_plan(with_next_df),
                re.MULTILINE,
            )
        )
        == broadcasts
    )
    assert with_next_df.filter("after.text = text").count() == 199


def test_hop_distances_scan_fewer_edges_in_later_iterations(spark, monkeypatch):
    edge_counts = []

    def spy_lookup_join(df, lookup_df, keys, *args, **kwargs):
        if keys == ["member"]:
            edge_counts.append(df.count())
        return lookup_join(df, lookup_df, keys, *args, **kwargs)

    monkeypatch.setattr(graphs, "lookup_join", spy_lookup_join)
    chain = [(f"m{n}", f"g{n + step}") for n in range(6) for step in (0, 1)]
    actual_df = graphs.hop_distances(
        frame(spark, "member string, group string", chain), "g0"
    )
    assert_same_rows(actual_df.collect(), [(f"m{n}", n, f"g{n}") for n in range(6)])
    assert edge_counts == sorted(edge_counts, reverse=True)
    assert edge_counts[-1] < edge_counts[0] / 4
