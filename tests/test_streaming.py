"""Test streaming jobs with late data, duplicates across batches and mid-batch failures. All records are synthetic."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from chatlake.functions.times import DAY_MS, MAX_TIME_MS, MINUTE_MS
from chatlake.jobs.load import load_chat
from chatlake.schemas import CHAT_LOG, GIFT_LOG, LINES, NICK_REQUESTS
from chatlake.session import BROADCAST_THRESHOLD_KEY
from chatlake.sources.stores import CellStore, open_table, get_quarantine_table
from chatlake.sources.table import Table
from chatlake.streaming import alerts, spikes, stores, totals
from chatlake.streaming.journal import append_new_records
from chatlake.streaming.runner import read_stream
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    chat_line,
    chat_payload,
    frame,
    make_lines_df,
    collect_stage_metrics,
)

BASE_RECORD = {"bj_id": "bj", "b_start_time": 0, "user_id": "ann", "user_nick": "Ann"}
YEAR_MS = 365 * DAY_MS


def make_chat_record(chat_id: int, event_time_ms: int | None, **overrides) -> dict:
    return {**BASE_RECORD, "chat_id": chat_id, "chat_now": event_time_ms, **overrides}


def gave(gift_id: int, event_time_ms: int, amount: int | None = 1) -> dict:
    return {
        **BASE_RECORD,
        "gift_id": gift_id,
        "now_time": event_time_ms,
        "balloon_num": amount,
    }


class StreamHarness:
    """Manage the input directories and target table of a streaming job under test."""

    def __init__(self, spark, folder, job, *schemas: str) -> None:
        self.job = job
        self.table = Table(spark, folder / "target")
        self.inboxes = {
            folder / f"inbox{index}": schema for index, schema in enumerate(schemas)
        }

    def deliver(self, *rows_per_source: list) -> StreamHarness:
        for (input_dir, schema), rows in zip(
            self.inboxes.items(), rows_per_source, strict=True
        ):
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(schema, rows), input_dir / f"{uuid4().hex}.parquet"
            )
        return self

    def run(self):
        streams = (
            read_stream(self.table.spark, str(input_dir), schema)
            for input_dir, schema in self.inboxes.items()
        )
        query = self.job(*streams, target=self.table.root)
        query.awaitTermination()
        return query

    def rows(self, *columns: str) -> list:
        return (
            open_table(self.table.spark, self.table.root)
            .read()
            .select(*columns)
            .collect()
        )


@pytest.fixture
def feed_for(spark, tmp_path):
    return partial(StreamHarness, spark, tmp_path)


@pytest.fixture
def run_roughly(run_with_stops):
    """Run the second batch with failures between writes, then replay it as if it had failed after the last write."""

    def run_and_replay(harness: StreamHarness) -> None:
        run_with_stops(harness.run)
        for commit_file in Path(harness.table.root, "checkpoint", "commits").glob(
            "*1*"
        ):
            commit_file.unlink()
        replay_progress = harness.run().recentProgress[0]
        assert replay_progress.batchId == 1
        assert "addBatch" in replay_progress.durationMs

    return run_and_replay


def test_late_message_is_merged_into_existing_cell_in_order(
    spark, feed_for, run_roughly
):
    harness = feed_for(stores.stream_cells, LINES)
    load_chat(
        make_lines_df(spark, bulk=[chat_line("loaded"), chat_line("kept", now=5)]),
        harness.table.root,
    )
    harness.deliver(
        [("b", 1, chat_line("third 🎈")), ("a", 1, chat_line("first"))]
    ).run()
    run_roughly(
        harness.deliver(
            [
                ("a", 2, chat_line("first")),
                ("a", 3, "bad"),
                ("bulk", 1, chat_line("loaded")),
            ]
        )
    )
    expected = [
        (chat_payload("loaded", "first", "first", "third 🎈"),),
        (chat_payload("kept"),),
    ]
    assert_same_rows(harness.rows("payload"), expected)
    assert get_quarantine_table(harness.table).read().count() == 1
    CellStore(spark, harness.table.root).settle()
    assert len(harness.table.folders()) == 1
    assert_same_rows(harness.rows("payload"), expected)


@pytest.mark.parametrize(
    ("job", "schema", "record"),
    [
        (stores.stream_cells, LINES, lambda n: ("a", n, chat_line(user=f"u{n}"))),
        (
            stores.stream_nick_windows,
            CHAT_LOG,
            lambda n: make_chat_record(n, n, user_id=f"u{n}"),
        ),
        (
            totals.stream_minute_figures,
            CHAT_LOG,
            lambda n: make_chat_record(n, n * MINUTE_MS),
        ),
    ],
    ids=["cells", "nicknames", "minutes"],
)
def test_single_row_batch_writes_one_row(feed_for, job, schema, record):
    harness = feed_for(job, schema)
    harness.deliver(list(map(record, range(1, 100)))).run()
    initial_dirs = set(harness.table.folders())
    harness.deliver([record(100)]).run()
    (new_dir,) = set(harness.table.folders()) ^ initial_dirs
    assert pq.read_table(new_dir).num_rows == 1
    assert len(harness.rows("*")) == 100


def test_journal_scan_is_pruned_to_batch_time_range(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    day_df = session.range(8000).selectExpr("id", "id * 10000 AS ms")
    append_new_records(day_df, 0, str(tmp_path), ["id"], "ms")
    history_df = append_new_records(
        day_df.filter("id = 4500"), 1, str(tmp_path), ["id"], "ms", reach_ms=10_000
    ).earlier
    assert len(history_df.collect()) == 3
    scan = history_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 8000 / 4


def test_late_record_extends_nick_window(feed_for, run_roughly):
    harness = feed_for(stores.stream_nick_windows, CHAT_LOG)
    harness.deliver([make_chat_record(1, YEAR_MS), make_chat_record(2, None)]).run()
    run_roughly(
        harness.deliver(
            [make_chat_record(3, -5), make_chat_record(4, 9, user_nick=None)]
        )
    )
    assert harness.rows("user_nick", "nick_start_ms", "nick_end_ms") == [
        ("Ann", -5, YEAR_MS)
    ]


def test_running_stream_processes_new_files(spark, feed_for):
    harness = (
        feed_for(stores.stream_nick_windows, CHAT_LOG)
        .deliver([make_chat_record(1, 5)])
        .deliver([make_chat_record(2, 6)])
    )
    (input_dir,) = harness.inboxes
    query = harness.job(
        read_stream(spark, str(input_dir), CHAT_LOG, max_files=1),
        harness.table.root,
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        harness.deliver([make_chat_record(3, 7)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert harness.rows("nick_start_ms", "nick_end_ms") == [(5, 7)]
    assert harness.table.version().number == 3


def test_minute_metrics_include_late_records_and_ignore_duplicates(
    feed_for, run_roughly
):
    harness = feed_for(totals.stream_minute_figures, CHAT_LOG)
    harness.deliver(
        [make_chat_record(1, 5, all_viewer=9), make_chat_record(2, YEAR_MS)]
    ).run()
    late_records = [
        make_chat_record(1, 5, all_viewer=9),
        make_chat_record(3, 6),
        make_chat_record(4, 7, user_id="bob"),
        make_chat_record(5, 8, user_id=None),
    ]
    run_roughly(harness.deliver(late_records))
    metrics = harness.rows(
        "minute_ms", "message_count", "chatter_count", "peak_viewers"
    )
    assert_same_rows(metrics, [(0, 4, 2, 9), (YEAR_MS, 1, 1, None)])


def test_gifts_are_counted_exactly_once(feed_for, run_roughly):
    harness = feed_for(totals.stream_daily_gifts, GIFT_LOG)
    harness.deliver([gave(1, 5, 2**31 - 1), gave(2, YEAR_MS, -3)]).run()
    run_roughly(
        harness.deliver([gave(1, 5, 2**31 - 1), gave(3, 5, 2), gave(4, 5, None)])
    )
    expected = [(date(1970, 1, 1), 2, 2**31 + 1), (date(1971, 1, 1), 1, -3)]
    assert_same_rows(harness.rows("gift_day", "gift_count", "balloons"), expected)
    assert get_quarantine_table(harness.table).read().select("gift_id").collect() == [
        (4,)
    ]


def test_join_across_midnight_emits_pair_once_when_either_side_is_late(
    feed_for, run_roughly
):
    harness = feed_for(alerts.stream_gift_context, GIFT_LOG, CHAT_LOG)
    gifts = [gave(1, DAY_MS + 999), gave(2, YEAR_MS)]
    chat = [
        make_chat_record(1, YEAR_MS - 1),
        make_chat_record(2, DAY_MS - 20_000),
        make_chat_record(3, DAY_MS - 20_001),
        make_chat_record(4, DAY_MS + 1000),
    ]
    harness.deliver(gifts[:1], chat[:1]).run()
    run_roughly(harness.deliver(gifts, chat))
    assert_same_rows(harness.rows("gift_id", "chat_id"), [(1, 2), (2, 1)])


@pytest.fixture
def large_batches(spark, tmp_path):
    """Return a gift and chat stream harness in which a few dozen records exceed the broadcast threshold."""
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, "1k")
    return StreamHarness(
        session, tmp_path, alerts.stream_gift_context, GIFT_LOG, CHAT_LOG
    )


def test_large_batch_join_has_bounded_read_amplification(spark, large_batches):
    chat = [make_chat_record(n, n * 1000) for n in range(2000)]
    large_batches.deliver([gave(1, 105_000)], chat[:100]).run()
    stages = collect_stage_metrics(
        spark, large_batches.deliver([gave(2, 110_000)], chat[100:]).run
    )
    expected = [(1, n) for n in range(85, 106)] + [(2, n) for n in range(90, 111)]
    assert_same_rows(large_batches.rows("gift_id", "chat_id"), expected)
    assert 1900 < sum(stage.inputRecords() for stage in stages) < 10 * 1900


@pytest.mark.parametrize("copies", [2, 40])
def test_large_single_source_batch_drops_late_duplicates_and_incomplete_records(
    large_batches, copies
):
    chat = [make_chat_record(n, n) for n in range(60)]
    large_batches.deliver(
        [gave(50, 900, None), gave(50, 900, None), gave(51, None)], chat[:40]
    ).run()
    large_batches.deliver(
        [],
        [
            *chat[40 - copies :],
            make_chat_record(60, None),
            make_chat_record(61, 5, user_id=None),
        ],
    ).run()
    large_batches.deliver([], []).run()
    pairs = large_batches.rows("gift_id", "chat_id", "balloon_num", "chat_text")
    assert_same_rows(pairs, [(50, n, None, None) for n in range(60)])


def test_watch_list_alerts_once_per_request_and_message(spark, feed_for, run_roughly):
    requests_df = frame(
        spark, NICK_REQUESTS, [(1, "Ann"), (2, "Ann"), (3, None), (4, "")]
    )
    harness = feed_for(
        partial(alerts.stream_watch_list, requests=requests_df), CHAT_LOG
    )
    harness.deliver(
        [make_chat_record(7, None), make_chat_record(8, 5, user_nick=None)]
    ).run()
    run_roughly(
        harness.deliver(
            [
                make_chat_record(7, None),
                make_chat_record(9, -5, user_nick=""),
                make_chat_record(10, 5, user_nick="ann"),
            ]
        )
    )
    assert_same_rows(harness.rows("request_id", "chat_id"), [(1, 7), (2, 7), (4, 9)])


def assign_ids_by_event_time(records: list[dict]) -> list[dict]:
    """Return the records with chat IDs derived from event time to simulate on-time arrival."""
    return [
        {**record, "chat_id": 10 * record["chat_now"] + record["chat_id"]}
        for record in records
    ]


def test_spike_alerts_immediately_and_steady_traffic_does_not(spark, feed_for):
    harness = feed_for(spikes.stream_spikes, CHAT_LOG)
    spike_ms = 30 * MINUTE_MS
    baseline = [make_chat_record(0, ms) for ms in range(0, spike_ms, 10_000)]
    high_traffic = [
        make_chat_record(1, ms, bj_id="busy") for ms in range(0, spike_ms + 5000, 500)
    ]
    bad_records = [make_chat_record(2, 20 * MINUTE_MS)] * 50 + [
        make_chat_record(3, MAX_TIME_MS),
        make_chat_record(4, None),
    ]
    harness.deliver(
        assign_ids_by_event_time(baseline + high_traffic) + bad_records
    ).run()
    assert harness.rows("bj_id") == []

    burst = assign_ids_by_event_time(
        [make_chat_record(2, spike_ms + n) for n in range(12)]
    )
    late_records = [make_chat_record(100 + n, 10 * MINUTE_MS) for n in range(50)]
    harness.deliver(burst[:8] + late_records).run()
    assert harness.rows("bj_id", "slot_ms", "message_count", "usual_count") == [
        ("bj", spike_ms, 8, 1.0)
    ]

    harness.deliver(burst).run()
    assert len(harness.rows("bj_id")) == 1
    assert (
        Table(spark, f"{harness.table.root}/recent").read().count()
        < len(high_traffic) / 10
    )


def test_spike_alerts_on_day_eight_after_future_dated_record(feed_for, run_roughly):
    harness = feed_for(spikes.stream_spikes, CHAT_LOG)
    now = 8 * DAY_MS
    baseline = assign_ids_by_event_time(
        [make_chat_record(0, ms) for ms in range(now - 120 * MINUTE_MS, now, 10_000)]
    )
    future_record = make_chat_record(baseline[359]["chat_id"] + 1, now + 2 * DAY_MS)
    harness.deliver([*baseline[:360], future_record]).run()
    run_roughly(
        harness.deliver(
            baseline[360:]
            + assign_ids_by_event_time([make_chat_record(0, now + n) for n in range(9)])
        )
    )
    assert harness.rows("slot_ms", "message_count", "usual_count") == [(now, 9, 1.0)]
    assert get_quarantine_table(harness.table).read().select("chat_now").collect() == [
        (future_record["chat_now"],)
    ]
