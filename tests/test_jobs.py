"""Test the on-disk output of batch jobs, including after interruptions and reruns. All data is synthetic."""

from __future__ import annotations

import logging
import struct
from math import log
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from chatlake import schemas
from chatlake.analytics.scans import scan
from chatlake.functions.times import DAY_MS
from chatlake.jobs import (
    archive,
    delivery,
    export,
    indexing,
    ingest,
    load,
    migrate,
    offload,
    reports,
    retention,
)
from chatlake.jobs.search import build_text_index, search_chat
from chatlake.sources import files
from chatlake.sources.catalog import create_database, list_tables
from chatlake.sources.logs import CHAT_FORMAT, GIFT_FORMAT
from chatlake.sources.stores import CellStore, get_quarantine_table
from chatlake.sources.table import PINNED, Table
from tests.support import (
    FAMILY_MS,
    assert_same_rows,
    chat_line,
    chat_payload,
    frame,
    make_gift_line,
    make_lines_df,
    row_key,
)

FAMILY = str(FAMILY_MS)


def make_cell(
    *texts: str, ms: int = FAMILY_MS, user: str = "ann", family: int | str = FAMILY_MS
) -> tuple:
    return row_key("bj", ms), str(family), user, ms, chat_payload(*texts)


def list_parquet_files(table: Table) -> list[Path]:
    return sorted(
        path
        for directory in table.folders()
        for path in Path(directory).rglob("*.parquet")
    )


def read_column_from_disk(root: Path, column: str) -> list:
    """Return a column's sorted values from all of a table's data files, including superseded ones."""
    paths = (root / "data").rglob("*.parquet")
    return sorted(
        value
        for path in paths
        for value in pq.ParquetFile(path).read()[column].to_pylist()
    )


def with_read_counter(df, column: str):
    """Return an instrumented DataFrame and an accumulator that counts per-row evaluations of the column."""
    read_count = df.sparkSession.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda value: read_count.add(1) or value, df.schema[column].dataType
    ).asNondeterministic()
    return df.withColumn(column, counting_udf(column)), read_count


@pytest.fixture(scope="module")
def uncoalesced(spark):
    """Return a session with AQE partition coalescing disabled, so even small tables span multiple files."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_strict_ingest_reports_malformed_line_and_leaves_table_unchanged(
    spark, tmp_path
):
    lines_df = make_lines_df(spark, day1=[chat_line(), "cut\toff"])
    result = ingest.ingest_log(lines_df, CHAT_FORMAT, tmp_path)
    assert result.row_count == 1
    assert get_quarantine_table(result.table).read().collect() == [
        ("chat", "day1", 2, "too_few_fields", "cut\toff")
    ]
    with pytest.raises(Exception, match="day1, line 2: too_few_fields"):
        ingest.ingest_log(lines_df, CHAT_FORMAT, tmp_path, strict=True)
    assert result.table.version().number == 1
    assert (
        ingest.ingest_log(
            make_lines_df(spark, day2=[chat_line()] * 2),
            CHAT_FORMAT,
            tmp_path,
            strict=True,
        ).row_count
        == 2
    )
    assert get_quarantine_table(result.table).read().isEmpty()


def test_interrupted_load_ingests_each_file_exactly_once(
    spark, tmp_path, run_with_stops
):
    lines_df = make_lines_df(
        spark,
        a=[make_gift_line(2**31 - 1)] * 2,
        b=[make_gift_line(-3, now=5), "bad"],
        c=["bad"],
    )
    assert ingest.append_new_files(lines_df, GIFT_FORMAT, tmp_path, max_files=1) == 1
    assert (
        run_with_stops(lambda: ingest.append_new_files(lines_df, GIFT_FORMAT, tmp_path))
        == 2
    )
    assert ingest.append_new_files(lines_df, GIFT_FORMAT, tmp_path) == 0
    expected = [
        ("a", 2, 0, 2**32 - 2, FAMILY_MS),
        ("b", 1, 1, -3, 5),
        ("c", 0, 1, 0, None),
    ]
    assert_same_rows(ingest.loaded_gift_files(spark, tmp_path).collect(), expected)


def test_load_overwrites_store_and_sorts_within_buckets(uncoalesced, tmp_path):
    rng = Random(0)
    lines = [
        chat_line(
            now=rng.randrange(9),
            user=f"u{n}",
            bj=f"b{rng.randrange(9)}",
            start=FAMILY_MS + rng.randrange(3),
        )
        for n in range(400)
    ]
    load.store_cells(
        frame(uncoalesced, schemas.CELLS, [make_cell("earlier")]), tmp_path
    )
    result = load.load_chat(make_lines_df(uncoalesced, day=lines), tmp_path, buckets=4)
    assert result.row_count == 400

    paths = list_parquet_files(result.table)
    cells = []
    for path in paths:
        for row in pq.ParquetFile(path).read().to_pylist():
            assert path.parent.name == f"bucket={row['row_key'][0]}"
            cells.append(
                (path.parent.name, row["col_family"], row["row_key"], row["qualifier"])
            )
    assert len(paths) > 4
    assert cells == sorted(cells)
    with pytest.raises(ValueError, match="has 4 buckets"):
        load.upsert_chat(make_lines_df(uncoalesced, day=lines), tmp_path, buckets=1)


def test_upsert_is_atomic_and_idempotent(spark, tmp_path, run_with_stops):
    cell_newer_than_key = (*make_cell(ms=2)[:3], 3, b"damaged")
    existing = [
        make_cell("old", ms=1),
        cell_newer_than_key,
        make_cell("other", family="legacy_cf"),
    ]
    store = load.store_cells(frame(spark, schemas.CELLS, existing), tmp_path).table
    lines_df = make_lines_df(
        spark,
        day=[
            chat_line("new", now=1),
            chat_line("stale", now=2),
            chat_line(start=7),
            "bad",
        ],
    )

    outcomes_df = run_with_stops(
        lambda: load.upsert_chat(lines_df, tmp_path),
        lambda: assert_same_rows(store.read().collect(), existing),
    )
    expected = {
        make_cell("new", ms=1): "replaced",
        existing[1]: "kept",
        existing[2]: "kept",
        make_cell("hi", family=7): "inserted",
    }
    assert {row[:-1]: row.outcome for row in outcomes_df.collect()} == expected
    load.upsert_chat(lines_df, tmp_path)
    assert_same_rows(store.read().collect(), expected)
    assert get_quarantine_table(store).read().count() == 1


def test_load_parses_each_line_once_and_cleans_up_staged_data_after_interruption(
    spark, tmp_path, run_with_stops
):
    lines_df, read_count = with_read_counter(
        make_lines_df(spark, day=[chat_line(now=1), chat_line(now=2), "bad"]),
        "raw_line",
    )
    load.load_chat(lines_df, tmp_path)
    load.upsert_chat(lines_df, tmp_path)
    assert read_count.value == 2 * 3
    run_with_stops(lambda: load.load_chat(lines_df, tmp_path))
    assert read_column_from_disk(tmp_path, "ts_ms") == [1, 2]


def test_export_replaces_previous_output_with_plain_sorted_gzip_parquet(
    uncoalesced, tmp_path, caplog
):
    cells = [
        make_cell("first", "second", ms=ms)
        for ms in Random(0).sample(range(1, 999), 300)
    ]
    corrupt_cell = (*make_cell(ms=0)[:4], b"\0\0")
    target = tmp_path / "export"
    with caplog.at_level(logging.INFO, "chatlake"):
        for rows in (
            [make_cell("earlier")],
            [*cells, corrupt_cell, make_cell("elsewhere", family=7)],
        ):
            export.export_chat_family(
                frame(uncoalesced, schemas.CELLS, rows), FAMILY, target
            )

    part_files = [pq.ParquetFile(path) for path in sorted(target.rglob("*.parquet"))]
    assert len(part_files) > 1
    assert f"written in {len(part_files)} partitions" in caplog.text
    assert {
        part.metadata.row_group(0).column(0).compression for part in part_files
    } == {"GZIP"}
    assert [row for part in part_files for row in part.read().to_pylist()] == [
        {
            "key": key,
            "bStartTime": FAMILY_MS,
            "userId": "ann",
            "chatText": "first",
            "timestamp": ms,
        }
        for key, _, _, ms, _ in sorted(cells)
    ]
    assert (
        uncoalesced.read.parquet(str(target)).count()
        == pq.read_table(target).num_rows
        == 300
    )
    assert uncoalesced.read.parquet(f"{target}.quarantine").collect() == [
        (*corrupt_cell, "damaged_payload")
    ]
    assert pq.read_table(f"{target}.earlier")["chatText"].to_pylist() == ["earlier"]


def test_export_decodes_once_and_rejects_directory_with_unrelated_files(
    spark, tmp_path
):
    cells_df, read_count = with_read_counter(
        frame(spark, schemas.CELLS, [make_cell("one", "two")]), "payload"
    )
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / ".draft-of-a-stopped-run").touch()
    assert export.export_messages(cells_df, tmp_path / "export").rows.count() == 2
    assert read_count.value == 1
    with pytest.raises(ValueError, match="not empty"):
        export.export_messages(cells_df, tmp_path)


@pytest.mark.parametrize("kind", ["parquet", "orc", "managed"])
def test_archive_rerun_overwrites_table_with_current_cells(spark, tmp_path, kind):
    database = f"archive_{kind}"
    create_database(spark, database, str(tmp_path / "database"))
    current_cells = [
        make_cell("one", ms=1),
        make_cell("two", ms=2),
        make_cell("other", user="bob"),
    ]
    for cells in (
        [make_cell("one", ms=1), make_cell("changed", ms=2), make_cell("left", ms=3)],
        current_cells,
        current_cells,
    ):
        args = (
            frame(spark, schemas.CELLS, cells),
            FAMILY,
            "ann",
            "ann_chat",
            f"{database}.ann",
        )
        if kind == "managed":
            archived_df = archive.archive_managed(*args)
        else:
            archived_df = archive.archive_external(*args, str(tmp_path / "files"), kind)
            assert list((tmp_path / "files").glob(f"*.{kind}"))
    assert_same_rows(
        archived_df.select("payload").collect(),
        [(chat_payload("one"),), (chat_payload("two"),)],
    )
    assert_same_rows(archived_df.collect(), spark.table("ann_chat").collect())
    assert list_tables(spark, database) == ["ann"]
    assert spark.catalog.getTable(f"{database}.ann").tableType == (
        "MANAGED" if kind == "managed" else "EXTERNAL"
    )


def test_delivery_overwrites_all_outputs_and_fails_on_incomplete_export(
    spark, tmp_path, monkeypatch
):
    lake_dir = tmp_path / "lake"
    export_dir = tmp_path / "exports"
    gift_lines_df = make_lines_df(spark, day=[make_gift_line(5), make_gift_line(-3)])
    for chat_lines in (
        [chat_line("earlier", user="gone")],
        [chat_line("안녕"), chat_line("again"), "bad"],
    ):
        report_df = delivery.process_delivery(
            make_lines_df(spark, day=chat_lines), gift_lines_df, lake_dir, export_dir
        )
    assert_same_rows(
        report_df.collect(),
        [("chat", FAMILY_MS, 2, 1, 1, 1, 6), ("gift", FAMILY_MS, 2, 1, 1, 1, -3)],
    )
    assert (
        read_column_from_disk(lake_dir / "chat_cells", "qualifier")
        == read_column_from_disk(lake_dir / "nick_index", "user_id")
        == ["ann"]
    )
    assert read_column_from_disk(lake_dir / "chat_cells" / "quarantine", "line_no") == [
        3
    ]
    assert pq.read_table(export_dir / "chat")["chatText"].to_pylist() == ["안녕"]

    monkeypatch.setattr(
        delivery,
        "with_library_names",
        lambda df: export.with_library_names(df).limit(0),
    )
    with pytest.raises(RuntimeError, match="export differs"):
        delivery.process_delivery(
            make_lines_df(spark, day=chat_lines), gift_lines_df, lake_dir, export_dir
        )


def test_interrupted_offload_does_not_lose_or_duplicate_records(
    spark, tmp_path, run_with_stops
):
    chat_cells = [
        make_cell("a", "a", ms=1, family=1),
        (*make_cell(ms=2, family=1)[:4], b"damaged"),
        make_cell("live", ms=3, family=2),
    ]
    gift_cells = [
        (*make_cell(ms=ms, family=family)[:4], struct.pack(">i", -7))
        for ms, family in [(4, 1), (10, 2)]
    ]
    paths = [
        tmp_path / name for name in ("chat", "gifts", "chat-archive", "gift-archive")
    ]
    for cells, path in zip((chat_cells, gift_cells), paths):
        load.store_cells(frame(spark, schemas.CELLS, cells), path)

    run_with_stops(lambda: offload.offload_finished(spark, *paths, cutoff_ms=10))
    assert [read_column_from_disk(path, "ts_ms") for path in paths[:2]] == [[3], [10]]
    assert pq.read_table(f"{paths[2]}.quarantine")["payload"].to_pylist() == [
        b"damaged"
    ]
    report_df = offload.offload_finished(spark, *paths, cutoff_ms=11)
    assert_same_rows(
        report_df.collect(),
        [("chat", "2", True, 1, 0, 0, 4), ("gift", "2", True, 1, 0, 0, -7)],
    )
    assert [sorted(pq.read_table(path)["ts_ms"].to_pylist()) for path in paths[2:]] == [
        [1, 1, 3],
        [4, 10],
    ]


def test_migration_recovers_from_interruption(spark, tmp_path, run_with_stops):
    unchanged_cells = [
        make_cell("early", ms=1, family="old"),
        make_cell("blocked", ms=7, family="old"),
        make_cell("there", ms=7, family=5),
    ]
    store_paths = {name: tmp_path / name for name in ("chat", "gift")}
    load.store_cells(
        frame(
            spark,
            schemas.CELLS,
            [*unchanged_cells, make_cell("moves", ms=DAY_MS, family="old")],
        ),
        store_paths["chat"],
    )
    load.store_cells(
        frame(spark, schemas.CELLS, [make_cell("moves", ms=5, family="old")]),
        store_paths["gift"],
    )
    run_with_stops(lambda: migrate.migrate_family(spark, store_paths, "old"))
    assert_same_rows(
        CellStore(spark, store_paths["chat"]).read().collect(),
        [*unchanged_cells, make_cell("moves", ms=DAY_MS, family=5)],
    )
    assert CellStore(spark, store_paths["chat"]).read_family("5").count() == 2
    assert CellStore(spark, store_paths["gift"]).read().collect() == [
        make_cell("moves", ms=5, family=5)
    ]


def test_index_compaction_recovers_from_interruption_between_truncate_and_rewrite(
    spark, tmp_path, run_with_stops
):
    entries = [
        ("b", "ann", "Ann", 7, 1, 2),
        ("a", "ann", "Ann", 7, None, 5),
        ("c", "ann", None, 7, 0, 9),
    ]
    index = indexing.store_nick_index(
        frame(spark, schemas.NICK_INDEX, entries), tmp_path
    ).table
    original_dirs = set(index.folders())
    row_counts = []

    def check_intermediate_state():
        row_counts.append(index.read().count())
        assert not original_dirs & set(index.superseded())

    result = run_with_stops(
        lambda: indexing.compact_index(spark, tmp_path), check_intermediate_state
    )
    assert row_counts == [3, 0]
    assert result.rows.collect() == [("a", "ann", "Ann", 7, 1, 5)]
    assert (
        indexing.compact_index(spark, tmp_path).rows.collect() == result.rows.collect()
    )


def test_index_merge_rerun_preserves_time_windows_and_ids(spark, tmp_path):
    entries = [("a", "ann", "Ann", 7, 10, 20), ("b", "ann", "Ann", 7, 5, 6)]
    index = indexing.store_nick_index(
        frame(spark, schemas.NICK_INDEX, entries), tmp_path
    ).table
    lines_df = make_lines_df(
        spark, day=[chat_line(now=30, start=7), chat_line(now=1, start=7, user="bob")]
    )
    indexing.merge_chat_index(lines_df, tmp_path)
    ann, bob = index.read().orderBy("user_id").collect()
    assert ann == ("a", "ann", "Ann", 7, 5, 30)
    assert bob[1:] == ("bob", "Ann", 7, 1, 1)
    indexing.merge_chat_index(lines_df, tmp_path)
    assert_same_rows(index.read().collect(), [ann, bob])


def test_expiry_drops_empty_families_without_rewriting_unaffected_partitions(
    spark, tmp_path
):
    retained_cells = [
        make_cell("new", ms=10, family=2),
        make_cell("later", ms=99, family=DAY_MS),
    ]
    cells_df = frame(
        spark,
        schemas.CELLS,
        [
            make_cell("old", ms=9, family=1),
            make_cell("old", ms=9, family=2),
            *retained_cells,
        ],
    )
    store = load.store_cells(cells_df, tmp_path).table
    original_dirs = set(store.folders())
    report_df = retention.expire_cells(spark, {"chat": tmp_path}, cutoff_ms=10)
    assert report_df.filter("dropped").collect() == [("chat", "1", 1, 0, None, True)]
    assert_same_rows(store.read().collect(), retained_cells)
    assert len(original_dirs & set(store.folders())) == 1
    assert read_column_from_disk(tmp_path, "ts_ms") == [10, 99]


def test_superseded_directories_from_previous_run_are_logged_but_not_deleted(
    spark, tmp_path, monkeypatch, caplog
):
    with monkeypatch.context() as patch:
        patch.setattr(files, "_THIS_RUN", "earlier")
        store = load.store_cells(
            frame(
                spark, schemas.CELLS, [make_cell("old", ms=9), make_cell("new", ms=10)]
            ),
            tmp_path,
        ).table
    (partition_dir,) = store.folders()
    retention.expire_cells(spark, {"chat": tmp_path}, cutoff_ms=10)
    assert store.superseded() == [str(Path(partition_dir).parent)]
    assert read_column_from_disk(tmp_path, "ts_ms") == [9, 10, 10]
    assert "still has 1 superseded folders" in caplog.text


def test_interrupted_erasure_resumes_on_next_run(spark, tmp_path, run_with_stops):
    entries = [
        ("1", "ann", "Asked", 7, 1, 2),
        ("2", "ann", "Shared", DAY_MS, 1, 2),
        ("3", "bob", "Shared", 7, 1, 2),
    ]
    cells = [
        make_cell("a"),
        make_cell("b", family="legacy_cf"),
        make_cell("c", user="bob"),
    ]
    index_dir, chat_dir, gift_dir, audit_dir = (
        tmp_path / name for name in ("index", "chat", "gifts", "record")
    )
    indexing.store_nick_index(frame(spark, schemas.NICK_INDEX, entries), index_dir)
    load.store_cells(frame(spark, schemas.CELLS, cells), chat_dir)
    load.store_cells(frame(spark, schemas.CELLS, cells[1:]), gift_dir)
    requests_df = frame(
        spark,
        schemas.NICK_REQUESTS,
        [(1, "Asked"), (2, "Asked"), (3, None), (4, "shared")],
    )

    erased_df = run_with_stops(
        lambda: retention.erase_users(
            requests_df, index_dir, chat_dir, gift_dir, audit_dir
        )
    )
    assert erased_df.collect() == [("ann", 2, 2, 1)]
    assert Table(spark, index_dir).read().collect() == entries[2:]
    assert [
        CellStore(spark, store_dir).read().collect()
        for store_dir in (chat_dir, gift_dir)
    ] == [cells[2:]] * 2
    assert (
        read_column_from_disk(index_dir, "user_id")
        == read_column_from_disk(chat_dir, "qualifier")
        == read_column_from_disk(gift_dir, "qualifier")
        == ["bob"]
    )
    with pytest.raises(ValueError, match="other requests"):
        retention.erase_users(
            frame(spark, schemas.NICK_REQUESTS, [(5, "Shared")]),
            index_dir,
            chat_dir,
            gift_dir,
            audit_dir,
        )


def test_erasure_includes_entries_from_partially_compacted_index(spark, tmp_path):
    entries_df = frame(spark, schemas.NICK_INDEX, [("1", "ann", "Asked", 7, 1, 2)])
    index = indexing.store_nick_index(entries_df, tmp_path / "index").table
    index.clear(**{PINNED: [index.version().number]})
    store_dir = load.create_store(spark, tmp_path / "store").root
    requests_df = frame(spark, schemas.NICK_REQUESTS, [(1, "Asked")])
    erased_df = retention.erase_users(
        requests_df, index.root, store_dir, store_dir, tmp_path / "record"
    )
    assert erased_df.collect() == [("ann", 1, 0, 0)]
    assert indexing.compact_index(spark, index.root).row_count == 0


def test_scans_and_lookups_log_results(spark, caplog):
    cells_df = frame(
        spark, schemas.CELLS, [make_cell(f"from {user}", user=user) for user in "dcba"]
    )
    index_df = frame(
        spark,
        schemas.NICK_INDEX,
        [(user, user, "Nick", FAMILY_MS, None, None) for user in "abcd"],
    )
    with caplog.at_level(logging.INFO, "chatlake"):
        reports.report_scan(scan(cells_df, FAMILY))
        reports.report_scan(scan(cells_df, FAMILY, "nobody"))
        assert reports.look_up_nick(index_df, cells_df, "Nick").count() == 4
        assert reports.look_up_nick(index_df, cells_df, "nick").isEmpty()
    previews = [f"'{user}' said 'from {user}'" for user in "abc"]
    assert caplog.messages == [
        "the scan found 4 cells",
        "the scan found no cells",
        *previews,
    ]
    assert caplog.records[1].levelname == "WARNING"


@pytest.mark.parametrize(
    ("count", "length"), [(1200, 2), (30, 80)], ids=["many messages", "long messages"]
)
def test_text_index_partition_size_stays_bounded_as_input_grows(
    strained, tmp_path, count, length
):
    texts = [
        " ".join(
            ["Hello", *(f"w{chat_id}x{position}" for position in range(1, length))]
        )
        for chat_id in range(count)
    ]
    records = [
        {"chat_id": chat_id, "chat_text": text}
        for chat_id, text in enumerate([*texts, "?!", None])
    ]
    index = build_text_index(
        frame(strained, schemas.CHAT_LOG, records + records[:3]), str(tmp_path)
    )

    assert index.row_count == count * length
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        <= 100
    )
    scores = [
        hit.score for hit in search_chat(strained, str(tmp_path), ["hello"]).collect()
    ]
    assert scores == pytest.approx([log(1 + 0.5 / (count + 0.5))] * count)


def test_text_index_is_empty_when_chat_has_no_tokens(spark, tmp_path):
    index = build_text_index(
        frame(spark, schemas.CHAT_LOG, [{"chat_id": 1, "chat_text": "?!"}]),
        str(tmp_path),
    )
    assert index.row_count == 0
    assert search_chat(spark, str(tmp_path), ["hello"]).collect() == []
