"""Test text file sources, tables, the catalog and scratch storage. All log lines and cells are synthetic."""

from __future__ import annotations

import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from chatlake import schemas
from chatlake.functions.times import DAY_MS
from chatlake.sources import catalog
from chatlake.sources.csv import infer_columns, parse_csv
from chatlake.sources.files import Folder
from chatlake.sources.lines import list_files, read_lines
from chatlake.sources.logs import GIFT_FORMAT, parse_log
from chatlake.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from chatlake.sources.stores import CellStore
from chatlake.sources.table import Table
from tests.support import (
    assert_same_rows,
    frame,
    make_gift_line,
    make_lines_df,
    row_key,
)

DATED_SCHEMA = "id int, ms bigint, value string"


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    files = {
        "long.log": [f"line {n}" * (n % 4) for n in range(900)],
        "a b+%별.log": ["", "carriage\rreturn", "\0"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    (tmp_path / "older").mkdir()
    (tmp_path / "older" / "packed.log.gz").write_bytes(gzip.compress(b"one\r\ntwo"))
    files["packed.log.gz"] = ["one", "two"]

    lines_df = read_lines(session, str(tmp_path), partitions=5)
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(lines_df.collect(), expected)
    assert lines_df.rdd.getNumPartitions() == 5
    sizes = (
        list_files(session, str(tmp_path)).select("file_name", "byte_count").collect()
    )
    assert_same_rows(
        sizes, [(path.name, path.stat().st_size) for path in tmp_path.rglob("*.log*")]
    )


def test_duplicate_file_names_are_rejected(spark, tmp_path):
    for subdir in "ab":
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "same.log").write_text("line\n")
    with pytest.raises(ValueError, match="different names"):
        read_lines(spark, f"{tmp_path}/*/*.log")


def test_rejected_line_reports_first_validation_failure(spark):
    truncated_line = "\t".join(make_gift_line(7).split("\t")[:14])
    lines = [
        truncated_line,
        "",
        make_gift_line("x", now=-1, start="y"),
        make_gift_line("x", now=-1),
        make_gift_line(2**31),
    ]
    valid_df, rejected_df = parse_log(make_lines_df(spark, gifts=lines), GIFT_FORMAT)
    assert valid_df.select("line_no", "balloon_num").collect() == [(1, 7)]
    reasons = [row.reason for row in rejected_df.orderBy("line_no").collect()]
    assert reasons == ["too_few_fields", "bad_start_time", "bad_time", "bad_amount"]


def test_csv_schema_is_inferred_from_header_and_all_values(spark):
    header = 'id,"release.day",score,,ID,line_no'
    lines_df = make_lines_df(
        spark,
        a=[header, "1,2020-02-29,7,true,,3", '"broken'],
        b=[header, f"{2**31},,7.5,FALSE,,x"],
    )
    column_types = infer_columns(lines_df)
    assert column_types == {
        "id": "bigint",
        "release.day": "date",
        "score": "double",
        "field_3": "boolean",
        "ID_4": "string",
        "line_no_5": "string",
    }
    valid_df, rejected_df = parse_csv(lines_df, column_types)
    assert valid_df.filter("file_name = 'a'").collect() == [
        ("a", 2, 1, date(2020, 2, 29), 7.0, True, None, "3")
    ]
    assert rejected_df.select("file_name", "line_no", "reason").collect() == [
        ("a", 3, "broken_quoting")
    ]


def test_merge_rewrites_only_affected_partitions_and_keeps_old_files(spark, tmp_path):
    table = Table(spark, tmp_path, key=["id"], dated_by="ms")
    initial_rows = [(1, 0, "old"), (2, DAY_MS, "old"), (3, None, "old")]
    table.overwrite(frame(spark, DATED_SCHEMA, initial_rows))
    snapshot_df = table.read()
    initial_dirs = set(table.folders())

    upserts = [(2, DAY_MS, "new"), (4, 2 * DAY_MS, "new")]
    staged = table.stage(frame(spark, DATED_SCHEMA, upserts))
    assert_same_rows(table.read().collect(), initial_rows)
    table.merge(staged)
    assert_same_rows(
        table.read().collect(), [initial_rows[0], initial_rows[2], *upserts]
    )
    assert_same_rows(snapshot_df.collect(), initial_rows)
    assert len(initial_dirs & set(table.folders())) == 2
    merged_day_dir, new_day_dir = (
        f"{tmp_path}/data/{part.folder}" for part in staged.parts
    )
    assert new_day_dir in table.folders()
    assert set(table.superseded()) == {
        merged_day_dir,
        *(initial_dirs - set(table.folders())),
    }


def test_append_replaces_replayed_batch_and_compacts_earlier_batches(spark, tmp_path):
    table = Table(spark, tmp_path, dated_by="ms")
    for batch_id in range(3):
        table.append(frame(spark, DATED_SCHEMA, [(batch_id, 0, "first")]), batch_id)
    table.append(frame(spark, DATED_SCHEMA, [(None, 0, "unnumbered")]), max_folders=1)
    table.append(frame(spark, DATED_SCHEMA, [(2, 0, "again")]), 2, max_folders=1)
    expected = [
        (0, 0, "first"),
        (1, 0, "first"),
        (None, 0, "unnumbered"),
        (2, 0, "again"),
    ]
    assert_same_rows(table.read().collect(), expected)
    assert len(table.folders()) == 3


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        Table(spark, tmp_path).read()


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_read_family_prunes_day_partitions(spark, tmp_path):
    families = [str(DAY_MS), str(5 * DAY_MS), "legacy_cf", "-5", "9" * 30]
    store = CellStore(spark, tmp_path)
    store.overwrite(
        frame(
            spark,
            schemas.CELLS,
            [(row_key("bj", 7), family, "ann", 7, b"") for family in families],
        )
    )
    assert [store.read_family(family).count() for family in families] == [1] * 5
    assert len(store.read_family(families[0]).inputFiles()) == 1


def test_drop_table_preserves_files_of_other_applications(spark, tmp_path, monkeypatch):
    catalog.create_database(spark, "dropping", str(tmp_path))
    catalog.create_table_as("dropping.own", spark.range(1))
    with monkeypatch.context() as patch:
        patch.setattr(
            catalog, "_signature", lambda _: "created by chatlake in an earlier run"
        )
        catalog.create_table_as("dropping.earlier", spark.range(2))
    spark.range(3).write.saveAsTable("dropping.other")
    for name in ("own", "earlier", "missing"):
        catalog.drop_table(spark, f"dropping.{name}")
    with pytest.raises(ValueError, match="not made by this library"):
        catalog.drop_table(spark, "dropping.other")
    assert catalog.list_tables(spark, "dropping") == ["other"]
    assert spark.table("dropping.other").count() == 3
    assert spark.read.parquet(f"{tmp_path}/earlier.earlier/*").count() == 2


def test_numbered_files_are_counted_without_directory_listing(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for count in range(18):
        assert folder.count_numbered(str) == count
        (tmp_path / str(count + 1)).touch()


def test_scratch_scope_removes_only_directories_created_in_scope(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_df = materialize(spark.range(2))
    initial_dirs = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        materialize(existing_df)
        assert len(set(checkpoint_dir.iterdir()) - initial_dirs) == 1
    assert set(checkpoint_dir.iterdir()) == initial_dirs
    assert existing_df.count() == 2


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")
