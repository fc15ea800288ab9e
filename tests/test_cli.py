"""End-to-end CLI tests on synthetic log files."""

from __future__ import annotations

import re
import shlex
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from chatlake.cli import build_parser, execute
from chatlake.functions.times import DAY_MS
from chatlake.plans.catalog import PLANS
from chatlake.schemas import CELLS, CHAT_LOG, GIFT_LOG, NICK_INDEX, NICK_REQUESTS
from tests.support import (
    make_arrow_table,
    chat_line,
    chat_payload,
    make_gift_line,
    row_key,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and optionally returns a sorted output column."""
    parser = build_parser()

    def run_command(command: str, column: str | None = None) -> list | None:
        output_path = tmp_path / uuid4().hex
        argv = shlex.split(command.replace("@", str(tmp_path))) + (
            ["--output", str(output_path)] if column else []
        )
        execute(spark, parser.parse_args(argv))
        return (
            sorted(pq.read_table(output_path)[column].to_pylist()) if column else None
        )

    return run_command


@pytest.fixture
def write(tmp_path):
    def write_file(name: str, rows: list, schema: str | None = None) -> None:
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        if schema:
            pq.write_table(make_arrow_table(schema, rows), path)
        else:
            path.write_text("".join(f"{line}\n" for line in rows), encoding="utf-8")

    return write_file


@pytest.fixture
def logs(write):
    messages = [
        ("안녕", 1000, "ann", "Ann"),
        ("bye", 3000, "ann", "Ann"),
        ("renamed", 5000, "ann", "Annie"),
    ]
    write(
        "chat/1.log", [*(chat_line(*message, start=7) for message in messages), "bad"]
    )
    write("chat/2.log", [chat_line("hello", 1000, "bob", "Annie", start=7)])
    write(
        "gifts/1.log",
        [make_gift_line(5, 2000, start=7), make_gift_line(9, 2000, "bob", start=7)],
    )


@pytest.mark.usefixtures("logs")
def test_log_ingestion_lookup_and_user_erasure(run, write):
    run("load-store chat @/chat @/chat-store --buckets 4")
    run("load-store gift @/gifts/*.log @/gift-store")
    run("build-index chat @/chat/1.log @/index")
    run("merge-index @/chat/2.log @/index")
    assert run("look-up-nick @/index @/chat-store Ann", "chat_text") == [
        "bye",
        "renamed",
        "안녕",
    ]
    assert run("look-up-nick @/index @/chat-store Ann --family 7", "chat_text") == [
        "안녕"
    ]
    assert run("trace-aliases @/index Ann", "user_id") == ["ann", "bob"]

    write("requests/1.parquet", [(1, "Ann")], NICK_REQUESTS)
    assert run(
        "erase-users @/requests @/index @/chat-store @/gift-store @/erasure",
        "chat_cell_count",
    ) == [3]
    assert run("scan-store gift @/gift-store 7", "balloon_num") == [9]
    run("compact-index @/index")
    assert run("search-index @/index user_nick", "user_id") == ["bob"]


@pytest.mark.usefixtures("logs")
def test_store_maintenance_commands(run, tmp_path):
    run("upsert-store @/chat @/store --family all")
    run("resalt-store @/store @/store 16")
    assert run(
        "scan-store chat @/store all --user ann --start-s 2 --row-keys 1", "chat_text"
    ) == ["bye"]
    sql = "SELECT size(entries) users FROM wide WHERE entries['bob'] IS NOT NULL"
    assert run(f'query-family @/store all --sql "{sql}"', "users") == [2]
    assert (
        len(
            run(
                "archive-user @/store all ann ann_archive --location @/archive",
                "row_key",
            )
        )
        == 3
    )
    run("export-family chat @/store all @/export")
    assert sorted(pq.read_table(tmp_path / "export")["userId"].to_pylist()) == [
        "ann",
        "ann",
        "ann",
        "bob",
    ]
    assert run("expire-cells 3000 @/store", "expired_count") == [2]
    run("export-messages @/store @/export")
    assert pq.read_table(tmp_path / "export")["chat_text"].to_pylist() == [
        "bye",
        "renamed",
    ]


@pytest.mark.usefixtures("logs")
def test_delivery_processing_sql_queries_and_archival(run, write):
    assert run(
        "process-delivery @/chat @/gifts/*.log @/lake @/exports", "export_count"
    ) == [2, 4]
    stores = "@/lake/chat_cells @/lake/gift_cells"
    sql = "SELECT size(entries) n FROM chat UNION ALL SELECT gift_amount(entries['bob']) FROM gifts"
    assert run(f'query-stores {stores} 7 "{sql}"', "n") == [1, 1, 2, 9]

    write("old/1.log", [chat_line("long ago", 9, start=7)])
    run("upsert-store @/old @/lake/chat_cells --family legacy")
    assert run(f"migrate-family legacy {stores}", "outcome") == [
        "kept",
        "kept",
        "moved",
    ]
    assert run(
        f"offload-broadcasts {stores} @/chat-archive @/gift-archive 9000",
        "archived_rows",
    ) == [2, 5]
    assert run(f"list-superseded {stores}", "folder") == []


@pytest.mark.usefixtures("logs")
def test_find_last_seen_quarantines_malformed_lines(run):
    assert run("find-last-seen @/chat @/last-seen", "last_seen_ms") == [
        1000,
        3000,
        5000,
    ]
    assert run("show-table @/last-seen/quarantine", "raw_line") == ["bad"]


def test_index_chat_overwrites_existing_index(run, write):
    for text in ("an earlier Word", "a later word"):
        write(
            "chat/1.parquet",
            [{"chat_id": 1, "chat_text": text}, {"chat_id": 2, "chat_text": "other"}],
            CHAT_LOG,
        )
        run("index-chat @/chat @/index")
    assert run("search-chat @/index WORD earlier word", "matched_words") == [1]
    assert run("search-chat @/index later other", "chat_text") == [
        "a later word",
        "other",
    ]


@pytest.mark.usefixtures("logs")
def test_validates_and_ingests_files_into_typed_tables(run, write):
    assert run("list-inputs @/chat @/gifts", "file_name") == ["1.log", "1.log", "2.log"]
    run("check-files @/chat @/gifts @/refused")
    assert run("show-table @/refused", "raw_line") == ["bad"]
    run("ingest-files chat @/chat @/typed-chat")
    assert run("show-table @/typed-chat/quarantine", "line_no") == [4]

    run("append-files gift @/gifts @/typed-gifts")
    write("gifts/[2].log", [make_gift_line(2)])
    write("gifts/3.log", [make_gift_line(3)])
    run("append-files gift @/gifts @/typed-gifts --files-per-run 1")
    assert run("show-table @/typed-gifts", "balloon_num") == [2, 3, 5, 9]


def test_plans_read_imported_tables(run, write):
    cells = [
        (row_key("bj", 1), "7", user, 1, chat_payload("hi")) for user in ("ann", "bob")
    ]
    write("dump/cells.parquet", cells, CELLS)
    write("dump/index.parquet", [("1", "ann", "Ann", 7, 1, 1)], NICK_INDEX)
    run("import-store @/dump/cells.parquet @/lake/chat_cells")
    run("import-index @/dump/index.parquet @/lake/nick_index")
    assert run("run audit_nick_index @/lake", "user_id") == ["bob"]
    with pytest.raises(AnalysisException, match="row_key"):
        run("import-store @/dump/index.parquet @/lake/chat_cells")


def test_daily_sketches_handle_late_and_duplicate_records(run, write):
    schema = "bj_id string, user_id string, chat_now bigint"
    write(
        "chat/1.parquet",
        [("bj", "ann", 0), ("bj", "cy", 0), ("bj", "di", DAY_MS)],
        schema,
    )
    write("chat/2.parquet", [("bj", "ann", 0), ("bj", "bob", 5)], schema)
    assert run("count-chatters @/chat/1.parquet @/sketches", "chatter_count") == [
        1,
        2,
        3,
    ]
    assert run("count-chatters @/chat/2.parquet @/sketches", "chatter_count") == [
        1,
        3,
        4,
    ]


def test_builds_searches_and_clears_csv_index(run, write):
    write("films/1.csv", ["film_id,name", '1,"Big, Bigger"', "2,Bigger"])
    run("index-csv @/films @/index")
    assert run(
        "search-index @/index name --term big --by-word --log-each", "film_id"
    ) == [1]
    run("index-csv @/films @/index --schema 'code string, title string'")
    assert run("search-index @/index title --term Bigger", "code") == ["2"]
    run("clear-index @/index")
    assert run("search-index @/index title", "code") == []


@pytest.mark.usefixtures("logs")
def test_streams_text_files_incrementally(run, write):
    run("follow-chat-files @/chat @/store")
    write("chat/3.log", [chat_line("later", start=7)])
    run("follow-chat-files @/chat @/store")
    assert run("scan-store chat @/store 7", "chat_text") == [
        "bye",
        "hello",
        "later",
        "renamed",
        "안녕",
    ]
    assert run("show-table @/store/quarantine", "line_no") == [4]
    run("settle-table @/store")
    assert len(run("show-table @/store", "row_key")) == 5


def test_streams_parquet_records(run, write):
    common_fields = {
        "bj_id": "bj",
        "b_start_time": 0,
        "user_id": "ann",
        "user_nick": "Ann",
    }
    write("chat/1.parquet", [{**common_fields, "chat_id": 7, "chat_now": 1}], CHAT_LOG)
    write(
        "gifts/1.parquet",
        [{**common_fields, "gift_id": 8, "now_time": 2, "balloon_num": 5}],
        GIFT_LOG,
    )
    write("requests/1.parquet", [(1, "Ann")], NICK_REQUESTS)
    run("follow-records gift-totals @/gifts @/totals")
    run("follow-nicks @/chat @/requests @/alerts")
    run("follow-gifts @/gifts @/chat @/pairs")
    assert run("show-table @/totals", "balloons") == [5]
    assert (
        run("show-table @/alerts", "chat_id")
        == run("show-table @/pairs", "chat_id")
        == [7]
    )


def test_plan_accepts_parameters_as_cli_options(run, awkward_dir, capsys):
    assert run(
        f"run salt_bucket_balance {awkward_dir} --bucket-counts 2 3", "bucket"
    ) == [0, 0, 1, 1, 2]
    run(f"run files_per_source {awkward_dir} --show 1")
    assert "only showing top 1 row" in capsys.readouterr().out


def test_every_plan_is_documented():
    plan_docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", plan_docs, re.MULTILINE) == list(PLANS)
