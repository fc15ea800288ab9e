"""Entry points for running jobs on files and tables. Each takes a Spark session, paths and plain values.

``inputs`` are text files, directories or globs. Stores, indexes and targets are table directories.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatlake import schemas
from chatlake.analytics import audience, lookups, nicknames, scans, wide
from chatlake.analytics.records import tagged_union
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
    search,
    summaries,
)
from chatlake.jobs.common import logger, purge
from chatlake.sources.lines import (
    escape_glob,
    list_files,
    number_lines,
    read_lines,
    require_distinct_names,
)
from chatlake.sources.logs import CHAT_FORMAT, LOG_FORMATS, GIFT_FORMAT
from chatlake.sources.stores import CellStore, LayeredTable, open_table
from chatlake.streaming import alerts, spikes, stores, totals
from chatlake.streaming.runner import read_stream, read_text_stream

Log = Literal["chat", "gift"]


def list_inputs(spark: SparkSession, inputs: list[str]) -> DataFrame:
    """List the files in the input directories and log the file count for each."""
    return reports.report_inventory(
        tagged_union("source", {path: list_files(spark, path) for path in inputs})
    )


def ingest_files(
    spark: SparkSession,
    log: Log,
    inputs: list[str],
    target: str,
    strict: bool = False,
    partitions: int | None = None,
) -> None:
    """Parse log files and overwrite a typed table with the records.

    Malformed lines are quarantined, or fail the job if ``strict`` is set.
    """
    ingest.ingest_log(
        read_lines(spark, inputs, partitions), LOG_FORMATS[log], target, strict
    )


def append_files(
    spark: SparkSession,
    log: Log,
    inputs: list[str],
    target: str,
    files_per_run: int = 10_000,
) -> None:
    """Incrementally append new log files to a typed table.

    Files already ingested are not read again. Progress is recorded after each batch of ``files_per_run`` files.
    """
    files = list_files(spark, inputs)
    require_distinct_names(files)
    while (
        batch := ingest.pending_files(files, target)
        .orderBy("file_name")
        .take(files_per_run)
    ):
        lines = read_lines(spark, [escape_glob(file.path) for file in batch])
        if not ingest.append_new_files(lines, LOG_FORMATS[log], target):
            break


def check_files(
    spark: SparkSession, chat_input: str, gift_input: str, target: str
) -> None:
    """Validate log files without loading them, writing the lines a cell store would reject to a table."""
    ingest.quarantine_unloadable(
        {
            CHAT_FORMAT: read_lines(spark, chat_input),
            GIFT_FORMAT: read_lines(spark, gift_input),
        },
        target,
    )


def process_delivery(
    spark: SparkSession,
    chat_input: str,
    gift_input: str,
    lake: str,
    exports: str,
    buckets: int = 1,
) -> DataFrame:
    """Load chat and gift log files into the lake's stores and indexes, write exports, and reconcile line counts."""
    chat = read_lines(spark, chat_input)
    gifts = read_lines(spark, gift_input)
    return delivery.process_delivery(chat, gifts, lake, exports, buckets)


def load_store(
    spark: SparkSession, log: Log, inputs: list[str], store: str, buckets: int = 1
) -> None:
    """Bulk-load log files into a new cell store, replacing any existing one."""
    {"chat": load.load_chat, "gift": load.load_gifts}[log](
        read_lines(spark, inputs), store, buckets
    )


def import_store(
    spark: SparkSession, source: str, store: str, buckets: int = 1
) -> None:
    """Create a cell store from plain Parquet cells, such as a dump of a store with the same number of ``buckets``."""
    load.store_cells(_read_parquet(spark, source, schemas.CELLS), store, buckets)


def upsert_store(
    spark: SparkSession,
    inputs: list[str],
    store: str,
    family: str | None = None,
    buckets: int | None = None,
) -> None:
    """Upsert chat log files into a cell store, creating it if needed.

    If ``family`` is given, all broadcasts are written to that column family.
    """
    load.create_store(spark, store, buckets or 1)
    load.upsert_chat(read_lines(spark, inputs), store, family, buckets)


def resalt_store(spark: SparkSession, store: str, target: str, buckets: int) -> None:
    """Rewrite a cell store with a different number of salt buckets."""
    load.resalt(CellStore(spark, store).read(), target, buckets)


def migrate_family(
    spark: SparkSession, family: str, cell_stores: list[str]
) -> DataFrame:
    """Migrate cells from a fixed column family to per-broadcast families, and count them by store and outcome."""
    cells = migrate.migrate_family(
        spark, {store: store for store in cell_stores}, family
    )
    return cells.groupBy("store", "outcome").count()


def scan_store(
    spark: SparkSession,
    log: Log,
    store: str,
    family: str,
    user: str | None = None,
    start_s: int | None = None,
    end_s: int | None = None,
    row_keys: int | None = None,
) -> DataFrame:
    """Scan one column family of a cell store.

    Optionally filter by ``user`` and by epoch seconds from ``start_s`` (inclusive) to ``end_s`` (exclusive).
    ``row_keys`` limits the scan to the first N row keys.
    """
    cells = scans.scan_time_range(
        scans.scan(CellStore(spark, store).read_family(family), family, user),
        start_s,
        end_s,
    )
    cells = reports.report_scan(
        cells if row_keys is None else scans.first_rows(cells, row_keys)
    )
    decoded = scans.with_text(cells) if log == "chat" else scans.with_amount(cells)
    return decoded.select(
        "row_key", "user_id", "ts", LOG_FORMATS[log].text or LOG_FORMATS[log].amount
    )


def query_family(
    spark: SparkSession, store: str, family: str, sql: str = "SELECT * FROM wide"
) -> DataFrame:
    """Run SQL over one family, exposed as the view ``wide(row_key, entries, ts)`` with a map from user to payload."""
    wide.create_wide_view(CellStore(spark, store).read_family(family), family, "wide")
    return spark.sql(sql)


def query_stores(
    spark: SparkSession, chat_store: str, gift_store: str, family: str, sql: str
) -> DataFrame:
    """Run SQL over one family of both stores, exposed as the views ``chat`` and ``gifts(row_key, entries, ts)``.

    ``entries`` maps users to payloads, and ``gift_amount(payload)`` decodes a gift.
    """
    wide.create_store_views(
        *(
            CellStore(spark, root).read_family(family)
            for root in (chat_store, gift_store)
        ),
        family,
    )
    return spark.sql(sql)


def export_family(
    spark: SparkSession, log: Log, store: str, family: str, target: str
) -> None:
    """Export one family of a cell store as typed, sorted, gzip-compressed Parquet."""
    job = {"chat": export.export_chat_family, "gift": export.export_gift_family}[log]
    job(CellStore(spark, store).read_family(family), family, target)


def export_messages(spark: SparkSession, store: str, target: str) -> None:
    """Export all messages from a chat store."""
    export.export_messages(CellStore(spark, store).read(), target)


def archive_user(
    spark: SparkSession,
    store: str,
    family: str,
    user: str,
    table: str,
    location: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Copy one user's cells from a column family into a catalog table.

    The table is external, in ``file_format``, if a ``location`` is given, and managed otherwise.
    """
    cells = CellStore(spark, store).read_family(family)
    view_name = "user_column"
    if location:
        return archive.archive_external(
            cells, family, user, view_name, table, location, file_format
        )
    return archive.archive_managed(cells, family, user, view_name, table)


def offload_broadcasts(
    spark: SparkSession,
    chat_store: str,
    gift_store: str,
    chat_archive: str,
    gift_archive: str,
    cutoff_ms: int,
) -> DataFrame:
    """Move broadcasts that ended before ``cutoff_ms`` from both stores into typed Parquet archives."""
    return offload.offload_finished(
        spark, chat_store, gift_store, chat_archive, gift_archive, cutoff_ms
    )


def expire_cells(
    spark: SparkSession, cutoff_ms: int, cell_stores: list[str]
) -> DataFrame:
    """Delete cells older than ``cutoff_ms``."""
    return retention.expire_cells(
        spark, {store: store for store in cell_stores}, cutoff_ms
    )


def erase_users(
    spark: SparkSession,
    requests: str,
    index: str,
    chat_store: str,
    gift_store: str,
    record: str,
) -> DataFrame:
    """Delete all data for the users whose nicknames appear in a Parquet table of erasure requests.

    The erasure plan is saved to the new table ``record``. To resume after an interruption, rerun with the same table.
    """
    requested_nicks = _read_parquet(spark, requests, schemas.NICK_REQUESTS)
    return retention.erase_users(requested_nicks, index, chat_store, gift_store, record)


def build_index(spark: SparkSession, log: Log, inputs: list[str], index: str) -> None:
    """Build a nickname index from log files, replacing any existing one."""
    {"chat": indexing.build_chat_index, "gift": indexing.build_gift_index}[log](
        read_lines(spark, inputs), index
    )


def find_last_seen(spark: SparkSession, inputs: list[str], target: str) -> DataFrame:
    """Write a table of the last chat time per user and nickname. Malformed lines are quarantined."""
    return indexing.store_last_seen(read_lines(spark, inputs), target).rows


def import_index(spark: SparkSession, source: str, index: str) -> None:
    """Create a nickname index from plain Parquet entries."""
    indexing.store_nick_index(_read_parquet(spark, source, schemas.NICK_INDEX), index)


def merge_index(spark: SparkSession, inputs: list[str], index: str) -> None:
    """Merge new chat log files into a nickname index."""
    indexing.merge_chat_index(read_lines(spark, inputs), index)


def compact_index(spark: SparkSession, index: str) -> None:
    """Rewrite a nickname index to remove duplicates left by reruns."""
    indexing.compact_index(spark, index)


def clear_index(spark: SparkSession, index: str) -> None:
    """Truncate an index, leaving it empty but readable."""
    indexing.clear_index(spark, index)


def index_csv(
    spark: SparkSession, inputs: list[str], index: str, schema: str | None = None
) -> None:
    """Build a search index from CSV files with a header.

    Types are inferred unless a ``schema`` such as "film_id bigint, name string" is given.
    """
    column_types = (
        {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        if schema
        else None
    )
    indexing.load_csv_index(read_lines(spark, inputs), index, column_types)


def search_index(
    spark: SparkSession,
    index: str,
    field: str,
    term: str | None = None,
    by_word: bool = False,
    log_each: bool = False,
) -> DataFrame:
    """Find index entries whose ``field`` equals ``term``, or contains it as a word if ``by_word`` is set.

    Without a ``term``, all entries are returned. ``log_each`` also prints each match to its executor's log.
    """
    matches = lookups.search(open_table(spark, index).read(), field, term, by_word)
    if log_each:
        lookups.for_each_entry(matches, print)
    return matches


def index_chat(spark: SparkSession, chat_records: str, index: str) -> None:
    """Build a full-text index from Parquet chat records, replacing any existing one."""
    search.build_text_index(spark.read.parquet(chat_records), index)


def search_chat(spark: SparkSession, index: str, words: list[str]) -> DataFrame:
    """Search a full-text index for messages containing any of ``words``, most relevant first."""
    return search.search_chat(spark, index, words).orderBy(
        ["score", "chat_id"], ascending=[False, True]
    )


def look_up_nick(
    spark: SparkSession, index: str, store: str, nick: str, family: str | None = None
) -> DataFrame:
    """Find the messages sent by a nickname's users in the broadcasts where they used it.

    If ``family`` is given, find the messages they sent in that family while using the nickname.
    """
    entries = open_table(spark, index).read()
    chat_store = CellStore(spark, store)
    if family is not None:
        return lookups.find_messages_in_nick_windows(
            entries, chat_store.read_family(family), nick, family
        )
    return reports.look_up_nick(
        entries,
        chat_store.read_broadcasts(lookups.search(entries, "user_nick", nick)),
        nick,
    )


def trace_aliases(spark: SparkSession, index: str, nick: str) -> DataFrame:
    """Find all accounts transitively linked to a nickname through shared nicknames."""
    return nicknames.find_linked_accounts(open_table(spark, index).read(), nick)


def count_chatters(spark: SparkSession, chat_records: str, sketches: str) -> DataFrame:
    """Merge Parquet chat records into a table of daily sketches, and estimate its distinct chatters per day and week."""
    chat = spark.read.parquet(chat_records)
    return audience.estimate_distinct_chatters(
        summaries.merge_chatter_sketches(chat, sketches)
    )


def follow_chat_files(
    spark: SparkSession,
    inbox: str,
    store: str,
    buckets: int | None = None,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Stream chat log files into a cell store as they arrive.

    For all streaming commands, ``every`` is the trigger interval, such as "5 minutes". By default they
    process the available data and stop, and the next run resumes from there.
    """
    stream = read_text_stream(spark, inbox, max_files)
    stores.stream_cells(stream, store, buckets, every, number_lines).awaitTermination()


def follow_records(
    spark: SparkSession,
    keep: Literal["nick-index", "minute-figures", "spike-alerts", "gift-totals"],
    inbox: str,
    target: str,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Incrementally update a table from a stream of Parquet chat or gift records."""
    job, schema = {
        "nick-index": (stores.stream_nick_windows, schemas.CHAT_LOG),
        "minute-figures": (totals.stream_minute_figures, schemas.CHAT_LOG),
        "spike-alerts": (spikes.stream_spikes, schemas.CHAT_LOG),
        "gift-totals": (totals.stream_daily_gifts, schemas.GIFT_LOG),
    }[keep]
    job(
        read_stream(spark, inbox, schema, max_files), target, every=every
    ).awaitTermination()


def follow_nicks(
    spark: SparkSession,
    inbox: str,
    requests: str,
    target: str,
    every: str | None = None,
) -> None:
    """Append an alert for each incoming chat record that matches a requested nickname."""
    chat = read_stream(spark, inbox, schemas.CHAT_LOG)
    requested_nicks = _read_parquet(spark, requests, schemas.NICK_REQUESTS)
    alerts.stream_watch_list(chat, requested_nicks, target, every).awaitTermination()


def follow_gifts(
    spark: SparkSession,
    gift_inbox: str,
    chat_inbox: str,
    target: str,
    every: str | None = None,
) -> None:
    """Append each incoming gift, joined to the messages its donor sent just before it."""
    gifts = read_stream(spark, gift_inbox, schemas.GIFT_LOG)
    chat = read_stream(spark, chat_inbox, schemas.CHAT_LOG)
    alerts.stream_gift_context(gifts, chat, target, every=every).awaitTermination()


def settle_table(spark: SparkSession, table: str) -> None:
    """Compact the daily partitions that a stream has added layers to, for faster reads. Stop the stream first."""
    stored_table = open_table(spark, table)
    if isinstance(stored_table, LayeredTable):
        stored_table.settle()
        purge(stored_table)


def show_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table and log its current Parquet directories."""
    stored_table = open_table(spark, table)
    for folder in stored_table.folders():
        logger.info("current: %s", folder)
    return stored_table.read()


def list_superseded(spark: SparkSession, tables: list[str]) -> DataFrame:
    """List the tables' superseded directories. They may contain erased rows; deleting them is left to the owner."""
    folders = [
        (table, folder)
        for table in tables
        for folder in open_table(spark, table).superseded()
    ]
    return spark.createDataFrame(folders, "table string, folder string")


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read external Parquet and conform it to ``schema``. A read schema would silently fill missing columns with nulls."""
    expected_schema = StructType.fromDDL(schema)
    return spark.read.parquet(path).select(*expected_schema.names).to(expected_schema)


COMMANDS = (
    list_inputs,
    ingest_files,
    append_files,
    check_files,
    process_delivery,
    load_store,
    import_store,
    upsert_store,
    resalt_store,
    migrate_family,
    scan_store,
    query_family,
    query_stores,
    export_family,
    export_messages,
    archive_user,
    offload_broadcasts,
    expire_cells,
    erase_users,
    build_index,
    find_last_seen,
    import_index,
    merge_index,
    compact_index,
    clear_index,
    index_csv,
    search_index,
    index_chat,
    search_chat,
    look_up_nick,
    trace_aliases,
    count_chatters,
    follow_chat_files,
    follow_records,
    follow_nicks,
    follow_gifts,
    settle_table,
    show_table,
    list_superseded,
)
