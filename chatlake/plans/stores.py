"""Plans for loading, exporting, auditing and purging data in the cell stores."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from chatlake.analytics import audits
from chatlake.functions.keys import key_bucket
from chatlake.jobs import archive, delivery, export, load, migrate, offload, retention
from chatlake.plans.common import (
    DEFAULT_FAMILY,
    DEFAULT_USER,
    read_chat_and_gift_stores,
    create_index_copy,
    create_store_copy,
    with_hex_payload,
)
from chatlake.sources.catalog import create_database
from chatlake.sources.datasets import read_dataset, read_family
from chatlake.sources.logs import GIFT_FORMAT, parse_log
from chatlake.sources.scratch import new_scratch_path


def process_log_delivery(
    spark: SparkSession, data_dir: str, buckets: int = 1
) -> DataFrame:
    """Build the stores, indexes and exports from all log files and summarize them by broadcast start time."""
    chat, gifts = (
        read_dataset(spark, data_dir, name) for name in ("chat_lines", "gift_lines")
    )
    return delivery.process_delivery(
        chat,
        gifts,
        new_scratch_path(spark, "lake"),
        new_scratch_path(spark, "exports"),
        buckets,
    )


def load_chat_cells(spark: SparkSession, data_dir: str, buckets: int = 1) -> DataFrame:
    """Load the chat files into a new store and return its cells."""
    lines = read_dataset(spark, data_dir, "chat_lines")
    return with_hex_payload(
        load.load_chat(lines, new_scratch_path(spark, "chat-store"), buckets).rows
    )


def load_gift_cells(spark: SparkSession, data_dir: str, buckets: int = 1) -> DataFrame:
    """Load the gift files into a new store and return its cells."""
    lines = read_dataset(spark, data_dir, "gift_lines")
    return with_hex_payload(
        load.load_gifts(lines, new_scratch_path(spark, "gift-store"), buckets).rows
    )


def load_chat_single_family(
    spark: SparkSession, data_dir: str, family: str = "block_ttl_cf", buckets: int = 1
) -> DataFrame:
    """Load the chat files into a new store with one fixed column family and return its cells."""
    store = load.create_store(spark, new_scratch_path(spark, "chat-store"), buckets)
    load.upsert_chat(read_dataset(spark, data_dir, "chat_lines"), store.root, family)
    return with_hex_payload(store.read())


def upsert_chat_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the chat files into a copy of the chat store and return each cell with its change status."""
    lines = read_dataset(spark, data_dir, "chat_lines")
    return with_hex_payload(
        load.upsert_chat(lines, create_store_copy(spark, data_dir, "chat"))
    )


def resalt_chat_cells(
    spark: SparkSession, data_dir: str, buckets: int = 16
) -> DataFrame:
    """Rewrite the chat store with more salt buckets and return each cell with its old row key."""
    cells = load.resalt(
        read_dataset(spark, data_dir, "chat_cells"),
        new_scratch_path(spark, "chat-store"),
        buckets,
    ).rows
    bucket = zeroifnull(key_bucket("row_key")).alias("bucket")
    cells = cells.select(
        "old_row_key", "col_family", "qualifier", bucket, "row_key", "ts_ms", "payload"
    )
    return with_hex_payload(cells)


def export_chat_broadcast(
    spark: SparkSession, data_dir: str, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Export one column family of the chat store."""
    cells = read_family(spark, data_dir, "chat_cells", family)
    return export.with_library_names(
        export.export_chat_family(cells, family, _scratch_export_path(spark)).rows
    )


def export_gift_broadcast(
    spark: SparkSession, data_dir: str, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Export one column family of the gift store."""
    cells = read_family(spark, data_dir, "gift_cells", family)
    return export.with_library_names(
        export.export_gift_family(cells, family, _scratch_export_path(spark)).rows
    )


def export_all_chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every message in the chat store."""
    return export.export_messages(
        read_dataset(spark, data_dir, "chat_cells"), _scratch_export_path(spark)
    ).rows


def archive_user_chat(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    user: str = DEFAULT_USER,
    file_format: str = "parquet",
) -> DataFrame:
    """Archive a user's chat from one column family to an external table and return its rows."""
    cells = read_family(spark, data_dir, "chat_cells", family)
    table = f"{_create_scratch_database(spark)}.chat_archive"
    location = new_scratch_path(spark, "archive")
    return with_hex_payload(
        archive.archive_external(
            cells, family, user, "user_chat", table, location, file_format
        )
    )


def archive_user_gifts(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    user: str = DEFAULT_USER,
) -> DataFrame:
    """Archive a user's gifts from one column family to a managed table and return its rows."""
    cells = read_family(spark, data_dir, "gift_cells", family)
    table = f"{_create_scratch_database(spark)}.gift_archive"
    return with_hex_payload(
        archive.archive_managed(cells, family, user, "user_gifts", table)
    )


def migrate_legacy_cells(
    spark: SparkSession, data_dir: str, family: str = "legacy_cf"
) -> DataFrame:
    """Migrate a fixed column family to per-broadcast families in copies of both stores and return their cells."""
    store_copies = {
        store: create_store_copy(spark, data_dir, store) for store in ("chat", "gift")
    }
    return with_hex_payload(migrate.migrate_family(spark, store_copies, family))


def offload_finished_broadcasts(
    spark: SparkSession, data_dir: str, cutoff_ms: int = 1685793600000
) -> DataFrame:
    """Move finished broadcasts from copies of both stores to archives and report the result per column family."""
    chat, gifts = (
        create_store_copy(spark, data_dir, store) for store in ("chat", "gift")
    )
    archive_dir = new_scratch_path(spark, "archives")
    return offload.offload_finished(
        spark, chat, gifts, f"{archive_dir}/chat", f"{archive_dir}/gift", cutoff_ms
    )


def expire_old_cells(
    spark: SparkSession, data_dir: str, cutoff_ms: int = 1685707200000
) -> DataFrame:
    """Apply a retention cutoff to copies of both stores and report the result per column family."""
    store_copies = {
        store: create_store_copy(spark, data_dir, store) for store in ("chat", "gift")
    }
    return retention.expire_cells(spark, store_copies, cutoff_ms)


def erase_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users of the requested nicknames from copies of the index and both stores, and report the deletions."""
    return retention.erase_users(
        read_dataset(spark, data_dir, "nick_requests"),
        index=create_index_copy(spark, data_dir),
        chat_store=create_store_copy(spark, data_dir, "chat"),
        gift_store=create_store_copy(spark, data_dir, "gift"),
        record=new_scratch_path(spark, "erasure"),
    )


def list_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column families of both stores with their sizes."""
    return audits.family_sizes(read_chat_and_gift_stores(spark, data_dir))


def audit_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate every row key in both stores."""
    return audits.validate_row_keys(read_chat_and_gift_stores(spark, data_dir))


def audit_cell_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, corrupt but readable, and unreadable payloads per column family."""
    stores = read_chat_and_gift_stores(spark, data_dir)
    return audits.payload_health(stores["chat"], stores["gift"])


def audit_nick_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chat cells missing from the nickname index, and orphaned index entries."""
    return audits.find_index_mismatches(
        read_dataset(spark, data_dir, "nick_index"),
        read_dataset(spark, data_dir, "chat_cells"),
    )


def salt_bucket_balance(
    spark: SparkSession, data_dir: str, bucket_counts: Sequence[int] = (5, 16, 256)
) -> DataFrame:
    """Measure how evenly each candidate salt bucket count would distribute the chat records."""
    return audits.bucket_distribution(
        read_dataset(spark, data_dir, "chat_log"), bucket_counts
    )


def reconcile_lines_with_cells(
    spark: SparkSession, data_dir: str, buckets: int = 1
) -> DataFrame:
    """Reconcile the gift files with the gift store and report differences per column family."""
    gifts = parse_log(read_dataset(spark, data_dir, "gift_lines"), GIFT_FORMAT).accepted
    return audits.reconcile_gifts(
        gifts, read_dataset(spark, data_dir, "gift_cells"), buckets
    )


def _scratch_export_path(spark: SparkSession) -> str:
    """Return an export path nested in a scratch directory, so its sibling quarantine directory is inside it too."""
    return f"{new_scratch_path(spark, 'export')}/records"


def _create_scratch_database(spark: SparkSession) -> str:
    name = f"chatlake_{uuid4().hex}"
    create_database(spark, name, new_scratch_path(spark, "database"))
    return name
