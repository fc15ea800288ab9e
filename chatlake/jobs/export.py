"""Export cells as typed, sorted, gzip-compressed Parquet for downstream tools that cannot decode payloads.

Files are written directly to the target folder, replacing the previous export. Cells that cannot
be decoded go to the sibling folder ``<target>.quarantine``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from chatlake.analytics.cells import cells_to_chat, cells_to_gifts, cells_to_messages
from chatlake.analytics.scans import scan
from chatlake.jobs.common import logger
from chatlake.sources.logs import ValidationResult
from chatlake.sources.outputs import replace_parquet

# Maps internal column names to those expected by consumers of a broadcast export.
EXPORT_NAMES = {
    "row_key": "key",
    "b_start_time": "bStartTime",
    "user_id": "userId",
    "chat_text": "chatText",
    "balloon_num": "balloonNum",
    "ts_ms": "timestamp",
}


class ExportResult(NamedTuple):
    """The exported and quarantined rows of an export job."""

    rows: DataFrame
    quarantined: DataFrame


def export_chat_family(cells: DataFrame, family: str, target: str) -> ExportResult:
    """Export the first message of each cell in a column family, sorted by row key. Undecodable cells are quarantined."""
    return export_records(cells_to_chat(scan(cells, family)), target)


def export_gift_family(cells: DataFrame, family: str, target: str) -> ExportResult:
    """Export the gifts in a column family, sorted by row key. Undecodable cells are quarantined."""
    return export_records(cells_to_gifts(scan(cells, family)), target)


def export_records(validation: ValidationResult, target: str) -> ExportResult:
    """Export one decoded record per cell, sorted by row key and using the external column names."""
    renamed = validation._replace(
        accepted=validation.accepted.withColumnsRenamed(EXPORT_NAMES)
    )
    return _export(renamed, target, ["key", "userId"])


def export_messages(cells: DataFrame, target: str) -> ExportResult:
    """Export all messages, sorted by column family and row key. Corrupt cells are quarantined."""
    return _export(
        cells_to_messages(cells),
        target,
        ["col_family", "row_key", "user_id", "message_pos"],
    )


def with_library_names(export_df: DataFrame) -> DataFrame:
    """Rename the columns of a broadcast export back to this library's internal names."""
    return export_df.withColumnsRenamed(
        {external: internal for internal, external in EXPORT_NAMES.items()}
    )


def quarantine_path(target: str) -> str:
    """Return the quarantine folder for cells rejected from an export or archive."""
    return f"{str(target).rstrip('/')}.quarantine"


def _export(
    validation: ValidationResult, target: str, sort_cols: list[str]
) -> ExportResult:
    export_df = replace_parquet(validation.accepted.orderBy(*sort_cols), target, "gzip")
    logger.info(
        "%s holds %d records, written in %d partitions",
        target,
        export_df.count(),
        len(export_df.inputFiles()),
    )
    return ExportResult(
        export_df, replace_parquet(validation.rejected, quarantine_path(target))
    )
