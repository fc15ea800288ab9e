"""Ingest raw log lines into typed tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, zeroifnull

from chatlake.jobs.common import (
    WriteResult,
    logger,
    report_table_size,
    quarantine_rejects,
)
from chatlake.operators.joins import lookup_join, estimate_total_bytes
from chatlake.sources.logs import LogFormat, parse_log
from chatlake.sources.scratch import materialize
from chatlake.sources.stores import get_quarantine_table
from chatlake.sources.table import Table


def ingest_log(
    lines: DataFrame, log_format: LogFormat, target: str, strict: bool = False
) -> WriteResult:
    """Overwrite the typed table at ``target`` with the valid lines, and its quarantine with the rejected lines.

    With ``strict``, a malformed line fails the job instead and the table is left unchanged.
    """
    table = Table(lines.sparkSession, target)
    validation = parse_log(lines, log_format, strict=strict)
    table.overwrite(validation.accepted)
    quarantine_rejects(validation, table)
    return report_table_size(table, f"{log_format.name} records")


def quarantine_unloadable(
    lines_by_format: Mapping[LogFormat, DataFrame], target: str
) -> WriteResult:
    """Write lines that fail cell store validation to ``target`` with the rejection reason. Logs counts per source."""
    validations = [
        parse_log(lines, log_format, for_cells=True)
        for log_format, lines in lines_by_format.items()
    ]
    rejected_df = reduce(
        DataFrame.unionByName, (validation.rejected for validation in validations)
    )
    table = Table(rejected_df.sparkSession, target)
    table.overwrite(rejected_df)
    quarantined_df = table.read()
    counts_by_source = dict(quarantined_df.groupBy("source").count().collect())
    for log_format, lines in lines_by_format.items():
        rejected_count = counts_by_source.get(log_format.name, 0)
        logger.info(
            "%s lines: %d accepted, %d rejected",
            log_format.name,
            lines.count() - rejected_count,
            rejected_count,
        )
    return WriteResult(table, quarantined_df, sum(counts_by_source.values()))


def pending_files(files: DataFrame, target: str) -> DataFrame:
    """Return rows whose ``file_name`` is not yet in the ingestion ledger of the table at ``target``."""
    ledger = _ledger_table(Table(files.sparkSession, target))
    return files.join(ledger.read(), "file_name", "anti") if ledger.exists() else files


def append_new_files(
    lines: DataFrame, log_format: LogFormat, target: str, max_files: int | None = None
) -> int:
    """Append the :func:`pending_files` to the typed table at ``target`` and return the number of files appended.

    ``max_files`` caps the batch size and defers the remaining files to the next run. The ledger is
    written last and its version is the run ID, so an interrupted run is retried with the same ID
    and replaces anything it had already appended.
    """
    table = Table(lines.sparkSession, target)
    ledger = _ledger_table(table)
    run_id = ledger.version().number
    files = pending_files(lines.select("file_name").distinct(), target)
    if max_files is not None:
        files = files.orderBy("file_name").limit(max_files)
    files = materialize(files)
    file_count, estimated_bytes = files.agg(
        count("*"), estimate_total_bytes(files)
    ).first()
    if file_count or not run_id:
        validation = parse_log(
            lookup_join(lines, files, ["file_name"], "semi", at_most=estimated_bytes),
            log_format,
        )
        table.append(validation.accepted, run_id)
        get_quarantine_table(table).append(validation.rejected, run_id)
        ledger.append(files, run_id)
    logger.info("%s: appended %d files", table.root, file_count)
    return file_count


def loaded_gift_files(spark: SparkSession, target: str) -> DataFrame:
    """Return load statistics for each gift file ingested by :func:`append_new_files`."""
    table = Table(spark, target)
    lines = table.read().unionByName(
        get_quarantine_table(table).read(), allowMissingColumns=True
    )
    return lines.groupBy("file_name").agg(
        count_if(isnull("reason")).alias("loaded_count"),
        count("reason").alias("rejected_count"),
        zeroifnull(F.sum("balloon_num")).alias("balloons"),
        F.max("now_time").alias("last_gift_ms"),
    )


def _ledger_table(table: Table) -> Table:
    return Table(table.spark, f"{table.root}/ledger")
