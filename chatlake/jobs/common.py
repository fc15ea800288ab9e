"""Shared job helpers for reporting, quarantine and cleanup."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from chatlake.sources.logs import ValidationResult
from chatlake.sources.stores import get_quarantine_table
from chatlake.sources.table import Table

logger = logging.getLogger("chatlake.jobs")


class WriteResult(NamedTuple):
    """A job's output table, with its rows and row count after the write."""

    table: Table
    rows: DataFrame
    row_count: int


def report_table_size(table: Table, row_label: str) -> WriteResult:
    """Log a table's row count and return it in a ``WriteResult``. Counting reads only the Parquet footers."""
    df = table.read()
    result = WriteResult(table, df, df.count())
    logger.info("%s holds %d %s", table.root, result.row_count, row_label)
    return result


def quarantine_rejects(
    validation: ValidationResult, table: Table, keep_earlier: bool = False
) -> DataFrame:
    """Write rejected rows to the table's quarantine and return the accepted rows.

    Incremental jobs set ``keep_earlier`` to retain existing rejects; rows rejected again are not duplicated.
    """
    quarantine = get_quarantine_table(table)
    rejected_df = validation.rejected
    if keep_earlier and quarantine.exists():
        quarantine.append(rejected_df.subtract(quarantine.read()))
    else:
        quarantine.overwrite(rejected_df)
        purge(quarantine)
    return validation.accepted


def purge(table: Table) -> None:
    """Delete superseded folders written by this run, and warn about any left by earlier runs."""
    if remaining := table.purge():
        logger.warning(
            "%s still has %d superseded folders of earlier runs; see list-superseded",
            table.root,
            len(remaining),
        )
