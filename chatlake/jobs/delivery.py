"""End-to-end pipeline from delivered logs to cell stores, nickname indexes and exports, with row count reconciliation."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, zeroifnull

from chatlake.analytics.cells import cells_to_chat, cells_to_gifts
from chatlake.analytics.nicknames import donor_nicks, nick_windows
from chatlake.analytics.records import tagged_union
from chatlake.jobs.common import WriteResult, logger, purge, quarantine_rejects
from chatlake.jobs.export import export_records, with_library_names
from chatlake.jobs.indexing import store_nick_index, with_entry_ids
from chatlake.jobs.load import store_chat, store_gifts
from chatlake.sources.logs import (
    CHAT_FORMAT,
    GIFT_FORMAT,
    ValidationResult,
    LogFormat,
    parse_log_materialized,
)
from chatlake.sources.scratch import materialize
from chatlake.sources.stores import get_quarantine_table


class _SourceSpec(NamedTuple):
    """Configuration for storing, indexing and exporting one log type, including the measure summed over its export."""

    log: LogFormat
    store: Callable[[DataFrame, str, int], WriteResult]
    index_name: str
    entries: Callable[[DataFrame], DataFrame]
    decode: Callable[[DataFrame], ValidationResult]
    measure: str


_CHAT = _SourceSpec(
    CHAT_FORMAT,
    store_chat,
    "nick_index",
    nick_windows,
    cells_to_chat,
    "octet_length(chat_text)",
)
_GIFTS = _SourceSpec(
    GIFT_FORMAT,
    store_gifts,
    "gift_nick_index",
    donor_nicks,
    cells_to_gifts,
    "balloon_num",
)


def process_delivery(
    chat: DataFrame, gifts: DataFrame, lake_dir: str, export_dir: str, buckets: int = 1
) -> DataFrame:
    """Rebuild the stores and indexes in ``lake_dir``, and the ``chat`` and ``gift`` exports, from log lines.

    Each line is parsed once, and lines that cannot be loaded go to the store's quarantine. The job fails
    unless accepted and quarantined counts sum to the input count and every cell was exported. Returns output
    row counts per source and broadcast start; ``export_total`` sums gift amounts or message bytes.
    """
    deliveries = ((_CHAT, chat), (_GIFTS, gifts))
    summaries = {
        source.log.name: _process_source(source, lines, lake_dir, export_dir, buckets)
        for source, lines in deliveries
    }
    return tagged_union("source", summaries)


def _process_source(
    source: _SourceSpec, lines: DataFrame, lake_dir: str, export_dir: str, buckets: int
) -> DataFrame:
    name = source.log.name
    validation = parse_log_materialized(lines, source.log, for_cells=True)
    store_result = source.store(
        validation.accepted, f"{lake_dir}/{name}_cells", buckets
    )
    quarantine_rejects(validation, store_result.table)
    index_result = store_nick_index(
        with_entry_ids(source.entries(validation.accepted)),
        f"{lake_dir}/{source.index_name}",
    )
    purge(index_result.table)
    export_df = with_library_names(
        export_records(source.decode(store_result.rows), f"{export_dir}/{name}").rows
    )

    outputs = {
        "line_count": validation.accepted.select("b_start_time"),
        "cell_count": store_result.rows.select(
            col("col_family").cast("bigint").alias("b_start_time")
        ),
        "entry_count": index_result.rows.select("b_start_time"),
        "export_count": export_df.select(
            "b_start_time", expr(source.measure).alias("value")
        ),
    }
    count_aggs = (count_if(col("output") == output).alias(output) for output in outputs)
    total_agg = zeroifnull(F.sum("value")).alias("export_total")
    summary_df = materialize(
        tagged_union("output", outputs)
        .groupBy("b_start_time")
        .agg(*count_aggs, total_agg)
    )
    _assert_reconciled(
        name,
        summary_df,
        lines.count(),
        get_quarantine_table(store_result.table).read().count(),
    )
    return summary_df


def _assert_reconciled(
    name: str, summary_df: DataFrame, input_count: int, quarantined_count: int
) -> None:
    mismatch_agg = count_if(col("cell_count") != col("export_count"))
    accepted_count, mismatch_count = summary_df.agg(
        zeroifnull(F.sum("line_count")), mismatch_agg
    ).first()
    logger.info(
        "%s lines: %d delivered, %d accepted, %d quarantined",
        name,
        input_count,
        accepted_count,
        quarantined_count,
    )
    if accepted_count + quarantined_count != input_count:
        raise RuntimeError(
            f"of {input_count} {name} lines, {accepted_count} were accepted and {quarantined_count} quarantined"
        )
    if mismatch_count:
        raise RuntimeError(
            f"the {name} export differs from the store for {mismatch_count} broadcast starts"
        )
