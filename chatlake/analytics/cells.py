"""Conversions from log records to cells, and from cells back to typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    length,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from chatlake.functions.columns import evaluate_once
from chatlake.functions.keys import build_row_key, resalt_key
from chatlake.functions.parsing import parse_as
from chatlake.functions.payloads import (
    INT_BYTES,
    first_message,
    pack_int,
    pack_messages,
    unpack_int,
    unpack_messages,
)
from chatlake.schemas import PARTICIPANT_KEY
from chatlake.sources.logs import ValidationResult
from chatlake.sources.scratch import materialize


def with_cell_address(
    chat: DataFrame, num_buckets: int = 1, family: str | None = None
) -> DataFrame:
    """Return each message with its cell address. A cell holds one user's messages in one millisecond of a broadcast.

    The column family is the broadcast's start time, unless a fixed ``family`` is given.
    """
    origin = struct("file_name", "line_no").alias("origin")
    messages = chat.select(
        *_address_columns("chat_now", num_buckets), origin, "b_start_time", "chat_text"
    )
    return (
        messages if family is None else messages.withColumn("col_family", lit(family))
    )


def aggregate_cell(origins: bool = False) -> Column:
    """Aggregate one cell's :func:`with_cell_address` rows into ``ts_ms`` and ``payload``, in file and line order.

    With a fixed column family, two broadcasts can collide on one address; only the later one is kept.
    ``origins`` adds the source file and line of each message.
    """
    candidates = sort_array(collect_list(struct("origin", "b_start_time", "chat_text")))
    messages = F.filter(
        candidates, lambda message: message["b_start_time"] == F.max("b_start_time")
    )
    fields = [
        F.max("ts_ms").alias("ts_ms"),
        pack_messages(messages["chat_text"]).alias("payload"),
    ]
    return (
        struct(*fields, messages["origin"].alias("origins"))
        if origins
        else struct(*fields)
    )


def gifts_to_cells(gifts: DataFrame, num_buckets: int = 1) -> DataFrame:
    """Build one cell per broadcast, donor and millisecond, keeping the last gift in file and line order."""
    last_amount = max_by("balloon_num", struct("file_name", "line_no"))
    grouped = gifts.groupBy(*PARTICIPANT_KEY, "now_time").agg(
        last_amount.alias("balloon_num")
    )
    return grouped.select(
        *_address_columns("now_time", num_buckets),
        pack_int("balloon_num").alias("payload"),
    )


def resalt_cells(cells: DataFrame, num_buckets: int) -> DataFrame:
    """Re-salt row keys for a new bucket count. ``old_row_key`` lets callers map old keys to new ones."""
    new_key = resalt_key("row_key", "col_family", num_buckets)
    return cells.withColumns(
        {"old_row_key": col("row_key"), "row_key": evaluate_once(new_key)}
    )


def cells_to_chat(cells: DataFrame) -> ValidationResult:
    """Decode each cell's first message into a record, rejecting cells where it is unreadable."""
    return _to_typed_records(cells, "chat_text", first_message("payload"))


def cells_to_gifts(cells: DataFrame) -> ValidationResult:
    """Decode each cell's gift amount into a record, rejecting cells whose payload is too short."""
    return _to_typed_records(cells, "balloon_num", unpack_int("payload"))


def cells_to_messages(cells: DataFrame) -> ValidationResult:
    """Explode intact cells into one row per message. A corrupt cell is rejected entirely."""
    valid, rejected = _decode(cells, "messages", unpack_messages("payload"))
    messages = posexplode("messages").alias("message_pos", "chat_text")
    rows = valid.select(
        "row_key", "col_family", col("qualifier").alias("user_id"), messages, "ts_ms"
    )
    return ValidationResult(rows, rejected)


def cells_to_amounts(cells: DataFrame) -> ValidationResult:
    """Decode each gift cell's amount, rejecting cells whose payload is not exactly ``INT_BYTES`` long."""
    valid, rejected = _decode(
        cells,
        "balloon_num",
        when(length("payload") == INT_BYTES, unpack_int("payload")),
    )
    rows = valid.select(
        "row_key",
        "col_family",
        col("qualifier").alias("user_id"),
        "balloon_num",
        "ts_ms",
    )
    return ValidationResult(rows, rejected)


def _address_columns(time_col: str, num_buckets: int) -> list[Column]:
    return [
        build_row_key("bj_id", "b_start_time", time_col, num_buckets).alias("row_key"),
        col("b_start_time").cast("string").alias("col_family"),
        col("user_id").alias("qualifier"),
        col(time_col).alias("ts_ms"),
    ]


def _to_typed_records(
    cells: DataFrame, output_col: str, decode_expr: Column
) -> ValidationResult:
    valid, rejected = _decode(cells, output_col, decode_expr)
    start_time = parse_as("col_family", "bigint").alias("b_start_time")
    return ValidationResult(
        valid.select(
            "row_key",
            start_time,
            col("qualifier").alias("user_id"),
            output_col,
            "ts_ms",
        ),
        rejected,
    )


def _decode(cells: DataFrame, output_col: str, decode_expr: Column) -> ValidationResult:
    """Decode each payload once and materialize the result, keeping the raw bytes only for rejected cells."""
    corrupt_payload = when(isnull(output_col), col("payload"))
    decoded = materialize(
        cells.withColumn(output_col, evaluate_once(decode_expr)).withColumn(
            "payload", corrupt_payload
        )
    )
    rejected = decoded.filter(col(output_col).isNull()).select(
        *cells.columns, lit("damaged_payload").alias("reason")
    )
    return ValidationResult(decoded.filter(col(output_col).isNotNull()), rejected)
