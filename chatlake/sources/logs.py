"""Formats, parsing and validation for the tab-separated chat and gift logs.

Fields are not quoted or escaped, and an empty field is read as an empty string.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    struct,
    when,
)

from chatlake.functions.columns import evaluate_once
from chatlake.functions.parsing import parse_as
from chatlake.functions.payloads import fits_cell
from chatlake.functions.times import MAX_TIME_MS
from chatlake.sources.scratch import materialize


class Field(NamedTuple):
    """A field to extract, with its zero-based position in the line."""

    name: str
    position: int
    data_type: str = "string"


@dataclass(frozen=True)
class LogFormat:
    """The fields to extract for a log type, and the names of its timestamp, amount and text fields."""

    name: str
    fields: tuple[Field, ...]
    time: str
    amount: str | None = None
    text: str | None = None


class ValidationResult(NamedTuple):
    """Input split into valid, typed rows and rejected rows with a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


_BROADCAST_FIELDS = (
    Field("bj_id", 0),
    Field("b_start_time", 3, "bigint"),
    Field("b_title", 2),
)

CHAT_FORMAT = LogFormat(
    "chat",
    (
        *_BROADCAST_FIELDS,
        Field("user_id", 10),
        Field("user_nick", 12),
        Field("chat_text", 16),
        Field("chat_now", 17, "bigint"),
    ),
    time="chat_now",
    text="chat_text",
)
GIFT_FORMAT = LogFormat(
    "gift",
    (
        *_BROADCAST_FIELDS,
        Field("user_id", 9),
        Field("user_nick", 11),
        Field("now_time", 13, "bigint"),
        Field("balloon_num", 12, "int"),
    ),
    time="now_time",
    amount="balloon_num",
)
LOG_FORMATS = {log_format.name: log_format for log_format in (CHAT_FORMAT, GIFT_FORMAT)}


def parse_log(
    lines: DataFrame,
    log_format: LogFormat,
    for_cells: bool = False,
    strict: bool = False,
) -> ValidationResult:
    """Parse and validate numbered log lines. Every line is either accepted or rejected.

    A rejected line gets the first reason that applies: ``too_few_fields``, ``bad_start_time``,
    ``bad_time``, ``bad_amount`` and, with ``for_cells``, ``text_too_long``. With ``strict``,
    evaluating the accepted rows instead raises an error that identifies the invalid line.
    """
    return _split_by_validity(
        _validate_lines(lines, log_format, for_cells), log_format, strict
    )


def parse_log_materialized(
    lines: DataFrame, log_format: LogFormat, for_cells: bool = False
) -> ValidationResult:
    """Like :func:`parse_log`, but materialize the validated lines for jobs that reuse the result."""
    return _split_by_validity(
        materialize(_validate_lines(lines, log_format, for_cells)),
        log_format,
        strict=False,
    )


def _validate_lines(
    lines: DataFrame, log_format: LogFormat, for_cells: bool
) -> DataFrame:
    """Return each line's source location and typed fields, plus ``reason`` and ``raw_line`` for rejected lines."""
    fields = col("_fields")
    values = (
        parse_as(get(fields, position), data_type).alias(name)
        for name, position, data_type in log_format.fields
    )
    split_lines = lines.withColumn(
        "_fields", evaluate_once(split("raw_line", "\t", -1))
    )
    parsed_lines = split_lines.withColumn("_record", evaluate_once(struct(*values)))

    record = col("_record")
    reason = (
        when(
            size(fields) <= max(field.position for field in log_format.fields),
            "too_few_fields",
        )
        .when(record["b_start_time"].isNull(), "bad_start_time")
        .when(
            record[log_format.time].isNull()
            | ~record[log_format.time].between(0, MAX_TIME_MS),
            "bad_time",
        )
    )
    if log_format.amount:
        reason = reason.when(record[log_format.amount].isNull(), "bad_amount")
    if log_format.text and for_cells:
        reason = reason.when(~fits_cell(record[log_format.text]), "text_too_long")
    validated_lines = parsed_lines.select(
        "file_name", "line_no", "_record.*", reason.alias("reason"), "raw_line"
    )
    return validated_lines.withColumn(
        "raw_line", when(isnotnull("reason"), col("raw_line"))
    )


def _split_by_validity(
    validated_lines: DataFrame, log_format: LogFormat, strict: bool
) -> ValidationResult:
    is_valid = isnull("reason")
    is_invalid = isnotnull("reason")
    if strict:
        error_message = format_string(
            "%s, line %d: %s", "file_name", "line_no", "reason"
        )
        is_valid = assert_true(is_valid, error_message).isNull()
        is_invalid = lit(False)
    source = lit(log_format.name).alias("source")
    return ValidationResult(
        accepted=validated_lines.filter(is_valid).drop("reason", "raw_line"),
        rejected=validated_lines.filter(is_invalid).select(
            source, "file_name", "line_no", "reason", "raw_line"
        ),
    )
