"""Strict parsing of values from log and CSV text.

Spark's built-in casts accept whitespace, partial dates and words such as ``yes``. In a log these
indicate a malformed line, so each value must match its type's format exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from chatlake.functions.columns import column

# Regex for each type, ordered from narrowest to widest.
TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?[0-9]+(?:\.[0-9]+)?",
    "boolean": r"(?i:true|false)",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_CSV_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'


def parse_as(text: Column | str, data_type: str) -> Column:
    """Parse text as ``data_type``; null if it is not a valid value of that type."""
    text = column(text)
    if data_type == "string":
        return text
    if data_type not in TYPE_PATTERNS:
        raise ValueError(
            f"cannot read {data_type}; the types are {', '.join(TYPE_PATTERNS)} and string"
        )
    return when(
        text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def has_sound_quoting(line: Column | str) -> Column:
    """Return true if every CSV field either has no quotes or is fully quoted with embedded quotes doubled."""
    return column(line).rlike(rf"\A(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z")


def split_csv(line: Column | str) -> Column:
    """Split a CSV line with valid quoting into fields, preserving their quotes."""
    line = column(line)
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_CSV_FIELD})"), 1)
    return when(line.contains('"'), fields).otherwise(split(line, ",", -1))


def csv_value(field: Column) -> Column:
    """Unquote and unescape a CSV field; null if the result is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
