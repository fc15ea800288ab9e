"""Parse CSV files with a header row from numbered lines.

Spark's CSV reader silently repairs malformed quoting and does not track record provenance. This
parser keeps each record's file name and line number, and rejects records with malformed quoting.
Fields are matched by position, are never trimmed and cannot span lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from chatlake.functions.columns import evaluate_once
from chatlake.functions.parsing import (
    TYPE_PATTERNS,
    csv_value,
    has_sound_quoting,
    parse_as,
    split_csv,
)
from chatlake.sources.logs import ValidationResult


def parse_csv(lines: DataFrame, column_types: Mapping[str, str]) -> ValidationResult:
    """Parse CSV lines using ``column_types``, which maps column names to types in field order.

    Missing, empty or unparseable fields become null. Headers and empty lines are skipped.
    """
    data_lines = lines.filter((col("line_no") > 1) & (col("raw_line") != ""))
    is_valid = has_sound_quoting("raw_line")
    values = (
        parse_as(csv_value(get("_fields", position)), data_type).alias(name)
        for position, (name, data_type) in enumerate(column_types.items())
    )
    records = data_lines.filter(is_valid).withColumn(
        "_fields", evaluate_once(split_csv("raw_line"))
    )
    return ValidationResult(
        accepted=records.select("file_name", "line_no", *values),
        rejected=data_lines.filter(~is_valid).select(
            lit("csv").alias("source"),
            "file_name",
            "line_no",
            lit("broken_quoting").alias("reason"),
            "raw_line",
        ),
    )


def header_names(lines: DataFrame) -> list[str]:
    """Return the first file's header names, suffixing empty, duplicate or reserved names with their position."""
    fields = transform(split_csv(min_by("raw_line", "file_name")), csv_value)
    names = []
    used_names = {"field", "entry_id", "file_name", "line_no"}
    for position, name in enumerate(
        lines.filter(col("line_no") == 1).agg(fields).first()[0] or []
    ):
        name = name or "field"
        while name.lower() in used_names:
            name = f"{name}_{position}"
        names.append(name)
        used_names.add(name.lower())
    return names


def infer_types(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per field with the narrowest type that fits all its values, plus non-null and null counts.

    Scans all records in a single pass, since one outlier is enough to widen the type.
    """
    string_columns = {f"_{position}": "string" for position in range(len(names))}
    values = parse_csv(lines, string_columns).accepted.select(
        posexplode(array(*string_columns)).alias("field_pos", "value")
    )
    narrowest_type = coalesce(
        *(
            when(parse_as("value", dtype).isNotNull(), dtype)
            for dtype in [*TYPE_PATTERNS, "string"]
        )
    )
    type_counts = values.groupBy("field_pos", narrowest_type.alias("kind")).count()
    fields = lines.sparkSession.tvf.posexplode(lit(list(names))).toDF(
        "field_pos", "field_name"
    )

    observed_types = sort_array(collect_set("kind"))
    common_type = (
        when(size(observed_types) == 1, F.max("kind"))
        .when(observed_types == lit(["bigint", "int"]), "bigint")
        .when(bool_and(col("kind").isin("int", "bigint", "double")), "double")
        .otherwise("string")
    )
    return (
        type_counts.unionByName(fields, allowMissingColumns=True)
        .groupBy("field_pos")
        .agg(
            F.max("field_name").alias("field_name"),
            common_type.alias("inferred_type"),
            zeroifnull(F.sum(when(isnotnull("kind"), col("count")))).alias(
                "value_count"
            ),
            zeroifnull(F.sum(when(isnull("kind"), col("count")))).alias("null_count"),
        )
    )


def infer_columns(lines: DataFrame) -> dict[str, str]:
    """Infer the schema for :func:`parse_csv`, taking names from the header and types from the values."""
    names = header_names(lines)
    return {
        field.field_name: field.inferred_type
        for field in sorted(infer_types(lines, names).collect())
    }
