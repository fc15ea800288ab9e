"""Read text files as DataFrames of numbered lines: ``(file_name, line_no, raw_line)``.

A path may be a file, a directory (read recursively) or a glob. Lines end in LF or CRLF;
any other carriage return is treated as part of the message.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from chatlake.operators.joins import lookup_join, materialize_with_size
from chatlake.sources.scratch import materialize


def read_lines(
    spark: SparkSession, paths: str | list[str], partitions: int | None = None
) -> DataFrame:
    """Read files as numbered lines, repartitioning the result if ``partitions`` is given."""
    lines = number_lines(read_text_with_blocks(spark.read, paths))
    return (
        lines.repartition(partitions, "file_name", "line_no") if partitions else lines
    )


def read_text_with_blocks(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read each ``raw_line`` with its file ``path`` and the start offset of its input split (``block``)."""
    return reader.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        left("value", length("value") - col("value").endswith("\r").cast("int")).alias(
            "raw_line"
        ),
    )


def number_lines(blocks: DataFrame) -> DataFrame:
    """Assign 1-based line numbers per file to the unshuffled output of :func:`read_text_with_blocks`.

    Large files are read in parallel blocks and never gathered into one partition. Only the per-block
    line counts are shuffled, to compute each block's starting line number.
    """
    # Spark may split the files differently in another job, so materialize to read them exactly once.
    lines = materialize(blocks.withColumn("serial", monotonically_increasing_id()))
    cumulative_lines = F.sum("lines").over(Window.partitionBy("path").orderBy("block"))
    offsets, size = materialize_with_size(
        lines.groupBy("path", "block")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "path",
            "block",
            _extract_file_name("path"),
            (cumulative_lines - col("last_serial")).alias("shift"),
        )
    )
    require_distinct_names(offsets)
    lines_with_offsets = lookup_join(lines, offsets, ["path", "block"], at_most=size)
    return lines_with_offsets.select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "raw_line"
    )


def list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """List the ``path``, ``file_name`` and ``byte_count`` of non-empty files under ``paths`` without reading them."""
    files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    return files.select(
        "path",
        _extract_file_name("_metadata.file_path"),
        col("length").alias("byte_count"),
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def require_distinct_names(files: DataFrame) -> None:
    """Raise if multiple paths share a ``file_name``, since names are used to order messages and track loaded files."""
    paths_by_name = files.groupBy("file_name").agg(
        F.min("path").alias("one"), F.max("path").alias("other")
    )
    if duplicate := paths_by_name.filter("one != other").first():
        raise ValueError(
            f"input files need different names, unlike {duplicate.one} and {duplicate.other}"
        )


def _extract_file_name(uri_col: str) -> Column:
    # A plus sign is literal in a URI, but url_decode would decode it as a space.
    escaped = replace(substring_index(uri_col, "/", -1), lit("+"), lit("%2B"))
    return url_decode(escaped).alias("file_name")
