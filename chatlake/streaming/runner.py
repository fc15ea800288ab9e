"""Helpers for reading, starting and replaying streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from chatlake.sources.lines import read_text_with_blocks
from chatlake.sources.scratch import new_scratch_path, scratch_scope


def read_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, at most ``max_files`` per batch."""
    return _create_stream_reader(spark, max_files).schema(schema).parquet(input_dir)


def read_text_stream(
    spark: SparkSession, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream fully written text files from ``input_dir``. Use ``number_lines`` to number the lines of each batch."""
    return read_text_with_blocks(_create_stream_reader(spark, max_files), input_dir)


def start(
    stream_df: DataFrame,
    target: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, such as ``"5 minutes"``; by default, process available data and stop.

    The checkpoint is stored inside the target, so the two stay in sync.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_with_cleanup)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{target}/checkpoint").start()


def replay(
    job: Callable[..., StreamingQuery],
    sources: Sequence[tuple[DataFrame, str]],
    num_chunks: int = 3,
) -> None:
    """Replay stored tables through a streaming job, to backfill a target or test a job on historical data.

    Each source is paired with a non-null numeric column that defines its arrival order. It is split
    into roughly equal chunks, and the job is restarted from its checkpoint for each chunk.
    ``job`` receives one stream per source and must stop after processing the available data.
    """
    spark = sources[0][0].sparkSession
    input_dirs = [new_scratch_path(spark, "inbox") for _ in sources]
    for chunks in zip(
        *(
            _split_by_arrival(df, arrival_col, num_chunks)
            for df, arrival_col in sources
        ),
        strict=True,
    ):
        streams = []
        for chunk_df, input_dir in zip(chunks, input_dirs, strict=True):
            chunk_df.write.mode("append").parquet(input_dir)
            streams.append(read_stream(spark, input_dir, chunk_df.schema))
        job(*streams).awaitTermination()


def _create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    # By default Spark would skip a late file that is over a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def _split_by_arrival(
    df: DataFrame, arrival_col: str, num_chunks: int
) -> list[DataFrame]:
    quantiles = [i / num_chunks for i in range(1, num_chunks)]
    bounds = (
        (
            df.agg(percentile_approx(arrival_col, quantiles, 100)).first()[0]
            or [0] * len(quantiles)
        )
        if quantiles
        else []
    )
    cumulative_filters = [
        lit(False),
        *(col(arrival_col) <= bound for bound in bounds),
        lit(True),
    ]
    return [
        df.filter(current & ~previous)
        for previous, current in pairwise(cumulative_filters)
    ]
