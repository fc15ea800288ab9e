"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chatlake.sources.files import resolve_hadoop_path, write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path that nothing uses yet, inside the shared folder named by ``spark.checkpoint.dir``."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/chatlake-{purpose}-{uuid4().hex}"
    _scoped_scratch_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created inside the block.

    A DataFrame from the block may read from them, so write it out before exiting. Scratch
    directories created outside any scope are not cleaned up.
    """
    created_paths: list[str] = []
    token = _scoped_scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for scratch_path in created_paths:
            file_system, path = resolve_hadoop_path(spark, scratch_path)
            file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This truncates the lineage, lets several jobs reuse the data without recomputing it, and gives
    the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chatlake-"))
    return sc.getCheckpointDir()
