"""Helpers for writing new directories and for file operations that Spark lacks, on any Hadoop file system."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from contextlib import closing
from itertools import count
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_THIS_RUN = uuid4().hex[:16]


def generate_folder_name(hidden: bool = False) -> str:
    """Generate a unique directory name whose run ID prefix marks it as owned by this process."""
    return f"{'_' * hidden}{_THIS_RUN}-{uuid4().hex[:16]}"


def write_parquet(
    rows: DataFrame,
    path: str,
    partitions: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write Parquet to a directory that must not already exist.

    No ``_SUCCESS`` marker is needed because the path is only published after the write completes.
    """
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.partitionBy(*partitions).parquet(path, compression=compression)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Folder:
    """A directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries matching a glob relative to this directory."""
        file_system, path = self._locate(pattern)
        return [
            status.getPath().getName() for status in file_system.globStatus(path) or []
        ]

    def count_numbered(self, format_name: Callable[[int], str]) -> int:
        """Count files numbered consecutively from 1, using exponential search instead of a directory listing."""

        def is_missing(number: int) -> bool:
            file_system, path = self._locate(format_name(number))
            return not file_system.exists(path)

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def move(self, name: str, destination: str) -> None:
        """Move an entry to ``destination``, which must not already exist."""
        (file_system, src_path), (_, dest_path) = self._locate(
            name
        ), resolve_hadoop_path(self.spark, destination)
        file_system.mkdirs(dest_path.getParent())
        if file_system.exists(dest_path) or not file_system.rename(src_path, dest_path):
            raise OSError(f"cannot move {self.path}/{name} to {destination}")

    def remove_own(self, name: str) -> bool:
        """Delete a directory only if this process owns it, and return whether it does.

        A process owns the directories it named with :func:`generate_folder_name` and everything under them.
        """
        is_owned = name.removeprefix("_").startswith(f"{_THIS_RUN}-")
        if is_owned:
            file_system, path = self._locate(name)
            file_system.delete(path, True)
        return is_owned

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        file_system, path = self._locate(name)
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        file_system, final_path = self._locate(name)
        _, temp_path = self._locate(f".draft-{uuid4().hex}")
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if file_system.exists(final_path) or not file_system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _locate(self, name: str) -> tuple[JavaObject, JavaObject]:
        return resolve_hadoop_path(self.spark, f"{self.path}/{name}")
