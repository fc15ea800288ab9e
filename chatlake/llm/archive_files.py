"""Stream archive files inside Spark tasks, on any file system that PyArrow supports."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from gzip import GzipFile
from io import BufferedReader
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from chatlake.sources.files import resolve_hadoop_path

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of every file in a directory or matching a glob."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory, failing if it exists, and return its fully qualified URI for use on executors."""
    file_system, folder = resolve_hadoop_path(spark, path)
    if file_system.exists(folder):
        raise FileExistsError(path)
    file_system.mkdirs(folder)
    return file_system.makeQualified(folder).toString()


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    file_system, path = _locate(uri)
    with BufferedReader(
        file_system.open_input_stream(path, compression=None)
    ) as stream:
        yield (
            GzipFile(fileobj=stream)
            if stream.peek().startswith(_GZIP_MAGIC)
            else stream
        )


def write_archive(
    folder: str, filename: str, records: Iterable[bytes], level: int
) -> str:
    """Write each record as a separate gzip member and return the file's URI.

    Data is written to a hidden temporary file and renamed on completion, so a failed task leaves
    at most that temporary file behind.
    """
    file_system, parent = _locate(folder)
    temp_path = f"{parent}/.draft-{uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for record in records:
            stream.write(zlib.compress(record, level, _GZIP_FORMAT))
    file_system.move(temp_path, f"{parent}/{filename}")
    return f"{folder}/{filename}"


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path. Hadoop URIs are unescaped and use ``s3a`` for S3."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
