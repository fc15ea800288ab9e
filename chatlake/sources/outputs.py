"""Output directories of plain files that other tools read and that each run overwrites.

Previous contents are not deleted. They are archived in a separate directory under
``<folder>.earlier``, for the owner to restore or remove.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from chatlake.sources.files import Folder, generate_folder_name, write_parquet

logger = logging.getLogger(__name__)

# Readers skip names that start with an underscore.
_OWNERSHIP_MARKER = "_chatlake"


def replace_parquet(
    df: DataFrame, target: str, compression: str | None = None
) -> DataFrame:
    """Overwrite ``target`` with ``df`` and read it back. Existing files stay until the new ones are written."""
    folder = open_output_folder(df.sparkSession, target)
    staging_dir = generate_folder_name(hidden=True)
    try:
        write_parquet(df, f"{folder.path}/{staging_dir}", compression=compression)
        archive_current_files(folder, keep=[staging_dir])
        for name in folder.names(f"{staging_dir}/*"):
            folder.move(f"{staging_dir}/{name}", f"{folder.path}/{name}")
    finally:
        folder.remove_own(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def open_output_folder(spark: SparkSession, target: str) -> Folder:
    """Open an output directory. Raise ``ValueError`` if it is not empty and has no ownership marker."""
    folder = Folder(spark, str(target).rstrip("/"))
    names = folder.names("[^.]*")
    if not names:
        folder.create_text(
            _OWNERSHIP_MARKER,
            "The files of this folder are replaced by each run of the job that writes it.\n",
        )
    elif _OWNERSHIP_MARKER not in names:
        raise ValueError(f"{folder.path} is not empty and is no output of this library")
    return folder


def archive_current_files(folder: Folder, keep: Collection[str] = ()) -> None:
    """Move an output directory's files, except those in ``keep``, to a new archive directory."""
    if names := [
        name for name in folder.names("[^.]*") if name not in (_OWNERSHIP_MARKER, *keep)
    ]:
        archive_path = new_archive_path(folder.path)
        for name in names:
            folder.move(name, f"{archive_path}/{name}")
        logger.info("what %s held before is kept in %s", folder.path, archive_path)


def new_archive_path(path: str) -> str:
    """Return a unique, timestamped archive path for a directory's current contents."""
    return f"{path}.earlier/{datetime.now(UTC):%Y%m%d-%H%M%S}-{generate_folder_name()[-8:]}"
