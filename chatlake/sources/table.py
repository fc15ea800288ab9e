"""Versioned Parquet tables with atomic commits, so a job can fail at any point without corrupting them.

Spark writes every change to a new directory under ``data/``. A small numbered manifest under
``versions/`` then lists the directories that make up the table. Readers see either the old or the
new version, and never the uncommitted files of a failed job. A process deletes only directories
that it wrote itself; :meth:`Table.superseded` lists the others. A table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct, when
from pyspark.sql.types import StructType

from chatlake.functions.times import DAY_MS, floor_div
from chatlake.session import task_rows
from chatlake.sources.files import Folder, generate_folder_name, write_parquet

# The column that flags incoming rows during a merge.
INCOMING_DIR = "_incoming"
# The table property that lists earlier versions whose data must be retained.
PINNED = "pinned"

_DAY_COLUMN = "day_no"
# Timestamps outside the years 1970 to 2099 share one partition, which bounds the number of partitions.
_MAX_EPOCH_DAY = 47481
_UNDATED_PARTITION = -1
# Range partition size as a multiple of ``task_rows``: small enough to sort in memory, without producing tiny files.
_RANGE_SCALE = 3


class TablePart(NamedTuple):
    """One data directory of a table, with its day partition and the ID of the batch that appended it, if any."""

    folder: str
    day: int | None = None
    batch: int | None = None


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table. Staged data and tables that were never written have version number 0."""

    schema: StructType | None = None
    parts: Sequence[TablePart] = ()
    number: int = 0
    properties: Mapping[str, Any] = field(default_factory=dict)


def day_partition(ms: Column | str) -> Column:
    """Return a timestamp's partition: its epoch day, or the undated partition if null or out of range."""
    day = floor_div(ms, DAY_MS)
    return when(day.between(0, _MAX_EPOCH_DAY), day).otherwise(_UNDATED_PARTITION)


def to_epoch_day(ms: int) -> int:
    """Return the :func:`day_partition` value of a single timestamp."""
    return ms // DAY_MS if 0 <= ms // DAY_MS <= _MAX_EPOCH_DAY else _UNDATED_PARTITION


class Table:
    """A versioned table stored under ``root``.

    ``key`` is the sort order across all files, which lets readers skip row groups, and
    identifies a row for :meth:`merge`. With ``dated_by`` the table is partitioned by the day of
    that timestamp, and changes rewrite only the affected partitions. ``subfolders`` defines
    subpartitions within each day.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str] = (),
        dated_by: Column | str | None = None,
        subfolders: Mapping[str, Column] | None = None,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.key = tuple(key)
        self._partitions = (
            {}
            if dated_by is None
            else {_DAY_COLUMN: day_partition(dated_by), **(subfolders or {})}
        )
        self._data = Folder(spark, f"{self.root}/data")
        self._versions = Folder(spark, f"{self.root}/versions")

    @property
    def day(self) -> Column:
        """The day partition expression of a day-partitioned table."""
        return self._partitions[_DAY_COLUMN]

    def version(self, number: int | None = None) -> TableVersion:
        """Load the given version, or the latest by default."""
        number = number or self._versions.count_numbered(_version_file_name)
        if not number:
            return TableVersion()
        manifest = json.loads(self._versions.read_text(_version_file_name(number)))
        parts = [TablePart(*part) for part in manifest["parts"]]
        return TableVersion(
            StructType.fromJson(manifest["schema"]),
            parts,
            manifest["number"],
            manifest["properties"],
        )

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(self._versions.names(_version_file_name(1)))

    def read(
        self,
        part_filter: Callable[[TablePart], bool] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read the parts that match ``part_filter``. The result is a snapshot that stays valid until a purge."""
        version = version or self.version()
        if version.schema is None:
            raise FileNotFoundError(f"there is no table at {self.root}")
        paths = [
            f"{self._data.path}/{part.folder}"
            for part in filter(part_filter, version.parts)
        ]
        if not paths:
            return self.spark.createDataFrame([], version.schema).limit(0)
        return self.spark.read.schema(version.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read_days(
        self, days: Collection[int], version: TableVersion | None = None
    ) -> DataFrame:
        """Read the given day partitions without listing the files of any others."""
        return self.read(lambda part: part.day in days, version)

    def days_of(self, rows: DataFrame) -> set[int]:
        """Return the day partitions that ``rows`` belong to."""
        return {day for (day,) in rows.select(self.day).distinct().collect()}

    def folders(self) -> list[str]:
        """List the plain Parquet directories of the current version."""
        return [f"{self._data.path}/{part.folder}" for part in self.version().parts]

    def superseded(self) -> list[str]:
        """List stale directories left by earlier versions and failed jobs. Purge them only while no job is writing."""
        latest = self.version()
        retained_versions = [
            latest,
            *map(self.version, latest.properties.get(PINNED, [])),
        ]
        live_part_dirs = {
            part.folder for version in retained_versions for part in version.parts
        }
        live_write_dirs = {folder.partition("/")[0] for folder in live_part_dirs}
        stale_dirs = [
            write_dir
            for write_dir in self._data.names("*")
            if write_dir not in live_write_dirs
        ]
        for write_dir in sorted(live_write_dirs - live_part_dirs):
            stale_dirs += [
                part.folder
                for part in self._days_in(write_dir)
                if part.folder not in live_part_dirs
            ]
        return [f"{self._data.path}/{folder}" for folder in stale_dirs]

    def purge(self) -> list[str]:
        """Delete the superseded directories that this process wrote, and return the others."""
        return [
            path
            for path in self.superseded()
            if not self._data.remove_own(path[len(self._data.path) + 1 :])
        ]

    def stage(
        self,
        rows: DataFrame,
        merge_expr: Column | None = None,
        row_count: int | None = None,
    ) -> TableVersion:
        """Write rows in the table's layout without committing them.

        ``merge_expr`` aggregates the rows of each key into a struct of the non-key columns. A single range
        shuffle groups the keys, orders the files and splits a skewed day or bucket evenly. Given
        ``row_count``, the number of range partitions scales with the data, regardless of the session's
        number of shuffle partitions.
        """
        sort_cols = [*self._partitions, *self.key]
        rows = rows.withColumns(self._partitions)
        if sort_cols:
            rows = (
                _repartition_by_range(rows, sort_cols, row_count)
                if self.key
                else rows.hint("rebalance", *sort_cols)
            )
            if merge_expr is not None:
                rows = rows.groupBy(
                    *(name for name in rows.columns if name in sort_cols)
                ).agg(merge_expr.alias("_resolved"))
                rows = rows.select("*", "_resolved.*").drop("_resolved")
            # A partitioned write discards any sort order that does not start with its partition columns.
            rows = rows.sortWithinPartitions(*sort_cols)
        write_dir = generate_folder_name()
        write_parquet(rows, f"{self._data.path}/{write_dir}", list(self._partitions))
        parts = self._days_in(write_dir) if self._partitions else [TablePart(write_dir)]
        return TableVersion(
            StructType(
                [
                    column
                    for column in rows.schema
                    if column.name not in self._partitions
                ]
            ),
            parts,
        )

    def publish(self, staged: TableVersion, **properties: Any) -> None:
        """Commit staged data, replacing the table's entire contents."""
        self._commit(self.version(), staged, lambda _: True, properties)

    def overwrite(self, rows: DataFrame, **properties: Any) -> None:
        """Create the table, or replace all its rows."""
        self.publish(self.stage(rows), **properties)

    def clear(self, schema: StructType | None = None, **properties: Any) -> None:
        """Truncate the table, leaving it readable. ``schema`` is required if the table does not exist yet."""
        self.publish(TableVersion(schema or self.read().schema), **properties)

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        max_folders: int = 32,
        **properties: Any,
    ) -> None:
        """Append rows. With a ``batch_id``, retrying the latest batch replaces its rows.

        Once a day has more than ``max_folders`` directories from earlier batches, they are compacted into one.
        """
        base, staged = self.version(), self.stage(rows)
        batch_parts = {
            part for part in base.parts if None not in (batch_id, part.batch)
        }
        retried = {part for part in batch_parts if part.batch == batch_id}
        parts_per_day = Counter(part.day for part in batch_parts - retried)
        to_compact = {
            part
            for part in batch_parts - retried
            if parts_per_day[part.day] > max_folders
        }

        parts = [part._replace(batch=batch_id) for part in staged.parts]
        if to_compact:
            parts += self.stage(self.read(lambda part: part in to_compact, base)).parts
        self._commit(
            base,
            TableVersion(staged.schema, parts),
            lambda part: part in retried or part in to_compact,
            properties,
        )

    def rewrite(
        self, days: Collection[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given day partitions by applying ``transform`` to their rows."""
        if days:
            base = self.version()
            transformed_df = transform(self.read_days(days, base)).select(
                *base.schema.names
            )
            self._commit(
                base, self.stage(transformed_df), lambda part: part.day in days
            )

    def merge(self, staged: TableVersion, merge_expr: Column | None = None) -> None:
        """Upsert staged rows with unique keys, creating the table if needed.

        New day partitions are committed as staged. In overlapping partitions, ``merge_expr`` aggregates
        the one or two rows of each key, and can tell them apart by the ``INCOMING_DIR`` column. By
        default the incoming row replaces the existing one.
        """
        base = self.version()
        if not base.number:
            self.publish(staged)
            return
        overlap = {part.day for part in base.parts} & {
            part.day for part in staged.parts
        }
        old_df, new_df = (
            self.read_days(overlap, v).withColumn(INCOMING_DIR, lit(v is staged))
            for v in (base, staged)
        )
        union_df = old_df.unionByName(new_df, allowMissingColumns=True)
        if merge_expr is None:
            merge_expr = max_by(
                struct(*union_df.drop(INCOMING_DIR, *self.key).columns), INCOMING_DIR
            )
        parts = [part for part in staged.parts if part.day not in overlap]
        if overlap:
            parts += self.stage(union_df, merge_expr).parts
        self._commit(
            base,
            TableVersion(union_df.drop(INCOMING_DIR).schema, parts),
            lambda part: part.day in overlap,
        )

    def _days_in(self, folder: str) -> list[TablePart]:
        return [
            TablePart(f"{folder}/{day}", int(day.partition("=")[2]))
            for day in self._data.names(f"{folder}/{_DAY_COLUMN}=*")
        ]

    def _commit(
        self,
        base: TableVersion,
        added: TableVersion,
        is_replaced: Callable[[TablePart], bool],
        properties: Mapping | None = None,
    ) -> None:
        manifest = {
            "number": base.number + 1,
            "schema": added.schema.toNullable().jsonValue(),
            "parts": [
                *(part for part in base.parts if not is_replaced(part)),
                *added.parts,
            ],
            "properties": {**base.properties, **(properties or {})},
        }
        self._versions.create_text(
            _version_file_name(base.number + 1), json.dumps(manifest)
        )


def _repartition_by_range(
    rows: DataFrame, sort_cols: Sequence[str], row_count: int | None
) -> DataFrame:
    spark = rows.sparkSession
    rows_per_partition = task_rows(spark) * _RANGE_SCALE
    if row_count is None or row_count <= rows_per_partition:
        return rows.repartitionByRange(*sort_cols)
    return rows.repartitionByRange(
        max(
            ceil(row_count / rows_per_partition), spark.sparkContext.defaultParallelism
        ),
        *sort_cols,
    )


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"
