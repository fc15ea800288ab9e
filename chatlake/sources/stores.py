"""Storage layouts for the persisted tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    isnull,
    lit,
    nullif,
    struct,
    transform,
    when,
)

from chatlake.functions.columns import bind, content_id, sorted_distinct
from chatlake.functions.keys import key_bucket, key_time
from chatlake.functions.parsing import parse_as
from chatlake.functions.payloads import pack_messages, unpack_messages
from chatlake.schemas import BROADCAST_KEY, CELL_KEY, NICK_KEY
from chatlake.sources.table import (
    TablePart,
    Table,
    TableVersion,
    to_epoch_day,
    day_partition,
)


class LayeredTable(Table, ABC):
    """A day-partitioned, merge-on-read table. Streams append each batch as a layer without touching existing rows.

    Reading a partition with several layers merges its rows by key. Any job that rewrites the
    partition, including :meth:`settle`, persists the merged result. Adding a layer is idempotent.
    """

    kind: str

    @abstractmethod
    def combined(self, value_cols: Sequence[str]) -> Column:
        """Aggregate the rows of one key into a struct of ``value_cols``. Must be commutative and associative."""

    def add_layer(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` as a layer. Its keys must be unique."""
        if self.exists():
            df = self.read_days(()).unionByName(df, allowMissingColumns=True)
        self.append(df, batch_id, kind=self.kind)

    def read(
        self,
        part_filter: Callable[[TablePart], bool] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read the parts that match ``part_filter``, merging their layers by key."""
        version = version or self.version()
        parts = set(filter(part_filter, version.parts))
        multilayer_days = _find_multilayer_days(parts)
        compacted_df = super().read(
            lambda part: part in parts and part.day not in multilayer_days, version
        )
        if not multilayer_days:
            return compacted_df
        layers_df = super().read(
            lambda part: part in parts and part.day in multilayer_days, version
        )
        merged_df = layers_df.groupBy(*self.key).agg(
            self.combined(layers_df.drop(*self.key).columns).alias("values")
        )
        return compacted_df.unionByName(merged_df.select(*self.key, "values.*"))

    def settle(self) -> None:
        """Compact the partitions that have several layers, so that reading them needs no shuffle."""
        self.rewrite(_find_multilayer_days(set(self.version().parts)), lambda df: df)


class CellStore(LayeredTable):
    """A table of cells ``(row_key, col_family, qualifier, ts_ms, payload)``, one per address.

    A column family is normally a broadcast's start time and the qualifier a user ID. There are far too
    many families to partition by, so the table is partitioned by day and bucket, and sorted by family,
    row key and qualifier. Cells in a named family take their day from the row key instead.
    """

    kind = "cells"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            spark,
            root,
            key=CELL_KEY,
            dated_by=coalesce(parse_as("col_family", "bigint"), key_time("row_key")),
            subfolders={"bucket": coalesce(key_bucket("row_key"), lit(0))},
        )

    def combined(self, value_cols: Sequence[str]) -> Column:
        """Merge the messages of all layers into one chat cell, ordered by the file and line in their ``origins``.

        Bulk-loaded messages have no origins and sort first. A streamed line with the same text as one of
        them is dropped as a duplicate. Corrupt cells are ignored in favor of valid ones.
        """

        def extract_messages(cell: Column) -> Column:
            def attach_origin(text: Column, index: Column) -> Column:
                fallback = struct(
                    lit(None).cast("string").alias("file_name"),
                    index.cast("bigint").alias("line_no"),
                )
                return struct(
                    coalesce(get(cell["origins"], index), fallback).alias("origin"),
                    text.alias("text"),
                )

            return coalesce(
                transform(unpack_messages(cell["payload"]), attach_origin), array()
            )

        def drop_streamed_duplicates(messages: Column) -> Column:
            def should_keep(message: Column, texts: Column) -> Column:
                return isnull(message["origin"]["file_name"]) | ~array_contains(
                    texts, message["text"]
                )

            bulk_loaded_texts = F.filter(
                messages, lambda message: isnull(message["origin"]["file_name"])
            )["text"]
            return bind(
                bulk_loaded_texts,
                lambda texts: F.filter(
                    messages, lambda message: should_keep(message, texts)
                ),
            )

        def repack_cell(messages: Column) -> Column:
            return base_cell.withField(
                "payload", pack_messages(messages["text"])
            ).withField("origins", messages["origin"])

        base_cell = struct(*(F.max(name).alias(name) for name in value_cols))
        all_messages = sorted_distinct(
            flatten(
                transform(collect_list(struct("payload", "origins")), extract_messages)
            )
        )
        return when(F.count("*") == 1, base_cell).otherwise(
            bind(bind(all_messages, drop_streamed_duplicates), repack_cell)
        )

    def read_family(self, family: str) -> DataFrame:
        """Read the cells of one column family. For a broadcast, only its day partition is scanned."""
        is_start_time = family.isascii() and family.isdigit() and int(family) < 2**63
        cells_df = (
            self.read_days({to_epoch_day(int(family))})
            if is_start_time
            else self.read()
        )
        return cells_df.filter(col("col_family") == family)

    def read_broadcasts(self, broadcasts_df: DataFrame) -> DataFrame:
        """Read all cells in the day partitions of the given broadcasts' ``b_start_time``."""
        return self.read_days(
            {
                day
                for (day,) in broadcasts_df.select(day_partition("b_start_time"))
                .distinct()
                .collect()
            }
        )

    def buckets(self, requested: int | None = None) -> int:
        """Return the bucket count to load with. It must match the store's, or a cell would get a second address."""
        stored = self.version().properties.get("buckets")
        if None not in (stored, requested) and stored != requested:
            raise ValueError(
                f"the store at {self.root} has {stored} buckets, not {requested}; resalt it first"
            )
        return next(count for count in (stored, requested, 1) if count is not None)


class NickIndex(LayeredTable):
    """The nickname index, partitioned by broadcast day and sorted by nickname so that searches skip row groups."""

    kind = "nicknames"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            spark,
            root,
            key=("user_nick", "user_id", "b_start_time"),
            dated_by="b_start_time",
        )

    def combined(self, value_cols: Sequence[str] = ()) -> Column:
        """Take the earliest start and latest end, preferring an explicit entry ID to a content-derived one."""
        explicit_id = F.min(nullif("entry_id", content_id(*NICK_KEY)))
        return struct(
            coalesce(explicit_id, F.min("entry_id")).alias("entry_id"),
            F.min("nick_start_ms").alias("nick_start_ms"),
            F.max("nick_end_ms").alias("nick_end_ms"),
        )


class MinuteMetrics(LayeredTable):
    """Metrics per broadcast and minute, which never decrease when updated."""

    kind = "minutes"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            spark, root, key=(*BROADCAST_KEY, "minute_ms"), dated_by="minute_ms"
        )

    def combined(self, value_cols: Sequence[str]) -> Column:
        """Take the maximum of each metric, which is also its latest value."""
        return struct(*(F.max(name).alias(name) for name in value_cols))


def open_table(spark: SparkSession, root: str) -> Table:
    """Open any table for reading. A layered table is opened as the subclass that can merge its layers."""
    classes_by_kind = {
        table_class.kind: table_class
        for table_class in (CellStore, NickIndex, MinuteMetrics)
    }
    return classes_by_kind.get(
        Table(spark, root).version().properties.get("kind"), Table
    )(spark, root)


def get_quarantine_table(table: Table) -> Table:
    """Return the table of input records rejected by the jobs that write to ``table``."""
    return Table(table.spark, f"{table.root}/quarantine")


def _find_multilayer_days(parts: set[TablePart]) -> set[int]:
    return {
        day
        for day, part_count in Counter(part.day for part in parts).items()
        if part_count > 1
    }
