"""Interleave the sources of a corpus so that every prefix of the mix matches their target weights.

Each source is shuffled and split into blocks, and the mix has one block per slot. For a source of weight w,
block k (zero-based) must be scheduled no earlier than its release time floor(k / w) and before its
deadline ceil((k + 1) / w). Scheduling released blocks earliest-deadline-first meets all deadlines,
so no source is ever a whole block ahead or behind (Baruah et al., "Proportionate
progress: a notion of fairness in resource allocation", 1996).

With integer weights, the schedule repeats with a period equal to their sum. One period is computed
from the weights alone; each row's slot is then derived arithmetically from its offset in its source.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from math import fsum

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatlake.llm.tables import (
    join_aggregate,
    prefix_input_columns,
    store,
    restore_input_columns,
)
from chatlake.session import get_shuffle_partitions

MAX_PERIOD = 1_000_000
MAX_SOURCES = 100_000

_MIN_WEIGHT_RESOLUTION = 10_000
_BUCKETS_PER_TASK = 8


def compute_temperature_weights(
    docs: DataFrame, exponent: float = 0.7, size: Column | None = None
) -> dict[str | None, int]:
    """Compute positive integer weights proportional to each source's size raised to ``exponent``.

    An exponent of 1 keeps the natural proportions and 0 makes them uniform. Raises ``ValueError`` for
    more than :data:`MAX_SOURCES` sources.
    """
    totals = (
        docs.groupBy(col("source").cast("string"))
        .agg(F.sum(_effective_size(size)))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources")
    raw_weights = {source: total**exponent for source, total in totals}
    weight_sum = fsum(raw_weights.values())
    resolution = min(
        max(weight_sum / min(raw_weights.values(), default=1), _MIN_WEIGHT_RESOLUTION),
        MAX_PERIOD - MAX_SOURCES,
    )
    return {
        source: max(round(resolution * weight / weight_sum), 1)
        for source, weight in raw_weights.items()
    }


def build_pfair_schedule(weights: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source in one period. Deadline ties go to the lower source index."""
    period = sum(weights)
    slots = [[] for _ in weights]
    pending = [(0, source) for source in range(len(weights))]
    released = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _, source = heapq.heappop(pending)
            heapq.heappush(
                released,
                (_ceil_div((len(slots[source]) + 1) * period, weights[source]), source),
            )
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        heapq.heappush(
            pending, (len(slots[source]) * period // weights[source], source)
        )
    return slots


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int],
    block_size: int = 8,
    size: Column | None = None,
    repeat: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Interleave documents by ``source``, returning one row per occurrence with its ``position`` in the mix.

    A block holds ``block_size`` documents, or that many units of ``size``, such as tokens; a document
    belongs to the block in which it starts. With ``repeat``, the mix continues until every document has been
    used, and exhausted sources start a new ``epoch``. Otherwise it ends when any source is exhausted.
    ``block``, ``release``, ``deadline``, ``slot`` and ``target_weight`` describe how a row was scheduled.

    Null is treated as a regular source. Sources without a positive weight are excluded, and the weight of a
    source with no rows is redistributed among the others. Rows are shuffled by a hash of all their columns, so
    ids and texts may be null, empty or long; duplicate rows are separate documents and appear consecutively.
    A size that is null or less than 1 counts as 1. Empty input gives empty output. Input columns pass through
    unless an added column has the same name.
    """
    if block_size < 1 or any(
        weight < 0 or weight != int(weight) for weight in weights.values()
    ):
        raise ValueError(
            "weights are whole numbers from 0, and a block has a positive size"
        )
    if sum(weights.values()) > MAX_PERIOD:
        raise ValueError(f"weights sum to at most {MAX_PERIOD}")
    spark = docs.sparkSession
    source_names = sorted(
        (name for name in weights if weights[name]),
        key=lambda name: (name is None, name),
    )
    offsets_df, totals = _with_offsets(
        _assign_shuffle_keys(docs, source_names, _effective_size(size), seed)
    )

    active_sources = sorted(totals)
    slots = dict(
        zip(
            active_sources,
            build_pfair_schedule(
                [int(weights[source_names[source]]) for source in active_sources]
            ),
        )
    )
    period = max(sum(map(len, slots.values())), 1)
    quotas = _compute_block_quotas(slots, totals, period, block_size, repeat)
    sources_df = _create_lookup_table(
        spark,
        [
            (source, totals[source], quotas[source] * block_size, len(slots[source]))
            for source in active_sources
        ],
        "source_no int, total bigint, quota bigint, weight bigint",
    )
    schedule_df = _create_lookup_table(
        spark,
        [
            (source, slot_index, slot)
            for source in active_sources
            for slot_index, slot in enumerate(slots[source])
        ],
        "source_no int, turn bigint, slot_in_period bigint",
    )

    mix_df = offsets_df.join(sources_df, "source_no").where("offset < quota")
    mix_df = mix_df.withColumn(
        "epoch", explode(sequence(lit(0), expr("(quota - 1 - offset) div total")))
    )
    mix_df = mix_df.withColumn("offset", expr("epoch * total + offset"))
    mix_df = mix_df.withColumn("block", expr(f"offset div {block_size}")).withColumn(
        "turn", expr("block % weight")
    )
    slot = expr(f"block div weight * {period} + slot_in_period")
    return restore_input_columns(
        mix_df.join(schedule_df, ["source_no", "turn"]),
        position=slot * block_size + col("offset") % block_size,
        epoch=col("epoch"),
        block=col("block"),
        release=expr(f"block * {period} div weight"),
        deadline=expr(f"((block + 1) * {period} + weight - 1) div weight"),
        slot=slot,
        target_weight=col("weight") / period,
    )


def _effective_size(size: Column | None) -> Column:
    return (lit(1) if size is None else greatest(size, lit(1))).cast("bigint")


def _create_lookup_table(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a broadcast lookup table of at most :data:`MAX_PERIOD` rows. Using Arrow avoids running a Python task."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return broadcast(spark.createDataFrame(table))


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _assign_shuffle_keys(
    docs: DataFrame, source_names: Sequence[str | None], size: Column, seed: int
) -> DataFrame:
    """Filter to the given sources and add a deterministic shuffle key (``draw``) and its range bucket (``stretch``)."""
    spark = docs.sparkSession
    shuffle_key = xxhash64(lit(seed), struct("*").cast("string"))
    keyed_df = prefix_input_columns(
        docs, source=col("source").cast("string"), size=size, draw=shuffle_key
    )
    source_ids_df = _create_lookup_table(
        spark, list(enumerate(source_names)), "source_no int, name string"
    )
    keyed_df = keyed_df.join(source_ids_df, col("source").eqNullSafe(col("name"))).drop(
        "source", "name"
    )
    bucket_bits = (get_shuffle_partitions(spark) * _BUCKETS_PER_TASK).bit_length()
    return keyed_df.withColumn("stretch", shiftright("draw", 64 - bucket_bits))


def _with_offsets(df: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Add each row's ``offset`` within its source, and also return each source's total size.

    The row-level window is partitioned by range bucket to avoid processing a whole source in one task.
    """
    bucket_sizes_df = store(
        df.groupBy("source_no", "stretch").agg(F.sum("size").alias("size"))
    )
    totals = dict(bucket_sizes_df.groupBy("source_no").sum("size").collect())

    def sum_preceding_sizes(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    bucket_offset = sum_preceding_sizes(
        Window.partitionBy("source_no").orderBy("stretch")
    ).alias("base")
    df = join_aggregate(
        df,
        bucket_sizes_df.select("source_no", "stretch", bucket_offset),
        ["source_no", "stretch"],
    )
    bucket_window = Window.partitionBy("source_no", "stretch").orderBy("draw")
    return (
        df.withColumn("offset", col("base") + sum_preceding_sizes(bucket_window)),
        totals,
    )


def _compute_block_quotas(
    slots: Mapping[int, list[int]],
    totals: Mapping[int, int],
    period: int,
    block_size: int,
    repeat: bool,
) -> dict[int, int]:
    """Return the number of blocks each source contributes to the mix."""

    def get_slot(source: int, block: int) -> int:
        full_periods, slot_index = divmod(block, len(slots[source]))
        return full_periods * period + slots[source][slot_index]

    if repeat:
        end_slot = max(
            (
                get_slot(source, (total - 1) // block_size) + 1
                for source, total in totals.items()
            ),
            default=0,
        )
    else:
        end_slot = min(
            (get_slot(source, total // block_size) for source, total in totals.items()),
            default=0,
        )
    full_periods, remainder = divmod(end_slot, period)
    return {
        source: full_periods * len(source_slots) + bisect_left(source_slots, remainder)
        for source, source_slots in slots.items()
    }
