"""Exact substring deduplication: find and remove repeated passages in a corpus using prefix-free parsing.

1. Each task parses its texts into phrases. The stored parse holds only fingerprints and positions, not text.
2. Suffix sorting is sharded by *head*, the first bytes after a phrase. Equal suffixes have equal
   heads, so a phrase with a unique head needs no sorting.
3. Identical phrases with identical continuations are counted and deduplicated. The more repetitive
   the corpus, the fewer rows remain.
4. Bytes are fetched only for the remaining rows. Each shard combines the suffix arrays of its dictionary
   and its parse, and reports the suffixes that differ from both neighbours. All others start a repeat.

A line shared by many documents makes its head a hot key. Such a skewed shard is split by longer
heads until every piece fits in a task, and the pieces are sorted like any other shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    nvl,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from chatlake.functions.columns import bind
from chatlake.llm import prefix_free
from chatlake.llm.arrays import concat_bytes, chunk_text_batches
from chatlake.llm.groups import map_groups
from chatlake.llm.tables import (
    join_aggregate,
    input_column,
    prefix_input_columns,
    store,
    stores_only_result,
    restore_input_columns,
)
from chatlake.session import get_shuffle_partitions, task_rows

_DOCUMENT_KEYS = ["id", "text_hash"]
_RANGES_SCHEMA = "id bigint, text_hash bigint, start int, stop int"
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_SUFFIXES_PER_BAND = 16
# Shards up to this size are cheaper to sort than to split.
_SMALL_SHARD_ROWS = 512


def mark_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges covered by repeated substrings of length ``min_bytes``.

    ``docs`` must have ``doc_id`` and ``text``. Spans are half-open ranges ``[start, stop)``. All occurrences
    are marked, including overlapping ones within a document; matches never cross document boundaries.

    Each row is treated as a document and returned once, even if its id is null or duplicated, so identical
    rows count as repeats of each other. Null, empty and short texts have no spans, and long ones are not
    truncated. Empty input returns no rows. Other columns pass through, but an existing ``spans`` is replaced.
    """
    if min_bytes < prefix_free.TRIGGER_BYTES:
        raise ValueError(f"a repeat has at least {prefix_free.TRIGGER_BYTES} bytes")
    keyed_docs = prefix_input_columns(
        docs, id=zeroifnull(col("doc_id").cast("bigint")), text_hash=xxhash64("text")
    )
    spans = _find_repeated_spans(
        keyed_docs.select(*_DOCUMENT_KEYS, input_column("text").alias("text")),
        min_bytes,
    )
    return restore_input_columns(
        keyed_docs.join(spans, _DOCUMENT_KEYS, "left"), spans=coalesce("spans", array())
    )


def kept_bytes(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of the text outside the spans. Null text returns empty bytes."""
    return coalesce(
        _remove_spans(text, spans, whole_characters=False),
        text.cast("binary"),
        lit(b""),
    )


def kept_text(text: Column, spans: Column) -> Column:
    """Remove all characters fully or partially covered by a span. Null text returns null."""
    return coalesce(
        _remove_spans(text, spans, whole_characters=True).cast("string"), text
    )


@stores_only_result
def _find_repeated_spans(texts: DataFrame, depth: int) -> DataFrame:
    schema = f"{_RANGES_SCHEMA}, trigger int, head bigint, context bigint"
    phrases = store(
        texts.mapInArrow(partial(_parse_phrase_batches, depth=depth), schema)
    )
    duplicate_heads = phrases.groupBy("head").count().filter("count > 1")
    shared = store(
        join_aggregate(phrases, duplicate_heads.select("head"), ["head"], "semi")
    )
    return _build_spans(shared, store(_find_unique_ranges(shared, texts, depth)), depth)


def _parse_phrase_batches(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per phrase, with fingerprints of its head and ``context`` (all bytes used to sort its suffixes)."""
    for batch in chunk_text_batches(batches):
        data, offsets = concat_bytes(batch["text"])
        phrases = prefix_free.parse_phrases(data, offsets, depth)
        row_indices = np.searchsorted(offsets, phrases.start, side="right") - 1
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in _DOCUMENT_KEYS},
                **{
                    name: (pos - offsets[row_indices]).astype(np.int32)
                    for name, pos in phrases._asdict().items()
                },
                "head": _fingerprints(
                    data,
                    phrases.trigger,
                    phrases.trigger + prefix_free.head_bytes(depth),
                ),
                "context": _fingerprints(data, phrases.start, phrases.stop - 1 + depth),
            }
        )


def _fingerprints(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    slices = (data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, slices), np.uint64, len(starts)
    ).view(np.int64)


def _find_unique_ranges(shared: DataFrame, texts: DataFrame, depth: int) -> DataFrame:
    """Return the ranges of suffixes that do not start a repeat. Shards over the per-task row limit are split."""
    spark = texts.sparkSession
    contexts = _find_unresolved_contexts(shared.withColumn("only", lit(True)))
    total_rows, largest_shard_rows = contexts.agg(
        count("*"), zeroifnull(F.max("shard_rows"))
    ).first()
    skew_threshold = min(
        max(total_rows // get_shuffle_partitions(spark), _SMALL_SHARD_ROWS),
        task_rows(spark),
    )
    sort_input = _with_context_bytes(contexts, texts, depth)
    if largest_shard_rows > skew_threshold:
        sort_input = _split_skewed_shards(
            store(sort_input), col("shard_rows") > skew_threshold, depth
        )
    return map_groups(
        sort_input.drop("shard_rows"),
        ["head"],
        partial(_sort_shards, depth=depth),
        _RANGES_SCHEMA,
    )


def _find_unresolved_contexts(phrases: DataFrame) -> DataFrame:
    """Deduplicate contexts, setting ``only`` (the context occurs once) and ``shard_rows`` (row count for its head).

    Shards in which every context is duplicated are dropped, since they have no unique suffixes.
    """
    first_values = [
        F.first(name).alias(name)
        for name in phrases.drop("head", "context", "only").columns
    ]
    is_unique = ((count("*") == 1) & F.min("only")).alias("only")
    contexts = store(
        phrases.groupBy("head", "context").agg(*first_values, is_unique).drop("context")
    )
    shard_stats = contexts.groupBy("head").agg(
        count("*").alias("shard_rows"), F.max("only").alias("undecided")
    )
    return store(
        join_aggregate(
            contexts, shard_stats.filter("undecided").drop("undecided"), ["head"]
        )
    )


def _with_context_bytes(contexts: DataFrame, texts: DataFrame, depth: int) -> DataFrame:
    def attach_bytes(data: Column, location: Column) -> Column:
        start = location["start"]
        stop = location["stop"]
        trigger = location["trigger"]
        phrase = substring(data, start + 1, trigger - start)
        continuation = substring(data, trigger + 1, stop - 1 + depth - trigger)
        return location.withField("phrase", phrase).withField(
            "continuation", continuation
        )

    locations = collect_list(
        struct("head", "start", "stop", "trigger", "only", "shard_rows")
    ).alias("places")
    doc_locations = contexts.groupBy(*_DOCUMENT_KEYS).agg(locations)
    slices = bind(
        col("text").cast("binary"),
        lambda data: transform("places", lambda loc: attach_bytes(data, loc)),
    )
    return (
        texts.dropDuplicates(_DOCUMENT_KEYS)
        .join(doc_locations, _DOCUMENT_KEYS)
        .select(*_DOCUMENT_KEYS, inline(slices))
    )


def _sort_shards(batch: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    is_unique = prefix_free.mark_unique_suffixes(
        batch["phrase"], batch["continuation"], depth
    )
    is_unique &= batch["only"].to_numpy(zero_copy_only=False)[:, None]
    row_indices, boundaries = np.nonzero(
        np.diff(is_unique, axis=1, prepend=False, append=False)
    )
    positions = (batch["trigger"].to_numpy()[row_indices] + 1 - boundaries).astype(
        np.int32
    )
    key_columns = {name: batch[name].take(row_indices[::2]) for name in _DOCUMENT_KEYS}
    return pa.record_batch(
        {**key_columns, "start": positions[1::2], "stop": positions[::2]}
    )


def _split_skewed_shards(contexts: DataFrame, crowded: Column, depth: int) -> DataFrame:
    """Split skewed shards into bands, then split any bands that are still skewed into single-suffix shards."""
    bands = _find_unresolved_contexts(
        _split_into_bands(contexts.filter(crowded), _SUFFIXES_PER_BAND, depth)
    )
    single_suffixes = _find_unresolved_contexts(
        _split_into_bands(bands.filter(crowded), 1, depth)
    )
    return (
        contexts.filter(~crowded)
        .unionByName(bands.filter(~crowded))
        .unionByName(single_suffixes)
    )


def _split_into_bands(contexts: DataFrame, width: int, depth: int) -> DataFrame:
    """Bucket each phrase's suffixes into bands of size ``width`` by their distance from the trigger.

    Suffixes in a band overlap in all but ``width - 1`` bytes. The overlap becomes the band's head, so equal
    suffixes still land in the same shard.
    """
    trigger = col("trigger")
    min_distance = col("band") * width
    first, last = (
        floor(dist / width).cast("int")
        for dist in (trigger - col("stop") + 1, trigger - col("start"))
    )
    start = greatest("start", trigger - min_distance - width + 1)
    stop = least("stop", trigger - min_distance + 1)

    def slice_before_trigger(n_bytes: Column) -> Column:
        return substring("phrase", length("phrase") - n_bytes + 1, n_bytes)

    def slice_from_trigger(n_bytes: Column) -> Column:
        return substring("continuation", lit(1), n_bytes)

    bands = contexts.withColumn("band", explode(sequence(first, last))).select(
        *_DOCUMENT_KEYS,
        xxhash64(
            "head",
            "band",
            slice_before_trigger(min_distance),
            slice_from_trigger(depth - min_distance - width + 1),
        ).alias("head"),
        start.alias("start"),
        stop.alias("stop"),
        "trigger",
        "only",
        slice_before_trigger(trigger - start).alias("phrase"),
        slice_from_trigger(stop - 1 + depth - trigger).alias("continuation"),
    )
    return bands.withColumn("context", xxhash64("phrase", "continuation"))


def _build_spans(shared: DataFrame, unique_ranges: DataFrame, depth: int) -> DataFrame:
    """Return the byte spans covered by non-unique suffixes with a shared head, omitting documents that have none."""

    def to_deltas(ranges: DataFrame, sign: int) -> DataFrame:
        endpoints = stack(lit(2), "start", lit(sign), "stop", lit(-sign))
        return ranges.select(*_DOCUMENT_KEYS, endpoints.alias("at", "step"))

    def merge_spans(bounds: Column) -> Column:
        # Boundaries alternate between the inclusive start and exclusive end of each run of repeated suffixes.
        starts = F.filter(
            bounds,
            lambda pos, i: (i % 2 == 0)
            & ((i == 0) | (pos - get(bounds, i - 1) >= depth)),
        )
        stops = F.filter(
            bounds,
            lambda pos, i: (i % 2 == 1)
            & nvl(get(bounds, i + 1) - pos >= depth, lit(True)),
        )
        return zip_with(
            starts, stops, lambda start, stop: struct(start, stop - 1 + depth)
        ).cast(_SPANS_TYPE)

    deltas = (
        to_deltas(shared, 1)
        .unionByName(to_deltas(unique_ranges, -1))
        .groupBy(*_DOCUMENT_KEYS, "at")
        .agg(F.sum("step").alias("step"))
    )
    boundaries = (
        deltas.filter("step != 0")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_list("at").alias("edges"))
    )
    return boundaries.select(
        *_DOCUMENT_KEYS, bind(sort_array("edges"), merge_spans).alias("spans")
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes outside the spans, or null if there are no spans. Only texts with spans are sent to Python."""

    def remove_from_text(
        data: bytes | None, starts: np.ndarray, stops: np.ndarray
    ) -> bytes | None:
        if data is None:
            return None
        gaps = (
            data[start:stop] for start, stop in zip([0, *stops], [*starts, len(data)])
        )
        return b"".join(
            gap.decode(errors="ignore").encode() if whole_characters else gap
            for gap in gaps
        )

    def remove_from_batch(
        texts: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        columns = (
            column.to_numpy(zero_copy_only=False) for column in (texts, starts, stops)
        )
        return pa.array(map(remove_from_text, *columns), pa.binary())

    text_with_spans = when(size(spans) > 0, text.cast("binary"))
    return arrow_udf(remove_from_batch, "binary")(
        text_with_spans, spans["start"], spans["stop"]
    )
