"""Data quality audits: input inventories, cell store statistics, and late, lost or invalid records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from chatlake.analytics.cells import gifts_to_cells
from chatlake.analytics.lookups import with_cell_column
from chatlake.analytics.records import select_complete_rows, tagged_union
from chatlake.functions.columns import evaluate_once
from chatlake.functions.keys import (
    broadcast_hash,
    hash_bucket,
    key_broadcaster,
    key_bucket,
    key_time,
)
from chatlake.functions.payloads import (
    INT_BYTES,
    first_message,
    unpack_int,
    unpack_messages,
)
from chatlake.functions.text import tab_tokens
from chatlake.functions.times import MINUTE_MS, elapsed
from chatlake.operators.ordered import build_ordered_groups, running_max
from chatlake.schemas import BROADCAST_KEY, CELL_KEY, CELL_COLUMN_KEY, PARTICIPANT_KEY


def file_inventory(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count the lines and bytes of each file, given DataFrames of raw lines keyed by source name."""
    files = tagged_union("source", sources).groupBy("source", "file_name")
    return files.agg(
        count("*").alias("line_count"),
        F.sum(octet_length("raw_line") + 1).alias("byte_count"),
    )


def files_per_source(inventory: DataFrame) -> DataFrame:
    """Count the files and bytes of each source in an inventory."""
    return inventory.groupBy("source").agg(
        count("*").alias("file_count"), F.sum("byte_count").alias("byte_count")
    )


def token_counts(lines: DataFrame) -> DataFrame:
    """Count each tab-separated value across all fields and lines, for profiling unfamiliar files."""
    tokens = lines.select(explode(tab_tokens("raw_line")).alias("token"))
    return tokens.groupBy("token").agg(count("*").alias("occurrences"))


def family_sizes(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Return the cell, row key and user counts and the time range per store and column family."""
    return (
        _union_cell_addresses(stores)
        .groupBy("store", "col_family")
        .agg(
            count("*").alias("cell_count"),
            count_distinct("row_key").alias("row_key_count"),
            count_distinct("qualifier").alias("user_count"),
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
        )
    )


def validate_row_keys(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Parse each cell's row key. ``verdict`` is ``ok``, ``bad_key`` or ``time_differs`` (key time != ``ts_ms``)."""
    is_valid = isnotnull("key_ms")
    verdict = (
        when(~is_valid, "bad_key")
        .when(col("key_ms") != col("ts_ms"), "time_differs")
        .otherwise("ok")
    )
    return (
        _union_cell_addresses(stores)
        .withColumn("key_ms", key_time("row_key"))
        .select(
            "store",
            "row_key",
            "col_family",
            "qualifier",
            when(is_valid, key_bucket("row_key")).alias("bucket"),
            when(is_valid, key_broadcaster("row_key")).alias("bj_id"),
            "key_ms",
            verdict.alias("verdict"),
        )
    )


def payload_health(chat_cells: DataFrame, gift_cells: DataFrame) -> DataFrame:
    """Count intact, corrupt but readable, and unreadable payloads per store and column family.

    A corrupt payload is readable if its first message or its amount can be decoded. Lookups still
    return such a cell, but a full export rejects it.
    """
    checks = {
        "chat": (
            chat_cells,
            isnotnull(unpack_messages("payload")),
            first_message("payload"),
        ),
        "gift": (gift_cells, length("payload") == INT_BYTES, unpack_int("payload")),
    }
    classified = {}
    for store, (cells, is_intact, value) in checks.items():
        state = (
            when(is_intact, "intact")
            .when(value.isNotNull(), "readable")
            .otherwise("unreadable")
        )
        classified[store] = cells.select("col_family", state.alias("state"))
    states = ("intact", "readable", "unreadable")
    counts = (
        count_if(col("state") == state).alias(f"{state}_count") for state in states
    )
    return tagged_union("store", classified).groupBy("store", "col_family").agg(*counts)


def find_index_mismatches(index: DataFrame, cells: DataFrame) -> DataFrame:
    """Find user and column family pairs that exist only in the nickname index or only in the chat store.

    The ``verdict`` is ``not_indexed`` for cells that no lookup can reach, and ``no_cells`` for
    orphaned index entries.
    """
    sides = {
        "index": with_cell_column(index).select(*CELL_COLUMN_KEY),
        "store": cells.select(*CELL_COLUMN_KEY),
    }
    is_entry = col("side") == "index"
    return (
        tagged_union("side", sides)
        .groupBy("col_family", col("qualifier").alias("user_id"))
        .agg(
            count_if(is_entry).alias("entry_count"),
            count_if(~is_entry).alias("cell_count"),
        )
        .filter("entry_count = 0 or cell_count = 0")
        .withColumn(
            "verdict",
            when(col("entry_count") == 0, "not_indexed").otherwise("no_cells"),
        )
    )


def bucket_distribution(chat: DataFrame, bucket_counts: Sequence[int]) -> DataFrame:
    """Count the rows and broadcasts per bucket for each candidate bucket count, including empty buckets."""
    bucket_count = explode(lit(sorted(set(bucket_counts)))).alias("bucket_count")
    all_buckets = (
        chat.sparkSession.range(max(bucket_counts), numPartitions=1)
        .select(col("id").cast("int").alias("bucket"), bucket_count)
        .filter("bucket < bucket_count")
    )
    return (
        select_complete_rows(chat, BROADCAST_KEY)
        .groupBy(*BROADCAST_KEY)
        .count()
        .withColumn("hash", evaluate_once(broadcast_hash(*BROADCAST_KEY)))
        .select("hash", "count", bucket_count)
        .withColumn("bucket", hash_bucket(col("hash"), col("bucket_count")))
        .unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("bucket_count", "bucket")
        .agg(
            zeroifnull(F.sum("count")).alias("record_count"),
            count("count").alias("broadcast_count"),
        )
    )


def reconcile_gifts(
    gifts: DataFrame, cells: DataFrame, num_buckets: int = 1
) -> DataFrame:
    """Per column family, count cells only in the log, only in the store, or in both with equal or unequal amounts."""

    def select_amounts(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            *CELL_KEY, struct(unpack_int("payload").alias("amount")).alias(alias)
        )

    joined = select_amounts(gifts_to_cells(gifts, num_buckets), "logged").join(
        select_amounts(cells, "stored"), list(CELL_KEY), "full"
    )
    return joined.groupBy("col_family").agg(
        count_if(isnull("stored")).alias("only_in_lines"),
        count_if(isnull("logged")).alias("only_in_store"),
        count_if(col("logged") == col("stored")).alias("same_amount"),
        count_if(col("logged") != col("stored")).alias("other_amount"),
    )


def overwrite_loss(gifts: DataFrame) -> DataFrame:
    """Per broadcast, count the gifts and balloons a cell store loses by keeping a donor's last gift per millisecond."""
    cell_keys = [*PARTICIPANT_KEY, "now_time"]
    return (
        select_complete_rows(gifts, [*cell_keys, "gift_id", "balloon_num"])
        .distinct()
        .groupBy(*cell_keys)
        .agg(
            count("*").alias("gifts"),
            F.sum("balloon_num").alias("given"),
            max_by("balloon_num", "gift_id").alias("kept"),
        )
        .groupBy(*BROADCAST_KEY)
        .agg(
            F.sum("gifts").alias("gift_count"),
            F.sum("given").alias("balloons"),
            F.sum(col("gifts") - 1).alias("lost_count"),
            F.sum(col("given") - col("kept")).alias("lost_balloons"),
        )
    )


def late_arrivals(chat: DataFrame, late_after_ms: int = MINUTE_MS) -> DataFrame:
    """Count duplicates, null timestamps and late records per broadcaster, to help choose watermarks.

    A record's delay is how far it lags the broadcaster's maximum event time when it arrives.
    """
    messages = select_complete_rows(chat, ["bj_id", "chat_id"], ["chat_now"])
    delay = elapsed("chat_now", "advanced_to")
    arrival_stats = (
        build_ordered_groups(messages, ["bj_id"], ["chat_id"], drop_copies=True)
        .add(advanced_to=running_max("chat_now"))
        .rows()
        .groupBy("bj_id")
        .agg(
            count("*").alias("record_count"),
            count_if(isnull("chat_now")).alias("untimed_count"),
            count_if(delay > late_after_ms).alias("late_count"),
            F.max(delay).alias("max_delay_ms"),
        )
    )
    duplicate_count = (col("count") - col("record_count")).alias("repeat_count")
    return arrival_stats.join(messages.groupBy("bj_id").count(), "bj_id").select(
        "bj_id",
        "record_count",
        duplicate_count,
        "untimed_count",
        "late_count",
        "max_delay_ms",
    )


def _union_cell_addresses(stores: Mapping[str, DataFrame]) -> DataFrame:
    return tagged_union(
        "store",
        {name: cells.select(*CELL_KEY, "ts_ms") for name, cells in stores.items()},
    )
