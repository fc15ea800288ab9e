"""Detect benchmark contamination in training documents using a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from chatlake.functions.columns import bind
from chatlake.llm.inverted_index import build_index, document_key, find_phrases
from chatlake.llm.tables import (
    join_aggregate,
    prefix_input_columns,
    store,
    stores_only_result,
    restore_input_columns,
)
from chatlake.llm.words import extract_words


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: DataFrame | None = None,
) -> DataFrame:
    """Annotate documents ``(doc_id, text)`` with their matches against benchmark items ``(item_id, text)``.

    Searches for every ``window``-word n-gram of an item, or the whole item if it is shorter, allowing up to
    ``slop`` inserted words. ``matches`` lists the matched word ranges ``[start, stop)``, ``n_hit`` counts
    the words covered by any match, and ``item_ids`` lists the matched items, sorted as strings.
    Pass a materialized ``index`` of the documents to reuse it across benchmarks.

    Returns one row per input row, even for null or duplicate ids. Null and empty texts have no words,
    and long texts are not truncated. Items that share an id count as one item. An item with a null id still
    matches but is omitted from ``item_ids``. An empty benchmark yields no matches, and empty input yields
    empty output. Input columns are preserved unless one of the three output columns overwrites them.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    keyed_docs = prefix_input_columns(
        docs, id_hash=xxhash64("doc_id"), document=document_key()
    )
    return restore_input_columns(
        keyed_docs.join(
            _find_hits(docs, benchmark, window, slop, index),
            ["id_hash", "document"],
            "left",
        ),
        matches=coalesce("matches", array()),
        n_hit=zeroifnull(_count_covered_words(col("matches"))),
        item_ids=coalesce("item_ids", array()),
    )


@stores_only_result
def _find_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    slop: int,
    index: DataFrame | None,
) -> DataFrame:
    phrases = explode(
        bind(extract_words("text"), lambda words: _sliding_windows(words, window))
    ).alias("phrase")
    ngrams = benchmark.select(col("item_id").cast("string"), phrases).distinct()
    matches = find_phrases(
        store(build_index(docs)) if index is None else index, docs, ngrams, slop
    )
    return (
        join_aggregate(matches, ngrams, ["phrase"])
        .groupBy(xxhash64("doc_id").alias("id_hash"), "document")
        .agg(
            sort_array(collect_set(struct("start", "stop"))).alias("matches"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def _sliding_windows(words: Column, size: int) -> Column:
    starts = sequence(lit(1), greatest(F.size(words) - size + 1, lit(1)))
    return transform(starts, lambda start: F.slice(words, start, size))


def _count_covered_words(matches: Column) -> Column:
    def merge_match(acc: Column, match: Column) -> Column:
        max_stop = greatest(acc["reached"], match["stop"])
        covered = acc["covered"] + max_stop - greatest(acc["reached"], match["start"])
        return struct(max_stop.alias("reached"), covered.alias("covered"))

    initial = struct(lit(0).alias("reached"), lit(0).cast("bigint").alias("covered"))
    return aggregate(matches, initial, merge_match)["covered"]
