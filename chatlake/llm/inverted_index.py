"""A positional inverted index with exact phrase and proximity search, using only DataFrame operations.

The index is sharded by document, as in a search engine: each task writes the postings for its own
documents as it generates them. Building it needs no shuffle or sort, and a frequent term's posting list is
spread across all shards. Queries fetch posting lists by joining on the term, so the files need not be sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from chatlake.functions.columns import bind
from chatlake.llm.tables import join_aggregate, store
from chatlake.llm.words import extract_words
from chatlake.operators.joins import lookup_join, measure
from chatlake.session import get_broadcast_threshold

# Broadcast query terms and candidates up to this measured size, since the other side of the join is the whole corpus.
_QUERY_SIDE_BYTES = 64 << 20


def document_key() -> Column:
    """Return the hash of ``doc_id`` and ``text`` that identifies a document in the index."""
    return xxhash64("doc_id", "text").alias("document")


def build_index(docs: DataFrame) -> DataFrame:
    """Build the postings ``(term, document, position)`` for all words, ready to write. Positions are zero-based.

    Terms and documents are hashed. A collision only adds a false candidate, which the search rejects on verification.
    """
    tokens = docs.select(document_key(), "text").select(
        "document", posexplode(extract_words("text"))
    )
    return tokens.select(
        xxhash64("col").alias("term"), "document", col("pos").alias("position")
    )


def find_phrases(
    index: DataFrame,
    docs: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    n_terms: int = 2,
) -> DataFrame:
    """Find every occurrence of each ``phrase``, an array of words, using a materialized index of the documents.

    A match contains the phrase's words in order, with at most ``slop`` other words between them. Returns
    ``doc_id``, ``document``, ``phrase``, and the word range ``[start, stop)`` of the shortest match at each
    start position. The offset-adjusted posting lists of a phrase's ``n_terms`` rarest terms are
    intersected, and the few remaining candidates are verified against the document text.

    Null and empty phrases never match. Duplicate phrases, and rows with the same id and text, match only once.
    """
    if slop < 0 or n_terms < 1:
        raise ValueError("the slop cannot be negative, and at least one list is needed")
    distinct_phrases = phrases.select("phrase").filter(size("phrase") > 0).distinct()
    numbered_phrases = store(
        distinct_phrases.withColumn("phrase_no", monotonically_increasing_id())
    )
    probes = store(_rarest_terms(index, numbered_phrases, n_terms))
    candidates = store(_intersect_postings(index, probes, slop, n_terms))

    passages = _join_query_side(
        _with_passages(candidates, docs), numbered_phrases, ["phrase_no"]
    )
    stop = col("start") + _matched_length(col("passage"), col("phrase"))
    return passages.select(
        "doc_id", "document", "phrase", "start", stop.alias("stop")
    ).filter(isnotnull("stop"))


def _join_query_side(
    df: DataFrame, query_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    if (
        get_broadcast_threshold(df.sparkSession) >= 0
        and measure(query_df) <= _QUERY_SIDE_BYTES
    ):
        return df.join(broadcast(query_df), list(keys), how)
    return lookup_join(df, query_df, keys, how)


def _rarest_terms(index: DataFrame, phrases: DataFrame, n_terms: int) -> DataFrame:
    """Return each phrase's ``length`` and ``rarest`` terms with offsets, dropping phrases with an unindexed term."""
    terms = phrases.select("phrase_no", posexplode("phrase").alias("offset", "word"))
    terms = terms.select("phrase_no", "offset", xxhash64("word").alias("term"))
    frequencies = (
        _join_query_side(index, terms.select("term").distinct(), ["term"], "semi")
        .groupBy("term")
        .count()
    )
    rarest = F.slice(
        sort_array(collect_list(struct("count", "offset", "term"))), 1, n_terms
    ).alias("rarest")
    probes = (
        join_aggregate(terms, frequencies, ["term"], "left")
        .groupBy("phrase_no")
        .agg(rarest, count("*").alias("length"))
    )
    return probes.filter(isnotnull(col("rarest")[0]["count"]))


def _intersect_postings(
    index: DataFrame, probes: DataFrame, slop: int, n_terms: int
) -> DataFrame:
    """Find ``start`` positions where a phrase's rarest terms occur at their offsets, or up to ``slop`` words later."""
    query_terms = probes.select(explode("rarest.term").alias("term")).distinct()
    postings = store(_join_query_side(index, query_terms, ["term"], "semi"))
    slop_offset = explode(sequence(lit(0), lit(slop)))

    rarest = col("rarest")[0]
    candidates = _join_query_side(
        postings, probes.withColumn("term", rarest["term"]), ["term"]
    ).withColumn("delay", slop_offset)
    candidates = candidates.withColumn(
        "start", col("position") - rarest["offset"] - col("delay")
    ).filter("start >= 0")
    for rank in range(1, n_terms):
        probe = coalesce(get("rarest", rank), rarest)
        expected = {
            "term": probe["term"],
            "position": col("start") + probe["offset"] + col("delay"),
        }
        candidates = candidates.withColumn("delay", slop_offset).withColumns(expected)
        candidates = candidates.join(postings, ["document", "position", "term"], "semi")
    max_length = (col("length") + slop).cast("int").alias("reach")
    return candidates.select("document", "start", max_length, "phrase_no").distinct()


def _with_passages(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the ``passage`` of ``reach`` words at each candidate position, tokenizing each document only once."""

    def add_passage(words: Column, span: Column) -> Column:
        return span.withField(
            "passage", F.slice(words, span["start"] + 1, span["reach"])
        )

    spans = store(
        candidates.groupBy("document").agg(
            collect_set(struct("start", "reach")).alias("places")
        )
    )
    texts = docs.select("doc_id", document_key(), "text")
    texts = _join_query_side(texts, spans.select("document"), ["document"], "semi")
    passages = bind(
        extract_words("text"),
        lambda words: transform("places", lambda span: add_passage(words, span)),
    )
    texts = texts.dropDuplicates(["doc_id", "document"]).join(spans, "document")
    return texts.select("doc_id", "document", inline(passages)).join(
        candidates, ["document", "start", "reach"]
    )


def _matched_length(passage: Column, phrase: Column) -> Column:
    """Return the length of the shortest in-order phrase match anchored at the passage's first word, or null if none."""

    def consume_word(acc: Column, word: Column) -> Column:
        n_matched = acc["met"] + word.eqNullSafe(get(phrase, acc["met"])).cast("int")
        return struct(
            n_matched.alias("met"),
            (acc["taken"] + (acc["met"] < size(phrase)).cast("int")).alias("taken"),
        )

    def finish(acc: Column) -> Column:
        return when(
            (acc["met"] == size(phrase)) & (get(passage, 0) == phrase[0]), acc["taken"]
        )

    return aggregate(
        passage,
        struct(lit(0).alias("met"), lit(0).alias("taken")),
        consume_word,
        finish,
    )
