"""Fuzzy string matching that finds exactly the pairs within edit distance 1."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    col,
    concat,
    equal_null,
    explode,
    flatten,
    greatest,
    isnotnull,
    left,
    lit,
    right,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from chatlake.functions.columns import bind
from chatlake.functions.text import split_characters

# Above this length, the quadratic time and space of one blocking key per character is too costly.
MAX_SHORT_LENGTH = 64

_NUM_PARTS = 16
_WHOLE_STRING_MARKER = -1


def match_within_one_edit(queries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Match two single-column string tables, returning distinct ``(wanted, known, distance)`` rows at distance 0 or 1.

    An edit inserts, deletes or substitutes one code point. Short strings are joined on their deletion
    neighbourhood, with the deletion position as part of the blocking key (Bocek, Hunt and Stiller,
    "Fast similarity search in large dictionaries", 2007). Two short strings share a key only if they
    match, so common prefixes do not inflate the candidate set. Long strings are split into a fixed
    number of parts. An edit affects only one part, so each blocking key omits one of them.
    """
    candidates = _with_blocking_keys(queries, "wanted", _probe_keys).join(
        _with_blocking_keys(dictionary, "known", _index_keys), "key"
    )
    pairs = candidates.select("wanted", "known").distinct()
    matches = pairs.filter(_is_within_one_edit(col("wanted"), col("known")))
    return matches.withColumn("distance", (col("wanted") != col("known")).cast("int"))


def _is_within_one_edit(a: Column, b: Column) -> Column:
    """Check that the strings are equal after their first mismatch. ``levenshtein`` is quadratic even with a threshold."""
    first_mismatch = array_position(
        zip_with(split_characters(a), split_characters(b), equal_null), False
    )
    suffix_length = greatest(F.length(a), F.length(b)) - first_mismatch.cast("int")
    return (F.abs(F.length(a) - F.length(b)) <= 1) & bind(
        suffix_length, lambda n: right(a, n) == right(b, n)
    )


def _with_blocking_keys(
    strings: DataFrame, col_name: str, key_fn: Callable[[Column], Column]
) -> DataFrame:
    deduplicated = strings.toDF(col_name).filter(isnotnull(col_name)).distinct()
    return deduplicated.withColumn("key", explode(key_fn(col(col_name))))


def _index_keys(text: Column) -> Column:
    """Return keys for a short string and its single-character deletions, or part-deletion keys for a long string."""
    deletion_keys = transform(
        _edit_positions(text), lambda pos: xxhash64(pos, _delete_char_at(text, pos))
    )
    short_keys = array_append(deletion_keys, xxhash64(lit(_WHOLE_STRING_MARKER), text))
    return when(F.length(text) <= MAX_SHORT_LENGTH, short_keys).otherwise(
        _part_deletion_keys(text, F.length(text))
    )


def _probe_keys(text: Column) -> Column:
    """Return the keys that find every indexed string within one edit of ``text``."""

    def edit_keys_at(pos: Column) -> Column:
        substitution_key = xxhash64(pos, _delete_char_at(text, pos))
        insertion_key = xxhash64(pos, text)
        # Nothing is deleted at the last position, which covers the exact match.
        return array(
            substitution_key,
            insertion_key,
            xxhash64(lit(_WHOLE_STRING_MARKER), _delete_char_at(text, pos)),
        )

    length = F.length(text)
    short_keys = when(
        length - 1 <= MAX_SHORT_LENGTH,
        flatten(transform(_edit_positions(text), edit_keys_at)),
    )
    long_keys = (
        when(
            length + delta > MAX_SHORT_LENGTH, _part_deletion_keys(text, length + delta)
        )
        for delta in (-1, 0, 1)
    )
    return flatten(array_compact(array(short_keys, *long_keys)))


def _edit_positions(text: Column) -> Column:
    return sequence(lit(0), F.length(text))


def _delete_char_at(text: Column, pos: Column) -> Column:
    return concat(left(text, pos), substr(text, pos + 2))


def _part_deletion_keys(text: Column, length: Column) -> Column:
    """Hash the prefix and suffix of ``text`` around each part, using the part boundaries of a string of ``length``."""

    def hash_without_part(part: Column) -> Column:
        start, end = (
            (boundary * length / _NUM_PARTS).cast("int")
            for boundary in (part, part + 1)
        )
        return xxhash64(length, part, left(text, start), right(text, length - end))

    return transform(sequence(lit(0), lit(_NUM_PARTS - 1)), hash_without_part)
