"""Word tokenization. A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, size, split

from chatlake.functions.text import ascii_lower

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def extract_words(text: Column | str) -> Column:
    """Split a text into words. Null yields an empty array."""
    return _split_on_separators(ascii_lower(text))


def word_count(text: Column | str) -> Column:
    """Count the words that :func:`extract_words` returns."""
    return size(_split_on_separators(text)).cast("bigint")


def _split_on_separators(text: Column | str) -> Column:
    return array_remove(split(coalesce(text, lit("")), _SEPARATORS), "")
