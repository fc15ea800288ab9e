"""Text normalization and tokenization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    lit,
    regexp_extract_all,
    rtrim,
    split,
    translate,
    trim,
    when,
)

from chatlake.functions.columns import column


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_nick(nick: Column | str) -> Column:
    """Trim a nickname and lowercase its ASCII letters, since stray spaces and case are the most common typos."""
    return ascii_lower(trim(nick))


def tokenize(text: Column | str) -> Column:
    """Split text into tokens of consecutive Unicode letters and decimal digits."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)


def has_word(text: Column | str, word: str) -> Column:
    """Return true if ``word`` matches a token from :func:`tokenize`, ignoring ASCII case."""
    return array_contains(tokenize(ascii_lower(text)), ascii_lower(lit(word)))


def split_characters(text: Column | str) -> Column:
    """Split text into an array with one string per code point."""
    return array_remove(split(text, ""), "")


def tab_tokens(line: Column | str) -> Column:
    """Split a line on tabs, dropping trailing empty tokens.

    An empty line yields a single empty token.
    """
    line = column(line)
    trimmed = rtrim(line, lit("\t"))
    return when((trimmed == "") & (line != ""), array()).otherwise(
        split(trimmed, "\t", -1)
    )
