"""Tokenize and shingle Arrow batches of texts, using the word definition from :mod:`chatlake.llm.words`."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chatlake.llm.arrays import concat_bytes, lengths_to_offsets, concat_ranges, mix64

_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """A dictionary-encoded batch of texts: the vocabulary, the flattened word ids, and each text's word count."""

    vocabulary: pa.Array
    numbers: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split a column of texts into normalized words. Null texts have no words."""
    data, offsets = concat_bytes(texts)
    normalized = pa.LargeStringArray.from_buffers(
        len(texts),
        pa.py_buffer(offsets),
        pa.py_buffer(data.translate(_NORMALIZATION_TABLE)),
    )
    trimmed = pc.ascii_trim_whitespace(normalized)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    word_counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return TokenizedTexts(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), word_counts
    )


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened 64-bit hashes of all ``shingle_size``-word shingles, and each text's offset into them.

    A shorter text yields one shingle of all its words, and a text without words yields one shingle of its bytes.
    """
    vocabulary, word_ids, word_counts = split_words(texts)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
    offsets = lengths_to_offsets(shingle_counts + shingle_size - 1)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], word_counts)] = _hash_strings(vocabulary)[
        word_ids
    ]
    padded_hashes[offsets[:-1][word_counts == 0]] = _hash_strings(
        texts.filter(word_counts == 0)
    )

    hashes = np.zeros(max(len(padded_hashes) - shingle_size + 1, 0), np.uint64)
    for position in range(shingle_size):
        hashes *= _SHINGLE_BASE
        hashes += padded_hashes[position : position + len(hashes)]
    return mix64(
        hashes[concat_ranges(offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def _hash_strings(values: pa.Array) -> np.ndarray:
    encoded = (
        values.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))
