"""Prefix-free parsing of text batches, and suffix sorting within one shard of the corpus.

A trigger is a short window whose rolling hash is divisible by a modulus, and a phrase extends to
the next trigger. Every corpus suffix is a phrase suffix followed by a parse suffix, so the ranks
of those two determine its sort position (Boucher et al., "Prefix-free parsing for building big
BWTs", 2019). To find repeats of a given length, suffixes only need to be compared up to that
length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from chatlake.llm.arrays import concat_bytes, parent_indices, concat_ranges

TRIGGER_BYTES = 8

_HEAD_BYTES = 32
_MODULI = (128, 64, 32, 16, 8, 4, 2, 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Phrases(NamedTuple):
    """Phrase occurrences. All suffixes starting in ``[start, stop)`` share the same ``trigger``."""

    start: np.ndarray
    stop: np.ndarray
    trigger: np.ndarray


def head_bytes(depth: int) -> int:
    """Return how many bytes, starting at the trigger, are guaranteed to lie in a suffix's first ``depth`` bytes."""
    return max(TRIGGER_BYTES, min(_HEAD_BYTES, depth // 2))


def parse_phrases(data: bytes, offsets: np.ndarray, depth: int) -> Phrases:
    """Assign every suffix with at least ``depth`` bytes within its own text to exactly one phrase.

    Suffixes whose next trigger is too far away are parsed again with half the modulus, down to
    1, where every window is a trigger. The distance from a suffix to its trigger therefore depends only on
    its first ``depth`` bytes, even in a run of one character, and equal suffixes are split identically.
    """
    hashes = _window_hashes(data)
    max_distance = depth - head_bytes(depth)
    pending_start = offsets[:-1]
    pending_stop = offsets[1:] - depth + 1
    phrase_chunks = [np.empty((3, 0), np.int64)]
    for modulus in _MODULI:
        is_nonempty = pending_start < pending_stop
        if not is_nonempty.any():
            break
        pending_start = pending_start[is_nonempty]
        pending_stop = pending_stop[is_nonempty]
        triggers = np.concatenate(
            [[-1], np.flatnonzero(hashes & (modulus - 1) == 0), [len(data) + depth]]
        )
        first = np.searchsorted(triggers, pending_start)
        last = np.searchsorted(triggers, pending_stop - 1)
        trigger_indices = concat_ranges(first, last - first + 1)
        range_indices = parent_indices(last - first + 1)
        trigger = triggers[trigger_indices]
        pending_start = np.maximum(
            pending_start[range_indices], triggers[trigger_indices - 1] + 1
        )
        start = np.maximum(pending_start, trigger - max_distance)
        stop = np.minimum(pending_stop[range_indices], trigger + 1)
        phrase_chunks.append(np.stack([start, stop, trigger])[:, start < stop])
        pending_stop = np.minimum(start, stop)
    phrases = np.concatenate(phrase_chunks, axis=1)
    return Phrases(*phrases[:, np.argsort(phrases[0])])


def _window_hashes(data: bytes) -> np.ndarray:
    """Compute each window's Karp-Rabin hash. Base 256 needs no rolling update: the window is read as one integer."""
    windows = np.ndarray(
        max(len(data) - TRIGGER_BYTES + 1, 0), "<u8", data, strides=(1,)
    )
    return ((windows * _HASH_MULTIPLIER) >> 56).astype(np.uint8)


def mark_unique_suffixes(
    phrases: pa.Array, continuations: pa.Array, depth: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first ``depth`` bytes are unique within the shard.

    Each input row holds a phrase's bytes before its trigger, and the parse suffix's bytes starting at the
    trigger. Element ``[row, n]`` of the result refers to the suffix that starts ``n`` bytes before the trigger.
    """
    parse_order, parse_lengths, lcp = _build_parse_suffix_array(continuations, depth)
    encoded = phrases.take(parse_order).dictionary_encode()
    phrase_ids = encoded.indices.to_numpy()
    n_phrases = len(phrases)
    is_unique = np.zeros((n_phrases, depth - head_bytes(depth) + 1), bool)
    for length, dictionary_ranks in _dictionary_suffix_ranks(encoded.dictionary):
        ranks = dictionary_ranks[phrase_ids]
        positions = np.flatnonzero((ranks >= 0) & (parse_lengths >= depth - length))
        # Sort corpus suffixes by phrase suffix, breaking ties by the parse suffix that follows.
        ranks, positions = np.divmod(
            np.sort(ranks[positions] * n_phrases + positions), n_phrases
        )
        prefix_groups = np.cumsum(lcp < depth - length)[positions]
        is_boundary = np.concatenate(
            [[True], (np.diff(ranks) != 0) | (np.diff(prefix_groups) != 0), [True]]
        )
        is_unique[parse_order[positions], length] = is_boundary[:-1] & is_boundary[1:]
    return is_unique


def _build_parse_suffix_array(
    continuations: pa.Array, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parse's suffix array, the suffix lengths in that order, and the longest common prefix (LCP) array."""
    data, offsets = concat_bytes(continuations)
    order = np.lexsort(_phrase_ranks(data, offsets).T[::-1])
    windows = sliding_window_view(
        np.frombuffer(data + bytes(depth + 1), np.uint8), depth + 1
    )[offsets[order]]
    lengths = np.diff(offsets)[order]
    mismatch = windows[1:] != windows[:-1]
    mismatch[np.arange(len(mismatch)), np.minimum(lengths[1:], lengths[:-1])] = True
    return order, lengths, np.concatenate([[0], mismatch.argmax(axis=1)])


def _phrase_ranks(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Encode each parse suffix as a zero-padded row of its phrases' 1-based dictionary ranks.

    A phrase includes its closing trigger, so the phrases are prefix-free and rows sort in byte order.
    """
    triggers = np.flatnonzero(_window_hashes(data) % _MODULI[0] == 0)
    in_bounds = (
        triggers + TRIGGER_BYTES
        <= offsets[np.searchsorted(offsets, triggers, side="right")]
    )
    starts = np.union1d(offsets[:-1], triggers[in_bounds])
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(data)) + TRIGGER_BYTES, offsets[row_indices + 1]
    )
    phrases = pa.array(
        [data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )

    col_indices = np.arange(len(starts)) - np.searchsorted(starts, offsets[row_indices])
    ranks = np.zeros((len(offsets) - 1, col_indices.max() + 1), np.int32)
    ranks[row_indices, col_indices] = pc.rank(phrases, tiebreaker="dense").to_numpy()
    return ranks


def _dictionary_suffix_ranks(dictionary: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the rank of every phrase's suffix of that length, or -1 if the phrase is shorter.

    Equal corpus suffixes have phrase suffixes of equal length, so each length can be ranked separately.
    """
    data, offsets = concat_bytes(dictionary)
    byte_values = np.frombuffer(data, np.uint8)
    lengths = np.diff(offsets)
    ranks = np.zeros(len(dictionary), np.int64)
    yield 0, ranks
    for length in range(1, lengths.max() + 1):
        eligible_ids = np.flatnonzero(lengths >= length)
        sort_keys = (
            byte_values[offsets[eligible_ids + 1] - length].astype(np.int64)
            * len(ranks)
            + ranks[eligible_ids]
        )
        ranks = np.full(len(ranks), -1)
        ranks[eligible_ids] = np.unique(sort_keys, return_inverse=True)[1]
        yield length, ranks
