"""MinHash sketches, Bayesian pruning of candidate pairs, and exact Jaccard similarity of shingle sets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from chatlake.llm.arrays import parent_indices, concat_ranges, mix64

STEPS, STEP_HASHES = 5, 32
HASHES = STEPS * STEP_HASHES

# A sketch keeps this many bits of each MinHash value, one 32-bit word per step and bit.
_SKETCH_BITS = 4
_POSTERIOR_GRID_SIZE = 4000
_MAX_MATRIX_CELLS = 1 << 22
# One cell of a matrix product is roughly this many times cheaper than counting a pair individually.
_MATMUL_SPEEDUP = 256


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, hashes: int = HASHES
) -> np.ndarray:
    """Compute the MinHash signature of each text's shingles, one row per text."""
    multipliers = mix64(np.arange(1, hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    min_hashes = [
        np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), offsets[:-1])
        for multiplier in multipliers
    ]
    return mix64(
        np.stack(min_hashes, axis=1) + (np.arange(hashes, dtype=np.uint64) << 32)
    )


def choose_rows_per_band(threshold: float, tolerance: float) -> int:
    """Return the largest band size whose false negative rate at ``threshold`` is at most ``tolerance``."""
    valid_sizes = [
        rows
        for rows in range(1, HASHES + 1)
        if (1 - threshold**rows) ** (HASHES // rows) <= tolerance
    ]
    if not valid_sizes:
        raise ValueError(
            f"{HASHES} hashes cannot find a similarity of {threshold} with a tolerance of {tolerance}"
        )
    return max(valid_sizes)


def compute_lsh_buckets(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Compute an LSH bucket key for each band of ``rows_per_band`` MinHash values."""
    bands = signatures[:, : HASHES // rows_per_band * rows_per_band].reshape(
        len(signatures), -1, rows_per_band
    )
    return bands.sum(axis=2).view(np.int64)


def pack_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack the low bits of the MinHash values so that a whole step can be compared in a few word operations."""
    steps = signatures.astype(np.uint8).reshape(-1, STEPS, 1, STEP_HASHES)
    bits = (steps >> np.arange(_SKETCH_BITS, dtype=np.uint8)[:, None]) & 1
    return np.packbits(bits, axis=3).reshape(len(signatures), -1)


def compute_mismatch_limits(threshold: float, tolerance: float) -> list[int]:
    """Return, for each step, the maximum cumulative mismatches at which a pair may still reach the threshold.

    Under a uniform prior on the similarity, one more mismatch would bring the posterior probability of
    reaching the threshold below the tolerance (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing
    for fast similarity search", 2012). The likelihood accounts for sketch bits that match by chance.
    """
    similarity = (np.arange(_POSTERIOR_GRID_SIZE) + 0.5) / _POSTERIOR_GRID_SIZE
    match_prob = similarity + (1 - similarity) / 2**_SKETCH_BITS
    limits = []
    for num_compared in range(STEP_HASHES, HASHES + 1, STEP_HASHES):
        mismatches = np.arange(num_compared + 1)[:, None]
        likelihood = (
            match_prob ** (num_compared - mismatches) * (1 - match_prob) ** mismatches
        )
        posterior = likelihood[
            :, similarity > threshold - 1 / _POSTERIOR_GRID_SIZE
        ].sum(axis=1) / likelihood.sum(axis=1)
        limits.append(int(np.flatnonzero(posterior >= tolerance).max(initial=0)))
    return limits


def prune_candidate_pairs(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray, allowed: Sequence[int]
) -> np.ndarray:
    """Return a mask of the candidate pairs that stay within the ``allowed`` mismatches at every step.

    A left-side text is no longer compared once all of its pairs have been pruned.
    """
    left, right = (
        side.view(np.uint32).reshape(-1, STEPS, _SKETCH_BITS) for side in (left, right)
    )
    candidates = pairs.copy()
    mismatches = np.zeros(pairs.shape, np.uint8)
    for step, max_mismatches in enumerate(allowed):
        active_rows = np.flatnonzero(candidates.any(axis=1))
        if not len(active_rows):
            break
        mismatch_bits = np.zeros((len(active_rows), len(right)), np.uint32)
        for left_words, right_words in zip(
            left[active_rows, step].T, np.ascontiguousarray(right[:, step].T)
        ):
            mismatch_bits |= left_words[:, None] ^ right_words
        mismatches[active_rows] += np.bitwise_count(mismatch_bits)
        candidates &= mismatches <= max_mismatches
    return candidates


def jaccard_matrix(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the exact Jaccard similarity between every set in ``left`` and every set in ``right``.

    Shingles shared by many pairs are counted with a matrix product, and the rest with an inverted index.
    """
    left_sizes, right_sizes = (
        np.array([len(shingles) for shingles in side]) for side in (left, right)
    )
    vocab, shingle_ids = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    left_entries = np.stack(
        [parent_indices(left_sizes), shingle_ids[: left_sizes.sum()]]
    )
    right_entries = np.stack(
        [parent_indices(right_sizes), shingle_ids[left_sizes.sum() :]]
    )
    pair_counts = np.bincount(left_entries[1], minlength=len(vocab)) * np.bincount(
        right_entries[1], minlength=len(vocab)
    )

    overlap = np.zeros((len(left), len(right)), np.int32)
    is_common = pair_counts * _MATMUL_SPEEDUP >= overlap.size
    is_rare = (pair_counts > 0) & ~is_common
    _add_overlap_by_matmul(
        overlap,
        left_entries,
        right_entries,
        np.where(is_common, np.cumsum(is_common) - 1, -1),
    )
    if is_rare.any():
        _add_overlap_by_inverted_index(
            overlap,
            left_entries[:, is_rare[left_entries[1]]],
            right_entries[:, is_rare[right_entries[1]]],
        )
    return overlap / (left_sizes[:, None] + right_sizes - overlap)


def _add_overlap_by_matmul(
    overlap: np.ndarray,
    left_entries: np.ndarray,
    right_entries: np.ndarray,
    shingle_to_column: np.ndarray,
) -> None:
    num_columns = shingle_to_column.max() + 1
    chunk_width = max(min(num_columns, _MAX_MATRIX_CELLS // max(overlap.shape)), 1)

    def build_incidence(entries: np.ndarray, num_rows: int, start: int) -> np.ndarray:
        matrix = np.zeros((num_rows, chunk_width), np.float32)
        columns = shingle_to_column[entries[1]] - start
        in_chunk = (columns >= 0) & (columns < chunk_width)
        matrix[entries[0, in_chunk], columns[in_chunk]] = 1
        return matrix

    for start in range(0, num_columns, chunk_width):
        product = (
            build_incidence(left_entries, overlap.shape[0], start)
            @ build_incidence(right_entries, overlap.shape[1], start).T
        )
        overlap += product.astype(np.int32)


def _add_overlap_by_inverted_index(
    overlap: np.ndarray, left_entries: np.ndarray, right_entries: np.ndarray
) -> None:
    right_rows, shingles = right_entries[:, np.argsort(right_entries[1])]
    starts = np.searchsorted(shingles, left_entries[1])
    stops = np.searchsorted(shingles, left_entries[1], side="right")
    row_offsets = np.searchsorted(left_entries[0], np.arange(len(overlap) + 1))
    for row in np.flatnonzero(np.diff(row_offsets)):
        row_slice = slice(row_offsets[row], row_offsets[row + 1])
        matched_rows = right_rows[
            concat_ranges(starts[row_slice], stops[row_slice] - starts[row_slice])
        ]
        overlap[row] += np.bincount(matched_rows, minlength=overlap.shape[1])
