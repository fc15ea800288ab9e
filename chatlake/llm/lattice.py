"""Locality-sensitive hashing of unit vectors using the E8 lattice.

Each hash table randomly projects a vector onto a few blocks of eight coordinates and quantizes each block
to the nearest point of E8, the densest packing in eight dimensions. These points identify the vector's cell.
Multi-probe lookup also checks the neighbouring cells whose boundaries are closest to the vector.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product
from math import ceil, log, log1p, sqrt

import numpy as np

from chatlake.llm.arrays import mix64

# The 240 shortest vectors of E8: the offsets from a lattice point to the cells that share a facet with its cell.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Standard deviation of the difference in each projected coordinate between vectors at the similarity threshold.
_SPREAD = 0.17
_TARGET_CELL_OCCUPANCY = 64
_TRIALS = 4000


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the E8 point nearest to each row of eight coordinates (Conway and Sloane, 1982)."""
    integer = _nearest_even_sum(points)
    half_integer = _nearest_even_sum(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integer, half_integer)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers; if a row's sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(points - rounded)[odd_rows].argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        points[odd_rows, max_error_cols] > rounded[odd_rows, max_error_cols], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeIndex:
    """An LSH index with ``tables`` hash tables of ``blocks`` lattices each.

    ``probes`` is the number of extra cells probed per table. A larger ``scale`` gives smaller cells.
    """

    scale: float
    blocks: int
    tables: int
    probes: int
    seed: int = 0

    @classmethod
    def for_search(
        cls, num_vectors: int, threshold: float, recall: float, probes: int = 2
    ) -> LatticeIndex:
        """Size an index for ``num_vectors`` vectors to find a pair at the cosine ``threshold`` with probability ``recall``.

        Uses enough blocks that a vector shares its cell with at most a few dozen unrelated vectors, and enough
        tables to reach the target recall. Collision probabilities depend only on distance, so no data is needed.
        """
        index = cls(
            _SPREAD / sqrt(2 - 2 * min(threshold, 0.999)), blocks=1, tables=1, probes=0
        )
        false_positive_rate = index._collision_chance(0.0)
        index = replace(
            index,
            blocks=max(
                ceil(
                    log(max(num_vectors, 1) / _TARGET_CELL_OCCUPANCY)
                    / -log(false_positive_rate)
                ),
                1,
            ),
            probes=probes,
        )
        return replace(
            index,
            tables=ceil(log1p(-recall) / log1p(-index._collision_chance(threshold))),
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell keys of unit vectors, indexed by vector, table and probe. Probe 0 is the vector's own cell."""
        keys = []
        for table in range(self.tables):
            rng = np.random.default_rng([self.seed, vectors.shape[1], table])
            projection = (
                rng.standard_normal((vectors.shape[1], 8 * self.blocks)) * self.scale
            )
            keys.append(
                self._keys(
                    vectors @ projection + rng.uniform(0, 2, 8 * self.blocks), rng
                )
            )
        return np.stack(keys, axis=1)

    def _keys(self, projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        points = projected.reshape(-1, 8)
        nearest = nearest_points(points)
        # The key is linear in the coordinates, so moving to a neighbouring cell adds a constant to it.
        coefficients = rng.integers(-(2**63), 2**63, (self.blocks, 8))
        base_keys = (2 * nearest).astype(np.int64).reshape(
            len(projected), -1
        ) @ coefficients.ravel() + rng.integers(2**63)
        key_deltas = (coefficients @ (2 * ROOTS).astype(np.int64).T).ravel()
        probe_scores = ((points - nearest) @ ROOTS.T).reshape(len(projected), -1)
        probe_keys = (
            base_keys[:, None]
            + key_deltas[
                np.argpartition(-probe_scores, self.probes, axis=1)[:, : self.probes]
            ]
        )
        return mix64(np.column_stack([base_keys, probe_keys]).view(np.uint64)).view(
            np.int64
        )

    def _collision_chance(self, cosine: float) -> float:
        """Estimate the per-table probability that either of two vectors at this cosine probes the other's cell."""
        rng = np.random.default_rng(self.seed)
        left = rng.uniform(0, 2, (_TRIALS, 8 * self.blocks))
        right = left + rng.standard_normal(left.shape) * self.scale * sqrt(
            2 - 2 * cosine
        )
        left_keys, right_keys = np.split(
            self._keys(np.concatenate([left, right]), rng), 2
        )
        collided = (left_keys == right_keys[:, :1]).any(axis=1) | (
            right_keys == left_keys[:, :1]
        ).any(axis=1)
        return (collided.sum() + 1) / (_TRIALS + 2)
