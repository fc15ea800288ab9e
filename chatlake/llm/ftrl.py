"""Sparse multinomial logistic regression, trained with follow-the-regularised-leader (FTRL) on a bounded sample."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatlake.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

SPARSE_SCHEMA = "features array<int>, values array<float>"

_BATCH_ROWS = 32


class SparseRows(NamedTuple):
    """A sparse matrix stored as flat arrays of feature indices and values, plus the entry count of each row."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> SparseRows:
        """Read the :data:`SPARSE_SCHEMA` columns of an Arrow table."""
        features, values = (
            pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
        )
        return cls(features, values, pc.list_value_length(table["features"]).to_numpy())

    def to_arrow(self) -> dict[str, pa.Array]:
        """Return the :data:`SPARSE_SCHEMA` columns as Arrow arrays."""
        return {
            "features": list_array(self.features.astype(np.int32), self.lengths),
            "values": list_array(self.values.astype(np.float32), self.lengths),
        }

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute logits by multiplying the rows by a weight matrix of shape ``(n_features, n_classes)``."""
        logits = np.zeros((len(self.lengths), weights.shape[1]))
        nonempty_rows = np.flatnonzero(self.lengths)
        starts = lengths_to_offsets(self.lengths)[nonempty_rows]
        for label, column in enumerate(weights.T):
            logits[nonempty_rows, label] = np.add.reduceat(
                column[self.features] * self.values, starts
            )
        return logits


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_ftrl(
    rows: SparseRows,
    targets: np.ndarray,
    n_features: int,
    rate: float,
    l1: float,
    l2: float,
    epochs: int,
) -> np.ndarray:
    """Fit weights to ``targets``, the class probabilities of each row, with an elastic-net penalty.

    Implements FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013)
    on mini-batches. Each weight has its own learning rate and is exactly zero while the magnitude
    of its accumulated gradient is at most ``l1``.
    """
    linear_acc, squared_acc = np.zeros((2, n_features, targets.shape[1]))
    offsets = lengths_to_offsets(rows.lengths)
    rng = np.random.default_rng(0)

    def compute_weights(features: np.ndarray | slice) -> np.ndarray:
        soft_thresholded = np.sign(linear_acc[features]) * np.maximum(
            np.abs(linear_acc[features]) - l1, 0
        )
        return -soft_thresholded / ((1 + np.sqrt(squared_acc[features])) / rate + l2)

    for _ in range(epochs):
        order = rng.permutation(len(targets))
        for start in range(0, len(order), _BATCH_ROWS):
            batch_idx = order[start : start + _BATCH_ROWS]
            entries = concat_ranges(offsets[batch_idx], rows.lengths[batch_idx])
            active, local_idx = np.unique(rows.features[entries], return_inverse=True)
            batch, weights = SparseRows(
                local_idx, rows.values[entries], rows.lengths[batch_idx]
            ), compute_weights(active)

            errors = (softmax(batch.times(weights)) - targets[batch_idx])[
                parent_indices(batch.lengths)
            ]
            gradient = np.stack(
                [np.bincount(local_idx, error * batch.values) for error in errors.T],
                axis=1,
            )
            new_squared_acc = squared_acc[active] + gradient**2
            linear_acc[active] += (
                gradient
                - (np.sqrt(new_squared_acc) - np.sqrt(squared_acc[active]))
                / rate
                * weights
            )
            squared_acc[active] = new_squared_acc
    return compute_weights(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that minimises log loss on held-out rows.

    As in Platt scaling, the targets are smoothed by assuming one extra error, so perfect predictions
    do not drive the temperature to zero. Returns 1 if there are no rows or fewer than two classes.
    """
    n_rows, n_classes = logits.shape
    if not n_rows or n_classes < 2:
        return 1.0
    targets = np.where(np.eye(n_classes)[labels], n_rows + 1, 1 / (n_classes - 1)) / (
        n_rows + 2
    )
    low, high = 0.01, 100.0
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return mid
