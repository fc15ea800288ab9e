"""A generative label model for noisy, correlated voters (labelling functions), fitted to vote pattern counts.

Each voter either fires or abstains. Given the latent label, a voter depends on at most one other, so
the dependencies form a forest (Chow and Liu, 1968). Expectation-maximisation learns the dependency
structure and each voter's accuracy, so redundant voters are not double-counted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNKNOWN = -1

_ITERATIONS = 30
_SMOOTHING = 0.1
_MIN_CORRELATION = 0.2


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters. ``firing[label, voter, parent_vote]`` is a voter's firing probability. Roots have parent -1."""

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        firing_probs = self.firing[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        log_lik_0, log_lik_1 = np.log(
            np.where(votes, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        return 0.5 + 0.5 * np.tanh(
            (log_lik_1 - log_lik_0 + np.log(self.prior / (1 - self.prior))) / 2
        )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    positive_voters: np.ndarray,
) -> LabelModel:
    """Fit the model to distinct vote patterns, each observed ``counts`` times with a label or :data:`UNKNOWN`.

    Known labels anchor the fit but are optional: EM is initialised by assuming that ``positive_voters``
    indicate label 1. Each iteration rebuilds the dependency forest from the voters' correlations
    conditional on the label. A voter's accuracy is the fraction of its firings that are correct.
    """
    posteriors = 1 - 0.5 ** votes[:, positive_voters].sum(axis=1)
    for _ in range(_ITERATIONS):
        posteriors = np.where(labels == UNKNOWN, posteriors, labels)
        model = _estimate_parameters(
            votes, np.stack([1 - posteriors, posteriors]) * counts, positive_voters
        )
        posteriors = model.posterior(votes)
    return model


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents >= 0)).astype(np.intp)


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, positive_voters: np.ndarray
) -> LabelModel:
    """Run the M-step, where ``weights[label, row]`` is the expected document count per label and vote pattern."""
    totals = weights.sum(axis=1)
    firing_counts = weights @ votes
    # Smooth towards each voter's marginal rate, so a voter that never fired is evidence for neither label.
    marginal_rates = (firing_counts.sum(axis=0) + _SMOOTHING) / (
        totals.sum() + 2 * _SMOOTHING
    )
    priors = (totals + _SMOOTHING) / (totals.sum() + 2 * _SMOOTHING)
    rates = (firing_counts + priors[:, None] * marginal_rates) / (totals + priors)[
        :, None
    ]

    covariance = sum(
        ((votes - rate) * weight[:, None]).T @ (votes - rate)
        for rate, weight in zip(rates, weights)
    )
    std = np.sqrt(np.diag(covariance) + _SMOOTHING)
    correlations = covariance / np.outer(std, std)
    parents = _max_spanning_forest(correlations)

    parent_masks = [_parent_votes(votes, parents) == vote for vote in (0, 1)]
    firing = [
        (weights @ (votes & mask) + _SMOOTHING * rates) / (weights @ mask + _SMOOTHING)
        for mask in parent_masks
    ]
    precision = (firing_counts[1] + _SMOOTHING) / (
        firing_counts.sum(axis=0) + 2 * _SMOOTHING
    )
    return LabelModel(
        prior=float(priors[1]),
        parents=parents,
        firing=np.stack(firing, axis=2).clip(1e-12, 1 - 1e-12),
        accuracies=np.where(positive_voters, precision, 1 - precision),
        correlations=correlations,
    )


def _max_spanning_forest(correlations: np.ndarray) -> np.ndarray:
    """Return each voter's parent in a maximum spanning forest over correlations above ``_MIN_CORRELATION``."""
    parents = np.full(len(correlations), -1)
    best = np.full(len(correlations), _MIN_CORRELATION)
    unvisited = np.ones(len(correlations), bool)
    while unvisited.any():
        voter = np.where(unvisited, best, -1).argmax()
        unvisited[voter] = False
        improved = unvisited & (correlations[voter] > best)
        parents[improved], best[improved] = voter, correlations[voter, improved]
    return parents
