"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Fits the same model as ``pyspark.ml.clustering.LDA(subsamplingRate=1.0, learningOffset=1.0)``, using the
same random numbers. Spark ML infers one document at a time; here each task vectorises inference over blocks
of documents with NumPy. Only the model and its sufficient statistics, one row per term, reach the driver.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.ml.clustering import LDA
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, unwrap_udt
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51
# A document has converged once the mean absolute change in its topic counts is at most this value.
_TOLERANCE = 1e-3
_INIT_GAMMA_SHAPE = 100.0
# The seed that a fitted Spark ML model uses to infer topic distributions.
_INFERENCE_SEED = 1421925485
# Cells per block (documents x terms x topics), small enough to fit in the CPU cache.
_BLOCK_CELLS = 2**19
_PADDING_CELLS = 2**16
_RECURRENCE_STEPS = np.arange(5.0)
_BERNOULLI = (1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730, 7 / 6, -3617 / 510)
_DIGAMMA_SERIES = tuple(
    bernoulli / (2 * k) for k, bernoulli in enumerate(_BERNOULLI, 1)
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TopicModel(NamedTuple):
    """The topic-term weights, the document-topic prior, and the initial topic counts for inference."""

    term_weights: np.ndarray
    prior: np.ndarray
    start: np.ndarray


def fit(documents: DataFrame, topics: int, passes: int, seed: int = 0) -> TopicModel:
    """Fit a model to materialized documents, whose ``features`` are sparse vectors with at least one term.

    Each pass samples from all documents with replacement, drawing each once on average.
    """
    spark = documents.sparkSession
    initial_model = LDA(k=topics, maxIter=0, seed=seed).fit(documents.limit(1))
    term_weights = initial_model.topicsMatrix().toArray().T
    prior = np.full(topics, 1 / topics)
    seed_rng = spark._jvm.java.util.Random(seed)
    # Skip the first seed, which Spark ML used to initialise the weights.
    seed_rng.nextLong()
    indexed_docs = documents.select(
        monotonically_increasing_id().alias("number"), *_sparse_feature_columns()
    )
    num_partitions = documents.rdd.getNumPartitions()
    step = 0
    for _ in range(passes):
        sample = indexed_docs.sample(True, 1.0, seed_rng.nextLong())
        if sample.isEmpty():
            continue
        step, base_seed = step + 1, seed_rng.nextLong()
        init_counts_by_partition = _init_topic_counts(
            spark, range(base_seed, base_seed + num_partitions), topics
        )
        likelihoods = _term_likelihoods(term_weights)
        likelihoods_bc = spark.sparkContext.broadcast(likelihoods)
        term_stats, mean_log_theta = _run_e_step(
            sample, likelihoods_bc, prior, init_counts_by_partition
        )
        likelihoods_bc.destroy()
        learning_rate = (_LEARNING_OFFSET + step) ** -_LEARNING_DECAY
        term_weights = (1 - learning_rate) * term_weights + learning_rate * (
            (term_stats * likelihoods).T + 1 / topics
        )
        prior = _update_prior(prior, mean_log_theta, learning_rate)
    return TopicModel(
        term_weights, prior, *_init_topic_counts(spark, [_INFERENCE_SEED], topics)
    )


def with_topic_distribution(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Replace each document's ``features`` with its topic distribution, the array column ``mix``."""
    likelihoods_bc = documents.sparkSession.sparkContext.broadcast(
        _term_likelihoods(model.term_weights)
    )
    passthrough_schema = documents.drop("features").schema
    prior = model.prior
    init_counts = model.start

    def infer_distributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.empty((len(batch), len(prior)))
            for rows, terms, weights in _iter_padded_blocks(
                batch, np.arange(len(batch)), len(prior)
            ):
                counts[rows] = _infer_topic_counts(
                    _gather_likelihoods(likelihoods_bc.value, terms),
                    weights,
                    prior,
                    init_counts,
                )
            distributions = pa.array(
                list(counts / counts.sum(axis=1, keepdims=True)), pa.list_(pa.float64())
            )
            yield batch.select(passthrough_schema.names).append_column(
                "mix", distributions
            )

    output_schema = StructType(
        [*passthrough_schema, StructField("mix", ArrayType(DoubleType()))]
    )
    return documents.select(
        *passthrough_schema.names, *_sparse_feature_columns()
    ).mapInArrow(infer_distributions, output_schema)


def _sparse_feature_columns() -> list[Column]:
    return [unwrap_udt("features")[name].alias(name) for name in ("indices", "values")]


def _init_topic_counts(
    spark: SparkSession, seeds: Iterable[int], topics: int
) -> np.ndarray:
    """Draw initial topic counts near 1 for each seed, using the same random generator as Spark ML."""
    twister_cls = getattr(spark._jvm, "org.apache.commons.math3.random.MersenneTwister")
    basis_cls, gamma_cls = (
        getattr(spark._jvm, f"breeze.stats.distributions.{name}")
        for name in ("RandBasis", "Gamma")
    )
    # Py4J would pass a small seed as an int, which seeds the generator differently from a long.
    seed_halves = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    init_counts = []
    for seed in seeds:
        seed_halves[0], seed_halves[1] = struct.unpack(">ii", struct.pack(">q", seed))
        generator = gamma_cls(
            _INIT_GAMMA_SHAPE,
            1 / _INIT_GAMMA_SHAPE,
            basis_cls(twister_cls(seed_halves)),
        )
        init_counts.append([generator.draw() for _ in range(topics)])
    return np.array(init_counts)


def _run_e_step(
    sample: DataFrame,
    likelihoods_bc: Broadcast,
    prior: np.ndarray,
    init_counts_by_partition: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected term-topic counts divided by their likelihoods, and the mean log topic distribution.

    A document sampled several times is inferred once and weighted by its multiplicity.
    """
    topic_columns = [f"topic_{topic}" for topic in range(len(prior))]
    # One row per term, then one for the sum of log topic distributions and one for the document count.
    shape = len(likelihoods_bc.value) + 2, len(prior)

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, order="F")
        init_counts = init_counts_by_partition[TaskContext.get().partitionId()]
        for batch in batches:
            _, unique_rows, sample_counts = np.unique(
                batch["number"], return_index=True, return_counts=True
            )
            for rows, terms, weights in _iter_padded_blocks(
                batch, unique_rows, len(prior)
            ):
                likelihoods = _gather_likelihoods(likelihoods_bc.value, terms)
                multiplicities = sample_counts[unique_rows.searchsorted(rows)]
                log_theta = _dirichlet_expectation(
                    _infer_topic_counts(likelihoods, weights, prior, init_counts)
                )
                theta = np.exp(log_theta)
                ratios = (
                    _weight_likelihood_ratios(likelihoods, weights, theta)
                    * multiplicities[:, None]
                )
                for topic, proportions in enumerate(theta.T):
                    sums[:, topic] += np.bincount(
                        terms.ravel(),
                        (ratios * proportions[:, None]).ravel(),
                        len(sums),
                    )
                sums[-2] += multiplicities @ log_theta
                sums[-1] += multiplicities.sum()
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T], ["row", *topic_columns]
        )

    partial_stats = sample.mapInArrow(
        compute_partial_stats,
        ", ".join(["row bigint", *(f"{name} double" for name in topic_columns)]),
    )
    nonzero_rows, *columns = (
        partial_stats.groupBy("row").sum(*topic_columns).toArrow().columns
    )
    sums = np.zeros(shape)
    sums[nonzero_rows.to_numpy()] = np.column_stack(columns)
    return sums[:-2], sums[-2] / sums[-1]


def _iter_padded_blocks(
    batch: pa.RecordBatch, rows: np.ndarray, topics: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks of similar-length ``rows``, each with its term indices and zero-padded weights."""
    terms, weights = (
        batch[name].flatten().to_numpy() for name in ("indices", "values")
    )
    lengths = batch["indices"].value_lengths().to_numpy()
    offsets = lengths.cumsum() - lengths
    rows = rows[np.argsort(-lengths[rows], kind="stable")]
    while len(rows):
        positions = np.arange(lengths[rows[0]])
        candidates = rows[: max(_BLOCK_CELLS // (len(positions) * topics), 1)]
        padding = (len(positions) - lengths[candidates]).cumsum() * topics
        block, rows = np.split(rows, [np.count_nonzero(padding <= _PADDING_CELLS)])
        valid_mask = positions < lengths[block, None]
        flat_indices = offsets[block, None] + positions * valid_mask
        yield block, terms[flat_indices], weights[flat_indices] * valid_mask


def _gather_likelihoods(likelihoods: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Gather a block's likelihoods into an array of shape (documents, topics, terms)."""
    return np.ascontiguousarray(likelihoods.take(terms, axis=0).swapaxes(1, 2))


def _infer_topic_counts(
    likelihoods: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    init_counts: np.ndarray,
) -> np.ndarray:
    """Infer the topic counts of a block's documents. Each document converges independently of the others."""
    final_counts = np.empty((len(weights), len(prior)))
    rows = np.arange(len(weights))
    active = np.ones(len(weights), bool)
    counts = np.tile(init_counts, (len(weights), 1))
    while len(rows):
        # The scale of the topic proportions (theta) cancels out, so they are not normalised.
        theta = np.exp(_digamma(counts))
        prev_counts = counts
        counts = (
            theta
            * (
                likelihoods
                @ _weight_likelihood_ratios(likelihoods, weights, theta)[:, :, None]
            )[:, :, 0]
            + prior
        )
        converged = active & ~(
            np.abs(counts - prev_counts).sum(axis=1) > _TOLERANCE * len(prior)
        )
        if converged.any():
            final_counts[rows[converged]] = counts[converged]
            active &= ~converged
            if np.count_nonzero(active) <= 0.75 * len(rows):
                rows = rows[active]
                likelihoods = likelihoods[active]
                weights = weights[active]
                counts = counts[active]
                active = active[active]
    return final_counts


def _weight_likelihood_ratios(
    likelihoods: np.ndarray, weights: np.ndarray, theta: np.ndarray
) -> np.ndarray:
    """Divide each term's weight by its likelihood under the document's topic proportions ``theta``."""
    normalizers = (theta[:, None] @ likelihoods)[:, 0]
    return np.divide(weights, normalizers, out=normalizers)


def _term_likelihoods(term_weights: np.ndarray) -> np.ndarray:
    """Compute each term's likelihood under each topic, one row per term. A small epsilon keeps them nonzero."""
    return np.ascontiguousarray(np.exp(_dirichlet_expectation(term_weights)).T + 1e-100)


def _update_prior(
    prior: np.ndarray, mean_log_theta: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood prior, provided the result stays positive."""
    gradient = mean_log_theta - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated_prior = prior - learning_rate * (gradient - correction) / hessian_diag
    return updated_prior if (updated_prior > 0).all() else prior


def _dirichlet_expectation(counts: np.ndarray) -> np.ndarray:
    """Compute E[log(theta)] for theta ~ Dirichlet(row), for each row of ``counts``."""
    return _digamma(counts) - _digamma(counts.sum(axis=-1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of log gamma using its recurrence relation and asymptotic series."""
    shifted, reciprocals = _shift_to_asymptotic_range(x)
    return (
        np.log(shifted)
        - 0.5 / shifted
        - _evaluate_series(shifted, _DIGAMMA_SERIES)
        - reciprocals.sum(axis=0)
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of :func:`_digamma`."""
    shifted, reciprocals = _shift_to_asymptotic_range(x)
    return (1 + 0.5 / shifted + _evaluate_series(shifted, _BERNOULLI)) / shifted + (
        reciprocals**2
    ).sum(axis=0)


def _shift_to_asymptotic_range(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Increment ``x`` by 1 until the series are accurate, and return it with the reciprocal of each skipped value."""
    steps = np.add.outer(_RECURRENCE_STEPS, x)
    needs_shift = steps <= len(_RECURRENCE_STEPS)
    return x + needs_shift.sum(axis=0, dtype=np.int8), needs_shift / steps


def _evaluate_series(x: np.ndarray, coefficients: Sequence[float]) -> np.ndarray:
    """Evaluate ``c[0] / x**2 + c[1] / x**4 + ...`` for coefficients ``c`` using Horner's method."""
    factor = 1 / (x * x)
    total = coefficients[-1] * factor
    for coefficient in coefficients[-2::-1]:
        total += coefficient
        total *= factor
    return total
