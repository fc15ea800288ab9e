"""Toxicity scoring with weak supervision.

1. Lexicons are mined from the labelled rows, if any, and added to the hand-written voters (labelling functions).
2. The voters are applied to all training documents. A generative label model estimates their accuracies
   and correlations from the vote pattern counts.
3. Its posteriors serve as soft labels for every training document. Terms associated with toxicity become
   features, and a linear classifier is fitted to the posteriors. It generalises to terms that no voter covers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, sqrt

from chatlake.llm import minhash
from chatlake.llm.arrays import list_array, chunk_text_batches, text_slices
from chatlake.llm.ftrl import SPARSE_SCHEMA, SparseRows, fit_ftrl, softmax
from chatlake.llm.label_model import UNKNOWN, LabelModel, fit_label_model
from chatlake.llm.sampling import collect_sample, sample_texts
from chatlake.llm.shingles import shingle_hashes
from chatlake.llm.tables import join_aggregate, store
from chatlake.llm.voters import (
    ENGLISH_VOTERS,
    STEM_MARK,
    LexiconVoter,
    TermCounts,
    Voter,
    cast_votes,
)
from chatlake.operators.joins import lookup_join
from chatlake.sources.scratch import scratch_scope

# The label model is fitted to one count per vote pattern and label, so this bounds its input size.
MAX_VOTERS = 20

_FAMILY_HASHES = 4
_FAMILY_SHINGLE_WORDS = 5
_TYPICAL_WORD_COUNT = 500
_WILSON_Z_SCORE = 2.0
# Precision a term must exceed by two standard errors, as a fraction of the gap from the corpus base rate to 1.
_FEATURE_LIFT = 0.15
_PROBABLE_LIFT = 0.3
_SURE_LIFT = 0.6


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over ``terms``, with the voters and the label model used to train it."""

    voters: Sequence[Voter]
    label_model: LabelModel
    terms: Sequence[str]
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic, or 0 if it has no words or the model has no terms."""
        terms, weights = self.terms, self.weights

        def score_chunk(texts: pa.Array) -> np.ndarray:
            term_counts = TermCounts(texts)
            return softmax(_build_features(term_counts, terms).times(weights))[:, 1] * (
                term_counts.lengths > 0
            )

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [score_chunk(texts[chunk]) for chunk in text_slices(texts)]
                )
            )

        return arrow_udf(score_batch, "double")(text) if terms else lit(0.0)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = ENGLISH_VOTERS,
    max_rows: int = 30_000,
    min_share: float = 0.001,
) -> ToxicityModel:
    """Train a model on documents ``(doc_id, text)`` and optional labels ``(doc_id, toxic)`` for any subset of them.

    Lexicons, vote patterns and term statistics are computed over all rows. A term must occur in at least
    ``min_share`` of the toxic texts, which bounds the vocabulary to the average term count of a toxic text
    divided by ``min_share``. The classifier is fitted on at most ``max_rows`` distinct, untruncated texts.

    ``doc_id`` is only a join key. Labels other than 0 and 1, or without a matching document, are ignored,
    and conflicting labels resolve to toxic. With no rows or no evidence of toxicity, the model always scores 0.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    with scratch_scope(docs.sparkSession):
        return _train(
            texts, _prepare_labels(texts, labels), voters, max_rows, min_share
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add the ``score`` of each full ``text``, and ``predicted``: 1 if it reaches the threshold, else 0.

    Null and empty texts score 0. Rows are scored independently without a shuffle, so duplicates are kept
    and empty input gives empty output. Existing columns with these two names are overwritten; others are preserved.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _train(
    texts: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter],
    max_rows: int,
    min_share: float,
) -> ToxicityModel:
    voters = [*voters, *_mine_voters(texts, labels, min_share)]
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(
            f"between 1 and {MAX_VOTERS} voters are needed, including the mined ones"
        )
    label_model = _fit_voters(texts, labels, voters)

    def compute_posterior(term_counts: TermCounts) -> np.ndarray:
        return label_model.posterior(cast_votes(voters, term_counts))

    def label_with_unit_weights(
        _: pa.RecordBatch, term_counts: TermCounts
    ) -> tuple[np.ndarray, np.ndarray]:
        return compute_posterior(term_counts), np.ones(len(term_counts.lengths))

    term_stats = _term_statistics(texts.select("text"), label_with_unit_weights)
    min_support = min_share * label_model.prior * texts.count()
    terms = list(
        _select_predictive_terms(
            term_stats,
            _precision_at_lift(label_model.prior, _FEATURE_LIFT),
            min_support,
        )
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            term_counts = TermCounts(batch["text"])
            label = batch["toxic"].to_numpy()
            toxic = np.where(label == UNKNOWN, compute_posterior(term_counts), label)
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "toxic": toxic,
                    **_build_features(term_counts, terms).to_arrow(),
                }
            )

    sampled_texts = (
        sample_texts(texts, max_rows)
        .join(labels, "doc_id", "left")
        .fillna(UNKNOWN, "toxic")
    )
    sample = collect_sample(
        sampled_texts.mapInArrow(
            featurize, f"draw bigint, toxic double, {SPARSE_SCHEMA}"
        )
    )
    toxic = sample["toxic"].to_numpy()
    targets = np.stack([1 - toxic, toxic], axis=1)
    weights = fit_ftrl(
        SparseRows.from_arrow(sample),
        targets,
        len(terms) + 2,
        rate=1.0,
        l1=1.0,
        l2=0.01,
        epochs=20,
    )
    return ToxicityModel(voters, label_model, terms, weights)


def _prepare_labels(texts: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        return texts.select("doc_id", lit(0).alias("toxic")).limit(0)
    typed = labels.select(
        col("doc_id").cast("bigint"), col("toxic").try_cast("int").alias("toxic")
    )
    return store(
        typed.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )


def _mine_voters(texts: DataFrame, labels: DataFrame, min_share: float) -> list[Voter]:
    """Build voters from words and stems that predict toxicity in labelled documents with high or moderate precision."""
    if labels.isEmpty():
        return []
    weighted_labels = store(_near_duplicate_weights(texts).join(labels, "doc_id"))
    toxic, total = weighted_labels.agg(
        F.sum(col("toxic") * col("weight")), F.sum("weight")
    ).first()
    if not toxic:
        return []
    term_stats = _term_statistics(
        lookup_join(texts, weighted_labels, ["doc_id"]),
        lambda batch, _: (batch["toxic"].to_numpy(), batch["weight"].to_numpy()),
    )
    probable_terms = _select_predictive_terms(
        term_stats, _precision_at_lift(toxic / total, _PROBABLE_LIFT), min_share * toxic
    )
    high_precision_terms = [
        term
        for term, precision in probable_terms.items()
        if precision >= _precision_at_lift(toxic / total, _SURE_LIFT)
    ]
    return [
        LexiconVoter(
            "sure word",
            [term for term in high_precision_terms if not term.endswith(STEM_MARK)],
        ),
        LexiconVoter(
            "sure stem",
            [term for term in high_precision_terms if term.endswith(STEM_MARK)],
        ),
        LexiconVoter("dense sure terms", high_precision_terms, least_share=0.01),
        LexiconVoter("probable term", list(probable_terms)),
        LexiconVoter(
            "several probable terms",
            list(probable_terms),
            least_terms=3,
            least_share=0.003,
        ),
        LexiconVoter("dense probable terms", list(probable_terms), least_share=0.01),
    ]


def _near_duplicate_weights(texts: DataFrame) -> DataFrame:
    """Compute a ``weight`` per document so that each near-duplicate cluster has a total weight of about 1.

    Otherwise every rare word in a heavily duplicated toxic text would look toxic. Cluster size is estimated
    as the largest number of documents that share any one of the document's few MinHash values.
    """

    def compute_minhash_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            keys = minhash.compute_signatures(
                *shingle_hashes(batch["text"], _FAMILY_SHINGLE_WORDS),
                hashes=_FAMILY_HASHES,
            )
            keys = list_array(
                keys.view(np.int64).ravel(), np.full(len(batch), _FAMILY_HASHES)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "keys": keys})

    signatures = texts.mapInArrow(
        compute_minhash_keys, "doc_id bigint, keys array<bigint>"
    )
    keys = store(signatures.select("doc_id", explode("keys").alias("key")))
    keys_with_counts = join_aggregate(keys, keys.groupBy("key").count(), ["key"])
    return keys_with_counts.groupBy("doc_id").agg((1 / F.max("count")).alias("weight"))


def _fit_voters(
    texts: DataFrame, labels: DataFrame, voters: Sequence[Voter]
) -> LabelModel:
    bit_masks = 1 << np.arange(len(voters))

    def encode_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "votes": cast_votes(voters, TermCounts(batch["text"])) @ bit_masks,
                }
            )

    doc_votes = (
        texts.mapInArrow(encode_votes, "doc_id bigint, votes bigint")
        .join(labels, "doc_id", "left")
        .fillna(UNKNOWN, "toxic")
    )
    patterns = doc_votes.groupBy("votes", "toxic").count().toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("toxic", "ascending")])
    votes, pattern_labels, counts = (column.to_numpy() for column in patterns.columns)
    return fit_label_model(
        votes[:, None] & bit_masks > 0,
        counts,
        pattern_labels,
        np.array([voter.accusing for voter in voters]),
    )


def _term_statistics(
    texts: DataFrame,
    judge: Callable[[pa.RecordBatch, TermCounts], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Sum the ``toxic`` and ``total`` text weights per ``term``. ``judge`` returns each text's toxicity and weight."""
    partial_stats = texts.mapInArrow(
        partial(_count_terms, judge=judge), "term string, toxic double, total double"
    )
    return partial_stats.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )


def _count_terms(
    batches: Iterator[pa.RecordBatch], judge: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches):
        term_counts = TermCounts(batch["text"])
        toxicity, weight = judge(batch, term_counts)
        toxic, total = (
            np.bincount(term_counts.numbers, values[term_counts.rows])
            for values in (toxicity * weight, weight)
        )
        yield pa.record_batch(
            {
                "term": term_counts.vocabulary,
                "toxic": toxic.astype(float),
                "total": total.astype(float),
            }
        )


def _precision_at_lift(base_rate: float, lift: float) -> float:
    return base_rate + lift * (1 - base_rate)


def _select_predictive_terms(
    term_stats: DataFrame, min_precision: float, min_support: float
) -> dict[str, float]:
    """Map each term that meets both thresholds to the Wilson lower bound of its precision."""
    toxic, total = col("toxic"), col("total")
    margin = _WILSON_Z_SCORE * sqrt(
        toxic * (total - toxic) / total + _WILSON_Z_SCORE**2 / 4
    )
    precision = F.round(
        (toxic + _WILSON_Z_SCORE**2 / 2 - margin) / (total + _WILSON_Z_SCORE**2), 6
    )
    predictive_terms = term_stats.filter(
        (toxic >= min_support) & (precision >= min_precision)
    )
    return dict(
        sorted(
            store(
                predictive_terms.select("term", precision.alias("precision"))
            ).collect()
        )
    )


def _build_features(term_counts: TermCounts, terms: Sequence[str]) -> SparseRows:
    """Build sparse features: the term counts, followed by an intercept and the text length.

    Counts and length saturate, so that size does not dominate the score of a text far longer than any seen in training.
    """
    rows, term_indices, counts = term_counts.among(terms)
    all_rows = np.arange(len(term_counts.lengths))
    rows = np.concatenate([rows, all_rows, all_rows])
    features = np.concatenate(
        [
            term_indices,
            np.full(len(all_rows), len(terms)),
            np.full(len(all_rows), len(terms) + 1),
        ]
    )
    values = np.concatenate(
        [
            _saturate(counts, 1),
            np.ones(len(all_rows)),
            _saturate(term_counts.lengths, _TYPICAL_WORD_COUNT),
        ]
    )
    order = np.argsort(rows, kind="stable")
    return SparseRows(features[order], values[order], np.bincount(rows))


def _saturate(values: np.ndarray, half_saturation: float) -> np.ndarray:
    return 2 * values / (values + half_saturation)
