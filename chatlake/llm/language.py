"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from chatlake.llm.arrays import (
    concat_bytes,
    parent_indices,
    chunk_text_batches,
    text_slices,
)
from chatlake.llm.ftrl import (
    SPARSE_SCHEMA,
    SparseRows,
    fit_ftrl,
    fit_temperature,
    softmax,
)
from chatlake.llm.sampling import collect_sample, sample_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_NGRAM_HASH_BASE = np.uint32(0x9E3779B1)
_CALIBRATE_EVERY = 5
# Cap the prior so it breaks near ties without outweighing clear evidence for a very rare language.
_MAX_PRIOR_ODDS = 8
_BLANK_NON_LETTERS = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``weights`` has one column per language and one row for each of the ``features`` retained by L1 regularization.
    Training uses an equal quota per language; ``log_prior`` corrects for each language's share of the corpus.
    """

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    log_prior: np.ndarray
    temperature: float

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the calibrated logits for TF-IDF rows."""
        feature_to_row = np.full(_NUM_FEATURES, len(self.features), np.int32)
        feature_to_row[self.features] = np.arange(len(self.features))
        weights = np.pad(self.weights, [(0, 1), (0, 0)])
        return (
            rows._replace(features=feature_to_row[rows.features]).times(weights)
            + self.log_prior
        ) / self.temperature

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages and has_letter.any():
            probs = softmax(self.logits(_tf_idf(texts.filter(has_letter), self.idf)))
            labels[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [predicted_languages, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    max_rows: int = 6000,
    l1: float = 0.05,
    l2: float = 0.01,
    epochs: int = 4,
) -> LanguageModel:
    """Train a language classifier using only the ``text`` and ``lang`` columns.

    Document frequencies are computed over all labelled rows. The classifier is trained on at most
    ``max_rows`` distinct, untruncated texts, with an equal quota per language; every fifth one is held
    out for temperature calibration. Rows with no label or no letters are ignored, and if no rows remain
    the model has no languages. Raises ``ValueError`` for more than :data:`MAX_LANGUAGES` languages.
    """
    labelled_df = (
        docs.select("text", col("lang").cast("string"))
        .dropna()
        .filter(col("text").rlike(_LETTER))
    )
    doc_counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model has at most {MAX_LANGUAGES} languages")
    if not doc_counts:
        return LanguageModel(
            [],
            np.ones(_NUM_FEATURES, np.float32),
            np.empty(0, int),
            np.empty((0, 0)),
            np.empty(0),
            1.0,
        )
    languages = sorted(doc_counts)
    idf = _compute_idf(labelled_df, sum(doc_counts.values()))

    sampled_df = sample_texts(
        labelled_df, max(max_rows // len(languages), 1), by="lang"
    )
    schema = f"draw bigint, lang string, {SPARSE_SCHEMA}"
    sample = collect_sample(sampled_df.mapInArrow(partial(_featurize, idf=idf), schema))
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]
        ] = True

    train_rows = SparseRows.from_arrow(sample.filter(~is_holdout))
    seen = np.bincount(train_rows.features, minlength=_NUM_FEATURES) > 0
    train_rows = train_rows._replace(
        features=(np.cumsum(seen, dtype=np.int32) - 1)[train_rows.features]
    )
    weights = fit_ftrl(
        train_rows,
        np.eye(len(languages))[labels[~is_holdout]],
        seen.sum(),
        2.0,
        l1,
        l2,
        epochs,
    )
    nonzero = weights.any(axis=1)
    docs_per_sample = [doc_counts[language] for language in languages] / np.bincount(
        labels
    )
    log_prior = np.log(
        np.maximum(docs_per_sample / docs_per_sample.max(), 1 / _MAX_PRIOR_ODDS)
    )
    make_model = partial(
        LanguageModel,
        languages,
        idf,
        np.flatnonzero(seen)[nonzero],
        np.float32(weights[nonzero]),
        log_prior,
    )
    return make_model(
        fit_temperature(
            make_model(1.0).logits(SparseRows.from_arrow(sample.filter(is_holdout))),
            labels[is_holdout],
        )
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its probability.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties are broken by language name. Rows are scored independently without a shuffle, so
    duplicates are preserved and empty input gives empty output. Existing ``lang_pred`` and ``score``
    columns are overwritten; other columns pass through.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(texts[chunk]) for chunk in text_slices(texts)]
        )

    prediction = arrow_udf(predict, "lang_pred string, score double")("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _ngram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams in each text, after lowercasing it and delimiting and padding its words with one space."""
    data, offsets = concat_bytes(pc.utf8_lower(texts))
    data = data.translate(_BLANK_NON_LETTERS)
    normalized = [
        b" ".join([b"", *data[start:stop].split(), b""]).decode()
        for start, stop in zip(offsets, offsets[1:])
    ]
    code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    prefixes = np.repeat(row_prefixes[:-1], [len(text) for text in normalized])

    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[shift:]) * _NGRAM_HASH_BASE
        keys.append(
            (prefixes[shift:] | hashes >> (32 - _FEATURE_BITS))[
                prefixes[shift:] == prefixes[: len(hashes)]
            ]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return SparseRows(
        keys & (_NUM_FEATURES - 1), counts, np.diff(np.searchsorted(keys, row_prefixes))
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF rows with sublinear (logarithmic) term frequencies."""
    rows = _ngram_counts(texts)
    values = (1 + np.log(rows.values)) * idf[rows.features]
    row_indices = parent_indices(rows.lengths)
    return rows._replace(
        values=values / np.sqrt(np.bincount(row_indices, values**2))[row_indices]
    )


def _compute_idf(labelled_df: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for batch in chunk_text_batches(batches):
            doc_freqs += np.bincount(
                _ngram_counts(batch["text"]).features, minlength=_NUM_FEATURES
            )
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_freqs),
                "documents": doc_freqs[doc_freqs > 0],
            }
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, documents bigint"
    )
    features, counts = (
        partial_counts_df.groupBy("feature").sum("documents").toArrow().columns
    )
    doc_freqs = np.bincount(features.to_numpy(), counts.to_numpy(), _NUM_FEATURES)
    return (np.log((1 + num_docs) / (1 + doc_freqs)) + 1).astype(np.float32)


def _featurize(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches):
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "lang": batch["lang"],
                **_tf_idf(batch["text"], idf).to_arrow(),
            }
        )
