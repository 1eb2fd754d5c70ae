"""Text quality classification using Friedman's regularised discriminant analysis on document-level statistics."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    from_list_array,
    parent_indices,
    find_runs,
    sort_lists,
    segment_sums,
    to_list_array,
)
from tillhouse.llm.convnet import sigmoid
from tillhouse.llm.labelled import binarize_labels
from tillhouse.llm.rows import quoted_col
from tillhouse.llm.tasks import (
    Columns,
    make_arrow_udf,
    map_batches,
    repartition_if_small,
)
from tillhouse.llm.texts import Texts, WordSpans, make_byte_mask
from tillhouse.operators.joins import lookup
from tillhouse.operators.tables import project

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "distinct_words",
    "top_word",
    "doubled_words",
    "repeated_lines",
    "finished_lines",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
)
# Keeps the covariance matrix positive definite even when a feature has zero variance.
VARIANCE_FLOOR = 1e-4

_SENTENCE_ENDS = make_byte_mask(b'.!?"')
_BYTE_KINDS = np.stack(
    [
        make_byte_mask(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        make_byte_mask(b"0123456789"),
        make_byte_mask(b".,;:!?'\"()-"),
        make_byte_mask(b"#$%&*+/<=>@[\\]^_`{|}~"),
    ],
    axis=1,
)


def _count_word_repeats(words: WordSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct word count, maximum word frequency and number of consecutive duplicate words."""
    hashes = words.hashes()
    text_indices = parent_indices(words.counts)
    num_texts = len(words.counts)
    consecutive_repeats = words.counts - np.bincount(
        text_indices[find_runs(text_indices, hashes)[0]], minlength=num_texts
    )
    sort_lists(hashes, words.offsets)
    run_starts, run_lengths = find_runs(text_indices, hashes)
    max_frequency = np.zeros(num_texts, np.int64)
    np.maximum.at(max_frequency, text_indices[run_starts], run_lengths)
    return (
        np.bincount(text_indices[run_starts], minlength=num_texts),
        max_frequency,
        consecutive_repeats,
    )


def compute_text_statistics(column: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, transformed to be approximately normal.

    Counts and lengths are log-transformed. The other features are proportions and use the arcsine square root.
    """
    texts = Texts.of(column)
    words = texts.words()
    lines = texts.words(make_byte_mask(b"\r\n"))
    word_count = np.maximum(words.counts, 1)
    line_count = np.maximum(lines.counts, 1)
    byte_counts = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(texts.data, texts.offsets[1:-1])
        ]
    )
    sizes = [
        words.counts,
        segment_sums(words.lengths, words.offsets) / word_count,
        words.counts / line_count,
    ]
    proportions = [
        segment_sums(words.lengths <= 3, words.offsets) / word_count,
        *(count / word_count for count in _count_word_repeats(words)),
        (lines.counts - _count_word_repeats(lines)[0]) / line_count,
        segment_sums(
            _SENTENCE_ENDS[texts.data[lines.starts + lines.lengths - 1]], lines.offsets
        )
        / line_count,
        *(byte_counts @ _BYTE_KINDS).T / np.maximum(texts.lengths, 1),
    ]
    return np.concatenate([np.log1p(sizes), np.arcsin(np.sqrt(proportions))]).T


def with_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace the ``statistics`` array column. Null text is treated as empty."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return to_list_array(
            compute_text_statistics(texts).ravel(), np.full(len(texts), len(STATISTICS))
        )

    statistics_udf = make_arrow_udf(
        documents.sparkSession, compute_statistics, "array<double>"
    )
    return repartition_if_small(documents).withColumn(
        "statistics", statistics_udf(quoted_col(text_column))
    )


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return from_list_array(statistics)[0].reshape(len(statistics), -1)


def _class_moments(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Compute per-class moments. With a leading column of ones, the Gram matrix holds the count, sums and products."""
    features = np.pad(
        _to_matrix(batch["statistics"]), [(0, 0), (1, 0)], constant_values=1
    )
    labels = batch["label"].to_numpy()
    moments = np.array(
        [features[labels == label].T @ features[labels == label] for label in (0, 1)]
    )
    yield {"cell": np.arange(moments.size), "moment": moments.ravel()}


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. The Cholesky factor of its covariance is computed once, at fit time."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to an additive constant shared by all classes."""
        whitened = (features - self.mean).T.copy()
        for index, factors in enumerate(self.cholesky):
            whitened[index] -= (factors[:index, None] * whitened[:index]).sum(axis=0)
            whitened[index] /= factors[index]
        squared_mahalanobis = (whitened**2).sum(axis=0)
        return (
            self.log_prior
            - np.log(np.diag(self.cholesky)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        labels: DataFrame,
        pooling: float = 0.5,
        shrinkage: float = 0.01,
        id_column: str = "doc_id",
        label_column: str = "quality",
    ) -> "QualityModel":
        """Fit on all labelled rows from :func:`with_statistics`, collecting only aggregated moments to the driver.

        Null labels are ignored. If either class has no examples, every text scores the smoothed prior of ``good``.

        :param pooling: weight for shrinking each class covariance towards the pooled covariance.
        :param shrinkage: weight for then shrinking the result towards its diagonal.
        """
        train_df = project(
            features_df, id=quoted_col(id_column), statistics="statistics"
        )
        train_df = lookup(
            train_df,
            binarize_labels(labels, id_column, label_column),
            "id",
            "inner",
            unique=True,
        )
        moments_df = (
            map_batches(train_df.drop("id"), _class_moments, "cell int, moment double")
            .groupBy("cell")
            .sum("moment")
        )
        moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
        for cell, moment in moments_df.collect():
            moments.flat[cell] = moment
        return cls.from_moments(moments, pooling, shrinkage)

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        counts = moments[:, 0, 0]
        identity = np.eye(moments.shape[1] - 1)
        log_priors = np.log((counts + 1) / (counts.sum() + 2))
        if not counts.all():
            return cls(
                *(
                    Gaussian(log_prior, np.zeros(len(identity)), identity)
                    for log_prior in log_priors
                )
            )
        means = moments[:, 0, 1:] / counts[:, None]
        covariances = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        covariances = (1 - pooling) * covariances + pooling * np.average(
            covariances, axis=0, weights=counts
        )
        covariances = (
            covariances * (1 - shrinkage + shrinkage * identity)
            + VARIANCE_FLOOR * identity
        )
        return cls(*map(Gaussian, log_priors, means, np.linalg.cholesky(covariances)))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.good.log_density(features) - self.poor.log_density(features)
        )

    def score(self, features_df: DataFrame, output_column: str = "score") -> DataFrame:
        """Add the predicted probability of good quality to each row from :func:`with_statistics`."""

        def predict_quality(statistics: pa.Array) -> np.ndarray:
            return self.probabilities(_to_matrix(statistics))

        return features_df.withColumn(
            output_column,
            make_arrow_udf(features_df.sparkSession, predict_quality, "double")(
                "statistics"
            ),
        )
