"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian over the transformed statistics. Its covariance is shrunk towards the
pooled covariance, and then towards a spherical one (Friedman, "Regularized discriminant analysis",
1989). Spark aggregates the moments over all labelled rows, without sampling.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.frames import deduplicate_labels
from millrace.llm.words import CAPITALS, DIGITS, NON_WHITESPACE, TextBytes, Words

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "punctuation",
    "exclamations",
    "symbols",
    "one_byte_words",
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
)

_PUNCTUATION = b".,;:'\"()-"
_EXCLAMATIONS = b"!?"
_SYMBOLS = string.punctuation.encode().translate(None, _PUNCTUATION + _EXCLAMATIONS)
# Smoothing terms added to each ratio's denominator, so very short texts do not get extreme values.
_PADDING_WORDS, _PADDING_BYTES = 5, 30


def statistics(text: Column | str = "text") -> Column:
    """Compute ``STATISTICS`` over the full text: log sizes, then arcsine square roots of ratios.

    Both transforms bring skewed values closer to a Gaussian. Null text is treated as empty.
    """

    def text_statistics(texts: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(STATISTICS)))
        for chunk in arrays.iter_text_slices(texts):
            matrix[chunk] = _compute_statistics(TextBytes.of(texts[chunk]))
        return arrays.listed_rows(matrix)

    return F.arrow_udf(text_statistics, "array<double>")(text)


class Gaussian:
    """A weighted multivariate normal density with a precomputed inverse Cholesky factor."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray, weight: float):
        factor = np.linalg.cholesky(covariance)
        self._mean = mean
        self._whitening = np.linalg.inv(factor).T
        self._offset = np.log(weight) - np.log(np.diag(factor)).sum()

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the weighted log density, up to a constant that depends only on the dimension."""
        squared_mahalanobis = np.square((points - self._mean) @ self._whitening).sum(
            axis=1
        )
        return self._offset - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier that uses only full-text statistics, so identical texts score the same."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        labels: DataFrame,
        pooling: float = 0.1,
        sphering: float = 0.05,
    ) -> QualityModel:
        """Train on the (``doc_id``, ``statistics``) rows that are labelled 0 or 1 in ``labels``.

        Other label values and columns are ignored. If an ID has several labels, the largest is
        used. Feature rows are not deduplicated. If a class has no examples, every text scores the
        smoothed fraction of good examples, which is 0.5 when there are no examples at all.
        """
        if not (0 <= pooling <= 1 and 0 < sphering <= 1):
            raise ValueError(
                "pooling must lie from 0 to 1, and sphering above 0 and up to 1"
            )
        valid_labels = deduplicate_labels(labels.filter("label IN (0, 1)"))
        moment_sums = (
            features_df.select("doc_id", "statistics")
            .join(valid_labels, "doc_id")
            .mapInArrow(_compute_moments, "cell bigint, moment double")
            .groupBy("cell")
            .sum("moment")
        )
        moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
        for cell, moment in moment_sums.collect():
            moments.flat[cell] = moment
        return cls(*_fit_class_densities(moments, pooling, sphering))

    def score(self, features: Column | str = "statistics") -> Column:
        """Return the posterior probability that a text with these statistics is of good quality."""

        def quality(rows: pa.Array) -> pa.Array:
            points = arrays.to_matrix(rows, len(STATISTICS))
            log_odds = self.good.log_density(points) - self.poor.log_density(points)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return F.arrow_udf(quality, "double")(features)

    def good_documents(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns and duplicates."""
        return documents.filter(self.score(statistics()) >= threshold)


def _compute_statistics(texts: TextBytes) -> np.ndarray:
    words = Words(texts, NON_WHITESPACE)
    _, word_bounds, occurrences = arrays.row_value_counts(words.hashes, words.bounds)
    trigrams, trigram_bounds = words.shingles(3)
    _, distinct_trigram_bounds, _ = arrays.row_value_counts(trigrams, trigram_bounds)
    repeats_previous = np.zeros(len(words.hashes) + 1, bool)
    repeats_previous[1:-1] = words.hashes[1:] == words.hashes[:-1]
    repeats_previous[words.bounds] = False

    n_words = words.counts + _PADDING_WORDS
    n_bytes = texts.lengths + _PADDING_BYTES
    sizes = [n_words, n_bytes / n_words, n_words / (texts.count(b"\n") + 1)]
    byte_counts = list(
        map(texts.count, (CAPITALS, DIGITS, _PUNCTUATION, _EXCLAMATIONS, _SYMBOLS))
    )
    word_counts = [
        arrays.row_sums(words.lengths == 1, words.bounds),
        words.counts - np.diff(word_bounds),
        np.maximum(arrays.row_maxima(occurrences, word_bounds) - 1, 0),
        arrays.row_sums(repeats_previous, words.bounds),
        np.diff(trigram_bounds) - np.diff(distinct_trigram_bounds),
    ]
    ratios = np.vstack([byte_counts / n_bytes, word_counts / n_words])
    return np.vstack([np.log(sizes), np.arcsin(np.sqrt(ratios))]).T


def _compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate each class's Gram matrix of the statistics, with a constant 1 prepended."""
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        points = np.insert(
            arrays.to_matrix(batch["statistics"], len(STATISTICS)), 0, 1, axis=1
        )
        for label in (0, 1):
            class_points = points[batch["label"].to_numpy() == label]
            moments[label] += class_points.T @ class_points
    yield pa.record_batch({"cell": np.arange(moments.size), "moment": moments.ravel()})


def _fit_class_densities(
    moments: np.ndarray, pooling: float, sphering: float
) -> list[Gaussian]:
    counts = moments[:, 0, 0]
    n_features = len(STATISTICS)
    if not counts.all():
        return [
            Gaussian(np.zeros(n_features), np.eye(n_features), count + 1)
            for count in counts
        ]

    def compute_mean_and_covariance(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = gram[0, 1:] / gram[0, 0]
        return mean, gram[1:, 1:] / gram[0, 0] - np.outer(mean, mean)

    means, covariances = zip(*map(compute_mean_and_covariance, moments), strict=True)
    pooled = np.average(covariances, axis=0, weights=counts)
    # The shrinkage target is spherical in standardised units. Constant features get a variance floor.
    variances = np.maximum(
        np.diag(compute_mean_and_covariance(moments.sum(axis=0))[1]), 1e-3
    )
    densities = []
    for mean, covariance, count in zip(means, covariances, counts, strict=True):
        blended = (1 - pooling) * covariance + pooling * pooled
        regularised = (1 - sphering) * blended + sphering * np.diag(variances)
        densities.append(Gaussian(mean, regularised, count + 1))
    return densities
