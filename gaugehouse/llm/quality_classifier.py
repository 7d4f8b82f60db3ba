"""Quality scoring using regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a Gaussian over transformed statistics. As in Friedman, "Regularized
discriminant analysis" (JASA 1989), its covariance is shrunk towards the pooled covariance and then
towards a diagonal. Spark sums the moments of all labelled rows; only those sums are collected.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gaugehouse.llm.arrays import matrix_to_lists, segment_sums
from gaugehouse.llm.corpus import get_valid_labels
from gaugehouse.llm.statistics import compute_text_counts
from gaugehouse.llm.tasks import Batches, map_batches, apply_text_udf, ship_library
from gaugehouse.llm.text import CharClass, char_classes, to_code_points
from gaugehouse.runtime import materialize

FEATURES = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "stops",
    "markup_symbols",
    "reused_words",
    "doubled_words",
    "repeated_windows",
    "duplicate_lines",
)
# Pseudocounts of plain five-letter words, added to every text to smooth very short ones.
_PADDING_WORDS, _PADDING_CHARS = 10, 50
_MIN_VARIANCE = 1e-3


class Gaussian(NamedTuple):
    """A class-conditional Gaussian. ``whitening`` is its covariance's inverse Cholesky factor."""

    log_prior: float
    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QuadraticDiscriminant:
    poor: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return (1 + np.tanh(log_odds / 2)) / 2


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels (doc_id, label)`` and return each document's ``doc_id`` and ``score``.

    The score is the probability of label 1 and depends only on the text, which is read once. Null
    and empty texts are scored like very short ones. If either class has no labelled documents,
    all rows get the smoothed prior of label 1.
    """
    features_df = materialize(extract_document_features(docs))
    return apply_discriminant(features_df, fit_discriminant(features_df, labels))


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and a ``features`` array in ``FEATURES`` order."""
    features = apply_text_udf(
        docs,
        lambda texts: matrix_to_lists(extract_text_features(texts)),
        "array<float>",
    )
    return docs.select("doc_id", features.alias("features"))


def fit_discriminant(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.05,
) -> QuadraticDiscriminant:
    """Fit both classes. ``pooling`` weights the pooled covariance and ``shrinkage`` the diagonal."""
    training_df = features_df.join(get_valid_labels(labels), "doc_id").select(
        "label", "features"
    )
    partial_moments = map_batches(training_df, _sum_moments, "cell long, total double")
    moments = np.zeros((2, len(FEATURES) + 1, len(FEATURES) + 1))
    for flat_index, total in (
        partial_moments.groupBy("cell").agg(F.sum("total")).collect()
    ):
        moments.flat[flat_index] = total
    return fit_discriminant_from_moments(moments, pooling, shrinkage)


def apply_discriminant(
    features_df: DataFrame, model: QuadraticDiscriminant
) -> DataFrame:
    ship_library(features_df.sparkSession)

    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(model.probability(_to_feature_matrix(features)))

    return features_df.select(
        "doc_id", arrow_udf(score_batch, "double")("features").alias("score")
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute log-scaled sizes and ratios with a variance-stabilising arcsine square root transform."""
    counts, words = compute_text_counts(texts)
    code_points = to_code_points(texts)
    classes = char_classes().take(code_points.values)
    n_words = counts["n_words"] + _PADDING_WORDS
    n_chars = counts["word_chars"] + _PADDING_CHARS

    def arcsine_ratio(total: np.ndarray, count: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / total))

    def char_ratio(char_class: CharClass) -> np.ndarray:
        return arcsine_ratio(
            n_chars, segment_sums(classes == char_class.value, code_points.offsets)
        )

    word_ratio = partial(arcsine_ratio, n_words)
    equals_next_word = (words.values == np.roll(words.values, -1)) & (
        words.remaining > 1
    )
    features = {
        "words": np.log(n_words),
        "word_length": np.log(n_chars / n_words),
        "capitals": char_ratio(CharClass.CAPITAL),
        "digits": char_ratio(CharClass.DIGIT),
        "symbols": char_ratio(CharClass.SYMBOL),
        "stops": char_ratio(CharClass.STOP),
        "markup_symbols": arcsine_ratio(n_chars, counts["n_symbols"]),
        "reused_words": word_ratio(words.lengths - words.distinct().lengths),
        "doubled_words": word_ratio(segment_sums(equals_next_word, words.offsets)),
        "repeated_windows": word_ratio(counts["n_repeat_words"]),
        "duplicate_lines": word_ratio(counts["n_dup_lines"]),
    }
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)


def fit_discriminant_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QuadraticDiscriminant:
    """Fit from ``moments[label]``, each class's summed outer products of ``(1, *features)``."""
    class_counts = moments[:, 0, 0]
    log_priors = np.log((class_counts + 1) / (class_counts.sum() + 2))
    if not class_counts.all():
        zero_mean = np.zeros(len(FEATURES))
        identity = np.eye(len(FEATURES))
        return QuadraticDiscriminant(
            *(Gaussian(prior, zero_mean, identity) for prior in log_priors)
        )

    def scatter_matrix(sums: np.ndarray) -> np.ndarray:
        return sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / sums[0, 0]

    pooled_covariance = sum(map(scatter_matrix, moments)) / class_counts.sum()
    variances = (
        np.diag(scatter_matrix(moments.sum(axis=0))) / class_counts.sum()
        + _MIN_VARIANCE
    )
    gaussians = []
    for log_prior, count, sums in zip(log_priors, class_counts, moments):
        covariance = (1 - pooling) * scatter_matrix(
            sums
        ) / count + pooling * pooled_covariance
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(variances)
        whitening = np.linalg.inv(np.linalg.cholesky(covariance))
        gaussians.append(Gaussian(log_prior, sums[0, 1:] / count, whitening))
    return QuadraticDiscriminant(*gaussians)


def _sum_moments(batches: Batches) -> Batches:
    moments = np.zeros((2, len(FEATURES) + 1, len(FEATURES) + 1))
    for batch in batches:
        design_matrix = np.insert(_to_feature_matrix(batch["features"]), 0, 1.0, axis=1)
        for label in (0, 1):
            class_rows = design_matrix[batch["label"].to_numpy() == label]
            moments[label] += class_rows.T @ class_rows
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES)).astype(np.float64)
