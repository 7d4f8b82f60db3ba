"""Toxicity scoring with a factorization machine over hashed terms.

In the model of Rendle, "Factorization machines" (ICDM 2010), every term has a weight and a latent
vector, and each pair of terms in a text contributes the dot product of their vectors. Unlike a
linear model, it can therefore learn that individually harmless words are toxic in combination.

Terms are hashes of lowercase words and their prefixes, so inflected forms of a word share
features. Spark counts terms by label and selects the predictive ones. The model is fitted on a
bounded sample of the labelled documents, and then scores every text in full.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, greatest, lit, log, xxhash64

from gaugehouse.llm.arrays import (
    RaggedArray,
    binary_to_matrix,
    hash_spans,
    matrix_to_binary,
)
from gaugehouse.llm.corpus import get_valid_labels
from gaugehouse.llm.tasks import (
    Batches,
    map_batches,
    apply_text_udf,
    slice_text_batches,
    sanitized_text,
)
from gaugehouse.llm.text import lowercase_and_tokenize
from gaugehouse.runtime import materialize

STEM_LENGTHS = (4, 5, 6, 7)
_BATCH_ROWS = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_rows * max_terms`` bytes of term counts are collected.

    A term is selected if it is more frequent in toxic documents and its G-statistic is at least
    ``evidence``. To handle small label sets, the threshold is capped at half the top G-statistic.
    """

    max_rows: int = 20_000
    max_terms: int = 1024
    evidence: float = 15.0
    rank: int = 8
    steps: int = 600
    learning_rate: float = 0.1
    weight_decay: float = 0.1
    factor_decay: float = 0.5
    seed: int = 0


class FactorizationMachine(NamedTuple):
    """Model parameters. ``scales`` weights each term's log count by its toxic-to-clean log ratio."""

    terms: np.ndarray
    scales: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def inputs(self, counts: np.ndarray) -> np.ndarray:
        return np.log1p(counts, dtype=np.float32) * self.scales

    def probability(self, features: np.ndarray) -> np.ndarray:
        squared_norms = np.square(self.factors).sum(axis=1)
        interactions = (
            np.square(features @ self.factors).sum(axis=1)
            - np.square(features) @ squared_norms
        )
        return (
            1 + np.tanh((self.bias + features @ self.weights + interactions / 2) / 2)
        ) / 2


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train on ``labels (doc_id, label)``, downsampling to ``max_rows`` by a hash of the id.

    Unless both classes are present, no terms are selected and the model predicts the smoothed prior.
    """
    sampled_labels = get_valid_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id", lit(config.seed))).limit(
        config.max_rows
    )
    labelled_df = docs.select("doc_id", sanitized_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    # Deduplicate so that a heavily repeated text does not make all of its words look predictive.
    sample = materialize(labelled_df.select("label", "text").distinct())

    class_counts = dict(sample.groupBy("label").count().collect())
    terms, scales = _select_predictive_terms(
        sample, class_counts.get(1, 0), class_counts.get(0, 0), config
    )
    counts = apply_text_udf(
        sample, lambda texts: matrix_to_binary(count_terms(terms, texts)), "binary"
    )
    train_table = (
        sample.select("label", counts.alias("counts")).limit(config.max_rows).toArrow()
    )
    train_table = train_table.sort_by([("label", "ascending"), ("counts", "ascending")])
    matrix = binary_to_matrix(
        train_table["counts"].combine_chunks(), np.uint8, len(terms)
    )
    return fit_factorization_machine(
        terms, scales, matrix, train_table["label"].to_numpy(), config
    )


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

    Text containing none of the model's terms, including null or empty text, is scored by the bias.
    """
    score = apply_text_udf(docs, partial(_score_texts, machine), "double")
    return docs.select("doc_id", score.alias("score"))


def hash_terms(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield the word hashes of the texts, then their prefix hashes for each stem length."""
    (chars, _), words = lowercase_and_tokenize(texts)
    yield words.hashes(chars)
    for length in STEM_LENGTHS:
        long_enough = words.ends - words.starts >= length
        starts, offsets = RaggedArray(words.starts, words.offsets).keep_values(
            long_enough
        )
        yield RaggedArray(~hash_spans(chars, starts, starts + length), offsets)


def count_terms(terms: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return the document-term count matrix, with counts capped at 255."""
    counts = np.zeros((len(texts), len(terms)), np.int32)
    for hashes, offsets in hash_terms(texts):
        term_indices = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
        matches = RaggedArray(term_indices, offsets).keep_values(term_indices >= 0)
        np.add.at(counts, (matches.owners, matches.values), 1)
    return np.minimum(counts, 255).astype(np.uint8)


def fit_factorization_machine(
    terms: np.ndarray,
    scales: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Minimise the L2-regularised logistic loss with Adam, decaying the learning rate to zero."""
    rng = np.random.default_rng(config.seed)
    n_toxic = labels.sum()
    parameters = (
        # Smoothing favours the clean class, so a lack of labels never yields a toxic prediction.
        np.log([(n_toxic + 1) / (len(labels) - n_toxic + 2)]),
        np.zeros(len(terms), np.float32),
        rng.normal(0, 0.1, (len(terms), config.rank)).astype(np.float32),
    )
    machine = FactorizationMachine(terms, scales, *parameters)
    decays = (0, config.weight_decay, config.factor_decay)
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    for step in range(config.steps if counts.size else 0):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        gradients = _compute_gradients(
            machine, machine.inputs(counts[batch_indices]), labels[batch_indices]
        )
        learning_rate = config.learning_rate * (1 - step / config.steps)
        for param, gradient, decay, (first_moment, second_moment) in zip(
            parameters, gradients, decays, moments
        ):
            gradient = gradient + decay / len(labels) * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-4)
    return machine


def _compute_gradients(
    machine: FactorizationMachine, features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    errors = ((machine.probability(features) - labels) / len(labels)).astype(np.float32)
    all_pairs_grad = features.T @ (errors[:, None] * (features @ machine.factors))
    self_pairs_grad = (errors @ np.square(features))[:, None] * machine.factors
    return errors.sum(), errors @ features, all_pairs_grad - self_pairs_grad


def _score_texts(machine: FactorizationMachine, texts: pa.Array) -> pa.Array:
    return pa.array(
        machine.probability(machine.inputs(count_terms(machine.terms, texts)))
    )


def _select_predictive_terms(
    sample: DataFrame, n_toxic: int, n_clean: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most strongly associated with the toxic label, and their scales."""
    partial_counts = map_batches(
        sample, _count_document_frequencies, "term long, toxic long, clean long"
    )
    counts = (
        partial_counts.groupBy("term")
        .sum("toxic", "clean")
        .toDF("term", "toxic", "clean")
    )
    toxic, clean = col("toxic"), col("clean")
    alt_log_likelihood = _log_likelihood(toxic, clean) + _log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    null_log_likelihood = _log_likelihood(lit(n_toxic), lit(n_clean))
    prior = (n_toxic + 1) / (n_toxic + n_clean + 2)
    scored_df = counts.filter(toxic * n_clean > clean * n_toxic).select(
        "term",
        (2 * (alt_log_likelihood - null_log_likelihood)).alias("evidence"),
        log((toxic + prior) / (clean + 1 - prior) * (1 - prior) / prior).alias(
            "log_ratio"
        ),
    )
    top_terms = (
        scored_df.orderBy(desc("evidence"), "term").limit(config.max_terms).toArrow()
    )
    terms, g_statistics, log_ratios = (
        column.to_numpy() for column in top_terms.columns
    )
    is_predictive = g_statistics >= min(
        config.evidence, g_statistics.max(initial=0) / 2
    )
    scales = log_ratios[is_predictive] / log_ratios[is_predictive].max(initial=1e-9)
    return terms[is_predictive].view(np.uint64), scales.astype(np.float32)


def _log_likelihood(n_positive: Column, n_negative: Column) -> Column:
    """Return the Bernoulli log-likelihood of the label counts at their observed proportions."""

    def x_log_x(count: Column) -> Column:
        return count * log(greatest(count, lit(1)))

    return x_log_x(n_positive) + x_log_x(n_negative) - x_log_x(n_positive + n_negative)


def _count_document_frequencies(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        for terms in map(RaggedArray.distinct, hash_terms(batch["text"])):
            is_toxic = batch["label"].to_numpy()[terms.owners] == 1
            unique_terms, term_indices = np.unique(
                terms.values.view(np.int64), return_inverse=True
            )
            count = partial(np.bincount, minlength=len(unique_terms))
            toxic = count(term_indices[is_toxic])
            clean = count(term_indices[~is_toxic])
            yield pa.record_batch(
                {"term": unique_terms, "toxic": toxic, "clean": clean}
            )
