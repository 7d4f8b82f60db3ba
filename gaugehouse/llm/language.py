"""Language identification that models each document as a mixture of languages.

Each language is a distribution over hashed character n-grams, counted across all training
documents. A document is split into short segments, each assumed to be monolingual, and
expectation-maximisation estimates the language shares. Languages are then added in descending order
of share while the log-likelihood gain exceeds a penalty, similar to Lui, Lau and Baldwin,
"Automatic detection and language identification of multilingual documents" (TACL 2014).
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugehouse.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    segment_positions,
    segment_sums,
)
from gaugehouse.llm.tasks import (
    Batches,
    as_struct,
    map_batches,
    apply_text_udf,
    slice_text_batches,
    sanitized_text,
)
from gaugehouse.llm.text import CharClass, char_classes, char_folding, to_code_points

UNDETERMINED_LANGUAGE = "und"
SEGMENT_NGRAMS = 48

_RESULT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang string, share double>>"
)
_BUCKET_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EM_STEPS = 8
# Weight of the all-language average when smoothing each language's n-gram distribution.
_SMOOTHING = 0.01
# Cap on a segment's log-likelihood ratio between the best language and any other, in nats.
_MAX_LOG_LIKELIHOOD_RATIO = 12.0


@dataclass(frozen=True)
class LanguageModel:
    """N-gram model with ``log_probabilities`` of shape (languages, n-gram buckets)."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit an n-gram model on the rows that have a non-null ``lang`` and at least one letter.

    The model uses 0.5 MB per language. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """
    labelled_docs = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitized_text()
    )
    languages = sorted(
        row.lang
        for row in labelled_docs.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")
    partial_counts = map_batches(
        labelled_docs, partial(_count_ngrams, languages), "cell long, count long"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
    return build_model_from_counts(languages, counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 15.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``mixture`` for each row.

    ``lang_pred`` is the dominant language and ``score`` is its share. ``mixture`` lists the
    selected languages by descending share; each additional language must improve the
    log-likelihood by ``penalty`` nats. Ties are broken by language name. If the text has no letters
    or the model has no languages, the result is ``und`` with score 0.
    """
    prediction = apply_text_udf(
        docs, partial(identify_texts, model, penalty), _RESULT_SCHEMA
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def build_model_from_counts(languages: list[str], counts: np.ndarray) -> LanguageModel:
    has_counts = counts.any(axis=1)
    frequencies = counts[has_counts] / counts[has_counts].sum(axis=1, keepdims=True)
    background = (frequencies.sum(axis=0) + 1 / counts.shape[1]) / (
        len(frequencies) + 1
    )
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING * background
    observed_languages = [
        lang for lang, is_observed in zip(languages, has_counts) if is_observed
    ]
    return LanguageModel(observed_languages, np.log(smoothed).astype(np.float32))


def hash_ngrams(texts: pa.Array) -> RaggedArray:
    """Return the hash buckets of each letter and of the trigram centred on it.

    Trigrams distinguish languages that share a script, while unigrams distinguish languages with
    thousands of characters. All non-word characters are normalised to the same character.
    """
    code_points = to_code_points(texts)
    chars = char_folding().take(code_points.values)
    prev_chars = np.insert(chars, 0, 0)
    next_chars = np.append(chars, np.uint16(0))
    prev_chars[code_points.offsets] = next_chars[code_points.offsets] = 0
    positions = np.flatnonzero(
        char_classes().take(code_points.values) >= CharClass.LETTER.value
    )

    unigrams = trigrams = chars[positions] * _HASH_MULTIPLIER
    for neighbours in (prev_chars[positions], next_chars[positions + 1]):
        trigrams = (trigrams + neighbours) * _HASH_MULTIPLIER
    buckets = np.column_stack([unigrams, trigrams]).ravel() >> (32 - _BUCKET_BITS)
    return RaggedArray(buckets, 2 * np.searchsorted(positions, code_points.offsets))


def identify_texts(model: LanguageModel, penalty: float, texts: pa.Array) -> pa.Array:
    ngrams = hash_ngrams(texts)
    # The last column represents the undetermined language.
    shares = np.zeros((len(texts), len(model.languages) + 1))
    is_identifiable = (ngrams.lengths > 0) & bool(model.languages)
    if is_identifiable.any():
        likelihoods, offsets = _compute_segment_likelihoods(
            model, ngrams.keep_rows(is_identifiable)
        )
        shares[is_identifiable, :-1] = _select_mixture(likelihoods, offsets, penalty).T

    labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    is_selected = sorted_shares > 0
    components = as_struct(
        lang=labels.take(order[is_selected]), share=sorted_shares[is_selected]
    )
    return as_struct(
        lang_pred=labels.take(
            np.where(is_identifiable, order[:, 0], len(model.languages))
        ),
        score=sorted_shares[:, 0],
        mixture=pa.ListArray.from_arrays(
            lengths_to_offsets(is_selected.sum(axis=1)).astype(np.int32), components
        ),
    )


def _count_ngrams(languages: list[str], batches: Batches) -> Batches:
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for batch in slice_text_batches(batches):
        ngrams = hash_ngrams(batch["text"])
        lang_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        for lang_index in np.unique(lang_indices).tolist():
            lang_values = ngrams.keep_rows(lang_indices == lang_index).values
            counts[lang_index] += np.bincount(lang_values, minlength=1 << _BUCKET_BITS)
    for lang_index, lang_values in counts.items():
        buckets = np.flatnonzero(lang_values)
        yield pa.record_batch(
            {
                "cell": (lang_index << _BUCKET_BITS) + buckets,
                "count": lang_values[buckets],
            }
        )


def _compute_segment_likelihoods(
    model: LanguageModel, ngrams: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return likelihoods by language and segment, and each text's segment offset.

    Likelihoods are relative to each segment's most likely language.
    """
    n_segments = -(-ngrams.lengths // SEGMENT_NGRAMS)
    starts = np.repeat(
        ngrams.offsets[:-1], n_segments
    ) + SEGMENT_NGRAMS * segment_positions(n_segments)
    buckets = ngrams.values.astype(np.intp)
    log_likelihoods = np.array(
        [np.add.reduceat(row.take(buckets), starts) for row in model.log_probabilities]
    )
    log_ratios = np.maximum(
        log_likelihoods - log_likelihoods.max(axis=0), -_MAX_LOG_LIKELIHOOD_RATIO
    )
    return np.exp(log_ratios, dtype=np.float64), lengths_to_offsets(n_segments)


def _select_mixture(
    likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return shares by language and text for the mixture with the best penalised log-likelihood."""
    n_segments = np.diff(offsets)
    all_shares, upper_bound = _estimate_shares(likelihoods, offsets)
    ranking = np.argsort(-all_shares, axis=0, kind="stable")
    best_shares = np.zeros_like(all_shares)
    best_scores = np.full(len(n_segments), -np.inf)
    for n_langs in range(1, len(likelihoods) + 1):
        # Skip texts where even the all-language log-likelihood cannot offset the larger penalty.
        can_improve = upper_bound - n_langs * penalty > best_scores
        if not can_improve.any():
            break
        text_indices = np.flatnonzero(can_improve)
        top_langs = ranking[:n_langs, can_improve]
        subset_likelihoods = likelihoods[:, np.repeat(can_improve, n_segments)]
        subset_likelihoods = np.take_along_axis(
            subset_likelihoods,
            np.repeat(top_langs, n_segments[text_indices], axis=1),
            axis=0,
        )
        shares, log_likelihoods = _estimate_shares(
            subset_likelihoods, lengths_to_offsets(n_segments[text_indices])
        )
        improved = log_likelihoods - n_langs * penalty > best_scores[text_indices]
        best_shares[:, text_indices[improved]] = 0
        best_shares[top_langs[:, improved], text_indices[improved]] = shares[
            :, improved
        ]
        best_scores[text_indices[improved]] = (
            log_likelihoods[improved] - n_langs * penalty
        )
    return best_shares


def _estimate_shares(
    likelihoods: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each text's shares and log-likelihood with vectorised expectation-maximisation."""
    n_segments = np.diff(offsets)
    joint = likelihoods / len(likelihoods)
    for _ in range(_EM_STEPS if len(likelihoods) > 1 else 1):
        shares = (
            segment_sums(joint / joint.sum(axis=0), offsets, np.float64) / n_segments
        )
        joint = likelihoods * np.repeat(shares, n_segments, axis=1)
    return shares, segment_sums(np.log(joint.sum(axis=0)), offsets, np.float64)
