"""PII detection and masking using weak supervision.

The method follows Ratner et al., "Data programming" (NeurIPS 2016). Regex, gazetteer and context
labelers vote on candidate spans. Spark counts each combination of evidence across the corpus; the
number of combinations is bounded regardless of corpus size. Expectation-maximisation uses those
counts to estimate each labeler's reliability per PII type, and the resulting soft labels train a
logistic regression classifier that scores every span.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from gaugehouse.llm.pii_candidates import PII_TYPES, LABELERS, Evidence, find_candidates
from gaugehouse.llm.tasks import (
    Batches,
    map_batches,
    apply_text_udf,
    slice_text_batches,
    sanitized_text,
)

BASE_PII_TYPES = tuple(pii_type.name for pii_type in PII_TYPES if pii_type.base)
SPANS_TYPE = "array<struct<kind string, start long, end long, confidence double>>"

_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {"kind": "string", "start": "int64", "end": "int64", "confidence": "float64"}
    )
)
# The prior is 16 correct votes out of 20. Reliability is clipped so no labeler is fully trusted.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_RELIABILITY_RANGE = (0.55, 0.95)
_EM_STEPS = 300
_FITTING_STEPS = 200
_WEIGHT_DECAY = 0.05


class PiiSpan(NamedTuple):
    kind: str
    start: int
    end: int
    confidence: float


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression ``weights``, with ``reliabilities`` indexed by PII type and labeler."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def probability(self, evidence: Evidence) -> float:
        return float(
            _sigmoid(_build_features([evidence], self.reliabilities) @ self.weights)[0]
        )


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit on the labeler votes in ``docs``. A model fitted without any adds no extra spans."""
    schema = ", ".join(f"{name} long" for name in (*Evidence._fields, "count"))
    partial_counts = map_batches(docs.select(sanitized_text()), _count_evidence, schema)
    totals = partial_counts.groupBy(*Evidence._fields).agg(F.sum("count")).collect()
    return fit_classifier_from_counts(
        {Evidence(*row[:-1]): row[-1] for row in sorted(totals)}
    )


def detect_pii(
    docs: DataFrame, model: SpanClassifier, threshold: float = 0.6
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, sorted by start and then in ``PII_TYPES`` order.

    Offsets are in code points, with an exclusive end. Well-formed spans of ``BASE_PII_TYPES`` are
    always reported and may overlap. Any other span needs a confidence of at least ``threshold``,
    and is dropped if earlier types already cover it. Null or empty text has no spans.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        find_spans = partial(
            spans_in, probability=cache(model.probability), threshold=threshold
        )
        return pa.array(map(find_spans, texts.to_pylist()), _ARROW_SPANS_TYPE)

    return docs.select(
        "doc_id", apply_text_udf(docs, detect_batch, SPANS_TYPE).alias("spans")
    )


def mask_pii(
    docs: DataFrame, model: SpanClassifier, threshold: float = 0.6
) -> DataFrame:
    """Replace every PII span in ``docs`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged under the first one's tag. Null texts and other columns are unchanged.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        find_spans = partial(
            spans_in, probability=cache(model.probability), threshold=threshold
        )
        detections = ((text, find_spans(text)) for text in texts.to_pylist())
        masked_texts = [
            _mask_spans(text, spans) if spans else None for text, spans in detections
        ]
        return pa.array(masked_texts, pa.string())

    return docs.withColumn(
        "text", coalesce(apply_text_udf(docs, mask_batch, "string"), "text")
    )


def spans_in(
    text: str, probability: Callable[[Evidence], float], threshold: float
) -> list[PiiSpan]:
    spans, covered = [], bytearray(len(text))
    for (start, end), evidence in find_candidates(text):
        pii_type = PII_TYPES[evidence.kind]
        confidence = probability(evidence)
        if pii_type.base or (confidence >= threshold and 0 in covered[start:end]):
            spans.append(PiiSpan(pii_type.name, start, end, confidence))
            covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span.start)


def fit_classifier_from_counts(counts: Mapping[Evidence, int]) -> SpanClassifier:
    """Estimate the labelers' reliabilities, then fit the classifier to their soft labels."""
    evidence = list(counts)
    frequency = np.array(list(counts.values()), float)
    type_one_hot, votes, _ = _unpack_evidence(evidence)
    n_votes = np.abs(votes) * frequency[:, None]
    reliabilities = np.full(
        (len(PII_TYPES), len(LABELERS)), _PRIOR_RIGHT / _PRIOR_VOTES
    )
    for _ in range(_EM_STEPS):
        soft_labels = _sigmoid(
            _weight_votes(type_one_hot, votes, reliabilities).sum(axis=1)
        )
        n_correct = n_votes * np.where(
            votes > 0, soft_labels[:, None], 1 - soft_labels[:, None]
        )
        estimate = (type_one_hot.T @ n_correct + _PRIOR_RIGHT) / (
            type_one_hot.T @ n_votes + _PRIOR_VOTES
        )
        reliabilities = np.clip(estimate, *_RELIABILITY_RANGE)

    # Log-scale the counts so that boilerplate does not outweigh rare PII types. Spans with no votes
    # get zero weight; the classifier generalises to them from similar spans.
    sample_weights = np.log1p(frequency) * votes.any(axis=1)
    weights = _fit_logistic(
        _build_features(evidence, reliabilities), soft_labels, sample_weights
    )
    return SpanClassifier(reliabilities, weights)


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression by Newton's method, using a Hessian bound to prevent overshooting."""
    weights = np.zeros(features.shape[1])
    hessian_bound = features.T @ (
        features * sample_weights[:, None]
    ) / 4 + _WEIGHT_DECAY * np.eye(len(weights))
    for _ in range(_FITTING_STEPS):
        errors = sample_weights * (_sigmoid(features @ weights) - targets)
        weights -= np.linalg.solve(
            hessian_bound, features.T @ errors + _WEIGHT_DECAY * weights
        )
    return weights


def _count_evidence(batches: Batches) -> Batches:
    counts = Counter()
    for batch in slice_text_batches(batches):
        for text in batch["text"].to_pylist():
            counts.update(evidence for _, evidence in find_candidates(text))
    if counts:
        columns = np.array(
            [(*evidence, count) for evidence, count in counts.items()], np.int64
        ).T
        yield pa.record_batch(list(columns), names=[*Evidence._fields, "count"])


def _unpack_evidence(
    evidence: list[Evidence],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one-hot PII type, vote and span feature matrices, with one row per candidate."""
    fields = np.array(evidence, int).reshape(-1, len(Evidence._fields))
    type_indices, votes, span_features = np.split(
        fields, [1, 1 + len(LABELERS)], axis=1
    )
    return (type_indices == np.arange(len(PII_TYPES))).astype(int), votes, span_features


def _weight_votes(
    type_one_hot: np.ndarray, votes: np.ndarray, reliabilities: np.ndarray
) -> np.ndarray:
    return votes * (type_one_hot @ np.log(reliabilities / (1 - reliabilities)))


def _build_features(evidence: list[Evidence], reliabilities: np.ndarray) -> np.ndarray:
    type_one_hot, votes, span_features = _unpack_evidence(evidence)
    return np.hstack(
        [_weight_votes(type_one_hot, votes, reliabilities), type_one_hot, span_features]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _mask_spans(text: str, spans: Iterable[PiiSpan]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
