"""Quality filtering based on a document's text and its host's failure rates.

Rule failures are counted per host (the ``source`` column). Each host's failure rates are shrunk
towards a beta prior fitted to all hosts, so a few bad documents do not get a small host rejected,
while a large host's rates are dominated by its own data. All documents from a rejected host are
dropped, including those that pass the rules.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    var_pop,
)

from gaugehouse.llm.statistics import text_counts
from gaugehouse.runtime import materialize

# Minimum and maximum prior strength, as an effective sample size in documents.
_PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    Every failure counts towards the host's failure rate; failing a ``decisive`` rule also drops
    the document. A value equal to its threshold passes.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_duplicate_lines_per_100_words: int = 3
    decisive: Sequence[str] = ("too_short", "repetitive")
    max_host_failure_rate: float = 0.5

    def failures(self, counts: Column) -> dict[str, Column]:
        def exceeds_threshold(metric: str, percent: int) -> Column:
            return 100 * counts[metric] > percent * counts["n_words"]

        conditions = {
            "too_short": counts["n_words"] < self.min_words,
            "repetitive": exceeds_threshold("n_repeat_words", self.max_repeat_percent),
            "symbol_heavy": exceeds_threshold(
                "n_symbols", self.max_symbols_per_100_words
            ),
            "duplicate_lines": exceeds_threshold(
                "n_dup_lines", self.max_duplicate_lines_per_100_words
            ),
        }
        return {**conditions, "any_rule": reduce(or_, conditions.values())}


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``kept`` and ``host_failure_rate`` per row.

    ``base_failed`` is true if a decisive rule fails, as it does for null or empty text. A row with
    a null source has no host failure rate and is evaluated on its text alone.
    """
    doc_stats = materialize(
        docs.select("doc_id", "source", text_counts(docs).alias("counts"))
    )
    flagged_docs = _with_quality_flags(doc_stats, rules)
    return flagged_docs.select(
        "doc_id", "counts.*", "base_failed", "kept", "host_failure_rate"
    )


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_documents`` keeps, preserving all columns.

    Text counts are computed twice, for the host aggregates and for the filter, to avoid
    materializing the text.
    """
    doc_stats = docs.select(
        struct("*").alias("row"), "source", text_counts(docs).alias("counts")
    )
    return _with_quality_flags(doc_stats, rules).filter("kept").select("row.*")


def evaluate_hosts(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``documents``, each rule's smoothed failure rate and ``rejected`` per ``source``."""
    return _compute_host_quality(
        docs.select("source", text_counts(docs).alias("counts")), rules
    )


def _with_quality_flags(doc_stats: DataFrame, rules: QualityRules) -> DataFrame:
    host_quality = _compute_host_quality(doc_stats, rules)
    # Materialize so Spark can broadcast a small host table, or otherwise split skewed partitions.
    hosts = materialize(
        host_quality.select(
            "source", "rejected", col("any_rule").alias("host_failure_rate")
        )
    )
    failures = rules.failures(col("counts"))
    base_failed = reduce(or_, (failures[name] for name in rules.decisive), lit(False))
    is_kept = ~base_failed & ~coalesce("rejected", lit(False))
    joined = doc_stats.join(hosts, "source", "left")
    return joined.withColumns({"base_failed": base_failed, "kept": is_kept})


def _compute_host_quality(doc_stats: DataFrame, rules: QualityRules) -> DataFrame:
    failures = rules.failures(col("counts"))
    doc_count = col("documents")
    failure_counts = [
        count_if(condition).alias(name) for name, condition in failures.items()
    ]
    by_host = doc_stats.filter("source IS NOT NULL").groupBy("source")
    hosts = materialize(by_host.agg(count("*").alias("documents"), *failure_counts))

    def compute_moments(name: str) -> Column:
        rate = col(name) / doc_count
        return struct(avg(rate), var_pop(rate), avg(1 / doc_count)).alias(name)

    smoothed_rates = {}
    for name, moments in (
        hosts.agg(*map(compute_moments, failures)).first().asDict().items()
    ):
        alpha, beta = fit_beta_prior(*(value or 0.0 for value in moments))
        smoothed_rates[name] = (col(name) + alpha) / (doc_count + alpha + beta)
    is_rejected = greatest(*failures) > rules.max_host_failure_rate
    return hosts.withColumns(smoothed_rates).withColumn("rejected", is_rejected)


def fit_beta_prior(
    mean: float, variance: float, mean_inverse_size: float
) -> tuple[float, float]:
    """Fit a beta prior for the hosts' true failure rates from the moments of the observed rates.

    Sampling noise accounts for ``mean * (1 - mean) * mean_inverse_size`` of the variance. Less
    excess variance means the hosts are more similar, which gives a stronger prior.
    """
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    bernoulli_var = mean * (1 - mean)
    excess_var = variance - bernoulli_var * mean_inverse_size
    strength = (
        bernoulli_var * (1 - mean_inverse_size) / excess_var - 1
        if excess_var > 1e-12
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength
