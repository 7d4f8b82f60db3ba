"""Tests for text counts against a pure-Python reference, and for host-level filtering."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugehouse.llm.host_rules import (
    fit_beta_prior,
    drop_rejected,
    evaluate_documents,
    evaluate_hosts,
)
from gaugehouse.llm.queries import rule_verdicts
from gaugehouse.llm.statistics import COUNT_FIELDS, compute_text_counts
from tests.llm.support import (
    collect_column,
    documents,
    random_text,
    read_sample_column,
    split_words,
)


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"\n\n\r\v#é𠮷\xa0\x1c", *["a "] * 9])).map("".join)
    )
)
def test_text_counts_match_reference(texts):
    counts, _ = compute_text_counts(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name] for name in COUNT_FIELDS))) == list(
        map(plain_counts, texts)
    )


def test_sample_counts_and_rule_results_match_reference(spark, data_dir):
    texts = read_sample_column(data_dir, "documents", "text")
    for row in rule_verdicts(spark, data_dir).collect():
        assert row[1:6] == plain_counts(texts.pop(row.doc_id))
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept != row.base_failed
    assert not texts


def test_rejects_entire_low_quality_host_only_with_enough_documents(spark):
    page_counts = {f"usual{index}": (3 + index % 3, 26) for index in range(40)}
    page_counts |= {"farm": (90, 10), "unlucky": (2, 1), None: (50, 1)}
    pages = [
        (host, text)
        for host, (num_failing, num_passing) in page_counts.items()
        for text in ["too short"] * num_failing + [random_text(1)] * num_passing
    ]
    sources, texts = map(list, zip(*pages))
    docs = documents(spark, texts, sources)

    hosts = {row.source: row for row in evaluate_hosts(docs).collect()}
    assert [host for host, row in hosts.items() if row.rejected] == ["farm"]
    assert hosts["unlucky"].too_short < 0.5 and 0.8 < hosts["farm"].too_short < 0.9
    expected_kept = [text != "too short" and host != "farm" for host, text in pages]
    assert collect_column(evaluate_documents(docs), "kept") == expected_kept
    assert (
        collect_column(drop_rejected(docs), "doc_id")
        == np.flatnonzero(expected_kept).tolist()
    )


def test_recovers_beta_prior_from_noisy_rates():
    rng = np.random.default_rng(1)
    sample_sizes = rng.integers(1, 60, 50_000)
    rates = rng.binomial(sample_sizes, rng.beta(3, 9, len(sample_sizes))) / sample_sizes
    prior = fit_beta_prior(rates.mean(), rates.var(), (1 / sample_sizes).mean())
    assert prior == pytest.approx((3, 9), rel=0.05)
