"""Tests for decontamination against brute-force n-gram matching. Edited copies are synthetic."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
from numpy.lib.stride_tricks import sliding_window_view

from gaugehouse.llm.decontamination import (
    SpacedSeeds,
    find_contaminated_passages,
    drop_contaminated,
    flag_contaminated,
)
from gaugehouse.llm.queries import benchmark_overlaps
from tests.llm.support import (
    SCHEMAS,
    collect_column,
    documents,
    replace_random_words,
    random_text,
    read_sample_column,
    random_words,
)
from tests.support import assert_rows_equal, create_df


def create_benchmark_df(spark, *items):
    return create_df(spark, enumerate(items), SCHEMAS["benchmark"])


def has_ngram_overlap(text, item):
    text_ngrams, item_ngrams = (
        sliding_window_view(
            np.array([pad, pad, *re.findall(r"\w+", content.lower()), pad, pad]), 13
        )
        for content, pad in ((text, "<"), (item, ">"))
    )
    return bool(((text_ngrams[:, None] == item_ngrams).sum(axis=2) >= 11).any())


def test_default_masks_tolerate_all_substitution_positions():
    seeds = SpacedSeeds()
    shifted_masks = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in seeds.masks
        for start in range(seeds.window - len(mask) + 1)
    ]
    for substituted_positions in combinations(range(seeds.window), seeds.substitutions):
        assert any(
            positions.isdisjoint(substituted_positions) for positions in shifted_masks
        )


def test_contamination_flags_match_brute_force(spark):
    rng = random.Random(1)
    items = [random_text(seed, 14 + 2 * seed) for seed in range(5)]
    texts = [
        f"{random_text(seed, rng.randrange(4))} {replace_random_words(rng.choice(items), seed, rng.randrange(8))}"
        for seed in range(100, 400)
    ]
    expected = [any(has_ngram_overlap(text, item) for item in items) for text in texts]
    docs = documents(spark, texts)
    benchmark = create_benchmark_df(spark, *items)
    assert 100 < sum(expected) < 250
    assert (
        collect_column(flag_contaminated(docs, benchmark), "contaminated") == expected
    )
    clean_ids = [
        doc_id for doc_id, is_contaminated in enumerate(expected) if not is_contaminated
    ]
    assert collect_column(drop_contaminated(docs, benchmark), "doc_id") == clean_ids


def test_locates_passages_and_requires_full_match_for_short_items(spark):
    item = random_text(1, 30)
    short_item = random_text(2, 9)
    prefix = "é𠮷 " + random_text(3, 20_000) + " "
    uppercase_item = "!! ".join(item.upper().split())
    texts = [
        f"{prefix}{uppercase_item} {random_text(4)}",
        f"{short_item} then {item}",
        replace_random_words(short_item, 1, 1),
        " ".join(random_words(1, 10)),
        " ".join(random_words(1, 20)[10:]),
        "too few words",
        None,
    ]
    benchmark = create_benchmark_df(
        spark, None, "", item, item, short_item, "too few words"
    )
    expected = [
        (0, len(prefix), len(prefix + uppercase_item), 2),
        (1, 0, len(short_item), 4),
        (1, len(texts[1]) - len(item), len(texts[1]), 2),
    ]
    actual = find_contaminated_passages(documents(spark, texts).coalesce(1), benchmark)
    assert_rows_equal(actual, "doc_id start end item_id", expected)


def test_flags_sample_documents_that_overlap_benchmark_items(spark, data_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(
        map(
            normalize,
            pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    texts = map(normalize, read_sample_column(data_dir, "documents", "text").values())
    flags = collect_column(benchmark_overlaps(spark, data_dir), "contaminated")
    assert any(flags)
    for text, flagged in zip(texts, flags, strict=True):
        has_full_match = any(item in text for item in items)
        assert flagged == has_full_match or (
            flagged and any(has_ngram_overlap(text, item) for item in items)
        )
