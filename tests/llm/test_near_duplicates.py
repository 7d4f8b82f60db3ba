"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import string
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from gaugehouse.llm.chosen_path import ChosenPathForest
from gaugehouse.llm.crowds import find_distinctive_documents
from gaugehouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
    shingle_sets,
)
from gaugehouse.llm.queries import near_duplicate_classes
from tests.llm.support import (
    documents,
    replace_random_words,
    random_text,
    read_sample_column,
    split_words,
    random_words,
)
from tests.support import assert_rows_equal, create_df

COLUMNS = "doc_id n_shingles component_id kept"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, size):
    words = split_words((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_components(texts, shingle_size):
    shingles = [get_shingles(text, shingle_size) for text in texts]
    labels = np.arange(len(texts))
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        min_size, max_size = sorted([len(left), len(right)])
        passes_size_filter = min_size and 5 * min_size >= 4 * max_size
        if passes_size_filter and 5 * len(left & right) >= 4 * len(left | right):
            labels[labels == max(labels[i], labels[j])] = min(labels[i], labels[j])
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels.tolist())
    ]


def test_sample_clusters_match_brute_force(spark, data_dir):
    texts = list(read_sample_column(data_dir, "documents", "text").values())
    assert_rows_equal(
        near_duplicate_classes(spark, data_dir),
        COLUMNS,
        brute_force_components(texts, 2),
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = random_words(0, 400)
    at_threshold = [
        " ".join(random_words(seed, 51)[:size])
        for seed in range(1, 60)
        for size in (51, 41)
    ]
    below_threshold = [
        " ".join(random_words(seed, 52)[:size])
        for seed in range(60, 90)
        for size in (52, 41)
    ]
    overlapping_texts = [
        " ".join(words[start : start + 100]) for start in range(300, 0, -10)
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "One",
        "oNE\t",
        "one one",
        "one one one",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts = [*edge_cases, *at_threshold, *below_threshold, *overlapping_texts]
    actual = find_duplicate_clusters(
        documents(spark, texts), SimilarityConfig(shingle_words=2)
    )
    assert_rows_equal(actual, COLUMNS, brute_force_components(texts, 2))


def test_clusters_exceeding_leaf_and_block_size_match_brute_force(spark, as_if_large):
    base_text = random_text(1, 200)
    boilerplate = random_text(2, 60)
    variants = [
        replace_random_words(base_text, seed, 2 + seed % 4) for seed in range(150)
    ]
    second_order_variants = [
        replace_random_words(text, 1000 + seed, 3)
        for seed, text in enumerate(variants[:40])
    ]
    boilerplate_texts = [
        f"{boilerplate} {random_text(seed, 40)}" for seed in range(10, 110)
    ]
    boilerplate_variants = [
        replace_random_words(text, 2000 + seed, 1)
        for seed, text in enumerate(boilerplate_texts[:20])
    ]
    texts = [
        *second_order_variants,
        *variants,
        *boilerplate_texts,
        *boilerplate_variants,
        *[random_text(3)] * 150,
    ]
    config = SimilarityConfig(forest=ChosenPathForest(leaf_size=8), block_bytes=40_000)
    actual = find_duplicate_clusters(documents(spark, texts), config)
    assert_rows_equal(actual, COLUMNS, brute_force_components(texts, 5))


def test_templated_page_clusters_match_brute_force(spark, as_if_large):
    template = random_text(1, 160)
    pages = [
        f"{template} {random_text(seed, 22 + seed % 12)}" for seed in range(10, 210)
    ]
    variants = [
        replace_random_words(text, 1000 + seed, 1 + seed % 5)
        for seed, text in enumerate(pages[:40])
    ]
    near_duplicates = [
        replace_random_words(pages[50], 2000 + seed, 1) for seed in range(25)
    ]
    texts = [*pages, *variants, *near_duplicates, f"{template} {random_text(2, 16)}"]
    config = SimilarityConfig(forest=ChosenPathForest(leaf_size=8), block_bytes=40_000)
    actual = find_duplicate_clusters(documents(spark, texts), config)
    assert_rows_equal(actual, COLUMNS, brute_force_components(texts, 5))


def test_distinctive_documents_are_paired_only_with_enough_shared_rare_shingles(spark):
    def make_page(*extra_word_ids):
        return " ".join(f"w{word_id}" for word_id in (*range(-70, 0), *extra_word_ids))

    rows = [
        (7, doc_id, make_page(*range(100 * doc_id, 100 * doc_id + 20)))
        for doc_id in range(30)
    ]
    at_threshold = make_page(*range(10, 30))
    below_threshold = make_page(*range(111, 131))
    duplicate_id_rows = [(7, 32, make_page()), (7, 32, make_page(*range(50, 70)))]
    rows += [(7, 30, at_threshold), (7, 31, below_threshold), *duplicate_id_rows]
    group_df = create_df(spark, rows, "group long, doc_id long, text string")
    actual = find_distinctive_documents(
        group_df, partial(shingle_sets, shingle_words=1), 80
    )
    assert_rows_equal(actual.members, "doc_id", [(doc_id,) for doc_id in range(32)])
    assert_rows_equal(actual.pairs, "doc_id other", [(0, 30)])


def test_dropping_few_duplicates_does_not_shuffle_text(spark, capsys):
    deduplicated = drop_near_duplicates(
        documents(spark, [random_text(1), random_text(2), random_text(1), None])
    )
    deduplicated.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert_rows_equal(deduplicated, "doc_id", [(0,), (1,), (3,)])


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_tree_count_is_minimum_for_target_recall_in_simulation(threshold):
    forest = ChosenPathForest(recall=0.95, depth=6)
    rng = np.random.default_rng(1)
    shared_nodes = np.ones((forest.trees(threshold), 20_000), int)
    for _ in range(forest.depth):
        min_children, extra_child_probability = divmod(1 / threshold, 1)
        children = shared_nodes * int(min_children) + rng.binomial(
            shared_nodes, extra_child_probability
        )
        shared_nodes = rng.binomial(children, threshold)
    assert shared_nodes[1:].any(axis=0).mean() < 0.95 < shared_nodes.any(axis=0).mean()
