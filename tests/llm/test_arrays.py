"""Tests for shared helpers: ragged arrays, hashing, rebatching and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugehouse.llm import tasks
from gaugehouse.llm.arrays import RaggedArray
from gaugehouse.llm.components import label_components
from gaugehouse.llm.text import lowercase_and_tokenize, is_whitespace, find_runs
from tests.llm.support import split_words
from tests.support import assert_rows_equal, create_df


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaaaaaaab\0é \n", max_size=60), max_size=8))
def test_word_hashes_match_iff_words_are_equal(texts):
    data, offsets = RaggedArray.of_bytes(pa.array(["left out", *texts])[1:])
    hashes = find_runs(~is_whitespace(data), offsets).hashes(data)
    words = [word for text in texts for word in split_words(text)]
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )
    assert hashes.distinct().lengths.tolist() == [
        len(set(split_words(text))) for text in texts
    ]


def test_tokenization_ignores_case_and_punctuation_across_scripts():
    (chars, _), spans = lowercase_and_tokenize(
        pa.array(["«Été», ДОМ—x1!", "été дом x1"])
    )
    hashes = spans.hashes(chars)
    assert len(hashes.row(0)) == 3 and hashes.row(0).tolist() == hashes.row(1).tolist()


def test_rebatching_does_not_split_groups(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 40)
    keys = np.repeat(np.arange(40), np.random.default_rng(1).integers(1, 20, 40))
    batches = list(
        tasks._rebatch_by_group(pa.table({"key": keys}).to_batches(17), "key")
    )
    assert np.concatenate([batch["key"] for batch in batches]).tolist() == keys.tolist()
    assert (
        len(batches) > 10 and sum(len(batch["key"].unique()) for batch in batches) == 40
    )


@pytest.mark.parametrize("remainder", [20, 1000])
def test_component_id_is_minimum_node_id(spark, remainder):
    path_edges = [(node, node + 1) for node in range(-5, 60)]
    star_edges = [(900, node) for node in range(500, 800)]
    edges = random.Random(1).sample(
        [*path_edges, *star_edges, (7000, 7000)], len(path_edges) + len(star_edges) + 1
    )
    expected = [(node, -5) for node in range(-5, 61)] + [
        (n, 500) for n in (*range(500, 800), 900)
    ]
    actual = label_components(create_df(spark, edges, "a long, b long"), remainder)
    assert_rows_equal(actual, "doc_id component_id", expected)
