"""Tests for weighted shard assignment and minimal data movement when the shard tree changes."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from gaugehouse.llm.queries import sharded_documents
from gaugehouse.llm.sharding import (
    assign_shards,
    map_keys_to_shards,
    build_uniform_tree,
    compute_shard_id,
    write_shards,
)
from tests.llm.support import documents, read_sample_column
from tests.support import collect_multiset

KEYS = np.arange(120_000)


def build_weighted_tree(weights):
    return [
        leaf._replace(weight=weights.get(leaf.shard, 1.0))
        for leaf in build_uniform_tree(24)
    ]


def test_shard_sizes_are_proportional_to_weights():
    tree = build_weighted_tree({0: 4.0, 9: 0.5, 23: 2.0})
    weights = np.array([leaf.weight for leaf in tree])
    key_fractions = np.bincount(map_keys_to_shards(KEYS, tree)) / len(KEYS)
    assert key_fractions == pytest.approx(weights / weights.sum(), rel=0.07)


@pytest.mark.parametrize("shards", [1, 3, 4, 8, 23, 24, 25])
def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(shards):
    before, after = (
        map_keys_to_shards(KEYS, build_uniform_tree(count))
        for count in (shards, shards + 1)
    )
    assert set(after[before != after]) == {shards}
    assert np.bincount(after) == pytest.approx(len(KEYS) / (shards + 1), rel=0.06)


def test_keys_move_only_to_reweighted_subtrees():
    before = map_keys_to_shards(KEYS, build_uniform_tree(24))
    after_rack_change = map_keys_to_shards(KEYS, build_weighted_tree({4: 1.5, 5: 0.5}))
    moved = before != after_rack_change
    assert moved.any() and set(before[moved]) | set(after_rack_change[moved]) <= {
        4,
        5,
        6,
        7,
    }
    after_region_change = map_keys_to_shards(KEYS, build_weighted_tree({8: 3.0}))
    assert set(after_region_change[before != after_region_change]) <= set(range(8, 16))


def test_disabling_shard_reassigns_only_its_keys():
    tree = [
        leaf._replace(in_service=leaf.shard != 5) for leaf in build_uniform_tree(24)
    ]
    before = map_keys_to_shards(KEYS, build_uniform_tree(24))
    after = map_keys_to_shards(KEYS, tree)
    assert ((before != after) == (before == 5)).all()


def test_raises_when_no_shard_is_in_service(spark):
    with pytest.raises(ValueError, match="in service"):
        compute_shard_id(documents(spark, []), build_uniform_tree(0))


def test_assignment_ignores_input_partitioning_and_output_is_partitioned_by_shard(
    spark, tmp_path
):
    docs = documents(spark, ["same"] * 200)
    tree = build_uniform_tree(10)
    assigned_df = assign_shards(docs, tree, lanes=4)
    assert collect_multiset(assigned_df) == collect_multiset(
        assign_shards(docs.repartition(3), tree, lanes=4)
    )
    write_shards(docs, tree, str(tmp_path / "out"))
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_multiset(written_df, "doc_id", "shard") == collect_multiset(
        assigned_df, "doc_id", "shard"
    )
    assert (tmp_path / "out/region=1/rack=2/shard=9").is_dir()


def test_sample_has_contiguous_slots_and_correct_checksums(spark, data_dir):
    texts = read_sample_column(data_dir, "documents", "text")
    slots_by_shard = defaultdict(list)
    for row in sharded_documents(spark, data_dir).collect():
        text_bytes = texts.pop(row.doc_id).encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        assert row.grown_shard in (row.shard, 24)
        slots_by_shard[row.shard].append(row.slot)
    assert not texts and slots_by_shard.keys() == set(range(24))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
