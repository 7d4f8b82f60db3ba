"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the document id,
divided by the child's weight, and the child with the lowest score is selected. This is the straw
selection of Weil et al., "CRUSH" (SC 2006): a child is selected in proportion to its weight, and
changing that weight only moves documents into or out of its own subtree.

A tree may include shards that are not in service. Selecting one is rejected and retried, with a
new draw added only to that region's score. No other draw changes when a shard enters or leaves
service, so only that shard's documents are reassigned.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from gaugehouse.llm.arrays import splitmix64
from gaugehouse.llm.tasks import document_id, ship_library
from gaugehouse.runtime import BROADCAST_ROW_LIMIT, create_small_dataframe

_LEVELS = ("region", "rack", "shard")
_REJECTED_SHARD = -1


class ShardLeaf(NamedTuple):
    """A shard and its location. Rack and region weights sum all their shards, in service or not."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0
    in_service: bool = True


def build_uniform_tree(
    n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[ShardLeaf]:
    """Build equal-weight shards 0 to ``n_shards - 1``, padding the last region with inactive ones."""
    shards_per_region = racks_per_region * shards_per_rack
    n_leaves = -(-n_shards // shards_per_region) * shards_per_region
    return [
        ShardLeaf(
            shard // shards_per_region,
            shard // shards_per_rack,
            shard,
            in_service=shard < n_shards,
        )
        for shard in range(n_leaves)
    ]


def compute_shard_id(docs: DataFrame, tree: Sequence[ShardLeaf]) -> Column:
    """Return each row's shard id, based only on ``doc_id``. Null ids are hashed like any other."""
    if (
        not any(leaf.in_service for leaf in tree)
        or min(leaf.weight for leaf in tree) <= 0
    ):
        raise ValueError("a tree needs positive weights and a shard in service")
    if len({leaf.shard for leaf in tree if leaf.shard >= 0}) < len(tree):
        raise ValueError("shard numbers must be distinct and not negative")
    ship_library(docs.sparkSession)

    def to_shard_ids(keys: pa.Array) -> pa.Array:
        return pa.array(map_keys_to_shards(keys.to_numpy(), tree))

    return arrow_udf(to_shard_ids, "int")(xxhash64(document_id()))


def assign_shards(
    docs: DataFrame, tree: Sequence[ShardLeaf], lanes: int = 1024
) -> DataFrame:
    """Add ``shard`` and ``slot``, a zero-based row number within the shard in pseudorandom order.

    Each shard is split into ``lanes`` buckets that are numbered in parallel and offset by the row
    count of the preceding buckets. Rows with the same id get the same shard and adjacent slots.
    Existing ``shard`` and ``slot`` columns are replaced; all other columns are unchanged.
    """
    sort_key = xxhash64(lit("slot"), document_id())
    sharded_df = docs.drop("shard", "slot").select(
        struct("*").alias("row"),
        compute_shard_id(docs, tree).alias("shard"),
        pmod(sort_key, lanes).alias("lane"),
        sort_key.alias("order"),
    )
    # A nullable join key would be computed twice, once just for the null filter.
    sharded_df = sharded_df.fillna({"shard": _REJECTED_SHARD})
    lane_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets_df = (
        sharded_df.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", lane_offset.alias("shift"))
    )
    if len(tree) * lanes <= BROADCAST_ROW_LIMIT:
        offsets_df = broadcast(offsets_df)
    rank = row_number().over(Window.partitionBy("shard", "lane").orderBy("order")) - 1
    ranked_df = sharded_df.withColumn("rank", rank).join(offsets_df, ["shard", "lane"])
    return ranked_df.select(
        "row.*", "shard", (col("shift") + col("rank")).alias("slot")
    )


def write_shards(docs: DataFrame, tree: Sequence[ShardLeaf], path: str) -> None:
    """Write ``docs`` to a new path partitioned by region, rack and shard. Large shards span files."""
    locations = [(leaf.region, leaf.rack, leaf.shard) for leaf in tree]
    locations_df = create_small_dataframe(
        docs.sparkSession, locations, "region int, rack int, shard int"
    )
    sharded_df = docs.drop(*_LEVELS).withColumn("shard", compute_shard_id(docs, tree))
    output_df = sharded_df.join(locations_df, "shard", "left").hint(
        "rebalance", "shard"
    )
    output_df.write.partitionBy(*_LEVELS).parquet(path)


def map_keys_to_shards(keys: np.ndarray, tree: Sequence[ShardLeaf]) -> np.ndarray:
    """Return the shard id for each 64-bit key."""
    regions, keys = _group_by_subtree(tree, depth=1), splitmix64(keys)
    attempts = np.zeros((len(regions), len(keys)), np.uint64)
    scores = np.array([_rendezvous_score(keys, region, depth=1) for region in regions])
    shards = np.full(len(keys), _REJECTED_SHARD, np.int32)
    while len(unassigned := np.flatnonzero(shards == _REJECTED_SHARD)):
        selected = scores[:, unassigned].argmin(axis=0)
        for index in np.unique(selected):
            region, rows = regions[index], unassigned[selected == index]
            shards[rows] = _descend_tree(
                keys[rows] + attempts[index, rows], region, depth=2
            )
            attempts[index, rows] += 1
            scores[index, rows] += _rendezvous_score(
                keys[rows] + attempts[index, rows], region, 1
            )
    return shards


def _descend_tree(
    keys: np.ndarray, leaves: list[ShardLeaf], depth: int
) -> np.ndarray | int:
    if depth > len(_LEVELS):
        return leaves[0].shard if leaves[0].in_service else _REJECTED_SHARD
    children = _group_by_subtree(leaves, depth)
    selected = np.argmin(
        [_rendezvous_score(keys, child, depth) for child in children], axis=0
    )
    shards = np.empty(len(keys), np.int32)
    for index in np.unique(selected):
        shards[selected == index] = _descend_tree(
            keys[selected == index], children[index], depth + 1
        )
    return shards


def _group_by_subtree(leaves: Sequence[ShardLeaf], depth: int) -> list[list[ShardLeaf]]:
    leaves_by_path = defaultdict(list)
    for leaf in leaves:
        leaves_by_path[leaf[:depth]].append(leaf)
    return list(leaves_by_path.values())


def _rendezvous_score(
    keys: np.ndarray, subtree: list[ShardLeaf], depth: int
) -> np.ndarray:
    salt = xxhash.xxh64_intdigest("/".join(map(str, subtree[0][:depth])).encode())
    uniform = ((splitmix64(keys ^ np.uint64(salt)) >> 11) + 1) * 2.0**-53
    return -np.log(uniform) / sum(leaf.weight for leaf in subtree)
