"""Candidate generation for a set similarity join using chosen-path trees.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018).
Each tree node samples an average of ``1 / threshold`` MinHash signature positions and routes each
document to one child per position, keyed by its MinHash value there. Similar documents are thus
expected to share a node at every depth, while dissimilar ones quickly diverge. Small nodes are
compared exhaustively, and multiple independent trees recover pairs that a single tree misses.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substring

from gaugehouse.llm.arrays import (
    RaggedArray,
    binary_to_matrix,
    splitmix64,
    segment_positions,
    matrix_to_binary,
)
from gaugehouse.llm.components import union_groups
from gaugehouse.llm.tasks import Batches, map_batches, map_groups, materialize_compacted
from gaugehouse.runtime import broadcast_if_small

SIGNATURE_SIZE = 128
_PERMUTATIONS = splitmix64(np.arange(SIGNATURE_SIZE)).astype(np.uint32) | 1
_PARITY_BITS = 32
_LEVELS_PER_SHUFFLE = 4
# A pair remains a candidate with estimated similarity up to this many standard errors below threshold.
_SIGNATURE_MARGIN = 4.5


@dataclass(frozen=True)
class ChosenPathForest:
    """Forest sized so a pair at the threshold shares a node at ``depth`` with probability ``recall``.

    Recall is higher for pairs that are more similar, or that reach a node of at most ``leaf_size``
    documents at a shallower depth, as nearly all do.
    """

    recall: float = 0.99
    depth: int = 12
    leaf_size: int = 250

    def trees(self, threshold: float) -> int:
        min_children, extra_child_prob = divmod(1 / threshold, 1)
        miss_prob = 0.0
        for _ in range(self.depth):
            child_miss_prob = 1 - threshold + threshold * miss_prob
            miss_prob = child_miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1


def minhash(sets: RaggedArray) -> dict[str, pa.Array | np.ndarray]:
    """Compute the MinHash ``signature`` and ``parities`` of each set of hashes.

    The signature stores the low bytes of its 16-bit MinHash values, then the high bytes; the first
    half is enough to estimate similarity. The parities hold one bit from each of the first values.
    """
    non_empty = sets.lengths > 0
    keys = (sets.values >> 32).astype(np.uint32) | 1
    starts = sets.offsets[:-1][non_empty]
    min_hashes = np.zeros((len(non_empty), SIGNATURE_SIZE), np.uint32)
    min_hashes[non_empty] = np.transpose(
        [np.minimum.reduceat(keys * multiplier, starts) for multiplier in _PERMUTATIONS]
    )
    signature_bytes = np.hstack([min_hashes >> 1, min_hashes >> 9]).astype(np.uint8)
    parities = (
        np.packbits(signature_bytes[:, :_PARITY_BITS] & 1, axis=1)
        .view(np.int32)
        .ravel()
    )
    return {"signature": matrix_to_binary(signature_bytes), "parities": parities}


def find_candidate_groups(
    sketches_df: DataFrame, threshold: float, forest: ChosenPathForest
) -> DataFrame:
    """Find groups of candidate near-duplicates from materialized ``minhash`` sketches.

    Return rows of ``(group, doc_id, first_id, dense)``, where ``first_id`` is the group's minimum ID.
    A group is either a connected component of similar signatures within a small node, or an entire
    dense node: a large one whose members are so similar that branching would only multiply its rows.
    """
    frontier_df = sketches_df.select(
        "doc_id", "signature", lit(0).cast("long").alias("node")
    )
    leaf_dfs = []
    dense_group_dfs = []
    copies = forest.trees(threshold)
    large_node_sketches_df = None
    while True:
        expand_paths = partial(_expand_paths, threshold, copies)
        assignments_df = map_batches(
            frontier_df, expand_paths, "node long, doc_id long"
        )
        # Aggregate node sizes and join them back so that Spark can split skewed nodes.
        node_sizes_df = materialize_compacted(
            assignments_df.groupBy("node").count().filter("count > 1")
        )
        shared_nodes_df = materialize_compacted(
            assignments_df.join(node_sizes_df, "node")
        )
        is_small = col("count") <= forest.leaf_size
        leaf_dfs.append(shared_nodes_df.filter(is_small).drop("count"))
        if node_sizes_df.filter(~is_small).isEmpty():
            break
        large_nodes_df = shared_nodes_df.filter(~is_small)
        if large_node_sketches_df is None:
            # Filter once so that deeper levels join only the few sketches they may need.
            large_node_sketches_df = materialize_compacted(
                sketches_df.join(large_nodes_df, "doc_id", "left_semi")
            )
        density_df = broadcast_if_small(
            _estimate_density(
                large_nodes_df.join(large_node_sketches_df, "doc_id"), threshold
            )
        )
        large_nodes_df = large_nodes_df.join(density_df, "node")
        dense_group_dfs.append(
            large_nodes_df.filter("dense").select("node", "doc_id", "first_id", "dense")
        )
        if density_df.filter("NOT dense").isEmpty():
            break
        sparse_nodes_df = large_nodes_df.filter("NOT dense").join(
            large_node_sketches_df, "doc_id"
        )
        frontier_df = materialize_compacted(sparse_nodes_df.select(frontier_df.columns))
        copies = 1

    low_bytes = substring("signature", 1, SIGNATURE_SIZE).alias("signature")
    members_df = reduce(DataFrame.union, leaf_dfs).join(
        sketches_df.select("doc_id", low_bytes), "doc_id"
    )
    schema = "group long, doc_id long, first_id long, dense boolean"
    leaf_groups_df = map_groups(
        members_df, "node", partial(_compare_leaves, threshold), schema
    )
    return reduce(DataFrame.union, dense_group_dfs, leaf_groups_df)


def _expand_paths(threshold: float, copies: int, batches: Batches) -> Batches:
    """Expand each row by ``_LEVELS_PER_SHUFFLE`` levels in ``copies`` independent trees."""
    min_children, extra_child_prob = divmod(1 / threshold, 1)
    for batch in batches:
        signature_bytes = binary_to_matrix(
            batch["signature"], np.uint8, 2 * SIGNATURE_SIZE
        )
        signatures = (
            signature_bytes[:, :SIGNATURE_SIZE]
            | signature_bytes[:, SIGNATURE_SIZE:].astype(np.uint16) << 8
        )
        rows = np.repeat(np.arange(len(batch)), copies)
        nodes = splitmix64(
            batch["node"].to_numpy()[rows] + np.tile(np.arange(copies), len(batch))
        )
        for _ in range(_LEVELS_PER_SHUFFLE):
            child_counts = int(min_children) + (nodes * 2.0**-64 < extra_child_prob)
            rows = np.repeat(rows, child_counts)
            branch_hashes = splitmix64(
                np.repeat(nodes, child_counts)
                + segment_positions(child_counts).view(np.uint64)
            )
            nodes = splitmix64(
                branch_hashes + signatures[rows, branch_hashes % SIGNATURE_SIZE]
            )
        yield pa.record_batch(
            {"node": nodes.view(np.int64), "doc_id": batch["doc_id"].take(rows)}
        )


def _estimate_density(members_df: DataFrame, threshold: float) -> DataFrame:
    """Flag dense nodes by estimating mean pairwise similarity without generating pairs.

    With parity bits mapped to +1 and -1, the squared mean of a bit estimates that similarity. Its
    square root is the fraction of members routed to the same child.
    """
    bits = range(_PARITY_BITS)
    sum_of_squares = " + ".join(
        f"pow(2 * avg(bit_get(parities, {bit})) - 1, 2)" for bit in bits
    )
    is_dense = expr(sum_of_squares) / _PARITY_BITS >= threshold**2
    return members_df.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), is_dense.alias("dense")
    )


def _compare_leaves(threshold: float, leaves: pa.RecordBatch) -> pa.RecordBatch:
    """Compare all signatures within each node, and return groups rather than pairs."""
    nodes = leaves["node"].to_numpy()
    doc_ids = leaves["doc_id"].to_numpy()
    signatures = binary_to_matrix(leaves["signature"], np.uint8, SIGNATURE_SIZE)
    std_error = math.sqrt(threshold * (1 - threshold) * SIGNATURE_SIZE)
    min_matches = threshold * SIGNATURE_SIZE - _SIGNATURE_MARGIN * std_error

    node_ends = np.searchsorted(nodes, nodes, "right")
    roots = np.arange(len(nodes))
    rows = np.arange(len(nodes))
    offset = 1
    while len(rows := rows[rows + offset < node_ends[rows]]):
        unmerged = rows[roots[rows] != roots[rows + offset]]
        similar = unmerged[
            (signatures[unmerged] == signatures[unmerged + offset]).sum(axis=1)
            >= min_matches
        ]
        roots = union_groups(roots, similar, similar + offset)
        offset += 1

    has_match = np.bincount(roots)[roots] > 1
    first_ids = doc_ids[roots[has_match]]
    return pa.record_batch(
        {
            "group": splitmix64(nodes[has_match] + first_ids).view(np.int64),
            "doc_id": doc_ids[has_match],
            "first_id": first_ids,
            "dense": np.zeros(len(first_ids), bool),
        }
    )
