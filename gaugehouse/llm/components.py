"""Connected components of a document graph, each labeled with its minimum document ID."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from gaugehouse.llm.tasks import Batches, map_batches, materialize_compacted
from gaugehouse.runtime import materialize

# Duplicates mostly form star graphs around their minimum ID, which one pass ordered by ID contracts.
# Later passes order by hash, which shrinks long chains by a constant factor per pass.
_MIN_ID_PASSES = 4


def label_components(links_df: DataFrame, max_local_edges: int = 100_000) -> DataFrame:
    """Assign a ``component_id`` to each ID in the two-column ``links_df``, which is read twice.

    Each pass merges every node into its lowest-ranked neighbor using only aggregations and plain
    joins, so high-degree nodes are reduced before the shuffle or split by Spark. Once at most
    ``max_local_edges`` edges remain, a single task merges the rest. Self-loops are ignored.
    """
    edges_df = links_df.toDF("doc_id", "other").filter("doc_id != other")
    leader_dfs = []
    while not leader_dfs or edges_df.count() > max_local_edges:
        leader_dfs.append(
            materialize_compacted(_select_leaders(edges_df, len(leader_dfs)))
        )
        edges_df = materialize_compacted(_contract_edges(edges_df, leader_dfs[-1]))

    labels_df = materialize(
        map_batches(
            edges_df.coalesce(1),
            _merge_remaining_components,
            "doc_id long, component_id long",
        )
    )
    for leaders_df in reversed(leader_dfs):
        labels_df = leaders_df.join(
            labels_df.toDF("leader", "component_id"), "leader", "left"
        ).select("doc_id", coalesce("component_id", "leader").alias("component_id"))
    if len(leader_dfs) <= _MIN_ID_PASSES:
        return labels_df
    labels_df = materialize(labels_df.toDF("doc_id", "leader"))
    component_ids_df = materialize(
        labels_df.groupBy("leader").agg(F.min("doc_id").alias("component_id"))
    )
    return labels_df.join(component_ids_df, "leader").drop("leader")


def union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge paired rows using union-find; ``roots`` maps each row to the first row of its group."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _merge_remaining_components(batches: Batches) -> Batches:
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    ids, indices = np.unique(endpoints, return_inverse=True)
    roots = union_groups(np.arange(len(ids)), *indices.reshape(endpoints.shape))
    yield pa.record_batch({"doc_id": ids, "component_id": ids[roots]})


def _select_leaders(edges_df: DataFrame, pass_index: int) -> DataFrame:
    def sort_key(column_name: str) -> Column:
        return (
            col(column_name)
            if pass_index < _MIN_ID_PASSES
            else xxhash64(lit(pass_index), column_name)
        )

    leader = when(sort_key("doc_id") < sort_key("other"), col("doc_id"))
    candidates_df = edges_df.select(
        leader.otherwise(col("other")).alias("leader"),
        explode(array("doc_id", "other")).alias("node"),
    )
    leaders_df = candidates_df.groupBy("node").agg(min_by("leader", sort_key("leader")))
    return leaders_df.toDF("doc_id", "leader")


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    leader_columns = ["leader", "other_leader"]
    joined_df = edges_df.join(leaders_df, "doc_id").join(
        leaders_df.toDF("other", "other_leader"), "other"
    )
    contracted_df = joined_df.filter("leader != other_leader").select(
        greatest(*leader_columns), least(*leader_columns)
    )
    return contracted_df.toDF("doc_id", "other").distinct()
