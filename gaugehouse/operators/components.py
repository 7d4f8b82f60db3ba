"""Connected components by randomised contraction.

The algorithm follows Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each iteration merges every node into its minimum-hash neighbour, which shrinks any
graph by a constant factor on average, so even long chains converge in O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from gaugehouse.runtime import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the nodes of a two-column edge list.

    Each component is identified by one of its nodes. Nodes with only self-loops are excluded.
    """
    edges = materialize(
        edge_list.toDF("node", "other").filter("node != other").distinct()
    )
    leader_mappings = []
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))

    labels = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = leaders.join(leader_labels, "leader", "left").select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the minimum-hash node among itself and its neighbours."""
    endpoints = [
        struct(xxhash64(lit(seed), column).alias("hash"), col(column).alias("leader"))
        for column in ("node", "other")
    ]
    candidates = edges.select(
        explode(array("node", "other")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    joined_df = edges.join(leaders, "node").join(
        leaders.toDF("other", "other_leader"), "other"
    )
    endpoints = ["leader", "other_leader"]
    cross_edges = joined_df.filter("leader != other_leader")
    return cross_edges.select(
        least(*endpoints).alias("node"), greatest(*endpoints).alias("other")
    ).distinct()
