"""Approximate nearest neighbours using random projection trees to avoid an all-pairs comparison.

1. Points with identical vectors are grouped into one site, so duplicates cannot skew a cell.
2. Each tree splits its cells at the median of a random projection until they are small. See
   Dasgupta and Sinha, "Randomized partition trees for exact nearest neighbor search" (COLT 2013).
3. Sites are compared within their leaf cell in each tree, and the nearest candidates are kept.

Regardless of the data, each site is compared against one cell per tree, and the tree count is only
slightly above the tree depth. Distances are always exact; the search is exact if all sites fit in
one cell.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from gaugehouse.runtime import broadcast_if_small, materialize

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Any split can separate two neighbours, so build one tree per level plus this many extra trees.
EXTRA_TREES = 3


def nearest_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    vector_column: str,
    k: int,
    cell_size: int = 1024,
) -> DataFrame:
    """Find ``k`` nearest neighbours per point: ``place`` (rank), ``other`` (keys), ``distance``."""
    points = materialize(
        points.select(struct(*keys).alias("point"), col(vector_column).alias("vector"))
    )
    # At most k + 1 points per site are needed to cover a point and its k neighbours.
    sites = materialize(
        _top_n_per_group(points, k + 1, per="vector", order_by=["point"])
        .groupBy("vector")
        .agg(collect_list("point").alias("members"))
        .withColumn("site", monotonically_increasing_id())
    )
    nearest_sites = _top_n_per_group(
        _find_candidate_neighbours(sites, k + 1, cell_size),
        k + 1,
        "site",
        ["distance", "found"],
    )
    members = sites.select(
        col("site").alias("found"), explode("members").alias("other")
    )
    candidates = (
        nearest_sites.join(members, "found")
        .groupBy("site")
        .agg(sort_array(collect_list(struct("distance", "other"))).alias("shortlist"))
        .join(sites, "site")
        .select("vector", "shortlist")
    )
    neighbours = F.filter("shortlist", lambda entry: entry["other"] != col("point"))
    return (
        points.join(candidates, "vector")
        .select("point", posexplode(F.slice(neighbours, 1, k)).alias("i", "entry"))
        .select(
            "point.*", (col("i") + 1).alias("place"), "entry.other", "entry.distance"
        )
    )


def _top_n_per_group(
    df: DataFrame, n: int, per: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first ``n`` rows per group. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(per).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n).drop("place")


def _find_candidate_neighbours(sites: DataFrame, k: int, cell_size: int) -> DataFrame:
    """Return ``(site, found, distance)`` rows for each site's ``k`` nearest sites per leaf cell."""
    depth = math.ceil(math.log2(max(sites.count() / cell_size, 1)))
    tree_ids = sequence(lit(1), lit(depth + EXTRA_TREES if depth else 1))
    cells = sites.select("site", "vector", explode(tree_ids).alias("cell"))
    for _ in range(depth):
        cells = _bisect_cells(cells)
    candidates = cells.groupBy("cell").applyInPandas(
        lambda cell: _find_nearest_in_cell(cell, k),
        "site long, found long, distance double",
    )
    return candidates.dropDuplicates(["site", "found"])


def _bisect_cells(cells: DataFrame) -> DataFrame:
    """Split each cell at the median of a random projection seeded by the cell ID."""
    terms = transform("vector", lambda value, axis: value * xxhash64("cell", axis))
    projection = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    projected = materialize(cells.withColumn("along", projection))
    medians = projected.groupBy("cell").agg(
        percentile_approx("along", 0.5, 200).alias("median")
    )
    child_cell = xxhash64("cell", col("along") > col("median")).alias("cell")
    return projected.join(broadcast_if_small(medians), "cell").select(
        "site", "vector", child_cell
    )


def _find_nearest_in_cell(cell: pd.DataFrame, k: int) -> pd.DataFrame:
    ids = cell["site"].to_numpy()
    vectors = np.stack(cell["vector"])
    k = min(k, len(cell))
    centred = vectors - np.median(vectors, axis=0)
    distance_scores = (centred**2).sum(axis=1) / 2 - centred @ centred.T
    indices = np.argpartition(distance_scores, k - 1)[:, :k]
    distances = np.linalg.norm(vectors[:, None, :] - vectors[indices], axis=2)
    return pd.DataFrame(
        {
            "site": ids.repeat(k),
            "found": ids[indices].ravel(),
            "distance": distances.ravel(),
        }
    )
