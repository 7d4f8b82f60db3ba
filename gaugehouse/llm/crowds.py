"""Exact candidate pruning for dense groups of similar documents that are mostly not near-duplicates.

Pages generated from one template are an example. They differ in their rare shingles, which occur
in only a few documents of the group. Two sets of sizes ``m`` and ``n`` that differ in ``d``
shingles match if and only if ``d * (100 + threshold_pct) <= (m + n) * (100 - threshold_pct)``.
A document is distinctive if its rare shingles alone exceed its share of that bound. Two
distinctive documents can therefore match only if they share enough rare shingles, which a join
counts without comparing any other pairs.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64

from gaugehouse.llm.arrays import RaggedArray
from gaugehouse.llm.tasks import Batches, map_batches, slice_text_batches
from gaugehouse.runtime import materialize

# Maximum document frequency of a rare shingle, which bounds its fan-out in the self-join.
MAX_RARE_DOC_FREQUENCY = 16


class DistinctiveDocuments(NamedTuple):
    """``members (group, doc_id)`` among which only ``pairs (doc_id, other)`` need comparing."""

    members: DataFrame
    pairs: DataFrame


def find_distinctive_documents(
    dense_groups_df: DataFrame,
    sets_of: Callable[[pa.Array], RaggedArray],
    threshold_pct: int,
) -> DistinctiveDocuments:
    """Find distinctive documents in ``(group, doc_id, text)`` rows, counting shingles per group.

    An ID with multiple texts is a distinctive member only if all of them are distinctive.
    """
    texts_df = dense_groups_df.select("group", "doc_id", "text").withColumn(
        "version", xxhash64("text")
    )
    schema = "group long, doc_id long, version long, shingle long"
    shingles_df = map_batches(texts_df, partial(_explode_shingles, sets_of), schema)
    common_df = materialize(
        shingles_df.groupBy("group", "shingle")
        .count()
        .filter(col("count") > MAX_RARE_DOC_FREQUENCY)
    )
    doc_key = ["group", "doc_id", "version"]
    rare_shingle = when(col("count").isNull(), col("shingle"))
    flagged_df = materialize(
        shingles_df.join(common_df, ["group", "shingle"], "left").select(
            *doc_key, rare_shingle.alias("rare")
        )
    )

    excess = count("rare") * (100 + threshold_pct) - count("*") * (100 - threshold_pct)
    excess_df = materialize(flagged_df.groupBy(doc_key).agg(excess.alias("excess")))
    members_df = excess_df.groupBy("group", "doc_id").agg(
        F.min("excess").alias("excess")
    )

    rare_df = flagged_df.filter("rare IS NOT NULL").join(
        excess_df.filter("excess > 0"), doc_key
    )
    rename_map = {
        "doc_id": "other",
        "version": "other_version",
        "excess": "other_excess",
    }
    matches_df = rare_df.join(
        rare_df.withColumnsRenamed(rename_map), ["group", "rare"]
    ).filter("doc_id < other")
    overlap_df = matches_df.groupBy("group", *rename_map, *rename_map.values()).count()
    has_enough_overlap = 2 * col("count") * (100 + threshold_pct) >= col(
        "excess"
    ) + col("other_excess")
    pairs_df = (
        overlap_df.filter(has_enough_overlap).select("doc_id", "other").distinct()
    )
    return DistinctiveDocuments(
        members_df.filter("excess > 0").drop("excess"), pairs_df
    )


def _explode_shingles(
    sets_of: Callable[[pa.Array], RaggedArray], batches: Batches
) -> Batches:
    for batch in slice_text_batches(batches):
        shingle_sets = sets_of(batch["text"])
        doc_keys = batch.drop_columns("text").take(shingle_sets.owners)
        yield doc_keys.append_column(
            "shingle", pa.array(shingle_sets.values.view(np.int64))
        )
