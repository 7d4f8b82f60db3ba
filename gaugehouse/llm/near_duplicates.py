"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Find candidate groups among the rest using chosen-path trees over MinHash signatures.
3. Merge overlapping groups into candidate clusters (the ``family`` column), and shuffle each
   cluster's texts together once to verify its edges on the full shingle sets. Only a spanning
   forest is kept, never all pairs.
4. Hash-partition clusters that are too large for one task into blocks. If a group still spans
   several connected components, compare the documents outside its largest component with all
   group members, two blocks at a time.
5. If many documents are outside the largest component, as with templated pages, first use their
   rare shingles to prune comparisons between them.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gaugehouse.llm.arrays import RaggedArray, splitmix64, segment_sums, hash_windows
from gaugehouse.llm.chosen_path import ChosenPathForest, minhash, find_candidate_groups
from gaugehouse.llm.components import label_components
from gaugehouse.llm.crowds import find_distinctive_documents
from gaugehouse.llm.tasks import (
    as_struct,
    document_id,
    map_groups,
    apply_text_udf,
    materialize_compacted,
    sanitized_text,
)
from gaugehouse.llm.text import ascii_lower, is_whitespace, find_runs
from gaugehouse.runtime import broadcast_if_small, materialize

_FINGERPRINT_COLUMNS = ["set_sum", "set_check"]
_SKETCH_SCHEMA = (
    "n_shingles long, set_sum long, set_check long, signature binary, parities int"
)
# Per-row overhead added to a document's size in bytes; caps the rows in a block of tiny documents.
_ROW_WEIGHT = 1200
_MIN_ROWS_PER_BLOCK = 4
# With at most this many blocks outside the largest component, comparing them all is cheaper than
# counting their shingles.
_SMALL_BLOCK_COUNT = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose Jaccard similarity is at least ``percent`` percent.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. A task verifies about ``block_bytes`` of text at
    a time.
    """

    shingle_words: int = 5
    percent: int = 80
    forest: ChosenPathForest = ChosenPathForest()
    block_bytes: int = 3_000_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 50 to 100"
            )


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component and identifies the document that
    is kept. Rows with no words or a null id match nothing and are always kept. Rows that share an
    id are treated as one document with the edges of all their texts.
    """
    sketch = apply_text_udf(
        docs, partial(_compute_sketches, similarity.shingle_words), _SKETCH_SCHEMA
    )
    sketches = materialize(
        docs.select(document_id(), sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    signature_aggs = [first(name).alias(name) for name in ("signature", "parities")]
    unique_sketches = materialize(
        valid_sketches.groupBy(_FINGERPRINT_COLUMNS).agg(
            F.min("doc_id").alias("doc_id"), *signature_aggs
        )
    )
    exact_matches = valid_sketches.join(
        unique_sketches.select(*_FINGERPRINT_COLUMNS, col("doc_id").alias("other")),
        _FINGERPRINT_COLUMNS,
    )
    edges = exact_matches.select("doc_id", "other").union(
        _find_near_duplicate_edges(docs, unique_sketches, similarity)
    )

    component_id = coalesce("component_id", "doc_id")
    return sketches.join(label_components(edges), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates and deduplicate on ``(doc_id, text)``, preserving all columns.

    Only rows with duplicate ids are compared by text. The rest are filtered by id, which needs no
    shuffle as long as Spark can broadcast the ids to drop.
    """
    by_id = find_duplicate_clusters(docs, similarity).groupBy(
        col("doc_id").alias("id"), "kept"
    )
    flagged_ids = materialize(by_id.count().filter("NOT kept OR count > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["id"]), how)

    unique_docs = filter_by_ids(flagged_ids, "left_anti")
    repeated_ids = flagged_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(materialize(repeated_ids), "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the distinct shingles of each text as 64-bit hashes."""
    data, offsets = RaggedArray.of_bytes(texts)
    words = find_runs(~is_whitespace(data), offsets).hashes(ascii_lower(data))
    is_complete = words.remaining >= np.repeat(
        np.minimum(words.lengths, shingle_words), words.lengths
    )
    return hash_windows(words, shingle_words).keep_values(is_complete).distinct()


def _compute_sketches(shingle_words: int, texts: pa.Array) -> pa.Array:
    shingles = shingle_sets(texts, shingle_words)
    return as_struct(
        n_shingles=shingles.lengths,
        set_sum=segment_sums(shingles.values.view(np.int64), shingles.offsets),
        set_check=segment_sums(
            splitmix64(shingles.values).view(np.int64), shingles.offsets
        ),
        **minhash(shingles),
    )


def _find_near_duplicate_edges(
    docs: DataFrame, unique_sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    groups = materialize_compacted(
        find_candidate_groups(
            unique_sketches, similarity.percent / 100, similarity.forest
        )
    )
    candidate_clusters = label_components(groups.select("doc_id", "first_id")).toDF(
        "doc_id", "family"
    )
    max_weight = lit(similarity.block_bytes // _MIN_ROWS_PER_BLOCK)
    weight = least(octet_length("text") + _ROW_WEIGHT, max_weight).alias("weight")
    texts = docs.select(document_id(), sanitized_text()).select("*", weight)
    candidates = materialize(texts.join(candidate_clusters, "doc_id").distinct())
    n_blocks = ceil(F.sum("weight") / similarity.block_bytes).alias("blocks")
    large_clusters = broadcast_if_small(
        candidates.groupBy("family").agg(n_blocks).filter("blocks > 1")
    )

    # Partition large clusters twice with different salts, so overlapping blocks connect most of
    # their documents. Other clusters have no block count and get a single null block.
    block_ids = [
        pmod(xxhash64("doc_id", lit(salt)), "blocks") * 2 + salt for salt in (0, 1)
    ]
    partitioned = candidates.join(large_clusters, "family", "left").withColumn(
        "block", explode(array_distinct(array(*block_ids)))
    )
    edges = materialize_compacted(
        _verify_candidates(partitioned, xxhash64("family", "block"), similarity)
    )
    if large_clusters.isEmpty():
        return edges

    large_cluster_docs = candidates.join(large_clusters, "family", "left_semi")
    components = label_components(edges.join(large_cluster_docs, "doc_id", "left_semi"))
    members = _with_known_components(
        groups.join(large_cluster_docs, "doc_id"), components
    )
    texts = large_cluster_docs.select("doc_id", "text")
    paired_docs = _build_candidate_pairings(members, texts, similarity).join(
        texts, "doc_id"
    )
    return edges.union(
        materialize_compacted(
            _verify_candidates(paired_docs, col("pairing"), similarity)
        )
    )


def _with_known_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(group, doc_id, weight, part)`` rows, where ``part`` is the known component.

    Documents in the same component do not need to be compared again.
    """
    # Merge the dense nodes of a candidate cluster, since they contain nearly the same documents.
    group = (
        when(col("dense"), xxhash64("family")).otherwise(col("group")).alias("group")
    )
    component_id = coalesce("component_id", "doc_id").alias("part")
    members = members.join(components, "doc_id", "left")
    return materialize_compacted(
        members.select(group, "doc_id", "weight", component_id).distinct()
    )


def _build_candidate_pairings(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(pairing, doc_id)`` rows that co-locate each group's unresolved candidate pairs."""
    plans = _plan_blocks(members, similarity)
    large_groups = plans.filter(col("outer") > _SMALL_BLOCK_COUNT)
    if large_groups.isEmpty():
        return _pair_blocks(members, plans)

    outer_members = members.join(large_groups, "group").filter("part != main_part")
    outer_docs = (
        outer_members.select("group", "doc_id").distinct().join(texts, "doc_id")
    )
    shingle_fn = partial(shingle_sets, shingle_words=similarity.shingle_words)
    distinctive = find_distinctive_documents(outer_docs, shingle_fn, similarity.percent)
    # Treat a group's distinctive members as one component by setting their `part` to null.
    flags = distinctive.members.withColumn("distinctive", lit(True))
    component_id = when(col("distinctive").isNull(), col("part"))
    members = materialize(
        members.join(flags, ["group", "doc_id"], "left").withColumn(
            "part", component_id
        )
    )
    pairs = distinctive.pairs.select(
        xxhash64("doc_id", "other"), explode(array("doc_id", "other"))
    )
    return _pair_blocks(members, _plan_blocks(members, similarity)).union(pairs)


def _plan_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute block counts for each group that spans multiple components.

    ``inner`` counts the blocks of the largest component, ``main_part``; ``outer`` counts the rest.
    """
    block_weight = similarity.block_bytes / 2
    component_weights = members.groupBy("group", "part").agg(
        F.sum("weight").alias("weight")
    )
    plans = component_weights.groupBy("group").agg(
        max_by("part", "weight").alias("main_part"),
        ceil(F.max("weight") / block_weight).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outer"),
    )
    return broadcast_if_small(plans.filter(col("outer") > 0))


def _pair_blocks(members: DataFrame, plans: DataFrame) -> DataFrame:
    members_with_plan = members.join(plans, "group")
    # Blocks of the largest component get negative ids and need no comparison with each other.
    in_main = col("part").eqNullSafe(col("main_part"))
    doc_hash = xxhash64("doc_id")
    block = when(in_main, -1 - pmod(doc_hash, "inner")).otherwise(
        pmod(doc_hash, "outer")
    )
    min_partner = when(in_main, 0).otherwise(-col("inner"))
    partner = explode(array_remove(sequence(min_partner, col("outer") - 1), block))
    block_pairs = members_with_plan.select(
        "group", "doc_id", block.alias("block"), partner.alias("partner")
    )
    pairing_key = xxhash64(
        "group", least("block", "partner"), greatest("block", "partner")
    )
    return block_pairs.select(pairing_key.alias("pairing"), "doc_id")


def _verify_candidates(
    rows: DataFrame, group_key: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Link each document to the smallest id in its verified component, per ``group_key``."""
    keyed_rows = rows.select(group_key.alias("unit"), "doc_id", "text")
    return map_groups(
        keyed_rows,
        "unit",
        partial(_verify_candidate_batch, similarity),
        "doc_id long, other long",
    )


def _verify_candidate_batch(
    similarity: SimilarityConfig, rows: pa.RecordBatch
) -> pa.RecordBatch:
    hashes, offsets = shingle_sets(rows["text"], similarity.shingle_words)
    _, group_starts = np.unique(rows["unit"].to_numpy(), return_index=True)
    roots = np.empty(len(rows), np.int64)
    for start, end in pairwise([*group_starts, len(rows)]):
        bounds = offsets[start : end + 1]
        sets = RaggedArray(hashes[bounds[0] : bounds[-1]], bounds - bounds[0])
        roots[start:end] = start + _label_similar_sets(sets, similarity.percent)
    duplicate_indices = np.flatnonzero(roots != np.arange(len(rows)))
    doc_ids = rows["doc_id"].to_numpy()
    return pa.record_batch(
        {
            "doc_id": doc_ids[duplicate_indices],
            "other": doc_ids[roots[duplicate_indices]],
        }
    )


def _label_similar_sets(sets: RaggedArray, percent: int) -> np.ndarray:
    """Label connected components by graph search, comparing each set only with unvisited sets."""
    unique_hashes, codes = np.unique(sets.values, return_inverse=True)
    sets, sizes, in_probe = (
        RaggedArray(codes, sets.offsets),
        sets.lengths,
        np.zeros(len(unique_hashes), bool),
    )
    roots = np.arange(len(sizes))
    unvisited = np.arange(len(sizes))
    unvisited_sets = sets
    stack = []
    while len(unvisited) > (0 if stack else 1):
        probe = stack.pop() if stack else unvisited[0]
        in_probe[sets.row(probe)] = True
        intersection_sizes = segment_sums(
            in_probe.take(unvisited_sets.values), unvisited_sets.offsets
        )
        in_probe[sets.row(probe)] = False
        is_similar = 100 * intersection_sizes >= percent * (
            sizes[probe] + sizes[unvisited] - intersection_sizes
        )
        if len(neighbours := unvisited[is_similar]):
            # Empty sets are equal to each other but must not be treated as duplicates.
            roots[neighbours] = roots[probe] if sizes[probe] else neighbours
            stack.extend(neighbours[neighbours != probe])
            unvisited = unvisited[~is_similar]
            unvisited_sets = unvisited_sets.keep_rows(~is_similar)
    return roots
