"""Detect benchmark contamination in training documents using spaced seeds.

A seed is a hash of the words selected by a binary mask, where zeros are wildcards, as in Ma, Tromp
and Li, "PatternHunter" (Bioinformatics 2002). Document seeds are joined to benchmark seeds, and
each hit is verified against its surrounding words, so matches tolerate some word substitutions.
Words are runs of letters and digits; case and punctuation are ignored.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from gaugehouse.llm.arrays import ODD_MULTIPLIER, RaggedArray, matrix_to_lists
from gaugehouse.llm.tasks import (
    Batches,
    document_id,
    map_batches,
    slice_text_batches,
    sanitized_text,
)
from gaugehouse.llm.text import lowercase_and_tokenize
from gaugehouse.runtime import materialize

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SEED_SCHEMA = "seed long, context array<int>, n_words long, start long, end long"
# The Bloom filter has at most 2 ** 22 cells of 8 bytes; each seed sets four bits in a single cell.
_BLOOM_CELL_BITS = 22
_BLOOM_SHIFTS = (12, 18, 24, 30)


@dataclass(frozen=True)
class SpacedSeeds:
    """Settings for finding overlaps of ``window`` words with at most ``substitutions`` mismatches.

    The default masks are lossless for the default settings: at least one mask matches wherever
    the two substitutions occur. Benchmark items shorter than ``window - substitutions`` words must
    match in full. Items shorter than every mask are not specific enough and are never reported.
    """

    masks: tuple[str, ...] = ("10111111", "11101111", "11110010011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if not all("1" in mask and len(mask) <= self.window for mask in self.masks):
            raise ValueError("every mask must select a word and fit into the window")

    @property
    def reach(self) -> range:
        """Word offsets, relative to a seed's start, that a window containing the seed can cover."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``(doc_id, start, end, item_id)`` for each passage that overlaps ``benchmark``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Offsets are in code points, and
    ``end`` is exclusive. If several items match a passage, the smallest id is reported. Duplicate
    rows are reported once.
    """
    return _find_passages(docs, benchmark, seeds).drop("text_hash")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``overlap_chars`` and ``item_id`` for each row.

    ``item_id`` is the smallest matching id. Each row is evaluated on its own text, even if
    ``doc_id`` is null or duplicated. Null and empty texts in either input never match.
    """
    passages_by_doc = _find_passages(docs, benchmark, seeds).groupBy(_DOCUMENT_KEY)
    overlaps = passages_by_doc.agg(F.sum(col("end") - col("start")), F.min("item_id"))
    overlaps = overlaps.toDF("found_id", "found_hash", "overlap_chars", "item_id")
    doc_keys = docs.select("doc_id", _text_hash())
    join_condition = col("doc_id").eqNullSafe(col("found_id")) & expr(
        "text_hash = found_hash"
    )
    return doc_keys.join(overlaps, join_condition, "left").select(
        "doc_id",
        col("overlap_chars").isNotNull().alias("contaminated"),
        coalesce("overlap_chars", lit(0)).alias("overlap_chars"),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contaminated`` would flag, preserving all columns."""
    hit_keys = materialize(
        _find_verified_hits(docs, benchmark, seeds).select(_DOCUMENT_KEY).distinct()
    )
    same_text = xxhash64(docs["text"]) == hit_keys["text_hash"]
    return docs.join(
        hit_keys, docs["doc_id"].eqNullSafe(hit_keys["doc_id"]) & same_text, "left_anti"
    )


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _find_passages(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    hits = _find_verified_hits(docs, benchmark, seeds).groupBy(*_DOCUMENT_KEY, "start")
    hits = hits.agg(F.max("end").alias("end"), F.min("item_id").alias("item_id"))
    doc_window = Window.partitionBy(_DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_hits = hits.withColumn("opens", col("start") > prev_max_end)
    passage_hits = flagged_hits.withColumn(
        "passage", count_if("opens").over(doc_window)
    )
    passages = passage_hits.groupBy(*_DOCUMENT_KEY, "passage").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("item_id").alias("item_id"),
    )
    return passages.drop("passage")


def _find_verified_hits(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    items = benchmark.select(col("item_id").cast("long"), sanitized_text())
    item_seeds = map_batches(
        items, partial(_explode_seeds, seeds, None), f"item_id long, {_SEED_SCHEMA}"
    )
    min_matches = least("n_words", lit(seeds.window - seeds.substitutions)).alias(
        "needed"
    )
    seed_index = item_seeds.groupBy(
        "seed", col("context").alias("item_context"), min_matches
    )
    seed_index = materialize(seed_index.agg(F.min("item_id").alias("item_id")))

    texts = docs.select(document_id(), _text_hash(), sanitized_text())
    extract_seeds = partial(_explode_seeds, seeds, _build_bloom_filter(seed_index))
    hits = map_batches(
        texts, extract_seeds, f"doc_id long, text_hash long, {_SEED_SCHEMA}"
    )
    hits = materialize(hits.withColumn("wording", xxhash64("seed", "context")))

    # Deduplicate so that a (seed, context) pair shared by many documents is verified only once.
    candidates = (
        hits.select("wording", "seed", "context").distinct().join(seed_index, "seed")
    )
    verified = candidates.filter(_max_window_matches(seeds) >= col("needed")).groupBy(
        "wording"
    )
    return hits.join(
        materialize(verified.agg(F.min("item_id").alias("item_id"))), "wording"
    )


def _max_window_matches(seeds: SpacedSeeds) -> Column:
    """Return the maximum number of matching words in any aligned window of the two contexts."""
    match_flags = (
        "zip_with(context, item_context, (own, item) -> int(own = item AND own != 0))"
    )
    window_sum = (
        f"aggregate(slice(equal, first, {seeds.window}), 0, (sum, one) -> sum + one)"
    )
    window_sums = (
        f"transform(sequence(1, {1 - seeds.reach.start}), first -> {window_sum})"
    )
    return expr(
        f"transform(array({match_flags}), equal -> array_max({window_sums}))[0]"
    )


def _build_bloom_filter(seed_index: DataFrame) -> np.ndarray:
    """Build a size-capped Bloom filter that drops most non-benchmark seeds before the shuffle."""
    cell_bits = min((4 * seed_index.count() + 1).bit_length(), _BLOOM_CELL_BITS)
    bit_masks = [
        expr(f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))")
        for shift in _BLOOM_SHIFTS
    ]
    cell_index = shiftrightunsigned("seed", 64 - cell_bits).alias("cell")
    combined_mask = bit_or(
        reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    ).alias("bits")
    nonzero_cells = seed_index.groupBy(cell_index).agg(combined_mask).toArrow()
    cells = np.zeros(1 << cell_bits, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _probe_bloom_filter(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that pass the Bloom filter."""
    cell_values = cells.take((hashes >> (65 - len(cells).bit_length())).view(np.int64))
    indices = np.flatnonzero(cell_values != 0)
    for shift in _BLOOM_SHIFTS:
        indices = indices[
            (cell_values[indices] >> (hashes[indices] >> shift & 63)) & 1 != 0
        ]
    return indices


def _explode_seeds(
    seeds: SpacedSeeds, bloom: np.ndarray | None, batches: Batches
) -> Batches:
    """Explode each text into one row per seed, applying the Bloom filter if one is given."""
    for batch in slice_text_batches(batches):
        (chars, text_starts), spans = lowercase_and_tokenize(batch["text"])
        words = spans.hashes(chars)
        for mask in seeds.masks:
            hashes = _hash_masked_windows(words.values, mask)
            positions = (
                np.arange(len(hashes))
                if bloom is None
                else _probe_bloom_filter(bloom, hashes)
            )
            row_indices = np.searchsorted(words.offsets, positions, "right") - 1
            in_bounds = positions + len(mask) <= words.offsets[row_indices + 1]
            positions = positions[in_bounds]
            row_indices = row_indices[in_bounds]
            keys = batch.drop_columns("text").take(row_indices)
            yield pa.record_batch(
                {
                    **dict(zip(keys.column_names, keys.columns)),
                    "seed": hashes[positions].view(np.int64),
                    "context": matrix_to_lists(
                        _extract_context_hashes(
                            words, row_indices, positions, seeds.reach
                        )
                    ),
                    "n_words": words.lengths[row_indices],
                    "start": spans.starts[positions] - text_starts[row_indices],
                    "end": spans.ends[positions + len(mask) - 1]
                    - text_starts[row_indices],
                }
            )


def _hash_masked_windows(words: np.ndarray, mask: str) -> np.ndarray:
    hashes = np.full(max(len(words) - len(mask) + 1, 0), int(mask, 2), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            hashes *= ODD_MULTIPLIER
            hashes += words[offset : offset + len(hashes)]
    return hashes


def _extract_context_hashes(
    words: RaggedArray,
    row_indices: np.ndarray,
    positions: np.ndarray,
    context_offsets: range,
) -> np.ndarray:
    """Return odd 32-bit hashes of the words around each position, zero-padded outside its text."""
    word_indices = positions[:, None] + np.array(context_offsets)
    in_bounds = (word_indices >= words.offsets[row_indices, None]) & (
        word_indices < words.offsets[row_indices + 1, None]
    )
    return (
        words.values.take(word_indices, mode="clip").astype(np.int32) | 1
    ) * in_bounds
