"""Text statistics: word, symbol and repetition counts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from gaugehouse.llm.arrays import RaggedArray, segment_sums, hash_windows
from gaugehouse.llm.tasks import as_struct, apply_text_udf
from gaugehouse.llm.text import Spans, is_whitespace, find_runs

COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def text_counts(docs: DataFrame) -> Column:
    """Return a struct column of counts for each text. All counts are 0 for null or blank text.

    - ``n_words``: runs of characters other than ASCII whitespace
    - ``word_chars``: code points in words
    - ``n_symbols``: characters in ``SYMBOLS``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by 5-grams that occur more than once in the text
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        counts, _ = compute_text_counts(texts)
        return as_struct(**counts)

    return apply_text_udf(
        docs, count_batch, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    )


def compute_text_counts(texts: pa.Array) -> tuple[dict[str, np.ndarray], RaggedArray]:
    """Return the counts keyed by name, and the word hashes used to compute them."""
    data, offsets = RaggedArray.of_bytes(texts)
    in_word = ~is_whitespace(data)
    words = find_runs(in_word, offsets)
    word_hashes = words.hashes(data)
    is_char_start = (data & 0xC0) != 0x80
    counts = {
        "n_words": word_hashes.lengths,
        "word_chars": segment_sums(in_word & is_char_start, offsets),
        "n_symbols": segment_sums(_IS_SYMBOL.take(data), offsets),
        "n_dup_lines": _count_duplicate_lines(data, offsets, words),
        "n_repeat_words": _count_repeated_words(word_hashes),
    }
    return counts, word_hashes


def _count_duplicate_lines(
    data: np.ndarray, offsets: np.ndarray, words: Spans
) -> np.ndarray:
    lines = find_runs(data != ord("\n"), offsets)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_hashes = lines.hashes(data).keep_values(has_words)
    return line_hashes.lengths - line_hashes.distinct().lengths


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW)
    ngram_hashes = (
        hash_windows(words, REPEAT_WINDOW).values + words.owners.view(np.uint64)
    )[starts]
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    duplicate_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        covered[duplicate_starts + offset] = True
    return segment_sums(covered, words.offsets)
