"""Encode full texts as token ids, using a vocabulary file from the ``tokenizers`` library.

Ids are serialised as binary values of little-endian unsigned 32-bit integers; read them with
``numpy.frombuffer(value, "<u4")``.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gaugehouse.llm.arrays import RaggedArray
from gaugehouse.llm.tasks import Batches, slice_text_batches
from gaugehouse.llm.word_cache import WordCache

ID_TYPE = np.dtype("<u4")

# Call overhead exceeds the cost of encoding a word, so batch words that are safe to concatenate.
_WORDS_PER_CALL, _SEPARATOR = 100, " |"
_JOINABLE_PATTERN = r"\A[ \n][^|]*[^|\pZ\pC]\z"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*,.:;?'))
_PROBE_TEXT = "It's a test,  e.g. of 3.50 ways.\n\n\tÉté, f(x), Y!\nEnd... \n"


class Vocabulary(NamedTuple):
    """A tokenizer definition and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, filename: str, end_id: int, folder: str | None = None) -> Self:
        """Load a file from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8"),
            end_id,
        )


def encode_documents(
    batches: Batches, vocabulary: Vocabulary
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each row's ``doc_id`` and token ids, appending ``end_id`` but no other special token."""
    encoder = _get_encoder(vocabulary.definition)
    end_token = np.array([vocabulary.end_id], ID_TYPE)
    for batch in slice_text_batches(batches):
        ids = encoder.encode(batch["text"])
        for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
            yield doc_id, np.concatenate([ids.row(row), end_token])


class CachingWordEncoder:
    """Produces the same ids as the tokenizer, but calls it only for words missing from the cache.

    This requires a tokenizer that never merges across word boundaries. If a probe text shows
    otherwise, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = WordCache()
        self._separator = self._ask(_SEPARATOR)
        self._wordwise = True
        self._wordwise = np.array_equal(
            self.encode(pa.array([_PROBE_TEXT])).values, self._ask(_PROBE_TEXT)
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        data, offsets = RaggedArray.of_bytes(texts)
        is_boundary = (
            _mark_word_ends(data) if self._wordwise else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            RaggedArray(data, word_offsets)
            .to_binary()
            .view(pa.string())
            .dictionary_encode()
        )
        distinct_ids = self._known.get(words.dictionary, self._ask_each)
        ids = RaggedArray.of_bytes(distinct_ids.take(words.indices))
        token_offsets = (
            ids.offsets[np.searchsorted(word_offsets, offsets)] // ID_TYPE.itemsize
        )
        return RaggedArray(ids.values.view(ID_TYPE), token_offsets)

    def _ask_each(self, words: pa.Array) -> pa.Array:
        joinable = pc.and_(
            pc.match_substring_regex(words, _JOINABLE_PATTERN), self._wordwise
        )
        not_joinable = pc.invert(joinable)
        ids = pa.nulls(len(words), pa.binary())
        ids = pc.replace_with_mask(
            ids, joinable, self._ask_together(words.filter(joinable))
        )
        return pc.replace_with_mask(
            ids, not_joinable, self._ask_one_by_one(words.filter(not_joinable))
        )

    def _ask_together(self, words: pa.Array) -> pa.Array:
        if not len(words) or len(self._separator) != 1:
            return self._ask_one_by_one(words)
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ids = np.concatenate(
            [self._ask(_SEPARATOR.join(batch) + _SEPARATOR) for batch in batches]
        )
        ends = np.flatnonzero(ids == self._separator) + 1
        if len(ends) != len(words):
            return self._ask_one_by_one(words)
        return (
            RaggedArray(ids, np.insert(ends, 0, 0))
            .keep_values(ids != self._separator)
            .to_binary()
        )

    def _ask_one_by_one(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [self._ask(word).tobytes() for word in words.to_pylist()], pa.binary()
        )

    def _ask(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)


_get_encoder = lru_cache(maxsize=1)(CachingWordEncoder)


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Mark word ends: a space or newline after a visible character, or punctuation after a letter."""
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    candidates = np.flatnonzero((current <= ord("?")) & (prev > ord(" ")))
    prev2 = prev2[candidates]
    prev = prev[candidates]
    current = current[candidates]
    is_space = (current == ord(" ")) | (current == ord("\n"))
    after_visible = (prev < 0x80) | ~_IS_UNICODE_SPACE_BYTE.take(prev2)
    after_letter = ((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[candidates + 2] = (is_space & after_visible) | (
        _IS_PUNCTUATION.take(current) & after_letter
    )
    return is_word_end
