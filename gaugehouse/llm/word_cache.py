"""A task-local cache of word encodings with vectorised lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugehouse.llm.arrays import RaggedArray, hash_spans

_SLOTS_PER_WORD, _BYTES_PER_VALUE = 4, 16


class WordCache:
    """Caches about ``words`` entries in flat arrays, using a third of the memory of a dict.

    A hash collision evicts the existing entry, and the cache is cleared when full.
    """

    def __init__(self, words: int = 1 << 21):
        self._entry_in_slot = np.zeros(_SLOTS_PER_WORD * words, np.int32)
        self._words = _BinaryBuffer(words)
        self._values = _BinaryBuffer(words)

    def get(self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return each word's binary value, computing it on a cache miss. Words must be non-empty."""
        data, offsets = RaggedArray.of_bytes(words)
        hashes = hash_spans(data, offsets[:-1], offsets[1:]).view(np.int64)
        slots = hashes % len(self._entry_in_slot)
        entries = self._entry_in_slot[slots]
        is_miss = pc.not_equal(self._words.take(entries), words.cast(pa.binary()))
        new_words = words.filter(is_miss)
        new_values = compute(new_words)
        values = pc.replace_with_mask(self._values.take(entries), is_miss, new_values)
        self._add(
            slots[np.asarray(is_miss)],
            RaggedArray.of_bytes(new_words),
            RaggedArray.of_bytes(new_values),
        )
        return values

    def _add(self, slots: np.ndarray, words: RaggedArray, values: RaggedArray) -> None:
        if self._words.has_room(words) and self._values.has_room(values):
            self._entry_in_slot[slots] = self._words.count + np.arange(len(slots))
            self._words.append(words)
            self._values.append(values)
        else:
            self._entry_in_slot[:] = 0
            self._words.count = self._values.count = 1


class _BinaryBuffer:
    """A fixed-capacity binary column. Entry 0 is an empty sentinel that unused slots point to."""

    def __init__(self, capacity: int):
        self._data = np.empty(_BYTES_PER_VALUE * capacity, np.uint8)
        self._offsets = np.zeros(capacity + 1, np.int32)
        self.count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)

    def has_room(self, batch: RaggedArray) -> bool:
        enough_bytes = int(self._offsets[self.count]) + len(batch.values) <= len(
            self._data
        )
        return enough_bytes and self.count + len(batch.offsets) <= len(self._offsets)

    def append(self, batch: RaggedArray) -> None:
        used_bytes = self._offsets[self.count]
        self._data[used_bytes : used_bytes + len(batch.values)] = batch.values
        self._offsets[self.count : self.count + len(batch.offsets)] = (
            used_bytes + batch.offsets
        )
        self.count += len(batch.offsets) - 1
