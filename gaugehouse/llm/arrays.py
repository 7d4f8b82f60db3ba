"""Ragged NumPy arrays that store a list of values per document, and vectorized hash functions."""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> Self:
        """Build a ragged byte array from a string or binary column that has no nulls."""
        column = column.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    @property
    def remaining(self) -> np.ndarray:
        """The number of values from each position to the end of its row, inclusive."""
        return np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.values))

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def keep_values(self, mask: np.ndarray) -> Self:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def keep_rows(self, mask: np.ndarray) -> Self:
        lengths = self.lengths
        return RaggedArray(
            self.values[np.repeat(mask, lengths)], lengths_to_offsets(lengths[mask])
        )

    def distinct(self) -> Self:
        """Return a copy with each row sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return RaggedArray(values, self.offsets).keep_values(is_first[:-1])

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with each row's raw bytes as one value."""
        byte_offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    num_rows, width = matrix.shape
    return RaggedArray(matrix.ravel(), width * np.arange(num_rows + 1)).to_binary()


def binary_to_matrix(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    return RaggedArray.of_bytes(column).values.view(dtype).reshape(len(column), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        width * np.arange(num_rows + 1, dtype=np.int32), matrix.ravel()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment: lengths 2 and 3 give 0 1 0 1 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum along the last axis between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[..., non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=-1, dtype=dtype
    )
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix integers into uniform 64-bit hashes with the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + ODD_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``values[start:end]``, reading eight bytes at a time."""
    data = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    starts, sizes = starts * values.itemsize, (ends - starts) * values.itemsize

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return splitmix64(chunks + bytes_left.view(np.uint64) * ODD_MULTIPLIER)

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    chunk_offsets = 8 * (segment_positions(tail_counts) + 1)
    tail_hashes = hash_chunks(
        starts[span_indices] + chunk_offsets, sizes[span_indices] - chunk_offsets
    )
    hashes[long_spans] += segment_sums(
        tail_hashes, lengths_to_offsets(tail_counts), np.uint64
    )
    return hashes


def hash_windows(hashes: RaggedArray, window_size: int) -> RaggedArray:
    """Hash the sliding window starting at each value, truncating it at the end of the row."""
    count = len(hashes.values)
    remaining = hashes.remaining
    padded = np.concatenate([hashes.values, np.zeros(window_size, np.uint64)])
    combined = hashes.values
    for step in range(1, window_size):
        combined = combined * ODD_MULTIPLIER + padded[step : step + count] * (
            remaining > step
        )
    return RaggedArray(splitmix64(combined), hashes.offsets)
