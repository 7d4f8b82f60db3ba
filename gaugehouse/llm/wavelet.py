"""The wavelet matrix of Claude, Navarro and Ordóñez (Information Systems 2015).

A sequence of ids is stored as bit planes, most significant bit first. After each plane the ids are
stably partitioned, zeros before ones, so counting bits (rank) maps a position down the planes and
finding the n-th bit (select) maps it back up.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import Self

import numpy as np

_BLOCK_WORDS, _BLOCK_BITS = 8, 512
# Partition ids in chunks of this size so the working set fits in the CPU cache.
_CHUNK_SIZE = 1 << 16
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


class WaveletMatrix:
    """Stores ``length`` ids as little-endian bit ``planes``, each padded to a block boundary."""

    def __init__(self, planes: bytes, length: int):
        self.planes, self.length = planes, length
        n_blocks = length // _BLOCK_BITS + 1
        self._words = np.frombuffer(planes, "<u8").reshape(-1, n_blocks, _BLOCK_WORDS)
        self.levels = len(self._words)

    @classmethod
    def build(cls, ids: np.ndarray) -> Self:
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        plane_bytes = (len(ids) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(
                np.packbits(bits, bitorder="little").tobytes().ljust(plane_bytes, b"\0")
            )
            ids = np.concatenate(
                [
                    ids[chunk].take(indices)
                    for chunk, indices in _stable_partition_indices(bits)
                ]
            )
        return cls(b"".join(planes), len(ids))

    def decode(self) -> np.ndarray:
        """Reconstruct the original id sequence by inverting each plane's stable partition."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << self.levels) - 1))
        for shift, plane in enumerate(self._words[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.length, bitorder="little"
            )
            ids[self.length - np.count_nonzero(bits) :] |= 1 << shift
            merged = np.empty_like(ids)
            for chunk, indices in _stable_partition_indices(bits.view(bool)):
                merged[chunk][indices], ids = ids[: len(indices)], ids[len(indices) :]
            ids = merged
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``."""
        ids = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self._words):
            bits = (plane.view(np.uint8).ravel()[positions // 8] >> (positions % 8)) & 1
            ids = 2 * ids + bits
            positions = self._follow(level, bits, positions)
        return ids

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in the range ``[start, end)``."""
        lower, upper = self._final_range(
            token, start, self.length if end is None else end
        )
        return int(upper - lower)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        positions = np.arange(*self._final_range(token, 0, self.length))
        for shift, level in enumerate(reversed(range(self.levels))):
            bit = token >> shift & 1
            positions = self._select(level, bit, positions - bit * self._zeros(level))
        return positions

    @cached_property
    def _ones_before_block(self) -> np.ndarray:
        block_popcounts = np.bitwise_count(self._words).sum(axis=2, dtype=np.int64)
        return np.pad(block_popcounts.cumsum(axis=1), ((0, 0), (1, 0)))

    def _zeros(self, level: int) -> int:
        return self.length - self._ones_before_block[level, -1]

    def _final_range(self, token: int, start: int, end: int) -> np.ndarray:
        if not 0 <= token < 1 << self.levels:
            return np.zeros(2, np.int64)
        bounds = np.array([start, end])
        for level, shift in enumerate(reversed(range(self.levels))):
            bounds = self._follow(level, token >> shift & 1, bounds)
        return bounds

    def _follow(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ranks = self._rank(level, positions)
        return np.where(bits, self._zeros(level) + ranks, positions - ranks)

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        rank_in_block = np.bitwise_count(self._words[level, blocks] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self._ones_before_block[level, blocks] + rank_in_block

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = self._ones_before_block[level]
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._words[level, blocks] if bit else ~self._words[level, blocks]
        ranks, rows = ranks - block_ranks[blocks], np.arange(len(ranks))

        popcounts = np.bitwise_count(words)
        precedes_target = popcounts.cumsum(axis=1, dtype=np.int64) <= ranks[:, None]
        word_indices = precedes_target.sum(axis=1)
        ranks = ranks - (popcounts * precedes_target).sum(axis=1, dtype=np.int64)

        bits = np.unpackbits(
            words[rows, word_indices].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        bit_offsets = (bits.cumsum(axis=1, dtype=np.uint8) <= ranks[:, None]).sum(
            axis=1
        )
        return _BLOCK_BITS * blocks + 64 * word_indices + bit_offsets


def _stable_partition_indices(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield chunk slices with chunk-relative indices, first for all zeros and then for all ones."""
    for mask in (~bits, bits):
        for start in range(0, max(len(bits), 1), _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            yield chunk, np.flatnonzero(mask[chunk])
