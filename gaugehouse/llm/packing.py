"""Harmonic packing of tokenised documents into training sequences.

Based on Lee and Lee, "A simple on-line bin-packing algorithm" (JACM 1985). A piece belongs to
class ``k`` if it fits into a sequence ``k`` times but not ``k + 1`` times, and a sequence of that
class holds exactly ``k`` pieces. Only one open sequence is needed per class, so each task packs
its partition in a single streaming pass with no shuffle.

Plain harmonic packing can leave half a sequence empty. To avoid this, a document that would
underfill its slot is split at the next smaller slot size, and the remainder is reclassified. The
smallest pieces, and those in sequences still open when a task ends, are concatenated and chunked.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, monotonically_increasing_id

from gaugehouse.llm.arrays import RaggedArray, lengths_to_offsets
from gaugehouse.llm.tasks import (
    Batches,
    as_struct,
    document_id,
    map_batches,
    sanitized_text,
)
from gaugehouse.llm.tokens import ID_TYPE, Vocabulary, encode_documents

_SEQUENCE_SCHEMA = (
    "harmonic_class int, ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)
_TOKENS_PER_BATCH = 1 << 20


class DocumentPiece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Self, Self]:
        doc_id, doc_tokens, start, ids = self
        head = DocumentPiece(doc_id, doc_tokens, start, ids[:length])
        return head, DocumentPiece(doc_id, doc_tokens, start + length, ids[length:])


@dataclass(frozen=True)
class HarmonicPacking:
    """Harmonic bin packer for sequences of ``capacity`` tokens.

    ``slack`` is the fraction of its slot that a piece may leave unused. Classes 1 to
    ``classes - 1`` hold a fixed number of pieces; the last class is concatenated and chunked.
    """

    capacity: int = 2048
    classes: int = 12
    slack: float = 0.04

    def __post_init__(self):
        if not 1 <= self.classes <= self.capacity or self.slack < 0:
            raise ValueError(
                "classes must be from 1 to the capacity, and slack not negative"
            )

    def cut(self, remainder: DocumentPiece) -> Iterator[tuple[int, DocumentPiece]]:
        """Split a document into slot-sized pieces, yielding ``(harmonic_class, piece)`` pairs."""
        while length := len(remainder.ids):
            harmonic_class = min(self.capacity // length, self.classes)
            if harmonic_class == self.classes or (
                harmonic_class
                and length >= (1 - self.slack) * (self.capacity // harmonic_class)
            ):
                yield harmonic_class, remainder
                return
            head, remainder = remainder.split(self.capacity // (harmonic_class + 1))
            yield min(self.capacity // len(head.ids), self.classes), head

    def fill(
        self, documents: Iterable[DocumentPiece]
    ) -> Iterator[tuple[int, list[DocumentPiece]]]:
        """Pack a stream of documents, yielding ``(harmonic_class, pieces)`` for each sequence."""
        open_bins, buffer = defaultdict(list), []
        for harmonic_class, piece in chain.from_iterable(map(self.cut, documents)):
            if harmonic_class == self.classes:
                yield from self._lay_after(buffer, piece)
                continue
            open_bins[harmonic_class].append(piece)
            if len(open_bins[harmonic_class]) == harmonic_class:
                yield harmonic_class, open_bins.pop(harmonic_class)
        for piece in chain.from_iterable(open_bins.values()):
            yield from self._lay_after(buffer, piece)
        if buffer:
            yield self.classes, buffer

    def _lay_after(
        self, buffer: list[DocumentPiece], remainder: DocumentPiece
    ) -> Iterator[tuple[int, list[DocumentPiece]]]:
        while len(remainder.ids):
            free_capacity = self.capacity - sum(len(piece.ids) for piece in buffer)
            head, remainder = remainder.split(free_capacity)
            buffer.append(head)
            if len(head.ids) == free_capacity:
                yield self.classes, buffer.copy()
                buffer.clear()


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packing: HarmonicPacking = HarmonicPacking(),
) -> DataFrame:
    """Return ``sequence_id``, ``harmonic_class``, unpadded ``ids`` and ``pieces`` per sequence.

    Every token of every input row belongs to exactly one piece, even if ``doc_id`` is null or
    duplicated. Null or empty text encodes to just the end-of-document token. Sequence ids are
    unique but not consecutive, and which documents share a sequence depends on input partitioning.
    """
    pack_fn = partial(_pack_partition, vocabulary, packing)
    sequences = map_batches(
        docs.select(document_id(), sanitized_text()), pack_fn, _SEQUENCE_SCHEMA
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with ``ids`` sliced to that piece.

    ``start`` is the piece's token offset in its document, and ``offset`` is its token offset in
    its sequence.
    """
    pieces = sequences.select(inline("pieces"), "sequence_id", "harmonic_class", "ids")
    bytes_per_id = ID_TYPE.itemsize
    token_ids = expr(
        f"substring(ids, int({bytes_per_id} * offset + 1), int({bytes_per_id} * length))"
    )
    return pieces.withColumn("ids", token_ids)


def _pack_partition(
    vocabulary: Vocabulary, packing: HarmonicPacking, batches: Batches
) -> Batches:
    encoded = encode_documents(batches, vocabulary)
    sequences = packing.fill(
        DocumentPiece(doc_id, len(ids), 0, ids) for doc_id, ids in encoded
    )
    return map(
        _build_sequence_batch,
        batched(sequences, max(1, _TOKENS_PER_BATCH // packing.capacity)),
    )


def _build_sequence_batch(
    sequences: Iterable[tuple[int, list[DocumentPiece]]],
) -> pa.RecordBatch:
    classes, piece_lists = zip(*sequences)
    doc_ids, doc_tokens, starts, ids = zip(*chain.from_iterable(piece_lists))
    piece_counts = np.array(list(map(len, piece_lists)))
    lengths = np.array(list(map(len, ids)))
    piece_offsets = lengths_to_offsets(piece_counts)
    token_offsets = lengths_to_offsets(lengths)
    pieces = as_struct(
        doc_id=pa.array(doc_ids, pa.int64()),
        start=np.array(starts),
        length=lengths,
        doc_tokens=np.array(doc_tokens),
        offset=token_offsets[:-1]
        - np.repeat(token_offsets[piece_offsets[:-1]], piece_counts),
    )
    return pa.record_batch(
        {
            "harmonic_class": np.array(classes, np.int32),
            "ids": RaggedArray(
                np.concatenate(ids), token_offsets[piece_offsets]
            ).to_binary(),
            "pieces": pa.ListArray.from_arrays(piece_offsets.astype(np.int32), pieces),
        }
    )
