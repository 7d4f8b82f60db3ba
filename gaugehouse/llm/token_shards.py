"""A tokenised corpus stored as wavelet matrices, which can be searched without decoding them.

The corpus is one sequence of token ids in ascending ``doc_id`` order, sharded at document
boundaries. A shard is one Zstandard-compressed Parquet file with a single row of ``SHARD_SCHEMA``:
the bit planes of its matrix, and the ids and lengths of its documents. Spark writes and commits
the files, so any storage backend works and task retries leave no orphaned shards.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from gaugehouse.llm.arrays import RaggedArray, lengths_to_offsets
from gaugehouse.llm.tasks import Batches, document_id, map_batches, sanitized_text
from gaugehouse.llm.tokens import ID_TYPE, Vocabulary, encode_documents
from gaugehouse.llm.wavelet import WaveletMatrix
from gaugehouse.runtime import create_small_dataframe

# A range is the partition of consecutive documents written by one task; it may span several shards.
SHARD_SCHEMA = (
    "range_number long, start_in_range long, n_tokens long, "
    "doc_ids array<long>, doc_tokens array<long>, planes binary"
)


class Shard(NamedTuple):
    """A loaded shard. ``start`` is its token offset in the corpus; ``offsets`` are shard-local."""

    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    def locate(self, positions: np.ndarray, tokens: np.ndarray) -> dict:
        doc_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return {
            "position": self.start + positions,
            "token": tokens,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.offsets[doc_indices],
        }


class TokenShards:
    """Reader and writer for a directory of token shards."""

    _PLACE_SCHEMA = "position long, token long, doc_id long, offset long"

    def __init__(self, spark: SparkSession, path: str):
        shards_df = spark.read.schema(SHARD_SCHEMA).parquet(path)
        range_sizes = sorted(
            shards_df.groupBy("range_number").agg(F.sum("n_tokens")).collect()
        )
        self._ranges = [range_number for range_number, _ in range_sizes]
        self._range_starts = lengths_to_offsets([size for _, size in range_sizes])
        starts = zip(self._ranges, self._range_starts.tolist())
        self._files = shards_df.join(
            create_small_dataframe(
                spark, starts, "range_number long, range_start long"
            ),
            "range_number",
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        path: str,
        shard_tokens: int = 1 << 22,
    ) -> Self:
        """Tokenise ``docs`` into a new directory, closing each shard once it reaches ``shard_tokens``.

        Every row is written. Null or empty text is encoded as just the end-of-document token.
        Rows with a null ``doc_id`` sort first, and rows with the same ``doc_id`` sort by text.
        """
        partitioned_df = docs.select(document_id(), "text").repartitionByRange("doc_id")
        sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text").select(
            "doc_id", sanitized_text()
        )
        ranges_df = sorted_df.withColumn("range_number", spark_partition_id())
        encode = partial(_encode_range, vocabulary, shard_tokens)
        writer = map_batches(ranges_df, encode, SHARD_SCHEMA).write.option(
            "maxRecordsPerFile", 1
        )
        writer.option("parquet.enable.dictionary", False).parquet(
            path, compression="zstd"
        )
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` in the corpus, ``n_tokens`` and ``ids``."""

        def decode_shard(shard: Shard) -> dict:
            ids = RaggedArray(shard.matrix.decode().astype(ID_TYPE), shard.offsets)
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": ids.lengths,
                "ids": ids.to_binary(),
            }

        return _map_shards(
            self._files,
            decode_shard,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each given ``token``. An empty corpus returns no rows."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard) -> dict:
            counts = [shard.matrix.count(token) for token in unique_tokens.tolist()]
            return {"token": unique_tokens, "occurrences": np.array(counts, np.int64)}

        counts = _map_shards(self._files, count_tokens, "token long, occurrences long")
        return counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of ``token``, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: Shard) -> dict:
            positions = shard.matrix.occurrences(token)
            return shard.locate(positions, np.full(len(positions), token))

        return _map_shards(self._files, find_occurrences, self._PLACE_SCHEMA)

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the same columns as ``occurrences`` for ``positions``, skipping any out of range."""
        unique_positions = np.unique(np.array(positions, np.int64))
        unique_positions = unique_positions[
            (unique_positions >= 0) & (unique_positions < self._range_starts[-1])
        ]
        range_indices = np.unique(
            np.searchsorted(self._range_starts, unique_positions, "right") - 1
        )
        shards_df = self._files.filter(
            col("range_number").isin([self._ranges[i] for i in range_indices])
        )

        def read_tokens(shard: Shard) -> dict:
            local_positions = unique_positions - shard.start
            local_positions = local_positions[
                (local_positions >= 0) & (local_positions < shard.matrix.length)
            ]
            return shard.locate(local_positions, shard.matrix.access(local_positions))

        return _map_shards(shards_df, read_tokens, self._PLACE_SCHEMA)


def _encode_range(
    vocabulary: Vocabulary, shard_tokens: int, batches: Batches
) -> Batches:
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    range_number = first_batch["range_number"][0].as_py()
    tokens_written = 0
    documents = encode_documents(chain([first_batch], batches), vocabulary)
    while shard_docs := list(_take_tokens(documents, shard_tokens)):
        doc_ids, ids = zip(*shard_docs)
        matrix = WaveletMatrix.build(np.concatenate(ids))
        yield pa.record_batch(
            {
                "range_number": [range_number],
                "start_in_range": [tokens_written],
                "n_tokens": [matrix.length],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_tokens": [list(map(len, ids))],
                "planes": [matrix.planes],
            }
        )
        tokens_written += matrix.length


def _take_tokens(documents: Iterator[tuple], tokens_needed: int) -> Iterator[tuple]:
    for doc_id, ids in documents:
        yield doc_id, ids
        if (tokens_needed := tokens_needed - len(ids)) <= 0:
            return


def _map_shards(
    shards_df: DataFrame, func: Callable[[Shard], dict], schema: str
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        for row in chain.from_iterable(batch.to_struct_array() for batch in batches):
            shard = Shard(
                start=row["range_start"].as_py() + row["start_in_range"].as_py(),
                doc_ids=row["doc_ids"].values,
                offsets=lengths_to_offsets(row["doc_tokens"].values.to_numpy()),
                matrix=WaveletMatrix(row["planes"].as_py(), row["n_tokens"].as_py()),
            )
            yield pa.record_batch(func(shard))

    return map_batches(shards_df, process_partition, schema)
