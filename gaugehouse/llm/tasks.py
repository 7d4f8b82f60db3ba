"""Helpers for running vectorised Python over documents in Arrow batches of about 1 MB."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from gaugehouse.files import Folder
from gaugehouse.runtime import materialize, new_scratch_path

type Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, which caps the row count in a slice of very short texts.
_ROW_BYTES = 256
# Spark's default limit is 64 MB, and each batch is held in several off-heap buffers.
_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
_ARCHIVE_NAME = "gaugehouse-tasks.zip"
_SHIP_LIBRARY_LOCK = Lock()


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def apply_text_udf(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the texts of ``docs`` as an Arrow UDF that returns one value per row."""
    prepare_session(docs.sparkSession)

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([func(batch_slice["text"]) for batch_slice in slices])

    return arrow_udf(apply_to_slices, return_type)(sanitized_text())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by ``key`` (a long) and then ``doc_id``.

    Unlike ``applyInArrow``, one call processes many small groups. The caller must limit group size.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key, "doc_id")
    return map_batches(
        sorted_df, lambda batches: map(func, _rebatch_by_group(batches, key)), schema
    )


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Materialize a table far smaller than the corpus as one file per core, not per shuffle partition."""
    return materialize(df.repartition(df.sparkSession.sparkContext.defaultParallelism))


def slice_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in _slice_bounds(batch["text"]):
            yield batch[start:end]
        # Workers are reused, and numpy cannot use freed memory that Arrow's pool retains.
        pa.default_memory_pool().release_unused()


def as_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def prepare_session(spark: SparkSession) -> None:
    """Ship the library and limit the Arrow batch size, unless a size is already configured."""
    ship_library(spark)
    if spark.conf.get(_BATCH_OPTION, None) is None:
        spark.conf.set(_BATCH_OPTION, _BATCH_BYTES)


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors once, so that it need not be installed on them."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    with _SHIP_LIBRARY_LOCK:
        if not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            folder = Folder(spark, new_scratch_path(spark))
            folder.write_bytes(_ARCHIVE_NAME, _zip_sources(package_dir))
            spark.sparkContext.addPyFile(folder.path(_ARCHIVE_NAME))


def _zip_sources(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()


def _slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // SLICE_BYTES)) + 1
    return pairwise([0, *split_indices.tolist(), len(texts)])


def _rebatch_by_group(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    buffer, buffered_key = [], None
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            batch_slice = batch.slice(start, rows_per_slice)
            keys = batch_slice[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (buffer and buffered_key != keys[-1]):
                yield pa.concat_batches([*buffer, batch_slice[:last_group_start]])
                buffer = []
            buffer.append(batch_slice[last_group_start:])
            buffered_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)
