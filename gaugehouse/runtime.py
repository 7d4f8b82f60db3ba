"""Cluster helpers: shared scratch storage, lineage truncation and size-checked broadcasts."""

import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugehouse.errors import GaugehouseError
from gaugehouse.files import Folder
from gaugehouse.session import is_local

BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 32 * 1024 * 1024


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, deleted when the application exits."""
    shared = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return f"{_get_app_scratch_dir(spark, shared)}/{uuid4().hex}"


@lru_cache(maxsize=16)
def _get_app_scratch_dir(spark: SparkSession, shared: str | None) -> str:
    if shared is None:
        if not is_local(spark):
            raise GaugehouseError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared = tempfile.gettempdir()
    return Folder(spark, shared).make_temporary(f"gaugehouse-{uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed only once.

    The result survives executor loss, has no lineage, and gives the planner accurate size
    statistics, so Spark broadcasts it only if it is small and can otherwise split skewed keys.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve partitioning and row order within partitions."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(new_scratch_path(df.sparkSession))
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a join input if it fits the row and byte limits; otherwise materialize it."""
    head = df.limit(limit + 1).toArrow()
    if head.num_rows > limit or head.nbytes > BROADCAST_BYTE_LIMIT:
        return materialize(df)
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame for joins, such as one row per day or per partition.

    Converting through Arrow gives a relation of known size that needs no Python worker.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    return broadcast(df) if len(records) <= BROADCAST_ROW_LIMIT else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
