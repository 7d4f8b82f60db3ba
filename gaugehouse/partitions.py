"""Partition sizing based on row counts rather than byte sizes.

Readings compress so well that a partition of ordinary size on disk can fill gigabytes in memory.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    spark_partition_id,
    when,
    xxhash64,
)

ROWS_PER_TASK = 1_000_000
MIN_ROWS_PER_FILE = 20_000
MAX_OPEN_FILES = 64

_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_writes: Counter[SparkSession] = Counter()
_writes_lock = Lock()


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses every core and limits tasks to about ``ROWS_PER_TASK``."""
    return max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shuffle once into bounded partitions for all aggregations and windows over ``keys``.

    Intended for high-cardinality aggregations, where map-side aggregation only sorts and spills.
    If any group exceeds ``ROWS_PER_TASK``, return ``df`` unchanged to keep map-side aggregation.
    """
    group_counts = df.groupBy(xxhash64(*keys)).count()
    total_rows, max_group_size = group_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not total_rows or max_group_size > ROWS_PER_TASK:
        return df
    return df.repartition(estimate_partition_count(df.sparkSession, total_rows), *keys)


def needs_repartition(df: DataFrame, column: str) -> bool:
    """Return whether ``df`` should be repartitioned before a write partitioned by ``column``.

    The write produces one file per task and value. Repartitioning is needed if those files would be
    needlessly small, or if a task has too many values to keep their files open and too many rows to
    sort instead.
    """
    task_values = df.select(
        spark_partition_id().alias("task"), col(column).alias("value")
    )
    rows_per_file = task_values.groupBy("task", "value").count()
    stats = rows_per_file.groupingSets([["task"], ["value"]], "task", "value").agg(
        count("*").alias("files"), F.sum("count").alias("rows")
    )
    is_value_group = col("task").isNull()
    needs_large_sort = (col("files") >= MAX_OPEN_FILES) & (col("rows") > ROWS_PER_TASK)
    extra_files, total_rows, has_oversized_task = stats.agg(
        F.sum(when(is_value_group, col("files") - 1)),
        F.sum(when(is_value_group, col("rows"))),
        bool_or(~is_value_group & needs_large_sort),
    ).first()
    return bool(total_rows) and (
        has_oversized_task or extra_files * MIN_ROWS_PER_FILE > total_rows
    )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers so partitioned writes can skip the per-task sort.

    A task falls back to sorting its remaining rows once it reaches ``MAX_OPEN_FILES``. The setting
    applies until all overlapping writes finish. A user-configured value is never overridden.
    """
    with _writes_lock:
        owns_conf = (
            spark in _writes or spark.conf.get(_MAX_WRITERS_CONF_KEY, None) is None
        )
        if owns_conf:
            spark.conf.set(_MAX_WRITERS_CONF_KEY, MAX_OPEN_FILES)
            _writes[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _writes_lock:
                _writes[spark] -= 1
                if not _writes[spark]:
                    del _writes[spark]
                    spark.conf.unset(_MAX_WRITERS_CONF_KEY)
