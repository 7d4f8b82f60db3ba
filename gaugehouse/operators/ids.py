"""Generate sequential IDs in a given order without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from gaugehouse.partitions import estimate_partition_count
from gaugehouse.runtime import materialize, create_small_dataframe


def add_sequential_ids(
    df: DataFrame, order_by: Sequence[str], last_id: int = 0
) -> DataFrame:
    """Prepend a sequential ``id`` starting at ``last_id + 1``, in ascending order with nulls last.

    Rows are range-partitioned, numbered within each partition, then offset by the row counts of
    the preceding partitions. The partitions are materialized first so that the counts and row
    numbers reflect the same partitioning. Ties in ``order_by`` may be split by input partition,
    which avoids skew when many rows are equal. The partition count scales with the row count, so
    the sort size per task stays bounded as the table grows.
    """
    sort_columns = [col(column).asc_nulls_last() for column in order_by]
    partitioned = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            estimate_partition_count(df.sparkSession, df.count()),
            *sort_columns,
            "_origin",
        )
        .sortWithinPartitions(*sort_columns)
    )
    numbered = materialize(
        partitioned.select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_number"),
        )
    )
    partition_stats = numbered.groupBy("_range").agg(F.min("_number"), count("*"))
    offsets, next_id = [], last_id + 1
    for partition_id, first_number, row_count in sorted(partition_stats.collect()):
        offsets.append((partition_id, next_id - first_number))
        next_id += row_count
    with_offsets = numbered.join(
        create_small_dataframe(df.sparkSession, offsets, "_range int, _shift bigint"),
        "_range",
    )
    return with_offsets.select(
        (col("_number") + col("_shift")).alias("id"), *df.columns
    )
