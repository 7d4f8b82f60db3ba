"""Streaming ingestion of landed files and deduplication of readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, lit
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.operators.incremental import collect_distinct_dates
from gaugehouse.operators.repeats import split_duplicates
from gaugehouse.partitions import repartition_by_keys, needs_repartition
from gaugehouse.runtime import run_concurrently
from gaugehouse.schemas import READING_COLUMNS, STATION_DAY_KEY
from gaugehouse.sources.landed_files import (
    records,
    find_rejected_files,
    filter_valid_files,
)
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.batches import MicroBatch, start


def load_landed_files(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append valid files to the raw table as they land, and quarantine rejected files."""
    raw_table = warehouse.table("raw.readings")
    quarantine_table = warehouse.table("quarantine.files")

    def process_batch(batch: MicroBatch) -> None:
        valid_df = records(filter_valid_files(batch.rows))
        rejected_df = find_rejected_files(batch.rows)
        run_concurrently(
            warehouse.spark,
            lambda: batch.once(
                raw_table, lambda progress: raw_table.append(valid_df, progress)
            ),
            lambda: batch.once(
                quarantine_table,
                lambda progress: quarantine_table.append(rejected_df, progress),
            ),
        )

    return start("landed_files", files, warehouse, process_batch, every)


def drop_copies(
    warehouse: Warehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the first copy of each reading to ``stream.distinct_readings``.

    Copies share their date, so a batch is compared only with the stored rows of its own days.
    A reading that is alone at its station and time has no copy, and skips the comparison.
    """
    table = warehouse.table("stream.distinct_readings")

    def process_batch(batch: MicroBatch) -> None:
        df = batch.rows.withColumn("is_new", lit(True))
        if table.days():
            existing_df = table.read(collect_distinct_dates(batch.rows))
            df = df.unionByName(existing_df.withColumn("is_new", lit(False)))
        unique_df, candidates_df = split_duplicates(df)
        duplicate_groups = repartition_by_keys(candidates_df, STATION_DAY_KEY).groupBy(
            READING_COLUMNS
        )
        deduplicated_df = duplicate_groups.agg(
            bool_and("is_new").alias("is_new")
        ).filter("is_new")
        new_df = unique_df.filter("is_new").unionByName(
            deduplicated_df.hint("rebalance", "input_date")
        )
        table.append(
            new_df.drop("is_new"), gather=needs_repartition(batch.rows, "input_date")
        )

    stream_df = readings.select(READING_COLUMNS)
    return start("distinct_readings", stream_df, warehouse, process_batch, every)
