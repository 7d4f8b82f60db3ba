"""Readers for input tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.files import Folder
from gaugehouse.schemas import (
    LOOKUP_SCHEMAS,
    PROVINCE_SCHEMA,
    READING_SCHEMA,
    STATION_DAY_SCHEMA,
    STATION_SCHEMA,
)

_PAGE_SCHEMA = (
    "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string"
)

INPUT_SCHEMAS = {
    "raw_readings": f"{READING_SCHEMA}, loaded_at timestamp_ntz",
    "raw_provinces": f"list_date date, {PROVINCE_SCHEMA}",
    "raw_cities": f"list_date date, {STATION_SCHEMA}",
    **LOOKUP_SCHEMAS,
    "index_pages": _PAGE_SCHEMA,
    "station_pages": _PAGE_SCHEMA,
    "reading_pages": _PAGE_SCHEMA,
    "landed_files": "file_id bigint, file_name string, landed_at timestamp_ntz, content string",
    "issued_forecasts": (
        f"issued_at timestamp_ntz, as_of date, {STATION_DAY_SCHEMA}, temperature_c double"
    ),
    "run_requests": (
        "run_id bigint, job_name string, run_kind string, "
        "interval_end timestamp_ntz, started_at timestamp_ntz"
    ),
}

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with an inferred schema, so that a load can detect schema drift."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_text_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of pages or files for parsing.

    Text is normally parsed without a shuffle. A table is repartitioned by its ID only if it is too
    small to produce one split per core, which takes a few megabytes per core.
    """
    df = read_input(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, df.columns[0])


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, with micro-batches sized to the cluster."""
    folder = Folder(spark, data_dir)
    entry = f"{name}.parquet"
    # The streaming file source expects a directory or glob, so pass a single file as a glob.
    source = f"{{{entry}}}" if folder.is_file(entry) else entry
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(folder.path(source))
