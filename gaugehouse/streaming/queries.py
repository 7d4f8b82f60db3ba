"""Run each stream over all available input in a scratch warehouse and read its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, isnull

from gaugehouse.schemas import STATION_DAY_KEY
from gaugehouse.sources.dataset import read_input, stream_input
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming import history, ingest, product, rain, summaries


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed files into the raw table, then count records and files per station-day."""
    warehouse = Warehouse.scratch(spark)
    files = stream_input(spark, data_dir, "landed_files")
    ingest.load_landed_files(warehouse, files).awaitTermination()
    return (
        warehouse.read("raw.readings")
        .groupBy(STATION_DAY_KEY)
        .agg(count("*").alias("readings"), count_distinct("file_id").alias("files"))
    )


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by reloads from streamed readings, keeping corrections."""
    warehouse = Warehouse.scratch(spark)
    readings = stream_input(spark, data_dir, "raw_readings")
    ingest.drop_copies(warehouse, readings).awaitTermination()
    return warehouse.read("stream.distinct_readings")


def stream_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily fact table from streamed readings, including late-arriving rows."""
    warehouse = Warehouse.scratch(spark)
    readings = stream_input(spark, data_dir, "raw_readings")
    directions = read_input(spark, data_dir, "directions")
    summaries.maintain_daily_fact(warehouse, readings, directions).awaitTermination()
    return warehouse.read("stream.daily_fact")


def stream_hourly_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed readings into hourly temperature and peak wind by province."""
    warehouse = Warehouse.scratch(spark)
    readings = stream_input(spark, data_dir, "raw_readings")
    province_names = read_input(spark, data_dir, "province_names")
    summaries.maintain_hourly_province(
        warehouse, readings, province_names
    ).awaitTermination()
    return warehouse.read("stream.hourly_province").drop("input_date")


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest temperature from streamed readings."""
    warehouse = Warehouse.scratch(spark)
    readings = stream_input(spark, data_dir, "raw_readings")
    summaries.maintain_current_conditions(warehouse, readings).awaitTermination()
    return warehouse.read("stream.current_conditions")


def stream_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each station's rain events from streamed readings."""
    warehouse = Warehouse.scratch(spark)
    readings = stream_input(spark, data_dir, "raw_readings")
    rain.maintain_rain_events(warehouse, readings).awaitTermination()
    return warehouse.read("stream.rain_events").drop("ended_on")


def stream_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 station history from a stream of nightly snapshots."""
    warehouse = Warehouse.scratch(spark)
    snapshots = stream_input(spark, data_dir, "raw_cities")
    history.maintain_station_history(warehouse, snapshots).awaitTermination()
    return warehouse.read("stream.station_history").withColumn(
        "in_use", isnull("valid_to")
    )


def stream_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the forecast and reading streams into the published temperatures."""
    warehouse = Warehouse.scratch(spark)
    readings = stream_input(spark, data_dir, "raw_readings")
    forecasts = stream_input(spark, data_dir, "issued_forecasts")
    product.maintain_temperatures(warehouse, forecasts, readings).awaitTermination()
    published_df = warehouse.read("stream.temperatures")
    return published_df.select(
        *STATION_DAY_KEY, "temperature_c", "is_forecast", "forecast_c"
    )
