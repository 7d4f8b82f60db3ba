"""Extraction and file validation queries. Each takes a SparkSession and an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugehouse.functions.clock import extract_name
from gaugehouse.operators.dimensions import get_latest_snapshot, get_active_stations
from gaugehouse.operators.incremental import get_high_watermark
from gaugehouse.schemas import READING_COLUMNS, READING_SCHEMA
from gaugehouse.sources import landed_files, pages
from gaugehouse.sources.dataset import read_input, read_text_input
from gaugehouse.sources.warehouse import Warehouse


def table_scan(
    spark: SparkSession, data_dir: str, name: str = "raw_readings"
) -> DataFrame:
    """Read an input table by its logical name."""
    return read_input(spark, data_dir, name)


def request_manifest(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 10),
    last_day: date = date(2024, 3, 9),
) -> DataFrame:
    """Build the URL to fetch for each active station and each day in a date range."""
    stations = get_active_stations(
        get_latest_snapshot(read_input(spark, data_dir, "raw_cities"))
    )
    return pages.build_request_manifest(stations, first_day, last_day)


def refetch_list(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 9)
) -> DataFrame:
    """Return the active stations whose fetch for ``day`` is missing, failed or truncated."""
    stations = get_active_stations(
        get_latest_snapshot(read_input(spark, data_dir, "raw_cities"))
    )
    return pages.build_refetch_list(
        stations, read_input(spark, data_dir, "reading_pages"), day
    )


def extract_station_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all raw station links from the archived station list pages."""
    return pages.extract_station_links(read_input(spark, data_dir, "station_pages"))


def extract_current_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw station list from the latest pages, for provinces in the latest index."""
    provinces = get_latest_snapshot(
        pages.extract_provinces(read_input(spark, data_dir, "index_pages"))
    )
    station_pages = read_input(spark, data_dir, "station_pages").withColumn(
        "day", pages.fetch_date()
    )
    latest_pages = pages.filter_by_fetch_date(
        station_pages, get_high_watermark(station_pages, "day") or date.min
    )
    return pages.extract_stations(latest_pages, provinces)


def extract_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all ten-minute readings from the archived station-day pages, with string values."""
    return pages.extract_readings(read_text_input(spark, data_dir, "reading_pages"))


def dated_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export readings with a non-null date to one CSV file per day, then read the files back."""
    day = col("input_date")
    dated_df = read_input(spark, data_dir, "raw_readings").filter(day.isNotNull())
    landing = Warehouse.scratch(spark).landing
    filenames = landing.put_each(
        dated_df.select(READING_COLUMNS), extract_name(lit("weather"), day)
    )
    return landing.read_each(filenames, READING_SCHEMA)


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file would be rejected or is a duplicate, and why."""
    return landed_files.audit_files(read_text_input(spark, data_dir, "landed_files"))
