"""Query entry points for the quality checks; each takes a Spark session and an input directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.daily import daily_temperatures
from gaugehouse.quality import checks, loads, sensors, sketches
from gaugehouse.sources.dataset import read_input
from gaugehouse.sources.warehouse import Warehouse


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the readings for null province or station codes."""
    return checks.not_null_check(read_input(spark, data_dir, "raw_readings"))


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2024, 3, 9)
) -> DataFrame:
    """The age of the newest readings, overall and by station: warn after a day, error after 3."""
    return checks.check_source_freshness(
        read_input(spark, data_dir, "raw_readings"), now
    )


def cell_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that pass or fail the numeric cast, per day and measure."""
    return checks.profile_cell_quality(read_input(spark, data_dir, "raw_readings"))


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and conflicting ten-minute readings per station-day."""
    return checks.check_day_completeness(read_input(spark, data_dir, "raw_readings"))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving rows excluded from the fact tables, per load and day."""
    return loads.build_late_rows_report(read_input(spark, data_dir, "raw_readings"))


def daily_fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days where the incrementally loaded daily fact differs from a full rebuild."""
    return loads.detect_daily_fact_drift(read_input(spark, data_dir, "raw_readings"))


def reading_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a station reported no readings for more than an hour."""
    return sensors.detect_outages(read_input(spark, data_dir, "raw_readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor reported a constant temperature for three hours or more."""
    return sensors.detect_stuck_sensors(read_input(spark, data_dir, "raw_readings"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures more than five degrees above, or below, both adjacent readings."""
    return sensors.detect_temperature_spikes(
        read_input(spark, data_dir, "raw_readings")
    )


def temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperatures to a ten-minute grid, interpolating gaps of up to an hour."""
    return sensors.interpolate_temperature_gaps(
        read_input(spark, data_dir, "raw_readings")
    )


def province_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily temperature outliers relative to other stations in the same province."""
    readings = read_input(spark, data_dir, "raw_readings")
    return sensors.flag_province_outliers(daily_temperatures(readings))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each measure by province, for setting plausibility limits."""
    return sketches.compute_measure_quantiles(
        read_input(spark, data_dir, "raw_readings")
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct readings per day and stations per ten-day window from stored sketches."""
    sketch_table = Warehouse.scratch(spark).table("quality.coverage_sketches")
    sketch_table.replace_days(
        sketches.build_coverage_sketches(read_input(spark, data_dir, "raw_readings"))
    )
    return sketches.estimate_distinct_coverage(sketch_table.read())


def approx_frequent_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent strings that fail the numeric cast for each measure."""
    return sketches.find_frequent_bad_cells(read_input(spark, data_dir, "raw_readings"))
