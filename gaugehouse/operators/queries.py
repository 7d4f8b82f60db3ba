"""Queries that run the staging, dimension and rollup models on a directory of input tables.

Intermediate steps are also exposed as queries to help debug unexpected results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gaugehouse.functions import clock
from gaugehouse.operators import daily, dimensions, history, staging
from gaugehouse.operators.compass import translate_directions
from gaugehouse.operators.ids import add_sequential_ids
from gaugehouse.operators.incremental import (
    build_load_decisions,
    compute_prior_watermarks,
)
from gaugehouse.schemas import (
    DIRECTION_COLUMNS,
    MEASURE_COLUMNS,
    READING_KEY,
    STATION_KEY,
    STATION_DAY_KEY,
)
from gaugehouse.sources.dataset import read_input


def numeric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the eight measures to numbers. Invalid values become null and no rows are dropped."""
    readings = read_input(spark, data_dir, "raw_readings")
    return staging.safe_cast(readings.select(*READING_KEY, *MEASURE_COLUMNS))


def english_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate both wind directions of each reading to English compass points."""
    winds = read_input(spark, data_dir, "raw_readings").select(
        *READING_KEY, *DIRECTION_COLUMNS
    )
    return translate_directions(
        winds, DIRECTION_COLUMNS, read_input(spark, data_dir, "directions")
    )


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with a timestamp, numeric measures and English wind directions."""
    readings = read_input(spark, data_dir, "raw_readings")
    return staging.build_typed_readings(
        readings, read_input(spark, data_dir, "directions")
    )


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily mean of the eight measures, rounded to two decimal places."""
    return daily.daily_means(read_input(spark, data_dir, "raw_readings"))


def direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw label per station-day in each of the two wind direction columns."""
    return daily.count_wind_directions(read_input(spark, data_dir, "raw_readings"))


def dominant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent raw labels per station-day, for debugging null prevailing winds."""
    return daily.get_most_frequent_categories(
        direction_counts(spark, data_dir), STATION_DAY_KEY, DIRECTION_COLUMNS
    )


def station_label_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each station's raw direction labels by frequency over its full history."""
    readings = staging.drop_null_rows(
        read_input(spark, data_dir, "raw_readings"), STATION_KEY
    )
    return daily.rank_by_frequency(
        daily.count_categories(readings, STATION_KEY, DIRECTION_COLUMNS), STATION_KEY
    )


def daily_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily prevailing direction for mean wind and peak wind."""
    directions = read_input(spark, data_dir, "directions")
    return daily.get_prevailing_winds(direction_counts(spark, data_dir), directions)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all raw readings into daily means and prevailing winds per station."""
    readings = read_input(spark, data_dir, "raw_readings")
    return daily.build_daily_summary(
        readings, read_input(spark, data_dir, "directions")
    )


def surrogate_ids(spark: SparkSession, data_dir: str, last_id: int = 1000) -> DataFrame:
    """Assign sequential IDs to the raw readings in load order, starting after ``last_id``."""
    load_order = ["loaded_at", *READING_KEY]
    readings = read_input(spark, data_dir, "raw_readings").select(load_order)
    return add_sequential_ids(readings, load_order, last_id)


def load_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high watermark before each load: the latest date across all earlier loads."""
    return compute_prior_watermarks(read_input(spark, data_dir, "raw_readings"))


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's business date, execution date, file name and latest input date."""
    loads = read_input(spark, data_dir, "raw_readings").groupBy("loaded_at")
    day = clock.business_date(col("loaded_at"))
    return loads.agg(F.max("input_date").alias("newest_date")).select(
        "loaded_at",
        day.alias("business_date"),
        clock.format_slash_date(day).alias("execution_date"),
        clock.extract_name(lit("weather"), day).alias("file_name"),
        "newest_date",
    )


def load_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business date, file name and load-or-skip decision for each run request."""
    requests = read_input(spark, data_dir, "run_requests")
    return build_load_decisions(requests, read_input(spark, data_dir, "raw_readings"))


def real_station_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all station snapshot rows except those with null or excluded codes."""
    return dimensions.filter_valid_stations(read_input(spark, data_dir, "raw_cities"))


def clean_station_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged station snapshots, with excluded codes and duplicate rows removed."""
    return dimensions.clean_stations(read_input(spark, data_dir, "raw_cities"))


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest station snapshot, cleaned and enriched with English names."""
    stations = dimensions.get_latest_snapshot(read_input(spark, data_dir, "raw_cities"))
    return dimensions.build_station_dimension(
        stations, read_input(spark, data_dir, "city_names")
    )


def current_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each active station, with its ``valid_from`` date."""
    versions = history.replay_snapshots(
        real_station_rows(spark, data_dir), history.STATIONS
    )
    return history.get_current_versions(versions).drop("valid_to")


def delisted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station versions closed by a hard delete, with the date of any reappearance."""
    versions = history.replay_snapshots(
        real_station_rows(spark, data_dir), history.STATIONS
    )
    return history.find_hard_deletes(versions, history.STATIONS)
