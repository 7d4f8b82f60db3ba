"""Report query entry points. Each takes a SparkSession and a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.daily import daily_temperatures
from gaugehouse.operators.dimensions import (
    get_latest_snapshot,
    build_province_dimension,
    build_station_dimension,
    get_active_stations,
    with_city_en,
    with_province_en,
)
from gaugehouse.reports import climate, network, outlook, similarity, wind
from gaugehouse.schemas import READING_KEY
from gaugehouse.sources.dataset import read_input


def daily_extremes_and_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily low, high, peak wind, and rainfall and sunshine totals."""
    return climate.compute_daily_extremes_and_totals(
        read_input(spark, data_dir, "raw_readings")
    )


def province_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily temperatures by province and day, with subtotals and a grand total."""
    province_names = read_input(spark, data_dir, "province_names")
    return climate.build_province_rollup(
        _read_daily_temperatures(spark, data_dir), province_names
    )


def province_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of all ten-minute temperatures in each province."""
    return climate.compute_province_percentiles(
        read_input(spark, data_dir, "raw_readings")
    )


def warmest_and_coldest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten warmest and ten coldest stations, with English names."""
    city_names = read_input(spark, data_dir, "city_names")
    return climate.rank_warmest_and_coldest(
        _read_daily_temperatures(spark, data_dir), city_names
    )


def rolling_rain_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's peak rainfall over rolling 1-, 3- and 24-hour windows."""
    return climate.find_rolling_rain_peaks(read_input(spark, data_dir, "raw_readings"))


def frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's runs of consecutive frost days."""
    return climate.find_frost_spells(read_input(spark, data_dir, "raw_readings"))


def wind_direction_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank wind directions per station and day."""
    readings = read_input(spark, data_dir, "raw_readings")
    return wind.rank_wind_directions(
        readings, read_input(spark, data_dir, "directions")
    )


def counts_by_compass_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean-wind direction counts cross-joined with all compass points."""
    readings = read_input(spark, data_dir, "raw_readings")
    return wind.count_by_compass_point(
        readings, read_input(spark, data_dir, "directions")
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's share of readings by compass point and speed band."""
    readings = read_input(spark, data_dir, "raw_readings")
    return wind.build_wind_rose(readings, read_input(spark, data_dir, "directions"))


def vector_mean_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily vector mean (resultant) wind."""
    readings = read_input(spark, data_dir, "raw_readings")
    return wind.compute_vector_mean_wind(
        readings, read_input(spark, data_dir, "directions")
    )


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stations with local and English station and province names.

    Also registers the ``dim_city`` and ``dim_province`` temporary views.
    """
    stations = build_station_dimension(
        get_latest_snapshot(read_input(spark, data_dir, "raw_cities")),
        read_input(spark, data_dir, "city_names"),
    )
    provinces = build_province_dimension(
        get_latest_snapshot(read_input(spark, data_dir, "raw_provinces")),
        read_input(spark, data_dir, "province_names"),
    )
    stations.createOrReplaceTempView("dim_city")
    provinces.createOrReplaceTempView("dim_province")
    return network.build_station_directory(stations, provinces)


def station_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations added, returned, removed or changed between nightly snapshots."""
    return network.build_change_log(read_input(spark, data_dir, "raw_cities"))


def station_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station codes that have conflicting rows within a snapshot."""
    return network.find_key_conflicts(read_input(spark, data_dir, "raw_cities"))


def readings_as_of_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each temperature reading with the names and listing status as of its date."""
    return network.label_readings(
        read_input(spark, data_dir, "raw_readings").select(
            *READING_KEY, "temperature_c"
        ),
        read_input(spark, data_dir, "raw_cities"),
        read_input(spark, data_dir, "raw_provinces"),
    )


def network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare active and reporting station counts per province and day."""
    snapshots = read_input(spark, data_dir, "raw_cities")
    return network.compute_network_coverage(
        snapshots, read_input(spark, data_dir, "raw_readings")
    )


def station_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each station code to its lineage, the group of codes that refer to the same site."""
    return network.build_station_lineage(read_input(spark, data_dir, "raw_cities"))


def similar_stations(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 3, 8)
) -> DataFrame:
    """Return each station's three nearest neighbours by recent temperatures."""
    return similarity.find_similar_stations(
        _read_daily_temperatures(spark, data_dir), as_of
    )


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into five climate zones by mean temperature, humidity and wind."""
    return similarity.cluster_stations_by_climate(
        read_input(spark, data_dir, "raw_readings")
    )


def station_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature offset from its province."""
    return similarity.estimate_station_offsets(
        _read_daily_temperatures(spark, data_dir)
    )


def station_outlook(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 7)
) -> DataFrame:
    """Return stations active on ``day`` with English names, latest actual and 3-day forecast."""
    snapshots = read_input(spark, data_dir, "raw_cities")
    stations = get_active_stations(
        get_latest_snapshot(snapshots.filter(snapshots["list_date"] <= day))
    )
    stations = with_province_en(stations, read_input(spark, data_dir, "province_names"))
    stations = with_city_en(stations, read_input(spark, data_dir, "city_names"))
    forecasts = read_input(spark, data_dir, "issued_forecasts")
    return outlook.build_station_outlook(
        stations, _read_daily_temperatures(spark, data_dir), forecasts, day
    )


def _read_daily_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_temperatures(read_input(spark, data_dir, "raw_readings"))
