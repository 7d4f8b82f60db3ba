"""Province and station dimensions, and the archive of nightly snapshots they are built from."""

from bisect import bisect_right
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gaugehouse.operators.incremental import collect_distinct_dates, get_high_watermark
from gaugehouse.operators.staging import exclude_codes, drop_null_rows
from gaugehouse.runtime import create_small_dataframe
from gaugehouse.schemas import STATION_KEY

# Codes that appear in the source's station lists but should not be loaded.
EXCLUDED_STATION_CODES = ("N/A", "00", "47639")


def filter_valid_stations(
    df: DataFrame, excluded_codes: Sequence[str] = EXCLUDED_STATION_CODES
) -> DataFrame:
    """Keep rows whose station code is present and not excluded."""
    return exclude_codes(df, "city_code", excluded_codes)


def clean_stations(
    df: DataFrame, excluded_codes: Sequence[str] = EXCLUDED_STATION_CODES
) -> DataFrame:
    """Apply ``filter_valid_stations`` and drop exact duplicates. Codes may still be non-unique."""
    return filter_valid_stations(df, excluded_codes).distinct()


def build_province_dimension(
    provinces: DataFrame, province_names: DataFrame
) -> DataFrame:
    """Add ``province_en`` to a province list; codes missing from the lookup get null."""
    enriched_df = with_province_en(provinces, province_names)
    return enriched_df.select("province_code", "province_name", "province_en", "url")


def build_station_dimension(
    stations: DataFrame,
    city_names: DataFrame,
    excluded_codes: Sequence[str] = EXCLUDED_STATION_CODES,
) -> DataFrame:
    """Clean a station list and add ``city_en``. Duplicate codes in the lookup fan out the join."""
    lookup_df = city_names.select("city_code", col("city_name").alias("city_en"))
    enriched_df = clean_stations(stations, excluded_codes).join(
        lookup_df, "city_code", "left"
    )
    return enriched_df.select(
        "city_code", "city_name", "city_en", "province_code", "url"
    )


def with_province_en(df: DataFrame, province_names: DataFrame) -> DataFrame:
    lookup_df = province_names.select(
        "province_code", col("province_name").alias("province_en")
    )
    return df.join(lookup_df, "province_code", "left")


def with_city_en(df: DataFrame, city_names: DataFrame) -> DataFrame:
    """Add the minimum ``city_en`` per code, as the manually maintained lookup may have duplicates."""
    lookup_df = city_names.groupBy("city_code").agg(F.min("city_name").alias("city_en"))
    return df.join(lookup_df, "city_code", "left")


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows with the latest ``list_date``; the date filter is pushed down to the scan."""
    latest_date = lit(get_high_watermark(snapshots, "list_date"))
    return snapshots.filter(col("list_date") == latest_date).drop("list_date")


def get_active_stations(
    station_list: DataFrame, excluded_codes: Sequence[str] = EXCLUDED_STATION_CODES
) -> DataFrame:
    """Return the distinct valid province and station code pairs in a station list."""
    return (
        drop_null_rows(filter_valid_stations(station_list, excluded_codes), STATION_KEY)
        .select(STATION_KEY)
        .distinct()
    )


def get_effective_snapshot_dates(
    snapshots: DataFrame, input_dates: Collection[date | None]
) -> DataFrame:
    """Map each ``input_date`` to the latest ``list_date`` on or before it, omitting unmatched dates."""
    snapshot_dates = sorted(collect_distinct_dates(snapshots, "list_date"))
    positions = (
        (day, bisect_right(snapshot_dates, day))
        for day in input_dates
        if day is not None
    )
    date_pairs = [
        (day, snapshot_dates[position - 1]) for day, position in positions if position
    ]
    return create_small_dataframe(
        snapshots.sparkSession, date_pairs, "input_date date, list_date date"
    )
