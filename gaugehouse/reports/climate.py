"""Temperature and rainfall reports by station and by province."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    date_sub,
    explode,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from gaugehouse.functions.cells import number
from gaugehouse.functions.clock import SLOTS_PER_HOUR, is_slot_time, slot_to_timestamp
from gaugehouse.functions.exact import (
    as_double,
    normalize_carries,
    parse_exact,
    exact_sum,
    to_hundredths,
    rounded_ratio,
    weighted_sum,
)
from gaugehouse.operators.daily import filter_complete_keys
from gaugehouse.operators.dimensions import with_city_en, with_province_en
from gaugehouse.operators.quantiles import compute_histogram_percentiles
from gaugehouse.operators.series import block_window, build_station_series
from gaugehouse.operators.staging import (
    clean_numeric_strings,
    count_values,
    drop_null_rows,
)
from gaugehouse.partitions import repartition_by_keys
from gaugehouse.schemas import READING_KEY, STATION_KEY, STATION_DAY_KEY


def compute_daily_extremes_and_totals(readings: DataFrame) -> DataFrame:
    """Compute low and high temperature, peak wind, rainfall and sunshine per station-day.

    Readings are deduplicated to the latest loaded numeric value per time slot and measure, so
    reloads are not double-counted.
    """
    measures = [
        "temperature_c",
        "wind_speed_max",
        "precipitation_mm",
        "daylight_minutes",
    ]

    def get_latest_value(measure: str) -> Column:
        cell = col(measure)
        record = struct(
            "loaded_at", cell.cast("double").alias("value"), cell.alias("cell")
        )
        return F.max(when(cell.isNotNull(), record)).alias(measure)

    def sum_measure(measure: str) -> Column:
        return as_double(exact_sum(parse_exact(col(f"{measure}.cell"))))

    valid_readings = filter_complete_keys(readings).filter(
        is_slot_time(col("obs_time"))
    )
    partitioned = repartition_by_keys(
        valid_readings.select(*READING_KEY, "loaded_at", *measures), STATION_DAY_KEY
    )
    deduplicated = (
        clean_numeric_strings(partitioned, measures)
        .groupBy("city_code", "obs_time", "input_date", "province_code")
        .agg(*map(get_latest_value, measures))
    )
    temperature = col("temperature_c.value")
    warmest_reading = F.min(
        when(temperature.isNotNull(), struct(-temperature, "obs_time"))
    )
    return deduplicated.groupBy(STATION_DAY_KEY).agg(
        F.min(temperature).alias("low_c"),
        F.max(temperature).alias("high_c"),
        warmest_reading["obs_time"].alias("high_time"),
        F.max("wind_speed_max.value").alias("peak_wind"),
        sum_measure("precipitation_mm").alias("rain_mm"),
        sum_measure("daylight_minutes").alias("sunshine_minutes"),
    )


def build_province_rollup(daily: DataFrame, province_names: DataFrame) -> DataFrame:
    """Aggregate daily temperatures by province and day, with subtotals and a grand total."""
    grains = lit(["province_day", "province", "day", "all"])
    mean = rounded_ratio(F.sum(to_hundredths(col("temperature_c"))), F.count("*") * 100)
    totals = daily.cube("province_code", "input_date").agg(
        grains[grouping_id()].alias("grain"),
        F.count("*").alias("station_days"),
        count_distinct("city_code").alias("stations"),
        mean.alias("mean_c"),
        F.min("temperature_c").alias("min_c"),
        F.max("temperature_c").alias("max_c"),
    )
    return with_province_en(totals, province_names).select(
        "grain",
        "province_code",
        "input_date",
        "province_en",
        "station_days",
        "stations",
        "mean_c",
        "min_c",
        "max_c",
    )


def compute_province_percentiles(readings: DataFrame) -> DataFrame:
    """Compute exact 5th, 50th and 95th percentiles of ten-minute temperatures per province."""
    group_keys = ["province_code"]
    histogram = count_values(
        drop_null_rows(readings, group_keys), group_keys, ["temperature_c"]
    )
    percentile_columns = {"p05_c": 5, "median_c": 50, "p95_c": 95}
    percentiles = compute_histogram_percentiles(
        histogram, group_keys, percentile_columns
    )
    return percentiles.withColumnRenamed("size", "readings")


def rank_warmest_and_coldest(
    daily: DataFrame, city_names: DataFrame, top_k: int = 10
) -> DataFrame:
    """Rank each day's warmest and coldest stations. Tasks shuffle only their local ``top_k``."""
    candidates = daily.withColumn("ranking", explode(lit(["warmest", "coldest"])))
    temperature = col("temperature_c")
    sort_key = when(col("ranking") == "warmest", -temperature).otherwise(temperature)
    rank_window = Window.partitionBy("input_date", "ranking").orderBy(
        sort_key, "city_code", "province_code"
    )
    top_stations = candidates.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(col("place") <= top_k)
    return with_city_en(top_stations, city_names).select(
        "input_date", "ranking", "place", *STATION_KEY, "city_en", "temperature_c"
    )


def find_rolling_rain_peaks(
    readings: DataFrame, window_hours: Sequence[int] = (1, 3, 24)
) -> DataFrame:
    """Find the peak rolling rainfall and its earliest end time per station and window length.

    Each window total is the difference of two running totals, so its cost does not depend on the
    window length.
    """
    series = build_station_series(
        readings, "precipitation_mm", max(window_hours) * SLOTS_PER_HOUR
    )
    blocks = series.withColumn("rain", parse_exact(col("cell")))

    def compute_running_totals(lag_hours: int) -> Column:
        window = block_window().rangeBetween(
            Window.unboundedPreceding, -lag_hours * SLOTS_PER_HOUR
        )
        rain = exact_sum(col("rain"), window)
        count = F.count("*").over(window)
        return struct(rain.alias("rain"), count.alias("readings"))

    def compute_window_totals(hours: int) -> Column:
        end_totals = col("until_0")
        start_totals = col(f"until_{hours}")
        return struct(
            normalize_carries(
                weighted_sum((end_totals["rain"], 1), (start_totals["rain"], -1))
            ).alias("rain"),
            (-col("slot")).alias("earliness"),
            (end_totals["readings"] - start_totals["readings"]).alias("readings"),
            lit(hours).alias("window_hours"),
        )

    window_totals = {
        f"last_{hours}_hours": compute_window_totals(hours) for hours in window_hours
    }
    peaks = (
        blocks.withColumns(
            {
                f"until_{hours}": compute_running_totals(hours)
                for hours in (0, *window_hours)
            }
        )
        .withColumns(window_totals)
        .filter("is_own")
        .groupBy("city_code")
        .agg(array(*map(F.max, window_totals)).alias("peaks"))
    )
    return peaks.select("city_code", inline("peaks")).select(
        "city_code",
        "window_hours",
        as_double(col("rain")).alias("rain_mm"),
        slot_to_timestamp(-col("earliness")).alias("ended_at"),
        "readings",
    )


def find_frost_spells(readings: DataFrame) -> DataFrame:
    """Find each station's runs of consecutive days with a minimum temperature below zero."""
    # Negative values must contain a minus sign, and this filter can be pushed down to the scan.
    candidates = readings.filter(col("temperature_c").contains("-"))
    frost_days = (
        drop_null_rows(candidates, ["input_date", "city_code"])
        .groupBy("city_code", "input_date")
        .agg(F.min(number("temperature_c")).alias("low_c"))
        .filter(col("low_c") < 0)
    )
    row_number = F.row_number().over(
        Window.partitionBy("city_code").orderBy("input_date")
    )
    return (
        frost_days.withColumn("spell", date_sub("input_date", row_number))
        .groupBy("city_code", "spell")
        .agg(
            F.min("input_date").alias("first_date"),
            F.max("input_date").alias("last_date"),
            F.count("*").cast("int").alias("frost_days"),
            F.min("low_c").alias("low_c"),
        )
        .drop("spell")
    )
