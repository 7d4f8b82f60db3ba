"""Training window selection and feature engineering for the random forest models."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    unix_date,
    when,
)

from gaugehouse.functions.exact import to_hundredths
from gaugehouse.schemas import MEASURE_COLUMNS, STATION_KEY, STATION_DAY_KEY

WINDOW_DAYS = 10
HORIZONS = (1, 2, 3)


def get_window_dates(as_of: date, window_days: int = WINDOW_DAYS) -> list[date]:
    """Return the ``window_days`` dates up to and including ``as_of``, in ascending order."""
    return [as_of - timedelta(days=offset) for offset in reversed(range(window_days))]


def filter_training_window(
    df: DataFrame, as_of: date, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Filter rows to the ``window_days`` dates up to and including ``as_of``."""
    return df.filter(
        col("input_date").between(get_window_dates(as_of, window_days)[0], as_of)
    )


def build_features(
    daily_df: DataFrame, as_of: date, target: str = "temperature_c"
) -> DataFrame:
    """Build one feature row per station-day and ``horizon`` in the training window.

    Only rows that have a ``label`` or are dated ``as_of`` are returned. Along with the daily
    measures, each row has the target's one-day lag (``previous``), three-day ``trailing_mean``
    and ``running_mean`` since the window start. All use range frames over the calendar date, so
    a missing day never shifts a value.
    """
    station_window = Window.partitionBy(STATION_KEY).orderBy("day_number")

    def target_at_offset(offset: int) -> Column:
        return F.max(target).over(station_window.rangeBetween(offset, offset))

    def rolling_mean(start_offset: int) -> Column:
        frame = station_window.rangeBetween(start_offset, Window.currentRow)
        return F.sum(to_hundredths(col(target))).over(frame) / (
            count("*").over(frame) * 100
        )

    non_null_df = filter_training_window(daily_df, as_of).filter(
        col(target).isNotNull()
    )
    features_df = non_null_df.withColumn(
        "day_number", unix_date("input_date")
    ).withColumns(
        {
            "previous": target_at_offset(-1),
            "trailing_mean": rolling_mean(-2),
            "running_mean": rolling_mean(Window.unboundedPreceding),
            "labels": map_from_arrays(
                lit(list(HORIZONS)), array(*map(target_at_offset, HORIZONS))
            ),
        }
    )
    exploded_df = features_df.select(
        *STATION_DAY_KEY,
        *MEASURE_COLUMNS,
        "previous",
        "trailing_mean",
        "running_mean",
        explode("labels").alias("horizon", "label"),
    )
    return exploded_df.filter(col("label").isNotNull() | (col("input_date") == as_of))


def build_station_windows(daily_df: DataFrame, as_of: date) -> DataFrame:
    """Return one row per station with its ten daily ``temperatures``, null for missing days."""
    temperature = col("temperature_c")
    daily_exprs = (
        F.max(when(col("input_date") == day, temperature))
        for day in get_window_dates(as_of)
    )
    non_null_df = filter_training_window(daily_df, as_of).filter(
        temperature.isNotNull()
    )
    return non_null_df.groupBy(STATION_KEY).agg(
        array(*daily_exprs).alias("temperatures"),
        count("*").cast("int").alias("window_days"),
        F.min(temperature).alias("window_min_c"),
        F.max(temperature).alias("window_max_c"),
        (avg(to_hundredths(temperature)) / 100).alias("window_mean_c"),
    )
