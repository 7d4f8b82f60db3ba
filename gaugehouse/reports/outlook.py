"""Subscriber-facing station outlook: the latest actual temperature and upcoming forecasts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, struct, when

from gaugehouse.forecast.features import HORIZONS
from gaugehouse.forecast.issued import FORECAST_PRECEDENCE, filter_valid_forecasts
from gaugehouse.schemas import STATION_KEY


def build_station_outlook(
    stations: DataFrame, daily: DataFrame, forecasts: DataFrame, as_of: date
) -> DataFrame:
    """Add ``actual_date``, ``actual_c`` and ``day1_c`` through ``day3_c``, as known on ``as_of``.

    Stations without readings or forecasts are kept with nulls so that missing data is visible.
    """
    latest_actual = F.max(struct("input_date", "temperature_c"))
    actuals = (
        daily.filter(col("input_date") <= as_of)
        .groupBy(STATION_KEY)
        .agg(
            latest_actual["input_date"].alias("actual_date"),
            latest_actual["temperature_c"].alias("actual_c"),
        )
    )

    def get_latest_forecast(horizon: int) -> Column:
        is_target_date = col("input_date") == date_add(lit(as_of), horizon)
        latest_forecast = F.max(when(is_target_date, struct(*FORECAST_PRECEDENCE)))
        return latest_forecast["temperature_c"].alias(f"day{horizon}_c")

    known_forecasts = filter_valid_forecasts(forecasts).filter(
        (col("as_of") <= as_of) & (col("input_date") > as_of)
    )
    station_forecasts = known_forecasts.groupBy(STATION_KEY).agg(
        *map(get_latest_forecast, HORIZONS)
    )
    return stations.join(actuals, STATION_KEY, "left").join(
        station_forecasts, STATION_KEY, "left"
    )
