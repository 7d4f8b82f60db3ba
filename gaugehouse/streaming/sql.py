"""DuckDB queries for the expected contents of the streaming tables once all input has arrived."""

from gaugehouse.functions.sql import (
    DAILY,
    READING_TIMESTAMP,
    IS_SLOT,
    STATION_DAY_KEY,
    LATEST_FORECASTS,
    PROVINCE_EN,
    STATION_HISTORY,
    daily_summary,
    mean,
    number,
    time_series,
)
from gaugehouse.sources.sql import VALID_FILE_RECORDS

LANDED_STATION_DAYS_SQL = f"""
SELECT {STATION_DAY_KEY}, count(*) AS readings, count(DISTINCT file_id) AS files
FROM {VALID_FILE_RECORDS} GROUP BY {STATION_DAY_KEY}
"""

DISTINCT_READINGS_SQL = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM raw_readings"

COUNTED_DAILY_FACT_SQL = f"""
FROM (SELECT {STATION_DAY_KEY}, count(*) AS readings FROM raw_readings GROUP BY ALL)
JOIN ({daily_summary()}) USING ({STATION_DAY_KEY})
"""

HOURLY_PROVINCE_SQL = f"""
SELECT province_code, date_trunc('hour', {READING_TIMESTAMP} + INTERVAL 50 MINUTES) AS hour_end, province_en,
       count(*) AS readings, {mean(number("temperature_c"))} AS mean_c,
       max({number("wind_speed_max", "DOUBLE")}) AS peak_wind
FROM raw_readings LEFT JOIN {PROVINCE_EN} USING (province_code)
WHERE input_date IS NOT NULL AND province_code IS NOT NULL AND {IS_SLOT}
GROUP BY province_code, hour_end, province_en
"""

CURRENT_CONDITIONS_SQL = f"""
SELECT city_code, instant AS observed_at, value::DOUBLE AS temperature_c, loaded_at
FROM ({time_series("temperature_c")}) QUALIFY instant = max(instant) OVER (PARTITION BY city_code)
"""

RAIN_EVENTS_SQL = f"""
WITH wet AS (
    SELECT city_code, {READING_TIMESTAMP} AS instant, max({number("precipitation_mm")}) AS rain
    FROM raw_readings WHERE input_date IS NOT NULL AND city_code IS NOT NULL AND {IS_SLOT}
    GROUP BY city_code, instant HAVING rain > 0
),
spaced AS (
    SELECT *, instant - lag(instant) OVER (PARTITION BY city_code ORDER BY instant) AS pause
    FROM wet
)
SELECT city_code, min(instant) AS started_at, max(instant) AS ended_at,
       count(*) AS wet_readings, sum(rain)::DOUBLE AS rain_mm
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 1 HOUR)
                  OVER (PARTITION BY city_code ORDER BY instant) AS event
    FROM spaced
) GROUP BY city_code, event
"""

STATION_HISTORY_SQL = f"SELECT *, valid_to IS NULL AS in_use FROM ({STATION_HISTORY})"

TEMPERATURES_SQL = f"""
SELECT {STATION_DAY_KEY}, coalesce(actuals.temperature_c, forecasts.temperature_c) AS temperature_c,
       actuals.temperature_c IS NULL AS is_forecast, forecasts.temperature_c AS forecast_c
FROM {DAILY} AS actuals FULL JOIN {LATEST_FORECASTS} AS forecasts USING ({STATION_DAY_KEY})
"""
