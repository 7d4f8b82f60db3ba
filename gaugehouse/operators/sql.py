"""DuckDB SQL equivalents of the staging, dimension and rollup queries."""

from gaugehouse.functions.sql import (
    HAS_KEY,
    READING_TIMESTAMP,
    IS_SLOT,
    STATION_DAY_KEY,
    STATION_HISTORY,
    STATION_SNAPSHOTS,
    daily_means,
    daily_summary,
    daily_winds,
    number,
)
from gaugehouse.schemas import MEASURE_COLUMNS

_NUMBERS = ", ".join(f"{number(name, 'DOUBLE')} AS {name}" for name in MEASURE_COLUMNS)

_ENGLISH_DIRECTIONS = """
       mean_wind.direction_en AS wind_direction_avg, peak_wind.direction_en AS wind_direction_max
FROM raw_readings
LEFT JOIN directions AS mean_wind ON mean_wind.direction_ja = raw_readings.wind_direction_avg
LEFT JOIN directions AS peak_wind ON peak_wind.direction_ja = raw_readings.wind_direction_max
"""

NUMERIC_READINGS_SQL = (
    f"SELECT {STATION_DAY_KEY}, obs_time, {_NUMBERS} FROM raw_readings"
)
ENGLISH_DIRECTIONS_SQL = f"SELECT {STATION_DAY_KEY}, obs_time, {_ENGLISH_DIRECTIONS}"

TYPED_READINGS_SQL = f"""
SELECT {STATION_DAY_KEY}, CASE WHEN {IS_SLOT} THEN {READING_TIMESTAMP} END AS observed_at, {_NUMBERS},
{_ENGLISH_DIRECTIONS}
"""

_LABELS = """raw_readings UNPIVOT INCLUDE NULLS (
    label FOR column_name IN (wind_direction_avg, wind_direction_max))"""

DIRECTION_COUNTS_SQL = f"""
SELECT {STATION_DAY_KEY}, column_name, label, count(*) AS readings FROM {_LABELS} WHERE {HAS_KEY} GROUP BY ALL
"""

DOMINANT_LABELS_SQL = f"""
SELECT {STATION_DAY_KEY},
       first(label ORDER BY readings DESC, label NULLS LAST)
           FILTER (column_name = 'wind_direction_avg') AS wind_direction_avg,
       first(label ORDER BY readings DESC, label NULLS LAST)
           FILTER (column_name = 'wind_direction_max') AS wind_direction_max
FROM ({DIRECTION_COUNTS_SQL}) GROUP BY {STATION_DAY_KEY}
"""

STATION_LABEL_RANKS_SQL = f"""
SELECT province_code, city_code, column_name, label, count(*) AS readings,
       row_number() OVER (
           PARTITION BY province_code, city_code, column_name
           ORDER BY count(*) DESC, label NULLS LAST)::INT AS frequency_rank
FROM {_LABELS} WHERE province_code IS NOT NULL AND city_code IS NOT NULL
GROUP BY province_code, city_code, column_name, label
"""

DAILY_SUMMARY_SQL = daily_summary()
DAILY_MEANS_SQL = daily_means()
DAILY_WIND_SQL = daily_winds()

SURROGATE_IDS_SQL = f"""
SELECT 1000 + row_number() OVER (
           ORDER BY loaded_at, input_date NULLS LAST, province_code NULLS LAST,
                    city_code NULLS LAST, obs_time NULLS LAST) AS id,
       loaded_at, {STATION_DAY_KEY}, obs_time
FROM raw_readings
"""

LOAD_DECISIONS_SQL = """
SELECT run_id, business_date, strftime(business_date, '%Y/%m/%d') AS execution_date,
       CASE job_name WHEN 'province' THEN 'province_table' WHEN 'city' THEN 'city_table'
                     WHEN 'weather' THEN 'Data_Weather'
       END || strftime(business_date, '-%Y%m%d.csv') AS file_name,
       latest_loaded,
       CASE WHEN business_date <= latest_loaded THEN 'skip' ELSE 'load' END AS decision
FROM (
    SELECT *, interval_end::DATE - 1 AS business_date, (
        SELECT max(input_date) FROM (SELECT DISTINCT input_date, loaded_at FROM raw_readings)
        WHERE job_name = 'weather' AND (started_at IS NULL OR loaded_at < started_at)
    ) AS latest_loaded
    FROM run_requests
)
"""

LOAD_MARKS_SQL = """
SELECT loaded_at, max(max(input_date)) OVER (
           ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
FROM raw_readings GROUP BY loaded_at
"""

LOAD_LABELS_SQL = """
SELECT loaded_at, loaded_at::DATE - 1 AS business_date,
       strftime(business_date, '%Y/%m/%d') AS execution_date,
       strftime(business_date, 'Data_Weather-%Y%m%d.csv') AS file_name, newest_date
FROM (SELECT loaded_at, max(input_date) AS newest_date FROM raw_readings GROUP BY loaded_at)
"""

REAL_STATION_ROWS_SQL = f"SELECT * FROM {STATION_SNAPSHOTS}"
CLEAN_STATION_LISTS_SQL = f"SELECT DISTINCT * FROM {STATION_SNAPSHOTS}"

STATION_DIMENSION_SQL = f"""
SELECT city_code, listed.city_name, city_names.city_name AS city_en, province_code, url
FROM (
    SELECT DISTINCT * FROM {STATION_SNAPSHOTS}
    WHERE list_date = (SELECT max(list_date) FROM raw_cities)
) AS listed LEFT JOIN city_names USING (city_code)
"""

CURRENT_STATIONS_SQL = f"""
SELECT * EXCLUDE (valid_to) FROM ({STATION_HISTORY}) WHERE valid_to IS NULL
"""

DELISTED_STATIONS_SQL = f"""
WITH versions AS ({STATION_HISTORY})
SELECT *, (
    SELECT min(later.valid_from) FROM versions AS later
    WHERE later.city_code = ended.city_code AND later.valid_from > ended.valid_from
) AS returned_on
FROM versions AS ended
ANTI JOIN raw_cities ON raw_cities.city_code = ended.city_code AND list_date = valid_to
WHERE valid_to IS NOT NULL
"""
