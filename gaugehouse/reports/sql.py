"""DuckDB reference queries for the reports."""

from gaugehouse.functions.sql import (
    CITY_EN,
    DAILY,
    HAS_KEY,
    IS_SLOT,
    STATION_DAY_KEY,
    LATEST_FORECASTS,
    PROVINCE_EN,
    STATION_SNAPSHOTS,
    ACTIVE_STATIONS,
    mean,
    number,
    time_series,
)
from gaugehouse.operators.sql import STATION_DIMENSION_SQL

EXTREMES_AND_TOTALS_SQL = f"""
SELECT {STATION_DAY_KEY},
       min(value) FILTER (measure = 'temperature_c')::DOUBLE AS low_c,
       max(value) FILTER (measure = 'temperature_c')::DOUBLE AS high_c,
       first(obs_time ORDER BY value DESC, obs_time)
           FILTER (measure = 'temperature_c' AND value IS NOT NULL) AS high_time,
       max(value) FILTER (measure = 'wind_speed_max')::DOUBLE AS peak_wind,
       sum(value) FILTER (measure = 'precipitation_mm')::DOUBLE AS rain_mm,
       sum(value) FILTER (measure = 'daylight_minutes')::DOUBLE AS sunshine_minutes
FROM (
    SELECT *, {number("cell")} AS value
    FROM raw_readings UNPIVOT INCLUDE NULLS (
        cell FOR measure IN (temperature_c, wind_speed_max, precipitation_mm, daylight_minutes))
    WHERE {HAS_KEY} AND {IS_SLOT}
    QUALIFY row_number() OVER (
        PARTITION BY {STATION_DAY_KEY}, obs_time, measure
        ORDER BY value IS NULL, loaded_at DESC, value DESC) = 1
) GROUP BY {STATION_DAY_KEY}
"""

PROVINCE_ROLLUP_SQL = f"""
SELECT CASE WHEN province_code IS NULL THEN if(input_date IS NULL, 'all', 'day')
            ELSE if(input_date IS NULL, 'province', 'province_day') END AS grain,
       province_code, input_date, province_en, station_days, stations, mean_c, min_c, max_c
FROM (
    SELECT province_code, input_date, count(*) AS station_days,
           count(DISTINCT city_code) AS stations, {mean("t")} AS mean_c,
           min(temperature_c) AS min_c, max(temperature_c) AS max_c
    FROM {DAILY} GROUP BY CUBE (province_code, input_date) HAVING count(*) > 0
) LEFT JOIN {PROVINCE_EN} USING (province_code)
"""

PROVINCE_PERCENTILES_SQL = f"""
SELECT province_code, count(*) AS readings, quantile_cont(value, 0.05) AS p05_c,
       quantile_cont(value, 0.5) AS median_c, quantile_cont(value, 0.95) AS p95_c
FROM (SELECT province_code, {number("temperature_c", "DOUBLE")} AS value FROM raw_readings)
WHERE province_code IS NOT NULL AND value IS NOT NULL GROUP BY province_code
"""

WARMEST_AND_COLDEST_SQL = f"""
SELECT input_date, ranking, place::INT AS place, province_code, city_code, city_en, temperature_c
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY input_date ORDER BY t DESC, city_code, province_code)
            AS warmest,
        row_number() OVER (PARTITION BY input_date ORDER BY t, city_code, province_code) AS coldest
    FROM {DAILY}
) UNPIVOT (place FOR ranking IN (warmest, coldest))
LEFT JOIN {CITY_EN} USING (city_code)
WHERE place <= 10
"""

RAIN_PEAKS_SQL = " UNION ALL ".join(f"""(
    SELECT DISTINCT ON (city_code) city_code, {hours} AS window_hours, total::DOUBLE AS rain_mm,
           instant AS ended_at, readings
    FROM (
        SELECT *, sum(value) OVER period AS total, count(*) OVER period AS readings
        FROM ({time_series("precipitation_mm")})
        WINDOW period AS (
            PARTITION BY city_code ORDER BY instant
            RANGE BETWEEN INTERVAL {hours * 60 - 1} MINUTES PRECEDING AND CURRENT ROW)
    ) ORDER BY city_code, total DESC, instant
    )""" for hours in (1, 3, 24))

FROST_SPELLS_SQL = f"""
SELECT city_code, min(input_date) AS first_date, max(input_date) AS last_date,
       count(*)::INT AS frost_days, min(low) AS low_c
FROM (
    SELECT *, input_date - row_number() OVER (PARTITION BY city_code ORDER BY input_date)::INT
        AS spell
    FROM (
        SELECT city_code, input_date, min({number("temperature_c", "DOUBLE")}) AS low
        FROM raw_readings WHERE city_code IS NOT NULL AND input_date IS NOT NULL
        GROUP BY ALL HAVING low < 0
    )
) GROUP BY city_code, spell
"""

DIRECTION_RANKS_SQL = f"""
SELECT {STATION_DAY_KEY}, wind_kind,
       row_number() OVER (
           PARTITION BY {STATION_DAY_KEY}, wind_kind ORDER BY readings DESC, raw_label NULLS LAST
       )::INT AS frequency_rank,
       raw_label, direction_en, readings
FROM (
    SELECT {STATION_DAY_KEY}, 'avg' AS wind_kind, wind_direction_avg AS raw_label, count(*) AS readings
    FROM raw_readings GROUP BY ALL
    UNION ALL SELECT {STATION_DAY_KEY}, 'max', wind_direction_max, count(*) FROM raw_readings GROUP BY ALL
) LEFT JOIN directions ON direction_ja = raw_label
WHERE {HAS_KEY}
"""

COUNTS_BY_COMPASS_POINT_SQL = f"""
SELECT counts.*, direction_ja, direction_en
FROM (
    SELECT {STATION_DAY_KEY}, wind_direction_avg AS raw_label, count(*) AS readings
    FROM raw_readings GROUP BY ALL
) AS counts LEFT JOIN directions ON true
"""

_MEAN_WINDS = f"""(
    SELECT *, {number("wind_speed_avg", "DOUBLE")} AS speed,
           radians(replace(regexp_extract(degrees, '[0-9,]+'), ',', '.')::DOUBLE) AS angle
    FROM raw_readings JOIN directions ON direction_ja = wind_direction_avg
)"""

WIND_ROSE_SQL = f"""
SELECT *, readings / sum(readings) OVER (PARTITION BY province_code) AS share
FROM (
    SELECT province_code, direction_en, least(floor(speed / 2) * 2, 10)::INT AS band_from,
           count(*) AS readings
    FROM {_MEAN_WINDS} WHERE province_code IS NOT NULL AND speed >= 0 GROUP BY ALL
)
"""

VECTOR_MEAN_WIND_SQL = f"""
SELECT *, sqrt(east * east + north * north) AS resultant_speed,
       CASE WHEN east <> 0 OR north <> 0 THEN (degrees(atan2(east, north)) + 360) % 360 END
           AS bearing
FROM (
    SELECT {STATION_DAY_KEY}, count(*) AS readings, round(avg(speed * sin(angle)), 6) AS east,
           round(avg(speed * cos(angle)), 6) AS north
    FROM {_MEAN_WINDS} WHERE {HAS_KEY} AND speed IS NOT NULL GROUP BY {STATION_DAY_KEY}
)
"""

STATION_DIRECTORY_SQL = f"""
SELECT city_code, city_name, city_en, province_code, province_name, province_en, url
FROM ({STATION_DIMENSION_SQL}) LEFT JOIN (
    SELECT province_code, province_name, province_en
    FROM raw_provinces LEFT JOIN {PROVINCE_EN} USING (province_code)
    WHERE list_date = (SELECT max(list_date) FROM raw_provinces)
) USING (province_code)
"""

CHANGE_LOG_SQL = f"""
WITH listed AS (
    SELECT city_code, list_date, dense_rank() OVER (ORDER BY list_date) AS list_no,
           list_sort(list(DISTINCT city_name)) AS names,
           list_sort(list(DISTINCT province_code)) AS provinces,
           list_sort(list(DISTINCT url)) AS urls,
           list_date = min(list_date) OVER (PARTITION BY city_code) AS is_first
    FROM {STATION_SNAPSHOTS} GROUP BY city_code, list_date
),
compared AS (
    SELECT list_no, city_code,
           CASE WHEN this.names IS NULL THEN 'removed' WHEN this.is_first THEN 'added'
                WHEN previous.names IS NULL THEN 'returned' ELSE 'changed' END AS change_kind,
           CASE WHEN change_kind = 'changed' THEN concat_ws(',',
               if(this.names IS DISTINCT FROM previous.names, 'city_name', NULL),
               if(this.provinces IS DISTINCT FROM previous.provinces, 'province_code', NULL),
               if(this.urls IS DISTINCT FROM previous.urls, 'url', NULL)
           ) END AS changed_columns
    FROM listed AS this
    FULL JOIN (SELECT * REPLACE (list_no + 1 AS list_no) FROM listed) AS previous
        USING (list_no, city_code)
)
SELECT list_date, city_code, change_kind, changed_columns
FROM compared JOIN (SELECT DISTINCT list_no, list_date FROM listed) USING (list_no)
WHERE changed_columns IS DISTINCT FROM ''
"""

KEY_CONFLICTS_SQL = f"""
SELECT list_date, city_code, count(*) AS row_count,
       count(DISTINCT [city_name, province_code, url]) AS variants,
       count(DISTINCT [city_name]) AS name_variants,
       count(DISTINCT [province_code]) AS province_variants, count(DISTINCT [url]) AS url_variants
FROM {STATION_SNAPSHOTS} GROUP BY list_date, city_code HAVING variants > 1
"""


def _effective_snapshot_sql(date_source: str, snapshots: str) -> str:
    """Build an as-of join selecting the ``snapshots`` rows in effect on each reading date."""
    return f"""(
        FROM (SELECT DISTINCT input_date FROM raw_readings)
        ASOF JOIN (SELECT DISTINCT list_date FROM {date_source}) ON input_date >= list_date
        JOIN {snapshots} USING (list_date)
    )"""


LABELLED_READINGS_SQL = f"""
SELECT {STATION_DAY_KEY}, obs_time, temperature_c, city_name, province_name,
       CASE WHEN list_contains(provinces, province_code) THEN 'listed'
            WHEN provinces IS NOT NULL THEN 'other_province' ELSE 'unlisted' END AS listing
FROM raw_readings
LEFT JOIN (
    SELECT input_date, city_code, min(city_name) AS city_name, list(province_code) AS provinces
    FROM {_effective_snapshot_sql("raw_cities", STATION_SNAPSHOTS)} GROUP BY ALL
) USING (input_date, city_code)
LEFT JOIN (
    SELECT input_date, province_code, min(province_name) AS province_name
    FROM {_effective_snapshot_sql("raw_provinces", "raw_provinces")} GROUP BY ALL
) USING (input_date, province_code)
"""

NETWORK_COVERAGE_SQL = f"""
SELECT input_date, province_code, count(listed) AS in_use,
       count(*) FILTER (listed AND reported) AS reporting,
       count(*) FILTER (listed IS NULL) AS unlisted, reporting / nullif(in_use, 0) AS coverage
FROM (SELECT DISTINCT {STATION_DAY_KEY}, true AS listed FROM {_effective_snapshot_sql("raw_cities", STATION_SNAPSHOTS)})
FULL JOIN (SELECT DISTINCT {STATION_DAY_KEY}, true AS reported FROM raw_readings) USING ({STATION_DAY_KEY})
WHERE {HAS_KEY} GROUP BY input_date, province_code
"""

LINEAGE_SQL = f"""
WITH RECURSIVE names AS (SELECT DISTINCT city_code, province_code, city_name FROM {STATION_SNAPSHOTS}),
links AS (
    SELECT one.city_code AS reached, other.city_code AS onward
    FROM names AS one JOIN names AS other USING (province_code, city_name) WHERE city_name <> ''
),
reach AS (
    SELECT city_code, city_code AS reached FROM names
    UNION SELECT city_code, onward FROM reach JOIN links USING (reached)
)
FROM (
    SELECT city_code, min(reached) AS lineage_code, count(*) AS lineage_size
    FROM reach GROUP BY city_code
)
JOIN (
    SELECT city_code, min(list_date) AS first_listed, max(list_date) AS last_listed
    FROM raw_cities GROUP BY city_code
) USING (city_code)
"""

_LISTS_SO_FAR = "(FROM raw_cities WHERE list_date <= '2024-03-07')"
_FORECASTS_SO_FAR = "(FROM issued_forecasts WHERE as_of <= '2024-03-07')"

OUTLOOK_SQL = f"""
SELECT province_code, city_code, province_en, city_en, actual_date, actual_c, day1_c, day2_c, day3_c
FROM {ACTIVE_STATIONS.replace("raw_cities", _LISTS_SO_FAR)}
LEFT JOIN {PROVINCE_EN} USING (province_code)
LEFT JOIN {CITY_EN} USING (city_code)
LEFT JOIN (
    SELECT province_code, city_code, max(input_date) AS actual_date,
           arg_max(temperature_c, input_date) AS actual_c
    FROM {DAILY} WHERE input_date <= '2024-03-07' GROUP BY ALL
) USING (province_code, city_code)
LEFT JOIN (
    SELECT province_code, city_code,
           max(temperature_c) FILTER (input_date = '2024-03-08') AS day1_c,
           max(temperature_c) FILTER (input_date = '2024-03-09') AS day2_c,
           max(temperature_c) FILTER (input_date = '2024-03-10') AS day3_c
    FROM {LATEST_FORECASTS.replace("issued_forecasts", _FORECASTS_SO_FAR)} GROUP BY ALL
) USING (province_code, city_code)
"""
