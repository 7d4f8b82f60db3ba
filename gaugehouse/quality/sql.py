"""DuckDB reference SQL defining the expected results of the data quality queries."""

from gaugehouse.functions.sql import (
    DAILY,
    HAS_KEY,
    READING_TIMESTAMP,
    IS_SLOT,
    STATION_DAY_KEY,
    mean,
    number,
    time_series,
)
from gaugehouse.schemas import CELL_COLUMNS, MEASURE_COLUMNS

# The eight measures unpivoted to one row per cell, with the parsed value (null if non-numeric).
MEASURE_CELLS = f"""(
    SELECT *, {number("cell", "DOUBLE")} AS value
    FROM raw_readings UNPIVOT INCLUDE NULLS (cell FOR measure_name IN ({", ".join(MEASURE_COLUMNS)}))
)"""

NULL_CODES_SQL = """
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'province_code' AS column_name, count(*) AS checked_rows,
           count(*) - count(province_code) AS failures
    FROM raw_readings
    UNION ALL SELECT 'city_code', count(*), count(*) - count(city_code) FROM raw_readings
)
"""

FRESHNESS_SQL = """
SELECT *, (DATE '2024-03-09' - newest_date) * 24 AS age_hours,
       CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 72 THEN 'warn' ELSE 'error' END
           AS status
FROM (
    SELECT 'station' AS grain, city_code, max(input_date) AS newest_date
    FROM raw_readings WHERE city_code IS NOT NULL GROUP BY city_code
    UNION ALL SELECT 'source', NULL, max(input_date) FROM raw_readings
)
"""

CELL_PROFILE_SQL = f"""
SELECT input_date, measure_name,
       count(*) FILTER (cell IS NULL) AS null_cells,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_cells,
       count(value) AS numeric_cells,
       count(*) - null_cells - blank_cells - numeric_cells AS other_cells,
       min(value) AS min_value, max(value) AS max_value
FROM {MEASURE_CELLS} GROUP BY input_date, measure_name
"""

DAY_COMPLETENESS_SQL = f"""
SELECT {STATION_DAY_KEY}, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (NOT is_slot), 0)::BIGINT AS bad_time_rows,
       count(*) FILTER (is_slot) AS filled_slots, 144 - filled_slots AS missing_slots,
       row_count - bad_time_rows - filled_slots AS surplus_rows,
       count(*) FILTER (is_slot AND variants > 1) AS conflicting_slots
FROM (
    SELECT {STATION_DAY_KEY}, coalesce({IS_SLOT}, false) AS is_slot, count(*) AS n,
           count(DISTINCT ({", ".join(CELL_COLUMNS)})) AS variants
    FROM raw_readings WHERE {HAS_KEY} GROUP BY {STATION_DAY_KEY}, obs_time
) GROUP BY {STATION_DAY_KEY}
"""


def _with_high_watermark_sql(relation: str) -> str:
    return f"""(
        WITH loads AS (SELECT loaded_at, max(input_date) AS newest FROM {relation} GROUP BY ALL)
        FROM {relation} JOIN (
            SELECT loaded_at, (
                SELECT max(newest) FROM loads AS earlier WHERE earlier.loaded_at < loads.loaded_at
            ) AS high_mark
            FROM loads
        ) USING (loaded_at)
    )"""


LATE_ROWS_SQL = f"""
SELECT loaded_at, input_date, high_mark, count(*) AS late_rows,
       count(DISTINCT city_code) AS stations,
       count(DISTINCT (province_code, city_code, obs_time))
           FILTER ({HAS_KEY} AND obs_time IS NOT NULL AND loaded_at = first_load) AS new_slots
FROM (
    SELECT *, min(loaded_at) OVER (PARTITION BY {STATION_DAY_KEY}, obs_time) AS first_load
    FROM {_with_high_watermark_sql("raw_readings")}
)
WHERE input_date <= high_mark GROUP BY loaded_at, input_date, high_mark
"""

DAILY_FACT_DRIFT_SQL = f"""
SELECT {STATION_DAY_KEY}, CASE WHEN is_stored THEN 'stale' ELSE 'missing' END AS finding, stored_c, rebuilt_c
FROM (
    SELECT {STATION_DAY_KEY}, bool_or(on_time) AS is_stored,
           {mean("CASE WHEN on_time THEN value END")} AS stored_c, {mean("value")} AS rebuilt_c
    FROM (
        SELECT *, coalesce(input_date > high_mark, true) AS on_time,
               {number("temperature_c")} AS value
        FROM {_with_high_watermark_sql(f"(FROM raw_readings WHERE {HAS_KEY})")}
    ) GROUP BY {STATION_DAY_KEY}
) WHERE NOT is_stored OR stored_c IS DISTINCT FROM rebuilt_c
"""

OUTAGES_SQL = f"""
SELECT city_code, lag(instant) OVER (PARTITION BY city_code ORDER BY instant) AS last_seen_at,
       instant AS resumed_at, date_diff('minute', last_seen_at, instant) AS gap_minutes
FROM (SELECT DISTINCT city_code, {READING_TIMESTAMP} AS instant FROM raw_readings WHERE {IS_SLOT})
WHERE city_code IS NOT NULL AND instant IS NOT NULL
QUALIFY gap_minutes > 60
"""

_POINTS_WITH_NEIGHBOURS = f"""(
    SELECT *, lag(value) OVER in_time AS previous_value, lead(value) OVER in_time AS next_value,
           date_diff('minute', lag(instant) OVER in_time, instant) AS minutes_before,
           date_diff('minute', instant, lead(instant) OVER in_time) AS minutes_after
    FROM ({time_series("temperature_c")}) WINDOW in_time AS (PARTITION BY city_code ORDER BY instant)
)"""

STUCK_RUNS_SQL = f"""
SELECT city_code, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS readings,
       min(value)::DOUBLE AS temperature_c
FROM (
    SELECT *, sum(CASE WHEN value = previous_value AND minutes_before <= 60 THEN 0 ELSE 1 END)
                  OVER (PARTITION BY city_code ORDER BY instant) AS run
    FROM {_POINTS_WITH_NEIGHBOURS}
)
GROUP BY city_code, run HAVING date_diff('minute', started_at, ended_at) >= 180
"""

SPIKES_SQL = f"""
SELECT city_code, instant AS observed_at, value::DOUBLE AS temperature_c,
       previous_value::DOUBLE AS previous_c, next_value::DOUBLE AS next_c
FROM {_POINTS_WITH_NEIGHBOURS}
WHERE minutes_before <= 60 AND minutes_after <= 60
  AND (value - previous_value > 5 AND value - next_value > 5
       OR previous_value - value > 5 AND next_value - value > 5)
"""

GAP_FILL_SQL = f"""
SELECT city_code, instant + to_minutes(elapsed) AS observed_at,
       sign(weighted) * ((abs(weighted) + 5000 * span) // (10000 * span)) / 100 AS temperature_c,
       elapsed > 0 AS is_filled
FROM (
    SELECT *, (value * 1000000)::BIGINT * (span - elapsed)
              + (coalesce(next_value, 0) * 1000000)::BIGINT * elapsed AS weighted
    FROM (
        SELECT *, unnest(range(0, span, 10)) AS elapsed
        FROM (SELECT *, if(minutes_after <= 60, minutes_after, 10) AS span FROM {_POINTS_WITH_NEIGHBOURS})
    )
)
"""

PROVINCE_OUTLIERS_SQL = f"""
SELECT {STATION_DAY_KEY}, anomaly / 100 AS anomaly_c, count(*) OVER same_day AS peers,
       (anomaly - median(anomaly) OVER same_day) / 100 AS deviation_c,
       peers >= 3 AND abs(deviation_c) > 5 AS is_outlier
FROM (
    SELECT *, level - median(level) OVER (PARTITION BY province_code, city_code) AS anomaly
    FROM (SELECT *, (t * 100)::BIGINT::DOUBLE AS level FROM {DAILY})
)
WINDOW same_day AS (PARTITION BY province_code, input_date)
"""
