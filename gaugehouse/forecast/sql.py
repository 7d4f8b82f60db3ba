"""DuckDB reference SQL for the forecast queries that do not need a trained model."""

from gaugehouse.functions.sql import (
    DAILY,
    STATION_DAY_KEY,
    VALID_FORECASTS,
    daily_means,
    daily_summary,
)
from gaugehouse.schemas import MEASURE_COLUMNS

_WINDOW_READINGS_SQL = (
    "(FROM raw_readings WHERE input_date BETWEEN '2024-02-28' AND '2024-03-08')"
)

TRAINING_WINDOW_SQL = daily_summary(_WINDOW_READINGS_SQL)


def _temperature_agg_sql(agg_func: str, start_offset: str, end_offset: str) -> str:
    return f"""(
        SELECT {agg_func}(other.temperature_c) FROM known AS other
        WHERE (other.province_code, other.city_code) = (this.province_code, this.city_code)
          AND other.input_date - this.input_date BETWEEN {start_offset} AND {end_offset}
    )"""


FEATURES_SQL = f"""
WITH known AS (FROM ({daily_means(_WINDOW_READINGS_SQL)}) WHERE temperature_c IS NOT NULL)
FROM (
    SELECT {STATION_DAY_KEY}, horizon, {", ".join(MEASURE_COLUMNS)},
           {_temperature_agg_sql("max", "-1", "-1")} AS previous_c,
           {_temperature_agg_sql("avg", "-2", "0")} AS trailing_mean_c,
           {_temperature_agg_sql("max", "this.horizon", "this.horizon")} AS label_c
    FROM (SELECT *, unnest([1, 2, 3]) AS horizon FROM known) AS this
) WHERE label_c IS NOT NULL OR input_date = '2024-03-08'
"""

SMOOTHING_SQL = f"""
WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY province_code, city_code ORDER BY input_date) AS n
    FROM {DAILY}
),
levels AS (
    SELECT {STATION_DAY_KEY}, n, temperature_c AS level, 0::DOUBLE AS errors FROM days WHERE n = 1
    UNION ALL
    SELECT days.input_date, province_code, city_code, days.n, (level + temperature_c) / 2,
           errors + abs(temperature_c - level)
    FROM levels JOIN days USING (province_code, city_code) WHERE days.n = levels.n + 1
)
SELECT province_code, city_code, input_date AS last_date, n AS observed_days, level AS forecast_c,
       errors / nullif(n - 1, 0) AS mae_c
FROM levels QUALIFY n = max(n) OVER (PARTITION BY province_code, city_code)
"""

REVISIONS_SQL = f"""
SELECT {STATION_DAY_KEY}, row_number() OVER (PARTITION BY {STATION_DAY_KEY} ORDER BY issued_at)::INT AS revision,
       issued_at, if(revision = 1, 'insert', 'update') AS change_kind, old_c, new_c
FROM (
    SELECT *, lag(new_c) OVER (PARTITION BY {STATION_DAY_KEY} ORDER BY issued_at) AS old_c
    FROM (
        SELECT {STATION_DAY_KEY}, issued_at,
               first(temperature_c ORDER BY as_of DESC, temperature_c DESC) AS new_c
        FROM {VALID_FORECASTS} GROUP BY {STATION_DAY_KEY}, issued_at
    )
) WHERE old_c IS DISTINCT FROM new_c
"""

ACCURACY_SQL = f"""
WITH daily AS {DAILY}
SELECT province_code, (input_date - as_of)::INT AS horizon, count(*) AS scored,
       avg(forecast - actual) AS bias_c, avg(abs(forecast - actual)) AS mae_c,
       sqrt(avg((forecast - actual) ** 2)) AS rmse_c,
       avg(abs(last_known - actual)) AS persistence_mae_c
FROM (
    SELECT {STATION_DAY_KEY}, as_of,
           first(temperature_c ORDER BY issued_at DESC, temperature_c DESC) AS forecast
    FROM {VALID_FORECASTS} GROUP BY {STATION_DAY_KEY}, as_of
)
JOIN (SELECT {STATION_DAY_KEY}, temperature_c AS actual FROM daily) USING ({STATION_DAY_KEY})
JOIN (SELECT input_date AS as_of, province_code, city_code, temperature_c AS last_known FROM daily)
    USING (as_of, province_code, city_code)
GROUP BY province_code, horizon
"""
