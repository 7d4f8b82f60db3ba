"""DuckDB SQL fragments shared by the ``sql`` modules.

Each ``queries`` module has a matching ``sql`` module with reference implementations in plain SQL.
They are written for clarity rather than scale, and only the tests run them.
"""

from gaugehouse.schemas import MEASURE_COLUMNS

STATION_DAY_KEY = "input_date, province_code, city_code"
HAS_KEY = (
    "input_date IS NOT NULL AND province_code IS NOT NULL AND city_code IS NOT NULL"
)
IS_STATION = "city_code NOT IN ('N/A', '00', '47639')"
IS_SLOT = "obs_time IN (SELECT printf('%02d:%02d', n // 6, n % 6 * 10) FROM range(1, 145) AS slots(n))"
MINUTE_OF_DAY = "(TRY_CAST(obs_time[1:2] AS INT) * 60 + TRY_CAST(obs_time[4:5] AS INT))"
READING_TIMESTAMP = f"(input_date::TIMESTAMP + to_minutes({MINUTE_OF_DAY}))"


def number(column: str, data_type: str = "DECIMAL(28, 10)") -> str:
    """Return SQL that parses a string column as a number, or null if it is not numeric."""
    trimmed = f"trim({column}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+([.][0-9]+)?') "
        f"THEN CAST({trimmed} AS {data_type}) END"
    )


def mean(value: str) -> str:
    """Return SQL for the exact mean of a decimal, rounded half away from zero to two places."""
    total = f"sum((({value}) * {10**10})::HUGEINT)"
    divisor = f"({10**8} * nullif(count({value}), 0))"
    return f"(sign({total}) * ((abs({total}) + {divisor} // 2) // {divisor}) / 100)"


def daily_means(readings: str = "raw_readings") -> str:
    means = ", ".join(f"{mean(number(name))} AS {name}" for name in MEASURE_COLUMNS)
    return f"SELECT {STATION_DAY_KEY}, {means} FROM {readings} WHERE {HAS_KEY} GROUP BY {STATION_DAY_KEY}"


def daily_winds(readings: str = "raw_readings") -> str:
    def build_mode_query(column: str) -> str:
        return f"""(
            SELECT {STATION_DAY_KEY}, direction_en AS {column}
            FROM (
                SELECT {STATION_DAY_KEY}, {column} AS label FROM {readings} WHERE {HAS_KEY}
                GROUP BY {STATION_DAY_KEY}, label
                QUALIFY row_number() OVER (
                    PARTITION BY {STATION_DAY_KEY} ORDER BY count(*) DESC, label NULLS LAST) = 1
            ) LEFT JOIN directions ON direction_ja = label
        )"""

    return f"""
        SELECT * FROM {build_mode_query("wind_direction_avg")}
        JOIN {build_mode_query("wind_direction_max")} USING ({STATION_DAY_KEY})"""


def daily_summary(readings: str = "raw_readings") -> str:
    return f"SELECT * FROM ({daily_means(readings)}) JOIN ({daily_winds(readings)}) USING ({STATION_DAY_KEY})"


def time_series(measure: str) -> str:
    """Return SQL for a deduplicated series of ``(city_code, instant, value, loaded_at)`` rows."""
    return f"""
        SELECT * FROM (
            SELECT city_code, {READING_TIMESTAMP} AS instant, {number(measure)} AS value, loaded_at
            FROM raw_readings WHERE {IS_SLOT}
        )
        WHERE city_code IS NOT NULL AND instant IS NOT NULL AND value IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY city_code, instant ORDER BY loaded_at DESC, value DESC) = 1"""


def scd2_history(snapshots: str, key: str, tracked_columns: str) -> str:
    """Return SQL that builds SCD Type 2 history from each key's state on every snapshot date."""
    return f"""
        WITH listed AS (SELECT DISTINCT list_date, {key}, {tracked_columns} FROM {snapshots}),
        members AS (
            SELECT list_date, {key}, count(*) AS variants, min(struct_pack({tracked_columns})) AS state
            FROM listed GROUP BY ALL
        ),
        calendar AS (
            SELECT {key}, unnest((SELECT list(DISTINCT list_date) FROM listed)) AS list_date
            FROM (SELECT DISTINCT {key} FROM listed)
        ),
        turns AS (
            SELECT {key}, list_date, state
            FROM calendar LEFT JOIN members USING ({key}, list_date)
            WHERE coalesce(variants, 0) <= 1
            QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {key} ORDER BY list_date)
        )
        SELECT {key}, state.*, list_date AS valid_from,
               lead(list_date) OVER (PARTITION BY {key} ORDER BY list_date) AS valid_to
        FROM turns QUALIFY state IS NOT NULL"""


# Daily mean temperatures, both as a double and as the exact decimal ``t``.
DAILY = f"""(
    SELECT *, round(temperature_c * 100)::BIGINT * 0.01 AS t
    FROM (
        SELECT {STATION_DAY_KEY}, {mean(number("temperature_c"))} AS temperature_c
        FROM raw_readings WHERE {HAS_KEY} GROUP BY {STATION_DAY_KEY}
    ) WHERE temperature_c IS NOT NULL
)"""

CITY_EN = "(SELECT city_code, min(city_name) AS city_en FROM city_names GROUP BY ALL)"
PROVINCE_EN = "(SELECT province_code, province_name AS province_en FROM province_names)"
STATION_SNAPSHOTS = f"(SELECT * FROM raw_cities WHERE {IS_STATION})"
STATION_HISTORY = scd2_history(
    STATION_SNAPSHOTS, "city_code", "city_name, province_code, url"
)

ACTIVE_STATIONS = f"""(
    SELECT DISTINCT province_code, city_code FROM {STATION_SNAPSHOTS}
    WHERE province_code IS NOT NULL AND list_date = (SELECT max(list_date) FROM raw_cities)
)"""

VALID_FORECASTS = (
    f"(SELECT * FROM issued_forecasts WHERE {HAS_KEY} AND isfinite(temperature_c))"
)

LATEST_FORECASTS = f"""(
    SELECT {STATION_DAY_KEY}, temperature_c, as_of, issued_at FROM {VALID_FORECASTS}
    QUALIFY row_number() OVER (
        PARTITION BY {STATION_DAY_KEY} ORDER BY issued_at DESC, as_of DESC, temperature_c DESC) = 1
)"""
