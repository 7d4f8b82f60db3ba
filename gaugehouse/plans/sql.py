"""DuckDB reference queries for the expected output of the jobs' trial runs.

Generated ids and forecast values may vary, so the ``..._ROWS_SQL`` queries omit them and the tests
check them separately.
"""

from gaugehouse.functions.sql import (
    CITY_EN,
    DAILY,
    HAS_KEY,
    IS_STATION,
    STATION_DAY_KEY,
    LATEST_FORECASTS,
    PROVINCE_EN,
    STATION_HISTORY,
    ACTIVE_STATIONS,
    daily_summary,
    scd2_history,
    mean,
    number,
)
from gaugehouse.schemas import CELL_COLUMNS, READING_COLUMNS
from gaugehouse.sources.sql import (
    PAGE_READINGS_SQL,
    READING_PAGES,
    VALID_FILE_RECORDS,
    map_links_sql,
)

_PROVINCE_LINKS = (
    f"(SELECT *, label AS province_name FROM {map_links_sql('index_pages')})"
)

_STATION_LINKS = f"""(
    WITH provinces AS {_PROVINCE_LINKS}
    SELECT stations.*, label AS city_name
    FROM {map_links_sql("station_pages")} AS stations
    ASOF JOIN (SELECT DISTINCT list_date AS index_date FROM provinces) ON list_date >= index_date
    SEMI JOIN provinces
        ON provinces.list_date = index_date AND provinces.province_code = stations.province_code
    WHERE {IS_STATION}
)"""

_SCRAPED_STATION_HISTORY = scd2_history(
    _STATION_LINKS, "city_code", "city_name, province_code, url"
)


def _ingested_readings_sql(stations: str) -> str:
    """Build SQL for the readings the 2024-03-10 run ingests from the pages of ``stations``."""
    return f"""
        SELECT * EXCLUDE (page_id, row_no) FROM ({PAGE_READINGS_SQL})
        WHERE NOT EXISTS (FROM raw_readings WHERE input_date >= '2024-03-09') AND page_id IN (
            SELECT page_id FROM {READING_PAGES} JOIN {stations} USING (province_code, city_code)
            WHERE http_status = 200 AND input_date = '2024-03-09'
            QUALIFY row_number() OVER (
                PARTITION BY province_code, city_code ORDER BY fetched_at DESC, page_id DESC) = 1
        )"""


def _accepted_rows_sql(*cutoffs: str) -> str:
    """Build SQL for the dated fact rows appended by runs at ``cutoffs`` and after the last load."""
    runs = zip(["-infinity", *cutoffs], [*cutoffs, "infinity"])
    return " UNION ALL ".join(
        f"""FROM raw_readings WHERE loaded_at < '{cutoff}' AND input_date > coalesce(
                (SELECT max(input_date) FROM raw_readings WHERE loaded_at < '{previous_cutoff}'),
                '-infinity')""" for previous_cutoff, cutoff in runs
    )


def _accepted_station_days_sql(*cutoffs: str) -> str:
    """Build the daily fact variant of ``_accepted_rows_sql``.

    Only rows with both a province code and a city code advance the watermark.
    """
    return _accepted_rows_sql(*cutoffs).replace(
        "raw_readings", f"(FROM raw_readings WHERE {HAS_KEY})"
    )


def _published_rows_sql(daily: str, first_as_of: str, last_as_of: str) -> str:
    return f"""
        WITH daily AS {daily},
        actuals AS (
            SELECT {STATION_DAY_KEY}, temperature_c AS actual_c FROM daily
            WHERE input_date BETWEEN DATE '{first_as_of}' - 9 AND '{last_as_of}'
        ),
        forecasts AS (
            SELECT DISTINCT input_date + unnest([1, 2, 3]) AS input_date, province_code, city_code
            FROM daily WHERE daily.input_date BETWEEN '{first_as_of}' AND '{last_as_of}'
        )
        SELECT {STATION_DAY_KEY}, actual_c IS NULL AS is_forecast, actual_c
        FROM actuals FULL JOIN forecasts USING ({STATION_DAY_KEY})"""


PROVINCE_HISTORY_ROWS_SQL = f"""
SELECT province_code, province_name, province_en, url, valid_from, valid_to
FROM ({scd2_history(_PROVINCE_LINKS, "province_code", "province_name, url")})
LEFT JOIN {PROVINCE_EN} USING (province_code)
"""

STATION_HISTORY_ROWS_SQL = f"""
SELECT city_code, city_name, city_en, province_code, url, valid_from, valid_to
FROM ({_SCRAPED_STATION_HISTORY}) LEFT JOIN {CITY_EN} USING (city_code)
"""

REBUILT_STATION_HISTORY_SQL = f"""
SELECT city_code, row_number() OVER (PARTITION BY city_code ORDER BY valid_from)::INT AS version_no,
       city_name, city_en, province_code, url, valid_from, valid_to
FROM ({STATION_HISTORY}) LEFT JOIN {CITY_EN} USING (city_code)
"""

INGESTED_ROWS_SQL = _ingested_readings_sql(ACTIVE_STATIONS)

LOADED_FILES_SQL = f"FROM {VALID_FILE_RECORDS}"

HEADER_CHANGES_SQL = rf"""
SELECT file_id, added, missing, added = '' AND missing = '' AS passes
FROM (
    SELECT file_id,
        coalesce(array_to_string(list_sort(list_distinct(
            [name FOR name IN names IF name <> '' AND name NOT IN expected])), ','), '') AS added,
        coalesce(array_to_string(list_sort(
            [name FOR name IN expected IF name NOT IN names]), ','), '') AS missing
    FROM (
        SELECT file_id, {READING_COLUMNS} AS expected, [
            lower(trim(name, ' ')) FOR name IN string_split(
                string_split_regex(ltrim(coalesce(content, ''), chr(65279)), '\r?\n')[1], ',')
        ] AS names
        FROM landed_files
    )
)
"""

DETAIL_FACT_ROWS_SQL = f"""
{_accepted_rows_sql("2024-03-01")}
UNION ALL FROM raw_readings WHERE loaded_at < '2024-03-01' AND input_date IS NULL
"""

DAILY_FACT_ROWS_SQL = f"""
WITH admitted AS ({_accepted_station_days_sql("2024-03-01")}) {daily_summary("admitted")}
"""

LATEST_READINGS_SQL = f"""
SELECT * FROM raw_readings WHERE {HAS_KEY} AND obs_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY {STATION_DAY_KEY}, obs_time
    ORDER BY loaded_at DESC, {", ".join(f"{cell} DESC NULLS LAST" for cell in CELL_COLUMNS)}) = 1
"""

BACKFILLED_DAYS_SQL = f"""
WITH sound AS {VALID_FILE_RECORDS},
corrections AS (
    FROM sound WHERE input_date IN ('2024-02-20', '2024-03-03') AND file_id IN (
        SELECT file_id FROM landed_files SEMI JOIN sound USING (file_id)
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
    )
)
SELECT {STATION_DAY_KEY}, count(*) AS readings, {mean(number("temperature_c"))} AS temperature_c
FROM (
    FROM corrections UNION ALL BY NAME FROM raw_readings ANTI JOIN corrections USING (input_date)
)
WHERE {HAS_KEY} GROUP BY {STATION_DAY_KEY}
"""

ROWS_BY_DAY_SQL = f"""
SELECT input_date, count(raw) AS raw_rows, count(detail) AS detail_rows,
       count(detail) AS detail_ids, count(daily) AS daily_rows
FROM (
    SELECT input_date, 1 AS raw FROM raw_readings
    UNION ALL BY NAME SELECT input_date, 1 AS detail FROM (
        {_accepted_rows_sql("2024-02-20", "2024-03-01")}
        UNION ALL FROM raw_readings WHERE loaded_at < '2024-02-20' AND input_date IS NULL
    )
    UNION ALL BY NAME SELECT DISTINCT {STATION_DAY_KEY}, 1 AS daily
    FROM ({_accepted_station_days_sql("2024-02-20", "2024-03-01")})
) GROUP BY input_date
"""

PUBLISHED_ROWS_SQL = _published_rows_sql(DAILY, "2024-03-07", "2024-03-08")

_NIGHTLY_ACTIVE_STATIONS = f"""(
    SELECT province_code, city_code FROM ({_SCRAPED_STATION_HISTORY})
    WHERE valid_from <= '2024-03-10' AND coalesce(valid_to > '2024-03-10', true)
)"""

_READINGS_AFTER_NIGHTLY_RUN = f"(FROM raw_readings UNION ALL BY NAME {_ingested_readings_sql(_NIGHTLY_ACTIVE_STATIONS)})"

NIGHTLY_PUBLISHED_ROWS_SQL = _published_rows_sql(
    DAILY.replace("raw_readings", _READINGS_AFTER_NIGHTLY_RUN),
    "2024-03-09",
    "2024-03-09",
)

MERGED_FORECASTS_SQL = f"FROM {LATEST_FORECASTS}"

MERGED_ACTUALS_SQL = f"""
SELECT {STATION_DAY_KEY}, coalesce(actuals.temperature_c, forecasts.temperature_c) AS temperature_c,
       actuals.temperature_c IS NULL AS is_forecast
FROM (FROM {DAILY} WHERE input_date <= '2024-03-08') AS actuals
FULL JOIN {LATEST_FORECASTS} AS forecasts USING ({STATION_DAY_KEY})
"""

PAGE_BACKFILL_SQL = f"""
WITH extracted AS ({PAGE_READINGS_SQL}),
counted AS (
    SELECT {STATION_DAY_KEY}, page_id FROM {READING_PAGES}
    SEMI JOIN {ACTIVE_STATIONS} USING (province_code, city_code)
    WHERE html ILIKE '%</html>%' AND page_id IN (SELECT page_id FROM extracted) AND input_date IN (
        SELECT interval_end::DATE - 1 FROM run_requests
        WHERE job_name = 'weather' AND run_kind = 'backfill')
    QUALIFY row_number() OVER (PARTITION BY {STATION_DAY_KEY} ORDER BY fetched_at DESC, page_id DESC) = 1
),
stored AS (
    SELECT {STATION_DAY_KEY}, count(*) AS readings, max(page_id) AS page_id,
           {mean(number("temperature_c"))} AS temperature_c
    FROM (
        FROM extracted SEMI JOIN counted USING (page_id)
        UNION ALL BY NAME FROM raw_readings ANTI JOIN counted USING ({STATION_DAY_KEY})
    ) WHERE {HAS_KEY} GROUP BY {STATION_DAY_KEY}
)
SELECT {STATION_DAY_KEY}, coalesce(readings, 0) AS raw_rows, coalesce(readings, 0) AS detail_rows, page_id,
       stored.temperature_c,
       coalesce(stored.temperature_c, earlier.temperature_c, issued.temperature_c) AS published_c,
       CASE WHEN published_c IS NOT NULL
            THEN coalesce(stored.temperature_c, earlier.temperature_c) IS NULL END AS is_forecast
FROM stored LEFT JOIN {DAILY} AS earlier USING ({STATION_DAY_KEY})
FULL JOIN {LATEST_FORECASTS} AS issued USING ({STATION_DAY_KEY})
"""

# Assumes the archive ends on 2024-03-08 and the only later date with pages is 2024-03-09.
NIGHT_VERDICTS_SQL = f"""
WITH versions AS ({_SCRAPED_STATION_HISTORY}),
published AS ({NIGHTLY_PUBLISHED_ROWS_SQL}),
nights(business_date, outcome, failed_stage, freshness) AS (
    VALUES (DATE '2024-03-08', 'skipped', NULL, 'pass'),
           (DATE '2024-03-09', 'loaded', NULL, 'pass'),
           (DATE '2024-03-10', 'failed', 'readings', 'warn')
),
tested AS (
    SELECT business_date, count(*) AS fact_rows,
           count(*) - count(province_code) AS null_provinces,
           count(*) - count(city_code) AS null_cities
    FROM nights JOIN {_READINGS_AFTER_NIGHTLY_RUN} ON loaded_at IS NOT NULL OR outcome <> 'skipped'
    GROUP BY business_date
)
SELECT business_date, outcome, failed_stage,
       (SELECT count(*) FROM versions WHERE valid_from <= business_date + 1
            AND coalesce(valid_to > business_date + 1, true)) AS stations_in_use,
       fact_rows, null_provinces, null_cities, null_provinces + null_cities = 0 AS codes_passed,
       freshness,
       if(outcome = 'skipped', 0, (SELECT count(*) FROM published WHERE is_forecast))
           AS prediction_rows,
       if(outcome = 'skipped', 0, (SELECT count(*) FROM published)) AS published_rows
FROM nights JOIN tested USING (business_date)
"""
