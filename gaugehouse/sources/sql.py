"""DuckDB reference SQL for the extraction and file validation queries."""

from gaugehouse.functions.sql import STATION_DAY_KEY, ACTIVE_STATIONS
from gaugehouse.schemas import CELL_COLUMNS, READING_COLUMNS


def _query_parameter_sql(url: str, name: str) -> str:
    return f"nullif(regexp_extract(split_part({url}, '#', 1), '[?&]{name}=([^&]*)', 1), '')"


def _html_unescape_sql(expr: str) -> str:
    for entity, code_point in (
        ("lt", 60),
        ("gt", 62),
        ("quot", 34),
        ("#39", 39),
        ("amp", 38),
    ):
        expr = f"replace({expr}, '&{entity};', chr({code_point}))"
    return expr


def _html_attribute_sql(name: str) -> str:
    return _html_unescape_sql(
        rf"""regexp_extract(tag, '(?i)\s{name}\s*=\s*("[^"]*"|''[^'']*'')', 1)[2:-2]"""
    )


_HTML_WITHOUT_COMMENTS = "regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g')"


def map_links_sql(pages_table: str) -> str:
    return f"""(
        SELECT page_id, fetched_at::DATE AS list_date, label, href AS url, province_code,
               coalesce({_query_parameter_sql("href", "block_no")}, 'N/A') AS city_code,
               row_number() OVER (PARTITION BY page_id ORDER BY place)::INT AS link_no
        FROM (
            SELECT *, nullif({_html_attribute_sql("alt")}, '') AS label, {_html_attribute_sql("href")} AS href,
                   {_query_parameter_sql(_html_attribute_sql("href"), "prec_no")} AS province_code
            FROM (
                SELECT page_id, fetched_at, unnest(tags) AS tag,
                       generate_subscripts(tags, 1) AS place
                FROM (
                    SELECT *, regexp_extract_all({_HTML_WITHOUT_COMMENTS}, '(?i)<area\\s[^>]*>') AS tags
                    FROM {pages_table} WHERE http_status = 200
                )
            )
        ) WHERE province_code IS NOT NULL
    )"""


_DATE_PARTS = " || '-' || ".join(
    _query_parameter_sql("url", part) for part in ("year", "month", "day")
)

READING_PAGES = f"""(
    SELECT *, {_query_parameter_sql("url", "prec_no")} AS province_code,
           {_query_parameter_sql("url", "block_no")} AS city_code,
           TRY_CAST({_DATE_PARTS} AS DATE) AS input_date
    FROM reading_pages
)"""

_LANDED_LINES = r"""(
    SELECT *, len(fields) <> 14 AS bad_width,
           len(fields) = 14 AND fields[1] IS NOT NULL AND NOT (
               regexp_full_match(fields[1], '\d{4}-\d\d-\d\d')
               AND TRY_CAST(fields[1] AS DATE) IS NOT NULL) AS bad_date
    FROM (
        SELECT file_id, line_no, [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM (
            SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (SELECT file_id, string_split_regex(content, '\r?\n') AS lines FROM landed_files)
        ) WHERE line_no > 1 AND line <> ''
    )
)"""

_TEXT_FIELDS = ", ".join(
    f"fields[{position}] AS {name}"
    for position, name in enumerate(READING_COLUMNS[1:], start=2)
)

VALID_FILE_RECORDS = f"""(
    SELECT file_id, TRY_CAST(fields[1] AS DATE) AS input_date, {_TEXT_FIELDS}
    FROM {_LANDED_LINES}
    QUALIFY NOT bool_or(bad_width OR bad_date) OVER (PARTITION BY file_id)
)"""

RAW_READINGS_SQL = "SELECT * FROM raw_readings"

REQUEST_MANIFEST_SQL = f"""
SELECT {STATION_DAY_KEY}, format(
    'https://obs.example.org/stats/tenmin?prec_no={{}}&block_no={{}}&{{}}&view=',
    province_code, city_code, strftime(input_date, 'year=%Y&month=%-m&day=%-d')) AS url
FROM (
    SELECT *, DATE '2024-02-10' + unnest(range(DATE '2024-03-10' - DATE '2024-02-10'))::INT
        AS input_date
    FROM {ACTIVE_STATIONS}
)
"""

REFETCH_LIST_SQL = f"""
SELECT province_code, city_code, count(page_id) AS attempts, max(fetched_at) AS last_fetched_at,
       CASE WHEN count(page_id) = 0 THEN 'never_fetched'
            WHEN bool_or(http_status = 200) THEN 'cut_short' ELSE 'failed' END AS reason
FROM {ACTIVE_STATIONS}
LEFT JOIN (FROM {READING_PAGES} WHERE input_date = '2024-03-09') USING (province_code, city_code)
GROUP BY province_code, city_code
HAVING count(*) FILTER (http_status = 200 AND html ILIKE '%</html>%') = 0
"""

STATION_LINKS_SQL = f"""
SELECT page_id, link_no, city_code, label AS city_name, province_code, url
FROM {map_links_sql("station_pages")}
"""

CURRENT_STATION_LINKS_SQL = f"""
SELECT city_code, label AS city_name, province_code, url
FROM {map_links_sql("station_pages")}
WHERE list_date = (SELECT max(fetched_at)::DATE FROM station_pages) AND province_code IN (
    SELECT province_code FROM {map_links_sql("index_pages")}
    QUALIFY list_date = max(list_date) OVER ()
)
"""

_PAGE_CELLS = ", ".join(
    f"cells[{position}] AS {name}"
    for position, name in enumerate(["obs_time", *CELL_COLUMNS], start=1)
)

PAGE_READINGS_SQL = rf"""
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY place)::INT AS row_no,
       {STATION_DAY_KEY}, {_PAGE_CELLS}
FROM (
    SELECT *, [
        nullif(trim({_html_unescape_sql("regexp_replace(cell, '<[^>]*>', '', 'g')")}, ' '), '')
        FOR cell IN regexp_extract_all(table_row, '(?is)<td\b[^>]*>(.*?)</td>', 1)
    ] AS cells
    FROM (
        SELECT page_id, {STATION_DAY_KEY}, unnest(found) AS table_row, generate_subscripts(found, 1) AS place
        FROM (
            SELECT *, regexp_extract_all({_HTML_WITHOUT_COMMENTS}, '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS found
            FROM {READING_PAGES}
            WHERE http_status = 200 AND input_date IS NOT NULL
              AND province_code IS NOT NULL AND city_code IS NOT NULL
        )
    )
) WHERE len(cells) = 11
"""

_EXPORTED_TEXTS = ", ".join(
    f"nullif({name}, '') AS {name}" for name in READING_COLUMNS[1:]
)

EXPORTED_READINGS_SQL = f"""
SELECT strftime(input_date, 'Data_Weather-%Y%m%d.csv') AS extract_name, input_date,
       {_EXPORTED_TEXTS}
FROM raw_readings WHERE input_date IS NOT NULL
"""

FILE_AUDIT_SQL = f"""
WITH counted AS (
    SELECT file_id, count(line_no) AS records,
           count(*) FILTER (bad_width) AS bad_width, count(*) FILTER (bad_date) AS bad_dates,
           min(line_no) FILTER (bad_width OR bad_date) AS first_bad_line
    FROM landed_files LEFT JOIN {_LANDED_LINES} USING (file_id) GROUP BY file_id
)
SELECT file_id, file_name, records, bad_width, bad_dates, first_bad_line,
       CASE WHEN records = 0 THEN 'empty'
            WHEN first_bad_line IS NOT NULL THEN 'refused' ELSE 'sound' END AS verdict,
       content IS NOT NULL AND row_number() OVER (
           PARTITION BY file_name, content ORDER BY landed_at, file_id) > 1 AS is_repeat
FROM landed_files JOIN counted USING (file_id)
"""
