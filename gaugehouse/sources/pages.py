"""Extract provinces, stations and readings from archived HTML pages.

Pages have the columns ``(page_id, url, fetched_at, http_status, html)``. Parsing needs no shuffle:
each page is parsed by the task that reads it. Fetching is left to the consumers of
``build_request_manifest`` and ``build_refetch_list``.
"""

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    month,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    year,
)

from gaugehouse.functions import markup
from gaugehouse.functions.cells import empty_as_null
from gaugehouse.functions.clock import timestamp_ntz_literal
from gaugehouse.functions.urls import extract_query_parameter, parse_requested_date
from gaugehouse.runtime import broadcast_if_small, materialize
from gaugehouse.schemas import CELL_COLUMNS, STATION_KEY, STATION_DAY_KEY

READINGS_URL = "https://obs.example.org/stats/tenmin"
NO_STATION_CODE = "N/A"

_ROW_COLUMNS = ["obs_time", *CELL_COLUMNS]


def fetch_date() -> Column:
    return col("fetched_at").cast("date")


def filter_by_fetch_date(pages: DataFrame, day: date) -> DataFrame:
    """Filter pages to one ``fetch_date``, using a timestamp range to allow predicate pushdown."""
    bounds = (
        timestamp_ntz_literal(datetime.combine(day, time_of_day))
        for time_of_day in (time.min, time.max)
    )
    return pages.filter(col("fetched_at").between(*bounds))


def extract_map_links(pages: DataFrame) -> DataFrame:
    """Extract image-map links with a province code, numbered from 1 per successful fetch."""

    def parse_area_tag(tag: Column) -> Column:
        return struct(
            markup.extract_attribute(tag, "alt").alias("label"),
            markup.extract_attribute(tag, "href").alias("url"),
        )

    areas = transform(
        markup.extract_opening_tags(markup.strip_comments(col("html")), "area"),
        parse_area_tag,
    )
    links = F.filter(
        areas, lambda area: extract_query_parameter(area["url"], "prec_no").isNotNull()
    )
    exploded_df = _filter_successful_fetches(pages).select(
        "page_id", "fetched_at", posexplode(links).alias("i", "link")
    )
    return exploded_df.select(
        "page_id",
        (col("i") + 1).alias("link_no"),
        fetch_date().alias("list_date"),
        empty_as_null(col("link.label")).alias("label"),
        extract_query_parameter(col("link.url"), "prec_no").alias("province_code"),
        "link.url",
    )


def extract_provinces(index_pages: DataFrame) -> DataFrame:
    """Extract the distinct province links from each day's index pages."""
    province_name = col("label").alias("province_name")
    return (
        extract_map_links(index_pages)
        .select("list_date", "province_code", province_name, "url")
        .distinct()
    )


def extract_station_links(station_pages: DataFrame) -> DataFrame:
    """Extract all raw links from the station list pages; missing station codes default to N/A."""
    station_code = coalesce(
        extract_query_parameter(col("url"), "block_no"), lit(NO_STATION_CODE)
    )
    return extract_map_links(station_pages).select(
        "page_id",
        "link_no",
        station_code.alias("city_code"),
        col("label").alias("city_name"),
        "province_code",
        "url",
    )


def extract_stations(station_pages: DataFrame, provinces: DataFrame) -> DataFrame:
    """Extract the raw station list, keeping links whose province code is in ``provinces``."""
    province_codes = broadcast_if_small(provinces.select("province_code"))
    links = extract_station_links(station_pages).join(
        province_codes, "province_code", "left_semi"
    )
    return links.select("city_code", "city_name", "province_code", "url")


def extract_readings(
    reading_pages: DataFrame, carry: Collection[str] = ()
) -> DataFrame:
    """Parse the table rows of successfully fetched station-day pages into string columns.

    Headers, menus and notes are dropped because their cell count differs from a reading's. Page
    columns listed in ``carry`` are passed through to the output.
    """
    table_rows = markup.extract_element_contents(
        markup.strip_comments(col("html")), "tr"
    )
    cells = transform(
        table_rows, lambda row: markup.extract_element_contents(row, "td")
    )
    readings = F.filter(cells, lambda row: size(row) == len(_ROW_COLUMNS))
    pages = _with_station_day(_filter_successful_fetches(reading_pages)).dropna(
        subset=STATION_DAY_KEY
    )
    passthrough_columns = [*carry, *STATION_DAY_KEY]
    exploded_df = pages.select(
        "page_id", *passthrough_columns, posexplode(readings).alias("i", "cells")
    )
    cleaned_df = exploded_df.withColumn("texts", transform("cells", markup.inner_text))
    cell_columns = (
        empty_as_null(col("texts")[position]).alias(name)
        for position, name in enumerate(_ROW_COLUMNS)
    )
    return cleaned_df.select(
        "page_id", (col("i") + 1).alias("row_no"), *passthrough_columns, *cell_columns
    )


def get_latest_pages(
    reading_pages: DataFrame, stations: DataFrame, day: date
) -> DataFrame:
    """Return each station's latest successful fetch for ``day``, ranked on metadata, not HTML."""
    candidates_df = _get_fetch_attempts(
        _filter_successful_fetches(reading_pages), [day]
    )
    latest_df = candidates_df.groupBy(STATION_KEY).agg(
        F.max(struct("fetched_at", "page_id")).alias("last")
    )
    latest_page_ids = latest_df.join(stations, STATION_KEY, "left_semi").select(
        "last.page_id"
    )
    return candidates_df.join(latest_page_ids, "page_id", "left_semi").select(
        *reading_pages.columns
    )


def extract_refetched_readings(
    reading_pages: DataFrame, stations: DataFrame, days: Collection[date]
) -> DataFrame:
    """Extract readings from the latest complete, non-empty page for each given station and day."""
    complete_pages = _get_fetch_attempts(
        _filter_successful_fetches(reading_pages), days
    ).filter(_is_complete())
    matched_pages = complete_pages.join(
        broadcast_if_small(stations.select(STATION_KEY)), STATION_KEY, "left_semi"
    )
    readings = materialize(extract_readings(matched_pages, carry=["fetched_at"]))
    latest_page_id = F.max(struct("fetched_at", "page_id"))["page_id"].alias("page_id")
    return readings.join(
        readings.groupBy(STATION_DAY_KEY).agg(latest_page_id), "page_id", "left_semi"
    )


def build_request_manifest(
    stations: DataFrame, first_day: date, last_day: date, base_url: str = READINGS_URL
) -> DataFrame:
    """Build the URL to fetch for each station and each day in an inclusive date range."""
    if last_day < first_day:
        raise ValueError(f"the range {first_day} to {last_day} ends before it starts")
    day = col("input_date")
    url = concat(
        *(lit(f"{base_url}?prec_no="), col("province_code")),
        *(lit("&block_no="), col("city_code")),
        *(lit("&year="), year(day)),
        *(lit("&month="), month(day)),
        *(lit("&day="), F.day(day)),
        lit("&view="),
    )
    days = explode(sequence(lit(first_day), lit(last_day))).alias("input_date")
    return stations.select(days, *STATION_KEY).withColumn("url", url)


def build_refetch_list(
    stations: DataFrame, reading_pages: DataFrame, day: date
) -> DataFrame:
    """Return the stations with no complete page for ``day``, along with the reason."""
    is_successful = col("http_status").eqNullSafe(200)
    fetch_stats = (
        _get_fetch_attempts(reading_pages, [day])
        .groupBy(STATION_KEY)
        .agg(
            count("*").alias("attempts"),
            F.max("fetched_at").alias("last_fetched_at"),
            bool_or(is_successful).alias("answered"),
            bool_or(is_successful & _is_complete()).alias("complete"),
        )
    )
    reason = (
        when(col("attempts").isNull(), "never_fetched")
        .when(col("answered"), "cut_short")
        .otherwise("failed")
    )
    incomplete_df = stations.join(fetch_stats, STATION_KEY, "left").filter(
        ~col("complete").eqNullSafe(True)
    )
    attempts = coalesce("attempts", lit(0)).alias("attempts")
    return incomplete_df.select(
        *STATION_KEY, attempts, "last_fetched_at", reason.alias("reason")
    )


def _is_complete() -> Column:
    return col("html").rlike("(?i)</html>")


def _filter_successful_fetches(pages: DataFrame) -> DataFrame:
    return pages.filter(col("http_status") == 200)


def _get_fetch_attempts(reading_pages: DataFrame, days: Collection[date]) -> DataFrame:
    """Return the fetch attempts whose requested date is in ``days``.

    URL filters cannot be pushed down to the file scan. A first pass over the URLs therefore finds
    the ``fetched_at`` range of these attempts, so that HTML outside that range is never read.
    """
    attempts = _with_station_day(reading_pages).filter(col("input_date").isin(*days))
    min_fetched_at, max_fetched_at = attempts.agg(
        F.min("fetched_at"), F.max("fetched_at")
    ).first()
    if min_fetched_at is None:
        return attempts.limit(0)
    return attempts.filter(
        col("fetched_at").between(
            timestamp_ntz_literal(min_fetched_at), timestamp_ntz_literal(max_fetched_at)
        )
    )


def _with_station_day(reading_pages: DataFrame) -> DataFrame:
    url = col("url")
    return reading_pages.withColumns(
        {
            "input_date": parse_requested_date(url),
            "province_code": extract_query_parameter(url, "prec_no"),
            "city_code": extract_query_parameter(url, "block_no"),
        }
    )
