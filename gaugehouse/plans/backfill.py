"""Backfill past days from corrected files, or station-days from refetched pages."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gaugehouse.functions.clock import day_before, extract_name
from gaugehouse.operators.daily import build_daily_summary
from gaugehouse.operators.merge import merge_into
from gaugehouse.plans.facts import report_null_codes, read_raw_readings, update_facts
from gaugehouse.plans.ingest import with_nightly_loaded_at
from gaugehouse.plans.publish import merge_actuals
from gaugehouse.runtime import (
    BROADCAST_ROW_LIMIT,
    broadcast_if_small,
    run_concurrently,
    materialize,
)
from gaugehouse.schemas import READING_COLUMNS, READING_SCHEMA, STATION_DAY_KEY
from gaugehouse.sources.deliveries import Deliveries, as_deliveries
from gaugehouse.sources.pages import extract_refetched_readings
from gaugehouse.sources.table import Day
from gaugehouse.sources.warehouse import Warehouse

_DETAIL = "warehouse.detail_fact"
_DAILY = "warehouse.daily_fact"


def backfill(
    warehouse: Warehouse,
    files: DataFrame | Deliveries,
    directions: DataFrame,
    dates: Collection[date],
) -> set[date]:
    """Overwrite ``dates`` in the raw table and both fact tables, and return the corrected dates.

    Only the latest valid delivery of each file name is used, and all files are validated before any
    table is written. Actuals are updated for dates that were already published. Other dates keep
    their rows and ids. An interrupted backfill is safe to rerun.
    """
    days = warehouse.table("raw.readings").replace_days(
        as_deliveries(files).corrections(dates)
    )
    if not days:
        return days
    _backfill_fact_gap(warehouse, directions, max(days))
    corrected = read_raw_readings(warehouse, days)
    detail_fact = warehouse.table(_DETAIL)
    daily_fact = warehouse.table(_DAILY)
    run_concurrently(
        warehouse.spark,
        lambda: report_null_codes(
            warehouse, detail_fact.replace_days(corrected, gather=False)
        ),
        lambda: daily_fact.replace_days(
            build_daily_summary(corrected, directions), days
        ),
    )
    if published_days := days & warehouse.table("published.temperatures").days():
        merge_actuals(warehouse, daily_fact.read(published_days))
    return days


def backfill_pages(
    warehouse: Warehouse,
    reading_pages: DataFrame,
    stations: DataFrame,
    directions: DataFrame,
    interval_ends: Collection[date],
) -> DataFrame:
    """Reload the day before each interval end from the pages of ``stations``, regardless of age.

    A station-day is replaced in the raw table and both fact tables, and its temperature published,
    only if it has a complete page with readings. Return the replaced station-days with their source
    ``page_id``. All other rows keep their values and ids. An interrupted backfill is safe to rerun.
    """
    days = set(map(day_before, interval_ends))
    readings = extract_refetched_readings(reading_pages, stations, days)
    replaced = materialize(readings.select(*STATION_DAY_KEY, "page_id").distinct())
    filename_col = extract_name(lit("weather"), col("input_date"))
    extracts = warehouse.landing.put_each(
        readings.select(READING_COLUMNS), filename_col
    )
    if not extracts:
        return replaced

    station_days = broadcast_if_small(replaced.select(STATION_DAY_KEY))
    # Existing rows stay partitioned by day, unless the join has too many keys to broadcast.
    should_repartition = replaced.count() > BROADCAST_ROW_LIMIT

    def replace_station_days(existing: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged = existing.join(station_days, STATION_DAY_KEY, "left_anti")
        return unchanged.unionByName(
            updates.hint("rebalance", "input_date"), allowMissingColumns=True
        )

    def merge_corrections(table_name: str, df: DataFrame) -> set[Day]:
        return merge_into(
            warehouse.table(table_name),
            df,
            replace_station_days,
            gather=should_repartition,
        )

    landed = warehouse.landing.read_each(extracts, READING_SCHEMA).drop("extract_name")
    corrected = with_nightly_loaded_at(landed)
    summary = materialize(build_daily_summary(landed, directions))
    _backfill_fact_gap(warehouse, directions, max(days))
    merge_corrections("raw.readings", corrected)
    run_concurrently(
        warehouse.spark,
        lambda: report_null_codes(warehouse, merge_corrections(_DETAIL, corrected)),
        lambda: merge_corrections(_DAILY, summary),
    )
    merge_actuals(warehouse, summary)
    return replaced


def _backfill_fact_gap(warehouse: Warehouse, directions: DataFrame, day: date) -> None:
    """Update the fact tables if ``day`` is past either one's high watermark.

    Writing that day first would advance the watermark and permanently skip the raw days in between.
    """
    if any(
        day > (warehouse.table(fact).latest_day() or date.min)
        for fact in (_DETAIL, _DAILY)
    ):
        update_facts(warehouse, directions)
