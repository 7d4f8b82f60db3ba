"""Refresh provinces and stations from pages into CSV, raw tables, dimension views and history."""

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from gaugehouse.errors import EmptySnapshotError, OutOfOrderRunError
from gaugehouse.functions.clock import (
    EXTRACT_PREFIXES,
    day_before,
    format_extract_filename,
)
from gaugehouse.operators.dimensions import (
    EXCLUDED_STATION_CODES,
    build_province_dimension,
    filter_valid_stations,
    build_station_dimension,
    with_city_en,
)
from gaugehouse.operators.history import (
    PROVINCES,
    STATIONS,
    Dimension,
    apply_snapshot,
    find_conflicting_rows,
    replay_snapshots,
    roll_back_history,
)
from gaugehouse.operators.incremental import collect_distinct_dates, get_high_watermark
from gaugehouse.runtime import run_concurrently, create_small_dataframe
from gaugehouse.schemas import PROVINCE_SCHEMA
from gaugehouse.sources.pages import (
    extract_provinces,
    extract_stations,
    fetch_date,
    filter_by_fetch_date,
)
from gaugehouse.sources.table import Table
from gaugehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LAST_SNAPSHOT_KEY = "last_list"


def refresh_provinces(
    warehouse: Warehouse,
    index_pages: DataFrame,
    province_names: DataFrame,
    run_date: date,
) -> None:
    """Apply the province snapshot fetched on ``run_date`` and register ``dim_province``."""
    snapshot = extract_provinces(filter_by_fetch_date(index_pages, run_date)).drop(
        "list_date"
    )
    _require_in_order(warehouse.table("warehouse.province_history"), run_date)
    _land_and_reload(
        warehouse, snapshot, lit(True), "province", run_date, "raw.provinces"
    )
    _update_history(
        warehouse,
        "province",
        PROVINCES,
        create_province_view(warehouse, province_names),
        run_date,
    )


def refresh_stations(
    warehouse: Warehouse,
    station_pages: DataFrame,
    provinces: DataFrame,
    city_names: DataFrame,
    run_date: date,
    excluded: Sequence[str] = EXCLUDED_STATION_CODES,
) -> None:
    """Apply the ``run_date`` station snapshot for ``provinces`` and register ``dim_city``."""
    snapshot = extract_stations(
        filter_by_fetch_date(station_pages, run_date), provinces
    )
    _require_in_order(warehouse.table("warehouse.station_history"), run_date)
    is_included = ~col("city_code").isin(*excluded)
    _land_and_reload(warehouse, snapshot, is_included, "city", run_date, "raw.stations")
    _update_history(
        warehouse,
        "station",
        STATIONS,
        create_station_view(warehouse, city_names, excluded),
        run_date,
    )


def create_province_view(warehouse: Warehouse, province_names: DataFrame) -> DataFrame:
    """Create the ``dim_province`` view from the raw provinces, adding English names."""
    dimension = build_province_dimension(
        warehouse.read("raw.provinces"), province_names
    )
    return warehouse.materialize(dimension, "dim_province", "view")


def create_station_view(
    warehouse: Warehouse,
    city_names: DataFrame,
    excluded: Sequence[str] = EXCLUDED_STATION_CODES,
) -> DataFrame:
    """Create the ``dim_city`` view by cleaning the raw stations and adding English names."""
    dimension = build_station_dimension(
        warehouse.read("raw.stations"), city_names, excluded
    )
    return warehouse.materialize(dimension, "dim_city", "view")


def catch_up_provinces(
    warehouse: Warehouse,
    index_pages: DataFrame,
    province_names: DataFrame,
    until: date = date.max,
) -> None:
    """Run ``refresh_provinces`` for each pending fetch date, in order."""
    _refresh_pending_dates(
        warehouse.table("warehouse.province_history"),
        index_pages,
        until,
        lambda day: refresh_provinces(warehouse, index_pages, province_names, day),
    )


def catch_up_stations(
    warehouse: Warehouse,
    station_pages: DataFrame,
    get_provinces: Callable[[date], DataFrame],
    city_names: DataFrame,
    until: date = date.max,
    excluded: Sequence[str] = EXCLUDED_STATION_CODES,
) -> None:
    """Run ``refresh_stations`` for each pending fetch date, using that date's provinces."""

    def refresh(day: date) -> None:
        refresh_stations(
            warehouse, station_pages, get_provinces(day), city_names, day, excluded
        )

    _refresh_pending_dates(
        warehouse.table("warehouse.station_history"), station_pages, until, refresh
    )


def landed_provinces(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Return the latest landed province snapshot as of ``run_date``, or an empty DataFrame."""
    cutoff_filename = format_extract_filename("province", day_before(run_date))
    filenames = [
        name
        for name in warehouse.landing.names()
        if name.startswith(EXTRACT_PREFIXES["province"]) and name <= cutoff_filename
    ]
    if not filenames:
        return create_small_dataframe(warehouse.spark, [], PROVINCE_SCHEMA)
    return warehouse.landing.read(filenames[-1], PROVINCE_SCHEMA)


def rebuild_station_history(
    warehouse: Warehouse,
    station_snapshots: DataFrame,
    city_names: DataFrame,
    excluded: Sequence[str] = EXCLUDED_STATION_CODES,
) -> None:
    """Rebuild the station history and quarantine tables from the full snapshot archive."""
    snapshots = filter_valid_stations(station_snapshots, excluded)
    last_snapshot_date = get_high_watermark(snapshots, "list_date") or date.min
    versions = with_city_en(replay_snapshots(snapshots, STATIONS), city_names)
    history = warehouse.table("warehouse.station_history")
    quarantine = warehouse.table("quarantine.station_conflicts")
    run_concurrently(
        warehouse.spark,
        lambda: quarantine.overwrite(
            find_conflicting_rows(snapshots, STATIONS).drop("row_count")
        ),
        lambda: history.overwrite(
            versions, {_LAST_SNAPSHOT_KEY: last_snapshot_date.isoformat()}
        ),
    )


def _refresh_pending_dates(
    history: Table, pages: DataFrame, until: date, refresh: Callable[[date], None]
) -> None:
    """Call ``refresh`` for each fetch date from the last applied snapshot through ``until``.

    The last applied date is reprocessed because its run may have been interrupted or missing pages.
    """
    fetch_dates = collect_distinct_dates(pages.select(fetch_date().alias("day")), "day")
    since = _get_last_snapshot_date(history)
    for day in sorted(day for day in fetch_dates if since <= day <= until):
        try:
            refresh(day)
        except EmptySnapshotError as exc:
            log.warning("%s", exc)


def _get_last_snapshot_date(history: Table) -> date:
    return date.fromisoformat(
        history.progress(_LAST_SNAPSHOT_KEY) or date.min.isoformat()
    )


def _require_in_order(history: Table, run_date: date) -> None:
    if run_date < _get_last_snapshot_date(history):
        raise OutOfOrderRunError(
            f"{run_date} is before the last applied list, {_get_last_snapshot_date(history)}"
        )


def _land_and_reload(
    warehouse: Warehouse,
    df: DataFrame,
    is_included: Column,
    job: str,
    run_date: date,
    table_name: str,
) -> None:
    filename = format_extract_filename(job, day_before(run_date))
    if not warehouse.landing.put(df, filename, if_any=is_included):
        raise EmptySnapshotError(
            f"the pages of {run_date} list nothing, so nothing was replaced"
        )
    raw_table = warehouse.table(table_name)
    raw_table.overwrite(warehouse.landing.read(filename, raw_table.layout.schema))


def _update_history(
    warehouse: Warehouse,
    entity: str,
    dimension: Dimension,
    snapshot: DataFrame,
    run_date: date,
) -> None:
    """Apply a snapshot to the SCD Type 2 history and quarantine keys with conflicting rows."""
    history = warehouse.table(f"warehouse.{entity}_history")
    quarantine = warehouse.table(f"quarantine.{entity}_conflicts")

    def quarantine_conflicts() -> None:
        conflicts = find_conflicting_rows(
            snapshot.withColumn("list_date", lit(run_date)), dimension
        )
        quarantine.replace_days(conflicts.drop("row_count"), [run_date])

    existing = history.read()
    versions = apply_snapshot(
        roll_back_history(existing, run_date), snapshot, dimension, run_date
    )
    if _get_last_snapshot_date(history) == run_date:
        # A rerun rebuilds from the previous night's state, but preserves existing version ids.
        version_key = [dimension.key, "valid_from"]
        versions = versions.drop("id").join(
            existing.select("id", *version_key), version_key, "left"
        )

    run_concurrently(
        warehouse.spark,
        quarantine_conflicts,
        lambda: history.overwrite(versions, {_LAST_SNAPSHOT_KEY: run_date.isoformat()}),
    )
