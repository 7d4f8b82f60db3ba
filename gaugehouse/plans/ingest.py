"""Ingest readings into the warehouse from nightly pages, landed files or pending loads."""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from gaugehouse.errors import NoReadingsError
from gaugehouse.functions.clock import (
    day_before,
    format_extract_filename,
    timestamp_ntz_literal,
)
from gaugehouse.operators.merge import upsert
from gaugehouse.operators.staging import normalize_column_names, drop_null_rows
from gaugehouse.plans.facts import (
    initialize_detail_fact,
    update_detail_fact,
    update_facts,
)
from gaugehouse.plans.stages import StageListener, run_stages
from gaugehouse.runtime import run_concurrently
from gaugehouse.schemas import (
    CELL_COLUMNS,
    READING_COLUMNS,
    READING_KEY,
    READING_SCHEMA,
    require_same_columns,
)
from gaugehouse.sources.deliveries import Deliveries, as_deliveries
from gaugehouse.sources.landed_files import require_expected_headers
from gaugehouse.sources.pages import extract_readings, get_latest_pages
from gaugehouse.sources.table import Day, Progress
from gaugehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LOADED_BEFORE_KEY = "loaded_before"
_LAST_INGESTED_DAY_KEY = "last_night"


def append_raw(
    warehouse: Warehouse,
    readings: DataFrame,
    progress: Progress | None = None,
    gather: bool | None = None,
) -> set[Day]:
    """Append readings to the raw table without deduplication."""
    readings = normalize_column_names(readings)
    if "file_id" not in readings.columns:
        readings = readings.withColumn("file_id", lit(None).cast("long"))
    return warehouse.table("raw.readings").append(readings, progress, gather)


def load_archive(warehouse: Warehouse, archive: DataFrame) -> None:
    """Initialize the raw table and detail fact from an archive, repartitioning by day only once."""
    append_raw(warehouse, initialize_detail_fact(warehouse, archive))


def ingest_pages(
    warehouse: Warehouse,
    reading_pages: DataFrame,
    stations: DataFrame,
    interval_end: date,
    loads: DataFrame | None = None,
    allow_empty: bool = True,
) -> set[Day]:
    """Load the day before ``interval_end`` from the pages of ``stations``, staging it as CSV.

    Pending ``loads`` are appended first, and the day is skipped unless it is after the raw table's
    high watermark. The detail fact is updated either way, in case an earlier run was interrupted,
    and the days appended to it are returned. Unless ``allow_empty`` is set, ``NoReadingsError`` is
    raised before any table is written if there are stations but none has a reading.
    """
    day = day_before(interval_end)
    latest_day = warehouse.table("raw.readings").latest_day() or date.min
    if loads is not None:
        before, latest_pending_day = _get_pending_load_bounds(warehouse, loads)
        latest_day = max(latest_day, latest_pending_day)

    filename = format_extract_filename("weather", day)
    if day > latest_day:
        extract = extract_readings(get_latest_pages(reading_pages, stations, day))
        write_condition = None if allow_empty or stations.isEmpty() else lit(True)
        if not warehouse.landing.put(
            extract.select(READING_COLUMNS), filename, write_condition
        ):
            raise NoReadingsError(
                f"the pages of {day} hold no reading of any station in use"
            )
    if loads is not None:
        append_pending_loads(warehouse, loads, before)
    if day > latest_day:
        landed = with_nightly_loaded_at(
            warehouse.landing.read(filename, READING_SCHEMA)
        )
        append_raw(
            warehouse, landed, {_LAST_INGESTED_DAY_KEY: day.isoformat()}, gather=False
        )
    else:
        log.info("skipping %s: the raw table reaches to %s", day, latest_day)
    return update_detail_fact(warehouse)


def with_nightly_loaded_at(readings: DataFrame) -> DataFrame:
    """Set ``loaded_at`` on page readings to the end of their day, regardless of arrival time."""
    return readings.withColumn(
        "loaded_at", date_add("input_date", 1).cast("timestamp_ntz")
    )


def was_last_ingested(warehouse: Warehouse, day: date) -> bool:
    """Return whether ``day`` is the last day loaded by ``ingest_pages``."""
    return (
        warehouse.table("raw.readings").progress(_LAST_INGESTED_DAY_KEY)
        == day.isoformat()
    )


def load_landed_files(
    warehouse: Warehouse, files: DataFrame | Deliveries, check_headers: bool = False
) -> None:
    """Append valid files to the raw table by column position, and quarantine invalid files in full.

    With ``check_headers``, a header mismatch in any file fails the load before anything is written.
    """
    deliveries = as_deliveries(files)
    if check_headers:
        require_expected_headers(deliveries.headers())
    # Append last, so a failed load leaves the raw table unchanged and is safe to rerun.
    warehouse.quarantine("files", deliveries.refused)
    append_raw(warehouse, deliveries.records(), gather=True)


def append_pending_loads(
    warehouse: Warehouse, loads: DataFrame, before: datetime | None = None
) -> None:
    """Incrementally append ``loads`` to the raw table, using a watermark on ``loaded_at``.

    ``before`` is an exclusive upper bound. The new watermark is committed together with the rows.
    """
    watermark = _get_load_watermark(warehouse)
    before = before or _get_pending_load_bounds(warehouse, loads)[0]
    if before > watermark:
        loaded_at = col("loaded_at")
        pending = loads.filter(
            (loaded_at >= timestamp_ntz_literal(watermark))
            & (loaded_at < timestamp_ntz_literal(before))
        )
        append_raw(warehouse, pending, {_LOADED_BEFORE_KEY: before.isoformat()})


def catch_up(
    warehouse: Warehouse,
    loads: DataFrame,
    directions: DataFrame,
    before: datetime | None = None,
    before_stage: StageListener | None = None,
) -> None:
    """Apply pending loads to the raw table and both fact tables, each from its own watermark."""
    stages = {
        "raw": lambda: append_pending_loads(warehouse, loads, before),
        "facts": lambda: update_facts(warehouse, directions),
    }
    run_stages(stages, before_stage)


def merge_latest_readings(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert the most recently loaded row per station and time, breaking ties by greatest values.

    Rows are replaced in full. Rows with a null key column are deduplicated and quarantined instead.
    """
    target = warehouse.table("warehouse.latest_readings")
    batch = normalize_column_names(batch)
    require_same_columns(batch.schema, target.read([]).schema, "the latest readings")
    valid_rows = drop_null_rows(batch, READING_KEY)
    null_key_rows = batch.filter(
        " OR ".join(f"{column} IS NULL" for column in READING_KEY)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.quarantine("readings", null_key_rows),
        lambda: upsert(target, valid_rows, READING_KEY, ["loaded_at", *CELL_COLUMNS]),
    )


def _get_load_watermark(warehouse: Warehouse) -> datetime:
    watermark = warehouse.table("raw.readings").progress(_LOADED_BEFORE_KEY)
    return datetime.fromisoformat(watermark) if watermark else datetime.min


def _get_pending_load_bounds(
    warehouse: Warehouse, loads: DataFrame
) -> tuple[datetime, date]:
    """Return the exclusive ``loaded_at`` upper bound and latest ``input_date`` of pending rows."""
    pending = loads.filter(
        col("loaded_at") >= timestamp_ntz_literal(_get_load_watermark(warehouse))
    )
    max_loaded_at, latest_day = pending.agg(
        F.max("loaded_at"), F.max("input_date")
    ).first()
    upper_bound = (
        max_loaded_at + timedelta(microseconds=1) if max_loaded_at else datetime.min
    )
    return upper_bound, latest_day or date.min
