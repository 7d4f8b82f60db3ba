"""Trial runs of the jobs: each populates a scratch warehouse and returns the resulting table.

They replay a date range from the archive, by default the nightly runs around the start of March
2024. To maintain a persistent warehouse, call the jobs directly or use the command line.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, row_number, when

from gaugehouse.errors import NoReadingsError, SchemaMismatchError, StageFailedError
from gaugehouse.forecast.features import filter_training_window
from gaugehouse.functions.clock import timestamp_ntz_literal
from gaugehouse.operators.daily import daily_temperatures, filter_complete_keys
from gaugehouse.operators.dimensions import (
    EXCLUDED_STATION_CODES,
    get_latest_snapshot,
    get_active_stations,
)
from gaugehouse.operators.incremental import collect_distinct_dates
from gaugehouse.operators.merge import full_outer_join
from gaugehouse.plans import dimensions, facts, ingest, publish
from gaugehouse.plans.backfill import backfill, backfill_pages
from gaugehouse.plans.nightly import run_nightly_pipeline
from gaugehouse.plans.stages import StageListener
from gaugehouse.runtime import run_concurrently, materialize, new_scratch_path
from gaugehouse.schemas import READING_COLUMNS, STATION_DAY_KEY
from gaugehouse.sources.dataset import (
    read_with_inferred_schema,
    read_input,
    read_text_input,
)
from gaugehouse.sources.landed_files import detect_header_changes
from gaugehouse.sources.pages import extract_provinces
from gaugehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FIRST_OF_MARCH = datetime(2024, 3, 1)


def province_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province history after one refresh per day of stored index pages."""
    warehouse = Warehouse.scratch(spark)
    pages = read_input(spark, data_dir, "index_pages")
    dimensions.catch_up_provinces(
        warehouse, pages, read_input(spark, data_dir, "province_names")
    )
    return warehouse.read("warehouse.province_history")


def station_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station history after one refresh per day of stored station list pages."""
    warehouse = Warehouse.scratch(spark)
    province_snapshots = materialize(
        extract_provinces(read_input(spark, data_dir, "index_pages"))
    )
    dimensions.catch_up_stations(
        warehouse,
        read_input(spark, data_dir, "station_pages"),
        lambda day: get_latest_snapshot(
            province_snapshots.filter(col("list_date") <= day)
        ),
        read_input(spark, data_dir, "city_names"),
    )
    return warehouse.read("warehouse.station_history")


def station_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full station history from archived snapshots and add version numbers."""
    warehouse = Warehouse.scratch(spark)
    snapshots = read_input(spark, data_dir, "raw_cities")
    dimensions.rebuild_station_history(
        warehouse, snapshots, read_input(spark, data_dir, "city_names")
    )
    history = warehouse.read("warehouse.station_history").drop("id")
    version_no = row_number().over(
        Window.partitionBy("city_code").orderBy("valid_from")
    )
    return history.select(
        "city_code", version_no.alias("version_no"), *history.columns[1:]
    )


def readings_ingest_job(
    spark: SparkSession, data_dir: str, interval_end: date = date(2024, 3, 10)
) -> DataFrame:
    """Return the rows one nightly page ingest adds to a detail fact seeded with raw readings."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_archive(
        warehouse, read_with_inferred_schema(spark, data_dir, "raw_readings")
    )
    stations = get_active_stations(
        get_latest_snapshot(read_input(spark, data_dir, "raw_cities"))
    )
    pages = read_text_input(spark, data_dir, "reading_pages")
    days = ingest.ingest_pages(warehouse, pages, stations, interval_end)
    return (
        warehouse.table("warehouse.detail_fact")
        .read(days)
        .select("id", *READING_COLUMNS)
    )


def landed_files_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after loading all valid landed files."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_landed_files(
        warehouse, read_text_input(spark, data_dir, "landed_files")
    )
    return warehouse.read("raw.readings").select("file_id", *READING_COLUMNS)


def schema_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a load with header validation and compare each file's columns to the fact schema."""
    files = read_input(spark, data_dir, "landed_files")
    try:
        ingest.load_landed_files(Warehouse.scratch(spark), files, check_headers=True)
    except SchemaMismatchError as error:
        log.warning("nothing was appended: %s", error)
    return detect_header_changes(files)


def detail_fact_job(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_OF_MARCH
) -> DataFrame:
    """Return the detail fact after one run at ``first_run`` and another after the last load."""
    warehouse = Warehouse.scratch(spark)
    readings = read_with_inferred_schema(spark, data_dir, "raw_readings")
    facts.append_detail_fact(
        warehouse, readings.filter(col("loaded_at") < timestamp_ntz_literal(first_run))
    )
    facts.append_detail_fact(warehouse, readings)
    return warehouse.read("warehouse.detail_fact")


def daily_fact_job(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_OF_MARCH
) -> DataFrame:
    """Return the daily fact after one run at ``first_run`` and another after the last load."""
    warehouse = Warehouse.scratch(spark)
    readings = read_with_inferred_schema(spark, data_dir, "raw_readings")
    directions = read_input(spark, data_dir, "directions")
    for snapshot in (
        readings.filter(col("loaded_at") < timestamp_ntz_literal(first_run)),
        readings,
    ):
        facts.append_daily_fact(warehouse, snapshot, directions)
    return warehouse.read("warehouse.daily_fact")


def latest_readings_upsert(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_OF_MARCH
) -> DataFrame:
    """Return the latest reading per station and time after upserting the loads in two batches."""
    warehouse = Warehouse.scratch(spark)
    readings = read_with_inferred_schema(spark, data_dir, "raw_readings")
    for batch in _split_at_timestamp(readings, "loaded_at", first_run):
        ingest.merge_latest_readings(warehouse, batch)
    return warehouse.read("warehouse.latest_readings")


def backfill_job(
    spark: SparkSession,
    data_dir: str,
    dates: Sequence[date] = (date(2024, 2, 20), date(2024, 3, 3)),
) -> DataFrame:
    """Return the reading count and temperature per station-day after backfilling ``dates``."""
    directions = read_input(spark, data_dir, "directions")
    warehouse = _build_warehouse_from_archive(spark, data_dir, directions)
    backfill(
        warehouse, read_text_input(spark, data_dir, "landed_files"), directions, dates
    )
    counts = _count_rows_per_station_day(warehouse, "warehouse.detail_fact", "readings")
    temperatures = warehouse.read("warehouse.daily_fact").select(
        *STATION_DAY_KEY, "temperature_c"
    )
    return counts.join(temperatures, STATION_DAY_KEY, "left")


def page_backfill_job(
    spark: SparkSession,
    data_dir: str,
    interval_ends: Collection[date] | None = None,
    excluded: Sequence[str] = EXCLUDED_STATION_CODES,
) -> DataFrame:
    """Backfill from pages and summarize each station-day across all warehouse layers.

    ``interval_ends`` defaults to the weather backfills listed in ``run_requests``.
    """
    if interval_ends is None:
        requests = read_input(spark, data_dir, "run_requests")
        backfill_requests = requests.filter(
            "job_name = 'weather' AND run_kind = 'backfill'"
        )
        interval_ends = collect_distinct_dates(
            backfill_requests.selectExpr("date(interval_end) AS day"), "day"
        )
    directions = read_input(spark, data_dir, "directions")
    warehouse = _build_warehouse_from_archive(spark, data_dir, directions)
    publish.merge_forecasts(warehouse, read_input(spark, data_dir, "issued_forecasts"))
    publish.merge_actuals(warehouse, warehouse.read("warehouse.daily_fact"))

    stations = get_active_stations(
        get_latest_snapshot(read_input(spark, data_dir, "raw_cities")), excluded
    )
    pages = read_text_input(spark, data_dir, "reading_pages")
    replaced = backfill_pages(warehouse, pages, stations, directions, interval_ends)

    published_c = col("temperature_c").alias("published_c")
    layers = [
        _count_rows_per_station_day(warehouse, "raw.readings", "raw_rows"),
        _count_rows_per_station_day(warehouse, "warehouse.detail_fact", "detail_rows"),
        replaced,
        warehouse.read("warehouse.daily_fact").select(
            *STATION_DAY_KEY, "temperature_c"
        ),
        warehouse.read("published.temperatures").select(
            *STATION_DAY_KEY, published_c, "is_forecast"
        ),
    ]
    return full_outer_join(layers, STATION_DAY_KEY).fillna(
        0, ["raw_rows", "detail_rows"]
    )


def ingest_restart_job(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2024, 2, 20),
    second_run: datetime = FIRST_OF_MARCH,
) -> DataFrame:
    """Simulate failure recovery and return daily row counts for the raw table and both facts.

    The second of three runs is interrupted between the raw append and the fact loads, then
    restarted with no state other than the storage location.
    """
    location = new_scratch_path(spark)
    loads = read_with_inferred_schema(spark, data_dir, "raw_readings")
    directions = read_input(spark, data_dir, "directions")

    def run_ingest(
        cutoff: datetime | None, before_stage: StageListener | None = None
    ) -> None:
        ingest.catch_up(
            Warehouse(spark, location), loads, directions, cutoff, before_stage
        )

    def stop_before_facts(stage: str) -> None:
        if stage == "facts":
            raise InterruptedError("stopped for the drill")

    run_ingest(first_run)
    try:
        run_ingest(second_run, stop_before_facts)
    except StageFailedError as error:
        if not isinstance(error.__cause__, InterruptedError):
            raise
    run_ingest(second_run)
    run_ingest(None)
    return facts.reconcile_row_counts(Warehouse(spark, location))


def forecast_publish_job(
    spark: SparkSession,
    data_dir: str,
    as_of_dates: Sequence[date] = (date(2024, 3, 7), date(2024, 3, 8)),
) -> DataFrame:
    """Return the published table after aggregating, forecasting and publishing on each date."""
    warehouse = Warehouse.scratch(spark)
    readings = read_with_inferred_schema(spark, data_dir, "raw_readings")
    directions = read_input(spark, data_dir, "directions")
    for as_of in as_of_dates:
        facts.append_daily_fact(warehouse, readings, directions, through=as_of)
        publish.forecast_temperatures(warehouse, as_of)
        publish.publish(warehouse)
    return _read_published(warehouse)


def nightly_chain_job(
    spark: SparkSession, data_dir: str, interval_end: date = date(2024, 3, 10)
) -> DataFrame:
    """Return the published table after one full nightly run, from page ingestion to forecast."""
    warehouse = run_nightly_pipeline(
        spark, data_dir, new_scratch_path(spark), interval_end, always_publish=True
    )
    return _read_published(warehouse)


def night_verdict_job(
    spark: SparkSession,
    data_dir: str,
    interval_ends: Sequence[date] = (
        date(2024, 3, 9),
        date(2024, 3, 10),
        date(2024, 3, 11),
    ),
    excluded: Sequence[str] = EXCLUDED_STATION_CODES,
) -> DataFrame:
    """Return the audit records of several nightly runs on a warehouse seeded from the archive."""
    warehouse = Warehouse.scratch(spark)
    archive = read_with_inferred_schema(spark, data_dir, "raw_readings")
    ingest.append_pending_loads(
        warehouse, facts.initialize_detail_fact(warehouse, archive)
    )
    for interval_end in interval_ends:
        try:
            run_nightly_pipeline(
                spark, data_dir, warehouse.location, interval_end, excluded=excluded
            )
        except StageFailedError as error:
            if not isinstance(error.__cause__, NoReadingsError):
                raise
            log.warning("%s", error)
    return warehouse.read("quality.night_verdicts")


def merge_predictions(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_OF_MARCH
) -> DataFrame:
    """Return the latest forecast per station-day after merging the forecasts in two batches."""
    warehouse = Warehouse.scratch(spark)
    for batch in _split_at_timestamp(
        read_input(spark, data_dir, "issued_forecasts"), "issued_at", first_run
    ):
        publish.merge_forecasts(warehouse, batch)
    return warehouse.read("published.temperatures").drop("is_forecast")


def merge_actuals(
    spark: SparkSession,
    data_dir: str,
    published_through: date = date(2024, 2, 27),
    as_of: date = date(2024, 3, 8),
) -> DataFrame:
    """Seed the published table with early actuals, then merge all forecasts and recent actuals."""
    warehouse = Warehouse.scratch(spark)
    daily = materialize(daily_temperatures(read_input(spark, data_dir, "raw_readings")))
    publish.merge_actuals(
        warehouse, daily.filter(col("input_date") <= published_through)
    )
    publish.merge_forecasts(warehouse, read_input(spark, data_dir, "issued_forecasts"))
    publish.merge_actuals(warehouse, filter_training_window(daily, as_of))
    return _read_published(warehouse).drop("actual_c")


def _build_warehouse_from_archive(
    spark: SparkSession, data_dir: str, directions: DataFrame
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    archive = read_with_inferred_schema(spark, data_dir, "raw_readings")
    run_concurrently(
        spark,
        lambda: ingest.load_archive(warehouse, archive),
        lambda: facts.append_daily_fact(warehouse, archive, directions),
    )
    return warehouse


def _count_rows_per_station_day(
    warehouse: Warehouse, table: str, name: str
) -> DataFrame:
    df = filter_complete_keys(warehouse.read(table))
    return df.groupBy(STATION_DAY_KEY).agg(count("*").alias(name))


def _split_at_timestamp(
    df: DataFrame, column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col(column) < timestamp_ntz_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def _read_published(warehouse: Warehouse) -> DataFrame:
    actual = when(~col("is_forecast"), col("temperature_c")).alias("actual_c")
    published = warehouse.read("published.temperatures")
    return published.select(*STATION_DAY_KEY, "temperature_c", "is_forecast", actual)
