"""End-to-end nightly pipeline, from stored pages to the published table."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import SparkSession

from gaugehouse.errors import StageFailedError
from gaugehouse.functions.clock import day_before
from gaugehouse.operators.dimensions import EXCLUDED_STATION_CODES
from gaugehouse.operators.history import get_current_versions
from gaugehouse.plans.dimensions import (
    catch_up_provinces,
    catch_up_stations,
    landed_provinces,
)
from gaugehouse.plans.facts import append_daily_fact, read_pending_readings
from gaugehouse.plans.ingest import ingest_pages, was_last_ingested
from gaugehouse.plans.lookups import read_lookup
from gaugehouse.plans.publish import forecast_temperatures, publish
from gaugehouse.plans.stages import StageListener, run_stages
from gaugehouse.plans.verdicts import record_verdict
from gaugehouse.sources.dataset import (
    read_with_inferred_schema,
    read_input,
    read_text_input,
)
from gaugehouse.sources.warehouse import Warehouse


def run_nightly_pipeline(
    spark: SparkSession,
    data_dir: str,
    location: str,
    interval_end: date,
    before_stage: StageListener | None = None,
    excluded: Sequence[str] = EXCLUDED_STATION_CODES,
    always_publish: bool = False,
) -> Warehouse:
    """Process the day before ``interval_end`` into the warehouse at ``location``.

    Every run refreshes both history tables and records a status: ``loaded``, ``skipped`` if the raw
    table already has the day from another source, or ``failed`` if a stage fails, including when
    the pages contain no readings. Only a ``loaded`` run forecasts and publishes, unless
    ``always_publish`` is set, which also allows a run without readings to succeed.

    Stages share state only through stored tables, from which each determines its pending work.
    A failure reports the stage that failed, and the pipeline is safe to rerun.
    """
    warehouse = Warehouse(spark, location)
    day = day_before(interval_end)
    run_date = day + timedelta(days=1)
    get_lookup = partial(read_lookup, warehouse, data_dir)

    def load_provinces() -> None:
        pages = read_input(spark, data_dir, "index_pages")
        catch_up_provinces(warehouse, pages, get_lookup("province_names"), run_date)

    def load_stations() -> None:
        pages = read_input(spark, data_dir, "station_pages")
        get_provinces = partial(landed_provinces, warehouse)
        catch_up_stations(
            warehouse,
            pages,
            get_provinces,
            get_lookup("city_names"),
            run_date,
            excluded,
        )

    def load_readings() -> None:
        pages = read_text_input(spark, data_dir, "reading_pages")
        loads = read_with_inferred_schema(spark, data_dir, "raw_readings")
        active_stations = get_current_versions(
            warehouse.read("warehouse.station_history")
        )
        ingest_pages(
            warehouse,
            pages,
            active_stations,
            run_date,
            loads,
            allow_empty=always_publish,
        )

    def load_daily_fact() -> None:
        pending = read_pending_readings(warehouse, "warehouse.daily_fact")
        append_daily_fact(warehouse, pending, get_lookup("directions"), through=day)

    load_stages = {
        "provinces": load_provinces,
        "stations": load_stations,
        "readings": load_readings,
    }
    publish_stages = {
        "daily_fact": load_daily_fact,
        "forecast": lambda: forecast_temperatures(warehouse, day),
        "publish": lambda: publish(warehouse),
    }
    try:
        run_stages(load_stages, before_stage)
        was_loaded = was_last_ingested(warehouse, day)
        if was_loaded or always_publish:
            run_stages(publish_stages, before_stage)
    except StageFailedError as exc:
        record_verdict(warehouse, day, "failed", exc.stage)
        raise
    record_verdict(warehouse, day, "loaded" if was_loaded else "skipped")
    return warehouse
