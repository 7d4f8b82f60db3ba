"""Incremental loads for the ten-minute detail fact table and the daily fact table.

Both loads append only days after the table's high watermark and never modify existing rows.
Late-arriving rows for a loaded day are therefore skipped until that day is backfilled. Readings may
use either normalized or source column names.
"""

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    lit,
    shiftright,
    when,
)
from pyspark.sql.types import StructType

from gaugehouse.errors import DataQualityError
from gaugehouse.operators.daily import build_daily_summary
from gaugehouse.operators.incremental import filter_after_watermark
from gaugehouse.operators.merge import full_outer_join
from gaugehouse.operators.repeats import bit_mask
from gaugehouse.operators.staging import normalize_column_names
from gaugehouse.quality.checks import not_null_check, check_source_freshness
from gaugehouse.runtime import run_concurrently
from gaugehouse.schemas import (
    READING_COLUMNS,
    READING_SCHEMA,
    STATION_KEY,
    require_same_columns,
)
from gaugehouse.sources.table import Day, Progress, Table
from gaugehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_CHECKED_THROUGH_KEY = "checked_through"
_SOURCE_COLUMNS_KEY = "source_columns"


def append_detail_fact(
    warehouse: Warehouse, readings: DataFrame, gather: bool | None = None
) -> set[Day]:
    """Append readings after the watermark, adding only an id, and return the days written.

    The initial load includes all rows, even with a null date. See ``Table.append`` for ``gather``.
    """
    fact = warehouse.table("warehouse.detail_fact")
    readings = normalize_column_names(readings)
    pending = (
        filter_after_watermark(readings, fact.latest_day())
        if fact.exists()
        else readings
    )
    days = fact.append(pending, gather=gather)
    report_null_codes(warehouse, days)
    return days


def initialize_detail_fact(warehouse: Warehouse, archive: DataFrame) -> DataFrame:
    """Append an archive of readings, and return all of its rows for loading into other tables.

    An initial load writes every row, so the result is read back from the fact table. Its files are
    partitioned by day, which saves the next load a shuffle.
    """
    fact = warehouse.table("warehouse.detail_fact")
    is_initial_load = not fact.exists()
    append_detail_fact(warehouse, archive)
    return (
        fact.read().select(normalize_column_names(archive).columns)
        if is_initial_load
        else archive
    )


def update_detail_fact(warehouse: Warehouse) -> set[Day]:
    """Append pending readings from the raw table, which is already partitioned by day."""
    pending = read_pending_readings(warehouse, "warehouse.detail_fact")
    return append_detail_fact(warehouse, pending, gather=False)


def append_daily_fact(
    warehouse: Warehouse,
    readings: DataFrame,
    directions: DataFrame,
    through: date = date.max,
    places: int = 2,
) -> set[Day]:
    """Aggregate and append days after the watermark up to ``through``, and return those days.

    The date filter is applied before aggregation, so the scan skips days already loaded. Nothing is
    written if the readings' columns differ from the source schema recorded for the fact table.
    """
    fact = warehouse.table("warehouse.daily_fact")
    readings = normalize_column_names(readings)
    if previous_ddl := fact.progress(_SOURCE_COLUMNS_KEY):
        require_same_columns(
            readings.schema, StructType.fromDDL(previous_ddl), "earlier readings"
        )
    progress = validate_source_schema(readings)
    pending = filter_after_watermark(readings, fact.latest_day()).filter(
        col("input_date") <= through
    )
    return fact.append(build_daily_summary(pending, directions, places), progress)


def validate_source_schema(readings: DataFrame) -> Progress:
    """Validate the required columns and return the schema as commit metadata for the daily fact."""
    reading_fields = StructType(
        [field for field in readings.schema if field.name in READING_COLUMNS]
    )
    require_same_columns(
        reading_fields, StructType.fromDDL(READING_SCHEMA), "a reading"
    )
    return {_SOURCE_COLUMNS_KEY: readings.schema.toDDL()}


def read_raw_readings(
    warehouse: Warehouse, days: Collection[Day] | None = None
) -> DataFrame:
    """Read raw readings for loading into the fact tables, dropping ``file_id``."""
    return warehouse.table("raw.readings").read(days).drop("file_id")


def read_pending_readings(warehouse: Warehouse, fact_name: str) -> DataFrame:
    """Read raw readings for the days after a fact table's high watermark."""
    watermark = warehouse.table(fact_name).latest_day()
    return read_raw_readings(
        warehouse, _get_days_after_watermark(warehouse.table("raw.readings"), watermark)
    )


def update_facts(warehouse: Warehouse, directions: DataFrame) -> None:
    """Incrementally load both fact tables from the raw table."""
    run_concurrently(
        warehouse.spark,
        lambda: update_detail_fact(warehouse),
        lambda: append_daily_fact(
            warehouse,
            read_pending_readings(warehouse, "warehouse.daily_fact"),
            directions,
        ),
    )


def report_null_codes(warehouse: Warehouse, changed_days: Collection[Day] = ()) -> None:
    """Keep ``quality.null_codes``, the detail fact's null codes by day, and log its totals.

    Only ``changed`` days and those not yet checked are scanned.
    """
    fact = warehouse.table("warehouse.detail_fact")
    report = warehouse.table("quality.null_codes")
    watermark = report.progress(_CHECKED_THROUGH_KEY)
    days = {
        *changed_days,
        *_get_days_after_watermark(
            fact, date.fromisoformat(watermark) if watermark else None
        ),
    }
    if not days:
        return
    is_rechecked = coalesce(col("input_date").isin(*days - {None}), lit(None in days))
    new_results = not_null_check(fact.read(days), by=["input_date"])
    progress = {_CHECKED_THROUGH_KEY: (fact.latest_day() or date.min).isoformat()}
    totals = Observation()
    failure_sums = (
        F.sum(when(col("column_name") == column, col("failures"))).alias(column)
        for column in STATION_KEY
    )
    updated = report.read().filter(~is_rechecked).unionByName(new_results)
    report.overwrite(updated.observe(totals, *failure_sums), progress)
    for column, failures in totals.get.items():
        if failures:
            log.warning("the detail fact has %d rows with a null %s", failures, column)


def check_raw_freshness(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Return one row with the raw table's ``newest_date`` and ``status``, reading only that day."""
    latest_partition = read_raw_readings(
        warehouse, [warehouse.table("raw.readings").latest_day()]
    )
    return check_source_freshness(latest_partition, now).filter(
        col("grain") == "source"
    )


def run_data_tests(warehouse: Warehouse, now: datetime) -> None:
    """Raise ``DataQualityError`` if the detail fact has null codes or the raw table is stale."""
    errors = [
        f"{result.failures} of {result.checked_rows} detail rows have a null {result.column_name}"
        for result in not_null_check(warehouse.read("warehouse.detail_fact")).collect()
        if not result.passed
    ]
    freshness = check_raw_freshness(warehouse, now).first()
    message = f"the newest readings are from {freshness.newest_date or 'no day at all'}"
    if freshness.status == "warn":
        log.warning("%s", message)
    elif freshness.status == "error":
        errors.append(message)
    if errors:
        raise DataQualityError("; ".join(errors))


def reconcile_row_counts(warehouse: Warehouse) -> DataFrame:
    """Count raw, detail and daily rows and distinct detail ids per day, including null dates."""

    def count_by_day(table_name: str, *count_exprs: Column) -> DataFrame:
        return warehouse.read(table_name).groupBy("input_date").agg(*count_exprs)

    # Count distinct ids with bitmaps, so up to 64 consecutive ids are shuffled as a single row.
    row_count = count("*")
    detail_fact = warehouse.read("warehouse.detail_fact")
    bucket_counts = detail_fact.groupBy("input_date", shiftright("id", 6)).agg(
        row_count.alias("rows"), bit_count(bit_or(bit_mask(col("id")))).alias("ids")
    )
    layer_counts = [
        count_by_day("raw.readings", row_count.alias("raw_rows")),
        bucket_counts.groupBy("input_date").agg(
            F.sum("rows").alias("detail_rows"), F.sum("ids").alias("detail_ids")
        ),
        count_by_day("warehouse.daily_fact", row_count.alias("daily_rows")),
    ]
    return full_outer_join(layer_counts, ["input_date"]).fillna(0)


def _get_days_after_watermark(table: Table, watermark: Day) -> set[Day]:
    return {
        day
        for day in table.days()
        if watermark is None or (day is not None and day > watermark)
    }
