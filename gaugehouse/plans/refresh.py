"""Full refresh of both fact tables from the raw table, for when a schema change blocks an append.

The raw table may use the source's column names; ``names`` maps them to normalized names.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from gaugehouse.operators.daily import build_daily_summary, filter_complete_keys
from gaugehouse.operators.staging import SOURCE_COLUMN_NAMES, normalize_column_names
from gaugehouse.plans import facts
from gaugehouse.runtime import run_concurrently
from gaugehouse.schemas import CELL_COLUMNS, STATION_DAY_KEY
from gaugehouse.sources.table import Day
from gaugehouse.sources.warehouse import Warehouse

_DETAIL = "warehouse.detail_fact"
_DAILY = "warehouse.daily_fact"


def full_refresh(
    warehouse: Warehouse,
    directions: DataFrame,
    names: Mapping[str, str] = SOURCE_COLUMN_NAMES,
    places: int = 2,
) -> DataFrame:
    """Rebuild both fact tables, including late-arriving rows and new columns.

    Means are rounded to ``places`` decimals. Each table is unchanged until its replacement is
    complete. Returns the new daily fact with each station-day's ``detail_rows``, their
    ``last_loaded_at``, and a ``change_kind`` of ``added``, ``changed`` or ``same``.
    """
    readings = normalize_column_names(facts.read_raw_readings(warehouse), names)
    source_schema = facts.validate_source_schema(readings)
    detail = warehouse.table(_DETAIL)
    daily = warehouse.table(_DAILY)
    old_days, old_daily = detail.days(), daily.read()
    summary = build_daily_summary(readings, directions, places)
    run_concurrently(
        warehouse.spark,
        lambda: facts.report_null_codes(warehouse, detail.rebuild(readings) | old_days),
        lambda: daily.overwrite(summary, source_schema),
    )
    return _build_change_report(old_daily, daily.read(), detail.read())


def append_new_days(
    warehouse: Warehouse,
    directions: DataFrame,
    names: Mapping[str, str] = SOURCE_COLUMN_NAMES,
    places: int = 2,
) -> set[Day]:
    """Resume incremental loads with the refresh's settings; return days added to either fact."""

    def read_pending(fact_table: str) -> DataFrame:
        return normalize_column_names(
            facts.read_pending_readings(warehouse, fact_table), names
        )

    detail_days = facts.append_detail_fact(
        warehouse, read_pending(_DETAIL), gather=False
    )
    return detail_days | facts.append_daily_fact(
        warehouse, read_pending(_DAILY), directions, places=places
    )


def _build_change_report(
    old_daily: DataFrame, daily: DataFrame, detail: DataFrame
) -> DataFrame:
    loaded_at = col("loaded_at") if "loaded_at" in detail.columns else lit(None)
    detail_stats = (
        filter_complete_keys(detail)
        .groupBy(STATION_DAY_KEY)
        .agg(
            count("*").alias("detail_rows"),
            F.max(loaded_at.cast("timestamp_ntz")).alias("last_loaded_at"),
        )
    )
    old_values = old_daily.select(*STATION_DAY_KEY, struct(*CELL_COLUMNS).alias("old"))
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("old") == struct(*CELL_COLUMNS), "same")
        .otherwise("changed")
    )
    return (
        daily.join(detail_stats, STATION_DAY_KEY)
        .join(old_values, STATION_DAY_KEY, "left")
        .select(
            *daily.columns,
            "detail_rows",
            "last_loaded_at",
            change_kind.alias("change_kind")
        )
    )
