"""Data quality checks on raw readings: null keys, freshness, invalid cells and missing slots."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    timestamp_diff,
    trim,
    when,
)

from gaugehouse.functions.cells import fingerprint
from gaugehouse.functions.clock import (
    SLOTS_PER_DAY,
    timestamp_ntz_literal,
    is_slot_time,
    slot_of_day,
)
from gaugehouse.operators.daily import filter_complete_keys
from gaugehouse.operators.staging import count_cells
from gaugehouse.partitions import repartition_by_keys
from gaugehouse.schemas import CELL_COLUMNS, STATION_KEY, STATION_DAY_KEY


def not_null_check(
    df: DataFrame, columns: Sequence[str] = STATION_KEY, by: Sequence[str] = ()
) -> DataFrame:
    """Count the nulls in each of ``columns``, in one pass; a column passes if it has none."""
    counts = df.groupBy(*by).agg(
        count("*").alias("checked_rows"),
        *(count_if(isnull(column)).alias(column) for column in columns),
    )
    results = counts.unpivot(
        [*by, "checked_rows"], list(columns), "column_name", "failures"
    )
    passed = (col("failures") == 0).alias("passed")
    return results.select(*by, "column_name", "checked_rows", "failures", passed)


def check_source_freshness(
    readings: DataFrame,
    now: datetime,
    warn_after: timedelta = timedelta(days=1),
    error_after: timedelta = timedelta(days=3),
) -> DataFrame:
    """Return the age and freshness status of the latest reading date, overall and per station."""
    latest_date = F.max("input_date").alias("newest_date")
    source_level = readings.agg(latest_date).withColumn("grain", lit("source"))
    station_level = (
        readings.filter(col("city_code").isNotNull())
        .groupBy("city_code")
        .agg(latest_date)
    )
    combined = station_level.withColumn("grain", lit("station")).unionByName(
        source_level, allowMissingColumns=True
    )
    day_start = col("newest_date").cast("timestamp_ntz")
    status = (
        when(day_start >= timestamp_ntz_literal(now - warn_after), "pass")
        .when(day_start >= timestamp_ntz_literal(now - error_after), "warn")
        .otherwise("error")
    )
    age = timestamp_diff("HOUR", day_start, timestamp_ntz_literal(now)).alias(
        "age_hours"
    )
    return combined.select(
        "grain", "city_code", "newest_date", age, status.alias("status")
    )


def profile_cell_quality(readings: DataFrame) -> DataFrame:
    """Count null, blank, numeric and other cells per day and measure, with min and max values."""
    conditions = {
        "null_cells": col("cell").isNull(),
        "blank_cells": trim("cell") == "",
        "numeric_cells": col("value").isNotNull(),
        "other_cells": col("value").isNull() & (trim("cell") != ""),
    }
    counts = (
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return (
        count_cells(readings, ["input_date"])
        .groupBy("input_date", "measure_name")
        .agg(
            *counts,
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def check_day_completeness(readings: DataFrame) -> DataFrame:
    """Count missing, duplicate and conflicting readings across each station-day's 144 slots."""
    obs_time = col("obs_time")
    fingerprints = filter_complete_keys(readings).select(
        *STATION_DAY_KEY,
        when(is_slot_time(obs_time), slot_of_day(obs_time)).alias("slot"),
        fingerprint(*CELL_COLUMNS).alias("cells"),
    )
    slot_stats = (
        repartition_by_keys(fingerprints, STATION_DAY_KEY)
        .groupBy(*STATION_DAY_KEY, "slot")
        .agg(
            count("*").alias("rows"),
            (F.min("cells") != F.max("cells")).alias("conflicts"),
        )
    )
    has_slot = col("slot").isNotNull()
    row_count = col("rows")
    return slot_stats.groupBy(STATION_DAY_KEY).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(has_slot, 0).otherwise(row_count)).alias("bad_time_rows"),
        count("slot").alias("filled_slots"),
        (SLOTS_PER_DAY - count("slot")).alias("missing_slots"),
        F.sum(when(has_slot, row_count - 1).otherwise(0)).alias("surplus_rows"),
        count_if(has_slot & col("conflicts")).alias("conflicting_slots"),
    )
