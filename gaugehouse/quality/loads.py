"""Load reconciliation: late-arriving rows and days that need a backfill.

Incremental fact loads only append rows dated strictly after the watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from gaugehouse.functions.exact import exact_sum, rounded_mean
from gaugehouse.operators.daily import aggregate_measure_totals, filter_complete_keys
from gaugehouse.operators.incremental import compute_prior_watermarks
from gaugehouse.operators.staging import drop_null_rows
from gaugehouse.runtime import broadcast_if_small, materialize
from gaugehouse.schemas import READING_KEY, STATION_DAY_KEY


def build_late_rows_report(readings: DataFrame) -> DataFrame:
    """Count the late-arriving rows excluded from the fact tables, per load and day.

    ``new_slots`` counts readings absent from all earlier loads, so it is 0 for a plain reload.
    """
    load_day_key = ["loaded_at", "input_date"]
    per_station = readings.groupBy(*load_day_key, "city_code").count()
    watermarks = broadcast_if_small(compute_prior_watermarks(readings))
    late_counts = materialize(
        per_station.join(watermarks, "loaded_at").filter("input_date <= high_mark")
    )
    totals = late_counts.groupBy(*load_day_key, "high_mark").agg(
        F.sum("count").alias("late_rows"), F.count("city_code").alias("stations")
    )
    affected_readings = drop_null_rows(readings, READING_KEY).join(
        late_counts, ["input_date", "city_code"], "left_semi"
    )
    first_loads = affected_readings.groupBy(READING_KEY).agg(
        F.min("loaded_at").alias("loaded_at")
    )
    new_slot_counts = first_loads.groupBy(load_day_key).agg(
        F.count("*").alias("new_slots")
    )
    return totals.join(new_slot_counts, load_day_key, "left").fillna(0, "new_slots")


def detect_daily_fact_drift(readings: DataFrame) -> DataFrame:
    """Find station-days whose incremental temperature is missing or differs from a full rebuild."""
    valid_readings = filter_complete_keys(readings)
    per_load = aggregate_measure_totals(
        valid_readings, [*STATION_DAY_KEY, "loaded_at"], ["temperature_c"]
    )
    total = col("temperature_c_total")
    count = col("temperature_c_count")
    is_on_time = col("high_mark").isNull() | (col("input_date") > col("high_mark"))
    stored_mean = rounded_mean(
        exact_sum(when(is_on_time, total)), F.sum(when(is_on_time, count))
    )
    comparison = (
        per_load.join(
            broadcast_if_small(compute_prior_watermarks(valid_readings)), "loaded_at"
        )
        .groupBy(STATION_DAY_KEY)
        .agg(
            bool_or(is_on_time).alias("is_stored"),
            stored_mean.alias("stored_c"),
            rounded_mean(exact_sum(total), F.sum(count)).alias("rebuilt_c"),
        )
    )
    matches_rebuild = col("stored_c").eqNullSafe(col("rebuilt_c"))
    finding = (
        when(~col("is_stored"), "missing")
        .when(~matches_rebuild, "stale")
        .alias("finding")
    )
    findings = comparison.select(*STATION_DAY_KEY, finding, "stored_c", "rebuilt_c")
    return findings.filter(col("finding").isNotNull())
