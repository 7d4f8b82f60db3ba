"""Sensor fault checks: outages, stuck sensors, spikes, gaps and daily outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    percentile,
    sequence,
    when,
)

from gaugehouse.functions.clock import SLOT_MINUTES, SLOTS_PER_HOUR, slot_to_timestamp
from gaugehouse.functions.exact import (
    parse_exact,
    exceeds_by,
    to_hundredths,
    rounded_mean,
    weighted_sum,
)
from gaugehouse.operators.quantiles import compute_histogram_percentiles
from gaugehouse.operators.series import (
    BLOCK_SLOTS,
    block_window,
    assign_overlapping_blocks,
    find_runs,
    build_station_series,
    filter_timed_readings,
)
from gaugehouse.runtime import broadcast_if_small, materialize
from gaugehouse.schemas import STATION_KEY, STATION_DAY_KEY


def detect_outages(readings: DataFrame, max_gap: int = SLOTS_PER_HOUR) -> DataFrame:
    """Find periods in which a station reported no readings for more than ``max_gap`` slots.

    Such a gap cannot fit inside a bucket of ``max_gap`` slots, so only each bucket's first and last
    observed slots are shuffled. Gaps are then detected within each block and between blocks.
    """
    bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    slot = col("slot")
    buckets = (
        filter_timed_readings(readings)
        .withColumns({"first": slot, "last": slot})
        .groupBy("city_code", floor(slot / max_gap))
        .agg(*bounds)
        .withColumn("block", floor(col("first") / BLOCK_SLOTS))
    )
    blocks = buckets.groupBy("city_code", "block").agg(*bounds)

    def find_gaps(intervals: DataFrame, *partition_cols: str) -> DataFrame:
        last_seen = lag("last").over(
            Window.partitionBy(*partition_cols).orderBy("first")
        )
        return intervals.select(
            "city_code", last_seen.alias("seen"), col("first").alias("resumed")
        )

    gap_slots = col("resumed") - col("seen")
    gaps = find_gaps(buckets, "city_code", "block").union(
        find_gaps(blocks, "city_code")
    )
    return gaps.filter(gap_slots > max_gap).select(
        "city_code",
        slot_to_timestamp(col("seen")).alias("last_seen_at"),
        slot_to_timestamp(col("resumed")).alias("resumed_at"),
        (gap_slots * SLOT_MINUTES).alias("gap_minutes"),
    )


def detect_stuck_sensors(readings: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find periods of at least ``min_hours`` in which a sensor reported a constant temperature."""
    series = build_station_series(readings, "temperature_c")
    stuck_runs = find_runs(
        series, SLOTS_PER_HOUR, same_value=True, min_span=min_hours * SLOTS_PER_HOUR
    )
    return stuck_runs.select(
        "city_code",
        slot_to_timestamp(col("first_slot")).alias("started_at"),
        slot_to_timestamp(col("last_slot")).alias("ended_at"),
        col("points").alias("readings"),
        col("value").alias("temperature_c"),
    )


def detect_temperature_spikes(readings: DataFrame, threshold_c: float = 5) -> DataFrame:
    """Find readings more than ``threshold_c`` above, or below, both neighbours within an hour."""
    series = assign_overlapping_blocks(
        build_station_series(readings, "temperature_c"), SLOTS_PER_HOUR, SLOTS_PER_HOUR
    )
    window, slot = block_window(), col("slot")
    with_neighbours = series.withColumns(
        {
            "previous": lag("cell").over(window),
            "next": lead("cell").over(window),
            "since": slot - lag(slot).over(window),
            "until": lead(slot).over(window) - slot,
        }
    )

    def exceeds_threshold(high_col: str, low_col: str) -> Column:
        return exceeds_by(col(high_col), col(low_col), threshold_c)

    has_close_neighbours = (col("since") <= SLOTS_PER_HOUR) & (
        col("until") <= SLOTS_PER_HOUR
    )
    is_peak = exceeds_threshold("cell", "previous") & exceeds_threshold("cell", "next")
    is_dip = exceeds_threshold("previous", "cell") & exceeds_threshold("next", "cell")
    return with_neighbours.filter(
        col("is_own") & has_close_neighbours & (is_peak | is_dip)
    ).select(
        "city_code",
        slot_to_timestamp(slot).alias("observed_at"),
        col("value").alias("temperature_c"),
        *(
            col(column).cast("double").alias(f"{column}_c")
            for column in ("previous", "next")
        ),
    )


def interpolate_temperature_gaps(
    readings: DataFrame, max_gap: int = SLOTS_PER_HOUR
) -> DataFrame:
    """Linearly interpolate temperature gaps of up to ``max_gap`` slots on the ten-minute grid."""
    series = assign_overlapping_blocks(
        build_station_series(readings, "temperature_c"), look_ahead=max_gap
    )
    window = block_window()
    gap_slots = lead("slot").over(window) - col("slot")
    segments = series.withColumns(
        {
            "steps": when(gap_slots <= max_gap, gap_slots).otherwise(1),
            "start": parse_exact(col("cell")),
            "end": lead(parse_exact(col("cell"))).over(window),
        }
    ).filter("is_own")
    step, steps = col("step"), col("steps")
    weighted_total = weighted_sum((col("start"), steps - step), (col("end"), step))
    return segments.withColumn("step", explode(sequence(lit(0), steps - 1))).select(
        "city_code",
        slot_to_timestamp(col("slot") + step).alias("observed_at"),
        rounded_mean(weighted_total, steps).alias("temperature_c"),
        (step > 0).alias("is_filled"),
    )


def flag_province_outliers(
    daily: DataFrame, threshold_c: float = 5, min_peers: int = 3
) -> DataFrame:
    """Flag daily temperatures whose anomaly deviates from the province's median anomaly that day.

    Anomalies are relative to each station's own median, to account for altitude. Medians are
    computed in hundredths of a degree, so the resulting halves and quarters are exact as doubles.
    """
    province_day_key = ["input_date", "province_code"]
    temp_hundredths = to_hundredths(col("temperature_c"))
    station_median = percentile(temp_hundredths, 0.5).over(
        Window.partitionBy(STATION_KEY)
    )
    anomalies = materialize(
        daily.select(
            *STATION_DAY_KEY, (temp_hundredths - station_median).alias("anomaly")
        )
    )
    histogram = anomalies.groupBy(
        *province_day_key, col("anomaly").alias("value")
    ).count()
    province_stats = broadcast_if_small(
        compute_histogram_percentiles(histogram, province_day_key, {"shared": 50})
    )
    deviation = (col("anomaly") - col("shared")) / 100
    return anomalies.join(province_stats, province_day_key).select(
        *STATION_DAY_KEY,
        (col("anomaly") / 100).alias("anomaly_c"),
        col("size").alias("peers"),
        deviation.alias("deviation_c"),
        ((col("size") >= min_peers) & (F.abs(deviation) > threshold_c)).alias(
            "is_outlier"
        ),
    )
