"""Low-cost data profiling of the full archive using mergeable sketches and histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    sequence,
    xxhash64,
)

from gaugehouse.functions.cells import is_numeric
from gaugehouse.operators.quantiles import compute_histogram_percentiles
from gaugehouse.operators.staging import count_values, drop_null_rows
from gaugehouse.schemas import MEASURE_COLUMNS

# 2 ** 15 registers: 32 KB per sketch, with a standard error of 0.6 percent.
DISTINCT_PRECISION = 15
# Keeps the error in frequent-value counts below 0.1 percent of the total count.
MAX_TRACKED_VALUES = 10_000


def compute_measure_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute percentiles and the value count for each province and measure.

    Uses a histogram of the values. For fixed-resolution readings this is faster than a quantile
    sketch, merges across many tasks instead of one, and is exact.
    """
    group_keys = ["province_code", "measure_name"]
    histogram = count_values(
        drop_null_rows(readings, ["province_code"]), ["province_code"]
    )
    percentile_columns = {str(percentile): percentile for percentile in percentiles}
    quantiles = compute_histogram_percentiles(
        histogram, group_keys, percentile_columns, interpolate=False
    )
    return quantiles.unpivot(
        [*group_keys, "size"], list(percentile_columns), "pct", "estimate"
    ).select(
        *group_keys, col("pct").cast("int"), col("size").alias("readings"), "estimate"
    )


def build_coverage_sketches(readings: DataFrame) -> DataFrame:
    """Return one row per day with its row count and HyperLogLog sketches of slots and stations."""

    def build_sketch(*columns: str) -> Column:
        # Hash the keys first because the sketch would ignore an empty string.
        return hll_sketch_agg(xxhash64(*columns), DISTINCT_PRECISION)

    return (
        drop_null_rows(readings, ["input_date", "city_code", "obs_time"])
        .groupBy("input_date")
        .agg(
            count("*").alias("row_count"),
            build_sketch("city_code", "obs_time").alias("slots"),
            build_sketch("city_code").alias("stations"),
        )
    )


def estimate_distinct_coverage(sketches: DataFrame, window_days: int = 10) -> DataFrame:
    """Estimate distinct slots per day and distinct stations per trailing window.

    Needs only the output of ``build_coverage_sketches``.
    """
    day = col("input_date")
    window_ends = explode(sequence(day, date_add(day, window_days - 1))).alias(
        "input_date"
    )
    window_counts = (
        sketches.select(window_ends, "stations")
        .groupBy("input_date")
        .agg(hll_sketch_estimate(hll_union_agg("stations")).alias("window_stations"))
    )
    daily_counts = sketches.select(
        day, "row_count", hll_sketch_estimate("slots").alias("distinct_slots")
    )
    return daily_counts.join(window_counts, "input_date")


def find_frequent_bad_cells(
    readings: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Find values estimated to make up at least ``min_share`` of a measure's non-numeric cells."""
    top_k = int(2 / min_share)
    summaries = (
        readings.unpivot([], MEASURE_COLUMNS, "measure_name", "cell")
        .filter(~is_numeric("cell"))
        .groupBy("measure_name")
        .agg(
            count("*").alias("bad_cells"),
            expr(f"approx_top_k(cell, {top_k}, {MAX_TRACKED_VALUES})").alias("top"),
        )
    )
    top_values = summaries.select(
        "measure_name", inline("top").alias("cell_text", "estimate"), "bad_cells"
    )
    return top_values.filter(col("estimate") >= col("bad_cells") * min_share)
