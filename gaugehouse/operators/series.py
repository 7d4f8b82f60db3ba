"""Ten-minute station time series, represented as ``(city_code, slot, value, cell)`` rows.

Windows are partitioned into 32-day blocks instead of spanning a station's full history. Blocks
overlap by the calculation's look-back or look-ahead, so long histories parallelize as well as
short ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lag, lit, sequence, trim, when

from gaugehouse.functions.cells import is_numeric
from gaugehouse.functions.clock import SLOTS_PER_DAY, is_slot_time, epoch_slot
from gaugehouse.functions.exact import as_double, parse_exact, exact_sum
from gaugehouse.operators.merge import deduplicate_by_precedence
from gaugehouse.operators.staging import drop_null_rows
from gaugehouse.partitions import repartition_by_keys

BLOCK_SLOTS = 32 * SLOTS_PER_DAY


def filter_timed_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a station, a date and a valid time, and add their ``slot``."""
    valid_readings = drop_null_rows(readings, ["input_date", "city_code"]).filter(
        is_slot_time(col("obs_time"))
    )
    return valid_readings.withColumn(
        "slot", epoch_slot(col("input_date"), col("obs_time"))
    )


def extract_measure_points(readings: DataFrame, measure: str) -> DataFrame:
    """Extract every numeric reading of ``measure`` as a double ``value`` and a string ``cell``."""
    numeric = filter_timed_readings(readings).filter(is_numeric(measure))
    value = col(measure).cast("double").alias("value")
    cell = trim(measure).alias("cell")
    return numeric.select("city_code", "slot", "loaded_at", value, cell)


def build_station_series(
    readings: DataFrame, measure: str, look_back: int | None = None
) -> DataFrame:
    """Return the latest loaded point per station and slot, breaking ties by the greatest value.

    If ``look_back`` is set, points are assigned to overlapping blocks, and deduplication shares
    one shuffle into bounded-size partitions with downstream ``block_window`` operations.
    """
    points = extract_measure_points(readings, measure)
    keys = ["city_code", "slot"]
    if look_back is not None:
        points = repartition_by_keys(
            assign_overlapping_blocks(points, look_back), ["city_code", "block"]
        )
        keys = ["city_code", "block", "slot"]
    return deduplicate_by_precedence(points, keys, ["loaded_at", "value"]).drop(
        "loaded_at"
    )


def assign_overlapping_blocks(
    series: DataFrame, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Assign each point to its ``block`` and replicate it to any block whose overlap covers it.

    Results over ``block_window`` are then valid for rows where ``is_own`` is true.
    """
    slot = col("slot")
    block_ids = sequence(_block_id(slot - look_ahead), _block_id(slot + look_back))
    replicated = series.withColumn("block", explode(block_ids))
    return replicated.withColumn("is_own", col("block") == _block_id(slot))


def block_window() -> WindowSpec:
    return Window.partitionBy("city_code", "block").orderBy("slot")


def find_runs(
    series: DataFrame, max_gap: int, same_value: bool = False, min_span: int = 0
) -> DataFrame:
    """Find maximal runs in which consecutive points are at most ``max_gap`` slots apart.

    If ``same_value`` is set, a change in value also ends a run. Runs spanning at least ``min_span``
    slots are returned with ``first_slot``, ``last_slot``, ``points``, their maximum ``value``
    and their exact ``total``. Runs are computed per block first, and only partial runs that are
    long enough or near a block boundary are passed to the cross-block merge.
    """
    points = series.select(
        "city_code",
        _block_id(col("slot")).alias("block"),
        col("slot").alias("first_slot"),
        col("slot").alias("last_slot"),
        lit(1).alias("points"),
        "value",
        parse_exact(col("cell")).alias("total"),
    )
    first_slot = col("first_slot")
    last_slot = col("last_slot")
    meets_min_span = last_slot - first_slot >= min_span
    near_boundary = _block_id(first_slot - max_gap) != _block_id(last_slot + max_gap)
    partial_runs = _merge_spans(points, ["city_code", "block"], max_gap, same_value)
    runs = _merge_spans(
        partial_runs.filter(meets_min_span | near_boundary),
        ["city_code"],
        max_gap,
        same_value,
    )
    return runs.filter(meets_min_span).withColumn("total", as_double(col("total")))


def _merge_spans(
    spans: DataFrame, partition_by: Sequence[str], max_gap: int, same_value: bool
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy("first_slot")
    continues_run = col("first_slot") - lag("last_slot").over(window) <= max_gap
    if same_value:
        continues_run &= col("value") == lag("value").over(window)
    if "block" not in partition_by:
        # Never merge runs from the same block: the run between them may have been filtered out.
        continues_run &= col("block") != lag("block").over(window)
    run_start_flag = when(continues_run, 0).otherwise(1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn("run", F.sum(run_start_flag).over(running_window))
        .groupBy(*partition_by, "run")
        .agg(
            F.min("first_slot").alias("first_slot"),
            F.max("last_slot").alias("last_slot"),
            F.sum("points").alias("points"),
            F.max("value").alias("value"),
            exact_sum(col("total")).alias("total"),
        )
        .drop("run")
    )


def _block_id(slot: Column) -> Column:
    return floor(slot / BLOCK_SLOTS)
