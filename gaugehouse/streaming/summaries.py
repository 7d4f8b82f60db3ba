"""Streaming queries that incrementally update summary tables of the readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.functions.cells import number, numeric_text
from gaugehouse.functions.clock import (
    SLOTS_PER_HOUR,
    is_slot_time,
    slot_to_timestamp,
    epoch_slot,
)
from gaugehouse.functions.exact import exact_mean, exact_sum
from gaugehouse.operators.daily import (
    count_wind_directions,
    means_from_totals,
    aggregate_measure_totals,
    get_prevailing_winds,
    filter_complete_keys,
)
from gaugehouse.operators.dimensions import with_province_en
from gaugehouse.operators.incremental import collect_distinct_dates
from gaugehouse.operators.merge import deduplicate_by_precedence, merge_into
from gaugehouse.operators.series import extract_measure_points
from gaugehouse.operators.staging import drop_null_rows
from gaugehouse.runtime import run_concurrently
from gaugehouse.schemas import CELL_COLUMNS, STATION_DAY_KEY
from gaugehouse.sources.table import Day, Table
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.batches import MicroBatch, start


def maintain_daily_fact(
    warehouse: Warehouse,
    readings: DataFrame,
    directions: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Keep ``stream.daily_fact``, in which late readings correct the days they belong to.

    Means and prevailing winds cannot be merged, so each batch is added to stored totals and label
    counts, and the days it touched are finished again from those.
    """
    totals_table = warehouse.table("stream.measure_totals")
    counts_table = warehouse.table("stream.direction_counts")

    def process_batch(batch: MicroBatch) -> None:
        count_keys = [*STATION_DAY_KEY, "column_name", "label"]
        merged_days, _ = run_concurrently(
            warehouse.spark,
            lambda: _accumulate_totals(
                batch,
                totals_table,
                aggregate_measure_totals(batch.rows, STATION_DAY_KEY),
                STATION_DAY_KEY,
            ),
            lambda: _accumulate_totals(
                batch, counts_table, count_wind_directions(batch.rows), count_keys
            ),
        )
        days = (
            collect_distinct_dates(batch.rows) if merged_days is None else merged_days
        )
        means = totals_table.read(days).select(
            *STATION_DAY_KEY, "readings", *means_from_totals()
        )
        summary = means.join(
            get_prevailing_winds(counts_table.read(days), directions), STATION_DAY_KEY
        )
        warehouse.table("stream.daily_fact").replace_days(summary)

    stream = filter_complete_keys(readings).select(*STATION_DAY_KEY, *CELL_COLUMNS)
    return start("daily_fact", stream, warehouse, process_batch, every)


def maintain_hourly_province(
    warehouse: Warehouse,
    readings: DataFrame,
    province_names: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Keep ``stream.hourly_province``: mean temperature and peak wind by province and hour.

    That is one row per province and hour however many stations there are, which is little enough
    for Spark's own state store.
    """
    obs_time = col("obs_time")
    merge_keys = ["province_code", "hour_end"]
    hour = ceil(epoch_slot(col("input_date"), obs_time) / SLOTS_PER_HOUR)
    hourly = (
        drop_null_rows(readings, ["input_date", "province_code"])
        .filter(is_slot_time(obs_time))
        .withColumn("temperature_c", numeric_text("temperature_c"))
        .groupBy("input_date", "province_code", hour.alias("hour"))
        .agg(
            count("*").alias("readings"),
            exact_mean(col("temperature_c")).alias("mean_c"),
            F.max(number("wind_speed_max")).alias("peak_wind"),
        )
        .withColumn("hour_end", slot_to_timestamp(col("hour") * SLOTS_PER_HOUR))
        .drop("hour")
    )

    def upsert_hours(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates, merge_keys, "left_anti").unionByName(updates)

    def process_batch(batch: MicroBatch) -> None:
        # Persist so that Spark does not rerun the stateful aggregation for each use of the batch.
        updates = with_province_en(batch.rows.persist(), province_names)
        try:
            merge_into(warehouse.table("stream.hourly_province"), updates, upsert_hours)
        finally:
            batch.rows.unpersist()

    return start(
        "hourly_province", hourly, warehouse, process_batch, every, output_mode="update"
    )


def maintain_current_conditions(
    warehouse: Warehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep ``stream.current_conditions``: each station's most recent temperature."""
    table = warehouse.table("stream.current_conditions")
    points = extract_measure_points(readings, "temperature_c").select(
        "city_code",
        slot_to_timestamp(col("slot")).alias("observed_at"),
        col("value").alias("temperature_c"),
        "loaded_at",
    )

    def process_batch(batch: MicroBatch) -> None:
        combined = table.read().unionByName(batch.rows)
        table.overwrite(
            deduplicate_by_precedence(
                combined, ["city_code"], ["observed_at", "loaded_at", "temperature_c"]
            )
        )

    return start("current_conditions", points, warehouse, process_batch, every)


def _accumulate_totals(
    batch: MicroBatch, table: Table, batch_totals: DataFrame, keys: list[str]
) -> set[Day] | None:
    """Add a batch's totals to the table. Return the affected days, or None if already applied."""

    def sum_column(name: str) -> Column:
        return exact_sum(col(name)) if name.endswith("_total") else F.sum(name)

    def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        sums = (
            sum_column(name).alias(name) for name in updates.columns if name not in keys
        )
        return existing.unionByName(updates).groupBy(keys).agg(*sums)

    return batch.once(
        table, lambda progress: merge_into(table, batch_totals, merge_totals, progress)
    )
