"""Streaming sessionization of rain events: a station's wet readings at most an hour apart."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.functions.clock import SLOTS_PER_HOUR, slot_to_timestamp
from gaugehouse.operators.incremental import collect_distinct_dates
from gaugehouse.operators.merge import upsert
from gaugehouse.operators.series import extract_measure_points, find_runs
from gaugehouse.runtime import broadcast_if_small
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.batches import MicroBatch, start

_EVENT_RANGE_COLUMNS = ["city_code", "started_at", "ended_at"]


def maintain_rain_events(
    warehouse: Warehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep ``stream.rain_events``.

    A reading, however late, can lengthen or join only its own station's events within an hour of
    it. That stretch is chained again from the stored wet instants, and all else is left alone.
    """
    wet_table = warehouse.table("stream.wet_readings")
    events_table = warehouse.table("stream.rain_events")

    def process_batch(batch: MicroBatch) -> None:
        upserted_days = upsert(wet_table, batch.rows, ["city_code", "slot"], ["value"])
        if not upserted_days:
            return
        candidate_days = {
            day
            for day in events_table.days()
            if day >= min(upserted_days) - timedelta(days=1)
        }
        intervals = broadcast_if_small(
            find_affected_intervals(batch.rows, events_table.read(candidate_days))
        )
        interval_dates = sequence(col("first").cast("date"), col("last").cast("date"))
        days = collect_distinct_dates(
            intervals.select(explode(interval_dates).alias("day")), "day"
        )

        instants = _join_on_intervals(
            wet_table.read(days), _slot_to_timestamp("slot"), intervals, "left_semi"
        )
        unaffected_events = _join_on_intervals(
            events_table.read(days), col("ended_at"), intervals, "left_anti"
        )
        events_table.replace_days(unaffected_events.unionByName(_chain(instants)), days)

    wet_readings = extract_measure_points(readings, "precipitation_mm").filter(
        col("value") > 0
    )
    stream = wet_readings.drop("loaded_at").withColumn(
        "fell_on", _slot_to_timestamp("slot").cast("date")
    )
    return start("rain_events", stream, warehouse, process_batch, every)


def find_affected_intervals(instants: DataFrame, events: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` time of new readings and nearby events per ``station``."""

    def aggregate_time_range(df: DataFrame) -> DataFrame:
        bounds = F.min("started_at").alias("first"), F.max("ended_at").alias("last")
        return df.groupBy(col("city_code").alias("station")).agg(*bounds)

    new_intervals = aggregate_time_range(
        instants.withColumns(
            {name: _slot_to_timestamp("slot") for name in _EVENT_RANGE_COLUMNS[1:]}
        )
    )
    within_one_hour = expr(
        "city_code = station AND ended_at >= first - INTERVAL 1 HOUR "
        "AND started_at <= last + INTERVAL 1 HOUR"
    )
    return aggregate_time_range(
        events.join(new_intervals, within_one_hour, "left_semi")
        .select(_EVENT_RANGE_COLUMNS)
        .union(new_intervals)
    )


def _join_on_intervals(
    df: DataFrame, timestamp: Column, intervals: DataFrame, how: str
) -> DataFrame:
    in_interval = timestamp.between(col("first"), col("last"))
    return df.join(intervals, (col("city_code") == col("station")) & in_interval, how)


def _chain(instants: DataFrame) -> DataFrame:
    return find_runs(instants, max_gap=SLOTS_PER_HOUR).select(
        "city_code",
        _slot_to_timestamp("first_slot").alias("started_at"),
        _slot_to_timestamp("last_slot").alias("ended_at"),
        col("points").alias("wet_readings"),
        col("total").alias("rain_mm"),
        _slot_to_timestamp("last_slot").cast("date").alias("ended_on"),
    )


def _slot_to_timestamp(slot_column: str) -> Column:
    return slot_to_timestamp(col(slot_column))
