"""High watermarks for incremental loads, which only accept dates after the watermark."""

from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from gaugehouse.functions.clock import business_date, extract_name, format_slash_date
from gaugehouse.runtime import broadcast_if_small, materialize

_END_OF_TIME = "9999-12-31 23:59:59.999999"


def get_high_watermark(df: DataFrame, column: str) -> Any:
    """Return the maximum value of ``column``, or ``None`` if it has no non-null values."""
    return df.agg(F.max(column)).first()[0]


def collect_distinct_dates(
    df: DataFrame, column: str = "input_date"
) -> set[date | None]:
    """Collect the distinct dates in ``column``. The result stays small regardless of table size."""
    return {day for (day,) in df.select(column).distinct().collect()}


def filter_after_watermark(
    df: DataFrame, watermark: date | None, column: str = "input_date"
) -> DataFrame:
    """Keep rows dated strictly after ``watermark``, or all dated rows if it is ``None``."""
    return df.filter(
        col(column).isNotNull() if watermark is None else col(column) > watermark
    )


def compute_prior_watermarks(loads: DataFrame) -> DataFrame:
    """Compute ``high_mark`` for each ``loaded_at``: the maximum ``input_date`` of earlier loads.

    The running maximum is partitioned by load date, then carried across dates using a table with
    one row per day.
    """
    load_maxima = materialize(
        loads.groupBy("loaded_at").agg(F.max("input_date").alias("newest"))
    )
    load_maxima = load_maxima.withColumn("load_day", col("loaded_at").cast("date"))

    def preceding_max(window: WindowSpec) -> Column:
        return F.max("newest").over(window.rowsBetween(Window.unboundedPreceding, -1))

    daily_maxima = load_maxima.groupBy("load_day").agg(F.max("newest").alias("newest"))
    daily_watermarks = daily_maxima.select(
        "load_day", preceding_max(Window.orderBy("load_day")).alias("carried")
    )
    intraday_watermark = preceding_max(
        Window.partitionBy("load_day").orderBy("loaded_at")
    )
    return load_maxima.join(daily_watermarks, "load_day").select(
        "loaded_at", greatest("carried", intraday_watermark).alias("high_mark")
    )


def build_load_decisions(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Derive the business date, file name and load-or-skip decision for each run request.

    A weather run is skipped if its business date is on or before the watermark at its start time.
    Queued runs are compared against everything loaded so far.
    """
    started_at = coalesce("started_at", lit(_END_OF_TIME).cast("timestamp_ntz"))
    dated_requests = requests.withColumns(
        {
            "business_date": business_date(col("interval_end")),
            "loaded_at": when(col("job_name") == "weather", started_at),
        }
    )
    # Add each weather request to the timeline as an empty load so it gets its own watermark.
    empty_loads = dated_requests.filter(col("loaded_at").isNotNull()).select(
        "loaded_at"
    )
    timeline = readings.select("loaded_at", "input_date").unionByName(
        empty_loads, allowMissingColumns=True
    )
    day = col("business_date")
    return dated_requests.join(
        broadcast_if_small(compute_prior_watermarks(timeline)), "loaded_at", "left"
    ).select(
        "run_id",
        "business_date",
        format_slash_date(day).alias("execution_date"),
        extract_name(col("job_name"), day).alias("file_name"),
        col("high_mark").alias("latest_loaded"),
        when(day <= col("high_mark"), "skip").otherwise("load").alias("decision"),
    )
