"""Maintain the published temperatures from the forecast and reading streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, trim
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.forecast.issued import filter_valid_forecasts
from gaugehouse.functions.cells import is_numeric
from gaugehouse.functions.exact import parse_exact, exact_sum, rounded_mean
from gaugehouse.operators.daily import filter_complete_keys
from gaugehouse.operators.merge import merge_into
from gaugehouse.schemas import STATION_DAY_KEY
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.batches import MicroBatch, start


def maintain_temperatures(
    warehouse: Warehouse,
    forecasts: DataFrame,
    readings: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Keep ``stream.temperatures``, in which actuals take over from forecasts.

    The streams are united rather than joined, so neither waits for the other. Each station-day
    stores its latest forecast and the total and count of its readings, all of which can be merged.
    """
    table = warehouse.table("stream.temperatures")
    temperature = col("temperature_c")
    valid_forecasts = filter_valid_forecasts(forecasts).withColumnRenamed(
        "temperature_c", "forecast_c"
    )
    valid_readings = (
        filter_complete_keys(readings)
        .filter(is_numeric("temperature_c"))
        .select(*STATION_DAY_KEY, trim(temperature).alias("temperature_c"))
    )
    latest_forecast = F.max(struct("issued_at", "as_of", "forecast_c")).alias("latest")
    total_column = "temperature_c_total"
    count_column = "temperature_c_count"

    def aggregate_by_station_day(df: DataFrame, *agg_exprs: Column) -> DataFrame:
        aggregated_df = df.groupBy(STATION_DAY_KEY).agg(latest_forecast, *agg_exprs)
        return aggregated_df.select(
            *STATION_DAY_KEY, "latest.*", total_column, count_column
        )

    def merge_aggregates(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        updates_df = aggregate_by_station_day(
            batch_df,
            exact_sum(parse_exact(temperature)).alias(total_column),
            count(temperature).alias(count_column),
        )
        combined_df = existing_df.select(updates_df.columns).union(updates_df)
        merged_df = aggregate_by_station_day(
            combined_df,
            exact_sum(col(total_column)).alias(total_column),
            F.sum(count_column).alias(count_column),
        )
        actual_mean = rounded_mean(col(total_column), col(count_column))
        return merged_df.withColumns(
            {
                "temperature_c": coalesce(actual_mean, "forecast_c"),
                "is_forecast": col(count_column) == 0,
            }
        )

    def process_batch(batch: MicroBatch) -> None:
        batch.once(
            table,
            lambda progress: merge_into(table, batch.rows, merge_aggregates, progress),
        )

    stream_df = valid_forecasts.unionByName(valid_readings, allowMissingColumns=True)
    return start("temperatures", stream_df, warehouse, process_batch, every)
