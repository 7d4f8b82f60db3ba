"""Generate forecasts, and merge forecast and actual temperatures into the published table."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from gaugehouse.forecast.features import get_window_dates
from gaugehouse.forecast.forest import RandomForestConfig, TrainingSet, fit_and_predict
from gaugehouse.forecast.issued import (
    FORECAST_PRECEDENCE,
    rejection_reason,
    filter_valid_forecasts,
)
from gaugehouse.functions.clock import timestamp_ntz_literal
from gaugehouse.operators.merge import deduplicate_by_precedence, merge_into
from gaugehouse.runtime import run_concurrently
from gaugehouse.schemas import STATION_DAY_KEY
from gaugehouse.sources.warehouse import Warehouse


def forecast_temperatures(
    warehouse: Warehouse,
    as_of: date,
    issued_at: datetime | None = None,
    config: RandomForestConfig = RandomForestConfig(),
) -> None:
    """Rebuild the training window from the daily fact, fit on it, and overwrite the predictions."""
    daily = (
        warehouse.table("warehouse.daily_fact").read(get_window_dates(as_of)).drop("id")
    )
    training_window = warehouse.materialize(daily, "published.training_window")
    predictions = fit_and_predict(
        TrainingSet.prepare(training_window, as_of), config
    ).select(
        timestamp_ntz_literal(
            issued_at or datetime.now(UTC).replace(tzinfo=None)
        ).alias("issued_at"),
        "as_of",
        *STATION_DAY_KEY,
        col("forecast").alias("temperature_c"),
    )
    warehouse.table("published.predictions").overwrite(predictions)


def publish(warehouse: Warehouse) -> None:
    """Upsert the stored predictions and the training window's actuals in a single commit."""
    forecasts = _to_forecast_rows(warehouse.read("published.predictions"))
    actuals = _to_actual_rows(warehouse.read("published.training_window"))
    _upsert_temperatures(
        warehouse, forecasts.unionByName(actuals, allowMissingColumns=True)
    )


def merge_forecasts(warehouse: Warehouse, forecasts: DataFrame) -> None:
    """Publish a batch of forecasts, quarantining those without codes or a finite temperature."""
    rejected = forecasts.withColumn("reason", rejection_reason()).filter(
        "reason IS NOT NULL"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.quarantine("forecasts", rejected),
        lambda: _upsert_temperatures(warehouse, _to_forecast_rows(forecasts)),
    )


def merge_actuals(warehouse: Warehouse, daily: DataFrame) -> None:
    """Publish daily temperatures, replacing any forecast or actual for the same station-day."""
    _upsert_temperatures(warehouse, _to_actual_rows(daily))


def _to_forecast_rows(forecasts: DataFrame) -> DataFrame:
    valid_rows = filter_valid_forecasts(forecasts)
    return valid_rows.select(
        *STATION_DAY_KEY, *FORECAST_PRECEDENCE, lit(True).alias("is_forecast")
    )


def _to_actual_rows(daily: DataFrame) -> DataFrame:
    actuals = daily.filter(col("temperature_c").isNotNull())
    return actuals.select(
        *STATION_DAY_KEY, "temperature_c", lit(False).alias("is_forecast")
    )


def _upsert_temperatures(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert by station-day, preferring new actuals, then existing actuals, then the latest forecast."""

    def merge_by_precedence(existing: DataFrame, updates: DataFrame) -> DataFrame:
        combined = existing.unionByName(
            updates.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
        priority = when(col("is_forecast"), 0).when(col("is_new"), 2).otherwise(1)
        return deduplicate_by_precedence(
            combined, STATION_DAY_KEY, [priority, *FORECAST_PRECEDENCE]
        ).drop("is_new")

    merge_into(warehouse.table("published.temperatures"), batch, merge_by_precedence)
