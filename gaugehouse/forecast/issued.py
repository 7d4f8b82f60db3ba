"""Validation, revision history and accuracy metrics for issued forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lag, row_number, sqrt, when

from gaugehouse.operators.merge import deduplicate_by_precedence
from gaugehouse.runtime import materialize
from gaugehouse.schemas import STATION_KEY, STATION_DAY_KEY

# Deduplication keeps the forecast that ranks highest on these columns for each station-day.
FORECAST_PRECEDENCE = ["issued_at", "as_of", "temperature_c"]


def rejection_reason() -> Column:
    """Return the reason a forecast cannot be published, or null if it is valid."""
    has_codes = col("province_code").isNotNull() & col("city_code").isNotNull()
    # Spark orders NaN above infinity, so one comparison rules out both.
    is_finite = (F.abs("temperature_c") < float("inf")).eqNullSafe(True)
    return when(~has_codes, "null code").when(~is_finite, "no finite temperature")


def filter_valid_forecasts(forecasts_df: DataFrame) -> DataFrame:
    return forecasts_df.filter(rejection_reason().isNull())


def build_revision_feed(forecasts_df: DataFrame) -> DataFrame:
    """Build a change feed of each station-day's first forecast and every later value change."""
    deduplicated_df = deduplicate_by_precedence(
        filter_valid_forecasts(forecasts_df),
        [*STATION_DAY_KEY, "issued_at"],
        ["as_of", "temperature_c"],
    )
    revision_window = Window.partitionBy(STATION_DAY_KEY).orderBy("issued_at")
    old, new = col("old_c"), col("temperature_c")
    changes_df = deduplicated_df.withColumn(
        "old_c", lag(new).over(revision_window)
    ).filter(~old.eqNullSafe(new))
    return changes_df.select(
        *STATION_DAY_KEY,
        row_number().over(revision_window).alias("revision"),
        "issued_at",
        when(old.isNull(), "insert").otherwise("update").alias("change_kind"),
        old,
        new.alias("new_c"),
    )


def compute_accuracy(forecasts_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE by province and horizon, plus the persistence baseline's MAE."""
    latest_df = deduplicate_by_precedence(
        filter_valid_forecasts(forecasts_df),
        [*STATION_DAY_KEY, "as_of"],
        ["issued_at", "temperature_c"],
    )
    actuals_df = materialize(daily_df.select(*STATION_DAY_KEY, "temperature_c"))
    joined_df = latest_df.join(
        actuals_df.toDF(*STATION_DAY_KEY, "actual"), STATION_DAY_KEY
    ).join(
        actuals_df.toDF("as_of", *STATION_KEY, "last_known"), ["as_of", *STATION_KEY]
    )
    error = col("temperature_c") - col("actual")
    horizon = datediff("input_date", "as_of").alias("horizon")
    return joined_df.groupBy("province_code", horizon).agg(
        count("*").alias("scored"),
        avg(error).alias("bias_c"),
        avg(F.abs(error)).alias("mae_c"),
        sqrt(avg(error * error)).alias("rmse_c"),
        avg(F.abs(col("last_known") - col("actual"))).alias("persistence_mae_c"),
    )
