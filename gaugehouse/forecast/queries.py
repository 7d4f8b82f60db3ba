"""Forecasting and model evaluation queries over a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugehouse.forecast import features, issued, local_models, studies
from gaugehouse.forecast.forest import TrainingSet, fit_and_predict
from gaugehouse.operators.daily import (
    daily_means,
    build_daily_summary,
    daily_temperatures,
)
from gaugehouse.runtime import new_scratch_path
from gaugehouse.schemas import MEASURE_COLUMNS, STATION_DAY_KEY
from gaugehouse.sources.dataset import read_input
from gaugehouse.sources.warehouse import Warehouse

DEFAULT_AS_OF_DATE = date(2024, 3, 8)
EVALUATION_AS_OF_DATE = date(2024, 3, 5)


def training_window(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the last ten days of daily facts, used to train the nightly model."""
    readings_df = features.filter_training_window(
        read_input(spark, data_dir, "raw_readings"), as_of
    )
    return build_daily_summary(readings_df, read_input(spark, data_dir, "directions"))


def forecast_features(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Materialize the window's feature table: labelled training rows plus inference rows."""
    features_df = features.build_features(
        _load_daily_means(spark, data_dir), as_of
    ).select(
        *STATION_DAY_KEY,
        "horizon",
        *MEASURE_COLUMNS,
        *(
            col(name).alias(f"{name}_c")
            for name in ("previous", "trailing_mean", "label")
        ),
    )
    return Warehouse.scratch(spark).materialize(features_df, "published.training_rows")


def forecast_temperatures(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Forecast each station's next three daily temperatures with the global random forest."""
    forecasts_df = fit_and_predict(
        TrainingSet.prepare(_load_daily_means(spark, data_dir), as_of)
    )
    return forecasts_df.withColumnsRenamed(
        {"latest": "latest_c", "forecast": "forecast_c"}
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of_dates: Sequence[date] = (
        date(2024, 2, 19),
        date(2024, 2, 26),
        EVALUATION_AS_OF_DATE,
    ),
) -> DataFrame:
    """Backtest the random forest on past dates, returning forecasts alongside actuals."""
    return studies.backtest(_load_daily_means(spark, data_dir), as_of_dates)


def forecast_all_measures(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Materialize the three-day prediction table for all eight daily measures."""
    forecasts_df = studies.forecast_measures(_load_daily_means(spark, data_dir), as_of)
    return Warehouse.scratch(spark).materialize(
        forecasts_df, "published.measure_predictions"
    )


def forecast_per_station(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Forecast the next three daily temperatures with a small random forest per station."""
    return local_models.forecast_with_station_forests(
        _load_daily_temperatures(spark, data_dir), as_of
    )


def forecast_tuning(
    spark: SparkSession, data_dir: str, as_of: date = EVALUATION_AS_OF_DATE
) -> DataFrame:
    """Evaluate four forest sizes on the holdout days after the window and select the best."""
    return studies.tune_hyperparameters(_load_daily_means(spark, data_dir), as_of)


def forecast_saved_model(
    spark: SparkSession,
    data_dir: str,
    trained_on: date = EVALUATION_AS_OF_DATE,
    as_of_dates: Sequence[date] = (
        date(2024, 3, 6),
        date(2024, 3, 7),
        DEFAULT_AS_OF_DATE,
    ),
) -> DataFrame:
    """Train and save a model once, then load it to forecast from later as-of dates."""
    daily_df = studies.materialize_windows(
        _load_daily_means(spark, data_dir), [trained_on, *as_of_dates]
    )
    model_path = new_scratch_path(spark)
    studies.fit_and_save_model(daily_df, trained_on, model_path)
    return studies.forecast_from_saved_model(model_path, daily_df, as_of_dates)


def forecast_feature_importance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Rank the temperature model's daily measures and lag features by importance."""
    return studies.rank_features(_load_daily_means(spark, data_dir), as_of)


def smoothing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fallback temperature forecast for every station using exponential smoothing."""
    return local_models.compute_smoothing_baseline(
        _load_daily_temperatures(spark, data_dir)
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of each station-day's initial forecast and its revisions."""
    return issued.build_revision_feed(read_input(spark, data_dir, "issued_forecasts"))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for issued forecasts by province and horizon."""
    forecasts_df = read_input(spark, data_dir, "issued_forecasts")
    return issued.compute_accuracy(
        forecasts_df, _load_daily_temperatures(spark, data_dir)
    )


def _load_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_means(read_input(spark, data_dir, "raw_readings"))


def _load_daily_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_temperatures(read_input(spark, data_dir, "raw_readings"))
