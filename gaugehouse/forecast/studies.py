"""Random forest workflows outside the nightly run: backtests, tuning, other measures, saved models.

Independent models are trained concurrently.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from gaugehouse.forecast.features import (
    HORIZONS,
    build_features,
    filter_training_window,
    get_window_dates,
)
from gaugehouse.forecast.forest import (
    RandomForestConfig,
    TrainingSet,
    get_feature_importances,
    fit_and_predict,
    fit_forest,
    predict,
)
from gaugehouse.runtime import run_concurrently, materialize, create_small_dataframe
from gaugehouse.schemas import MEASURE_COLUMNS, STATION_DAY_KEY

TUNING_GRID = tuple(
    RandomForestConfig(trees, depth) for trees in (20, 50) for depth in (4, 8)
)


def backtest(daily_df: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Forecast from each as-of date using only its own training window, and join the actuals."""
    history_df = materialize_windows(daily_df, as_of_dates, ahead=max(HORIZONS))

    def forecast_as_of(as_of: date) -> DataFrame:
        return fit_and_predict(TrainingSet.prepare(history_df, as_of))

    forecast_dfs = run_concurrently(
        daily_df.sparkSession, *(partial(forecast_as_of, day) for day in as_of_dates)
    )
    return _join_actuals(reduce(DataFrame.union, forecast_dfs), history_df).select(
        "as_of", *STATION_DAY_KEY, col("forecast").alias("forecast_c"), "actual_c"
    )


def forecast_measures(
    daily_df: DataFrame, as_of: date, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Forecast each measure with a separate model, for stations that have a value on ``as_of``."""
    window_df = materialize_windows(daily_df, [as_of])

    def forecast_measure(measure: str) -> DataFrame:
        return fit_and_predict(TrainingSet.prepare(window_df, as_of, measure)).select(
            *STATION_DAY_KEY,
            lit(measure).alias("measure_name"),
            col("latest").alias("latest_value"),
            col("forecast").alias("forecast_value"),
        )

    forecast_dfs = run_concurrently(
        daily_df.sparkSession, *(partial(forecast_measure, name) for name in measures)
    )
    return reduce(DataFrame.union, forecast_dfs)


def tune_hyperparameters(
    daily_df: DataFrame, as_of: date, grid: Sequence[RandomForestConfig] = TUNING_GRID
) -> DataFrame:
    """Evaluate each config on the three days after the training window and flag the lowest MAE.

    The baseline always predicts the window's overall mean. Ties go to the smaller forest.
    """
    history_df = materialize_windows(daily_df, [as_of], ahead=max(HORIZONS))
    training_set = TrainingSet.prepare(history_df, as_of)
    overall_mean = (
        filter_training_window(history_df, as_of).agg(avg("temperature_c")).first()[0]
    )
    actual = col("actual_c")

    def evaluate_config(config: RandomForestConfig) -> tuple:
        metrics_df = _join_actuals(
            fit_and_predict(training_set, config), history_df
        ).agg(
            count(actual),
            avg(F.abs(col("forecast") - actual)),
            avg(F.abs(lit(overall_mean) - actual)),
        )
        return config.trees, config.max_depth, *metrics_df.first()

    scores = run_concurrently(
        daily_df.sparkSession, *(partial(evaluate_config, config) for config in grid)
    )
    best = min(scores, key=lambda row: (row[3] or 0.0, row[0], row[1]))
    return create_small_dataframe(
        daily_df.sparkSession,
        [(*row, row is best) for row in scores],
        "trees int, max_depth int, scored bigint, mae_c double, baseline_mae_c double, "
        "chosen boolean",
    )


def rank_features(daily_df: DataFrame, as_of: date) -> DataFrame:
    """Rank the temperature model's features by descending importance."""
    model = fit_forest(TrainingSet.prepare(daily_df, as_of))
    ranked = sorted(
        get_feature_importances(model).items(), key=lambda item: (-item[1], item[0])
    )
    return create_small_dataframe(
        daily_df.sparkSession,
        [(rank, *item) for rank, item in enumerate(ranked, start=1)],
        "place int, feature_name string, importance double",
    )


def fit_and_save_model(daily_df: DataFrame, as_of: date, path: str) -> None:
    """Fit the temperature model and save it to ``path``, which must not already exist."""
    fit_forest(TrainingSet.prepare(daily_df, as_of)).save(path)


def forecast_from_saved_model(
    path: str, daily_df: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Forecast from each of ``as_of_dates`` with a saved model, without retraining."""
    feature_dfs = (
        build_features(daily_df, day).filter(col("input_date") == day)
        for day in as_of_dates
    )
    forecasts_df = predict(
        PipelineModel.load(path), reduce(DataFrame.union, feature_dfs)
    )
    return forecasts_df.withColumnsRenamed(
        {"latest": "latest_c", "forecast": "forecast_c"}
    )


def materialize_windows(
    daily_df: DataFrame, as_of_dates: Sequence[date], ahead: int = 0
) -> DataFrame:
    """Materialize the date range covering all training windows, plus ``ahead`` days for scoring."""
    start_date = get_window_dates(min(as_of_dates))[0]
    end_date = max(as_of_dates) + timedelta(days=ahead)
    return materialize(daily_df.filter(col("input_date").between(start_date, end_date)))


def _join_actuals(forecasts_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    actuals_df = daily_df.select(
        *STATION_DAY_KEY, col("temperature_c").alias("actual_c")
    )
    return forecasts_df.join(actuals_df, STATION_DAY_KEY, "left")
