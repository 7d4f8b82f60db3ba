"""Per-station forecast models: small random forests and exponential smoothing.

MLlib fits one model per job, so it does not scale to millions of small ones. Instead, Spark
aggregates each station to a row of ten temperatures, and NumPy fits forests in vectorized batches.
"""

import sys
from datetime import date

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    date_add,
    element_at,
    greatest,
    least,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from gaugehouse.forecast.features import HORIZONS, WINDOW_DAYS, build_station_windows
from gaugehouse.schemas import STATION_KEY

# Serialize this module's code with each task so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES_PER_SPLIT = 2


def forecast_with_station_forests(
    daily_df: DataFrame,
    as_of: date,
    num_trees: int = 20,
    max_depth: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Fit a random forest for each station that reported on ``as_of`` and forecast three days."""

    @pandas_udf("array<double>")
    def forecast_udf(temperatures: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                _fit_and_predict_forests(
                    np.stack(temperatures), num_trees, max_depth, seed
                )
            )
        )

    reporting_df = build_station_windows(daily_df, as_of).where(
        element_at("temperatures", -1).isNotNull()
    )
    forecasts_df = reporting_df.select(
        "*", posexplode(forecast_udf("temperatures")).alias("i", "value")
    )
    return forecasts_df.select(
        date_add(lit(as_of), lit(list(HORIZONS))[col("i")]).alias("input_date"),
        *STATION_KEY,
        "window_days",
        "window_min_c",
        "window_max_c",
        # Floating-point rounding can push a mean just outside the window's range, so clip it.
        least(greatest("value", "window_min_c"), "window_max_c").alias("forecast_c"),
    )


def compute_smoothing_baseline(daily_df: DataFrame, alpha: float = 0.5) -> DataFrame:
    """Compute each station's exponentially smoothed temperature and one-step-ahead MAE.

    The array aggregation runs in the JVM over one value per day of the station's history.
    """

    def update_state(state: Column, value: Column) -> Column:
        error = value - state["level"]
        level = state["level"] + error * alpha
        abs_error_sum = state["errors"] + F.abs(error)
        return struct(level.alias("level"), abs_error_sum.alias("errors"))

    time_series = sort_array(collect_list(struct("input_date", "temperature_c")))
    stations_df = daily_df.groupBy(STATION_KEY).agg(
        F.max("input_date").alias("last_date"),
        count("*").alias("observed_days"),
        time_series["temperature_c"].alias("values"),
    )
    initial_state = struct(col("values")[0].alias("level"), lit(0.0).alias("errors"))
    return stations_df.withColumn(
        "end", aggregate("values", initial_state, update_state)
    ).select(
        *STATION_KEY,
        "last_date",
        "observed_days",
        col("end.level").alias("forecast_c"),
        try_divide("end.errors", col("observed_days") - 1).alias("mae_c"),
    )


def _fit_and_predict_forests(
    windows: np.ndarray, num_trees: int, max_depth: int, seed: int
) -> np.ndarray:
    """Return (station, horizon) forecasts from a (station, day) array with NaN for missing days.

    All stations share the same random draws, so results do not depend on how they are batched.
    Each tree is grown only along the decision paths of the three forecasts.
    """
    samples = [
        (day, horizon) for horizon in HORIZONS for day in range(WINDOW_DAYS - horizon)
    ]
    features = _build_feature_array(windows, samples)[:, :, None, :]
    inference_features = _build_feature_array(
        windows, [(WINDOW_DAYS - 1, horizon) for horizon in HORIZONS]
    )[..., None]
    labels = windows[:, None, [day + horizon for day, horizon in samples]]
    valid_mask = ~np.isnan(labels) & ~np.isnan(features).any(axis=0)
    features = np.nan_to_num(features)
    labels = np.nan_to_num(labels)

    rng = np.random.default_rng(seed)
    prediction_sum, tree_counts = np.zeros((2, len(windows), len(HORIZONS)))
    for _ in range(num_trees):
        weights = np.repeat(
            valid_mask * rng.poisson(size=len(samples)), len(HORIZONS), axis=1
        )
        for _ in range(max_depth):
            best_gain = np.zeros_like(inference_features[0])
            branch_mask = True
            for feature_idx in rng.choice(
                len(features), FEATURES_PER_SPLIT, replace=False
            ):
                gain, threshold = _find_best_split(
                    features[feature_idx], labels, weights
                )
                same_side = (features[feature_idx] <= threshold) == (
                    inference_features[feature_idx] <= threshold
                )
                branch_mask = np.where(gain > best_gain, same_side, branch_mask)
                best_gain = np.maximum(gain, best_gain)
            weights = weights * branch_mask
        leaf_size = weights.sum(axis=-1)
        prediction_sum += (weights * labels).sum(axis=-1) / np.maximum(leaf_size, 1)
        tree_counts += leaf_size > 0
    return np.where(
        tree_counts > 0, prediction_sum / np.maximum(tree_counts, 1), windows[:, -1:]
    )


def _build_feature_array(
    windows: np.ndarray, samples: list[tuple[int, int]]
) -> np.ndarray:
    """Build a (feature, station, sample) array of horizon, temperature and day-over-day change."""
    days, horizons = map(list, zip(*samples))
    changes = np.nan_to_num(np.diff(windows, axis=1, prepend=np.nan))
    return np.stack(np.broadcast_arrays(horizons, windows[:, days], changes[:, days]))


def _find_best_split(
    feature: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest squared-error reduction and its split threshold along the last axis."""
    sort_idx = np.argsort(feature, axis=-1, kind="stable")
    sorted_values = np.take_along_axis(feature, sort_idx, -1)
    left_weight = np.take_along_axis(weights, sort_idx, -1).cumsum(axis=-1)
    left_sum = np.take_along_axis(weights * labels, sort_idx, -1).cumsum(axis=-1)
    right_weight = left_weight[..., -1:] - left_weight
    right_sum = left_sum[..., -1:] - left_sum
    mean_diff = left_sum / np.maximum(left_weight, 1) - right_sum / np.maximum(
        right_weight, 1
    )
    is_valid_split = np.diff(sorted_values, axis=-1, append=np.inf) > 0
    gains = (
        is_valid_split
        * left_weight
        * right_weight
        * mean_diff**2
        / np.maximum(left_weight + right_weight, 1)
    )
    best_idx = gains.argmax(axis=-1, keepdims=True)
    return np.take_along_axis(gains, best_idx, -1), np.take_along_axis(
        sorted_values, best_idx, -1
    )
