"""Forecasts have no exact expected values, so tests check their ranges, inputs and holdout errors."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from gaugehouse.forecast import queries, studies
from gaugehouse.forecast.features import build_features
from gaugehouse.forecast.forest import TrainingSet, fit_and_predict, fit_forest, predict
from gaugehouse.forecast.local_models import (
    compute_smoothing_baseline,
    forecast_with_station_forests,
)
from gaugehouse.functions.sql import daily_means
from gaugehouse.schemas import (
    MEASURE_COLUMNS,
    STATION_KEY,
    STATION_DAY_KEY,
    STATION_DAY_SCHEMA,
    build_ddl,
)
from tests.support import (
    assert_rows_equal,
    collect_multiset,
    create_df,
    jan_date,
    run_sql,
)


def days(spark, temperatures):
    """Build a daily DataFrame from per-station temperature series starting on January 1."""
    rows = [
        {
            "input_date": jan_date(day),
            "province_code": "01",
            "city_code": code,
            "temperature_c": value,
        }
        for code, values in temperatures.items()
        for day, value in enumerate(values, start=1)
    ]
    return create_df(
        spark, rows, f"{STATION_DAY_SCHEMA}, {build_ddl(MEASURE_COLUMNS, 'double')}"
    )


@pytest.fixture(scope="module")
def seesaw():
    """Return synthetic station temperatures with a learnable four-degree day-to-day oscillation."""
    rng = np.random.default_rng(11)
    oscillation = np.array([2 * (-1) ** day for day in range(16)])
    return {
        str(n): np.round(
            n / 4 + oscillation * (-1) ** n + rng.normal(0, 0.1, 16), 2
        ).tolist()
        for n in range(60)
    }


@pytest.fixture(scope="module")
def archive(readings_dir):
    return pd.DataFrame(run_sql(readings_dir, daily_means()))


def get_lookback_window(archive, as_of):
    return archive[archive.input_date.between(as_of - timedelta(days=9), as_of)]


def assert_three_day_forecast_per_station(
    forecasts_pdf, archive, as_of, measure="temperature_c"
):
    reporting_pdf = archive[(archive.input_date == as_of) & archive[measure].notna()]
    assert sorted(forecasts_pdf[STATION_DAY_KEY].values.tolist()) == sorted(
        [as_of + timedelta(days=horizon), *station]
        for station in reporting_pdf[STATION_KEY].values.tolist()
        for horizon in (1, 2, 3)
    )


def test_missing_days_do_not_misalign_features(spark):
    features_df = build_features(
        days(spark, {"a": [1.0, None, 4.0, 6.0, 99.0]}), as_of=jan_date(4)
    )
    assert_rows_equal(
        features_df,
        "input_date horizon previous trailing_mean label",
        [
            (jan_date(1), 2, None, 1.0, 4.0),
            (jan_date(1), 3, None, 1.0, 6.0),
            (jan_date(3), 1, None, 2.5, 6.0),
            *((jan_date(4), horizon, 4.0, 5.0, None) for horizon in (1, 2, 3)),
        ],
    )


def test_random_forest_learns_oscillating_pattern(spark, seesaw):
    backtest_pdf = studies.backtest(days(spark, seesaw), [jan_date(12)]).toPandas()
    assert (backtest_pdf.forecast_c - backtest_pdf.actual_c).abs().mean() < 1


def test_forecasts_depend_only_on_lookback_window(spark, seesaw):
    altered = {
        code: [50.0, None, *values[2:12], -50.0] for code, values in seesaw.items()
    }
    original_forecasts, altered_forecasts = (
        collect_multiset(fit_and_predict(TrainingSet.prepare(daily_df, jan_date(12))))
        for daily_df in (days(spark, seesaw), days(spark, altered).repartition(5))
    )
    assert original_forecasts == altered_forecasts


def test_single_day_of_history_yields_persistence_forecast(spark):
    training_set = TrainingSet.prepare(
        days(spark, {"a": [3.5], "b": [-1.0]}), jan_date(1)
    )
    assert_rows_equal(
        fit_and_predict(training_set),
        "city_code forecast",
        [("a", 3.5), ("b", -1.0)] * 3,
    )


def test_reloaded_model_reproduces_forecasts_including_new_stations(
    spark, seesaw, tmp_path
):
    daily_df = days(spark, {**seesaw, "new": [None] * 12 + [40.0]})
    model = fit_forest(TrainingSet.prepare(daily_df, jan_date(10)))
    studies.fit_and_save_model(daily_df, jan_date(10), str(tmp_path / "model"))
    forecasts_df = studies.forecast_from_saved_model(
        str(tmp_path / "model"), daily_df, [jan_date(13)]
    )
    features_df = build_features(daily_df, jan_date(13)).where(
        col("input_date") == jan_date(13)
    )
    assert collect_multiset(forecasts_df) == collect_multiset(
        predict(model, features_df)
    )
    training_max = max(value for values in seesaw.values() for value in values[:10])
    assert_rows_equal(
        forecasts_df.where("city_code = 'new'"), "forecast_c", [(training_max,)] * 3
    )


def test_station_forests_train_only_on_their_own_history(spark, seesaw):
    daily_df = days(spark, {**seesaw, "once": [None] * 11 + [7.25], "gone": [1.0] * 11})
    forecasts_df = forecast_with_station_forests(daily_df, jan_date(12))
    single_station_df = forecast_with_station_forests(
        daily_df.where("city_code = '7'"), jan_date(12)
    )
    assert collect_multiset(single_station_df) == collect_multiset(
        forecasts_df.repartition(3).where(col("city_code") == "7")
    )

    rows = forecasts_df.collect()
    assert [row.forecast_c for row in rows if row.city_code not in seesaw] == [7.25] * 3
    errors = [
        abs(row.forecast_c - seesaw[row.city_code][row.input_date.day - 1])
        for row in rows
        if row.city_code in seesaw
    ]
    assert np.mean(errors) < 1.9


def test_exponential_smoothing_adjusts_by_half_of_each_error(spark):
    daily_df = days(spark, {"a": [4.0, None, 8.0, 2.0], "b": [1.0]}).dropna(
        subset="temperature_c"
    )
    assert_rows_equal(
        compute_smoothing_baseline(daily_df),
        "city_code last_date observed_days forecast_c mae_c",
        [("a", jan_date(4), 3, 4.0, 4.0), ("b", jan_date(1), 1, 1.0, None)],
    )


def test_backtest_outperforms_window_mean_baseline(spark, readings_dir, archive):
    backtest_pdf = queries.forecast_backtest(spark, readings_dir).toPandas()
    assert backtest_pdf.as_of.nunique() == 3
    for as_of, forecasts_pdf in backtest_pdf.groupby("as_of"):
        observed = get_lookback_window(archive, as_of).temperature_c
        assert_three_day_forecast_per_station(forecasts_pdf, archive, as_of)
        assert forecasts_pdf.forecast_c.between(observed.min(), observed.max()).all()
        backtest_pdf.loc[forecasts_pdf.index, "baseline"] = observed.mean()
    assert backtest_pdf.merge(archive, "left", STATION_DAY_KEY).temperature_c.equals(
        backtest_pdf.actual_c
    )
    mae = (
        backtest_pdf[["forecast_c", "baseline"]]
        .sub(backtest_pdf.actual_c, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_c <= 0.75 * mae.baseline


def test_tuning_selects_lowest_mae(spark, readings_dir, archive):
    scores = queries.forecast_tuning(spark, readings_dir).collect()
    (chosen,) = [row for row in scores if row.chosen]
    as_of = queries.EVALUATION_AS_OF_DATE
    observed_pdf = archive.dropna(subset="temperature_c")
    reporting_pdf = observed_pdf[observed_pdf.input_date == as_of][STATION_KEY]
    actuals = (
        observed_pdf[observed_pdf.input_date > as_of].merge(reporting_pdf).temperature_c
    )
    baseline_mae = (
        (actuals - get_lookback_window(archive, as_of).temperature_c.mean())
        .abs()
        .mean()
    )
    assert sorted(row[:3] for row in scores) == [
        (num_trees, max_depth, len(actuals))
        for num_trees in (20, 50)
        for max_depth in (4, 8)
    ]
    assert chosen.baseline_mae_c == pytest.approx(baseline_mae)
    assert chosen.mae_c == min(row.mae_c for row in scores) <= 0.75 * baseline_mae


def test_every_measure_is_forecast_within_observed_range(spark, readings_dir, archive):
    result_pdf = queries.forecast_all_measures(spark, readings_dir).toPandas()
    for measure in MEASURE_COLUMNS:
        forecasts_pdf = result_pdf[result_pdf.measure_name == measure]
        observed = get_lookback_window(archive, queries.DEFAULT_AS_OF_DATE)[measure]
        assert_three_day_forecast_per_station(
            forecasts_pdf, archive, queries.DEFAULT_AS_OF_DATE, measure
        )
        assert forecasts_pdf.forecast_value.between(
            observed.min(), observed.max()
        ).all()
        if measure in ("temperature_c", "pressure_local_hpa"):
            assert forecasts_pdf.forecast_value.corr(forecasts_pdf.latest_value) > 0.5


@pytest.mark.parametrize(
    "query, trained_on, nights",
    [
        (queries.forecast_temperatures, queries.DEFAULT_AS_OF_DATE, 1),
        (queries.forecast_saved_model, queries.EVALUATION_AS_OF_DATE, 3),
    ],
)
def test_forecasts_cover_reporting_stations(
    spark, readings_dir, archive, query, trained_on, nights
):
    result_pdf = query(spark, readings_dir).toPandas()
    observed = get_lookback_window(archive, trained_on).temperature_c
    assert result_pdf.as_of.nunique() == nights
    for as_of, forecasts_pdf in result_pdf.groupby("as_of"):
        assert_three_day_forecast_per_station(forecasts_pdf, archive, as_of)
    assert result_pdf.forecast_c.between(observed.min(), observed.max()).all()
    assert result_pdf.forecast_c.corr(result_pdf.latest_c) > 0.5


def test_station_forecasts_stay_within_their_own_observed_range(
    spark, readings_dir, archive
):
    result_pdf = queries.forecast_per_station(spark, readings_dir).toPandas()
    assert_three_day_forecast_per_station(
        result_pdf, archive, queries.DEFAULT_AS_OF_DATE
    )
    observed = (
        get_lookback_window(archive, queries.DEFAULT_AS_OF_DATE)
        .groupby(STATION_KEY)
        .temperature_c
    )
    expected_pdf = result_pdf[STATION_KEY].join(
        observed.agg(["count", "min", "max"]), on=STATION_KEY
    )
    assert (result_pdf.iloc[:, 1:-1].values == expected_pdf.values).all()
    assert result_pdf.forecast_c.between(
        result_pdf.window_min_c, result_pdf.window_max_c
    ).all()


def test_feature_importances_cover_all_measures_and_sum_to_one(spark, readings_dir):
    ranked = sorted(queries.forecast_feature_importance(spark, readings_dir).collect())
    importances = [row.importance for row in ranked]
    assert set(MEASURE_COLUMNS) < {row.feature_name for row in ranked}
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
