"""Test report edge cases and compare iterative reports with NumPy/pandas implementations."""

import numpy as np
import pandas as pd
import pytest

from gaugehouse.functions.sql import DAILY, number
from gaugehouse.reports import climate, network, queries, similarity, wind
from gaugehouse.schemas import STATION_KEY
from tests.support import (
    assert_rows_equal,
    create_directions_df,
    create_df,
    jan_date,
    make_reading,
    readings,
    run_sql,
)


def create_raw_cities_df(spark, *rows):
    return create_df(
        spark, [(jan_date(day), *rest, "url") for day, *rest in rows], "raw_cities"
    )


def test_totals_deduplicate_slots_and_ignore_invalid_values(spark):
    df = readings(
        spark,
        make_reading(time="24:00", loaded=2, precipitation_mm="9", temperature_c="3"),
        make_reading(
            time="24:00", loaded=3, precipitation_mm="0.1", temperature_c="--"
        ),
        make_reading(time="24:00", loaded=3, precipitation_mm="0.1"),
        make_reading(time="07:20", precipitation_mm="0.2", temperature_c="3.0"),
        make_reading(time="7:30", precipitation_mm="50", temperature_c="50"),
    )
    totals_df = climate.compute_daily_extremes_and_totals(df)
    assert_rows_equal(
        totals_df, "high_c high_time rain_mm peak_wind", [(3.0, "07:20", 0.3, None)]
    )


def test_zero_or_missing_daily_low_ends_frost_spell(spark):
    daily_lows = {1: "-1", 2: "-3", 3: "-0.0", 4: "-2", 5: "--", 6: "-0.1"}
    df = readings(
        spark,
        *(make_reading(day, temperature_c=low) for day, low in daily_lows.items()),
    )
    assert_rows_equal(
        climate.find_frost_spells(df),
        "first_date frost_days low_c",
        [(jan_date(1), 2, -3.0), (jan_date(4), 1, -2.0), (jan_date(6), 1, -0.1)],
    )


def test_vector_mean_wind_wraps_at_north_and_cancels_opposite_directions(spark):
    labels = [
        ("wrap", "北北西"),
        ("wrap", "北北東"),
        ("cancel", "北"),
        ("cancel", "南"),
    ]
    rows = (
        make_reading(city=code, wind_direction_avg=direction, wind_speed_avg="2")
        for code, direction in labels
    )
    mean_wind_df = wind.compute_vector_mean_wind(
        readings(spark, *rows), create_directions_df(spark)
    )
    assert_rows_equal(
        mean_wind_df, "city_code bearing", [("wrap", 0.0), ("cancel", None)]
    )


def test_change_log_compares_value_sets_across_snapshot_gaps(spark):
    snapshots_df = create_raw_cities_df(
        spark,
        (1, "a", "x", "01"),
        (4, "a", "x", "01"),
        (4, "a", None, "02"),
        (5, "00", "no list", "01"),
        (6, "b", "y", "01"),
        (7, "a", "x", "01"),
        (7, "b", "y", "01"),
    )
    assert_rows_equal(
        network.build_change_log(snapshots_df),
        "list_date city_code change_kind changed_columns",
        [
            (jan_date(1), "a", "added", None),
            (jan_date(4), "a", "changed", "city_name,province_code"),
            (jan_date(6), "a", "removed", None),
            (jan_date(6), "b", "added", None),
            (jan_date(7), "a", "returned", None),
        ],
    )


def test_label_readings_uses_snapshot_as_of_reading_date(spark):
    stations_df = create_raw_cities_df(
        spark, (2, "0001", "old", "01"), (4, "0001", "new", None), (6, "00", "", "01")
    )
    provinces_df = create_df(
        spark, [(jan_date(3), "01", "coast", "url")], "raw_provinces"
    )
    readings_df = readings(spark, *(make_reading(day) for day in (None, 1, 2, 3, 5, 9)))
    assert_rows_equal(
        network.label_readings(readings_df, stations_df, provinces_df),
        "input_date city_name province_name listing",
        [
            (None, None, None, "unlisted"),
            (jan_date(1), None, None, "unlisted"),
            (jan_date(2), "old", None, "listed"),
            (jan_date(3), "old", "coast", "listed"),
            (jan_date(5), "new", "coast", "other_province"),
            (jan_date(9), None, "coast", "unlisted"),
        ],
    )


def test_lineage_links_transitively_but_not_on_blank_names_or_across_provinces(spark):
    linked_rows = [
        ("c", "x", "01"),
        ("b", "x", "01"),
        ("b", "y", "02"),
        ("a", "y", "02"),
    ]
    isolated_rows = [
        ("d", "x", "03"),
        ("e", "", "01"),
        ("f", "", "01"),
        ("g", "z", None),
        ("h", "z", None),
    ]
    assert_rows_equal(
        network.build_station_lineage(
            create_raw_cities_df(
                spark, *((1, *row) for row in linked_rows + isolated_rows)
            )
        ),
        "city_code lineage_code lineage_size",
        [(code, "a", 3) for code in "abc"] + [(code, code, 1) for code in "defgh"],
    )


@pytest.fixture(scope="module")
def daily(readings_dir):
    return pd.DataFrame(run_sql(readings_dir, f"FROM {DAILY}"))


def test_similar_stations_are_nearest_neighbours(spark, readings_dir, daily):
    window = daily[daily.input_date.between(jan_date(59), jan_date(68))]
    profiles = window.pivot(
        index="input_date", columns=STATION_KEY, values="temperature_c"
    )
    profiles = profiles.fillna(profiles.mean())
    result_rows = queries.similar_stations(spark, readings_dir).collect()
    assert len(result_rows) == 3 * len(profiles.columns)
    for province, city, rank, *neighbour_key, distance in result_rows:
        distances = np.sqrt((profiles.sub(profiles[province, city], axis=0) ** 2).sum())
        assert distance == pytest.approx(distances[tuple(neighbour_key)])
        assert distance == pytest.approx(sorted(distances)[rank])


def test_clusters_match_reference_kmeans_after_ten_iterations(spark, readings_dir):
    avg_exprs = ", ".join(
        f"avg({number(name)}) AS {name}" for name in similarity.CLIMATE_MEASURES
    )
    statement = (
        f"SELECT city_code, {avg_exprs} FROM raw_readings GROUP BY 1 ORDER BY 2, 1"
    )
    station_means = (
        pd.DataFrame(run_sql(readings_dir, statement)).dropna().set_index("city_code")
    )
    features = (station_means - station_means.mean()) / station_means.std(ddof=0)
    cluster_ids = np.arange(len(features)) * 5 // len(features)
    for _ in range(10):
        centroids = features.groupby(cluster_ids).mean()
        distances = np.linalg.norm(features.values[:, None] - centroids.values, axis=2)
        cluster_ids = centroids.index.values[distances.argmin(axis=1)]
    assert_rows_equal(
        queries.station_climate_clusters(spark, readings_dir),
        "city_code cluster_no cluster_size",
        zip(features.index, cluster_ids, np.bincount(cluster_ids)[cluster_ids]),
    )


def test_identical_stations_are_assigned_lowest_cluster_id(spark):
    measures = {"temperature_c": "0.1", "humidity_pct": "50", "wind_speed_avg": "1.1"}
    rows = [make_reading(city=code, **measures) for code in "abbccc"]
    rows.append(make_reading(city="d", temperature_c="9"))
    clusters_df = similarity.cluster_stations_by_climate(readings(spark, *rows))
    assert_rows_equal(
        clusters_df,
        "city_code cluster_no cluster_size",
        [(code, 0, 3) for code in "abc"],
    )


def test_offsets_match_reference_after_ten_iterations(spark, readings_dir, daily):
    temperatures = daily.set_index([*STATION_KEY, "input_date"]).temperature_c
    offsets = 0
    for _ in range(10):
        province_baselines = (
            (temperatures - offsets)
            .groupby(["province_code", "input_date"])
            .transform("mean")
        )
        offsets = (
            (temperatures - province_baselines).groupby(STATION_KEY).transform("mean")
        )
    expected = offsets.groupby(STATION_KEY).agg(["size", "first"])
    result_rows = sorted(queries.station_offsets(spark, readings_dir).collect())
    assert [row[:2] for row in result_rows] == list(expected.index)
    assert np.array([row[2:] for row in result_rows]) == pytest.approx(
        expected.values, abs=1e-6
    )
