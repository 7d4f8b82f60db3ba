"""Tests for staging and the daily aggregation per station."""

import pytest

from gaugehouse.errors import SchemaMismatchError
from gaugehouse.operators.compass import explode_compass_points
from gaugehouse.operators.daily import build_daily_summary, daily_temperatures
from gaugehouse.operators.dimensions import build_station_dimension
from gaugehouse.operators.staging import select_and_rename, build_typed_readings
from gaugehouse.schemas import STATION_SCHEMA
from tests.support import (
    assert_rows_equal,
    jan_timestamp,
    create_directions_df,
    create_df,
    make_reading,
    readings,
)


def test_selects_columns_by_name_ignoring_case_and_order(spark):
    source_df = create_df(
        spark, [("x", "", "1")], "other string, `B(°c)` string, `a.b` string"
    )
    renamed_df = select_and_rename(source_df, {"A.B": "first", "b(°C)": "second"})
    assert renamed_df.first().asDict() == {"first": "1", "second": ""}
    with pytest.raises(SchemaMismatchError, match="Wind"):
        select_and_rename(source_df, {"Wind": "wind"})


def test_type_casting_preserves_all_rows(spark):
    readings_df = readings(
        spark,
        make_reading(1, "24:00", temperature_c=" 1.25", wind_direction_avg="北"),
        make_reading(1, "00:00", temperature_c="NaN", wind_direction_avg="北 "),
        make_reading(None, city=None),
    )
    assert_rows_equal(
        build_typed_readings(
            readings_df, create_directions_df(spark).union(create_directions_df(spark))
        ),
        "observed_at temperature_c wind_direction_avg",
        [(jan_timestamp(2), 1.25, "North"), (None, None, None), (None, None, None)],
    )


def test_station_dimension_is_cleaned_and_keeps_codes_without_names(spark):
    codes = ["0366", "0366", "0400", "N/A", "00", "47639", None]
    stations_df = create_df(
        spark, [(code, "name", "01", "url") for code in codes], STATION_SCHEMA
    )
    names_df = create_df(spark, [("0366", "Harbour"), (None, "Nowhere")], "city_names")
    dimension_df = build_station_dimension(stations_df, names_df)
    assert_rows_equal(
        dimension_df, "city_code city_en", [("0366", "Harbour"), ("0400", None)]
    )


def test_daily_means_ignore_invalid_values_and_null_keys(spark):
    temps_by_city = {
        "a": ["10", "11", "11", "--"],
        "b": ["1.00", "1.01"],
        "c": ["--"],
        None: ["5"],
    }
    readings_df = readings(
        spark,
        *(
            make_reading(city=c, temperature_c=t)
            for c in temps_by_city
            for t in temps_by_city[c]
        )
    )
    expected_means = [("a", 10.67), ("b", 1.01)]
    summary_df = build_daily_summary(readings_df, create_directions_df(spark))
    assert_rows_equal(
        summary_df, "city_code temperature_c", [*expected_means, ("c", None)]
    )
    assert_rows_equal(
        daily_temperatures(readings_df), "city_code temperature_c", expected_means
    )


def test_prevailing_wind_is_mode_of_raw_labels(spark):
    cases = {
        "majority": (["南", "南", "北"], "South"),
        "tie": (["南", "北"], "North"),
        "null wins": ([None, None, "北"], None),
        "null loses ties": ([None, "南"], "South"),
        "unknown wins": (["calm", "calm", "北"], None),
    }
    rows = [
        make_reading(city=case, wind_direction_avg=label, wind_direction_max="南")
        for case, (labels, _) in cases.items()
        for label in labels
    ]
    assert_rows_equal(
        build_daily_summary(readings(spark, *rows), create_directions_df(spark)),
        "city_code wind_direction_avg wind_direction_max",
        [(case, expected, "South") for case, (_, expected) in cases.items()],
    )


def test_same_city_code_in_two_provinces_is_aggregated_separately(spark):
    readings_df = readings(
        spark, make_reading(province="01"), make_reading(province="02")
    )
    assert_rows_equal(
        build_daily_summary(readings_df, create_directions_df(spark)),
        "province_code",
        [("01",), ("02",)],
    )


def test_explode_compass_points_preserves_rows_for_any_lookup_size(spark):
    df = spark.range(2)
    directions_df = create_directions_df(spark)
    assert (
        explode_compass_points(df, directions_df).distinct().count()
        == 2 * directions_df.count()
    )
    unmatched_df = explode_compass_points(df, directions_df.limit(0))
    assert_rows_equal(
        unmatched_df, "id direction_ja direction_en", [(0, None, None), (1, None, None)]
    )
    oversized_directions_df = create_df(
        spark, [(n, "x", str(n), "0") for n in range(361)], "directions"
    )
    assert (
        explode_compass_points(df, oversized_directions_df).count()
        == 2 * oversized_directions_df.count()
    )
