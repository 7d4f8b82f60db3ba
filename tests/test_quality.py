"""Test data quality edge cases and compare sketch estimates with exact counts."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from gaugehouse.quality import checks, loads, queries, sketches
from gaugehouse.quality.sensors import flag_province_outliers
from gaugehouse.quality.sql import MEASURE_CELLS
from gaugehouse.schemas import STATION_DAY_SCHEMA
from tests.support import (
    assert_rows_equal,
    jan_timestamp,
    create_df,
    jan_date,
    make_reading,
    readings,
    run_sql,
)


@pytest.mark.parametrize(
    "minutes, status",
    [(-60, "pass"), (1440, "pass"), (1441, "warn"), (4320, "warn"), (4321, "error")],
)
def test_freshness_thresholds_are_inclusive(spark, minutes, status):
    now = jan_timestamp(1) + timedelta(minutes=minutes)
    freshness_df = checks.check_source_freshness(readings(spark, make_reading(1)), now)
    assert_rows_equal(freshness_df, "age_hours status", [(minutes // 60, status)] * 2)


def test_empty_table_fails_freshness_check_but_passes_not_null_check(spark):
    empty_df = readings(spark)
    assert_rows_equal(
        checks.check_source_freshness(empty_df, jan_timestamp(1)),
        "grain status",
        [("source", "error")],
    )
    assert_rows_equal(
        checks.not_null_check(empty_df), "checked_rows passed", [(0, True)] * 2
    )


def test_same_value_in_different_columns_is_a_conflict(spark):
    df = readings(
        spark,
        make_reading(temperature_c="5"),
        make_reading(humidity_pct="5"),
        make_reading(time="13:00", loaded=2),
        make_reading(time="13:00", loaded=3),
        make_reading(time="13:05", temperature_c="1"),
        make_reading(time=None),
    )
    assert_rows_equal(
        checks.check_day_completeness(df),
        "row_count bad_time_rows filled_slots missing_slots surplus_rows conflicting_slots",
        [(6, 2, 2, 142, 2, 1)],
    )


def test_detects_late_arriving_rows_and_daily_fact_drift(spark):
    df = readings(
        spark,
        make_reading(2, loaded=3, temperature_c="1"),
        make_reading(2, loaded=4, temperature_c="1"),
        make_reading(2, "13:00", loaded=5, temperature_c="4"),
        make_reading(2, city=None, loaded=5),
        make_reading(1, loaded=5),
    )
    assert_rows_equal(
        loads.build_late_rows_report(df),
        "loaded_at input_date late_rows stations new_slots",
        [
            (jan_timestamp(4), jan_date(2), 1, 1, 0),
            (jan_timestamp(5), jan_date(2), 2, 1, 1),
            (jan_timestamp(5), jan_date(1), 1, 1, 1),
        ],
    )
    assert_rows_equal(
        loads.detect_daily_fact_drift(df),
        "input_date finding stored_c rebuilt_c",
        [(jan_date(1), "missing", None, None), (jan_date(2), "stale", 1.0, 2.0)],
    )


def test_outlier_check_flags_sudden_jump_but_not_consistently_cold_station(spark):
    station_temps = {
        "peak": [-20, -20, -19],
        "a": [5, 5, 6],
        "b": [5, 5, 6],
        "edge": [0.3, 0.3, 6.3],
        "jump": [5, 5, 11.01],
    }
    rows = [
        (jan_date(day), "01", code, float(t))
        for code in station_temps
        for day, t in enumerate(station_temps[code])
    ]
    flagged_df = flag_province_outliers(
        create_df(spark, rows, f"{STATION_DAY_SCHEMA}, temperature_c double")
    )
    assert_rows_equal(
        flagged_df.filter("is_outlier"), "city_code deviation_c", [("jump", 5.01)]
    )


def test_quantile_rank_error_is_within_one_percent(spark, readings_dir):
    groups = run_sql(
        readings_dir,
        f"""SELECT province_code, measure_name, list(value ORDER BY value) AS ordered
            FROM {MEASURE_CELLS} WHERE province_code IS NOT NULL AND value IS NOT NULL
            GROUP BY ALL""",
    )
    values_by_group = {
        (group["province_code"], group["measure_name"]): group["ordered"]
        for group in groups
    }
    estimates = queries.approx_measure_quantiles(spark, readings_dir).collect()
    assert Counter(tuple(row[:2]) for row in estimates) == dict.fromkeys(
        values_by_group, 5
    )
    for province, measure, percentile, size, estimate in estimates:
        sorted_values = values_by_group[province, measure]
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert size == len(sorted_values) and lower_rank < upper_rank
        assert lower_rank <= size * (percentile + 1) / 100 + 1
        assert upper_rank >= size * (percentile - 1) / 100 - 1


def test_distinct_estimates_are_within_five_percent(spark, readings_dir):
    exact_rows = run_sql(
        readings_dir,
        """SELECT input_date, count(*) AS n, count(DISTINCT (city_code, obs_time)) AS slots,
                  list(DISTINCT city_code) AS codes
           FROM raw_readings WHERE input_date IS NOT NULL AND city_code || obs_time IS NOT NULL
           GROUP BY ALL ORDER BY input_date""",
    )
    estimates = sorted(queries.approx_distinct_coverage(spark, readings_dir).collect())
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        window = [
            row
            for row in exact_rows
            if 0 <= (exact["input_date"] - row["input_date"]).days < 10
        ]
        station_count = len({code for row in window for code in row["codes"]})
        assert estimate[:2] == (exact["input_date"], exact["n"])
        assert estimate[2:] == pytest.approx((exact["slots"], station_count), rel=0.05)


def test_coverage_window_spans_ten_calendar_days(spark):
    df = readings(
        spark,
        make_reading(1, city=""),
        make_reading(10, city="b"),
        make_reading(11, city="b"),
    )
    coverage_df = sketches.estimate_distinct_coverage(
        sketches.build_coverage_sketches(df)
    )
    assert_rows_equal(
        coverage_df,
        "input_date window_stations",
        [(jan_date(1), 1), (jan_date(10), 2), (jan_date(11), 1)],
    )


def assert_frequency_estimates(result_rows, exact_counts):
    total = exact_counts.total()
    estimates = {row.cell_text: row.estimate for row in result_rows}
    assert len(estimates) == len(result_rows) and {
        row.bad_cells for row in result_rows
    } == {total}
    assert {
        text for text, count in exact_counts.items() if count >= total / 100
    } <= estimates.keys()
    for text, estimate in estimates.items():
        assert (
            exact_counts[text] >= total / 200
            and abs(estimate - exact_counts[text]) <= total / 200
        )


def test_frequent_bad_cell_estimates_are_within_error_bounds(spark, readings_dir):
    bad_cells = run_sql(
        readings_dir,
        f"""SELECT measure_name, list(cell) AS texts FROM {MEASURE_CELLS}
            WHERE cell IS NOT NULL AND value IS NULL GROUP BY ALL""",
    )
    result_rows = queries.approx_frequent_bad_cells(spark, readings_dir).collect()
    for measure in bad_cells:
        measure_rows = [
            row for row in result_rows if row.measure_name == measure["measure_name"]
        ]
        assert_frequency_estimates(measure_rows, Counter(measure["texts"]))


def test_finds_frequent_bad_cells_when_cardinality_exceeds_sketch_capacity(spark):
    texts = (
        [f"note {n}" for n in range(60_000)]
        + [""] * 700
        + ["--"] * 5000
        + ["rare"] * 300
    )
    random.Random(10).shuffle(texts)
    cells_df = create_df(
        spark, [(text,) for text in [*texts, "1.5", None]], "temperature_c string"
    )
    readings_df = readings(spark).unionByName(cells_df, allowMissingColumns=True)
    result_rows = sketches.find_frequent_bad_cells(
        readings_df.repartition(2, col("temperature_c"))
    ).collect()
    assert_frequency_estimates(result_rows, Counter(texts))
