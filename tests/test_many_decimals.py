"""Test that decimal precision is preserved in batch jobs and across streaming micro-batches."""

import pyarrow.parquet as pq

from gaugehouse.cli import Commands
from gaugehouse.operators.daily import build_daily_summary
from gaugehouse.reports.climate import compute_daily_extremes_and_totals
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    create_directions_df,
    make_reading,
    readings,
)

# The mean temperature is just below a rounding tie at station "a", and exactly on it at station "b".
HIGH_PRECISION_READINGS = [
    make_reading(
        1, time, city, city, temperature_c=temperature, precipitation_mm="0.0000004"
    )
    for time, city, temperature in [
        ("00:10", "a", "1.0049996"),
        ("00:10", "b", "1.004999999999999999"),
        ("00:20", "a", "1.005"),
        ("00:20", "b", "1.005000000000000001"),
    ]
]
MEANS = [("a", 1.0), ("b", 1.01)]
RAIN = [("a", 8e-7), ("b", 8e-7)]


def test_daily_means_and_totals_preserve_precision(spark):
    raw_df = readings(spark, *HIGH_PRECISION_READINGS)
    assert_rows_equal(
        build_daily_summary(raw_df, create_directions_df(spark)),
        "city_code temperature_c",
        MEANS,
    )
    assert_rows_equal(
        compute_daily_extremes_and_totals(raw_df), "city_code rain_mm", RAIN
    )


def test_streams_preserve_precision_across_micro_batches(spark, warehouse, tmp_path):
    def write_batch(name, rows, batch_id=0):
        (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            create_arrow_table(rows, name),
            tmp_path / f"{name}.parquet/{batch_id}.parquet",
        )

    for name in ("directions", "province_names", "issued_forecasts"):
        write_batch(name, [])
    for batch_id, rows in enumerate(
        [HIGH_PRECISION_READINGS[:2], HIGH_PRECISION_READINGS[2:]]
    ):
        write_batch("raw_readings", rows, batch_id)
        for stream in ("daily-fact", "temperatures", "hourly-province", "rain-events"):
            Commands(spark, str(tmp_path), warehouse.location).stream(
                stream, every=None
            )

    for table in ("stream.daily_fact", "stream.temperatures"):
        assert_rows_equal(warehouse.read(table), "city_code temperature_c", MEANS)
    assert_rows_equal(
        warehouse.read("stream.hourly_province"), "province_code mean_c", MEANS
    )
    assert_rows_equal(warehouse.read("stream.rain_events"), "city_code rain_mm", RAIN)
