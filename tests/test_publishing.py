"""Tests for merging forecasts and actuals and for the end-to-end nightly pipeline."""

from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when

from gaugehouse.errors import StageFailedError
from gaugehouse.plans import publish
from gaugehouse.plans.facts import reconcile_row_counts
from gaugehouse.plans.nightly import run_nightly_pipeline
from gaugehouse.plans.sql import NIGHTLY_PUBLISHED_ROWS_SQL
from gaugehouse.schemas import STATION_DAY_KEY, STATION_DAY_SCHEMA
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    jan_timestamp,
    collect_multiset,
    create_df,
    jan_date,
    run_sql,
)

PUBLISHED_TABLE = "published.temperatures"


def forecast(spark, issue_day, *temperatures):
    rows = [
        (jan_timestamp(issue_day), jan_date(1), jan_date(3), "01", "0001", value)
        for value in temperatures
    ]
    return create_df(spark, rows, "issued_forecasts")


def create_actuals_df(spark, temperature):
    schema = f"{STATION_DAY_SCHEMA}, temperature_c double"
    return create_df(spark, [(jan_date(3), "01", "0001", temperature)], schema)


def test_actuals_take_precedence_over_forecasts(spark, warehouse):
    steps = [
        (publish.merge_forecasts, forecast(spark, 1, 5.0), (5.0, True)),
        (publish.merge_forecasts, forecast(spark, 2, 3.0, 4.0), (4.0, True)),
        (publish.merge_forecasts, forecast(spark, 1, 5.0), (4.0, True)),
        (publish.merge_actuals, create_actuals_df(spark, None), (4.0, True)),
        (publish.merge_actuals, create_actuals_df(spark, 2.0), (2.0, False)),
        (publish.merge_forecasts, forecast(spark, 9, 8.0), (2.0, False)),
        (publish.merge_actuals, create_actuals_df(spark, 1.0), (1.0, False)),
    ]
    for merge, batch_df, expected in steps:
        merge(warehouse, batch_df)
        assert_rows_equal(
            warehouse.read(PUBLISHED_TABLE), "temperature_c is_forecast", [expected]
        )


def test_invalid_forecasts_are_quarantined_once_and_not_merged(spark, warehouse):
    publish.merge_forecasts(warehouse, forecast(spark, 1, 5.0))
    for _ in range(2):
        publish.merge_forecasts(
            warehouse, forecast(spark, 2, None, float("nan"), float("-inf"))
        )
    assert_rows_equal(warehouse.read(PUBLISHED_TABLE), "temperature_c", [(5.0,)])
    assert_rows_equal(
        warehouse.read("quarantine.forecasts"),
        "reason",
        [("no finite temperature",)] * 3,
    )


def test_failed_merge_leaves_table_unchanged(spark, warehouse):
    publish.merge_forecasts(warehouse, forecast(spark, 1, 5.0))
    before = collect_multiset(warehouse.read(PUBLISHED_TABLE))
    failing_col = raise_error("unreadable").cast("double")
    batch_df = warehouse.read(PUBLISHED_TABLE).withColumn("temperature_c", failing_col)
    with pytest.raises(Exception, match="unreadable"):
        publish.merge_actuals(warehouse, batch_df)
    assert collect_multiset(warehouse.read(PUBLISHED_TABLE)) == before


def test_nightly_pipeline_recovers_from_each_stage_failure_without_loss_or_duplicates(
    spark, tiny_data_dir, warehouse
):
    stages = ["provinces", "stations", "readings", "daily_fact", "forecast", "publish"]

    def run_pipeline(fail_at=None):
        def inject_failure(stage):
            if stage == fail_at:
                raise InterruptedError("stopped by the test")

        run_nightly_pipeline(
            spark, tiny_data_dir, warehouse.location, date(2024, 3, 10), inject_failure
        )

    for stage in stages:
        with pytest.raises(StageFailedError, match=f"stage '{stage}' failed"):
            run_pipeline(fail_at=stage)
        assert not warehouse.table(PUBLISHED_TABLE).exists()
    run_pipeline()

    actual_c = when(~col("is_forecast"), col("temperature_c")).alias("actual_c")
    published_df = warehouse.read(PUBLISHED_TABLE).select(
        *STATION_DAY_KEY, "is_forecast", actual_c
    )
    assert_matches_sql(published_df, tiny_data_dir, NIGHTLY_PUBLISHED_ROWS_SQL)
    daily_counts = reconcile_row_counts(warehouse).dropna().collect()
    assert all(
        row.raw_rows == row.detail_rows == row.detail_ids for row in daily_counts
    )
    archived_count = run_sql(
        tiny_data_dir, "SELECT count(input_date) AS n FROM raw_readings"
    )[0]["n"]
    assert (
        sum(row.raw_rows for row in daily_counts if row.input_date < date(2024, 3, 9))
        == archived_count
    )
