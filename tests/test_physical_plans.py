"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from gaugehouse.forecast.queries import training_window
from gaugehouse.operators.ids import add_sequential_ids
from gaugehouse.operators.queries import daily_summary, typed_readings
from gaugehouse.plans.facts import append_detail_fact
from gaugehouse.plans.ingest import append_raw
from gaugehouse.reports.network import label_readings
from gaugehouse.reports.queries import warmest_and_coldest_stations
from gaugehouse.runtime import materialize
from gaugehouse.sources.dataset import read_input, read_text_input
from gaugehouse.sources.landed_files import records, filter_valid_files
from gaugehouse.sources.pages import filter_by_fetch_date, get_latest_pages
from gaugehouse.sources.queries import extract_readings
from tests.support import create_df, jan_date


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_parsing_and_casting_do_not_shuffle(
    spark, data_dir, plan_of, as_if_large, request
):
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    results = [
        extract_readings(spark, data_dir),
        records(filter_valid_files(read_text_input(spark, data_dir, "landed_files"))),
        typed_readings(spark, data_dir),
    ]
    assert [count_shuffles(plan_of(df)) for df in results] == [0, 0, 0]


def test_input_partitioned_by_station_does_not_create_small_files(
    spark, tiny_data_dir, warehouse
):
    df = read_input(spark, tiny_data_dir, "raw_readings").repartition(16, "city_code")
    written_dates = append_raw(warehouse, df) | append_detail_fact(warehouse, df)
    dated_df = df.dropna(subset="input_date")
    extracts = warehouse.landing.put_each(dated_df, col("input_date").cast("string"))
    table_dfs = [
        warehouse.read("raw.readings"),
        warehouse.read("warehouse.detail_fact"),
    ]
    for written_df in (
        *table_dfs,
        warehouse.landing.read_each(extracts, "input_date date"),
    ):
        assert len(written_df.inputFiles()) <= len(written_dates)


def test_reading_input_preserves_session_config(spark, data_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_text_input(session, data_dir, "reading_pages")
    assert session.conf.getAll == original_conf


def test_joining_means_and_winds_adds_no_shuffle(spark, data_dir, plan_of, as_if_large):
    assert count_shuffles(plan_of(daily_summary(spark, data_dir))) == 3


def test_training_window_filter_is_pushed_down_to_every_scan(spark, data_dir, plan_of):
    filters = re.findall("PushedFilters: .*", plan_of(training_window(spark, data_dir)))
    assert filters and all(
        "GreaterThanOrEqual(input_date,2024-02-28)" in scan for scan in filters
    )


def test_fetch_date_filter_is_pushed_down_to_page_scans(spark, data_dir, plan_of):
    pages_df = read_input(spark, data_dir, "reading_pages")
    stations_df = read_input(spark, data_dir, "raw_cities")
    for filtered_df in (
        filter_by_fetch_date(pages_df, jan_date(70)),
        get_latest_pages(pages_df, stations_df, jan_date(69)),
    ):
        scans = re.findall(
            "PushedFilters: (.*)\nReadSchema: .*html", plan_of(filtered_df)
        )
        assert scans and all(
            "GreaterThanOrEqual(fetched_at,2024-03-10" in scan for scan in scans
        )


def test_rankings_prune_columns_and_limit_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(warmest_and_coldest_stations(spark, data_dir))
    assert "humidity_pct" not in plan and "row_number(), 10, Partial" in plan


def test_label_readings_uses_skew_join_for_hot_key(spark, plan_of, as_if_large):
    skewed_key = when(col("id") % 4 > 0, "hot").otherwise(col("id").cast("string"))
    readings_df = spark.range(100_000, numPartitions=8).withColumns(
        {
            "input_date": lit(jan_date(1)),
            "province_code": lit("01"),
            "city_code": skewed_key,
        }
    )
    stations_df = create_df(
        spark, [(jan_date(1), "hot", "name", "01", "url")], "raw_cities"
    )
    labelled_df = label_readings(
        readings_df, stations_df, create_df(spark, [], "raw_provinces")
    )
    assert len(labelled_df.collect()) == 100_000
    assert "skew=true" in plan_of(labelled_df)


def test_duplicate_rows_get_sequential_ids_across_multiple_tasks(spark, as_if_large):
    duplicates_df = materialize(
        spark.range(80_000, numPartitions=8).select(lit("same").alias("code"))
    )
    with_ids_df = add_sequential_ids(duplicates_df.repartition(8), ["code"])
    assert len(with_ids_df.inputFiles()) >= 4
    assert tuple(with_ids_df.agg(count_distinct("id"), F.max("id")).first()) == (
        80_000,
        80_000,
    )
