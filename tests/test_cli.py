"""Tests for the CLI, invoked step by step as a scheduler would."""

import pytest

from gaugehouse.cli import main
from tests.support import collect_multiset, readings_to_csv, jan_date, make_reading


def test_individual_commands_run_nightly_pipeline_end_to_end(
    spark, tiny_data_dir, warehouse, tmp_path
):
    store_args = ["--store", warehouse.location]
    data_args = ["--data", tiny_data_dir]
    (tmp_path / "fix.csv").write_text(
        readings_to_csv(make_reading(65, temperature_c="3.5"))
    )
    unmatched_cities_sql = "SELECT city_code FROM warehouse_daily_fact ANTI JOIN dim_city USING (city_code)"
    commands = [
        ["provinces", "--until", "2024-03-09", *data_args],
        ["stations", "--until", "2024-03-09", *data_args],
        ["catch-up", *data_args],
        ["readings", "--interval-end", "2024-03-10", *data_args],
        ["daily-fact", *data_args],
        ["backfill", "2024-03-05", "--csv-dir", str(tmp_path), *data_args],
        ["forecast", "--as-of", "2024-03-09"],
        [
            "sql",
            unmatched_cities_sql,
            "--output",
            str(tmp_path / "unlisted"),
            *data_args,
        ],
    ]
    assert [main([*command, *store_args]) for command in commands] == [0] * len(
        commands
    )

    published_table = warehouse.table("published.temperatures")
    assert published_table.days() == {jan_date(day) for day in range(60, 73)}
    assert collect_multiset(
        published_table.read([jan_date(65)]), "city_code", "temperature_c"
    ) == {("0001", 3.5): 1}
    assert (
        collect_multiset(spark.read.parquet(str(tmp_path / "unlisted")))["0001",] == 1
    )


def test_nightly_run_without_pages_fails_and_preserves_published_data(
    spark, tiny_data_dir, warehouse, caplog
):
    def run_nightly(interval_end):
        options = [
            "--store",
            warehouse.location,
            "--data",
            tiny_data_dir,
            "--excluded",
            "N/A",
        ]
        return main(["night", "--interval-end", interval_end, *options])

    def list_table_files():
        layers = {"raw": "readings", "warehouse": "detail_fact daily_fact"}
        layers["published"] = "predictions temperatures"
        tables = [
            f"{layer}.{name}"
            for layer, names in layers.items()
            for name in names.split()
        ]
        return [sorted(warehouse.read(table).inputFiles()) for table in tables]

    assert run_nightly("2024-03-10") == 0
    files_before = list_table_files()
    assert run_nightly("2024-03-11") == 1 and "stage 'readings' failed" in caplog.text
    assert all(files_before) and list_table_files() == files_before
    run_outcomes = collect_multiset(
        warehouse.read("quality.night_verdicts"), "outcome", "failed_stage", "freshness"
    )
    assert run_outcomes == {
        ("loaded", None, "pass"): 1,
        ("failed", "readings", "warn"): 1,
    }
    city_codes = collect_multiset(
        warehouse.read("warehouse.station_history"), "city_code"
    )
    assert ("00",) in city_codes and ("N/A",) not in city_codes


def test_failed_check_returns_nonzero_exit_code(spark, warehouse, caplog):
    assert main(["check", "--store", warehouse.location]) == 1
    assert "newest readings" in caplog.text


def test_query_writes_result_to_output_path(spark, tiny_data_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "not_null_check",
                "--data",
                tiny_data_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 2


def test_unknown_query_is_rejected_before_spark_starts():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])
