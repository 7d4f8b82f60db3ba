"""Loading readings into the raw table and the facts, repairing them, and restarting."""

import pytest
from pyspark.sql.functions import expr, lit

from gaugehouse.errors import DataQualityError, SchemaMismatchError, StageFailedError
from gaugehouse.operators.staging import SOURCE_COLUMN_NAMES
from gaugehouse.plans import facts, ingest, publish
from gaugehouse.plans.backfill import backfill, backfill_pages
from gaugehouse.plans.queries import daily_fact_job
from gaugehouse.plans.refresh import append_new_days, full_refresh
from tests.support import (
    assert_rows_equal,
    jan_timestamp,
    collect_multiset,
    create_directions_df,
    readings_to_csv,
    create_df,
    jan_date,
    make_reading,
    readings,
)

DETAIL = "warehouse.detail_fact"
DAILY = "warehouse.daily_fact"


def stop(*_):
    raise InterruptedError("stopped by the test")


def test_the_detail_fact_takes_only_strictly_newer_days(spark, warehouse):
    first = [make_reading(1), make_reading(2), make_reading(2), make_reading(None)]
    later = readings(
        spark, *first, make_reading(2, "13:00"), make_reading(None), make_reading(3)
    )
    widened = readings(spark, make_reading(4)).withColumn("snow_cm", lit("1"))
    facts.append_detail_fact(warehouse, readings(spark, *first))
    stored = collect_multiset(warehouse.read(DETAIL))

    assert facts.append_detail_fact(warehouse, later) == {jan_date(3)}
    assert facts.append_detail_fact(warehouse, later) == set()
    with pytest.raises(SchemaMismatchError, match="added snow_cm"):
        facts.append_detail_fact(warehouse, widened)

    assert [row[1] for row in collect_multiset(warehouse.read(DETAIL)) - stored] == [
        jan_date(3)
    ]
    assert warehouse.read(DETAIL).count() == 5


def test_a_fact_that_was_built_empty_still_loads(spark, warehouse):
    facts.append_detail_fact(warehouse, readings(spark))
    facts.append_detail_fact(
        warehouse, readings(spark, make_reading(1), make_reading(None))
    )
    assert_rows_equal(warehouse.read(DETAIL), "input_date", [(jan_date(1),)])


def test_null_codes_are_reported_for_the_whole_fact(spark, warehouse, caplog):
    facts.append_detail_fact(
        warehouse, readings(spark, make_reading(None, city=None), make_reading(1))
    )
    facts.append_detail_fact(warehouse, readings(spark, make_reading(2, city=None)))
    failed = warehouse.read("quality.null_codes").filter("NOT passed")
    assert_rows_equal(
        failed,
        "input_date column_name",
        [(None, "city_code"), (jan_date(2), "city_code")],
    )
    assert "2 rows with a null city_code" in caplog.text


def test_data_tests_fail_on_stale_readings_and_null_codes(spark, warehouse):
    ingest.catch_up(
        warehouse, readings(spark, make_reading(1)), create_directions_df(spark)
    )
    facts.run_data_tests(warehouse, now=jan_timestamp(3))
    facts.append_detail_fact(warehouse, readings(spark, make_reading(2, province=None)))
    with pytest.raises(DataQualityError, match="null province_code.*from 2024-01-01"):
        facts.run_data_tests(warehouse, now=jan_timestamp(5))


def test_stored_days_of_the_daily_fact_ignore_late_rows(spark, warehouse):
    def append(*rows, **options):
        return facts.append_daily_fact(
            warehouse, readings(spark, *rows), create_directions_df(spark), **options
        )

    rows = [
        make_reading(day, temperature_c=t)
        for day, t in [(1, "1"), (1, "9"), (2, "2"), (3, "3")]
    ]
    append(rows[0])
    stored = collect_multiset(warehouse.read(DAILY))
    assert append(*rows, through=jan_date(2)) == {jan_date(2)}
    assert append(*rows, through=jan_date(2)) == set()
    assert stored < collect_multiset(warehouse.read(DAILY))
    assert_rows_equal(
        warehouse.read(DAILY),
        "input_date temperature_c",
        [(jan_date(1), 1.0), (jan_date(2), 2.0)],
    )


@pytest.mark.parametrize(
    "change, message",
    [
        (
            lambda rows: rows.withColumnRenamed("temperature_c", "air_c"),
            "missing temperature_c",
        ),
        (lambda rows: rows.drop("humidity_pct"), "missing humidity_pct"),
        (
            lambda rows: rows.withColumn("temperature_c", lit(1.5)),
            "retyped temperature_c",
        ),
        (lambda rows: rows.withColumn("snow_cm", lit("1")), "added snow_cm"),
    ],
)
def test_changed_source_columns_leave_the_daily_fact_unchanged(
    spark, warehouse, change, message
):
    facts.append_daily_fact(
        warehouse, readings(spark, make_reading(1)), create_directions_df(spark)
    )
    with pytest.raises(SchemaMismatchError, match=message):
        facts.append_daily_fact(
            warehouse,
            change(readings(spark, make_reading(2))),
            create_directions_df(spark),
        )
    assert warehouse.table(DAILY).days() == {jan_date(1)}


def test_the_trial_run_notices_a_column_that_the_files_lack(spark, tmp_path):
    narrowed = readings(spark, make_reading()).drop("temperature_c")
    narrowed.write.parquet(f"{tmp_path}/raw_readings.parquet")
    create_directions_df(spark).write.parquet(f"{tmp_path}/directions.parquet")
    with pytest.raises(SchemaMismatchError, match="missing temperature_c"):
        daily_fact_job(spark, str(tmp_path))


def test_loads_may_come_under_the_column_names_of_the_source(spark, warehouse):
    loads = readings(spark, make_reading(temperature_c="2")).toDF(
        *SOURCE_COLUMN_NAMES, "LOADED_AT"
    )
    ingest.catch_up(warehouse, loads, create_directions_df(spark))
    assert_rows_equal(
        warehouse.read(DETAIL), "temperature_c loaded_at", [("2", jan_timestamp(2))]
    )
    assert_rows_equal(warehouse.read(DAILY), "temperature_c", [(2.0,)])


@pytest.fixture
def ingest_night(spark, warehouse):
    row = "<tr><td>00:10</td>" + "<td>1,5</td>" * 10 + "</tr>"
    fetched = [
        (
            day,
            f"?prec_no=01&block_no=0001&year=2024&month=1&day={day}",
            jan_timestamp(9),
            200,
            row * 2,
        )
        for day in (1, 2)
    ]
    pages = create_df(spark, fetched, "reading_pages")
    stations = readings(spark, make_reading())
    return lambda interval_end: ingest.ingest_pages(
        warehouse, pages, stations, interval_end
    )


def test_a_night_is_ingested_once_and_earlier_ones_are_skipped(warehouse, ingest_night):
    assert [
        ingest_night(end) for end in (jan_timestamp(3, 5), jan_date(3), jan_date(2))
    ] == [{jan_date(2)}, set(), set()]
    assert warehouse.landing.names() == ["Data_Weather-20240102.csv"]
    for table in ("raw.readings", DETAIL):
        assert_rows_equal(
            warehouse.read(table),
            "input_date temperature_c",
            [(jan_date(2), "1,5")] * 2,
        )


def test_a_night_without_pages_does_not_block_an_earlier_one(ingest_night):
    assert [ingest_night(end) for end in (jan_date(9), jan_date(2))] == [
        set(),
        {jan_date(1)},
    ]


def test_an_ingest_that_stopped_before_the_fact_is_finished(
    warehouse, ingest_night, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "update_detail_fact", stop)
        ingest_night(jan_date(2))
    assert ingest_night(jan_date(2)) == {jan_date(1)}
    assert warehouse.read("raw.readings").count() == warehouse.read(DETAIL).count() == 2


def test_catching_up_survives_the_failure_of_one_fact(spark, warehouse, monkeypatch):
    loads = readings(
        spark,
        make_reading(1),
        make_reading(1),
        make_reading(2),
        make_reading(1, loaded=4),
        make_reading(3),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StageFailedError, match="'facts'"
    ):
        patch.setattr(facts, "append_daily_fact", stop)
        ingest.catch_up(
            warehouse, loads, create_directions_df(spark), before=jan_timestamp(4)
        )
    for before in (jan_timestamp(4), None, None):
        ingest.catch_up(warehouse, loads, create_directions_df(spark), before)
    assert_rows_equal(
        facts.reconcile_row_counts(warehouse),
        "input_date raw_rows detail_rows detail_ids daily_rows",
        [
            (jan_date(1), 3, 2, 2, 1),
            (jan_date(2), 1, 1, 1, 1),
            (jan_date(3), 1, 1, 1, 1),
        ],
    )


def test_a_backfill_takes_the_last_sound_file_and_spares_other_days(spark, warehouse):
    def correction(value):
        return readings_to_csv(
            make_reading(2, temperature_c=value), make_reading(3, temperature_c=value)
        )

    faulty = [
        make_reading(day, city=city, temperature_c="0")
        for day in (1, 2, 3)
        for city in "ab"
    ]
    ingest.catch_up(warehouse, readings(spark, *faulty), create_directions_df(spark))
    deliveries = [
        (3, "f.csv", jan_timestamp(5), correction("1")),
        (1, "f.csv", jan_timestamp(6), correction("2")),
        (2, "f.csv", jan_timestamp(7), correction("3") + "cut,short"),
    ]
    tables = ("raw.readings", DETAIL, DAILY)
    spared = {
        name: collect_multiset(warehouse.table(name).read([jan_date(1), jan_date(3)]))
        for name in tables
    }

    for _ in range(2):
        files = create_df(spark, deliveries, "landed_files")
        assert backfill(
            warehouse, files, create_directions_df(spark), [jan_date(1), jan_date(2)]
        ) == {jan_date(2)}

    for name, value in zip(tables, ["2", "2", 2.0]):
        table = warehouse.table(name)
        assert collect_multiset(table.read([jan_date(1), jan_date(3)])) == spared[name]
        assert_rows_equal(
            table.read([jan_date(2)]), "city_code temperature_c", [("0001", value)]
        )


def test_a_backfill_ahead_of_the_facts_makes_them_skip_nothing(spark, warehouse):
    ingest.append_raw(warehouse, readings(spark, make_reading(1)))
    files = create_df(
        spark,
        [(1, "f.csv", jan_timestamp(5), readings_to_csv(make_reading(2)))],
        "landed_files",
    )
    backfill(warehouse, files, create_directions_df(spark), [jan_date(2)])
    for table in (DETAIL, DAILY):
        assert_rows_equal(
            warehouse.read(table), "input_date", [(jan_date(1),), (jan_date(2),)]
        )


def test_a_page_backfill_replaces_only_station_days_with_a_complete_page(
    spark, warehouse
):
    def page(page_id, city, cell, end="</HTML>"):
        row = "<tr><td>00:10</td>" + f"<td>{cell}</td>" * 10 + "</tr>" if cell else ""
        url = f"?prec_no=01&block_no={city}&year=2024&month=1&day=1"
        return page_id, url, jan_timestamp(50 + page_id), 200, row * 2 + end

    faulty = [
        make_reading(day, city=city, temperature_c="0")
        for day in (1, 40)
        for city in "abc"
    ]
    ingest.catch_up(
        warehouse,
        readings(spark, *faulty, make_reading(1, city=None)),
        create_directions_df(spark),
    )
    publish.merge_actuals(warehouse, warehouse.read(DAILY))
    fetched = [
        page(1, "a", "1"),
        page(2, "a", "2"),
        page(3, "a", "3", end=""),
        page(4, "a", None),
    ]
    pages = create_df(
        spark, [*fetched, page(5, "b", "5", end=""), page(6, "c", "6")], "reading_pages"
    )
    in_use = create_df(
        spark, [("01", "a"), ("01", "b")], "province_code string, city_code string"
    )
    expected = {"raw.readings": ["2"] * 2, DETAIL: ["2"] * 2, DAILY: [2.0]}
    expected["published.temperatures"] = [2.0]
    is_replaced = expr("input_date = '2024-01-01' AND city_code <=> 'a'")
    spared = {
        name: collect_multiset(warehouse.read(name).filter(~is_replaced))
        for name in expected
    }

    for _ in range(2):
        counted = backfill_pages(
            warehouse, pages, in_use, create_directions_df(spark), [jan_timestamp(2, 6)]
        )
        assert_rows_equal(counted, "city_code page_id", [("a", 2)])

    assert warehouse.landing.names() == ["Data_Weather-20240101.csv"]
    for name, values in expected.items():
        assert (
            collect_multiset(warehouse.read(name).filter(~is_replaced)) == spared[name]
        )
        assert_rows_equal(
            warehouse.read(name).filter(is_replaced), "temperature_c", zip(values)
        )
    assert max(collect_multiset(warehouse.read(DETAIL), "id").values()) == 1


def test_a_full_refresh_takes_a_new_column_and_late_rows(spark, warehouse):
    def store(*rows, **extra):
        renamed = readings(spark, *rows).withColumnRenamed(
            "temperature_c", "Air.Temp(°C)"
        )
        warehouse.table("raw.readings").rebuild(renamed.withColumns(extra))

    settings = create_directions_df(spark), {"air.temp(°c)": "temperature_c"}, 1
    first = [make_reading(1, temperature_c="1"), make_reading(2, temperature_c="2")]
    store(*first)
    full_refresh(warehouse, *settings)
    store(*first, make_reading(1, temperature_c="1.1"), make_reading(3), SNOW=lit(5))
    with pytest.raises(SchemaMismatchError, match="added snow"):
        append_new_days(warehouse, *settings)
    with pytest.raises(SchemaMismatchError, match="missing temperature_c"):
        full_refresh(warehouse, create_directions_df(spark), names={})
    assert warehouse.read(DETAIL).count() == warehouse.read(DAILY).count() == 2

    assert_rows_equal(
        full_refresh(warehouse, *settings),
        "input_date temperature_c detail_rows change_kind",
        [
            (jan_date(1), 1.1, 2, "changed"),
            (jan_date(2), 2.0, 1, "same"),
            (jan_date(3), None, 1, "added"),
        ],
    )
    assert append_new_days(warehouse, *settings) == set()
    assert_rows_equal(warehouse.read(DETAIL), "snow", [(5,)] * 4)


def test_the_latest_reading_wins_in_any_order_of_batches(spark, warehouse):
    newer = [
        make_reading(loaded=5, humidity_pct="9"),
        make_reading(loaded=5, temperature_c="--"),
    ]
    older = [
        make_reading(loaded=2, temperature_c="7"),
        make_reading(2, "bad"),
        make_reading(time=None),
    ]
    for batch in (newer, older, older):
        ingest.merge_latest_readings(warehouse, readings(spark, *batch))
    assert_rows_equal(
        warehouse.read("warehouse.latest_readings"),
        "obs_time temperature_c humidity_pct loaded_at",
        [
            ("12:00", "--", None, jan_timestamp(5)),
            ("bad", None, None, jan_timestamp(3)),
        ],
    )
    assert_rows_equal(warehouse.read("quarantine.readings"), "obs_time", [(None,)])
