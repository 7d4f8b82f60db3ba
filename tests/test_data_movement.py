"""Tests for the jobs' shuffle volume, sorting and data size per task. All readings are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import date_format, explode, expr, lit

from gaugehouse.errors import SchemaMismatchError
from gaugehouse.operators.ids import add_sequential_ids
from gaugehouse.operators.merge import union_by_name
from gaugehouse.operators.repeats import split_duplicates
from gaugehouse.partitions import (
    MAX_OPEN_FILES,
    repartition_by_keys,
    needs_repartition,
    unsorted_writes,
)
from gaugehouse.plans import facts, ingest, queries
from gaugehouse.plans.backfill import backfill, backfill_pages
from gaugehouse.plans.refresh import full_refresh
from gaugehouse.quality.checks import check_day_completeness
from gaugehouse.reports import climate
from gaugehouse.runtime import materialize
from gaugehouse.schemas import CELL_COLUMNS, READING_KEY
from gaugehouse.streaming.ingest import drop_copies
from tests.support import (
    create_arrow_table,
    jan_timestamp,
    collect_multiset,
    create_directions_df,
    readings_to_csv,
    create_df,
    jan_date,
    make_reading,
    readings,
)
from tests.work import StageMetrics

ROW_COUNT = 4 * 100 * 144


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Return four full days of readings for 100 stations, in one file with no duplicates."""
    path = str(tmp_path_factory.mktemp("archive"))
    spark.range(ROW_COUNT, numPartitions=1).selectExpr(
        "date_add(date'2024-01-01', int(id div 14400)) AS input_date",
        "'01' AS province_code",
        "string(id div 144 % 100) AS city_code",
        "printf('%02d:%d0', (id % 144 + 1) div 6, (id % 144 + 1) % 6) AS obs_time",
        *(f"string(id % 7) AS {column}" for column in CELL_COLUMNS),
        "cast(date_add(input_date, 1) AS timestamp_ntz) AS loaded_at",
    ).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def test_stream_deduplication_shuffles_only_duplicate_keys(
    spark, warehouse, archive, tmp_path
):
    source_path = str(tmp_path / "source")
    initial_df = archive.filter("input_date < '2024-01-04'")
    duplicates_df = archive.filter("city_code = '7' AND obs_time = '12:00'")
    malformed_df = readings(
        spark, *[make_reading(None, None, None), make_reading(1, "7:5")] * 2
    )
    corrected_df = duplicates_df.withColumn("temperature_c", lit("9"))
    batches = [
        union_by_name([initial_df, malformed_df]),
        union_by_name([duplicates_df, duplicates_df, corrected_df, malformed_df]),
    ]
    with StageMetrics(spark) as metrics:
        for batch_df in batches:
            batch_df.coalesce(1).write.mode("append").parquet(source_path)
            stream_df = spark.readStream.schema(archive.schema).parquet(source_path)
            drop_copies(warehouse, stream_df).awaitTermination()
    assert metrics.shuffled_rows < ROW_COUNT / 10
    expected_df = union_by_name(batches).drop("loaded_at").distinct()
    assert collect_multiset(
        warehouse.read("stream.distinct_readings")
    ) == collect_multiset(expected_df)


def test_saturated_filter_preserves_rows_and_detects_all_duplicates(
    archive, monkeypatch
):
    monkeypatch.setattr("gaugehouse.operators.repeats.FILTER_WORDS", 1)
    unique_df, candidates_df = split_duplicates(
        archive.union(archive.filter("city_code = '7'"))
    )
    assert unique_df.count() + candidates_df.count() == ROW_COUNT + 4 * 144
    assert unique_df.filter("city_code = '7'").isEmpty()


def test_skips_repartition_when_group_exceeds_task_row_limit(archive, monkeypatch):
    monkeypatch.setattr("gaugehouse.partitions.ROWS_PER_TASK", 1000)
    assert repartition_by_keys(archive, ["province_code"]) is archive
    assert (
        repartition_by_keys(archive, ["city_code"]).rdd.getNumPartitions()
        >= ROW_COUNT / 1000
    )


def test_unsorted_writes_restores_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with unsorted_writes(session):
        with unsorted_writes(session):
            pass
        assert int(session.conf.get(config_key)) > 1
    assert session.conf.get(config_key, None) is None
    session.conf.set(config_key, "3")
    with unsorted_writes(session):
        assert session.conf.get(config_key) == "3"
    assert session.conf.get(config_key) == "3"


def test_readings_upsert_shuffles_only_conflicting_keys(spark, warehouse, archive):
    updates = {
        "temperature_c": lit("-9"),
        "loaded_at": expr("loaded_at + INTERVAL 1 DAY"),
    }
    with StageMetrics(spark) as metrics:
        for batch_df in (
            archive,
            archive.filter("city_code = '7'").withColumns(updates),
        ):
            ingest.merge_latest_readings(warehouse, batch_df)
    assert metrics.shuffled_rows < ROW_COUNT / 5
    latest_df = warehouse.read("warehouse.latest_readings")
    assert (latest_df.count(), latest_df.filter("temperature_c = '-9'").count()) == (
        ROW_COUNT,
        4 * 144,
    )


def test_full_refresh_copies_readings_without_shuffle(spark, warehouse, archive):
    with StageMetrics(spark) as metrics:
        warehouse.table("raw.readings").rebuild(archive)
        changes_df = full_refresh(warehouse, create_directions_df(spark))
    assert metrics.shuffled_rows < ROW_COUNT / 4
    assert collect_multiset(changes_df, "detail_rows") == {(144,): 400}


def test_rebuild_repartitions_unclustered_input_by_date(warehouse, archive):
    raw_table = warehouse.table("raw.readings")
    raw_table.rebuild(archive.repartition(8))
    assert (len(raw_table.read().inputFiles()), raw_table.read().count()) == (
        4,
        ROW_COUNT,
    )


def test_pending_loads_append_to_detail_fact_without_shuffle_or_sort(
    spark, warehouse, archive
):
    with StageMetrics(spark) as metrics:
        ingest.append_pending_loads(warehouse, archive)
        facts.update_detail_fact(warehouse)
    assert (
        metrics.shuffled_rows < ROW_COUNT / 100
        and metrics.memory_of_writes(ROW_COUNT) == 0
    )
    assert warehouse.read("warehouse.detail_fact").count() == ROW_COUNT


def test_distinct_id_count_is_exact_without_shuffling_every_id(
    spark, warehouse, archive
):
    fact_table = warehouse.table("warehouse.detail_fact")
    fact_table.append(archive)
    id_column = explode(lit([-1, -1, -65, 63, 64, 64]).cast("array<bigint>")).alias(
        "id"
    )
    fact_table.append(readings(spark, make_reading(None)).select(id_column, "*"))
    with StageMetrics(spark) as metrics:
        counts = collect_multiset(
            facts.reconcile_row_counts(warehouse).select("detail_rows", "detail_ids")
        )
    assert counts == {(14400, 14400): 4, (6, 4): 1}
    assert metrics.shuffled_rows < ROW_COUNT / 20


def test_daily_extremes_shuffle_each_reading_once(spark, archive):
    with StageMetrics(spark) as metrics:
        extremes = collect_multiset(
            climate.compute_daily_extremes_and_totals(archive).select("low_c", "high_c")
        )
    assert extremes == {(0.0, 6.0): 400}
    assert metrics.shuffled_rows < ROW_COUNT * 1.02


def test_sequential_id_range_partitions_scale_with_row_count(archive, monkeypatch):
    monkeypatch.setattr("gaugehouse.partitions.ROWS_PER_TASK", ROW_COUNT // 40)
    numbered_df = add_sequential_ids(archive.select(READING_KEY), READING_KEY)
    assert len(numbered_df.inputFiles()) >= 40
    ids = numbered_df.orderBy(READING_KEY).toArrow()["id"].to_pylist()
    assert ids == list(range(1, ROW_COUNT + 1))


def test_extracts_are_written_without_shuffle_or_sort(spark, warehouse, archive):
    filename_column = date_format("input_date", "yyyyMMdd'.csv'")
    readings_df = archive.drop("loaded_at")
    with StageMetrics(spark) as metrics:
        filenames = warehouse.landing.put_each(readings_df, filename_column)
    assert (
        metrics.shuffled_rows < ROW_COUNT / 100
        and metrics.memory_of_writes(ROW_COUNT) == 0
    )
    landed_df = warehouse.landing.read_each(filenames, readings_df.schema.toDDL())
    assert len(filenames) == 4 and collect_multiset(
        landed_df.drop("extract_name")
    ) == collect_multiset(readings_df)


def test_appends_archive_to_detail_fact_without_shuffle(spark, warehouse, archive):
    with StageMetrics(spark) as metrics:
        facts.append_detail_fact(warehouse, archive)
    assert metrics.shuffled_rows < ROW_COUNT / 100
    assert collect_multiset(
        warehouse.read("warehouse.detail_fact").drop("id")
    ) == collect_multiset(archive)


def test_two_day_backfill_shuffles_only_for_raw_table_write(spark, warehouse, archive):
    ingest.catch_up(warehouse, archive, create_directions_df(spark))
    csv_text = readings_to_csv(*[make_reading(1), make_reading(2)] * 5000)
    files_df = create_df(
        spark, [(1, "f.csv", jan_timestamp(9), csv_text)], "landed_files"
    )
    with StageMetrics(spark) as metrics:
        backfill(
            warehouse, files_df, create_directions_df(spark), [jan_date(1), jan_date(2)]
        )
    assert metrics.shuffled_rows < 11_000
    assert warehouse.read("warehouse.detail_fact").count() == ROW_COUNT / 2 + 10_000


def test_page_backfill_does_not_shuffle_unaffected_stations(spark, warehouse, archive):
    ingest.catch_up(warehouse, archive, create_directions_df(spark))
    url = "https://obs.example.org/stats/tenmin?prec_no=01&block_no=7&year=2024&month=1&day="
    html = f"<html><tr><td>12:00</td>{'<td>1</td>' * 10}</tr></html>"
    pages_df = create_df(
        spark,
        [(n, f"{url}{n}", jan_timestamp(9), 200, html) for n in (1, 2)],
        "reading_pages",
    )
    stations_df = create_df(
        spark, [("01", "7")], "province_code string, city_code string"
    )
    with StageMetrics(spark) as metrics:
        backfill_pages(
            warehouse,
            pages_df,
            stations_df,
            create_directions_df(spark),
            [jan_date(2), jan_date(3)],
        )
    assert metrics.shuffled_rows < ROW_COUNT / 100
    assert warehouse.read("warehouse.detail_fact").count() == ROW_COUNT - 2 * 143


def test_rain_peaks_shuffle_each_reading_once(spark, archive):
    constant_rain_df = archive.withColumn("precipitation_mm", lit("0.5"))
    with StageMetrics(spark) as metrics:
        peaks = collect_multiset(
            climate.find_rolling_rain_peaks(constant_rain_df).select(
                "window_hours", "rain_mm"
            )
        )
    assert peaks == {(1, 3.0): 100, (3, 9.0): 100, (24, 72.0): 100}
    assert metrics.shuffled_rows < ROW_COUNT * 1.02


def test_appends_archive_to_raw_table_without_shuffle(spark, warehouse, archive):
    with StageMetrics(spark) as metrics:
        ingest.append_raw(warehouse, archive)
    assert metrics.shuffled_rows < ROW_COUNT / 100
    assert collect_multiset(facts.read_raw_readings(warehouse)) == collect_multiset(
        archive
    )


def test_completeness_check_shuffles_each_reading_once(spark, archive):
    with StageMetrics(spark) as metrics:
        slot_counts = collect_multiset(
            check_day_completeness(archive).select("filled_slots", "conflicting_slots")
        )
    assert slot_counts == {(144, 0): 400}
    assert metrics.shuffled_rows < ROW_COUNT * 1.02


def test_interleaved_dates_get_unique_ids_without_sort(spark, warehouse, archive):
    interleaved_df = materialize(
        archive.coalesce(1).sortWithinPartitions("obs_time", "city_code")
    )
    with StageMetrics(spark) as metrics:
        facts.append_detail_fact(
            warehouse, interleaved_df.filter("input_date < '2024-01-03'")
        )
        facts.append_detail_fact(warehouse, interleaved_df)
    assert metrics.memory_of_writes(ROW_COUNT / 2) == 0
    fact_df = warehouse.read("warehouse.detail_fact")
    assert fact_df.count() == fact_df.select("id").distinct().count() == ROW_COUNT


def test_ingest_shuffles_unclustered_archive_only_once(spark, archive, tmp_path):
    archive.repartition(8, "city_code").write.parquet(
        str(tmp_path / "raw_readings.parquet")
    )
    for name in ("raw_cities", "reading_pages"):
        pq.write_table(create_arrow_table([], name), tmp_path / f"{name}.parquet")
    with StageMetrics(spark) as metrics:
        assert queries.readings_ingest_job(spark, str(tmp_path)).isEmpty()
    assert ROW_COUNT <= metrics.shuffled_rows < ROW_COUNT * 1.02


def test_load_archive_writes_all_rows_to_raw_and_fact_tables(spark, warehouse, archive):
    malformed_df = readings(
        spark, *[make_reading(None, None, None), make_reading(1, "7:5")] * 2
    )
    unclustered_df = materialize(
        union_by_name([archive, malformed_df]).repartition(8, "city_code")
    )
    ingest.load_archive(warehouse, unclustered_df)
    fact_df = warehouse.read("warehouse.detail_fact")
    assert (
        collect_multiset(facts.read_raw_readings(warehouse))
        == collect_multiset(fact_df.drop("id"))
        == collect_multiset(unclustered_df)
    )
    assert (len(fact_df.inputFiles()), fact_df.select("id").distinct().count()) == (
        5,
        ROW_COUNT + 4,
    )


def test_raw_table_includes_archived_dates_skipped_by_fact_table(spark, warehouse):
    facts.append_detail_fact(warehouse, readings(spark, make_reading(2)))
    archive_df = readings(spark, make_reading(1), make_reading(3))
    ingest.load_archive(warehouse, archive_df)
    assert collect_multiset(facts.read_raw_readings(warehouse)) == collect_multiset(
        archive_df
    )
    assert warehouse.table("warehouse.detail_fact").days() == {jan_date(2), jan_date(3)}


def test_load_archive_rejects_column_not_in_fact_schema(spark, warehouse):
    extra_column_df = readings(spark, make_reading(1)).withColumn(
        "file_id", lit(1).cast("long")
    )
    with pytest.raises(SchemaMismatchError, match="added file_id"):
        ingest.load_archive(warehouse, extra_column_df)
    assert not warehouse.table("warehouse.detail_fact").exists()


def distribute_over_days(archive_df, num_days):
    """Coalesce the readings into one partition and spread them across ``num_days`` dates."""
    date_column = expr(f"date_add(date'2024-01-01', int(city_code) % {num_days})")
    return archive_df.coalesce(1).withColumn("input_date", date_column)


def test_archive_with_many_dates_stays_below_open_file_limit_per_task(
    warehouse, archive, as_if_large, monkeypatch
):
    monkeypatch.setattr("gaugehouse.partitions.ROWS_PER_TASK", ROW_COUNT // 4)
    many_dates_df = distribute_over_days(archive, 100)
    facts.append_detail_fact(warehouse, many_dates_df)
    fact_df = warehouse.read("warehouse.detail_fact")
    files_by_task = Counter(
        path.rpartition("/part-")[2][:5] for path in fact_df.inputFiles()
    )
    assert max(files_by_task.values()) < MAX_OPEN_FILES
    assert collect_multiset(fact_df.drop("id")) == collect_multiset(many_dates_df)
    assert fact_df.select("id").distinct().count() == ROW_COUNT


@pytest.mark.parametrize(
    ("days", "rows_per_task", "gathered"),
    [
        (MAX_OPEN_FILES, ROW_COUNT - 1, True),
        (MAX_OPEN_FILES - 1, ROW_COUNT - 1, False),
        (MAX_OPEN_FILES, ROW_COUNT, False),
    ],
)
def test_needs_repartition_only_to_avoid_large_sort(
    archive, monkeypatch, days, rows_per_task, gathered
):
    monkeypatch.setattr("gaugehouse.partitions.ROWS_PER_TASK", rows_per_task)
    assert (
        needs_repartition(distribute_over_days(archive, days), "input_date") is gathered
    )
