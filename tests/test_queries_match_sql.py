"""Compare every SQL-expressible query with its DuckDB reference query over the full tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugehouse.forecast import queries as forecasts
from gaugehouse.forecast import sql as forecast_sql
from gaugehouse.operators import queries as operators
from gaugehouse.operators import sql as operator_sql
from gaugehouse.plans import queries as jobs
from gaugehouse.plans import sql as job_sql
from gaugehouse.quality import queries as quality
from gaugehouse.quality import sql as quality_sql
from gaugehouse.reports import queries as reports
from gaugehouse.reports import sql as report_sql
from gaugehouse.runtime import materialize
from gaugehouse.sources import queries as sources
from gaugehouse.sources import sql as source_sql
from gaugehouse.streaming import queries as streams
from gaugehouse.streaming import sql as stream_sql
from tests.support import assert_matches_sql

FULLY_SPECIFIED_CASES = [
    (jobs.night_verdict_job, job_sql.NIGHT_VERDICTS_SQL),
    (jobs.page_backfill_job, job_sql.PAGE_BACKFILL_SQL),
    (jobs.station_history_rebuild, job_sql.REBUILT_STATION_HISTORY_SQL),
    (jobs.landed_files_load_job, job_sql.LOADED_FILES_SQL),
    (jobs.schema_guard, job_sql.HEADER_CHANGES_SQL),
    (jobs.latest_readings_upsert, job_sql.LATEST_READINGS_SQL),
    (jobs.backfill_job, job_sql.BACKFILLED_DAYS_SQL),
    (jobs.ingest_restart_job, job_sql.ROWS_BY_DAY_SQL),
    (jobs.merge_predictions, job_sql.MERGED_FORECASTS_SQL),
    (jobs.merge_actuals, job_sql.MERGED_ACTUALS_SQL),
    (sources.table_scan, source_sql.RAW_READINGS_SQL),
    (sources.request_manifest, source_sql.REQUEST_MANIFEST_SQL),
    (sources.refetch_list, source_sql.REFETCH_LIST_SQL),
    (sources.extract_station_links, source_sql.STATION_LINKS_SQL),
    (sources.extract_current_stations, source_sql.CURRENT_STATION_LINKS_SQL),
    (sources.extract_readings, source_sql.PAGE_READINGS_SQL),
    (sources.dated_csv_export, source_sql.EXPORTED_READINGS_SQL),
    (sources.landed_file_audit, source_sql.FILE_AUDIT_SQL),
    (operators.numeric_readings, operator_sql.NUMERIC_READINGS_SQL),
    (operators.english_directions, operator_sql.ENGLISH_DIRECTIONS_SQL),
    (operators.typed_readings, operator_sql.TYPED_READINGS_SQL),
    (operators.daily_summary, operator_sql.DAILY_SUMMARY_SQL),
    (operators.daily_means, operator_sql.DAILY_MEANS_SQL),
    (operators.direction_counts, operator_sql.DIRECTION_COUNTS_SQL),
    (operators.dominant_labels, operator_sql.DOMINANT_LABELS_SQL),
    (operators.station_label_ranks, operator_sql.STATION_LABEL_RANKS_SQL),
    (operators.daily_wind, operator_sql.DAILY_WIND_SQL),
    (operators.surrogate_ids, operator_sql.SURROGATE_IDS_SQL),
    (operators.load_guard, operator_sql.LOAD_DECISIONS_SQL),
    (operators.load_marks, operator_sql.LOAD_MARKS_SQL),
    (operators.load_labels, operator_sql.LOAD_LABELS_SQL),
    (operators.real_station_rows, operator_sql.REAL_STATION_ROWS_SQL),
    (operators.clean_station_lists, operator_sql.CLEAN_STATION_LISTS_SQL),
    (operators.station_dimension, operator_sql.STATION_DIMENSION_SQL),
    (operators.current_stations, operator_sql.CURRENT_STATIONS_SQL),
    (operators.delisted_stations, operator_sql.DELISTED_STATIONS_SQL),
    (quality.not_null_check, quality_sql.NULL_CODES_SQL),
    (quality.source_freshness, quality_sql.FRESHNESS_SQL),
    (quality.cell_quality_profile, quality_sql.CELL_PROFILE_SQL),
    (quality.day_completeness, quality_sql.DAY_COMPLETENESS_SQL),
    (quality.late_rows_report, quality_sql.LATE_ROWS_SQL),
    (quality.daily_fact_drift, quality_sql.DAILY_FACT_DRIFT_SQL),
    (quality.reading_outages, quality_sql.OUTAGES_SQL),
    (quality.stuck_sensor_runs, quality_sql.STUCK_RUNS_SQL),
    (quality.temperature_spikes, quality_sql.SPIKES_SQL),
    (quality.temperature_gap_fill, quality_sql.GAP_FILL_SQL),
    (quality.province_outliers, quality_sql.PROVINCE_OUTLIERS_SQL),
    (reports.daily_extremes_and_totals, report_sql.EXTREMES_AND_TOTALS_SQL),
    (reports.province_rollup, report_sql.PROVINCE_ROLLUP_SQL),
    (reports.province_percentiles, report_sql.PROVINCE_PERCENTILES_SQL),
    (reports.warmest_and_coldest_stations, report_sql.WARMEST_AND_COLDEST_SQL),
    (reports.rolling_rain_peaks, report_sql.RAIN_PEAKS_SQL),
    (reports.frost_spells, report_sql.FROST_SPELLS_SQL),
    (reports.wind_direction_ranks, report_sql.DIRECTION_RANKS_SQL),
    (reports.counts_by_compass_point, report_sql.COUNTS_BY_COMPASS_POINT_SQL),
    (reports.wind_rose, report_sql.WIND_ROSE_SQL),
    (reports.vector_mean_wind, report_sql.VECTOR_MEAN_WIND_SQL),
    (reports.station_directory, report_sql.STATION_DIRECTORY_SQL),
    (reports.station_change_log, report_sql.CHANGE_LOG_SQL),
    (reports.station_key_conflicts, report_sql.KEY_CONFLICTS_SQL),
    (reports.readings_as_of_station, report_sql.LABELLED_READINGS_SQL),
    (reports.network_coverage, report_sql.NETWORK_COVERAGE_SQL),
    (reports.station_lineage, report_sql.LINEAGE_SQL),
    (reports.station_outlook, report_sql.OUTLOOK_SQL),
    (forecasts.training_window, forecast_sql.TRAINING_WINDOW_SQL),
    (forecasts.forecast_features, forecast_sql.FEATURES_SQL),
    (forecasts.smoothing_baseline, forecast_sql.SMOOTHING_SQL),
    (forecasts.forecast_revisions, forecast_sql.REVISIONS_SQL),
    (forecasts.forecast_accuracy, forecast_sql.ACCURACY_SQL),
    (streams.stream_landed_files, stream_sql.LANDED_STATION_DAYS_SQL),
    (streams.stream_dedup_readings, stream_sql.DISTINCT_READINGS_SQL),
    (streams.stream_daily_fact, stream_sql.COUNTED_DAILY_FACT_SQL),
    (streams.stream_hourly_province, stream_sql.HOURLY_PROVINCE_SQL),
    (streams.stream_current_conditions, stream_sql.CURRENT_CONDITIONS_SQL),
    (streams.stream_rain_events, stream_sql.RAIN_EVENTS_SQL),
    (streams.stream_station_history, stream_sql.STATION_HISTORY_SQL),
    (streams.stream_product_merge, stream_sql.TEMPERATURES_SQL),
]

GENERATED_ID_CASES = [
    (jobs.province_refresh_job, job_sql.PROVINCE_HISTORY_ROWS_SQL),
    (jobs.station_refresh_job, job_sql.STATION_HISTORY_ROWS_SQL),
    (jobs.readings_ingest_job, job_sql.INGESTED_ROWS_SQL),
    (jobs.detail_fact_job, job_sql.DETAIL_FACT_ROWS_SQL),
    (jobs.daily_fact_job, job_sql.DAILY_FACT_ROWS_SQL),
]

FORECAST_CASES = [
    (jobs.forecast_publish_job, job_sql.PUBLISHED_ROWS_SQL),
    (jobs.nightly_chain_job, job_sql.NIGHTLY_PUBLISHED_ROWS_SQL),
]


def parametrize_queries(cases):
    test_ids = [query.__name__ for query, _ in cases]
    return pytest.mark.parametrize("query, statement", cases, ids=test_ids)


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Run the selected queries concurrently, since a single small job cannot saturate the cores."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        queries = (item.callspec.params["query"] for item in selected_tests)
        yield {
            query: pool.submit(lambda q: materialize(q(spark, data_dir)), query)
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, query):
    return running[query].result()


@parametrize_queries(FULLY_SPECIFIED_CASES)
def test_rows_match(result, data_dir, statement):
    assert_matches_sql(result, data_dir, statement)


@parametrize_queries(GENERATED_ID_CASES)
def test_rows_match_and_ids_are_unique(result, data_dir, statement):
    assert_matches_sql(result, data_dir, statement, free_columns=["id"])
    assert result.select("id").dropna().distinct().count() == result.count()


@parametrize_queries(FORECAST_CASES)
def test_actuals_match_and_forecasts_are_within_observed_range(
    result, data_dir, statement
):
    assert_matches_sql(result, data_dir, statement, free_columns=["temperature_c"])
    rows = result.collect()
    actuals = [row.actual_c for row in rows if not row.is_forecast]
    assert actuals == [row.temperature_c for row in rows if not row.is_forecast]
    min_actual = min(actuals)
    max_actual = max(actuals)
    assert all(min_actual <= row.temperature_c <= max_actual for row in rows)
