"""Test that streams produce the same tables regardless of input order, batching and restarts."""

from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gaugehouse.cli import STREAMS, Commands
from gaugehouse.errors import OutOfOrderRunError
from gaugehouse.functions.sql import STATION_HISTORY
from gaugehouse.plans.sql import LOADED_FILES_SQL
from gaugehouse.sources.table import Table
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming import rain as rain_stream
from gaugehouse.streaming import sql
from gaugehouse.streaming.batches import MicroBatch
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    jan_timestamp,
    readings_to_csv,
    jan_date,
    make_reading,
    make_reading_at,
    run_sql,
)

SINK_TABLES = {
    "landed-files": ("raw.readings", LOADED_FILES_SQL),
    "distinct-readings": ("stream.distinct_readings", sql.DISTINCT_READINGS_SQL),
    "daily-fact": ("stream.daily_fact", sql.COUNTED_DAILY_FACT_SQL),
    "hourly-province": ("stream.hourly_province", sql.HOURLY_PROVINCE_SQL),
    "current-conditions": ("stream.current_conditions", sql.CURRENT_CONDITIONS_SQL),
    "rain-events": ("stream.rain_events", sql.RAIN_EVENTS_SQL),
    "station-history": ("stream.station_history", STATION_HISTORY),
    "temperatures": ("stream.temperatures", sql.TEMPERATURES_SQL),
}


@pytest.fixture
def deliver(tmp_path):
    """Return a function that appends rows to an input table as a new Parquet file."""
    file_ids = count()

    def write_input_file(table_name, rows):
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(rows, table_dir / f"{next(file_ids)}.parquet")

    return write_input_file


@pytest.fixture
def drain(spark, warehouse, tmp_path):
    """Return a function that starts or resumes a stream and processes all available input."""
    return lambda name: Commands(spark, str(tmp_path), warehouse.location).stream(
        name, every=None
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_out_of_order_input_and_post_commit_crash(
    name, tiny_data_dir, warehouse, deliver, drain, monkeypatch
):
    _, source_tables, lookup_tables = STREAMS[name]
    original_commit = Table._commit

    def deliver_batch(batch_index):
        for table in source_tables:
            rows = pq.read_table(f"{tiny_data_dir}/{table}.parquet")
            deliver(
                table,
                rows.take(
                    np.random.default_rng(1).permutation(len(rows))[batch_index::3]
                ),
            )

    def commit_and_crash(*args):
        original_commit(*args)
        raise InterruptedError("stopped by the test")

    for lookup_table in lookup_tables:
        deliver(lookup_table, pq.read_table(f"{tiny_data_dir}/{lookup_table}.parquet"))
    deliver_batch(0)
    drain(name)
    deliver_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(Table, "_commit", commit_and_crash)
        drain(name)
    deliver_batch(2)
    drain(name)

    sink_table, query = SINK_TABLES[name]
    columns = list(run_sql(tiny_data_dir, query)[0])
    assert_matches_sql(warehouse.read(sink_table).select(columns), tiny_data_dir, query)


def test_micro_batch_is_idempotent_and_detects_lost_checkpoint(spark, warehouse):
    table = warehouse.table("stream.numbers")

    def apply_batch(batch_id):
        batch = MicroBatch("numbers", "checkpoint", batch_id, spark.range(1))
        batch.once(table, lambda progress: table.append(batch.rows, progress))

    for batch_id in (0, 1, 1):
        apply_batch(batch_id)
    with pytest.raises(OutOfOrderRunError):
        apply_batch(0)
    assert table.read().count() == 2


def test_rejects_new_checkpoint_after_first_batch(
    warehouse, deliver, drain, monkeypatch
):
    def ingest_file(file_id):
        file_row = (
            file_id,
            f"{file_id}.csv",
            jan_timestamp(9),
            readings_to_csv(make_reading(file_id)),
        )
        deliver("landed_files", create_arrow_table([file_row], "landed_files"))
        drain("landed-files")

    def get_path_with_new_checkpoint_dir(self, *parts):
        return "/".join(
            [self.location, *(part.replace("checkpoints", "fresh") for part in parts)]
        )

    ingest_file(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="it lost"
    ):
        patch.setattr(Warehouse, "path", get_path_with_new_checkpoint_dir)
        ingest_file(2)
    ingest_file(3)
    assert_rows_equal(warehouse.read("raw.readings"), "file_id", [(1,), (2,), (3,)])


def test_late_reading_merges_multi_day_rain_events(warehouse, deliver, drain):
    def ingest_rain_readings(*timestamps):
        rows = [make_reading_at(ts, precipitation_mm="0.1") for ts in timestamps]
        deliver("raw_readings", create_arrow_table(rows, "raw_readings"))
        drain("rain-events")

    hours = [jan_timestamp(3, hour) for hour in range(240)]
    ingest_rain_readings(
        jan_timestamp(1), *hours[:120], *hours[121:], jan_timestamp(20)
    )
    assert warehouse.read("stream.rain_events").count() == 4
    ingest_rain_readings(hours[120])
    assert_rows_equal(
        warehouse.read("stream.rain_events"),
        "started_at ended_at wet_readings rain_mm",
        [
            (jan_timestamp(1), jan_timestamp(1), 1, 0.1),
            (hours[0], hours[-1], 240, 24.0),
            (jan_timestamp(20), jan_timestamp(20), 1, 0.1),
        ],
    )


def test_late_reading_reprocesses_only_affected_station_and_hour(
    warehouse, deliver, drain, monkeypatch
):
    def ingest_rain_readings(*city_timestamps):
        rows = [
            make_reading_at(ts, city=city, precipitation_mm="1")
            for city, ts in city_timestamps
        ]
        deliver("raw_readings", create_arrow_table(rows, "raw_readings"))
        drain("rain-events")

    def spy_on_chain(readings_df, original_chain=rain_stream._chain):
        input_row_counts.append(readings_df.count())
        return original_chain(readings_df)

    input_row_counts = []
    ingest_rain_readings(
        *((city, jan_timestamp(day, 12)) for city in "ab" for day in (1, 2, 3))
    )
    monkeypatch.setattr(rain_stream, "_chain", spy_on_chain)
    ingest_rain_readings(("a", jan_timestamp(1, 13)))
    assert input_row_counts == [2]
    expected = [("a", 2), ("a", 1), ("a", 1), *[("b", 1)] * 3]
    assert_rows_equal(
        warehouse.read("stream.rain_events"), "city_code wet_readings", expected
    )


def test_late_snapshot_is_inserted_into_station_history_in_date_order(
    warehouse, deliver, drain
):
    for days, city_code in [((1, 3), "a"), ((2,), "b")]:
        rows = [(jan_date(day), city_code, "name", "01", "url") for day in days]
        deliver("raw_cities", create_arrow_table(rows, "raw_cities"))
        drain("station-history")
    assert_rows_equal(
        warehouse.read("stream.station_history"),
        "city_code valid_from valid_to",
        [
            ("a", jan_date(1), jan_date(2)),
            ("b", jan_date(2), jan_date(3)),
            ("a", jan_date(3), None),
        ],
    )
