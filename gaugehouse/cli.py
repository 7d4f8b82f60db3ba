"""Run one job, stream or query of the weather warehouse. Any scheduler can call these commands."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.errors import GaugehouseError
from gaugehouse.forecast import queries as forecast_queries
from gaugehouse.operators import queries as operator_queries
from gaugehouse.operators.dimensions import EXCLUDED_STATION_CODES
from gaugehouse.operators.history import get_current_versions
from gaugehouse.operators.staging import SOURCE_COLUMN_NAMES
from gaugehouse.plans import dimensions, facts, ingest, publish
from gaugehouse.plans import queries as job_queries
from gaugehouse.plans.backfill import backfill, backfill_pages
from gaugehouse.plans.lookups import load_seeds, read_lookup
from gaugehouse.plans.nightly import run_nightly_pipeline
from gaugehouse.plans.refresh import full_refresh
from gaugehouse.quality import queries as quality_queries
from gaugehouse.reports import queries as report_queries
from gaugehouse.session import build_session
from gaugehouse.sources import queries as source_queries
from gaugehouse.sources.dataset import (
    read_with_inferred_schema,
    read_input,
    read_text_input,
    stream_input,
)
from gaugehouse.sources.deliveries import CsvFolder
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming import history, product, rain, summaries
from gaugehouse.streaming import ingest as stream_ingest
from gaugehouse.streaming import queries as stream_queries

log = logging.getLogger(__name__)

QUERIES = {
    name: function
    for module in (
        source_queries,
        operator_queries,
        job_queries,
        quality_queries,
        report_queries,
        forecast_queries,
        stream_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Each stream's function, the input tables that it follows, and the lookups that it needs.
STREAMS = {
    "landed-files": (stream_ingest.load_landed_files, ["landed_files"], []),
    "distinct-readings": (stream_ingest.drop_copies, ["raw_readings"], []),
    "daily-fact": (summaries.maintain_daily_fact, ["raw_readings"], ["directions"]),
    "hourly-province": (
        summaries.maintain_hourly_province,
        ["raw_readings"],
        ["province_names"],
    ),
    "current-conditions": (summaries.maintain_current_conditions, ["raw_readings"], []),
    "rain-events": (rain.maintain_rain_events, ["raw_readings"], []),
    "station-history": (history.maintain_station_history, ["raw_cities"], []),
    "temperatures": (
        product.maintain_temperatures,
        ["issued_forecasts", "raw_readings"],
        [],
    ),
}


@dataclass(frozen=True)
class Commands:
    """One method per command; its docstring is the command's help."""

    spark: SparkSession
    data: str | None
    store: str | None

    def night(
        self, interval_end: date, excluded: list[str], always_publish: bool
    ) -> None:
        """Run the whole night, from provinces to publication, and store its verdict."""
        run_nightly_pipeline(
            self.spark,
            self.data,
            self.store,
            interval_end,
            None,
            excluded,
            always_publish,
        )

    def seed(self, seed_dir: str) -> None:
        """Replace the lookup tables by the CSV files in a folder."""
        load_seeds(self._warehouse, seed_dir)

    def provinces(self, until: date) -> None:
        """Refresh the provinces and their history from the stored index pages."""
        pages = self._input("index_pages")
        names = self._lookup("province_names")
        dimensions.catch_up_provinces(self._warehouse, pages, names, until)

    def stations(self, until: date, excluded: list[str]) -> None:
        """Refresh the stations of the stored provinces, and their history."""
        pages = self._input("station_pages")
        names = self._lookup("city_names")
        provinces_on = partial(dimensions.landed_provinces, self._warehouse)
        dimensions.catch_up_stations(
            self._warehouse, pages, provinces_on, names, until, excluded
        )

    def readings(self, interval_end: date) -> None:
        """Load one day's readings from the pages of the stations in use."""
        pages = read_text_input(self.spark, self.data, "reading_pages")
        ingest.ingest_pages(
            self._warehouse, pages, self._in_use(), interval_end, allow_empty=False
        )

    def load_files(self, csv_dir: str | None, check_headers: bool) -> None:
        """Append the sound landed files to the raw table, even those loaded before."""
        ingest.load_landed_files(self._warehouse, self._files(csv_dir), check_headers)

    def catch_up(self) -> None:
        """Carry the waiting loads of raw_readings through the raw table into both facts."""
        loads = read_with_inferred_schema(self.spark, self.data, "raw_readings")
        ingest.catch_up(self._warehouse, loads, self._lookup("directions"))

    def daily_fact(self, places: int) -> None:
        """Append the raw table's new days to the daily fact, and do nothing else."""
        due = facts.read_pending_readings(self._warehouse, "warehouse.daily_fact")
        facts.append_daily_fact(
            self._warehouse, due, self._lookup("directions"), places=places
        )

    def full_refresh(
        self, names: dict[str, str], places: int, output: str | None
    ) -> None:
        """Rebuild both facts from the raw table, and show the station-days that differ."""
        changes = full_refresh(
            self._warehouse, self._lookup("directions"), names, places
        )
        _write_or_show(changes.filter("change_kind != 'same'"), output)

    def forecast(self, as_of: date) -> None:
        """Forecast three days from the stored daily fact, and publish forecasts and actuals."""
        publish.forecast_temperatures(self._warehouse, as_of)
        publish.publish(self._warehouse)

    def backfill(self, dates: list[date], csv_dir: str | None) -> None:
        """Replace past days in the raw table and both facts by corrected files."""
        backfill(
            self._warehouse, self._files(csv_dir), self._lookup("directions"), dates
        )

    def backfill_pages(self, interval_ends: list[date]) -> None:
        """Reload the day before each interval end from its pages, and correct what is published."""
        pages = read_text_input(self.spark, self.data, "reading_pages")
        directions = self._lookup("directions")
        backfill_pages(
            self._warehouse, pages, self._in_use(), directions, interval_ends
        )

    def check(self, now: datetime | None) -> None:
        """Fail if the detail fact has null codes or the readings are over three days old."""
        facts.run_data_tests(
            self._warehouse, now or datetime.now(UTC).replace(tzinfo=None)
        )

    def stream(self, name: str, every: str | None) -> None:
        """Start or resume a stream; without --every it stops once it has caught up."""
        maintain, tables, lookups = STREAMS[name]
        inputs = [stream_input(self.spark, self.data, table) for table in tables]
        maintain(
            self._warehouse, *inputs, *map(self._lookup, lookups), every
        ).awaitTermination()

    def query(self, name: str, output: str | None) -> None:
        """Run a query over the input tables; show its first rows, or write it all as Parquet."""
        _write_or_show(QUERIES[name](self.spark, self.data), output)

    def sql(self, statement: str, output: str | None, excluded: list[str]) -> None:
        """Run Spark SQL over dim_province, dim_city and stored tables like warehouse_daily_fact."""
        self._warehouse.expose_tables()
        dimensions.create_province_view(self._warehouse, self._lookup("province_names"))
        dimensions.create_station_view(
            self._warehouse, self._lookup("city_names"), excluded
        )
        _write_or_show(self.spark.sql(statement), output)

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.store)

    def _input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data, name)

    def _lookup(self, name: str) -> DataFrame:
        return read_lookup(self._warehouse, self.data, name)

    def _in_use(self) -> DataFrame:
        return get_current_versions(self._warehouse.read("warehouse.station_history"))

    def _files(self, csv_dir: str | None) -> DataFrame | CsvFolder:
        if csv_dir:
            return CsvFolder(self.spark, csv_dir)
        return read_text_input(self.spark, self.data, "landed_files")


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gaugehouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        method: Callable, data: bool = True, store: bool = True
    ) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        about = method.__doc__
        command = subparsers.add_parser(name, help=about, description=about)
        command.set_defaults(method=method, data=None, store=None)
        if data:
            command.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
        if store:
            command.add_argument(
                "--store", required=True, help="location of the warehouse"
            )
        return command

    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    csv_help = "read the CSV files of this folder instead of the landed_files table"
    night = add(Commands.night)
    night.add_argument(
        "--always-publish",
        action="store_true",
        help="even if the night brings no readings",
    )
    for command in (night, add(Commands.readings)):
        command.add_argument(
            "--interval-end", required=True, help="the day after the one to load", **day
        )
    add(Commands.seed, data=False).add_argument("seed_dir")
    provinces = add(Commands.provinces)
    stations = add(Commands.stations)
    for command in (provinces, stations):
        command.add_argument(
            "--until", default=date.max, help="last fetch date to use", **day
        )
    load_files = add(Commands.load_files)
    load_files.add_argument("--csv-dir", help=csv_help)
    load_files.add_argument(
        "--check-headers", action="store_true", help="fail on changed columns"
    )
    add(Commands.catch_up)
    daily_fact = add(Commands.daily_fact)
    refresh = add(Commands.full_refresh)
    for command in (daily_fact, refresh):
        command.add_argument(
            "--places", type=int, default=2, help="decimal places of the means"
        )
    refresh.add_argument(
        "--names",
        type=json.loads,
        default=SOURCE_COLUMN_NAMES,
        help="a JSON object that maps the raw table's column names to plain ones",
    )
    add(Commands.forecast, data=False).add_argument("--as-of", required=True, **day)
    backfill_days = add(Commands.backfill)
    backfill_days.add_argument("dates", nargs="+", **day)
    backfill_days.add_argument("--csv-dir", help=csv_help)
    add(Commands.backfill_pages).add_argument("interval_ends", nargs="+", **day)
    add(Commands.check, data=False).add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="on the readings' clock; default: UTC",
    )
    stream = add(Commands.stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help='keep running, at an interval such as "10 minutes"'
    )
    query = add(Commands.query, store=False)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of %(choices)s"
    )
    sql = add(Commands.sql)
    sql.add_argument("statement")
    for command in (query, sql, refresh):
        command.add_argument("--output", help="write Parquet to this new folder")
    for command in (night, stations, sql):
        command.add_argument(
            "--excluded",
            nargs="*",
            default=EXCLUDED_STATION_CODES,
            metavar="CODE",
            help="station codes to leave out; default: %(default)s",
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if the job refused its input or a stage failed."""
    options = vars(build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gaugehouse").setLevel(logging.INFO)
    method = options.pop("method")
    commands = Commands(build_session(), options.pop("data"), options.pop("store"))
    try:
        method(commands, **options)
    except GaugehouseError as error:
        log.error("%s", error)
        return 1
    return 0
