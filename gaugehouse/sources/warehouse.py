"""Access tables under one storage location by their logical name, ``layer.table``."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.files import Folder
from gaugehouse.functions.exact import EXACT_TYPE
from gaugehouse.runtime import new_scratch_path
from gaugehouse.schemas import (
    LOOKUP_SCHEMAS,
    MEASURE_COLUMNS,
    PROVINCE_SCHEMA,
    READING_SCHEMA,
    STATION_DAY_SCHEMA,
    STATION_SCHEMA,
    SUMMARY_SCHEMA,
)
from gaugehouse.sources.landing import LandingZone
from gaugehouse.sources.table import Layout, Table

_LOADED_READING_SCHEMA = f"{READING_SCHEMA}, loaded_at timestamp_ntz"
_VALIDITY_SCHEMA = "valid_from date, valid_to date"
_TEMPERATURE_SCHEMA = (
    f"{STATION_DAY_SCHEMA}, temperature_c double, is_forecast boolean, "
    "as_of date, issued_at timestamp_ntz"
)


def _day_partitioned_layout(schema: str, day_column: str = "input_date") -> Layout:
    return Layout(schema, day_column)


def _build_totals_ddl(*measures: str) -> str:
    columns = (f"{name}_total {EXACT_TYPE}, {name}_count bigint" for name in measures)
    return ", ".join(columns)


# Tables not listed here are unpartitioned and infer their schema from the first write.
LAYOUTS = {
    **{f"lookup.{name}": Layout(schema) for name, schema in LOOKUP_SCHEMAS.items()},
    "raw.provinces": Layout(PROVINCE_SCHEMA),
    "raw.stations": Layout(STATION_SCHEMA),
    "raw.readings": _day_partitioned_layout(
        f"{_LOADED_READING_SCHEMA}, file_id bigint"
    ),
    "warehouse.province_history": Layout(
        f"province_code string, province_name string, province_en string, url string, {_VALIDITY_SCHEMA}",
        numbered=True,
    ),
    "warehouse.station_history": Layout(
        "city_code string, city_name string, city_en string, province_code string, "
        f"url string, {_VALIDITY_SCHEMA}",
        numbered=True,
    ),
    "warehouse.detail_fact": Layout(
        _LOADED_READING_SCHEMA, "input_date", numbered=True
    ),
    "warehouse.daily_fact": Layout(
        f"{STATION_DAY_SCHEMA}, {SUMMARY_SCHEMA}", "input_date", numbered=True
    ),
    "warehouse.latest_readings": _day_partitioned_layout(_LOADED_READING_SCHEMA),
    "published.predictions": Layout(
        f"issued_at timestamp_ntz, as_of date, {STATION_DAY_SCHEMA}, temperature_c double"
    ),
    "published.temperatures": _day_partitioned_layout(_TEMPERATURE_SCHEMA),
    "quarantine.province_conflicts": _day_partitioned_layout(
        f"list_date date, {PROVINCE_SCHEMA}", "list_date"
    ),
    "quarantine.station_conflicts": _day_partitioned_layout(
        f"list_date date, {STATION_SCHEMA}", "list_date"
    ),
    "quality.null_codes": Layout(
        "input_date date, column_name string, checked_rows bigint, failures bigint, passed boolean"
    ),
    "quality.night_verdicts": _day_partitioned_layout(
        "business_date date, outcome string, failed_stage string, stations_in_use bigint, "
        "fact_rows bigint, null_provinces bigint, null_cities bigint, codes_passed boolean, "
        "freshness string, prediction_rows bigint, published_rows bigint",
        "business_date",
    ),
    "quality.coverage_sketches": _day_partitioned_layout(
        "input_date date, row_count bigint, slots binary, stations binary"
    ),
    "stream.distinct_readings": _day_partitioned_layout(READING_SCHEMA),
    "stream.measure_totals": _day_partitioned_layout(
        f"{STATION_DAY_SCHEMA}, readings bigint, {_build_totals_ddl(*MEASURE_COLUMNS)}"
    ),
    "stream.direction_counts": _day_partitioned_layout(
        f"{STATION_DAY_SCHEMA}, column_name string, label string, readings bigint"
    ),
    "stream.daily_fact": _day_partitioned_layout(
        f"{STATION_DAY_SCHEMA}, readings bigint, {SUMMARY_SCHEMA}"
    ),
    "stream.hourly_province": _day_partitioned_layout(
        "input_date date, province_code string, hour_end timestamp_ntz, province_en string, "
        "readings bigint, mean_c double, peak_wind double"
    ),
    "stream.current_conditions": Layout(
        "city_code string, observed_at timestamp_ntz, temperature_c double, loaded_at timestamp_ntz"
    ),
    "stream.wet_readings": _day_partitioned_layout(
        "fell_on date, city_code string, slot bigint, value double, cell string",
        "fell_on",
    ),
    "stream.rain_events": _day_partitioned_layout(
        "city_code string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "wet_readings bigint, rain_mm double, ended_on date",
        "ended_on",
    ),
    "stream.station_lists": _day_partitioned_layout(
        f"list_date date, {STATION_SCHEMA}", "list_date"
    ),
    "stream.station_history": Layout(f"{STATION_SCHEMA}, {_VALIDITY_SCHEMA}"),
    "stream.temperatures": _day_partitioned_layout(
        f"{_TEMPERATURE_SCHEMA}, forecast_c double, {_build_totals_ddl('temperature_c')}"
    ),
}


class Warehouse:
    """Tables, landed extracts and stream checkpoints under one shared location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's checkpoint directory, for test runs."""
        return cls(spark, new_scratch_path(spark))

    @property
    def landing(self) -> LandingZone:
        return LandingZone(self.spark, self.path("landing"))

    def path(self, *parts: str) -> str:
        return "/".join([self.location, *parts])

    def table(self, name: str) -> Table:
        return Table(
            self.spark, self.path(*name.split(".")), LAYOUTS.get(name, Layout())
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def expose_tables(self) -> None:
        """Register each table's current snapshot as a temporary view, such as ``raw_readings``."""
        folder = Folder(self.spark, self.location)
        for layer in {name.partition(".")[0] for name in LAYOUTS}:
            for name in folder.entries(layer):
                table = self.table(f"{layer}.{name}")
                if table.exists():
                    table.read().createOrReplaceTempView(f"{layer}_{name}")

    def quarantine(self, name: str, df: DataFrame) -> None:
        """Append distinct rows to ``quarantine.<name>``, skipping any that are already there."""
        table = self.table(f"quarantine.{name}")
        if table.exists():
            df = df.subtract(table.read().select(df.columns))
        table.append(df.distinct())

    def materialize(
        self,
        df: DataFrame,
        name: str,
        kind: Literal["inline", "view", "table"] = "table",
    ) -> DataFrame:
        """Expose ``df`` inline in downstream queries, as a temporary view or by overwriting a table.

        Views are named after the last component of ``name``.
        """
        if kind == "table":
            self.table(name).overwrite(df)
            return self.read(name)
        if kind == "view":
            df.createOrReplaceTempView(name.rpartition(".")[2])
        elif kind != "inline":
            raise ValueError(f"unknown kind of materialization: {kind!r}")
        return df
