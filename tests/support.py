"""Helpers for building small synthetic tables and comparing results."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugehouse.schemas import MEASURE_COLUMNS, READING_COLUMNS
from gaugehouse.sources.dataset import INPUT_SCHEMAS


def jan_date(day):
    """Return the date for a day of the year in 2024, so ``jan_date(32)`` is February 1."""
    return date(2023, 12, 31) + timedelta(days=day)


def jan_timestamp(day, hour=0, minute=0):
    return datetime(2023, 12, 31) + timedelta(days=day, hours=hour, minutes=minute)


def create_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts; missing dict keys become nulls.

    ``schema`` is a DDL string or the name of an input table.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, rows, schema):
    spark_schema = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    return spark.createDataFrame(create_arrow_table(rows, schema), spark_schema)


def make_reading(day=1, time="12:00", city="0001", province="01", loaded=None, **cells):
    """Build a raw reading. ``loaded_at`` defaults to the start of the following day."""
    return {
        "input_date": None if day is None else jan_date(day),
        "province_code": province,
        "city_code": city,
        "obs_time": time,
        "loaded_at": jan_timestamp(loaded or (day or 0) + 1),
        **cells,
    }


def make_reading_at(interval_end, **fields):
    """Build the raw reading for the ten-minute interval ending at ``interval_end``."""
    interval_start = interval_end - timedelta(minutes=10)
    minutes = interval_start.hour * 60 + interval_start.minute + 10
    day = (interval_start.date() - jan_date(0)).days
    return make_reading(day, f"{minutes // 60:02}:{minutes % 60:02}", **fields)


def readings(spark, *rows):
    return create_df(spark, rows, "raw_readings")


def make_edge_case_readings():
    """Generate a month of readings for a small network, with gaps, duplicates, invalid values and null keys."""
    rng, rows = random.Random(12), []
    for station_id in range(30):
        means = {name: rng.uniform(-15, 15) for name in MEASURE_COLUMNS}
        for day in rng.sample(range(41, 69), 25):
            for time in ("06:00", "24:00", "7:5"):
                cells = {
                    name: f"{rng.gauss(mean, 1):.1f}" for name, mean in means.items()
                }
                cells[rng.choice(MEASURE_COLUMNS)] = rng.choice(
                    [None, "", "--", "NaN", "1e2", " +1.5 "]
                )
                rows.append(
                    make_reading(
                        day, time, f"{station_id:04}", f"{station_id % 3:02}", **cells
                    )
                )
    overrides = [{}, {"input_date": None}, {"province_code": None}, {"city_code": None}]
    rows += [{**row, **rng.choice(overrides)} for row in rng.sample(rows, 300)]
    return [*rows, make_reading(68, city="0001", province="", temperature_c="1.005")]


def create_directions_df(spark):
    compass_points = [
        (1, "North", "北", "0° or 360°"),
        (2, "North-Northeast", "北北東", "22,5°"),
        (3, "South", "南", "180°"),
        (4, "North-Northwest", "北北西", "337,5°"),
    ]
    return create_df(spark, compass_points, "directions")


def readings_to_csv(*rows):
    """Serialize readings as the CSV content of a landed file."""
    lines = (
        ",".join(str(row.get(name) or "") for name in READING_COLUMNS) for row in rows
    )
    return "\n".join([",".join(READING_COLUMNS), *lines]) + "\n"


def collect_multiset(df, *columns):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def assert_rows_equal(df, columns, expected):
    """Assert that the space-separated ``columns`` hold exactly the ``expected`` tuples, in any order."""
    assert collect_multiset(df, *columns.split()) == Counter(expected)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_sql(data_dir, query):
    """Run DuckDB SQL over the input tables and return its rows as dicts."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(query)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_matches_sql(result_df, data_dir, query, free_columns=()):
    """Assert that ``result_df`` has the query's rows and columns, ignoring ``free_columns``.

    Rows that are not identical must match one-to-one within floating-point tolerance.
    """
    actual_df = result_df.drop(*free_columns)
    with connect_duckdb(data_dir) as connection:
        connection.register("found", actual_df.toArrow())
        connection.execute(f"CREATE TABLE wanted AS {query}")
        assert connection.sql("FROM wanted").columns == actual_df.columns
        assert connection.sql("FROM wanted LIMIT 1").fetchall()
        unexpected = connection.sql("FROM found EXCEPT ALL FROM wanted").fetchall()
        missing = connection.sql("FROM wanted EXCEPT ALL FROM found").fetchall()

    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def is_close(actual, expected):
        both_floats = isinstance(actual, float) and isinstance(expected, float)
        return actual == expected or (
            both_floats and math.isclose(actual, expected, abs_tol=1e-9)
        )

    assert len(unexpected) == len(missing), (unexpected[:3], missing[:3])
    for pair in zip(
        sorted(unexpected, key=non_float_key), sorted(missing, key=non_float_key)
    ):
        assert all(map(is_close, *pair)), pair
