"""Staging transformations for raw data: column renaming, code filtering and type casting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gaugehouse.errors import SchemaMismatchError
from gaugehouse.functions.cells import number, numeric_text
from gaugehouse.functions.clock import is_slot_time, slot_to_timestamp, epoch_slot
from gaugehouse.functions.exact import parse_exact, rounded_mean
from gaugehouse.operators.compass import translate_directions
from gaugehouse.schemas import DIRECTION_COLUMNS, MEASURE_COLUMNS, STATION_DAY_KEY
from gaugehouse.sources.table import quoted

# Maps the source column names for readings to their normalized names.
SOURCE_COLUMN_NAMES = {
    "INPUT_DATE": "input_date",
    "PROVINCE_CODE": "province_code",
    "CITY_CODE": "city_code",
    "OBS_TIME": "obs_time",
    "Barometric_Pressure.Local(hPa)": "pressure_local_hpa",
    "Barometric_Pressure.Sea_Level(hPa)": "pressure_sea_hpa",
    "Precipitation(mm)": "precipitation_mm",
    "Air_Temperature(°C)": "temperature_c",
    "Relative_Humidity(%)": "humidity_pct",
    "Avg_Wind_Speed(m/s)": "wind_speed_avg",
    "WIND_DIRECTION_AVG": "wind_direction_avg",
    "Max_Wind_Speed(m/s)": "wind_speed_max",
    "WIND_DIRECTION_MAX": "wind_direction_max",
    "Daylight_Hours(minutes)": "daylight_minutes",
}


def select_and_rename(
    df: DataFrame, mapping: Mapping[str, str] = SOURCE_COLUMN_NAMES
) -> DataFrame:
    """Select and rename the mapped columns, regardless of their case or position."""
    source_columns = {column.lower(): column for column in df.columns}
    missing = [old for old in mapping if old.lower() not in source_columns]
    if missing:
        raise SchemaMismatchError(f"the source lacks the columns {', '.join(missing)}")
    return df.select(*(quoted(source_columns[old.lower()]) for old in mapping)).toDF(
        *mapping.values()
    )


def normalize_column_names(
    df: DataFrame, mapping: Mapping[str, str] = SOURCE_COLUMN_NAMES
) -> DataFrame:
    """Rename the mapped columns and lowercase all other column names."""
    renames = {old.lower(): new for old, new in mapping.items()}
    return df.toDF(
        *(renames.get(column.lower(), column.lower()) for column in df.columns)
    )


def exclude_codes(df: DataFrame, column: str, codes: Sequence[str]) -> DataFrame:
    """Drop the rows whose code is null or one of ``codes``."""
    return df.filter(col(column).isNotNull() & ~col(column).isin(*codes))


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    )


def safe_cast(df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """Cast string columns to numbers. Invalid values become null and no rows are dropped."""
    return df.withColumns({column: number(column) for column in columns})


def clean_numeric_strings(
    df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Like ``safe_cast``, but keep numbers as strings to preserve precision for exact sums."""
    return df.withColumns({column: numeric_text(column) for column in columns})


def round_measures(
    df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS, scale: int = 2
) -> DataFrame:
    """Round numeric or string columns to ``scale`` decimal places, half away from zero."""

    def round_column(column: str) -> Column:
        if dict(df.dtypes)[column] == "string":
            return rounded_mean(parse_exact(numeric_text(column)), lit(1), scale)
        return F.round(column, scale)

    return df.withColumns({column: round_column(column) for column in columns})


def count_cells(
    readings: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Count each raw ``cell`` string per group and ``measure_name``, and add its parsed ``value``.

    Values are highly repetitive in large groups, so aggregating first avoids most of the parsing.
    """
    cells = readings.unpivot(list(keys), list(measures), "measure_name", "cell")
    return (
        cells.groupBy(*keys, "measure_name", "cell")
        .count()
        .withColumn("value", number("cell"))
    )


def count_values(
    readings: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Sum ``count_cells`` by ``value``, collapsing a group's invalid strings into one null row."""
    by_value = count_cells(readings, keys, measures).groupBy(
        *keys, "measure_name", "value"
    )
    return by_value.agg(F.sum("count").alias("count"))


def build_typed_readings(readings: DataFrame, directions: DataFrame) -> DataFrame:
    """Return all readings with a timestamp, numeric measures and English wind directions."""
    obs_time = col("obs_time")
    observed_at = when(
        is_slot_time(obs_time),
        slot_to_timestamp(epoch_slot(col("input_date"), obs_time)),
    )
    typed = safe_cast(readings).select(
        *STATION_DAY_KEY,
        observed_at.alias("observed_at"),
        *MEASURE_COLUMNS,
        *DIRECTION_COLUMNS,
    )
    return translate_directions(typed, DIRECTION_COLUMNS, directions)
