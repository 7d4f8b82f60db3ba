"""Column groups and schemas shared by all jobs.

The source site calls a station a "city", so the station columns are named ``city_*``.
"""

from pyspark.sql.types import StructType

from gaugehouse.errors import SchemaMismatchError

STATION_KEY = ["province_code", "city_code"]
STATION_DAY_KEY = ["input_date", *STATION_KEY]
READING_KEY = [*STATION_DAY_KEY, "obs_time"]

# The ten value columns of a reading, in the order used by the source pages and files.
CELL_COLUMNS = [
    "pressure_local_hpa",
    "pressure_sea_hpa",
    "precipitation_mm",
    "temperature_c",
    "humidity_pct",
    "wind_speed_avg",
    "wind_direction_avg",
    "wind_speed_max",
    "wind_direction_max",
    "daylight_minutes",
]
DIRECTION_COLUMNS = ["wind_direction_avg", "wind_direction_max"]
MEASURE_COLUMNS = [column for column in CELL_COLUMNS if column not in DIRECTION_COLUMNS]
READING_COLUMNS = [*READING_KEY, *CELL_COLUMNS]


def build_ddl(columns: list[str], data_type: str) -> str:
    """Build a DDL schema string in which all ``columns`` have the same type."""
    return ", ".join(f"{column} {data_type}" for column in columns)


STATION_DAY_SCHEMA = "input_date date, province_code string, city_code string"
READING_SCHEMA = (
    f"{STATION_DAY_SCHEMA}, obs_time string, {build_ddl(CELL_COLUMNS, 'string')}"
)
SUMMARY_SCHEMA = (
    f"{build_ddl(MEASURE_COLUMNS, 'double')}, {build_ddl(DIRECTION_COLUMNS, 'string')}"
)
PROVINCE_SCHEMA = "province_code string, province_name string, url string"
STATION_SCHEMA = "city_code string, city_name string, province_code string, url string"
LOOKUP_SCHEMAS = {
    "province_names": "province_code string, province_name string",
    "city_names": "city_code string, city_name string",
    "directions": "id bigint, direction_en string, direction_ja string, degrees string",
}


def require_same_columns(
    actual: StructType, expected: StructType, destination: str
) -> None:
    """Raise ``SchemaMismatchError`` listing any added, missing or retyped columns.

    Column order, name case and nullability are ignored.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    expected_types = {
        field.name.lower(): field.dataType.simpleString() for field in expected
    }
    differences = {
        "added": actual_types.keys() - expected_types.keys(),
        "missing": expected_types.keys() - actual_types.keys(),
        "retyped": {
            name
            for name in actual_types.keys() & expected_types.keys()
            if actual_types[name] != expected_types[name]
        },
    }
    errors = [
        f"{kind} {', '.join(sorted(names))}"
        for kind, names in differences.items()
        if names
    ]
    if errors:
        raise SchemaMismatchError(
            f"columns differ from those of {destination}: {'; '.join(errors)}"
        )
