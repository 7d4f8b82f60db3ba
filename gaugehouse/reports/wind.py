"""Wind direction reports: frequency rankings, wind roses and vector means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    degrees,
    hypot,
    pmod,
    radians,
    sin,
    substring_index,
    when,
)

from gaugehouse.functions.cells import is_numeric
from gaugehouse.operators.compass import (
    compass_points,
    translate_directions,
    explode_compass_points,
)
from gaugehouse.operators.daily import (
    count_categories,
    count_wind_directions,
    rank_by_frequency,
    filter_complete_keys,
)
from gaugehouse.operators.staging import drop_null_rows
from gaugehouse.schemas import STATION_DAY_KEY


def rank_wind_directions(readings: DataFrame, directions: DataFrame) -> DataFrame:
    """Count and rank the mean and peak wind direction labels for each station-day."""
    ranked = rank_by_frequency(count_wind_directions(readings), STATION_DAY_KEY).select(
        *STATION_DAY_KEY,
        substring_index("column_name", "_", -1).alias("wind_kind"),
        "frequency_rank",
        col("label").alias("raw_label"),
        col("label").alias("direction_en"),
        "readings",
    )
    return translate_directions(ranked, ["direction_en"], directions)


def count_by_compass_point(readings: DataFrame, directions: DataFrame) -> DataFrame:
    """Pair each daily count of a mean wind direction with every compass point, matching or not."""
    counts = count_categories(readings, STATION_DAY_KEY, ["wind_direction_avg"])
    label_counts = counts.select(
        *STATION_DAY_KEY, col("label").alias("raw_label"), "readings"
    )
    return explode_compass_points(label_counts, directions)


def build_wind_rose(
    readings: DataFrame,
    directions: DataFrame,
    bands: Sequence[int] = (0, 2, 4, 6, 8, 10),
) -> DataFrame:
    """Compute the share of each province's readings by compass point and speed band (m/s)."""
    speed = col("speed")
    winds = _get_valid_mean_winds(
        drop_null_rows(readings, ["province_code"]), directions
    )
    band = coalesce(
        *(when(speed >= start, start) for start in sorted(bands, reverse=True))
    )
    band_counts = (
        winds.groupBy("province_code", "direction_en", band.alias("band_from"))
        .agg(count_if(speed >= min(bands)).alias("readings"))
        .filter(col("readings") > 0)
    )
    province_total = F.sum("readings").over(Window.partitionBy("province_code"))
    return band_counts.withColumn("share", col("readings") / province_total)


def compute_vector_mean_wind(readings: DataFrame, directions: DataFrame) -> DataFrame:
    """Compute the vector mean wind per station-day, so NNW and NNE average to north, not south."""
    angle = radians("bearing")
    speed = col("speed")
    means = (
        _get_valid_mean_winds(filter_complete_keys(readings), directions)
        .groupBy(STATION_DAY_KEY)
        .agg(
            count("*").alias("readings"),
            F.round(avg(speed * sin(angle)), 6).alias("east"),
            F.round(avg(speed * cos(angle)), 6).alias("north"),
        )
    )
    magnitude = hypot("east", "north")
    bearing = pmod(degrees(atan2("east", "north")), 360)
    return means.withColumns(
        {"resultant_speed": magnitude, "bearing": when(magnitude > 0, bearing)}
    )


def _get_valid_mean_winds(readings: DataFrame, directions: DataFrame) -> DataFrame:
    """Return readings whose mean wind has a numeric ``speed`` and a known compass point."""
    numeric_readings = readings.filter(is_numeric("wind_speed_avg")).withColumns(
        {
            "speed": col("wind_speed_avg").cast("double"),
            "label": col("wind_direction_avg"),
        }
    )
    return numeric_readings.join(compass_points(directions), "label")
