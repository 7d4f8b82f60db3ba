"""Compass point lookup: English names and bearings for the source's direction labels."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline_outer,
    lit,
    regexp_extract,
    struct,
    translate,
)

from gaugehouse.runtime import broadcast_if_small

_MAX_INLINED_POINTS = 360


@lru_cache(maxsize=4)
def compass_points(directions: DataFrame) -> DataFrame:
    """Build a lookup table of ``direction_en`` and ``bearing`` with one row per ``label``.

    The bearing is the first number in the ``degrees`` string, which uses a decimal comma. The
    result is memoised, so passing the same DataFrame again does not re-read it.
    """
    first_number = regexp_extract("degrees", "[0-9]+(?:,[0-9]+)?", 0)
    bearing = translate(first_number, ",", ".").try_cast("double").alias("bearing")
    points = directions.groupBy(col("direction_ja").alias("label")).agg(
        F.min(struct("id", "direction_en", bearing)).alias("point")
    )
    return broadcast_if_small(
        points.select("label", "point.direction_en", "point.bearing")
    )


def translate_directions(
    df: DataFrame, columns: Sequence[str], directions: DataFrame
) -> DataFrame:
    """Replace the labels in ``columns`` with English compass points; unknown labels become null."""
    points = compass_points(directions)
    translated_df = df
    for column in columns:
        lookup_df = points.select(
            col("label").alias(column), col("direction_en").alias("english")
        )
        joined_df = translated_df.join(lookup_df, column, "left")
        translated_df = joined_df.withColumn(column, col("english")).select(df.columns)
    return translated_df


def explode_compass_points(df: DataFrame, directions: DataFrame) -> DataFrame:
    """Repeat each row once per compass point, or once with nulls if there are none.

    A lookup of any realistic size is inlined as an array literal to avoid a join.
    """
    lookup_df = directions.select("direction_ja", "direction_en")
    points = lookup_df.take(_MAX_INLINED_POINTS + 1)
    if len(points) > _MAX_INLINED_POINTS:
        return df.join(broadcast_if_small(lookup_df), lit(True))
    points_array = arrays_zip(
        *(
            lit([point[name] for point in points]).cast("array<string>").alias(name)
            for name in ("direction_ja", "direction_en")
        )
    )
    return df.select(
        "*", inline_outer(points_array).alias("direction_ja", "direction_en")
    )
