"""Aggregate ten-minute readings to one row per station and day.

Every step supports partial aggregation before the shuffle, so a station-day of any size shuffles
only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct, when

from gaugehouse.functions.exact import parse_exact, exact_sum, rounded_mean
from gaugehouse.operators.compass import translate_directions
from gaugehouse.operators.staging import clean_numeric_strings, drop_null_rows
from gaugehouse.schemas import DIRECTION_COLUMNS, MEASURE_COLUMNS, STATION_DAY_KEY


def filter_complete_keys(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null date, province and station."""
    return drop_null_rows(readings, STATION_DAY_KEY)


def aggregate_measure_totals(
    readings: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute the ``readings`` count and each measure's exact ``_total`` and ``_count`` per group.

    Totals from different batches can be summed before ``means_from_totals`` computes the means.
    """
    return (
        clean_numeric_strings(readings, measures)
        .groupBy(*keys)
        .agg(
            count("*").alias("readings"),
            *(
                exact_sum(parse_exact(col(name))).alias(f"{name}_total")
                for name in measures
            ),
            *(count(name).alias(f"{name}_count") for name in measures),
        )
    )


def means_from_totals(
    measures: Sequence[str] = MEASURE_COLUMNS, places: int = 2
) -> list[Column]:
    """Build rounded mean columns over ``aggregate_measure_totals``, aliased to the measure names."""
    return [
        rounded_mean(col(f"{name}_total"), col(f"{name}_count"), places).alias(name)
        for name in measures
    ]


def daily_means(
    readings: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS, places: int = 2
) -> DataFrame:
    """Return each measure's rounded mean per station-day, or null if it has no numeric values."""
    totals = aggregate_measure_totals(
        filter_complete_keys(readings), STATION_DAY_KEY, measures
    )
    return totals.select(*STATION_DAY_KEY, *means_from_totals(measures, places))


def daily_temperatures(readings: DataFrame) -> DataFrame:
    """Return the mean ``temperature_c`` for each station-day with a valid temperature reading."""
    totals = aggregate_measure_totals(
        filter_complete_keys(readings), STATION_DAY_KEY, ["temperature_c"]
    )
    valid_df = totals.filter(col("temperature_c_count") > 0)
    return valid_df.select(*STATION_DAY_KEY, *means_from_totals(["temperature_c"]))


def count_categories(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count ``readings`` per group, ``column_name`` and ``label``, treating null as a label."""
    unpivoted_df = df.unpivot(list(keys), list(columns), "column_name", "label")
    return unpivoted_df.groupBy(*keys, "column_name", "label").agg(
        count("*").alias("readings")
    )


def rank_by_frequency(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank ``count_categories`` labels within each group and column; 1 is the most frequent."""
    window = Window.partitionBy(*keys, "column_name").orderBy(*_frequency_sort_order())
    return counts.withColumn("frequency_rank", row_number().over(window))


def get_most_frequent_categories(
    counts: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``count_categories`` group with each column's most frequent label."""
    sort_key = struct(*_frequency_sort_order())
    mode_exprs = (
        F.min(when(col("column_name") == column, sort_key))["label"].alias(column)
        for column in columns
    )
    return counts.groupBy(*keys).agg(*mode_exprs)


def count_wind_directions(readings: DataFrame) -> DataFrame:
    """Apply ``count_categories`` to both wind direction columns for each station-day."""
    return count_categories(
        filter_complete_keys(readings), STATION_DAY_KEY, DIRECTION_COLUMNS
    )


def get_prevailing_winds(counts: DataFrame, directions: DataFrame) -> DataFrame:
    """Return the most frequent labels from ``count_wind_directions`` as English compass points."""
    prevailing_df = get_most_frequent_categories(
        counts, STATION_DAY_KEY, DIRECTION_COLUMNS
    )
    return translate_directions(prevailing_df, DIRECTION_COLUMNS, directions)


def build_daily_summary(
    readings: DataFrame, directions: DataFrame, places: int = 2
) -> DataFrame:
    """Build the daily fact rows: mean readings and prevailing winds per station-day.

    The two sides read different columns and are co-partitioned, so the join adds no shuffle.
    """
    winds = get_prevailing_winds(count_wind_directions(readings), directions)
    return daily_means(readings, places=places).join(winds, STATION_DAY_KEY)


def _frequency_sort_order() -> list[Column]:
    """Return sort keys for descending count, breaking ties by ascending label with nulls last."""
    return [-col("readings"), col("label").isNull(), col("label")]
