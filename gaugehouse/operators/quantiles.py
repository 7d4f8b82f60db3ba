"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def compute_histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    interpolate: bool = True,
) -> DataFrame:
    """Compute each group's ``size`` and one column per named percentile.

    ``histogram`` has a ``count`` for each ``value``; values may repeat, and nulls are ignored. Its
    size depends on the range and resolution of the instrument, not on the number of readings.
    A percentile between two values is interpolated linearly, or takes the lower value if
    ``interpolate`` is false.
    """
    value = col("value")
    running_window = Window.partitionBy(*keys).orderBy(value)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Give nulls no weight instead of filtering: Spark would push a filter down to every input row.
    non_null_count = F.sum(when(value.isNotNull(), col("count")))
    cumulative = histogram.withColumns(
        {
            "up_to": non_null_count.over(running_window),
            "size": non_null_count.over(group_window),
        }
    ).filter(col("up_to") > 0)

    def percentile(percent: int) -> Column:
        # Positions are zero-based and scaled by 100 to keep them integers.
        position = (col("size") - 1) * percent
        last_position = (col("up_to") - 1) * 100
        lower = F.min(when(last_position > position - 100, value))
        upper = F.min(when(last_position >= position, value))
        return (
            lower + (upper - lower) * F.max(position % 100) / 100
            if interpolate
            else lower
        )

    return cumulative.groupBy(*keys).agg(
        F.max("size").alias("size"),
        *(percentile(percent).alias(name) for name, percent in percentiles.items()),
    )
