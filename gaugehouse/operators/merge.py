"""Merging rows by key, and upserts into tables that are partitioned by day."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from gaugehouse.operators.incremental import collect_distinct_dates
from gaugehouse.operators.repeats import split_duplicates
from gaugehouse.partitions import repartition_by_keys, needs_repartition
from gaugehouse.schemas import READING_KEY, STATION_DAY_KEY
from gaugehouse.sources.table import Day, Progress, Table


def deduplicate_by_precedence(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str | Column]
) -> DataFrame:
    """Keep each key's row of the highest ``precedence``, in which null is least.

    The remaining columns break ties, so the choice never depends on row order. Being an aggregate
    rather than a window, it reduces a hot key in every task before the shuffle.
    """
    named = [item for item in precedence if isinstance(item, str)]
    others = [column for column in rows.columns if column not in (*keys, *named)]
    best = rows.groupBy(*keys).agg(F.max(struct(*precedence, *others)).alias("best"))
    return best.select(
        *(name if name in keys else f"best.{name}" for name in rows.columns)
    )


def union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    """All rows of all tables, with nulls in the columns that their own table lacks."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def full_outer_join(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """A full outer join of tables with one row per key, in one shuffle; null keys match."""
    united = union_by_name(tables)
    values = (
        F.max(column).alias(column) for column in united.columns if column not in keys
    )
    return united.groupBy(*keys).agg(*values)


def merge_into(
    table: Table,
    batch: DataFrame,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    progress: Progress | None = None,
    gather: bool = True,
) -> set[Day]:
    """Atomically replace the days that ``batch`` touches by ``combine(stored, batch)``.

    Other days are neither read nor written, so a merge costs the same however old the table is.
    """
    touched = (
        collect_distinct_dates(batch, table.layout.day_column)
        if table.days()
        else set()
    )
    return table.replace_days(
        combine(table.read(touched), batch), touched, progress, gather
    )


def upsert(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str | Column],
) -> set[Day]:
    """Merge so that each key keeps its row of the highest precedence. Repeating it is harmless.

    Of readings keyed by station and time, only those that may have a rival are compared.
    """
    of_readings = set(READING_KEY) <= set(keys)

    def combine(stored: DataFrame, new: DataFrame) -> DataFrame:
        both = stored.unionByName(new)
        if not of_readings:
            return deduplicate_by_precedence(both, keys, precedence)
        alone, rest = split_duplicates(both)
        winners = deduplicate_by_precedence(
            repartition_by_keys(rest, STATION_DAY_KEY), keys, precedence
        )
        return alone.unionByName(winners.hint("rebalance", "input_date"))

    gather = not of_readings or needs_repartition(batch, "input_date")
    return merge_into(table, batch, combine, gather=gather)
