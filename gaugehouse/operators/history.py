"""Slowly changing dimension (SCD) Type 2 history built from full snapshots.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null while current).
A new or returning key opens a version, a change in a tracked column closes it and opens another,
and a missing key closes it. A key with conflicting rows in one snapshot is left unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from gaugehouse.functions.cells import fingerprint
from gaugehouse.operators.incremental import collect_distinct_dates
from gaugehouse.runtime import broadcast_if_small, create_small_dataframe


@dataclass(frozen=True)
class Dimension:
    """A dimension's business key and the tracked columns whose changes create a new version."""

    key: str
    tracked: tuple[str, ...]


PROVINCES = Dimension("province_code", ("province_name", "url"))
STATIONS = Dimension("city_code", ("city_name", "province_code", "url"))


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each active key."""
    return history.filter(col("valid_to").isNull())


def find_hard_deletes(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return versions closed by a hard delete, with ``returned_on`` set if the key reappeared."""
    returned_on = lead("valid_from").over(
        Window.partitionBy(dimension.key).orderBy("valid_from")
    )
    versions = history.withColumn("returned_on", returned_on)
    return versions.filter(~col("valid_to").eqNullSafe(col("returned_on")))


def roll_back_history(history: DataFrame, day: date) -> DataFrame:
    """Return the history as it was before the snapshot for ``day`` was applied."""
    prior_valid_to = when(col("valid_to") < day, col("valid_to"))
    return history.filter(col("valid_from") < day).withColumn(
        "valid_to", prior_valid_to
    )


def find_conflicting_rows(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct rows and their ``row_count`` for keys that conflict within a snapshot."""
    keys = ["list_date", dimension.key]
    conflicts = (
        snapshots.groupBy(keys).agg(_has_conflict(dimension)).filter("conflicted")
    )
    conflicting_rows = snapshots.join(broadcast_if_small(conflicts), keys, "left_semi")
    return conflicting_rows.groupBy(*keys, *dimension.tracked).agg(
        count("*").alias("row_count")
    )


def apply_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    as_of: date,
    close_absent: bool = True,
) -> DataFrame:
    """Apply one snapshot to the history. It must be newer than all snapshots already applied.

    Untracked snapshot columns are copied into new versions but never trigger one. Columns that
    exist only in the history, such as ``id``, are kept on old versions and null on new ones.
    """
    key = dimension.key
    carried = [
        name for name in snapshot.columns if name not in (key, *dimension.tracked)
    ]
    incoming = _deduplicate_members(snapshot, dimension, carried=carried).withColumn(
        "valid_from", lit(as_of)
    )
    old_key = col(f"old.{key}")
    new_key = col(f"new.{key}")
    current = get_current_versions(history).alias("old")
    joined = current.join(incoming.alias("new"), old_key == new_key, "full")

    def tracked_struct(side: str) -> Column:
        return struct(*(f"{side}.{name}" for name in (key, *dimension.tracked)))

    should_open = (
        new_key.isNotNull()
        & ~col("conflicted")
        & (tracked_struct("old") != tracked_struct("new"))
    )
    should_close = should_open | (new_key.isNull() & close_absent)
    is_new = col("is_new")

    def resolve_column(name: str) -> Column:
        old = when(should_close, as_of) if name == "valid_to" else col(f"old.{name}")
        new = col(f"new.{name}") if name in incoming.columns else None
        return when(is_new, new).otherwise(old).alias(name)

    # Emit up to two rows per key: the existing version, if any, and the new one, if needed.
    versions = joined.withColumn("is_new", explode(lit([False, True]))).filter(
        when(is_new, should_open).otherwise(old_key.isNotNull())
    )
    return _filter_closed_versions(history).union(
        versions.select(*map(resolve_column, history.columns))
    )


def replay_snapshots(
    snapshots: DataFrame, dimension: Dimension, history: DataFrame | None = None
) -> DataFrame:
    """Build the history from all ``snapshots``, optionally extending an existing ``history``.

    Equivalent to calling ``apply_snapshot`` on each snapshot in order, but runs in a single pass.
    The windows process one row per key and snapshot.
    """
    key = dimension.key
    tracked = list(dimension.tracked)
    snapshot_dates = sorted(collect_distinct_dates(snapshots, "list_date"))
    records = _deduplicate_members(snapshots, dimension, by=["list_date"]).join(
        build_snapshot_intervals(snapshots, snapshot_dates), "list_date"
    )
    if history is not None:
        # Treat current versions as rows of a snapshot immediately preceding the first new one.
        first_date = lit(min(snapshot_dates, default=None)).cast("date")
        current = get_current_versions(history).withColumns(
            {
                "list_date": col("valid_from"),
                "next_date": first_date,
                "conflicted": lit(False),
            }
        )
        records = records.unionByName(current.select(records.columns))

    # Gaps and islands: a run of consecutive snapshots with the key ends at the first without it.
    key_window = Window.partitionBy(key).orderBy("list_date")
    is_island_end = ~lead("list_date").over(key_window).eqNullSafe(col("next_date"))
    islands = records.withColumn(
        "left_on", when(is_island_end, col("next_date"))
    ).withColumn(
        "stay_end",
        F.min("left_on").over(Window.partitionBy(key).orderBy(desc("list_date"))),
    )

    island_window = Window.partitionBy(key, "stay_end").orderBy("list_date")
    tracked_values = struct(*tracked)
    version_starts = (
        islands.filter(~col("conflicted"))
        .withColumn(
            "opens", ~tracked_values.eqNullSafe(lag(tracked_values).over(island_window))
        )
        .filter("opens")
    )
    valid_to = coalesce(lead("list_date").over(island_window), "stay_end")
    versions = version_starts.select(
        key, *tracked, col("list_date").alias("valid_from"), valid_to.alias("valid_to")
    )
    return (
        versions
        if history is None
        else versions.unionByName(_filter_closed_versions(history))
    )


def build_snapshot_intervals(
    snapshots: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Pair each of the sorted ``snapshot_dates`` with its ``next_date`` (null for the last)."""
    pairs = zip(snapshot_dates, [*snapshot_dates[1:], None])
    return create_small_dataframe(
        snapshots.sparkSession, pairs, "list_date date, next_date date"
    )


def _filter_closed_versions(history: DataFrame) -> DataFrame:
    return history.filter(col("valid_to").isNotNull())


def _deduplicate_members(
    df: DataFrame,
    dimension: Dimension,
    by: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per non-null key and ``by`` group, with a ``conflicted`` flag."""
    aggregations = (F.min(name).alias(name) for name in (*dimension.tracked, *carried))
    keyed = df.filter(col(dimension.key).isNotNull())
    return keyed.groupBy(dimension.key, *by).agg(
        *aggregations, _has_conflict(dimension)
    )


def _has_conflict(dimension: Dimension) -> Column:
    """Return an aggregate expression that is true if a group's rows differ in a tracked column."""
    row_fingerprint = fingerprint(*dimension.tracked)
    return (F.min(row_fingerprint) != F.max(row_fingerprint)).alias("conflicted")
