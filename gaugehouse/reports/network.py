"""Station network reports: directory, change history and reporting coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from gaugehouse.operators.components import connected_components
from gaugehouse.operators.daily import filter_complete_keys
from gaugehouse.operators.dimensions import (
    get_effective_snapshot_dates,
    filter_valid_stations,
)
from gaugehouse.operators.history import (
    STATIONS,
    find_conflicting_rows,
    build_snapshot_intervals,
)
from gaugehouse.operators.incremental import collect_distinct_dates
from gaugehouse.operators.staging import drop_null_rows
from gaugehouse.runtime import run_concurrently, materialize
from gaugehouse.schemas import STATION_KEY, STATION_DAY_KEY


def build_station_directory(stations: DataFrame, provinces: DataFrame) -> DataFrame:
    """Enrich the station dimension with local and English province names."""
    return stations.join(provinces.drop("url"), "province_code", "left").select(
        "city_code",
        "city_name",
        "city_en",
        "province_code",
        "province_name",
        "province_en",
        "url",
    )


def find_key_conflicts(station_snapshots: DataFrame) -> DataFrame:
    """Find station codes with conflicting rows in a snapshot and count the variants per column."""
    aliases = dict(
        zip(STATIONS.tracked, ["name_variants", "province_variants", "url_variants"])
    )
    return (
        find_conflicting_rows(filter_valid_stations(station_snapshots), STATIONS)
        .groupBy("list_date", "city_code")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("variants"),
            # Wrap each column in a struct so that null counts as a distinct value.
            *(
                count_distinct(struct(column)).alias(alias)
                for column, alias in aliases.items()
            ),
        )
    )


def build_change_log(station_snapshots: DataFrame) -> DataFrame:
    """List the stations added, returned, removed or changed between consecutive snapshots.

    Each value is flagged as ``now`` in its own snapshot and as ``before`` in the next. A value with
    only one flag is a change, which avoids collecting each station code's values into a set.
    """
    valid_stations = filter_valid_stations(station_snapshots)
    intervals = build_snapshot_intervals(
        valid_stations, sorted(collect_distinct_dates(valid_stations, "list_date"))
    )
    tracked_values = valid_stations.join(intervals, "list_date").unpivot(
        ["city_code", "list_date", "next_date"],
        list(STATIONS.tracked),
        "column_name",
        "value",
    )
    exploded_values = tracked_values.select(
        "city_code",
        "column_name",
        "value",
        posexplode(array("list_date", "next_date")).alias("lists_ago", "list_date"),
    )
    presence_flags = (
        drop_null_rows(exploded_values, ["list_date"])
        .groupBy("list_date", "city_code", "column_name", "value")
        .agg(
            (F.min("lists_ago") == 0).alias("now"),
            (F.max("lists_ago") == 1).alias("before"),
        )
    )
    in_current = col("now")
    in_previous = col("before")
    change_exprs = (
        when(
            bool_or((col("column_name") == column) & (in_current != in_previous)),
            column,
        )
        for column in STATIONS.tracked
    )
    changes = (
        presence_flags.groupBy("list_date", "city_code")
        .agg(
            bool_or(in_current).alias("now"),
            bool_or(in_previous).alias("before"),
            concat_ws(",", *change_exprs).alias("columns"),
        )
        .filter(col("columns") != "")
    )
    first_listed = F.min("list_date").over(Window.partitionBy("city_code"))
    change_kind = (
        when(in_current & in_previous, "changed")
        .when(in_previous, "removed")
        .when(col("list_date") == first_listed, "added")
        .otherwise("returned")
    )
    changed_columns = when(in_current & in_previous, col("columns")).alias(
        "changed_columns"
    )
    return changes.select(
        "list_date", "city_code", change_kind.alias("change_kind"), changed_columns
    )


def label_readings(
    readings: DataFrame, station_snapshots: DataFrame, province_snapshots: DataFrame
) -> DataFrame:
    """Add the station name, province name and listing status as of each reading's date.

    The snapshots are reduced to one row per join key and materialized, so readings are shuffled
    only if a lookup is too large to broadcast. Spark's skew join handling then splits any hot key.
    """
    reading_dates = collect_distinct_dates(readings)

    def build_daily_lookup(
        snapshots: DataFrame, valid_rows: DataFrame, key_column: str, *agg_exprs
    ) -> DataFrame:
        effective_rows = valid_rows.join(
            get_effective_snapshot_dates(snapshots, reading_dates), "list_date"
        )
        return materialize(
            effective_rows.groupBy("input_date", key_column).agg(*agg_exprs)
        )

    station_lookup, province_lookup = run_concurrently(
        readings.sparkSession,
        lambda: build_daily_lookup(
            station_snapshots,
            filter_valid_stations(station_snapshots),
            "city_code",
            F.min("city_name").alias("city_name"),
            collect_set("province_code").alias("listed_in"),
        ),
        lambda: build_daily_lookup(
            province_snapshots,
            province_snapshots,
            "province_code",
            F.min("province_name").alias("province_name"),
        ),
    )
    listing_status = (
        when(array_contains("listed_in", col("province_code")), "listed")
        .when(col("listed_in").isNotNull(), "other_province")
        .otherwise("unlisted")
    )
    return (
        readings.join(station_lookup, ["input_date", "city_code"], "left")
        .join(province_lookup, ["input_date", "province_code"], "left")
        .select(
            *readings.columns,
            "city_name",
            "province_name",
            listing_status.alias("listing"),
        )
    )


def compute_network_coverage(
    station_snapshots: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compare active and reporting station counts per province and day."""
    snapshot_dates = get_effective_snapshot_dates(
        station_snapshots, collect_distinct_dates(readings)
    )
    listed = drop_null_rows(filter_valid_stations(station_snapshots), STATION_KEY).join(
        snapshot_dates, "list_date"
    )
    tagged_keys = listed.select(*STATION_DAY_KEY, lit(True).alias("on_list")).union(
        filter_complete_keys(readings).select(*STATION_DAY_KEY, lit(False))
    )
    station_flags = tagged_keys.groupBy(STATION_DAY_KEY).agg(
        bool_or("on_list").alias("in_use"), bool_or(~col("on_list")).alias("reported")
    )
    is_active = col("in_use")
    province_counts = station_flags.groupBy("input_date", "province_code").agg(
        count_if(is_active).alias("in_use"),
        count_if(is_active & col("reported")).alias("reporting"),
        count_if(~is_active).alias("unlisted"),
    )
    return province_counts.withColumn("coverage", try_divide("reporting", "in_use"))


def build_station_lineage(station_snapshots: DataFrame) -> DataFrame:
    """Group station codes that refer to the same site, matching on name within a province.

    Each code is linked to the smallest code sharing its name rather than pairwise, so the number
    of edges for a common name is linear in its number of codes.
    """
    valid_stations = filter_valid_stations(station_snapshots)
    site_key = ["province_code", "city_name"]
    named_stations = drop_null_rows(valid_stations, site_key).filter(
        col("city_name") != ""
    )
    hubs = (
        named_stations.groupBy(site_key)
        .agg(F.min("city_code").alias("hub"), F.max("city_code").alias("last"))
        .filter("hub != last")
        .drop("last")
    )
    edges = (
        named_stations.select(*site_key, "city_code")
        .distinct()
        .join(materialize(hubs), site_key)
    )
    components = connected_components(edges.drop(*site_key)).toDF(
        "city_code", "component"
    )

    listing_ranges = valid_stations.groupBy("city_code").agg(
        F.min("list_date").alias("first_listed"),
        F.max("list_date").alias("last_listed"),
    )
    lineages = components.groupBy("component").agg(
        F.min("city_code").alias("lineage_code"), count("*").alias("lineage_size")
    )
    lineage_lookup = components.join(materialize(lineages), "component")
    return listing_ranges.join(lineage_lookup, "city_code", "left").select(
        "city_code",
        coalesce("lineage_code", "city_code").alias("lineage_code"),
        coalesce("lineage_size", lit(1)).alias("lineage_size"),
        "first_listed",
        "last_listed",
    )
