"""Station similarity: nearest neighbours, climate clusters and offsets from the province."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    stddev_pop,
    struct,
    transform,
)

from gaugehouse.forecast.features import build_station_windows
from gaugehouse.functions.exact import as_double, parse_exact, exact_sum
from gaugehouse.operators.ids import add_sequential_ids
from gaugehouse.operators.neighbours import nearest_neighbours
from gaugehouse.operators.staging import clean_numeric_strings, drop_null_rows
from gaugehouse.runtime import broadcast_if_small, materialize
from gaugehouse.schemas import STATION_KEY

CLIMATE_MEASURES = ["temperature_c", "humidity_pct", "wind_speed_avg"]


def find_similar_stations(daily: DataFrame, as_of: date, top_k: int = 3) -> DataFrame:
    """Find each station's ``top_k`` nearest neighbours by the last ten daily temperatures.

    Missing days are imputed with the mean of the station's other days in the window.
    """
    profile = transform(
        "temperatures", lambda temperature: coalesce(temperature, "window_mean_c")
    )
    profiles = build_station_windows(daily, as_of).withColumn("profile", profile)
    return nearest_neighbours(profiles, STATION_KEY, "profile", top_k).select(
        *STATION_KEY,
        "place",
        *(col(f"other.{column}").alias(f"other_{column}") for column in STATION_KEY),
        "distance",
    )


def cluster_stations_by_climate(
    readings: DataFrame, num_clusters: int = 5, max_iterations: int = 10
) -> DataFrame:
    """Cluster stations with k-means on their standardized mean temperature, humidity and wind.

    Centroids are initialized from equal-frequency temperature bins, so clusters are reproducible.
    Each iteration runs one aggregation over the stations and collects only the centroids and
    cluster sizes to the driver.
    """
    mean_exprs = (
        as_double(exact_sum(parse_exact(col(measure))), count(measure)).alias(measure)
        for measure in CLIMATE_MEASURES
    )
    cleaned = clean_numeric_strings(
        drop_null_rows(readings, ["city_code"]), CLIMATE_MEASURES
    )
    station_means = materialize(
        drop_null_rows(cleaned.groupBy("city_code").agg(*mean_exprs), CLIMATE_MEASURES)
    )
    num_stations, *moments = station_means.agg(
        count("*"),
        *(array(avg(measure), stddev_pop(measure)) for measure in CLIMATE_MEASURES),
    ).first()
    features = station_means.withColumn("warmth", col("temperature_c")).withColumns(
        {
            measure: (col(measure) - mean) / stddev if stddev else lit(0.0)
            for measure, (mean, stddev) in zip(CLIMATE_MEASURES, moments)
        }
    )

    ranked = add_sequential_ids(features, ["warmth", "city_code"], last_id=-1)
    centroids, sizes = _compute_centroids(
        ranked, floor(col("id") * num_clusters / max(num_stations, 1))
    )
    cluster_id = lit(0)
    for _ in range(max_iterations if centroids else 0):
        cluster_id = _nearest_centroid(centroids)
        previous_centroids = centroids
        centroids, sizes = _compute_centroids(features, cluster_id)
        if centroids == previous_centroids:
            break
    cluster_size = lit([sizes.get(i, 0) for i in range(num_clusters)])[cluster_id].cast(
        "long"
    )
    return features.select(
        "city_code", cluster_id.alias("cluster_no"), cluster_size.alias("cluster_size")
    )


def estimate_station_offsets(daily: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each station's temperature offset from its province, adjusting for missing days.

    Alternates between estimating province baselines and station offsets. The input is partitioned
    by station once, so each iteration shuffles or broadcasts only the baselines, one per province
    and day.
    """
    province_day_key = ["province_code", "input_date"]
    station_days = (
        daily.repartition(*STATION_KEY).sortWithinPartitions(*STATION_KEY).persist()
    )
    try:
        temperature = col("temperature_c")
        fitted = station_days.withColumn("offset", lit(0.0))
        for _ in range(iterations):
            baseline = avg(temperature - col("offset")).alias("level")
            baselines = broadcast_if_small(
                fitted.groupBy(province_day_key).agg(baseline)
            )
            offset = avg(temperature - col("level")).over(
                Window.partitionBy(STATION_KEY)
            )
            fitted = station_days.join(baselines, province_day_key).withColumn(
                "offset", offset
            )
        return materialize(
            fitted.groupBy(STATION_KEY).agg(
                count("*").alias("observed_days"),
                F.round(F.max("offset"), 6).alias("offset_c"),
            )
        )
    finally:
        station_days.unpersist()


def _compute_centroids(
    features: DataFrame, cluster_id: Column
) -> tuple[dict[int, list[float]], dict[int, int]]:
    """Return the centroid and size of each non-empty cluster."""
    centroid = array(*map(avg, CLIMATE_MEASURES)).alias("centre")
    clusters = (
        features.groupBy(cluster_id.alias("zone"))
        .agg(centroid, count("*").alias("size"))
        .collect()
    )
    return {row.zone: row.centre for row in clusters}, {
        row.zone: row.size for row in clusters
    }


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        deltas = [
            col(measure) - value for measure, value in zip(CLIMATE_MEASURES, centroid)
        ]
        return sum(delta * delta for delta in deltas)

    candidates = (
        struct(
            squared_distance(centroid).alias("distance"), lit(cluster_id).alias("zone")
        )
        for cluster_id, centroid in centroids.items()
    )
    return array_min(array(*candidates))["zone"]
