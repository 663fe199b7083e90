"""K-means (Lloyd's algorithm) for refining area centroids and clustering hourly call profiles."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.geo import on_map
from sirenlake.layers.dimensions import get_area_centroids
from sirenlake.operators.frames import count_by, union_by_name, totals
from sirenlake.operators.materialize import materialize
from sirenlake.operators.nearest import with_nearest
from sirenlake.plans.views import open_tables

CENTROID_ITERATIONS = 10
HOURLY_PATTERN_CLUSTERS = 3
HOURLY_PATTERN_MIN_CALLS = 20

_HOURS = range(24)

Profile = list[float]


def refine_centers(calls: DataFrame, centers: DataFrame, iterations: int) -> DataFrame:
    """Iteratively move each center to the mean position of its assigned calls.

    Calls with valid coordinates are pre-aggregated into weighted points, then assigned to their
    nearest center in each iteration. A center with no assigned calls keeps its position.
    Returns `center`, `lat`, `lon` and the `call_count` of the last assignment.
    """
    located_calls = calls.filter(on_map())
    points = materialize(
        count_by(located_calls, "latitude", "longitude", name="call_count")
    )

    def weighted_mean(point_col: str, center_col: str) -> Column:
        mean = F.sum(F.col(point_col) * F.col("call_count")) / F.sum("call_count")
        return F.coalesce(mean, F.max(center_col)).alias(center_col)

    aggs = [
        weighted_mean("latitude", "lat"),
        weighted_mean("longitude", "lon"),
        *totals("call_count"),
    ]
    for _ in range(iterations):
        assigned = with_nearest(points, centers, "center")
        members = union_by_name([assigned, centers.select("center", "lat", "lon")])
        centers = materialize(members.groupBy("center").agg(*aggs)).dropna(
            subset=["center"]
        )
    return centers


def refined_area_centroids(
    spark: SparkSession, data_dir: str, iterations: int = CENTROID_ITERATIONS
) -> DataFrame:
    """Refine the area centroids using observed emergency call locations."""
    tables = open_tables(spark, data_dir)
    initial_centers = get_area_centroids(tables.dim_neighborhood)
    refined_centers = refine_centers(tables.silver_calls, initial_centers, iterations)
    return (
        initial_centers.toDF("center", "start_lat", "start_lon")
        .join(refined_centers, "center")
        .withColumnRenamed("center", "neighborhood_name")
    )


def hourly_profiles(
    call_facts: DataFrame, min_calls: int = HOURLY_PATTERN_MIN_CALLS
) -> DataFrame:
    """Return `peak_hour` and `profile` (call share by hour) for areas with at least `min_calls`."""
    hourly_counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in _HOURS)
    return (
        call_facts.groupBy("neighborhood_name")
        .agg(
            F.count("*").alias("call_count"),
            F.expr(f"array({hourly_counts_sql})").alias("per_hour"),
        )
        .filter(F.isnotnull("neighborhood_name") & (F.col("call_count") >= min_calls))
        .selectExpr(
            "neighborhood_name",
            "call_count",
            "int(array_position(per_hour, array_max(per_hour)) - 1) AS peak_hour",
            "transform(per_hour, calls -> calls / call_count) AS profile",
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = HOURLY_PATTERN_CLUSTERS
) -> DataFrame:
    """Cluster areas by hourly profile using k-means with farthest-first initialization.

    Starts from the global mean, adds the profile farthest from all centers as each new center, and
    iterates until convergence. Unlike MLlib's KMeans, this does not depend on partitioning and
    leaves no cluster empty. Only the centers are collected to the driver.
    """
    profiles = materialize(profiles)
    centers: list[Profile] = []
    means = _cluster_means(profiles, F.lit(1))
    while means != centers:
        centers = means
        while len(centers) < num_clusters and (
            new_center := _find_farthest_profile(profiles, centers)
        ):
            centers = [*centers, new_center]
        means = _cluster_means(profiles, _nearest_center(centers)["cluster"])

    nearest = _nearest_center(centers)
    return profiles.withColumns(
        {"cluster": nearest["cluster"], "distance": F.sqrt(nearest["squared"])}
    ).drop("profile")


def _nearest_center(centers: list[Profile]) -> Column:
    """Return a struct of the nearest center's `squared` distance and 1-based `cluster` ID."""
    centers_sql = f"from_json('{json.dumps(centers)}', 'array<array<double>>')"
    return F.expr(f"""array_min(transform({centers_sql}, (center, at) -> struct(
            aggregate(zip_with(profile, center, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d)
                AS squared,
            at + 1 AS cluster)))""")


def _cluster_means(profiles: DataFrame, cluster: Column) -> list[Profile]:
    """Return each non-empty cluster's exact mean profile, ordered by minimum neighborhood name."""
    mean_sql = ", ".join(
        f"double(avg(CAST(profile[{hour}] AS decimal(19,18))))" for hour in _HOURS
    )
    means = profiles.groupBy(cluster.alias("cluster")).agg(
        F.min("neighborhood_name").alias("name"),
        F.expr(f"array({mean_sql})").alias("mean"),
    )
    return [row.mean for row in sorted(means.collect(), key=lambda row: row.name)]


def _find_farthest_profile(
    profiles: DataFrame, centers: list[Profile]
) -> Profile | None:
    """Return the profile farthest from its nearest center, or None if all are already centers."""
    candidates = profiles.withColumn(
        "squared", _nearest_center(centers)["squared"]
    ).filter("squared > 1e-24")
    farthest = candidates.orderBy(F.desc("squared"), "neighborhood_name").first()
    return farthest and farthest.profile


def area_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster areas by hourly call profile, so that similar areas can share a shift plan."""
    return cluster_profiles(hourly_profiles(open_tables(spark, data_dir).fact_calls))
