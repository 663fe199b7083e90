"""Audits of the manually maintained bridge table between police neighborhoods and census areas."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.layers.dimensions import get_area_centroids
from sirenlake.operators.frames import union_by_name, totals
from sirenlake.operators.nearest import with_nearest
from sirenlake.plans.views import open_tables


def bridge_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched area names on either side of the bridge, with the affected crime counts."""
    tables = open_tables(spark, data_dir)
    bridge = tables.area_bridge
    sources = tables.neighborhood_counts.withColumnRenamed("neighborhood", "src_area")
    targets = tables.dim_demographics.select(
        F.col("neighborhood_name").alias("dst_area")
    )

    def find_unmatched(
        issue: str, join_key: str, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        unmatched = left.join(right, join_key, "left_anti")
        return unmatched.withColumns(
            {"issue": F.lit(issue), "area_name": F.col(join_key)}
        )

    issue_dfs = [
        find_unmatched("unmapped_neighborhood", "src_area", sources, bridge),
        find_unmatched("unused_source", "src_area", bridge, sources),
        find_unmatched(
            "unknown_target",
            "dst_area",
            bridge.join(sources, "src_area", "left"),
            targets,
        ),
        find_unmatched("unreached_area", "dst_area", targets, bridge),
    ]
    return (
        union_by_name(issue_dfs)
        .groupBy("issue", "area_name")
        .agg(*totals("crime_count"))
    )


def area_assignment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nearest-centroid assignments of each neighborhood's crimes with the bridge table."""
    tables = open_tables(spark, data_dir)
    crimes = tables.crime_counts(
        place=F.struct("neighborhood", "latitude", "longitude")
    )
    crimes = crimes.select("place.*", "crime_count")
    assigned = with_nearest(
        crimes, get_area_centroids(tables.dim_neighborhood), "nearest_area"
    )
    join_keys = ["neighborhood", "nearest_area"]
    counts = (
        assigned.groupBy(*join_keys)
        .agg(*totals("crime_count"))
        .filter(F.isnotnull("nearest_area"))
    )
    bridge_pairs = tables.area_bridge.toDF(*join_keys).withColumn(
        "in_bridge", F.lit(True)
    )
    neighborhood_crimes = F.sum("crime_count").over(Window.partitionBy("neighborhood"))
    return (
        counts.withColumn("share", F.col("crime_count") / neighborhood_crimes)
        .join(bridge_pairs, join_keys, "left")
        .fillna(False, ["in_bridge"])
    )
