"""Districts: connected components of the area bridge, used to avoid double counting crimes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.numbers import exact_rate_per_10k
from sirenlake.operators.components import connected_components
from sirenlake.operators.frames import union_by_name, totals
from sirenlake.plans.views import open_tables


def build_districts(
    bridge: DataFrame, crimes: DataFrame, dim_demographics: DataFrame
) -> DataFrame:
    """Group bridge areas into connected components and sum crimes and population for each.

    `crimes` holds one `crime_count` per police `neighborhood`.
    """
    edges = bridge.selectExpr(
        "*", "'police:' || src_area AS src", "'census:' || dst_area AS dst"
    )
    labeled_edges = edges.join(
        connected_components(edges).withColumnRenamed("node", "src"), "src"
    )

    def join_area_metrics(join_key: str, metrics: DataFrame) -> DataFrame:
        return (
            labeled_edges.select("component", join_key)
            .distinct()
            .join(metrics, join_key, "left")
        )

    police = crimes.selectExpr(
        "neighborhood AS src_area", "crime_count AS total_crimes"
    )
    census = dim_demographics.selectExpr(
        "neighborhood_name AS dst_area", "total_population"
    )
    rate = exact_rate_per_10k(F.col("total_crimes"), F.col("total_population"))
    return (
        union_by_name(
            [
                join_area_metrics("src_area", police),
                join_area_metrics("dst_area", census),
            ]
        )
        .groupBy("component")
        .agg(
            F.min("dst_area").alias("group_name"),
            F.count("src_area").alias("src_count"),
            F.count("dst_area").alias("dst_count"),
            *totals("total_crimes", "total_population"),
        )
        .drop("component")
        .withColumn("crime_rate_per_10k", rate)
    )


def bridge_area_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the districts formed by the area bridge, with crime rates free of double counting."""
    tables = open_tables(spark, data_dir)
    return build_districts(
        tables.area_bridge, tables.neighborhood_counts, tables.dim_demographics
    )
