"""Queries for the safety map layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.geo import (
    CELL_COLUMNS,
    explode_neighbor_cells,
    grid_cell,
    on_map,
)
from sirenlake.operators.frames import count_by, global_aggregate, totals
from sirenlake.operators.materialize import materialize
from sirenlake.plans.views import open_tables
from sirenlake.reports.areas import RATE_COLUMNS, filter_active_areas, unpivot_rates

SAMPLE_SIZE = 3_000
DENSITY_CELLS_PER_DEGREE = 500

_MIN_MARKER_SIZE = 10
_MARKER_SIZE_SCALE = 50


def area_rate_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crime, call and shooting rates at each active area's centroid for a bubble map."""
    areas_with_centroid = filter_active_areas(
        open_tables(spark, data_dir).safety_profile
    ).dropna(subset=["lat", "lon"])
    return unpivot_rates(areas_with_centroid, *RATE_COLUMNS).select(
        "neighborhood_name", "measure", "rate_per_10k", "lat", "lon", "total_population"
    )


def crime_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a marker per police neighborhood at its lowest `location_id`, sized by crime count."""
    tables = open_tables(spark, data_dir)
    markers = materialize(
        tables.location_counts.groupBy("neighborhood")
        .agg(*totals("crime_count"), F.min("location_id").alias("location_id"))
        .join(tables.dim_location.filter(on_map()).drop("neighborhood"), "location_id")
        .select("neighborhood", "crime_count", "latitude", "longitude")
    )
    relative_size = F.col("crime_count") / global_aggregate(
        markers, F.max("crime_count")
    )
    return markers.withColumn(
        "marker_size", relative_size * _MARKER_SIZE_SCALE + _MIN_MARKER_SIZE
    )


def call_location_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Uniformly sample calls with coordinates, ordering by hash for a deterministic result."""
    calls_with_coordinates = open_tables(spark, data_dir).silver_calls.dropna(
        subset=["latitude", "longitude"]
    )
    sampled_calls = calls_with_coordinates.orderBy(
        F.xxhash64("event_id"), "event_id"
    ).limit(size)
    return sampled_calls.select(
        "event_id", "call_datetime", "latitude", "longitude", on_map().alias("on_map")
    )


def call_density_grid(
    spark: SparkSession, data_dir: str, cells_per_degree: int = DENSITY_CELLS_PER_DEGREE
) -> DataFrame:
    """Count calls in the map bounds per grid cell and estimate density (3x3 binomial kernel)."""
    calls = open_tables(spark, data_dir).silver_calls.filter(on_map())
    counts = count_by(
        calls.withColumns(grid_cell(cells_per_degree)), *CELL_COLUMNS, name="calls"
    )
    return (
        counts.select(explode_neighbor_cells(1), "calls")
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.expr("sum(IF(steps = 0, calls, 0)) AS call_count"),
            F.expr(
                "sum(calls * CASE steps WHEN 0 THEN 4 WHEN 1 THEN 2 ELSE 1 END) / 16"
            ).alias("density"),
        )
    )
