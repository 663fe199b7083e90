"""Grid-based crime hotspot detection, independent of area boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.geo import (
    CELL_COLUMNS,
    explode_neighbor_cells,
    grid_cell,
    on_map,
)
from sirenlake.layers.aggregates import crime_counts
from sirenlake.operators.components import connected_components
from sirenlake.operators.frames import totals
from sirenlake.operators.materialize import materialize, materialize_with_metrics
from sirenlake.plans.views import open_tables

CELLS_PER_DEGREE = 500
HOT_Z_SCORE = 1.96


def score_grid_cells(
    crimes: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Compute the Getis-Ord z-score for each grid cell with at least one crime.

    The statistic covers the cell itself and any of its eight neighbors that contain a crime.
    """
    cells, stats = materialize_with_metrics(
        crimes.filter(on_map())
        .withColumns(grid_cell(cells_per_degree))
        .groupBy(*CELL_COLUMNS)
        .agg(
            *crime_counts(),
            F.sum("latitude").alias("latitude_sum"),
            F.sum("longitude").alias("longitude_sum"),
        ),
        cells=F.count("*"),
        mean=F.avg("crime_count"),
        deviation=F.when(
            F.min("crime_count") < F.max("crime_count"), F.stddev_pop("crime_count")
        ),
    )
    nearby_totals = (
        cells.select(explode_neighbor_cells(1), "crime_count")
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum("crime_count").alias("nearby_crimes"),
            F.count("*").alias("nearby_cells"),
        )
    )

    n_cells, mean, stddev = (
        F.lit(stats[name]) for name in ("cells", "mean", "deviation")
    )
    n_nearby = F.col("nearby_cells")
    standard_error = stddev * F.sqrt(
        F.try_divide(n_nearby * (n_cells - n_nearby), n_cells - 1)
    )
    z_score = F.try_divide(F.col("nearby_crimes") - mean * n_nearby, standard_error)
    return (
        cells.join(nearby_totals, CELL_COLUMNS)
        .withColumn("z_score", z_score)
        .withColumn("is_hot", F.coalesce(F.col("z_score") >= HOT_Z_SCORE, F.lit(False)))
    )


def merge_hotspot_cells(scored_cells: DataFrame) -> DataFrame:
    """Merge hotspot cells that share a side or corner into regions."""
    cell_id = F.concat_ws(":", *CELL_COLUMNS)
    hot_cells = materialize(scored_cells.filter("is_hot").withColumn("node", cell_id))
    edges = (
        hot_cells.select(F.col("node").alias("src"), explode_neighbor_cells(1))
        .join(hot_cells, CELL_COLUMNS, "left_semi")
        .withColumn("dst", cell_id)
    )
    regions = hot_cells.join(connected_components(edges), "node").groupBy("component")
    anchor_cell = F.min(F.struct(*CELL_COLUMNS))
    total_crimes = F.sum("crime_count")
    return regions.agg(
        anchor_cell["cell_row"].alias("anchor_row"),
        anchor_cell["cell_col"].alias("anchor_col"),
        F.count("*").alias("cell_count"),
        *totals("crime_count", "shooting_count"),
        (F.sum("latitude_sum") / total_crimes).alias("latitude"),
        (F.sum("longitude_sum") / total_crimes).alias("longitude"),
        F.max("z_score").alias("peak_z"),
    ).drop("component")


def crime_hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid cell that contains a crime, with its z-score and hotspot flag."""
    cells = score_grid_cells(open_tables(spark, data_dir).silver_crime)
    return cells.select(
        *CELL_COLUMNS, "crime_count", "nearby_crimes", "z_score", "is_hot"
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crime hotspot regions formed from adjacent hotspot cells."""
    return merge_hotspot_cells(
        score_grid_cells(open_tables(spark, data_dir).silver_crime)
    )
