"""Exact nearest-center join.

The plane is divided into grid cells, each with a short list of candidate centers. A center is a
candidate if its minimum distance to the cell does not exceed the smallest maximum distance of any
center. Each point is then joined to its cell and compared with those candidates only.

With few centers, the lists are built on the driver and broadcast, so the points are not shuffled.
With many, Spark refines them from coarse cells to fine ones and joins them like any other table.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.geo import farthest_gap, nearest_gap, squared_length
from sirenlake.functions.numbers import is_finite
from sirenlake.operators.materialize import as_lookup, materialize

MAX_BROADCAST_CENTERS = 1_000
_MAX_BROADCAST_GRID_SIDE = 64

_REFINEMENT_FACTOR = 4
_MAX_REFINED_GRID_SIDE = 2**30
_TARGET_CANDIDATES_PER_CELL = 32

_OUTSIDE_GRID = -1
_MIN_SPAN_DEGREES = 1e-3
# Pad cells slightly so that floating-point rounding never prunes a valid candidate.
_MARGIN_DEGREES = 1e-9
_MARGIN_FACTOR = 1 + 1e-9


def with_nearest(
    points: DataFrame,
    centers: DataFrame,
    output_col: str,
    max_broadcast_centers: int = MAX_BROADCAST_CENTERS,
) -> DataFrame:
    """Add each point's nearest center by squared distance in degrees, with no distance limit.

    Ties go to the smallest center name. The result is null for a point without two finite
    coordinates, or if no center has finite coordinates.

    Args:
        points: DataFrame with `latitude` and `longitude`.
        centers: DataFrame with `center` (its name), `lat` and `lon`.
        output_col: Name of the column to add.
        max_broadcast_centers: Maximum number of centers for which the candidate lists are built
            on the driver and broadcast.
    """
    is_valid_center = is_finite(F.col("lat")) & is_finite(F.col("lon"))
    centers = centers.filter(is_valid_center).select("center", "lat", "lon")
    centers_head = centers.limit(max_broadcast_centers + 1).toArrow()
    if centers_head.num_rows == 0:
        return points.withColumn(output_col, F.lit(None).cast("string"))

    is_valid_point = is_finite(F.col("latitude")) & is_finite(F.col("longitude"))
    if centers_head.num_rows <= max_broadcast_centers:
        grid, candidate_lists = _build_broadcast_candidates(
            points.sparkSession, centers_head
        )
    else:
        grid, candidate_lists = _build_refined_candidates(
            points.filter(is_valid_point), centers
        )

    def distance_key(center: Column) -> Column:
        dlat = F.col("latitude") - center["lat"]
        dlon = F.col("longitude") - center["lon"]
        return F.struct(squared_length(dlat, dlon), center["center"].alias("center"))

    # Valid points always match a center. Making this non-nullable lets null filters skip the search.
    nearest = F.coalesce(
        F.array_min(F.transform("_centers", distance_key))["center"], F.lit("")
    )
    return (
        points.withColumn("_cell", grid.cell())
        .join(candidate_lists, "_cell", "left")
        .withColumn(output_col, F.when(is_valid_point, nearest))
        .drop("_cell", "_centers")
    )


@dataclass(frozen=True)
class _Grid:
    """A square grid `span` degrees wide, with `side` by `side` cells numbered in row-major order."""

    south: float
    west: float
    span: float
    side: int

    @property
    def step(self) -> float:
        return self.span / self.side

    def refined(self) -> "_Grid":
        return _Grid(self.south, self.west, self.span, self.side * _REFINEMENT_FACTOR)

    def cell(self) -> Column:
        row = (F.col("latitude") - self.south) / self.step
        column = (F.col("longitude") - self.west) / self.step
        in_bounds = (F.least(row, column) >= 0) & (F.greatest(row, column) < self.side)
        return F.when(in_bounds, F.floor(row) * self.side + F.floor(column)).otherwise(
            _OUTSIDE_GRID
        )


def _build_broadcast_candidates(
    spark: SparkSession, centers: pa.Table
) -> tuple[_Grid, DataFrame]:
    """Build per-cell candidate lists on the driver, for a grid covering the bulk of the centers.

    Every center is a candidate for points outside the grid.
    """
    positions = np.column_stack([centers["lat"].to_numpy(), centers["lon"].to_numpy()])
    q1, q3 = np.quantile(positions, [0.25, 0.75], axis=0)
    span = max(3 * float((q3 - q1).max()), _MIN_SPAN_DEGREES)
    south, west = ((q1 + q3 - span) / 2).tolist()
    side = min(math.ceil(4 * math.sqrt(len(positions))), _MAX_BROADCAST_GRID_SIDE)
    grid = _Grid(south, west, span, side)

    def squared_distance_bounds(
        origin: float, coords: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        midpoint_dist = np.abs(
            origin + (np.arange(side)[:, None] + 0.5) * grid.step - coords
        )
        half_width = grid.step / 2 + _MARGIN_DEGREES
        return (
            np.maximum(midpoint_dist - half_width, 0) ** 2,
            (midpoint_dist + half_width) ** 2,
        )

    min_dlat_sq, max_dlat_sq = squared_distance_bounds(south, positions[:, 0])
    min_dlon_sq, max_dlon_sq = squared_distance_bounds(west, positions[:, 1])
    upper_bound = (max_dlat_sq[:, None] + max_dlon_sq).min(
        axis=2, keepdims=True
    ) * _MARGIN_FACTOR
    cell_mask = (min_dlat_sq[:, None] + min_dlon_sq <= upper_bound).reshape(
        side * side, -1
    )
    candidate_mask = np.vstack([np.ones(len(positions), dtype=bool), cell_mask])

    candidates = (
        centers.to_struct_array().combine_chunks().take(candidate_mask.nonzero()[1])
    )
    offsets = np.concatenate([[0], candidate_mask.sum(axis=1).cumsum()])
    candidate_lists = {
        "_cell": np.arange(_OUTSIDE_GRID, side * side),
        "_centers": pa.ListArray.from_arrays(offsets, candidates),
    }
    return grid, F.broadcast(spark.createDataFrame(pa.table(candidate_lists)))


def _build_refined_candidates(
    points: DataFrame, centers: DataFrame
) -> tuple[_Grid, DataFrame]:
    """Build candidate lists for occupied cells, refining the grid until the lists are short."""
    locations = materialize(points.select("latitude", "longitude").distinct())
    bbox_aggs = [
        agg_fn(axis) for axis in locations.columns for agg_fn in (F.min, F.max)
    ]
    south, north, west, east = (
        bound or 0.0 for bound in locations.agg(*bbox_aggs).first()
    )
    grid = _Grid(
        south, west, 2 * max(north - south, east - west, _MIN_SPAN_DEGREES), side=1
    )

    candidates = centers.withColumn("_cell", F.lit(0))
    while grid.side < _MAX_REFINED_GRID_SIDE:
        candidates = materialize(_split_cells(locations, candidates, grid))
        grid = grid.refined()
        if (
            candidates.groupBy("_cell")
            .count()
            .filter(F.col("count") > _TARGET_CANDIDATES_PER_CELL)
            .isEmpty()
        ):
            break
    candidate_lists = candidates.groupBy("_cell").agg(
        F.collect_list(F.struct("center", "lat", "lon")).alias("_centers")
    )
    return grid, as_lookup(candidate_lists)


def _split_cells(
    locations: DataFrame, candidates: DataFrame, coarse_grid: _Grid
) -> DataFrame:
    """Propagate candidates to occupied child cells and prune those that cannot be nearest."""
    fine_grid = coarse_grid.refined()
    child_cells = locations.select(
        coarse_grid.cell().alias("_parent"), fine_grid.cell().alias("_cell")
    ).distinct()
    parent_candidates = candidates.groupBy(
        F.col("_cell").alias("_parent"), "lat", "lon"
    ).agg(F.min("center").alias("center"))
    pairs = child_cells.join(parent_candidates, "_parent")

    def coord_with_bounds(
        coord_col: str, origin: float, index: Column
    ) -> tuple[Column, Column, Column]:
        low = origin + index * fine_grid.step
        return (
            F.col(coord_col),
            low - _MARGIN_DEGREES,
            low + fine_grid.step + _MARGIN_DEGREES,
        )

    lat_args = coord_with_bounds(
        "lat", fine_grid.south, F.expr(f"_cell div {fine_grid.side}")
    )
    lon_args = coord_with_bounds("lon", fine_grid.west, F.col("_cell") % fine_grid.side)
    min_dist_sq = squared_length(nearest_gap(*lat_args), nearest_gap(*lon_args))
    max_dist_sq = squared_length(farthest_gap(*lat_args), farthest_gap(*lon_args))
    bounds = pairs.groupBy("_cell").agg(
        (F.min(max_dist_sq) * _MARGIN_FACTOR).alias("_bound")
    )
    return (
        pairs.join(bounds, "_cell")
        .filter(min_dist_sq <= F.col("_bound"))
        .drop("_parent", "_bound")
    )
