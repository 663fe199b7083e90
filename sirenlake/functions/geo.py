"""Geospatial expressions in unprojected degrees: bounding box, grid cells and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sirenlake.settings import MAP_LATITUDE_RANGE, MAP_LONGITUDE_RANGE

CELL_COLUMNS = ["cell_row", "cell_col"]

# Maximum valid absolute value of each coordinate.
COORDINATE_LIMITS = {"latitude": 90.0, "longitude": 180.0}


def on_map() -> Column:
    """Check whether `latitude` and `longitude` are within the map's bounding box.

    Filtering on this predicate drops rows with null coordinates.
    """
    return F.col("latitude").between(*MAP_LATITUDE_RANGE) & F.col("longitude").between(
        *MAP_LONGITUDE_RANGE
    )


def grid_cell(cells_per_degree: float) -> dict[str, Column]:
    """Return `cell_row` and `cell_col` for the square grid cell containing the coordinates."""
    return {
        "cell_row": F.floor(F.col("latitude") * cells_per_degree).cast("int"),
        "cell_col": F.floor(F.col("longitude") * cells_per_degree).cast("int"),
    }


def explode_neighbor_cells(radius: int) -> Column:
    """Explode a grid cell into all cells within `radius` rows and columns, including itself.

    Produces `cell_row`, `cell_col` and `steps`, the Manhattan distance from the original cell.
    """
    offsets = range(-radius, radius + 1)
    cell_structs = ", ".join(
        f"struct(cell_row + {row_offset} AS cell_row, cell_col + {col_offset} AS cell_col, "
        f"{abs(row_offset) + abs(col_offset)} AS steps)"
        for row_offset in offsets
        for col_offset in offsets
    )
    return F.inline(F.expr(f"array({cell_structs})"))


def squared_length(lat_delta: Column, lon_delta: Column) -> Column:
    """Return the squared Euclidean distance for latitude and longitude deltas in degrees."""
    return lat_delta * lat_delta + lon_delta * lon_delta


def nearest_gap(value: Column, low: Column, high: Column) -> Column:
    """Return the minimum distance from a value to an interval, or 0 if it is inside."""
    return F.greatest(low - value, value - high, F.lit(0.0))


def farthest_gap(value: Column, low: Column, high: Column) -> Column:
    """Return the maximum distance from a value to any point in an interval."""
    return F.greatest(value - low, high - value)
