"""Standby post placement to maximize emergency call coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.geo import (
    CELL_COLUMNS,
    explode_neighbor_cells,
    grid_cell,
    on_map,
)
from sirenlake.operators.frames import count_by, create_literal_df
from sirenlake.operators.materialize import materialize_with_metrics
from sirenlake.plans.views import open_tables

NUM_POSTS = 12
COVERAGE_RADIUS_CELLS = 2
CELLS_PER_DEGREE = 200

_PICK_SCHEMA = (
    "pick int, cell_row int, cell_col int, new_calls bigint, covered_share double"
)

Cell = tuple[int, int]


def place_posts(
    calls: DataFrame, num_posts: int = NUM_POSTS, radius: int = COVERAGE_RADIUS_CELLS
) -> DataFrame:
    """Place posts by greedy maximum coverage, selecting the highest marginal gain at each step.

    A post covers the calls at most `radius` rows and columns away. Ties go to the smallest cell.
    """
    located_calls = calls.filter(on_map()).withColumns(grid_cell(CELLS_PER_DEGREE))
    cells, metrics = materialize_with_metrics(
        count_by(located_calls, *CELL_COLUMNS, name="calls"), calls=F.sum("calls")
    )
    candidates = _collect_candidate_cells(cells, num_posts, radius)

    selected = []
    covered: dict[Cell, int] = {}

    def marginal_gain(post: Cell) -> int:
        return sum(
            count for cell, count in candidates[post].items() if cell not in covered
        )

    while len(selected) < num_posts and sum(covered.values()) < (metrics["calls"] or 0):
        best_cell = max(sorted(candidates), key=marginal_gain)
        gain = marginal_gain(best_cell)
        covered |= candidates[best_cell]
        selected.append(
            (
                len(selected) + 1,
                *best_cell,
                gain,
                sum(covered.values()) / metrics["calls"],
            )
        )
    return create_literal_df(calls.sparkSession, selected, _PICK_SCHEMA)


def _collect_candidate_cells(
    cells: DataFrame, num_posts: int, radius: int
) -> dict[Cell, dict[Cell, int]]:
    """Collect the top-scoring candidate cells, each with the per-cell call counts it covers.

    Selecting a post only lowers scores within twice its radius. Collecting more cells than earlier
    selections can affect guarantees that one keeps its full score and outranks all omitted cells.
    The pruning is therefore exact, and the candidate limit depends only on the parameters.
    """
    max_candidates = (num_posts - 1) * (4 * radius + 1) ** 2 + 1
    scored = (
        cells.select(
            F.struct(*CELL_COLUMNS, "calls").alias("reached"),
            explode_neighbor_cells(radius),
        )
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum("reached.calls").alias("score"),
            F.collect_list("reached").alias("reached"),
            (F.min("steps") == 0).alias("has_calls"),
        )
        .filter("has_calls")
    )
    return {
        (post.cell_row, post.cell_col): {
            (row, col): count for row, col, count in post.reached
        }
        for post in scored.orderBy(F.desc("score"), *CELL_COLUMNS).take(max_candidates)
    }


def response_post_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 12 standby posts, with newly covered calls and cumulative coverage for each."""
    return place_posts(open_tables(spark, data_dir).silver_calls)
