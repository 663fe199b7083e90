"""Location-based imputation of missing police neighborhoods in crime records.

The model uses weighted voting on a multi-resolution grid. At each resolution, a training record
votes for its neighborhood under two keys: its cell alone, and its cell combined with its beat. A
location is assigned the neighborhood with the highest total across its cells, with finer cells
weighted more. This approximates a nearest-neighbor classifier using only counts and an equi-join.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.feeds import CRIME
from sirenlake.functions.geo import CELL_COLUMNS, grid_cell, on_map
from sirenlake.operators.frames import count_by, global_aggregate, totals
from sirenlake.operators.lookup import Lookup
from sirenlake.operators.materialize import as_lookup, materialize, spool
from sirenlake.plans.views import open_tables

TRAINING_END = datetime(2025, 10, 1, tzinfo=UTC)

_FINEST_CELLS_PER_DEGREE = 1_600
# Cell widths as multiples of the finest cell. Votes are weighted by 1 / width.
_CELL_WIDTHS = (1, 4, 16, 64, 1_024)
# Added to a cell's crime count in the vote denominator to limit the influence of a single outlier.
_VOTE_SMOOTHING = 2

_LOCATION_KEY = [*CELL_COLUMNS, "unit"]

# A task holds one sum per (location, neighborhood) pair.
_SUMS_PER_TASK = 250_000


def _explode_weighted_cells() -> Column:
    """Explode a location into one row per containing `cell`, with its vote `weight`.

    Cells keyed by beat are offset by half a width, so that the grids' boundaries do not coincide.
    """
    cells_sql = ", ".join(
        f"struct(concat_ws(':', {width}, floor((cell_row + {offset}) / {width}), "
        f"floor((cell_col + {offset}) / {width}), {unit}) AS cell, 1D / {width} AS weight)"
        for width in _CELL_WIDTHS
        for unit, offset in (("NULL", 0), ("unit", width // 2))
    )
    return F.inline(F.expr(f"array({cells_sql})"))


def _with_location_key(crimes: DataFrame) -> DataFrame:
    unit = F.concat_ws("|", "precinct", "sector", "beat")
    return crimes.withColumns({**grid_cell(_FINEST_CELLS_PER_DEGREE), "unit": unit})


def _top_voted_neighborhood(weight: str) -> Column:
    return F.min(F.struct(-F.col(weight), "neighborhood"))["neighborhood"]


def predict_neighborhoods(training: DataFrame, crimes: DataFrame) -> DataFrame:
    """Add `predicted_neighborhood`, using the most common label if no training data is nearby."""
    examples = materialize(
        count_by(
            _with_location_key(training), *_LOCATION_KEY, "neighborhood", name="crimes"
        )
    )
    vote_counts = (
        examples.select(_explode_weighted_cells(), "neighborhood", "crimes")
        .groupBy("cell", "neighborhood")
        .agg(*totals("crimes"))
    )
    votes_by_cell = vote_counts.groupBy("cell").agg(
        F.sum("crimes").alias("cell_crimes"),
        F.collect_list(F.struct("neighborhood", "crimes")).alias("tallies"),
    )
    weighted_vote = (
        F.col("weight") * F.col("crimes") / (F.col("cell_crimes") + _VOTE_SMOOTHING)
    )

    keyed_crimes = _with_location_key(crimes)
    locations, num_locations = spool(keyed_crimes.select(*_LOCATION_KEY).distinct())
    label_counts, num_labels = spool(
        examples.groupBy("neighborhood").agg(*totals("crimes"))
    )
    # The coarsest cells fan out to nearly every label, but Spark would size tasks by locations only.
    num_partitions = num_locations * num_labels // _SUMS_PER_TASK + 1
    predictions = (
        Lookup.of(votes_by_cell)
        .join(
            locations.repartition(num_partitions, *_LOCATION_KEY).select(
                *_LOCATION_KEY, _explode_weighted_cells()
            )
        )
        .repartition(num_partitions, *_LOCATION_KEY)
        .select("*", F.inline("tallies"))
        .groupBy(*_LOCATION_KEY, "neighborhood")
        .agg(F.sum(weighted_vote.cast("decimal(13,12)")).alias("votes"))
        .groupBy(*_LOCATION_KEY)
        .agg(_top_voted_neighborhood("votes").alias("winner"))
    )
    most_common_label = global_aggregate(
        label_counts, _top_voted_neighborhood("crimes")
    )
    return keyed_crimes.join(as_lookup(predictions), _LOCATION_KEY, "left").select(
        *crimes.columns,
        F.coalesce("winner", most_common_label).alias("predicted_neighborhood"),
    )


def neighborhood_imputation(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Impute the neighborhood of crimes with valid coordinates that were rejected for lacking one.

    Valid records from `training_end` onward are held out and also scored, to evaluate accuracy.
    """
    crimes = materialize(
        open_tables(spark, data_dir)
        .checked(CRIME)
        .filter(on_map() & F.expr("reason IS NULL OR reason = 'neighborhood'"))
        .select(
            "offense_id",
            F.when(F.isnotnull("reason"), "imputed")
            .when(F.col("report_date_time") >= training_end, "test")
            .otherwise("training")
            .alias("role"),
            F.when(F.isnull("reason"), F.col("neighborhood")).alias("neighborhood"),
            "latitude",
            "longitude",
            "precinct",
            "sector",
            "beat",
        )
    )
    is_training = F.col("role") == "training"
    return predict_neighborhoods(
        crimes.filter(is_training), crimes.filter(~is_training)
    ).selectExpr(
        "offense_id",
        "role",
        "neighborhood AS actual_neighborhood",
        "predicted_neighborhood",
    )
