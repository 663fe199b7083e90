"""Load a new census year into an existing lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.lake import catalog
from sirenlake.lake.store import Lake
from sirenlake.operators.frames import create_literal_df
from sirenlake.plans import cold_start, population, refresh
from sirenlake.sources.inputs import InputReader


def roll_over_census_year(lake: Lake, inputs: InputReader, acs_year: int) -> None:
    """Load one year of `census_rows`, then refresh the areas and every rate that depends on them.

    Existing area assignments are preserved; only calls without an area are backfilled. The year is
    marked complete last, so an interrupted run can be retried and a completed year is skipped.
    """
    load_log = lake.table(catalog.CENSUS_LOADS)
    is_target_year = F.col("acs_year") == acs_year
    if not load_log.read().filter(is_target_year).isEmpty():
        return
    counts = population.load_census_rows(
        lake, inputs.read("census_rows").filter(is_target_year)
    )
    refresh.refresh_areas(lake, inputs)
    refresh.repair_calls(lake)
    refresh.refresh_area_rates(lake)
    log_entry = acs_year, None, counts.read, counts.loaded, None, "complete"
    load_log.insert_new(
        create_literal_df(lake.spark, [log_entry], catalog.CENSUS_LOADS.schema)
    )


def census_year_rollover(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the lake without the latest census year, then load that year and report the changes.

    Each area is labeled 'new', 'updated' (has the new year's data) or 'kept' (retains older data).
    """
    lake = lake or Lake.scratch(spark)
    inputs = InputReader(spark, data_dir)
    census_df = inputs.read("census_rows")
    (latest_year,) = census_df.agg(F.max("acs_year")).first()
    is_latest = F.col("acs_year") == F.lit(latest_year)
    cold_start.build_lake(lake, inputs, census_df.filter(~is_latest))
    baseline_df = lake.read(catalog.SAFETY_PROFILE).selectExpr(
        "neighborhood_name",
        "total_population AS old_population",
        "crime_rate_per_10k AS old_crime_rate",
        "calls_911_rate_per_10k AS old_calls_rate",
    )
    if latest_year is not None:
        roll_over_census_year(lake, inputs, latest_year)

    area_years_df = lake.read(catalog.DIM_NEIGHBORHOOD).select(
        "neighborhood_name", "acs_year"
    )
    change = (
        F.when(F.isnull("old_population"), "new")
        .when(is_latest, "updated")
        .otherwise("kept")
    )
    return (
        lake.read(catalog.SAFETY_PROFILE)
        .join(area_years_df, "neighborhood_name")
        .join(baseline_df, "neighborhood_name", "left")
        .select(
            "neighborhood_name",
            change.alias("change"),
            *(
                "acs_year",
                "total_population",
                "poverty_pct",
                "total_crimes",
                "crime_rate_per_10k",
            ),
            *("total_911_calls", "calls_911_rate_per_10k", *baseline_df.columns[1:]),
        )
    )
