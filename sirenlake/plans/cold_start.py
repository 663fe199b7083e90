"""Build the entire lake with one command."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sirenlake.feeds import CALLS, CRIME, Feed
from sirenlake.lake import catalog
from sirenlake.lake.spec import TableSpec
from sirenlake.lake.store import Lake, is_lake
from sirenlake.operators.frames import create_literal_df
from sirenlake.operators.rules import count_and_check_unique
from sirenlake.plans import population, refresh
from sirenlake.session import run_together
from sirenlake.sources.inputs import InputReader


def build_lake(
    lake: Lake, inputs: InputReader, census_rows: DataFrame | None = None
) -> None:
    """Load all tables in dependency order; an existing lake is loaded incrementally.

    Areas depend on the census and crime locations, calls depend on areas, and rates depend on all
    of them. If given, `census_rows` overrides the input table of the same name.
    """
    if census_rows is None:
        census_rows = inputs.read("census_rows")

    def ingest_to_silver(feed: Feed) -> None:
        refresh.land_new_files(lake, feed, inputs)
        refresh.refresh_silver(lake, feed)

    def build_crime_facts() -> None:
        ingest_to_silver(CRIME)
        refresh.refresh_crime_facts(lake)

    def build_call_facts() -> None:
        refresh.refresh_areas(lake, inputs)
        refresh.repair_calls(lake)
        refresh.refresh_call_facts(lake)

    run_concurrently = partial(run_together, lake.spark)
    load_census = partial(population.load_census_rows, lake, census_rows)
    run_concurrently(load_census, build_crime_facts, partial(ingest_to_silver, CALLS))
    run_concurrently(build_call_facts, partial(refresh.refresh_trends, lake))
    run_concurrently(
        partial(refresh.refresh_heatmap, lake),
        partial(refresh.refresh_area_rates, lake),
    )


def open_or_build_lake(spark: SparkSession, path: str) -> Lake:
    """Open the lake at `path`, or build a scratch lake if it contains input tables instead."""
    if is_lake(spark, path):
        return Lake(spark, path)
    build_lake(lake := Lake.scratch(spark), InputReader(spark, path))
    return lake


def verified_row_counts(lake: Lake) -> DataFrame:
    """Return the row count of each main table, raising `DuplicateKeyError` on duplicate keys.

    The uniqueness check is skipped for tables that already enforce it on every write.
    """

    def validate_and_count(spec: TableSpec) -> tuple[str, str, int]:
        df = lake.read(spec)
        row_count = (
            df.count()
            if spec.check_key
            else count_and_check_unique(df, spec.key, spec.name)
        )
        return spec.name, spec.layer, row_count

    counts = run_together(
        lake.spark, *[partial(validate_and_count, spec) for spec in catalog.MAIN_TABLES]
    )
    return create_literal_df(
        lake.spark, counts, "table_name string, layer string, row_count bigint"
    )


def cold_start_build(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build all bronze, silver and gold tables from the input folder and report their row counts.

    An interrupted build can be rerun on the same lake; it resumes without duplicating rows.
    """
    lake = lake or Lake.scratch(spark)
    build_lake(lake, InputReader(spark, data_dir))
    return verified_row_counts(lake)
