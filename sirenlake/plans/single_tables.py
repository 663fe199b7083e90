"""Jobs that load a single table directly from the input directory and return its stored rows.

Each job backfills a table without persisting its upstream layers, using the same write logic as
the recurring jobs. If no `lake` is given, a scratch lake is used.
"""

from pyspark.sql import DataFrame, SparkSession

from sirenlake.feeds import CALLS, CRIME
from sirenlake.lake import catalog
from sirenlake.lake.spec import TableSpec
from sirenlake.lake.store import Lake
from sirenlake.plans import loads, population
from sirenlake.plans.views import start_job


def _upsert_and_read(lake: Lake, spec: TableSpec, df: DataFrame) -> DataFrame:
    lake.table(spec).merge(df)
    return lake.read(spec)


def _insert_and_read(lake: Lake, spec: TableSpec, df: DataFrame) -> DataFrame:
    lake.table(spec).insert_new(df)
    return lake.read(spec)


def _overwrite_and_read(lake: Lake, spec: TableSpec, df: DataFrame) -> DataFrame:
    lake.table(spec).replace(df)
    return lake.read(spec)


def bronze_calls(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the earliest valid delivery of each emergency call into bronze."""
    lake, tables = start_job(spark, data_dir, lake)
    loads.land(lake, CALLS, tables.with_all_fields(CALLS))
    return loads.read_bronze(lake, CALLS).drop(*catalog.ORIGIN_COLUMNS)


def bronze_crime(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the earliest valid delivery of each offense into bronze."""
    lake, tables = start_job(spark, data_dir, lake)
    loads.land(lake, CRIME, tables.with_all_fields(CRIME))
    return loads.read_bronze(lake, CRIME).drop(*catalog.ORIGIN_COLUMNS)


def bronze_population(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load one bronze record per census area and year, skipping unnamed or unpopulated areas."""
    lake, tables = start_job(spark, data_dir, lake)
    population.land_population(lake, tables.inputs.read("census_rows"))
    return lake.read(catalog.BRONZE_POPULATION).drop(*population.FILE_COLUMNS)


def silver_calls(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Clean bronze calls, quarantining those with an unparseable or future timestamp."""
    lake, tables = start_job(spark, data_dir, lake)
    loads.load_silver(lake, CALLS, tables.landed(CALLS))
    return lake.read(catalog.SILVER[CALLS]).drop("delivery_id")


def silver_crime(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Clean bronze crimes and flag shootings, quarantining records that fail validation."""
    lake, tables = start_job(spark, data_dir, lake)
    loads.load_silver(lake, CRIME, tables.landed(CRIME))
    return lake.read(catalog.SILVER[CRIME]).drop("delivery_id")


def crime_quarantine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine invalid crimes with their raw fields and return the first failed rule for each."""
    lake, tables = start_job(spark, data_dir, lake)
    loads.load_silver(lake, CRIME, tables.landed(CRIME))
    quarantined_df = lake.read(catalog.QUARANTINE[CRIME])
    return quarantined_df.select("offense_id", "delivery_id", "ingested_at", "reason")


def silver_population(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    acs_year: int | None = None,
) -> DataFrame:
    """Parse raw census values into numbers and percentages, optionally for a single year."""
    lake, tables = start_job(spark, data_dir, lake)
    population.clean_population(lake, tables.bronze_population, acs_year)
    return lake.read(catalog.SILVER_POPULATION)


def dim_location(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Insert new combinations of precinct, sector, beat and neighborhood into the dimension."""
    lake, tables = start_job(spark, data_dir, lake)
    return _insert_and_read(lake, catalog.DIM_LOCATION, tables.dim_location)


def dim_offense(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Insert new combinations of offense code and category into the dimension."""
    lake, tables = start_job(spark, data_dir, lake)
    return _insert_and_read(lake, catalog.DIM_OFFENSE, tables.dim_offense)


def dim_demographics(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the latest census demographics for each area."""
    lake, tables = start_job(spark, data_dir, lake)
    population.load_demographics(lake, tables.silver_population)
    return lake.read(catalog.DIM_DEMOGRAPHICS)


def dim_neighborhood(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the census areas with their demographics and centroids."""
    lake, tables = start_job(spark, data_dir, lake)
    return _upsert_and_read(lake, catalog.DIM_NEIGHBORHOOD, tables.dim_neighborhood)


def fact_crime(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert one fact per offense, with its time, location and offense keys."""
    lake, tables = start_job(spark, data_dir, lake)
    return _upsert_and_read(lake, catalog.FACT_CRIME, tables.fact_crime)


def fact_calls(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert one fact per call, with its calendar fields and nearest census area."""
    lake, tables = start_job(spark, data_dir, lake)
    return _upsert_and_read(lake, catalog.FACT_CALLS, tables.fact_calls)


def calls_by_hour_day(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Overwrite the call counts per hour and weekday."""
    lake, tables = start_job(spark, data_dir, lake)
    return _overwrite_and_read(
        lake, catalog.CALLS_BY_HOUR_DAY, tables.calls_by_hour_day
    )


def crime_by_category_month(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Overwrite the crime counts per category and month."""
    lake, tables = start_job(spark, data_dir, lake)
    return _overwrite_and_read(
        lake, catalog.CRIME_BY_CATEGORY_MONTH, tables.crime_by_category_month
    )


def crime_trend_monthly(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Overwrite the crime and shooting counts per neighborhood, category and month."""
    lake, tables = start_job(spark, data_dir, lake)
    return _overwrite_and_read(
        lake, catalog.CRIME_TREND_MONTHLY, tables.crime_trend_monthly
    )


def crime_per_capita(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the crimes per 10,000 residents of each census area."""
    lake, tables = start_job(spark, data_dir, lake)
    return _upsert_and_read(lake, catalog.CRIME_PER_CAPITA, tables.crime_per_capita)


def calls_per_capita(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the emergency calls per 10,000 residents of each census area."""
    lake, tables = start_job(spark, data_dir, lake)
    return _upsert_and_read(lake, catalog.CALLS_PER_CAPITA, tables.calls_per_capita)


def safety_profile(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert each census area's demographics, crimes, shootings, calls and their rates."""
    lake, tables = start_job(spark, data_dir, lake)
    return _upsert_and_read(lake, catalog.SAFETY_PROFILE, tables.safety_profile)
