"""Silver and gold tables exposed as DataFrames for read-only queries.

A query takes a directory containing either a built lake or the raw input tables. For raw input,
the tables are defined in a single query plan, so Spark reads and cleans only the columns the query
uses. A query that needs a feed for both its own counts and the area tables should call
`crime_counts` or `call_counts` first, so that the area tables reuse the same scan of the feed.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.feeds import CALLS, CRIME, Feed
from sirenlake.functions.times import Period
from sirenlake.lake import catalog
from sirenlake.lake.spec import TableSpec
from sirenlake.lake.store import Lake, is_lake
from sirenlake.layers import aggregates, bronze, dimensions, facts, silver
from sirenlake.layers.dimensions import (
    LOCATION_ATTRIBUTES,
    LOCATION_KEY_COLUMNS,
    OFFENSE_ATTRIBUTES,
    OFFENSE_KEY_COLUMNS,
)
from sirenlake.operators.frames import count_by, union_by_name, totals
from sirenlake.operators.materialize import materialize
from sirenlake.operators.ranking import first_per_key
from sirenlake.session import run_together
from sirenlake.settings import DEFAULT_RUN_TIME
from sirenlake.sources.inputs import InputReader

_POSITION_COLUMNS = ("latitude", "longitude")


class DerivedTables:
    """Tables computed on demand from the input directory, matching the result of a full load."""

    def __init__(
        self, spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
    ) -> None:
        self.inputs = InputReader(spark, data_dir)
        self._run_time = run_time

    def usable(self, feed: Feed) -> DataFrame:
        """Return the feed's deliveries that are eligible for bronze ingestion."""
        return bronze.usable(self.inputs.read(feed.input_table), feed)

    def with_all_fields(self, feed: Feed) -> DataFrame:
        """Return the `usable` deliveries including undeclared fields, as ingestion requires."""
        return bronze.usable(self.inputs.deliveries(feed), feed)

    def landed(self, feed: Feed) -> DataFrame:
        """Return the deliveries deduplicated by key, as in bronze."""
        return first_per_key(self.usable(feed), [feed.key], bronze.ARRIVAL_ORDER)

    def checked(self, feed: Feed) -> DataFrame:
        """Return the deduplicated records, cleaned and validated by `silver.check`.

        Cleaning runs before the shuffle by key, so only the validation result and a few typed
        values are shuffled instead of all the raw text the rules inspect.
        """
        validated = silver.check(self.usable(feed), feed, self._run_time)
        return first_per_key(validated, [feed.clean_key], bronze.ARRIVAL_ORDER)

    def cleaned(self, feed: Feed) -> DataFrame:
        """Return the feed's silver table."""
        return silver.passed(self.checked(feed)).select(*catalog.SILVER[feed].types)

    def crime_counts(self, period: Period = Period(), **groups: Column) -> DataFrame:
        """Return `crime_count` and `shooting_count` per group for the period."""
        crimes = _expand_grouping_sets(
            self.silver_crime, CRIME, period, groups, LOCATION_KEY_COLUMNS
        )
        counts = _aggregate_crimes_by_location(crimes, ["is_grouped", *groups], [])
        self.location_counts = counts.filter("NOT is_grouped")
        return counts.filter("is_grouped").select(
            *groups, "crime_count", "shooting_count"
        )

    def call_counts(self, period: Period = Period(), **groups: Column) -> DataFrame:
        """Return the number of `calls` per group for the period."""
        calls = _expand_grouping_sets(
            self.silver_calls, CALLS, period, groups, _POSITION_COLUMNS
        )
        counts = _count_calls_by_position(calls, ["is_grouped", *groups])
        self._call_positions = counts.filter("NOT is_grouped")
        return counts.filter("is_grouped").select(*groups, "calls")

    def crimes_in(self, period: Period, *columns: str) -> DataFrame:
        """Select `columns`, which must include the key, from the period's silver crimes."""
        return self.crime_counts(period, record=F.struct(*columns)).select("record.*")

    def calls_in(self, period: Period) -> DataFrame:
        """Return the call facts for the period."""
        return self.fact_calls.filter(period.holds(CALLS.clean_time))

    def with_whole_star(self) -> "DerivedTables":
        """Derive all dimensions and aggregates from a single scan of each feed."""
        month = F.date_trunc("month", CRIME.clean_time)
        crimes = self.silver_crime.withColumn(CRIME.clean_time, month)
        offense_month_keys = [*OFFENSE_KEY_COLUMNS, CRIME.clean_time]
        self.location_counts, call_counts = run_together(
            self.inputs.spark,
            lambda: _aggregate_crimes_by_location(
                crimes, offense_month_keys, OFFENSE_ATTRIBUTES
            ),
            lambda: self.call_counts(**aggregates.hour_of_week()),
        )
        self.offense_counts = self.location_counts.select(
            dimensions.offense_dim_id(), "*"
        )
        self.crime_trend_monthly = aggregates.crime_trend_monthly(
            self.location_counts, totals("crime_count", "shooting_count")
        )
        calls_by_hour = call_counts.groupBy(*aggregates.hour_of_week())
        self.calls_by_hour_day = calls_by_hour.agg(F.sum("calls").alias("call_count"))
        return self

    @cached_property
    def silver_calls(self) -> DataFrame:
        return self.cleaned(CALLS)

    @cached_property
    def silver_crime(self) -> DataFrame:
        return self.cleaned(CRIME)

    @cached_property
    def crime_quarantine(self) -> DataFrame:
        return silver.rejected(self.checked(CRIME))

    @cached_property
    def bronze_population(self) -> DataFrame:
        return bronze.population(self.inputs.read("census_rows"))

    @cached_property
    def silver_population(self) -> DataFrame:
        return silver.population(self.bronze_population)

    @cached_property
    def area_bridge(self) -> DataFrame:
        return self.inputs.read("area_bridge").distinct()

    @cached_property
    def location_counts(self) -> DataFrame:
        """Crime counts per `location_id` and `neighborhood`; shares a scan with `dim_location`."""
        return _aggregate_crimes_by_location(self.silver_crime, [], [])

    @cached_property
    def offense_counts(self) -> DataFrame:
        """Crime counts per `offense_dim_id`; shares a scan with `dim_offense`."""
        summary = dimensions.summarize_crimes(
            self.silver_crime, OFFENSE_KEY_COLUMNS, OFFENSE_ATTRIBUTES
        )
        return materialize(summary.select(dimensions.offense_dim_id(), "*"))

    @cached_property
    def neighborhood_counts(self) -> DataFrame:
        return aggregates.aggregate_crimes_by_neighborhood(self.location_counts)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dimensions.build_dim_location(self.location_counts)

    @cached_property
    def dim_offense(self) -> DataFrame:
        return dimensions.build_dim_offense(self.offense_counts)

    @cached_property
    def dim_demographics(self) -> DataFrame:
        return dimensions.build_dim_demographics(self.silver_population)

    @cached_property
    def dim_neighborhood(self) -> DataFrame:
        source_dfs = run_together(
            self.inputs.spark,
            lambda: materialize(self.dim_demographics),
            lambda: self.dim_location,
            lambda: self.area_bridge,
            lambda: self.inputs.read("fallback_centroids"),
        )
        return materialize(dimensions.neighborhoods(*source_dfs))

    @cached_property
    def fact_crime(self) -> DataFrame:
        return facts.with_crime_keys(self.silver_crime).select(
            *catalog.FACT_CRIME.types
        )

    @cached_property
    def fact_calls(self) -> DataFrame:
        calls_with_keys = facts.with_call_keys(self.silver_calls, self.dim_neighborhood)
        return calls_with_keys.select(*catalog.FACT_CALLS.types)

    @cached_property
    def calls_by_hour_day(self) -> DataFrame:
        return aggregates.calls_by_hour_day(self.silver_calls)

    @cached_property
    def crime_trend_monthly(self) -> DataFrame:
        return aggregates.crime_trend_monthly(self.silver_crime)

    @cached_property
    def crime_by_category_month(self) -> DataFrame:
        return aggregates.crime_by_category_month(self.crime_trend_monthly)

    @cached_property
    def crime_per_capita(self) -> DataFrame:
        return aggregates.crime_per_capita(self.dim_demographics, self._area_crimes)

    @cached_property
    def calls_per_capita(self) -> DataFrame:
        area_calls = self._area_calls
        return aggregates.calls_per_capita(self.dim_neighborhood, area_calls)

    @cached_property
    def safety_profile(self) -> DataFrame:
        area_calls = self._area_calls
        return aggregates.safety_profile(
            self.dim_neighborhood, self._area_crimes, area_calls
        )

    @cached_property
    def _area_crimes(self) -> DataFrame:
        return aggregates.aggregate_crimes_by_area(
            self.location_counts, self.area_bridge
        )

    @cached_property
    def area_call_counts(self) -> DataFrame:
        """Number of `calls` by nullable `neighborhood_name`; an area can have multiple rows.

        Counting calls per position does not depend on the areas, so both are computed concurrently.
        """
        areas, position_counts = run_together(
            self.inputs.spark,
            lambda: self.dim_neighborhood,
            lambda: self._call_positions,
        )
        return facts.with_nearest_area(position_counts, areas)

    @cached_property
    def _call_positions(self) -> DataFrame:
        return _count_calls_by_position(self.silver_calls, [])

    @cached_property
    def _area_calls(self) -> DataFrame:
        return aggregates.calls_by_area(self.area_call_counts, F.col("calls"))


def _with_group_columns(
    df: DataFrame, feed: Feed, groups: dict[str, Column]
) -> DataFrame:
    """Add the grouping columns, whose expressions can reference the event time as `time`."""
    return df.withColumn("time", F.col(feed.clean_time)).withColumns(groups)


def _expand_grouping_sets(
    df: DataFrame,
    feed: Feed,
    period: Period,
    groups: dict[str, Column],
    location_columns: Sequence[str],
) -> DataFrame:
    """Emit each row keyed by location only and, if it is in the period, again by `groups` only.

    As with GROUPING SETS, one aggregation then computes both grains without their cross product.
    """
    grouping_flags = F.when(period.holds("time"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    expanded = _with_group_columns(df, feed, groups).withColumn(
        "is_grouped", F.explode(grouping_flags)
    )
    in_grouping_set = {
        name: F.col("is_grouped") == (name in groups)
        for name in (*location_columns, *groups)
    }
    return expanded.withColumns(
        {name: F.when(in_grouping_set[name], F.col(name)) for name in in_grouping_set}
    )


def _aggregate_crimes_by_location(
    crimes: DataFrame, extra_keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    group_keys = [*LOCATION_KEY_COLUMNS, *extra_keys]
    attributes = [*LOCATION_ATTRIBUTES, *attributes]
    summary = dimensions.summarize_crimes(crimes, group_keys, attributes)
    return materialize(summary.select(dimensions.location_id(), "*"))


def _count_calls_by_position(calls: DataFrame, extra_keys: Sequence[str]) -> DataFrame:
    return materialize(count_by(calls, *_POSITION_COLUMNS, *extra_keys, name="calls"))


def _stored_table_property(spec: TableSpec) -> cached_property:
    return cached_property(lambda tables: tables.lake.table(spec).built().read())


class StoredTables:
    """The same tables as `DerivedTables`, read from a lake maintained by the jobs."""

    def __init__(self, lake: Lake) -> None:
        self.lake = lake

    silver_calls = _stored_table_property(catalog.SILVER[CALLS])
    silver_crime = _stored_table_property(catalog.SILVER[CRIME])
    silver_population = _stored_table_property(catalog.SILVER_POPULATION)
    area_bridge = _stored_table_property(catalog.AREA_BRIDGE)
    dim_location = _stored_table_property(catalog.DIM_LOCATION)
    dim_offense = _stored_table_property(catalog.DIM_OFFENSE)
    dim_demographics = _stored_table_property(catalog.DIM_DEMOGRAPHICS)
    dim_neighborhood = _stored_table_property(catalog.DIM_NEIGHBORHOOD)
    fact_crime = _stored_table_property(catalog.FACT_CRIME)
    fact_calls = _stored_table_property(catalog.FACT_CALLS)
    calls_by_hour_day = _stored_table_property(catalog.CALLS_BY_HOUR_DAY)
    crime_trend_monthly = _stored_table_property(catalog.CRIME_TREND_MONTHLY)
    crime_by_category_month = _stored_table_property(catalog.CRIME_BY_CATEGORY_MONTH)
    crime_per_capita = _stored_table_property(catalog.CRIME_PER_CAPITA)
    calls_per_capita = _stored_table_property(catalog.CALLS_PER_CAPITA)
    safety_profile = _stored_table_property(catalog.SAFETY_PROFILE)

    def checked(self, feed: Feed) -> DataFrame:
        """Union the feed's silver and quarantined records, cleaned and with their `reason`."""
        quarantined = self.lake.table(catalog.SILVER[feed]).built().rejected()
        cleaned = silver.check(
            quarantined.withColumnRenamed("reason", "verdict"), feed, self.lake.run_time
        )
        cleaned = cleaned.withColumn("reason", F.col("verdict"))
        return union_by_name(
            [self.lake.read(catalog.SILVER[feed]), cleaned.drop("verdict")]
        )

    def crime_counts(self, period: Period = Period(), **groups: Column) -> DataFrame:
        """Return `crime_count` and `shooting_count` per group for the period."""
        crimes = _with_group_columns(self.crimes_in(period, "*"), CRIME, groups)
        return crimes.groupBy(*groups).agg(*aggregates.crime_counts())

    def call_counts(self, period: Period = Period(), **groups: Column) -> DataFrame:
        """Return the number of `calls` per group for the period."""
        calls = _with_group_columns(self.calls_in(period), CALLS, groups)
        return count_by(calls, *groups, name="calls")

    def crimes_in(self, period: Period, *columns: str) -> DataFrame:
        """Select `columns` from the period's silver crimes, pruning other months from the scan."""
        return (
            self.lake.table(catalog.SILVER[CRIME])
            .built()
            .during(period)
            .select(*columns)
        )

    def calls_in(self, period: Period) -> DataFrame:
        """Return the call facts for the period, pruning other months from the scan."""
        return self.lake.table(catalog.FACT_CALLS).built().during(period)

    def with_whole_star(self) -> "StoredTables":
        """Return `self` unchanged, since the star schema is already stored."""
        return self

    @cached_property
    def area_call_counts(self) -> DataFrame:
        return count_by(self.fact_calls, "neighborhood_name", name="calls")

    @cached_property
    def location_counts(self) -> DataFrame:
        return count_by(
            self.fact_crime, "location_id", "neighborhood", name="crime_count"
        )

    @cached_property
    def offense_counts(self) -> DataFrame:
        return count_by(self.fact_crime, "offense_dim_id", name="crime_count")

    @cached_property
    def neighborhood_counts(self) -> DataFrame:
        return aggregates.aggregate_crimes_by_neighborhood(self.crime_trend_monthly)


Tables = DerivedTables | StoredTables


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the stored tables if `data_dir` is a lake, otherwise derive them from its inputs.

    Accessing a lake table that has never been built raises `TableNotBuiltError`.
    """
    if is_lake(spark, data_dir):
        return StoredTables(Lake(spark, data_dir))
    return DerivedTables(spark, data_dir)


def start_job(
    spark: SparkSession, data_dir: str, lake: Lake | None
) -> tuple[Lake, DerivedTables]:
    """Return a job's target lake (a scratch lake by default) and its inputs as of the run time."""
    lake = lake or Lake.scratch(spark)
    return lake, DerivedTables(spark, data_dir, lake.run_time)
