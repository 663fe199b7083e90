"""Recurring jobs that incrementally load new calls and crimes through to the gold aggregates."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.feeds import CALLS, CRIME, Feed
from sirenlake.functions.times import Period
from sirenlake.lake import catalog
from sirenlake.lake.store import Lake
from sirenlake.layers import aggregates, bronze, dimensions
from sirenlake.operators.frames import union_by_name
from sirenlake.plans import loads
from sirenlake.plans.incremental import LoadReport, load_changes
from sirenlake.plans.views import start_job
from sirenlake.session import run_together
from sirenlake.settings import DEFAULT_CUTOFFS
from sirenlake.sources.inputs import MICRO_BATCH_BYTES, InputReader
from sirenlake.streaming.changes import refresh_counts
from sirenlake.streaming.runner import catch_up


def land_new_files(
    lake: Lake, feed: Feed, inputs: InputReader, keep_landed: bool = False
) -> None:
    """Ingest the feed's unprocessed input files into bronze, regardless of the age of their rows.

    Each file is read with its own schema, so a new source field is captured from the first file
    that contains it. With `keep_landed`, existing records are preserved even if a new file contains
    an earlier delivery; all new files then form one batch, deduplicated to the earliest delivery
    per key.
    """

    def process_batch(files_df: DataFrame, _batch_id: int) -> None:
        deliveries = inputs.deliveries(feed, [path for (path,) in files_df.collect()])
        loads.land(lake, feed, bronze.usable(deliveries, feed), keep_landed=keep_landed)

    file_stream = inputs.stream_files(
        feed.input_table, None if keep_landed else MICRO_BATCH_BYTES
    )
    catch_up(lake, catalog.BRONZE[feed].name, file_stream, process_batch)


def refresh_silver(lake: Lake, feed: Feed) -> LoadReport:
    """Load bronze changes since the last run into silver."""
    load_fn = partial(loads.load_silver, lake, feed)
    columns = (*feed.fields, *bronze.ARRIVAL_ORDER)
    return load_changes(
        lake, feed, catalog.BRONZE[feed], catalog.SILVER[feed], load_fn, columns
    )


def refresh_call_facts(lake: Lake) -> LoadReport:
    """Incrementally load silver calls into the call fact table."""
    areas_df = lake.read(catalog.DIM_NEIGHBORHOOD)
    load_fn = partial(loads.load_call_facts, lake, dim_neighborhood=areas_df)
    return load_changes(lake, CALLS, catalog.SILVER[CALLS], catalog.FACT_CALLS, load_fn)


def refresh_heatmap(lake: Lake) -> None:
    """Refresh the hour-by-weekday counts from the call facts."""
    target_spec = catalog.CALLS_BY_HOUR_DAY
    agg_fn = aggregates.calls_by_hour_day
    refresh_counts(lake, catalog.FACT_CALLS, target_spec, agg_fn, [CALLS.clean_time])


def refresh_crime_facts(lake: Lake) -> LoadReport:
    """Incrementally load silver crimes into the location and offense dimensions and fact table."""
    load_fn = partial(loads.load_crime_star, lake)
    report = load_changes(
        lake, CRIME, catalog.SILVER[CRIME], catalog.FACT_CRIME, load_fn
    )
    for dimension in (catalog.DIM_LOCATION, catalog.DIM_OFFENSE):
        lake.table(dimension).create()
    return report


def refresh_areas(lake: Lake, inputs: InputReader) -> None:
    """Overwrite the bridge table and upsert the areas with their demographics and centroids."""
    lake.table(catalog.AREA_BRIDGE).replace(inputs.read("area_bridge").distinct())
    areas_df = dimensions.neighborhoods(
        lake.read(catalog.DIM_DEMOGRAPHICS),
        lake.read(catalog.DIM_LOCATION),
        lake.read(catalog.AREA_BRIDGE),
        inputs.read("fallback_centroids"),
    )
    lake.table(catalog.DIM_NEIGHBORHOOD).merge(areas_df)


def refresh_trends(lake: Lake) -> None:
    """Refresh both monthly crime aggregates from the crime facts."""
    trend_spec = catalog.CRIME_TREND_MONTHLY
    agg_fn = aggregates.crime_trend_monthly
    refresh_counts(
        lake, catalog.FACT_CRIME, trend_spec, agg_fn, aggregates.TREND_COLUMNS
    )
    by_category_df = aggregates.crime_by_category_month(lake.read(trend_spec))
    lake.table(catalog.CRIME_BY_CATEGORY_MONTH).replace(by_category_df)


def refresh_area_rates(lake: Lake) -> None:
    """Upsert both per-capita tables and the safety profile from pre-aggregated counts."""
    counts_spec = catalog.CALLS_BY_AREA
    agg_fn = aggregates.calls_by_area
    refresh_counts(lake, catalog.FACT_CALLS, counts_spec, agg_fn, ["neighborhood_name"])
    call_counts_df = lake.read(counts_spec)
    crime_counts_df = aggregates.aggregate_crimes_by_area(
        lake.read(catalog.CRIME_TREND_MONTHLY), lake.read(catalog.AREA_BRIDGE)
    )
    demographics_df = lake.read(catalog.DIM_DEMOGRAPHICS)
    areas_df = lake.read(catalog.DIM_NEIGHBORHOOD)
    results = {
        catalog.CRIME_PER_CAPITA: aggregates.crime_per_capita(
            demographics_df, crime_counts_df
        ),
        catalog.CALLS_PER_CAPITA: aggregates.calls_per_capita(
            demographics_df, call_counts_df
        ),
        catalog.SAFETY_PROFILE: aggregates.safety_profile(
            areas_df, crime_counts_df, call_counts_df
        ),
    }
    writes = [partial(lake.table(spec).merge, df) for spec, df in results.items()]
    run_together(lake.spark, *writes)


def refresh_calls(lake: Lake) -> list[LoadReport]:
    """Run the call job once: refresh silver, facts and the hour-by-weekday counts."""
    reports = [refresh_silver(lake, CALLS), refresh_call_facts(lake)]
    refresh_heatmap(lake)
    return reports


def refresh_crime_star(lake: Lake, inputs: InputReader) -> list[LoadReport]:
    """Refresh silver crimes, dimensions, facts and trends without modifying the call tables."""
    reports = [refresh_silver(lake, CRIME), refresh_crime_facts(lake)]
    run_together(
        lake.spark, partial(refresh_areas, lake, inputs), partial(refresh_trends, lake)
    )
    return reports


def repair_calls(lake: Lake) -> loads.RepairCounts:
    """Backfill call facts that have no area with the nearest one in `dim_neighborhood`."""
    return loads.repair_call_areas(lake, lake.read(catalog.DIM_NEIGHBORHOOD))


def refresh_crime(lake: Lake, inputs: InputReader) -> list[LoadReport]:
    """Run the crime job once: refresh the star schema, backfill call areas, update area rates."""
    reports = refresh_crime_star(lake, inputs)
    repair_calls(lake)
    refresh_area_rates(lake)
    return reports


def refresh_feed(lake: Lake, feed: Feed, inputs: InputReader) -> list[LoadReport]:
    """Ingest a feed's new input files and run its refresh job. This is the scheduler entry point.

    A late-arriving file inserts new keys and advances `last_seen_at`. Existing records are not
    overwritten, so previously reported facts do not change.
    """
    land_new_files(lake, feed, inputs, keep_landed=True)
    return refresh_calls(lake) if feed == CALLS else refresh_crime(lake, inputs)


def _split_deliveries_by_run(
    deliveries: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[tuple[int, DataFrame]]:
    """Split deliveries at the ingestion time cutoffs into (run, batch) pairs, numbered from 1."""
    periods = [Period(*bounds) for bounds in pairwise([None, *sorted(cutoffs), None])]
    return enumerate(
        [deliveries.filter(period.holds("ingested_at")) for period in periods], start=1
    )


def calls_refresh_job(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Replay the call deliveries through the call job, one run per cutoff and one for the rest.

    Returns the stored hour-by-weekday counts after each run, along with the number of calls
    assigned to an area.
    """
    lake, tables = start_job(spark, data_dir, lake)
    lake.table(catalog.DIM_NEIGHBORHOOD).merge(tables.dim_neighborhood)

    results = []
    for run, deliveries in _split_deliveries_by_run(
        tables.with_all_fields(CALLS), cutoffs
    ):
        loads.land(lake, CALLS, deliveries)
        refresh_calls(lake)
        assigned_df = lake.read(catalog.FACT_CALLS).filter(
            F.isnotnull("neighborhood_name")
        )
        assigned_counts_df = aggregates.calls_by_hour_day(
            assigned_df
        ).withColumnRenamed("call_count", "calls_with_area")
        counts_df = lake.read(catalog.CALLS_BY_HOUR_DAY)
        counts_df = counts_df.join(assigned_counts_df, ["hour", "day_of_week"], "left")
        results.append(counts_df.select(F.lit(run).alias("run"), "*"))
    return union_by_name(results).fillna(0, ["calls_with_area"])


def crime_refresh_job(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Replay the crime deliveries through the crime job, one run per cutoff and one for the rest.

    Call facts are seeded from `stored_call_facts`. Returns the main metrics of the stored safety
    profile after each run.
    """
    lake, tables = start_job(spark, data_dir, lake)
    run_together(
        spark,
        lambda: lake.table(catalog.DIM_DEMOGRAPHICS).merge(tables.dim_demographics),
        lambda: loads.import_legacy_call_facts(
            lake, tables.inputs.read("stored_call_facts")
        ),
    )

    profiles = []
    for run, deliveries in _split_deliveries_by_run(
        tables.with_all_fields(CRIME), cutoffs
    ):
        loads.land(lake, CRIME, deliveries)
        refresh_crime(lake, tables.inputs)
        profiles.append(lake.read(catalog.SAFETY_PROFILE).withColumn("run", F.lit(run)))
    return union_by_name(profiles).select(
        "run",
        "neighborhood_name",
        "total_crimes",
        "shooting_incidents",
        "total_911_calls",
        "crime_rate_per_10k",
        "lat",
        "lon",
    )
