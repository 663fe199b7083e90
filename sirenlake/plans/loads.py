"""Idempotent load steps that write incident records to the lake."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.feeds import Feed
from sirenlake.functions.json_text import extract_unknown_fields
from sirenlake.functions.numbers import is_finite
from sirenlake.functions.times import from_micros
from sirenlake.lake import catalog
from sirenlake.lake.store import Lake
from sirenlake.lake.table import Table, existing_value
from sirenlake.layers import bronze, dimensions, facts, silver
from sirenlake.operators.keys import KeySet
from sirenlake.operators.materialize import (
    MetricsObserver,
    materialize,
    materialize_with_metrics,
)
from sirenlake.session import run_together

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Progress:
    """Processed and skipped row counts for a load, with the latest ingestion timestamps."""

    processed: int = 0
    skipped: int = 0
    last_processed: datetime | None = None
    last_scanned: datetime | None = None

    @staticmethod
    def meter(is_processed: Column) -> MetricsObserver:
        """Create an observer that collects the metrics required by `of`."""
        ingested_at_micros = F.unix_micros("ingested_at")
        return MetricsObserver(
            processed=F.count_if(is_processed),
            skipped=F.count_if(~is_processed),
            last_processed=F.max(F.when(is_processed, ingested_at_micros)),
            last_scanned=F.max(ingested_at_micros),
        )

    @classmethod
    def of(cls, meter: MetricsObserver) -> "Progress":
        """Build a `Progress` from the metrics that `meter` observed during a load."""
        metrics = meter.values
        timestamps = from_micros(metrics["last_processed"]), from_micros(
            metrics["last_scanned"]
        )
        return cls(metrics["processed"], metrics["skipped"], *timestamps)


def is_tombstone(rows: DataFrame) -> Column:
    """Return a predicate for rows whose key was deleted upstream, as flagged by `withdrawn`."""
    return F.col("withdrawn") if "withdrawn" in rows.columns else F.lit(False)


def land(
    lake: Lake,
    feed: Feed,
    usable_deliveries: DataFrame,
    *,
    keep_landed: bool = False,
    meter: MetricsObserver | None = None,
) -> int:
    """Write the earliest delivery per key to bronze; duplicates only advance `last_seen_at`.

    Deliveries are ordered by ingestion time, so the result is independent of batch boundaries and
    load order. With `keep_landed`, existing rows are preserved even if this batch contains an
    earlier delivery. `meter` observes the deduplicated batch. Returns the number of rows written.
    """
    table = lake.table(catalog.BRONZE[feed])
    deduped_df = bronze.deduplicate_deliveries(usable_deliveries, feed)
    if table.snapshot().folders:
        deduped_df = materialize(meter.attach(deduped_df) if meter else deduped_df)
        written = _upsert_into_bronze(lake, feed, table, deduped_df, keep_landed)
    else:
        written = table.merge(
            deduped_df, values=_build_origin_columns(feed, deduped_df), meter=meter
        )
    logger.info("%s: landed %d records", table.spec.name, written)
    return written


def _build_origin_columns(feed: Feed, deliveries: DataFrame) -> dict[str, Column]:
    """Build expressions for the source and any `catalog.ORIGIN_COLUMNS` missing from the input."""
    input_columns = deliveries.columns
    values = {
        name: F.lit(None)
        for name in catalog.ORIGIN_COLUMNS
        if name not in input_columns
    }
    if "payload" in input_columns:
        unknown_fields = extract_unknown_fields(F.col("payload"), feed.fields)
        return values | {"_source": F.lit(feed.topic), "unknown_fields": unknown_fields}
    if "unknown_json" in input_columns:
        return values | {"unknown_fields": F.try_parse_json("unknown_json")}
    return values


def _upsert_into_bronze(
    lake: Lake, feed: Feed, table: Table, deduped_df: DataFrame, keep_landed: bool
) -> int:
    """Upsert using a single key lookup, appending unless an existing row must be replaced."""
    existing_order = [existing_value(name).alias(name) for name in bronze.ARRIVAL_ORDER]
    is_earlier = F.struct(*bronze.ARRIVAL_ORDER) < F.struct(*existing_order)
    seen_at = F.when(
        F.col("last_seen_at") > existing_value("last_seen_at"), F.col("last_seen_at")
    )

    keys = KeySet.of(deduped_df.select(feed.key))
    values = _build_origin_columns(feed, deduped_df)
    matched_df = table.snapshot().matching(deduped_df, keys, "inner")
    existing_df, metrics = materialize_with_metrics(
        matched_df.select(
            feed.key, seen_at.alias("seen_at"), is_earlier.alias("is_earlier")
        ),
        later=F.count("seen_at"),
        earlier=F.count_if("is_earlier"),
    )
    if metrics["earlier"] and not keep_landed:
        values["last_seen_at"] = F.greatest(
            "last_seen_at", existing_value("last_seen_at")
        )
        writes = [partial(table.merge, deduped_df, update_if=is_earlier, values=values)]
    else:
        new_df = deduped_df.join(
            keys.sized(existing_df.select(feed.key)), feed.key, "left_anti"
        )
        writes = [partial(table.merge, new_df, values=values, periods=())]
    if metrics["later"]:
        observations = lake.table(catalog.KEY_OBSERVATIONS[feed])
        writes.append(
            partial(observations.insert_new, existing_df.filter(F.isnotnull("seen_at")))
        )
    return run_together(lake.spark, *writes)[0]


def read_bronze(lake: Lake, feed: Feed, keys: KeySet | None = None) -> DataFrame:
    """Read the feed's bronze rows with the latest `last_seen_at`, optionally filtered by key."""
    bronze_df = lake.read(catalog.BRONZE[feed])
    observations_df = lake.read(catalog.KEY_OBSERVATIONS[feed])
    if keys:
        bronze_df = keys.select_from(bronze_df)
        observations_df = keys.select_from(observations_df)
    last_seen_df = observations_df.groupBy(feed.key).agg(
        F.max("seen_at").alias("seen_at")
    )
    return (
        bronze_df.join(last_seen_df, feed.key, "left")
        .withColumn("last_seen_at", F.greatest("last_seen_at", "seen_at"))
        .drop("seen_at")
    )


def load_silver(lake: Lake, feed: Feed, landed: DataFrame) -> Progress:
    """Validate bronze records and route each to silver or quarantine in a single pass."""
    is_valid = F.isnull("reason")
    checked_df = silver.check(
        landed.select(*feed.fields, *bronze.ARRIVAL_ORDER), feed, lake.run_time
    )
    key, *details = [f"raw.{field}" for field in (feed.key, *feed.details)]
    rejected = F.when(
        ~is_valid, F.struct(key, "delivery_id", *details, "ingested_at", "reason")
    )
    meter = Progress.meter(is_valid)
    lake.table(catalog.SILVER[feed]).merge(
        checked_df, values={"_rejected": rejected}, meter=meter
    )

    progress = Progress.of(meter)
    logger.info(
        "%s: processed %d, skipped %d", feed.name, progress.processed, progress.skipped
    )
    return progress


def _load_facts(table: Table, rows: DataFrame) -> Progress:
    meter = Progress.meter(F.lit(True))
    table.merge(rows, remove_if=is_tombstone(rows), meter=meter)
    return Progress.of(meter)


def load_crime_star(lake: Lake, crimes: DataFrame) -> Progress:
    """Load new locations and offense types before the crime facts, for referential integrity."""
    active_df = crimes.filter(~is_tombstone(crimes))
    run_together(
        lake.spark,
        lambda: lake.table(catalog.DIM_LOCATION).insert_new(
            dimensions.build_dim_location(active_df)
        ),
        lambda: lake.table(catalog.DIM_OFFENSE).insert_new(
            dimensions.build_dim_offense(active_df)
        ),
    )
    return _load_facts(lake.table(catalog.FACT_CRIME), facts.with_crime_keys(crimes))


def load_call_facts(
    lake: Lake, calls: DataFrame, dim_neighborhood: DataFrame
) -> Progress:
    """Upsert facts for new or changed silver calls, assigning each to its nearest area."""
    facts_df = facts.with_call_keys(calls, dim_neighborhood)
    return _load_facts(lake.table(catalog.FACT_CALLS), facts_df)


def import_legacy_call_facts(lake: Lake, stored_call_facts: DataFrame) -> None:
    """Import call facts from a legacy system, preserving their creation timestamps."""
    values = facts.call_calendar_columns() | {
        "_source": F.lit("stored_call_facts"),
        "_created_at": F.col("created_at"),
    }
    lake.table(catalog.FACT_CALLS).merge(
        stored_call_facts, update_if=False, values=values
    )


@dataclass(frozen=True)
class RepairCounts:
    """Counts of call facts that were missing an area and of those that were backfilled."""

    without_area: int
    repaired: int


def repair_call_areas(lake: Lake, dim_neighborhood: DataFrame) -> RepairCounts:
    """Backfill the nearest area for call facts that have coordinates but no area."""
    table = lake.table(catalog.FACT_CALLS)
    unassigned_df = table.read(lineage=True).filter(F.isnull("neighborhood_name"))
    has_coordinates = is_finite(F.col("latitude")) & is_finite(F.col("longitude"))
    without_area, repairable = unassigned_df.agg(
        F.count("*"), F.count_if(has_coordinates)
    ).first()

    repaired = 0
    if repairable and not dimensions.get_area_centroids(dim_neighborhood).isEmpty():
        assigned_df = facts.with_nearest_area(
            unassigned_df.filter(has_coordinates), dim_neighborhood
        )
        repaired = table.merge(assigned_df, values={"_source": F.col("_source")})
    logger.info("fact_calls: %d without an area, %d repaired", without_area, repaired)
    return RepairCounts(without_area, repaired)
