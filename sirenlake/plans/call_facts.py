"""Migrate legacy call facts: upsert new calls and backfill missing areas on existing ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.feeds import CALLS
from sirenlake.lake import catalog
from sirenlake.lake.store import Lake
from sirenlake.lake.table import Snapshot
from sirenlake.operators.materialize import materialize
from sirenlake.plans import loads
from sirenlake.plans.incremental import load_after_watermark
from sirenlake.plans.views import DerivedTables, start_job
from sirenlake.session import run_together


def _import_stored_facts(lake: Lake, tables: DerivedTables) -> Snapshot:
    """Import `stored_call_facts` while computing `dim_neighborhood`; return the new snapshot."""
    run_together(
        lake.spark,
        lambda: loads.import_legacy_call_facts(
            lake, tables.inputs.read("stored_call_facts")
        ),
        lambda: tables.dim_neighborhood,
    )
    return lake.table(catalog.FACT_CALLS).snapshot()


def fact_calls_merge(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the calls ingested after the gold watermark into a copy of `stored_call_facts`.

    Returns the merged table, with each row's creation time and whether this run 'inserted',
    'updated' or 'kept' it.
    """
    lake, tables = start_job(spark, data_dir, lake)
    lake.marks.adopt(tables.inputs.read("load_marks"))
    snapshot_before = _import_stored_facts(lake, tables)
    is_new = F.col("ingested_at") > lake.marks.get("gold", CALLS).mark_at
    changes = materialize(tables.silver_calls.filter(is_new))
    load_step = partial(
        loads.load_call_facts, lake, dim_neighborhood=tables.dim_neighborhood
    )
    load_after_watermark(lake, "gold", CALLS, changes, load_step)

    existing_keys = snapshot_before.read().select(
        "event_id", F.lit("updated").alias("action")
    )
    merge_actions = (
        changes.select("event_id")
        .join(existing_keys, "event_id", "left")
        .fillna("inserted")
    )
    merged = lake.table(catalog.FACT_CALLS).read(lineage=True)
    return merged.join(merge_actions, "event_id", "left").select(
        "event_id",
        "call_datetime",
        "event_type",
        "address",
        "latitude",
        "longitude",
        "neighborhood_name",
        F.col("_created_at").alias("created_at"),
        F.coalesce("action", F.lit("kept")).alias("action"),
    )


def reenrich_calls(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Backfill missing areas in a copy of `stored_call_facts` and flag the repaired rows."""
    lake, tables = start_job(spark, data_dir, lake)
    snapshot_before = _import_stored_facts(lake, tables)
    loads.repair_call_areas(lake, tables.dim_neighborhood)
    snapshot_after = lake.table(catalog.FACT_CALLS).snapshot()
    calls = snapshot_after.read(lineage=True)
    is_repaired = (
        (F.col("_load") == snapshot_after.load)
        & (snapshot_after.load != snapshot_before.load)
    ).alias("repaired")
    return calls.select(
        "event_id", "latitude", "longitude", "neighborhood_name", is_repaired
    )
