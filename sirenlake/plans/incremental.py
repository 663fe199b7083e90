"""Incremental loads: read rows past the watermark, write them, and only then advance it."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.feeds import CALLS, CRIME, FEEDS, Feed
from sirenlake.lake.marks import Watermark
from sirenlake.lake.spec import TableSpec
from sirenlake.lake.store import Lake
from sirenlake.operators.frames import create_literal_df
from sirenlake.operators.materialize import materialize
from sirenlake.plans import loads
from sirenlake.plans.loads import Progress
from sirenlake.plans.views import DerivedTables, start_job
from sirenlake.session import run_together
from sirenlake.streaming.changes import ChangeBatch, process_changes

logger = logging.getLogger(__name__)

# Writes the given rows.
LoadStep = Callable[[DataFrame], Progress]


class LoadReport(NamedTuple):
    """The row counts and watermarks of one incremental load."""

    layer: str
    feed: str
    old_mark: datetime
    processed: int
    skipped: int
    new_mark: datetime
    scanned_through: datetime


LOAD_REPORT_SCHEMA = (
    "layer string, feed string, old_mark timestamp, processed bigint, skipped bigint, "
    "new_mark timestamp, scanned_through timestamp"
)


def load_after_watermark(
    lake: Lake, layer: str, feed: Feed, source: DataFrame, load_step: LoadStep
) -> LoadReport:
    """Run `load_step` on the `source` rows ingested after the layer's watermark."""
    watermark = lake.marks.get(layer, feed)
    new_rows = source.filter(F.col("ingested_at") > watermark.mark_at)
    return _save_report(
        lake, feed, _build_report(layer, feed, watermark, [load_step(new_rows)])
    )


def load_changes(
    lake: Lake,
    feed: Feed,
    source: TableSpec,
    target: TableSpec,
    load_step: LoadStep,
    columns: Sequence[str] | None = None,
) -> LoadReport:
    """Run `load_step` on the `source` rows that changed since the last load into `target`.

    Changes are tracked by the stream checkpoint, so late-arriving rows are included. The target
    layer's watermark is advanced for monitoring only and is never used as a filter here.
    """
    watermark = lake.marks.get(target.layer, feed)
    batch_progress = []

    def process_batch(changes: ChangeBatch) -> None:
        batch_progress.append(load_step(changes.latest()))
        _save_report(
            lake, feed, _build_report(target.layer, feed, watermark, batch_progress)
        )

    process_changes(lake, source, target, process_batch, columns)
    return _build_report(target.layer, feed, watermark, batch_progress)


def _save_report(lake: Lake, feed: Feed, report: LoadReport) -> LoadReport:
    layer, processed = report.layer, report.processed
    lake.marks.save(layer, feed, Watermark(report.new_mark, processed, "complete"))
    logger.info(
        "%s %s: processed %d, mark at %s", layer, feed.name, processed, report.new_mark
    )
    return report


def _build_report(
    layer: str, feed: Feed, watermark: Watermark, batch_progress: Sequence[Progress]
) -> LoadReport:
    old_watermark = watermark.mark_at
    return LoadReport(
        layer=layer,
        feed=feed.name,
        old_mark=old_watermark,
        processed=sum(batch.processed for batch in batch_progress),
        skipped=sum(batch.skipped for batch in batch_progress),
        new_mark=max(
            [
                old_watermark,
                *[batch.last_processed or old_watermark for batch in batch_progress],
            ]
        ),
        scanned_through=max(
            [
                old_watermark,
                *[batch.last_scanned or old_watermark for batch in batch_progress],
            ]
        ),
    )


def incremental_layer_run(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Resume the silver and gold loads of both feeds from the watermarks in `load_marks`.

    Each load reads from a complete upstream layer, so all four run concurrently.
    Returns one `LoadReport` row per load.
    """
    lake, tables = start_job(spark, data_dir, lake)
    lake.marks.adopt(tables.inputs.read("load_marks"))

    def resume_silver(feed: Feed) -> LoadReport:
        load_step = partial(loads.load_silver, lake, feed)
        return load_after_watermark(
            lake, "silver", feed, tables.landed(feed), load_step
        )

    reports = run_together(
        spark,
        *[partial(resume_silver, feed) for feed in FEEDS],
        *[partial(_resume_facts, lake, tables, feed) for feed in FEEDS],
    )
    return create_literal_df(spark, reports, LOAD_REPORT_SCHEMA)


def _resume_facts(lake: Lake, tables: DerivedTables, feed: Feed) -> LoadReport:
    """Upsert facts from the feed's silver rows ingested after its gold watermark."""
    writers = {
        CALLS: lambda calls: loads.load_call_facts(
            lake, calls, tables.dim_neighborhood
        ),
        CRIME: lambda crimes: loads.load_crime_star(lake, crimes),
    }

    def write_facts(df: DataFrame) -> Progress:
        return writers[feed](materialize(df))

    return load_after_watermark(lake, "gold", feed, tables.cleaned(feed), write_facts)
