"""Reprocess quarantined future-dated records once their event time has passed."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.feeds import FEEDS, Feed
from sirenlake.functions.times import Period
from sirenlake.lake import catalog
from sirenlake.lake.store import Lake
from sirenlake.layers import silver
from sirenlake.operators.frames import union_by_name
from sirenlake.plans import loads
from sirenlake.plans.views import start_job
from sirenlake.session import run_together


def replay_held(lake: Lake, feed: Feed) -> DataFrame:
    """Revalidate the feed's quarantined future-dated records as of the lake's run time.

    Valid records move to silver; the rest stay in quarantine with their latest rejection reason.
    Returns each replayed record with its outcome: 'released' or the rejection reason.
    """
    quarantined_df = lake.read(catalog.QUARANTINE[feed]).filter(
        F.col("reason") == silver.FUTURE_REASON
    )
    loads.load_silver(lake, feed, quarantined_df)
    return silver.check(quarantined_df, feed, lake.run_time).select(
        F.lit(feed.name).alias("feed"),
        F.col(feed.clean_key).alias("record_key"),
        F.col(feed.clean_time).alias("event_time"),
        F.coalesce("reason", F.lit("released")).alias("outcome"),
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Replay both feeds' quarantined future-dated records as of the lake's run time.

    Without a `lake`, this is a dry run: the input is loaded into a scratch lake, whose quarantine
    is then replayed as of the first day of the following month.
    """
    if lake is None:
        lake, tables = start_job(spark, data_dir, lake)
        silver_loads = [
            partial(loads.load_silver, lake, feed, tables.landed(feed))
            for feed in FEEDS
        ]
        run_together(spark, *silver_loads)
        lake = replace(lake, run_time=_start_of_next_month(lake.run_time))
    return union_by_name(
        run_together(spark, *[partial(replay_held, lake, feed) for feed in FEEDS])
    )


def _start_of_next_month(timestamp: datetime) -> datetime:
    return Period.of_month(timestamp.year, timestamp.month).end
