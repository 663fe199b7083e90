"""Load both feeds from directories of JSON pages, as returned by a paginated API."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sirenlake.feeds import FEEDS, Feed
from sirenlake.lake import catalog
from sirenlake.lake.store import Lake
from sirenlake.layers import bronze, messages
from sirenlake.operators.frames import union_by_name
from sirenlake.operators.materialize import materialize
from sirenlake.plans import loads, refresh
from sirenlake.session import run_together
from sirenlake.sources import json_pages
from sirenlake.sources.folders import HadoopFolder
from sirenlake.streaming.runner import start_query


def land_pages(lake: Lake, feed: Feed, lines_df: DataFrame) -> None:
    """Ingest complete pages into bronze, quarantine invalid records, and save per-page counts."""
    entries_df = json_pages.entries(lines_df).withColumn("topic", F.lit(feed.topic))
    status = F.col("status")
    payload = F.col("payload")
    # An empty array is neither a record nor corrupt, but its page is still recorded.
    status_or_null = F.when(payload.isNotNull(), status)
    decoded_df = materialize(
        messages.decode(entries_df, [feed]).withColumn("status", status_or_null)
    )
    records_df = json_pages.with_positions(decoded_df)

    rejected_df = records_df.filter(status != bronze.OK).select(
        "page",
        "position",
        status.alias("reason"),
        F.when(status != bronze.CORRUPT, payload).alias("record"),
        F.when(status == bronze.CORRUPT, payload).alias("corrupt_record"),
    )
    counts = [
        F.count_if(status == name).alias(name)
        for name in (*bronze.FAILURE_STATUSES, bronze.OK)
    ]
    pages_df = decoded_df.groupBy("page", "received_at").agg(*counts)
    run_together(
        lake.spark,
        partial(
            loads.land,
            lake,
            feed,
            messages.select_valid_deliveries(records_df, feed, "page"),
        ),
        partial(lake.table(catalog.REJECTED_LINES[feed]).insert_new, rejected_df),
        partial(lake.table(catalog.PAGES[feed]).insert_new, pages_df),
    )


def start_page_landing(
    lake: Lake,
    feed: Feed,
    pages_dir: str,
    max_pages: int | None = None,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start ingesting a feed's pages from `pages_dir`, at most `max_pages` per micro-batch."""
    lines_df = json_pages.stream_lines(lake.spark, pages_dir, max_pages)
    name = catalog.PAGES[feed].name
    return start_query(
        lake, name, lines_df, lambda df, _: land_pages(lake, feed, df), trigger_interval
    )


def reconcile_pages(lake: Lake, feed: Feed) -> DataFrame:
    """Reconcile each page's line and record counts against the feed's stored tables.

    `landed` is computed from bronze, since a late-arriving older page can replace a key's record.
    """
    silver_keys_df = lake.read(catalog.SILVER[feed]).select(
        F.col(feed.clean_key).alias("clean_key")
    )
    counts_df = (
        lake.read(catalog.BRONZE[feed])
        .join(silver_keys_df, F.col(feed.key) == F.col("clean_key"), "left")
        .groupBy("page")
        .agg(F.count("*").alias("landed"), F.count("clean_key").alias("cleaned"))
    )
    pages_df = lake.read(catalog.PAGES[feed]).join(counts_df, "page", "left").fillna(0)
    return pages_df.withColumn("topic", F.lit(feed.topic)).selectExpr(
        "topic",
        "page",
        "date(received_at) AS page_day",
        "corrupt AS corrupt_lines",
        "missing_field + unreadable_time + ok AS records",
        "missing_field",
        "unreadable_time",
        "landed",
        "ok - landed AS repeats",
        "cleaned",
    )


def load_json_pages(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    max_pages: int | None = None,
) -> DataFrame:
    """Load new JSON pages into bronze and silver, and reconcile all pages loaded so far.

    `data_dir` contains one directory of pages per feed, named after its topic. The first valid
    record per key is kept, by page timestamp and then position, regardless of page arrival order.
    """
    if not HadoopFolder(spark, data_dir).exists("."):
        raise FileNotFoundError(f"There is no folder {data_dir}")
    lake = lake or Lake.scratch(spark)

    def load_feed(feed: Feed) -> DataFrame:
        start_page_landing(
            lake, feed, f"{data_dir}/{feed.topic}", max_pages
        ).awaitTermination()
        refresh.refresh_silver(lake, feed)
        return reconcile_pages(lake, feed)

    return union_by_name(
        run_together(spark, *[partial(load_feed, feed) for feed in FEEDS])
    )
