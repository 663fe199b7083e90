"""Extract new records from the sources and publish them as messages."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.feeds import FEEDS, Feed
from sirenlake.functions.times import from_micros, lenient_time
from sirenlake.lake.marks import Watermark
from sirenlake.lake.store import Lake
from sirenlake.operators.frames import create_literal_df
from sirenlake.operators.materialize import materialize_with_metrics
from sirenlake.session import run_together
from sirenlake.sources.inputs import InputReader
from sirenlake.sources.topics import FolderTopics, TopicTransport, encode


class PublishReport(NamedTuple):
    """The published row count and the old and new watermarks for one feed extract."""

    feed: str
    topic: str
    old_mark: datetime
    new_mark: datetime
    rows_loaded: int
    status: str | None


_PUBLICATION_SCHEMA = (
    "feed string, topic string, old_mark timestamp, new_mark timestamp, rows_loaded bigint, "
    "status string"
)


def lake_topics(lake: Lake) -> FolderTopics:
    """Return the lake's folder-backed topics, used when there is no message broker."""
    return FolderTopics(lake.spark, f"{lake.root}/topics")


def publish_new(
    lake: Lake, feed: Feed, source: DataFrame, topics: TopicTransport
) -> PublishReport:
    """Publish records newer than the feed's watermark, then advance it to the latest event time.

    If interrupted between the two steps, the next run republishes the records and bronze ingestion
    deduplicates them.
    """
    lake.marks.create("bronze", feed)
    old_watermark = lake.marks.get("bronze", feed)
    event_time = lenient_time(F.col(feed.time_field))
    new_records, metrics = materialize_with_metrics(
        source.filter(event_time > old_watermark.mark_at),
        count=F.count("*"),
        latest=F.unix_micros(F.max(event_time)),
    )
    if not metrics["count"]:
        return PublishReport(
            feed.name,
            feed.topic,
            old_watermark.mark_at,
            old_watermark.mark_at,
            0,
            old_watermark.status,
        )
    topics.publish(feed.topic, encode(new_records, feed), lake.run_time)

    new_watermark = Watermark(
        from_micros(metrics["latest"]).replace(microsecond=0),
        metrics["count"],
        "complete",
    )
    lake.marks.save("bronze", feed, new_watermark)
    return PublishReport(
        feed.name,
        feed.topic,
        old_watermark.mark_at,
        new_watermark.mark_at,
        new_watermark.rows_loaded,
        new_watermark.status,
    )


def source_extract_publish(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    topics: TopicTransport | None = None,
) -> DataFrame:
    """Publish both feeds' new records, resuming from the lake's watermarks or else `load_marks`."""
    lake, inputs = lake or Lake.scratch(spark), InputReader(spark, data_dir)
    topics = topics or lake_topics(lake)
    lake.marks.adopt(inputs.read("load_marks"))
    publish_tasks = [
        partial(publish_new, lake, feed, inputs.read(feed.input_table), topics)
        for feed in FEEDS
    ]
    return create_literal_df(
        spark, run_together(spark, *publish_tasks), _PUBLICATION_SCHEMA
    )
