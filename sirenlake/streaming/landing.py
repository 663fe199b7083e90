"""Ingest message topics into the bronze tables.

Each topic has its own query, checkpoint, scheduler pool and tables. One topic therefore keeps
ingesting while the other fails or processes a backlog, and neither can commit the other's offsets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sirenlake.feeds import FEEDS, Feed
from sirenlake.functions.times import Period
from sirenlake.lake import catalog
from sirenlake.lake.store import Lake
from sirenlake.layers import bronze, messages
from sirenlake.operators.frames import (
    count_by,
    create_literal_df,
    union_by_name,
    totals,
)
from sirenlake.operators.materialize import MetricsObserver, materialize_with_metrics
from sirenlake.operators.variants import flatten_variant
from sirenlake.plans import loads
from sirenlake.plans.extract import lake_topics, source_extract_publish
from sirenlake.session import run_together
from sirenlake.sources.inputs import InputReader
from sirenlake.sources.topics import MessageLog, TopicSource
from sirenlake.streaming.monitor import observe_messages
from sirenlake.streaming.runner import start_query

# A backfill precedes the stream's first micro-batch.
BACKFILL_BATCH_ID = -1
DEFAULT_STREAM_START = datetime(2025, 11, 1, tzinfo=UTC)

_LANDED_METRICS = ("landed", "range_warning")


@dataclass(frozen=True)
class BatchConfig:
    """Micro-batch settings for a topic.

    Attributes:
        max_rows: Maximum number of messages per batch.
        max_age: Trigger interval of a long-running query. One batch is written per interval,
            however small, so `max_rows` must exceed the number of messages arriving in that time.
        replay_memory: Optional deduplication window. Duplicates of a message consumed within it
            are dropped before the key lookup in bronze. It cannot be enabled or disabled for an
            existing checkpoint.
    """

    max_rows: int = 500
    max_age: timedelta = timedelta(seconds=60)
    replay_memory: timedelta | None = None


BULK_BATCH_CONFIG = BatchConfig(max_rows=50_000_000)


@dataclass(frozen=True)
class MessageBatch:
    """A materialized batch of one topic's decoded messages, with counts by status."""

    feed: Feed
    batch_id: int
    decoded: DataFrame
    statuses: dict[str, int]

    @classmethod
    def of(cls, feed: Feed, decoded_df: DataFrame, batch_id: int) -> "MessageBatch":
        """Materialize a batch from `decode_messages`, counting statuses in the same pass."""
        status_counts = {
            status: F.count_if(F.col("is_counted") & (F.col("status") == status))
            for status in (bronze.OK, *bronze.FAILURE_STATUSES)
        }
        return cls(
            feed, batch_id, *materialize_with_metrics(decoded_df, **status_counts)
        )

    def land(self, lake: Lake) -> None:
        """Write valid records to bronze, quarantine the rest, then save the quality metrics."""
        feed = self.feed
        total = sum(self.statuses.values())
        valid_count = self.statuses[bronze.OK]
        if not total:
            return
        warning_count = F.zeroifnull(F.sum(bronze.range_warnings()))
        observer = MetricsObserver(passed=F.count("*"), range_warnings=warning_count)
        valid_df = messages.select_valid_deliveries(self.decoded, feed).dropna(
            subset="payload"
        )
        writes = [partial(loads.land, lake, feed, valid_df, meter=observer)]
        if valid_count < total:
            writes.append(partial(self._quarantine, lake))
        run_together(lake.spark, *writes)

        lake.counters(catalog.LANDING_QUALITY).save(
            self.batch_id,
            feed.topic,
            total=total,
            corrupt=self.statuses[bronze.CORRUPT],
            missing=self.statuses[bronze.MISSING_FIELD],
            unreadable_time=self.statuses[bronze.UNREADABLE_TIME],
            duplicates=valid_count - observer.values["passed"],
            **observer.values,
        )

    def _quarantine(self, lake: Lake) -> None:
        table = lake.table(catalog.REJECTED_MESSAGES[self.feed])
        rejected_df = self.decoded.filter(F.col("status") != bronze.OK).withColumns(
            {"batch_id": F.lit(self.batch_id), "reason": F.col("status")}
        )
        *group_cols, count_col = table.spec.types
        table.insert_new(count_by(rejected_df, *group_cols, name=count_col))


def decode_messages(
    log_df: DataFrame, feed: Feed, dedup_window: timedelta | None = None
) -> DataFrame:
    """Decode a topic's messages. Only valid rows with a `payload` are written to bronze.

    With a `dedup_window`, valid messages are emitted twice: every occurrence without its payload,
    flagged `is_counted` for metrics, and only the first occurrence with it. The watermark uses
    processing time rather than event time, so state stays bounded and nothing is dropped as late.
    """
    decoded_df = messages.decode(log_df, [feed])
    counted_df = (
        observe_messages(decoded_df, feed) if log_df.isStreaming else decoded_df
    ).withColumn("is_counted", F.lit(True))
    if dedup_window is None:
        return counted_df
    deduped_df = (
        log_df.withColumn("consumed_at", F.current_timestamp())
        .withWatermark(
            "consumed_at", f"{dedup_window // timedelta(milliseconds=1)} milliseconds"
        )
        .dropDuplicatesWithinWatermark(["message_id"])
        .drop("consumed_at")
    )
    is_valid = F.col("status") == bronze.OK
    valid_df = (
        messages.decode(deduped_df, [feed])
        .filter(is_valid)
        .withColumn("is_counted", F.lit(False))
    )
    audit_df = counted_df.drop(feed.name).withColumn(
        "payload", F.when(~is_valid, F.col("payload"))
    )
    return union_by_name([valid_df, audit_df])


def start_landing(
    lake: Lake,
    feed: Feed,
    topics: TopicSource,
    config: BatchConfig = BatchConfig(),
    *,
    keep_running: bool = False,
    attempt: Callable[[Callable[[Lake], None]], None] | None = None,
) -> StreamingQuery:
    """Start ingesting a feed's topic. The query stops once caught up unless `keep_running` is set.

    `attempt` optionally wraps each batch's writes and supplies their lake, e.g. to add retries.
    """

    def process_batch(decoded_df: DataFrame, batch_id: int) -> None:
        batch = MessageBatch.of(feed, decoded_df, batch_id)
        if attempt:
            attempt(batch.land)
        else:
            batch.land(lake)

    log_df = topics.stream(feed.topic, config.max_rows)
    decoded_df = decode_messages(log_df, feed, config.replay_memory)
    trigger_interval = config.max_age if keep_running else None
    return start_query(
        lake, f"{feed.name}_landing", decoded_df, process_batch, trigger_interval
    )


def land_topics(
    lake: Lake, topics: TopicSource, config: BatchConfig = BULK_BATCH_CONFIG
) -> None:
    """Ingest both topics' available messages. If one fails, wait for the other before raising."""
    queries = [start_landing(lake, feed, topics, config) for feed in FEEDS]
    run_together(lake.spark, *[query.awaitTermination for query in queries])


def get_topic_status(lake: Lake, feed: Feed, offered: int) -> DataFrame:
    """Return a one-row ingestion summary for a topic that contains `offered` messages.

    The metrics come from bronze and from the counters saved by `monitor.storing_counters`.
    """
    counters_df = (
        lake.counters(catalog.STREAM_COUNTERS)
        .read()
        .filter(F.col("topic") == feed.topic)
    )
    metric_dfs = [
        counters_df.selectExpr("consumed", "rejected", "1 AS batches"),
        loads.read_bronze(lake, feed).selectExpr(
            "1 AS bronze_rows", "int(last_seen_at > ingested_at) AS seen_again"
        ),
    ]
    metric_cols = "rejected", "bronze_rows", "seen_again", "batches"
    backlog = (offered - F.col("consumed")).alias("waiting")
    totals_df = union_by_name(metric_dfs).agg(*totals("consumed", *metric_cols))
    return totals_df.select(
        F.lit(feed.topic).alias("topic"), "consumed", backlog, *metric_cols
    )


def read_landed_messages(lake: Lake) -> DataFrame:
    """Return the union of the messages stored in both bronze tables."""
    return union_by_name(
        loads.read_bronze(lake, feed).select(
            F.lit(feed.topic).alias("topic"),
            F.col(feed.key).alias("record_key"),
            F.col("delivery_id").alias("message_id"),
            F.col(feed.time_field).alias("time_text"),
            "payload",
            "ingested_at",
            "last_seen_at",
        )
        for feed in FEEDS
    )


def stream_bronze_landing(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest all available `topic_messages` and return those stored in bronze."""
    lake = lake or Lake.scratch(spark)
    land_topics(lake, MessageLog(InputReader(spark, data_dir)))
    return read_landed_messages(lake)


def extract_unknown_field_values(lake: Lake) -> DataFrame:
    """Return every bronze value outside the feeds' schemas, with its path and type.

    To read a single value, use e.g. `variant_get(unknown_fields, '$.geo.zones[0]', 'int')`.
    """

    def read_unknown_fields(feed: Feed) -> DataFrame:
        bronze_df = lake.read(catalog.BRONZE[feed]).withColumnRenamed(
            feed.key, "record_key"
        )
        return bronze_df.select(
            F.lit(feed.topic).alias("topic"), "record_key", "unknown_fields"
        )

    return flatten_variant(
        union_by_name(map(read_unknown_fields, FEEDS)), "unknown_fields"
    )


def bronze_unknown_fields(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    stream_start: datetime = DEFAULT_STREAM_START,
) -> DataFrame:
    """Ingest `topic_messages` and return the values of all fields outside the feeds' schemas.

    Messages received before `stream_start` are backfilled as a batch; the rest are streamed.
    """
    lake, inputs = lake or Lake.scratch(spark), InputReader(spark, data_dir)
    history_df = inputs.read("topic_messages").filter(
        F.col("received_at") < stream_start
    )

    def backfill(feed: Feed) -> None:
        MessageBatch.of(
            feed, decode_messages(history_df, feed), BACKFILL_BATCH_ID
        ).land(lake)

    run_together(spark, *[partial(backfill, feed) for feed in FEEDS])
    land_topics(lake, MessageLog(inputs, Period(start=stream_start)))
    return extract_unknown_field_values(lake)


def publish_and_land(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish both feeds' new records in time order, ingest them, and return the bronze rows.

    The first published version of each key is kept. Fields of the other feed are null.
    """
    lake = lake or Lake.scratch(spark)
    source_extract_publish(spark, data_dir, lake)
    land_topics(lake, lake_topics(lake))

    def read_records(feed: Feed) -> DataFrame:
        renames = {feed.key: "record_key", feed.time_field: "time_text"}
        fields = dict.fromkeys([*renames, "latitude", "longitude", *feed.fields])
        bronze_df = lake.read(catalog.BRONZE[feed])
        return bronze_df.select(
            F.lit(feed.topic).alias("topic"), *fields
        ).withColumnsRenamed(renames)

    return union_by_name(map(read_records, FEEDS))


def landing_quality_counts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest `topic_messages` and reconcile message counts, independent of batch boundaries.

    Rows where `message` is 'all' give each topic's total, rejected (by reason), landed and
    duplicate counts, plus the number of out-of-range coordinates in landed records. The other rows
    list each rejected message with its number of occurrences.
    """
    lake = lake or Lake.scratch(spark)
    land_topics(lake, MessageLog(InputReader(spark, data_dir)))
    reasons = bronze.FAILURE_STATUSES
    rejected_df = union_by_name(
        lake.read(catalog.REJECTED_MESSAGES[feed]) for feed in FEEDS
    )
    bronze_df = union_by_name(
        lake.table(catalog.BRONZE[feed]).read(lineage=True) for feed in FEEDS
    )
    metric_dfs = [
        lake.counters(catalog.LANDING_QUALITY).read().select("topic", "total"),
        rejected_df.selectExpr(
            "topic", *[f"IF(reason = '{r}', copies, 0) AS {r}" for r in reasons]
        ),
        bronze_df.select("_source", F.lit(1), bronze.range_warnings()).toDF(
            "topic", *_LANDED_METRICS
        ),
    ]
    metric_cols = ("total", *reasons, *_LANDED_METRICS)
    duplicate_count = F.expr(" - ".join(["total", *reasons, "landed"]))
    counts_df = (
        create_literal_df(spark, [(feed.topic,) for feed in FEEDS], "topic string")
        .join(
            union_by_name(metric_dfs).groupBy("topic").agg(*totals(*metric_cols)),
            "topic",
            "left",
        )
        .fillna(0)
        .withColumns({"duplicate": duplicate_count, "message": F.lit("all")})
        .unpivot(["topic", "message"], None, "measure", "amount")
    )
    per_message_df = (
        rejected_df.groupBy(
            "topic", "reason", F.col("message_id").cast("string"), "payload"
        )
        .agg(F.sum("copies"))
        .toDF("topic", "measure", "message", "payload", "amount")
    )
    return union_by_name([counts_df, per_message_df]).select(
        "topic", "measure", "message", "amount", "payload"
    )
