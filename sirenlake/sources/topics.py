"""Topics of JSON messages, backed by Kafka or by one folder per topic.

Readers return the columns of the `topic_messages` input table that their transport provides.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sirenlake.feeds import Feed
from sirenlake.functions.times import Period, lenient_time
from sirenlake.operators.running import running_total
from sirenlake.sources.folders import HadoopFolder
from sirenlake.sources.inputs import InputReader, file_stream_options

ROWS_PER_FILE = 1_000_000

_ENVELOPE_SCHEMA = (
    "message_id bigint, topic string, received_at timestamp, payload string"
)
_OFFSET_BITS = 40


class TopicSource(Protocol):
    """A streaming source of feed messages."""

    def stream(self, topic: str, max_rows: int) -> DataFrame:
        """Stream a topic from its earliest message, in micro-batches of at most `max_rows`."""


class TopicTransport(TopicSource, Protocol):
    """A transport that can both publish and stream feed messages."""

    def publish(self, topic: str, messages_df: DataFrame, sent_at: datetime) -> None:
        """Publish messages produced by `encode`, preserving their order within each key."""


def encode(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Serialize each record as a message with a `key`, a JSON `value` of its non-null fields, and a
    `position` ordered by event time, then by arrival."""
    value = F.to_json(F.struct(*feed.fields), {"ignoreNullFields": "true"})
    sort_key = F.struct(
        lenient_time(F.col(feed.time_field)), "received_at", "delivery_id"
    )
    messages_df = records_df.select(F.col(feed.key), value, sort_key).toDF(
        "key", "value", "order"
    )
    numbered_df = running_total(
        messages_df, F.lit(1), group=[], order=["order"], name="position"
    )
    return numbered_df.drop("order")


@dataclass(frozen=True)
class MessageLog:
    """A source backed by the multi-topic `topic_messages` table, optionally limited to a period."""

    inputs: InputReader
    received: Period = Period()

    def stream(self, topic: str, max_rows: int) -> DataFrame:
        """Stream a topic, limiting batches by bytes because per-file row counts are unknown."""
        predicate = (F.col("topic") == topic) & self.received.holds("received_at")
        return self.inputs.stream("topic_messages").filter(predicate)


@dataclass(frozen=True)
class FolderTopics:
    """Topics backed by Parquet folders that store each JSON message with its id and timestamp.

    Each file holds at most `rows_per_file` messages, so limiting files also limits rows.
    """

    spark: SparkSession
    root: str
    rows_per_file: int = ROWS_PER_FILE

    def publish(self, topic: str, messages_df: DataFrame, sent_at: datetime) -> None:
        """Append messages to a topic, using `sent_at` as their `received_at`.

        A message id combines the batch number (high bits) and position (low bits), so ids increase
        in publication order and are deterministic for the same published records.
        """
        base_id = self._batches(topic) << _OFFSET_BITS
        log_df = messages_df.select(
            (F.col("position") + base_id).alias("message_id"),
            F.lit(topic).alias("topic"),
            F.lit(sent_at).alias("received_at"),
            F.col("value").alias("payload"),
        )
        self.append(topic, log_df)

    def append(self, topic: str, log_df: DataFrame) -> None:
        """Write messages that already have ids to a staging folder, then commit with one rename."""
        folder = HadoopFolder(self.spark, f"{self.root}/{topic}")
        staging_name = folder.draft_name()
        writer = log_df.to(StructType.fromDDL(_ENVELOPE_SCHEMA)).write
        writer.option("maxRecordsPerFile", self.rows_per_file).parquet(
            f"{folder.location}/{staging_name}"
        )
        folder.publish(staging_name, f"batch-{self._batches(topic):07d}")

    def stream(self, topic: str, max_rows: int) -> DataFrame:
        """Stream a topic, reading up to `max_rows // rows_per_file` files per batch (minimum one)."""
        options = file_stream_options(max_files=max(max_rows // self.rows_per_file, 1))
        reader = self.spark.readStream.schema(_ENVELOPE_SCHEMA).options(**options)
        return reader.parquet(f"{self.root}/{topic}/batch-*", recursiveFileLookup=True)

    def _batches(self, topic: str) -> int:
        return len(HadoopFolder(self.spark, f"{self.root}/{topic}").matches("batch-*"))


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    bootstrap_servers: str

    def publish(self, topic: str, messages_df: DataFrame, sent_at: datetime) -> None:
        """Publish with at-least-once delivery. Retried messages are deduplicated on ingestion."""
        options = {"kafka.bootstrap.servers": self.bootstrap_servers, "topic": topic}
        sorted_df = messages_df.repartition("key").sortWithinPartitions("position")
        sorted_df.select("key", "value").write.format("kafka").options(**options).save()

    def stream(self, topic: str, max_rows: int) -> DataFrame:
        """Stream a topic. Offsets are tracked in the consuming query's checkpoint."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": max_rows,
        }
        return normalize_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )


def normalize_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map rows from the Kafka connector to the `topic_messages` schema.

    Message ids are unique within a topic of up to 2**16 partitions and increase with the offset.
    """
    return records_df.select(
        (F.shiftleft("offset", 16) + F.col("partition")).alias("message_id"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )
