"""Track consumed offsets for each topic partition."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sirenlake.lake.spec import TableSpec
from sirenlake.lake.store import Lake
from sirenlake.sources.inputs import InputReader
from sirenlake.streaming.runner import start_query

TOPIC_PROGRESS = TableSpec(
    "bronze",
    "topic_progress",
    source="offset_ranges",
    key=("topic", "partition_no"),
    schema="""topic string, partition_no int, first_offset bigint, next_offset bigint,
        messages bigint, replayed bigint, missing bigint, last_received_at timestamp""",
)

_OFFSET_RANGES = TableSpec(
    "state",
    "offset_ranges",
    source="topic_messages",
    key=("topic", "partition_no", "range_no"),
    schema="""topic string, partition_no int, range_no bigint, first_offset bigint,
        last_offset bigint, messages bigint, deliveries bigint, last_received_at timestamp""",
)


def offset_ranges(log_df: DataFrame) -> DataFrame:
    """Aggregate the message log by topic, partition and offset range.

    Distinct offsets are tracked in a bitmap, so streaming state takes one bit per message, and a
    high-volume partition is split into one state row per range.
    """
    range_no = F.bitmap_bucket_number("log_offset").alias("range_no")
    offset_bitmap = F.bitmap_construct_agg(F.bitmap_bit_position("log_offset"))
    return log_df.groupBy("topic", "partition_no", range_no).agg(
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.bitmap_count(offset_bitmap).alias("messages"),
        F.count("*").alias("deliveries"),
        F.max("received_at").alias("last_received_at"),
    )


def compute_partition_progress(ranges_df: DataFrame) -> DataFrame:
    """Return each partition's first and next offsets, and replayed and missing message counts."""
    return ranges_df.groupBy("topic", "partition_no").agg(
        F.expr("min(first_offset) AS first_offset"),
        F.expr("max(last_offset) + 1 AS next_offset"),
        F.expr("sum(messages) AS messages"),
        F.expr("sum(deliveries) - sum(messages) AS replayed"),
        F.expr("max(last_offset) + 1 - min(first_offset) - sum(messages) AS missing"),
        F.expr("max(last_received_at) AS last_received_at"),
    )


def start_progress(
    lake: Lake, log_df: DataFrame, trigger_interval: timedelta | None = None
) -> StreamingQuery:
    """Start the query that maintains `TOPIC_PROGRESS`."""

    def process_batch(updated_ranges_df: DataFrame, _batch_id: int) -> None:
        lake.table(_OFFSET_RANGES).merge(updated_ranges_df)
        lake.table(TOPIC_PROGRESS).replace(
            compute_partition_progress(lake.read(_OFFSET_RANGES))
        )

    return start_query(
        lake,
        TOPIC_PROGRESS.name,
        offset_ranges(log_df),
        process_batch,
        trigger_interval,
    )


def stream_topic_progress(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream the message log and return the progress of every topic partition."""
    lake = lake or Lake.scratch(spark)
    start_progress(
        lake, InputReader(spark, data_dir).stream("topic_messages")
    ).awaitTermination()
    return lake.read(TOPIC_PROGRESS)
