"""Start streaming queries that write their micro-batches to the lake.

Spark commits a batch only after it has been processed, and replays it after a failure. Every batch
function here is idempotent, which gives exactly-once results.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sirenlake.lake.store import Lake

BatchFunction = Callable[[DataFrame, int], None]

POOL_PROPERTY = "spark.scheduler.pool"
_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"


def start_query(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: BatchFunction,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID, resuming from the checkpoint.

    With a `trigger_interval`, the query runs until stopped; otherwise it stops once caught up.
    Unless the caller has set a scheduler pool, the query gets its own, so that under fair
    scheduling one query's backlog does not block another.
    """
    aqe_enabled = lake.spark.conf.get(_AQE_ENABLED_SETTING)

    def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        """Use the caller's AQE setting: stateful streams disable AQE, but these are batch jobs."""
        conf = batch_df.sparkSession.conf
        stream_aqe_enabled = conf.get(_AQE_ENABLED_SETTING)
        conf.set(_AQE_ENABLED_SETTING, aqe_enabled)
        try:
            process_batch(batch_df, batch_id)
        finally:
            conf.set(_AQE_ENABLED_SETTING, stream_aqe_enabled)

    checkpoint = lake.stream_checkpoint(name)
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_with_aqe)
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval.total_seconds()} seconds"
        )

    sc = lake.spark.sparkContext
    caller_pool = sc.getLocalProperty(POOL_PROPERTY)
    sc.setLocalProperty(POOL_PROPERTY, caller_pool or name)
    try:
        return writer.start(queryName=checkpoint, checkpointLocation=checkpoint)
    finally:
        sc.setLocalProperty(POOL_PROPERTY, caller_pool)


def catch_up(
    lake: Lake, name: str, stream_df: DataFrame, process_batch: BatchFunction
) -> None:
    """Process a stream's new data as a batch job step, re-raising errors from `process_batch`."""
    errors: list[Exception] = []

    def process_and_capture_errors(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    query = start_query(lake, name, stream_df, process_and_capture_errors)
    try:
        query.awaitTermination()
    except StreamingQueryException as query_error:
        raise next(iter(errors), query_error) from None
    finally:
        query.stop()
