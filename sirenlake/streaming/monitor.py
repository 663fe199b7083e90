"""Persist the metrics Spark reports for each micro-batch of a topic, without extra count jobs."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import UUID

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from sirenlake.feeds import Feed
from sirenlake.lake import catalog
from sirenlake.lake.store import Lake
from sirenlake.layers.bronze import OK

_OBSERVATION_NAME = "messages"
_FINAL_PROGRESS_TIMEOUT_SECONDS = 300


def observe_messages(decoded_df: DataFrame, feed: Feed) -> DataFrame:
    """Attach consumed and rejected message counts to the stream as observed metrics."""
    return decoded_df.observe(
        _OBSERVATION_NAME,
        F.lit(feed.topic).alias("topic"),
        F.count("*").alias("consumed"),
        F.count_if(F.col("status") != OK).alias("rejected"),
    )


class CounterListener(StreamingQueryListener):
    """Saves a lake's `observe_messages` metrics to `catalog.STREAM_COUNTERS` per non-empty batch.

    Spark emits a progress event after committing the batch. Failed batches are thus never counted,
    but a driver crash in between loses one event. `catalog.LANDING_QUALITY` has no such gap.
    """

    def __init__(self, lake: Lake) -> None:
        self._counters = lake.counters(catalog.STREAM_COUNTERS)
        self._name_start = lake.stream_checkpoint("")
        self._running: set[UUID] = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if (event.name or "").startswith(self._name_start):
            with self._changed:
                self._running.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        metrics = progress.observedMetrics.get(_OBSERVATION_NAME)
        if progress.runId in self._running and metrics and metrics.consumed:
            self._counters.save(
                progress.batchId,
                **metrics.asDict(),
                state_rows=sum(
                    operator.numRowsTotal for operator in progress.stateOperators
                ),
                millis=progress.batchDuration,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()

    def wait(self) -> None:
        """Block until all tracked queries have terminated and their metrics are saved."""
        with self._changed:
            if not self._changed.wait_for(
                lambda: not self._running, _FINAL_PROGRESS_TIMEOUT_SECONDS
            ):
                raise TimeoutError(
                    "A stream is still running, or Spark has dropped its reports"
                )


@contextmanager
def storing_counters(lake: Lake) -> Iterator[None]:
    """Persist counters for the lake's queries that start and terminate inside the `with` block."""
    listener = CounterListener(lake)
    lake.spark.streams.addListener(listener)
    try:
        yield
    finally:
        try:
            listener.wait()
        finally:
            lake.spark.streams.removeListener(listener)
