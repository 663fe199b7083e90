"""Run the whole pipeline as one application, with ingestion and both refresh jobs in parallel.

Each job is a streaming query with its own source and trigger: an ingestion job reads one topic, and
a refresh job watches for new files in its upstream tables and for census files. A job with no new
input does not run. Spark starts a query's next batch only after the previous one finishes, so runs
of the same job never overlap.
"""

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sirenlake.feeds import CALLS, CRIME, FEEDS
from sirenlake.lake import catalog
from sirenlake.lake.spec import TableSpec
from sirenlake.lake.store import Lake
from sirenlake.operators.frames import union_by_name
from sirenlake.plans import population, refresh
from sirenlake.plans.cold_start import verified_row_counts
from sirenlake.session import run_together
from sirenlake.sources.inputs import InputReader
from sirenlake.sources.topics import MessageLog, TopicSource
from sirenlake.streaming.landing import BULK_BATCH_CONFIG, BatchConfig, start_landing
from sirenlake.streaming.monitor import storing_counters
from sirenlake.streaming.runner import start_query

logger = logging.getLogger(__name__)

_CENSUS_TABLE = "census_files"


@dataclass(frozen=True)
class Schedule:
    """Trigger intervals and retry policy for the service's jobs."""

    landing: BatchConfig = BULK_BATCH_CONFIG
    calls: timedelta = timedelta(minutes=5)
    crime: timedelta = timedelta(hours=1)
    retries: int = 3
    retry_pause: timedelta = timedelta(seconds=30)


class MedallionService:
    """Keeps a lake up to date from the message topics and an input directory's census files."""

    def __init__(
        self,
        lake: Lake,
        inputs: InputReader,
        topics: TopicSource,
        schedule: Schedule = Schedule(),
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    ) -> None:
        self._lake = lake
        self._inputs = inputs
        self._topics = topics
        self._schedule = schedule
        self._clock = clock
        # Serialize writes to call facts: the call job adds them and the crime job repairs them.
        self._call_facts = threading.Lock()
        self._stopping = threading.Event()
        self._queries: list[StreamingQuery] = []

    def start(self) -> list[StreamingQuery]:
        """Start all jobs on their schedules. Each runs until stopped or out of retries."""
        self._stopping.clear()
        self._queries = [
            *self._start_landings(keep_running=True),
            self._start_call_refresh(self._schedule.calls),
            self._start_crime_refresh(self._schedule.crime),
        ]
        return self._queries

    def stop(self) -> None:
        """Stop all jobs without retrying the interrupted runs; the next start resumes them."""
        self._stopping.set()
        for query in self._queries:
            query.stop()

    def run(self) -> None:
        """Run all jobs, persisting stream counters, until one is stopped or fails permanently."""
        with storing_counters(self._lake):
            try:
                queries = self.start()
                while not any(query.awaitTermination(1) for query in queries):
                    pass
            finally:
                self.stop()

    def catch_up(self) -> None:
        """Process all available input and leave all tables consistent.

        The crime job runs twice: calls depend on the areas it builds, and its rates depend on calls.
        """
        start_calls = self._start_call_refresh
        start_crime = self._start_crime_refresh
        with storing_counters(self._lake):
            landing_queries = self._start_landings(keep_running=False)
            run_together(
                self._lake.spark, *[query.awaitTermination for query in landing_queries]
            )
        for start_job in (start_crime, start_calls, start_crime):
            start_job(None).awaitTermination()

    def _start_landings(self, keep_running: bool) -> list[StreamingQuery]:
        return [
            start_landing(
                self._lake,
                feed,
                self._topics,
                self._schedule.landing,
                keep_running=keep_running,
                attempt=partial(self._attempt, f"{feed.name}_landing"),
            )
            for feed in FEEDS
        ]

    def _start_call_refresh(self, trigger_interval: timedelta | None) -> StreamingQuery:
        def refresh_calls(lake: Lake, _changed_tables: set[str]) -> None:
            with self._call_facts:
                refresh.refresh_calls(lake)

        changes_df = self._news(catalog.BRONZE[CALLS])
        return self._start_refresh(
            "call_refresh", changes_df, refresh_calls, trigger_interval
        )

    def _start_crime_refresh(
        self, trigger_interval: timedelta | None
    ) -> StreamingQuery:
        def refresh_crime(lake: Lake, changed_tables: set[str]) -> None:
            if _CENSUS_TABLE in changed_tables:
                population.load_census_files(lake, self._inputs.read(_CENSUS_TABLE))
            if changed_tables - {catalog.FACT_CALLS.name}:
                refresh.refresh_crime_star(lake, self._inputs)
            with self._call_facts:
                refresh.repair_calls(lake)
            refresh.refresh_area_rates(lake)

        census_df = self._inputs.stream(_CENSUS_TABLE).select(
            F.lit(_CENSUS_TABLE).alias("changed")
        )
        changes_df = union_by_name(
            [census_df, *map(self._news, (catalog.BRONZE[CRIME], catalog.FACT_CALLS))]
        )
        return self._start_refresh(
            "crime_refresh", changes_df, refresh_crime, trigger_interval
        )

    def _news(self, spec: TableSpec) -> DataFrame:
        """Return a stream that emits the table name as `changed` when rows are added or removed."""
        return self._lake.table(spec).stream().select(F.lit(spec.name).alias("changed"))

    def _start_refresh(
        self,
        name: str,
        changes_df: DataFrame,
        job: Callable[[Lake, set[str]], None],
        trigger_interval: timedelta | None,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            changed_tables = {table for (table,) in batch_df.distinct().collect()}
            self._attempt(name, lambda lake: job(lake, changed_tables))

        return start_query(
            self._lake, name, changes_df, process_batch, trigger_interval
        )

    def _attempt(self, name: str, job: Callable[[Lake], None]) -> None:
        """Run a job with the current time as `run_time`. Retries resume from where it failed."""
        lake = replace(self._lake, run_time=self._clock())
        for retries_left in range(self._schedule.retries, -1, -1):
            try:
                job(lake)
                return
            except Exception:
                if not retries_left or self._stopping.is_set():
                    raise
                logger.exception("%s failed, %d retries left", name, retries_left)
                if self._stopping.wait(self._schedule.retry_pause.total_seconds()):
                    raise


def continuous_medallion_service(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the service until it has caught up with `topic_messages` and return table row counts.

    Use `MedallionService.run` to keep the same jobs running on their schedules.
    """
    lake, inputs = lake or Lake.scratch(spark), InputReader(spark, data_dir)
    lake.marks.adopt(inputs.read("load_marks"))
    MedallionService(
        lake, inputs, MessageLog(inputs), clock=lambda: lake.run_time
    ).catch_up()
    return verified_row_counts(lake)
