"""Tests for consuming topics independently: batching, failures, replays and counters."""

import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sirenlake.feeds import CALLS, CRIME, FEEDS
from sirenlake.lake import catalog
from sirenlake.lake.store import Lake
from sirenlake.operators.frames import create_literal_df
from sirenlake.plans import loads
from sirenlake.sources.topics import FolderTopics
from sirenlake.streaming.landing import (
    BatchConfig,
    land_topics,
    read_landed_messages,
    start_landing,
    get_topic_status,
)
from sirenlake.streaming.monitor import storing_counters
from sirenlake.streaming.runner import POOL_PROPERTY
from tests.compare import collect_rows
from tests.records import as_message, at, call, crime, message

ENVELOPE_SCHEMA = (
    "message_id bigint, topic string, received_at timestamp, payload string"
)


@pytest.fixture
def topics(spark, tmp_path):
    return FolderTopics(spark, str(tmp_path / "topics"), rows_per_file=2)


def send(topics, feed, *records):
    """Append records to the feed's topic, wrapping any that are not already messages."""
    messages = [
        record if "payload" in record else as_message(feed, record)
        for record in records
    ]
    rows = [
        (row["message_id"], row["topic"], row["received_at"], row["payload"])
        for row in messages
    ]
    topics.append(
        feed.topic, create_literal_df(topics.spark, rows, ENVELOPE_SCHEMA).coalesce(1)
    )


def counters(lake, *columns):
    return collect_rows(
        lake.counters(catalog.STREAM_COUNTERS).read(), "batch_id", *columns
    )


def test_row_limited_batches_match_single_batch(spark, tmp_path, lake, topics):
    calls = [call(n, incident_number=f"C{n % 3}") for n in range(8, 0, -1)]
    send(topics, CALLS, *calls, message(9, CALLS.topic, "made up, and no JSON"))
    files = (tmp_path / "topics").rglob("*.parquet")
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [1, 2, 2, 2, 2]

    with storing_counters(lake):
        land_topics(lake, topics, BatchConfig(max_rows=5))
    assert sorted(num_rows for _, num_rows in counters(lake, "consumed")) in (
        [1, 4, 4],
        [2, 3, 4],
    )
    assert collect_rows(get_topic_status(lake, CALLS, offered=9)) == [
        (CALLS.topic, 9, 0, 1, 3, 3, 3)
    ]
    bronze_rows = collect_rows(
        read_landed_messages(lake), "record_key", "message_id", "last_seen_at"
    )
    assert bronze_rows == [("C0", 3, at(6)), ("C1", 1, at(7)), ("C2", 2, at(8))]

    land_topics(single_batch_lake := Lake.scratch(spark), topics)
    assert collect_rows(read_landed_messages(single_batch_lake)) == collect_rows(
        read_landed_messages(lake)
    )


def test_running_query_flushes_partial_batch_after_max_age(lake, topics):
    with storing_counters(lake):
        batch_config = BatchConfig(max_rows=500, max_age=timedelta(seconds=1))
        query = start_landing(lake, CALLS, topics, batch_config, keep_running=True)
        try:
            send(topics, CALLS, call(1))
            deadline = time.monotonic() + 120
            while not counters(lake) and time.monotonic() < deadline:
                time.sleep(0.5)
        finally:
            query.stop()
    assert counters(lake, "topic", "consumed", "rejected") == [(0, CALLS.topic, 1, 0)]


def test_crime_write_failure_does_not_block_call_ingestion(
    lake, topics, fail_next_commit
):
    def get_statuses():
        return [
            collect_rows(get_topic_status(lake, feed, offered=2))[0][1:]
            for feed in FEEDS
        ]

    send(topics, CALLS, call(1), call(2, incident_number="C1"))
    send(topics, CRIME, crime(3), crime(4, offense_id=""))
    fail_next_commit("bronze_crime")
    with pytest.raises(StreamingQueryException, match="bronze_crime"), storing_counters(
        lake
    ):
        land_topics(lake, topics)
    assert get_statuses() == [(2, 0, 0, 1, 1, 1), (0, 2, 0, 0, 0, 0)]

    with storing_counters(lake):
        land_topics(lake, topics)
    assert get_statuses() == [(2, 0, 0, 1, 1, 1), (2, 0, 1, 1, 0, 1)]
    assert collect_rows(
        lake.read(catalog.REJECTED_MESSAGES[CRIME]), "message_id", "copies"
    ) == [(4, 1)]


def test_each_topic_uses_separate_scheduler_pool(spark, lake, topics, monkeypatch):
    pools, original_land = {}, loads.land

    def land_spy(lake, feed, *args, **kwargs):
        pools[feed.name] = spark.sparkContext.getLocalProperty(POOL_PROPERTY)
        return original_land(lake, feed, *args, **kwargs)

    monkeypatch.setattr(loads, "land", land_spy)
    send(topics, CALLS, call(1))
    send(topics, CRIME, crime(2, offense_id=None))
    land_topics(lake, topics)
    assert pools == {"calls": "calls_landing", "crime": "crime_landing"}
    assert spark.sparkContext.getLocalProperty(POOL_PROPERTY) is None


def test_deduplication_state_expires_without_dropping_late_messages(lake, topics):
    late_call = call(6, received_at=at(-200_000))
    batches = [
        [call(1), call(1), call(2), call(3)],
        [call(1)],
        [call(5)],
        [late_call, call(1)],
    ]
    for batch in batches:
        send(topics, CALLS, *batch)
        with storing_counters(lake):
            batch_config = BatchConfig(replay_memory=timedelta(milliseconds=10))
            start_landing(lake, CALLS, topics, batch_config).awaitTermination()

    assert counters(lake, "consumed", "state_rows") == [
        (0, 4, 3),
        (2, 1, 3),
        (4, 1, 1),
        (6, 2, 3),
    ]
    # The stream drops the replay in batch 2. By batch 6 its state has expired, so bronze deduplicates it.
    quality = collect_rows(
        lake.counters(catalog.LANDING_QUALITY).read(), "batch_id", "total", "passed"
    )
    assert quality == [(0, 4, 3), (2, 1, 0), (4, 1, 1), (6, 2, 2)]
    assert collect_rows(read_landed_messages(lake), "message_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
        (6,),
    ]
