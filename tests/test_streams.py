"""Tests that streaming results are independent of batching, input order and restarts."""

import random
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from sirenlake import registry
from sirenlake.feeds import CALLS, CRIME, FEEDS
from sirenlake.lake import catalog
from sirenlake.lake.table import Snapshot, period_of
from sirenlake.sources.inputs import INPUT_SCHEMAS, InputReader
from sirenlake.sources.topics import MessageLog
from sirenlake.streaming.landing import BatchConfig
from sirenlake.streaming.service import (
    Schedule,
    MedallionService,
    continuous_medallion_service,
)
from tests.compare import DuckDbRunner, collect_rows
from tests.records import (
    append_input_file,
    as_message,
    at,
    call,
    census_row,
    crime,
    read_table,
    write_inputs,
    format_feed_time,
)

# Maps each stream to the table where a single commit failure is injected.
FAILURE_POINTS = {
    "stream_bronze_landing": "bronze_calls",
    "landing_quality_counts": "bronze_crime",
    "stream_messages_to_heatmap": "live_heatmap",
    "stream_area_call_windows": "area_call_windows",
    "stream_crime_trend": "live_crime_trend",
    "stream_shooting_call_match": "shooting_call_matches",
    "stream_repeat_address_alerts": "address_alerts",
    "stream_topic_progress": "topic_progress",
}
NUM_BATCHES = 3


def make_conflicting_deliveries(rng):
    """Generate calls and crimes near one location, with conflicting versions of most keys."""

    def random_timestamp():
        return format_feed_time(30 * rng.randrange(400)) + rng.choice([""] * 9 + ["Z"])

    def random_latitude():
        return f"{47.6 + rng.randrange(5) * 0.0015:.4f}"

    calls = [
        call(
            delivery_id,
            incident_number=f"C{rng.randrange(300)}",
            datetime=random_timestamp(),
            latitude=random_latitude(),
            address=rng.choice(
                ["1 Oak St"] * 6 + ["1 OAK ST", "2 Elm St", "3 Ash St", ""]
            ),
        )
        for delivery_id in range(700)
    ]
    crimes = [
        crime(
            delivery_id,
            offense_id=f"O{rng.randrange(150)}",
            report_date_time=random_timestamp(),
            latitude=random_latitude(),
            neighborhood=f"N{rng.randrange(60)}",
            shooting_type_group=rng.choice(["Shooting", "Shooting", "-"]),
        )
        for delivery_id in range(1000, 1350)
    ]
    messages = [as_message(CALLS, row) for row in calls] + [
        as_message(CRIME, row) for row in crimes
    ]
    messages_with_gaps = [
        row | {"log_offset": row["log_offset"] // 2 * 500 - 9_000} for row in messages
    ]
    return {
        "dispatch_calls": calls,
        "crime_reports": crimes,
        "topic_messages": messages_with_gaps,
    }


@pytest.mark.parametrize("name", FAILURE_POINTS)
def test_out_of_order_batches_match_sql_after_restart(
    spark, data_root, tmp_path, lake, fail_next_commit, name
):
    rng = random.Random(9)
    streamed_inputs = make_conflicting_deliveries(rng)
    if name == "stream_area_call_windows":
        del streamed_inputs["crime_reports"]
    static_tables = INPUT_SCHEMAS.keys() - streamed_inputs.keys()
    static_inputs = {
        table: read_table(data_root / "sf0.001", table) for table in static_tables
    }
    input_dir = write_inputs(tmp_path, **static_inputs)
    for rows in streamed_inputs.values():
        rows += rng.sample(rows, 50)
        rng.shuffle(rows)

    run_stream = registry.all_queries()[name]
    for batch_index in range(NUM_BATCHES):
        for table, rows in streamed_inputs.items():
            append_input_file(tmp_path, table, rows[batch_index::NUM_BATCHES])
        if batch_index == 1:
            fail_next_commit(FAILURE_POINTS[name])
            with pytest.raises(
                StreamingQueryException, match="stopped before committing"
            ):
                run_stream(spark, input_dir, lake)
        DuckDbRunner(input_dir).check(name, run_stream(spark, input_dir, lake))

    # RocksDB writes .changelog files; the default on-heap state store would write .delta files.
    suffixes = {path.suffix for path in tmp_path.glob("lake/checkpoints/*/state/*/*/*")}
    assert ".delta" not in suffixes
    assert (".changelog" in suffixes) == ("landing" not in name)


@pytest.mark.parametrize(
    "name", ["stream_repeat_address_alerts", "stream_shooting_call_match"]
)
def test_small_batch_scans_only_affected_day_partitions(
    spark, tmp_path, lake, monkeypatch, name
):
    minutes_per_day = 24 * 60
    calls = [
        call(n, datetime=format_feed_time(n * minutes_per_day // 2)) for n in range(60)
    ]
    shooting = {"shooting_type_group": "Shooting"}
    crimes = [
        crime(
            n, report_date_time=format_feed_time(n * minutes_per_day + 750), **shooting
        )
        for n in range(30)
    ]
    input_dir = write_inputs(tmp_path, dispatch_calls=calls, crime_reports=crimes)
    run_stream = registry.all_queries()[name]
    run_stream(spark, input_dir, lake)

    scanned_days = set()

    def track_scans(method):
        def wrapper(snapshot, *args, **kwargs):
            if snapshot.table.spec.layer == "state":
                scanned_days.update(map(period_of, snapshot.folders))
            return method(snapshot, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(Snapshot, "scan", track_scans(Snapshot.scan))
    append_input_file(
        tmp_path,
        CALLS.input_table,
        [call(99, datetime=format_feed_time(29 * minutes_per_day + 730))],
    )
    DuckDbRunner(input_dir).check(name, run_stream(spark, input_dir, lake))
    assert {"2025-03-30"} <= scanned_days <= {"2025-03-29", "2025-03-30"}


def census_file(*areas):
    csv_text = "\n".join(
        ["Neighborhood Name,Total Population", *[f'"{area}",10000' for area in areas]]
    )
    return {
        "file_name": "areas.csv",
        "acs_year": 2024,
        "uploaded_at": at(0),
        "csv_text": csv_text,
    }


@pytest.fixture
def town(tmp_path):
    return write_inputs(
        tmp_path,
        topic_messages=[as_message(CALLS, call(1)), as_message(CRIME, crime(2))],
        census_files=[census_file("Ash")],
        area_bridge=[{"src_area": "HILL", "dst_area": "Ash"}],
    )


def read_profile_counts(lake):
    return collect_rows(
        lake.read(catalog.SAFETY_PROFILE), "total_crimes", "total_911_calls"
    )


def test_service_output_matches_batch_load(spark, data_root, tmp_path, lake):
    table_names = "dispatch_calls", "crime_reports", "area_bridge", "fallback_centroids"
    tables = {name: read_table(data_root / "sf0.001", name) for name in table_names}
    messages = [
        as_message(feed, row) for feed in FEEDS for row in tables[feed.input_table]
    ]
    areas = sorted({pair["dst_area"] for pair in tables["area_bridge"]})
    input_dir = write_inputs(
        tmp_path,
        topic_messages=messages,
        census_files=[census_file(*areas)],
        census_rows=[census_row(*area) for area in enumerate(areas)],
        **tables,
    )
    sql_runner = DuckDbRunner(input_dir)
    sql_runner.check(
        "cold_start_build", continuous_medallion_service(spark, input_dir, lake)
    )
    sql_runner.check("safety_profile", lake.read(catalog.SAFETY_PROFILE))


def test_service_recovers_from_transient_commit_failures(
    spark, tmp_path, town, lake, fail_next_commit
):
    inputs = InputReader(spark, town)
    one_second = timedelta(seconds=1)
    schedule = Schedule(
        BatchConfig(max_age=one_second),
        one_second,
        2 * one_second,
        retry_pause=timedelta(0),
    )
    fail_next_commit("bronze_crime", "bronze_crime", "bronze_crime", "fact_calls")
    service = MedallionService(lake, inputs, MessageLog(inputs), schedule)
    queries = service.start()
    try:
        append_input_file(tmp_path, "topic_messages", [as_message(CALLS, call(3))])
        deadline = time.monotonic() + 300
        while read_profile_counts(lake) != [(1, 2)] and time.monotonic() < deadline:
            assert all(query.isActive for query in queries)
            time.sleep(1)
    finally:
        service.stop()
    assert read_profile_counts(lake) == [(1, 2)]


def test_service_fails_after_three_retries(spark, town, lake, fail_next_commit):
    inputs = InputReader(spark, town)
    fail_next_commit(*["bronze_crime"] * 4)
    schedule = Schedule(retry_pause=timedelta(0))
    with pytest.raises(StreamingQueryException, match="stopped before committing"):
        MedallionService(lake, inputs, MessageLog(inputs), schedule).run()
    assert not spark.streams.active
