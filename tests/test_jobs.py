"""Tests for batch jobs under reruns, interrupted commits and out-of-order loads."""

from dataclasses import replace
from datetime import UTC, datetime

import pytest

from sirenlake.audits.star import fact_link_audit
from sirenlake.feeds import CALLS, CRIME
from sirenlake.lake import catalog
from sirenlake.lake.marks import Watermark
from sirenlake.lake.table import TableNotBuiltError
from sirenlake.layers import bronze
from sirenlake.operators.frames import create_literal_df
from sirenlake.plans import loads, refresh
from sirenlake.plans.call_facts import fact_calls_merge, reenrich_calls
from sirenlake.plans.cold_start import build_lake
from sirenlake.plans.corrections import CORRECTED_CRIME, apply_corrections
from sirenlake.plans.incremental import incremental_layer_run
from sirenlake.plans.late_files import refresh_and_compare
from sirenlake.plans.population import FILE_COLUMNS
from sirenlake.plans.replay import replay_held
from sirenlake.plans.rollover import census_year_rollover, roll_over_census_year
from sirenlake.plans.single_tables import fact_crime
from sirenlake.reports.offenses import top_categories
from sirenlake.sources.inputs import INPUT_SCHEMAS, InputReader
from tests.compare import DuckDbRunner, collect_rows
from tests.records import (
    append_input_file,
    at,
    call,
    census_row,
    crime,
    read_table,
    write_inputs,
    format_feed_time,
)

SINGLE_AREA_INPUTS = {
    "census_rows": [census_row(1, "Ash")],
    "fallback_centroids": [{"area": "Ash", "lat": 47.0, "lon": -122.0}],
}


def make_deliveries_df(spark, feed, *deliveries):
    rows = [tuple(delivery.values()) for delivery in deliveries]
    return create_literal_df(spark, rows, INPUT_SCHEMAS[feed.input_table])


def land(lake, feed, *deliveries):
    return loads.land(
        lake,
        feed,
        bronze.usable(make_deliveries_df(lake.spark, feed, *deliveries), feed),
    )


def stored_call(event_id, **values):
    defaults = {
        "event_id": event_id,
        "call_datetime": at(0),
        "event_type": "OLD",
        "address": "",
    }
    return (
        defaults
        | {"latitude": 47.6, "longitude": -122.3, "created_at": at(-5)}
        | values
    )


def test_build_recovers_from_failed_commits_and_loads_incrementally(
    spark, data_root, tmp_path, lake, fail_next_commit
):
    tables = {name: read_table(data_root / "sf0.001", name) for name in INPUT_SCHEMAS}
    deliveries = {feed: tables.pop(feed.input_table) for feed in (CALLS, CRIME)}
    inputs = InputReader(spark, write_inputs(tmp_path, **tables))

    def append_deliveries(feed, early):
        rows = [
            row for row in deliveries[feed] if (row["received_at"] < at(0)) == early
        ]
        append_input_file(tmp_path, feed.input_table, rows)

    def build_with_failures(*failing_tables):
        for table in failing_tables:
            fail_next_commit(table)
            with pytest.raises(
                InterruptedError, match=f"stopped before committing {table}"
            ):
                build_lake(lake, inputs)
        build_lake(lake, inputs)

    # Calls are never reassigned to another area, so load them only once the centroids are final.
    append_deliveries(CRIME, early=True)
    build_with_failures("silver_crime", "fact_crime")
    append_deliveries(CRIME, early=False)
    append_deliveries(CALLS, early=True)
    build_with_failures("gold_crime")
    append_deliveries(CALLS, early=False)
    build_with_failures("bronze_calls", "calls_by_hour_day")

    reference = DuckDbRunner(inputs.folder)
    for feed in (CALLS, CRIME):
        bronze_df = loads.read_bronze(lake, feed)
        reference.check(f"bronze_{feed.name}", bronze_df.drop(*catalog.ORIGIN_COLUMNS))
    for spec in catalog.MAIN_TABLES:
        if spec not in catalog.BRONZE.values():
            reference.check(
                spec.name, lake.read(spec).drop("delivery_id", *FILE_COLUMNS)
            )

    last_loads = [lake.table(spec).snapshot().load for spec in catalog.MAIN_TABLES]
    reports = refresh.refresh_calls(lake) + refresh.refresh_crime(lake, inputs)
    assert {(report.processed, report.skipped) for report in reports} == {(0, 0)}
    assert [
        lake.table(spec).snapshot().load for spec in catalog.MAIN_TABLES
    ] == last_loads


def test_late_arriving_file_is_loaded_into_fact_table(spark, tmp_path, lake):
    inputs = InputReader(spark, write_inputs(tmp_path))
    for deliveries in ([call(10)], [call(5), call(11)]):
        append_input_file(tmp_path, CALLS.input_table, deliveries)
        refresh.land_new_files(lake, CALLS, inputs)
        refresh.refresh_calls(lake)
    assert collect_rows(lake.read(catalog.FACT_CALLS), "event_id") == [
        ("C10",),
        ("C11",),
        ("C5",),
    ]


def test_late_arriving_file_inserts_new_keys_and_preserves_existing_facts(
    spark, tmp_path, lake
):
    initial_calls = [
        call(10),
        call(11, datetime="2025-03-01Z"),
        call(12),
        call(13, datetime="soon"),
    ]
    inputs = InputReader(spark, write_inputs(tmp_path, dispatch_calls=initial_calls))
    refresh.refresh_feed(replace(lake, run_time=at(100)), CALLS, inputs)
    late_calls = [
        call(1, incident_number="C10", type="earlier"),
        call(2, incident_number="C11"),
        call(20, incident_number="C12"),
        call(4, incident_number="C13", type="second"),
        call(3, incident_number="C13"),
        call(5, datetime=format_feed_time(60)),
    ]
    append_input_file(tmp_path, CALLS.input_table, late_calls)
    columns = (
        "event_id",
        "run",
        "event_type",
        "last_seen_at",
        "count_before",
        "count_after",
    )
    assert collect_rows(refresh_and_compare(lake, inputs), *columns) == [
        ("C10", 1, "AID", at(10), 2, 3),
        ("C12", 1, "AID", at(20), 2, 3),
        ("C13", 2, "AID", at(4), 2, 3),
        ("C5", 2, "AID", at(5), 0, 1),
    ]
    created_at_rows = collect_rows(
        lake.read(catalog.FACT_CALLS, lineage=True), "event_id", "_created_at"
    )
    assert [time for _, time in created_at_rows] == [
        at(100),
        at(100),
        lake.run_time,
        lake.run_time,
    ]

    append_input_file(tmp_path, CALLS.input_table, late_calls)
    assert [
        report.processed for report in refresh.refresh_feed(lake, CALLS, inputs)
    ] == [0, 0]
    assert collect_rows(lake.read(catalog.KEY_OBSERVATIONS[CALLS])) == [("C12", at(20))]


def test_report_error_names_the_unbuilt_table(spark, tmp_path, lake):
    fact_crime(spark, write_inputs(tmp_path, crime_reports=[crime(1)]), lake)
    with pytest.raises(
        TableNotBuiltError, match="crime_by_category_month has never been built"
    ):
        top_categories(spark, lake.root)


def test_census_rollover_updates_metrics_without_reassigning_calls(
    spark, tmp_path, lake
):
    census = [
        census_row(1, "Ash", acs_year=2023),
        census_row(2, "Elm", acs_year=2023),
        census_row(3, "Ash", total_population="20,000"),
        census_row(4, "Oak"),
    ]
    input_dir = write_inputs(
        tmp_path,
        census_rows=census,
        dispatch_calls=[call(1, latitude="47.7")],
        crime_reports=[crime(2), crime(3)],
        area_bridge=[{"src_area": "HILL", "dst_area": "Ash"}],
        fallback_centroids=[{"area": "Oak", "lat": 47.7, "lon": -122.3}],
    )
    assert collect_rows(census_year_rollover(spark, input_dir, lake)) == [
        ("Ash", "updated", 2024, 20_000, None, 2, 1.0, 1, 0.5, 10_000, 2.0, 1.0),
        ("Elm", "kept", 2023, 10_000, None, 0, 0.0, 0, 0.0, 10_000, 0.0, 0.0),
        ("Oak", "new", 2024, 10_000, None, 0, 0.0, 0, 0.0, None, None, None),
    ]
    append_input_file(tmp_path, "census_rows", [census_row(5, "Yew")])
    roll_over_census_year(lake, InputReader(spark, input_dir), 2024)
    assert lake.read(catalog.SILVER_POPULATION).count() == len(census)


def test_out_of_order_delivery_corrects_every_layer(lake):
    land(lake, CALLS, call(5, incident_number="A"), call(6, incident_number="B"))
    land(lake, CALLS, call(7, incident_number="C", datetime="2025-03-01Z"))
    silver_run, _ = refresh.refresh_calls(lake)
    assert (silver_run.processed, silver_run.skipped) == (2, 1)
    assert (silver_run.new_mark, silver_run.scanned_through) == (at(6), at(7))

    late_calls = [
        call(1, incident_number="A", datetime=format_feed_time(120)),
        call(2, incident_number="B", datetime="2031-01-01"),
        call(3, incident_number="C", datetime=format_feed_time(120)),
    ]
    assert land(lake, CALLS, *late_calls) == 3
    assert land(lake, CALLS, *late_calls) == 0
    refresh.refresh_calls(lake)

    bronze_rows = collect_rows(
        loads.read_bronze(lake, CALLS), "ingested_at", "last_seen_at"
    )
    assert bronze_rows == [(at(1), at(5)), (at(2), at(6)), (at(3), at(7))]
    assert collect_rows(lake.read(catalog.QUARANTINE[CALLS]), CALLS.key, "reason") == [
        ("B", "future")
    ]
    assert collect_rows(lake.read(catalog.FACT_CALLS), "event_id", "hour") == [
        ("A", 2),
        ("C", 2),
    ]
    assert collect_rows(lake.read(catalog.CALLS_BY_HOUR_DAY)) == [(2, 7, 2)]


@pytest.mark.parametrize("refresh_first", [False, True])
def test_seeded_watermark_yields_same_rows_regardless_of_job_order(lake, refresh_first):
    lake.marks.save("silver", CALLS, Watermark(at(2)))
    if refresh_first:
        refresh.refresh_silver(lake, CALLS)
    land(lake, CALLS, call(1), call(2), call(3))
    assert refresh.refresh_silver(lake, CALLS).old_mark == at(2)
    assert collect_rows(lake.read(catalog.SILVER[CALLS]), "event_id") == [
        ("C1",),
        ("C2",),
        ("C3",),
    ]


def test_incremental_rerun_from_updated_watermarks_processes_no_rows(
    spark, tmp_path, lake
):
    watermarks = [
        {"layer": "bronze", "feed": "calls", "mark_at": at(50), "status": "complete"}
    ]
    feeds = {"dispatch_calls": [call(1)], "crime_reports": [crime(2)]}
    input_dir = write_inputs(tmp_path, load_marks=watermarks, **feeds)
    assert (
        collect_rows(incremental_layer_run(spark, input_dir, lake), "processed")
        == [(1,)] * 4
    )
    assert (
        collect_rows(incremental_layer_run(spark, input_dir, lake), "processed")
        == [(0,)] * 4
    )
    assert lake.marks.get("bronze", CALLS) == Watermark(at(50), None, "complete")
    assert (
        lake.read(catalog.FACT_CALLS).count(),
        lake.read(catalog.FACT_CRIME).count(),
    ) == (1, 1)


def test_interrupted_merge_preserves_rows_and_watermark(
    spark, tmp_path, lake, fail_next_commit
):
    input_dir = write_inputs(
        tmp_path,
        stored_call_facts=[stored_call("C1"), stored_call("C2")],
        dispatch_calls=[call(1), call(2, latitude=None), call(3)],
        load_marks=[{"layer": "gold", "feed": "calls", "mark_at": at(1)}],
        **SINGLE_AREA_INPUTS,
    )
    loads.import_legacy_call_facts(
        lake, InputReader(spark, input_dir).read("stored_call_facts")
    )
    fail_next_commit("fact_calls")
    with pytest.raises(InterruptedError):
        fact_calls_merge(spark, input_dir, lake)
    assert lake.marks.get("gold", CALLS).mark_at == at(1)
    assert collect_rows(lake.read(catalog.FACT_CALLS), "event_type") == [("OLD",)] * 2

    columns = "event_id", "event_type", "latitude", "neighborhood_name", "created_at"
    merged_df = fact_calls_merge(spark, input_dir, lake)
    assert collect_rows(merged_df, *columns, "action") == [
        ("C1", "OLD", 47.6, None, at(-5), "kept"),
        ("C2", "AID", None, None, at(-5), "updated"),
        ("C3", "AID", 47.6, "Ash", lake.run_time, "inserted"),
    ]
    assert collect_rows(
        fact_calls_merge(spark, input_dir, lake), *columns
    ) == collect_rows(merged_df, *columns)


@pytest.mark.parametrize(("areas", "repaired"), [(SINGLE_AREA_INPUTS, 1), ({}, 0)])
def test_reenrichment_writes_only_when_rows_can_be_repaired(
    spark, tmp_path, lake, areas, repaired
):
    calls = [
        stored_call("A"),
        stored_call("B", latitude=None),
        stored_call("C", neighborhood_name=""),
    ]
    input_dir = write_inputs(tmp_path, stored_call_facts=calls, **areas)
    assert reenrich_calls(spark, input_dir, lake).filter("repaired").count() == repaired
    assert reenrich_calls(spark, input_dir, lake).filter("repaired").count() == 0
    assert len(list(tmp_path.glob("lake/gold/fact_calls/load-*"))) == 1 + repaired


def test_link_audit_detects_missing_and_dangling_area_keys(spark, tmp_path, lake):
    calls = [stored_call("A"), stored_call("B", neighborhood_name="Old Town")]
    inputs = InputReader(spark, write_inputs(tmp_path, stored_call_facts=calls))
    refresh.refresh_crime_star(lake, inputs)
    loads.import_legacy_call_facts(lake, inputs.read("stored_call_facts"))
    audit_df = fact_link_audit(spark, lake.root).filter("fact_table = 'fact_calls'")
    assert collect_rows(audit_df, "facts", "without_key", "dangling") == [(2, 1, 1)]


def test_corrections_tolerate_reordering_duplicates_and_failures(
    spark, lake, fail_next_commit
):
    original = crime(1, offense_id="A")
    middle = crime(2, offense_id="A", offense_category="FRAUD")
    latest = crime(3, offense_id="A", offense_category="ARSON", latitude=None)
    invalid = crime(4, offense_id="A", beat="OOJ")

    apply_corrections(lake, make_deliveries_df(spark, CRIME, middle, middle))
    fail_next_commit(CORRECTED_CRIME.name)
    with pytest.raises(InterruptedError):
        apply_corrections(lake, make_deliveries_df(spark, CRIME, latest, invalid))
    apply_corrections(lake, make_deliveries_df(spark, CRIME, latest, invalid))
    apply_corrections(lake, make_deliveries_df(spark, CRIME, original, middle))

    columns = "offense_category", "latitude", "created_at", "updated_at", "deliveries"
    assert collect_rows(lake.read(CORRECTED_CRIME), *columns) == [
        ("ARSON", None, at(1), at(3), 3)
    ]


def test_replay_releases_quarantined_records_once(lake):
    land(
        lake,
        CRIME,
        crime(1, report_date_time="2026-01-20", offense_category=" theft"),
        crime(2, report_date_time="2026-01-20", sector="99"),
        crime(3, report_date_time="2027-01-01"),
        crime(4, beat="OOJ"),
    )
    refresh.refresh_silver(lake, CRIME)
    replay_lake = replace(lake, run_time=datetime(2026, 2, 1, tzinfo=UTC))

    outcomes = collect_rows(replay_held(replay_lake, CRIME), "record_key", "outcome")
    assert outcomes == [("O1", "released"), ("O2", "sector"), ("O3", "future")]
    assert collect_rows(replay_held(replay_lake, CRIME), "record_key", "outcome") == [
        ("O3", "future")
    ]
    released_rows = collect_rows(
        lake.read(catalog.SILVER[CRIME]), "offense_id", "offense_category"
    )
    assert released_rows == [("O1", "THEFT")]
    quarantined_rows = collect_rows(
        lake.read(catalog.QUARANTINE[CRIME]), "offense_id", "sector", "reason"
    )
    assert quarantined_rows == [
        ("O2", "99", "sector"),
        ("O3", "N", "future"),
        ("O4", "N", "jurisdiction"),
    ]
