"""Tests for reading gold tables by name and looking up records by business key."""

import re
from dataclasses import replace

from pyspark.sql import functions as F

from sirenlake.feeds import CALLS, CRIME
from sirenlake.lake import catalog
from sirenlake.plans import refresh
from sirenlake.plans.cold_start import build_lake
from sirenlake.serving.gold import gold_table_read, publish_gold, read_gold
from sirenlake.serving.records import lookup_records, record_lookup
from sirenlake.sources.inputs import InputReader
from tests.compare import collect_rows, sum_scan_metric
from tests.records import (
    append_input_file,
    at,
    call,
    census_row,
    crime,
    write_inputs,
    format_feed_time,
)

GOLD_TABLES = [spec for spec in catalog.MAIN_TABLES if spec.layer == "gold"]


def test_serving_queries_match_sql(spark, sample_dir, sample_lake, sample_sql):
    sample_sql.check("gold_table_read", gold_table_read(spark, sample_lake.root))
    sample_sql.check("record_lookup", record_lookup(spark, sample_dir, sample_lake))


def test_serving_returns_stored_gold_rows_without_modifying_tables(spark, sample_lake):
    load_ids = [sample_lake.table(spec).snapshot().load for spec in GOLD_TABLES]
    for spec in GOLD_TABLES:
        assert collect_rows(read_gold(sample_lake, spec.name)) == collect_rows(
            sample_lake.read(spec)
        )

    (database,) = {name.partition(".")[0] for name in publish_gold(sample_lake)}
    spark.sql(f"DROP DATABASE {database} CASCADE")
    reopened_lake = replace(sample_lake, spark=spark.newSession())
    assert (
        read_gold(reopened_lake, "fact_crime").count()
        == reopened_lake.read(catalog.FACT_CRIME).count()
        > 0
    )
    assert [sample_lake.table(spec).snapshot().load for spec in GOLD_TABLES] == load_ids


def test_period_query_prunes_partitions_and_columns(spark, sample_lake, capsys):
    request = "fact_calls", "year = 2024 AND month = 12 AND hour = 3", ["event_id"]
    calls = gold_table_read(spark, sample_lake.root, *request)
    calls.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*year#\d+ = 2024", plan)
    assert "ReadSchema: struct<event_id:string,hour:int>" in plan

    stored_df = sample_lake.read(catalog.FACT_CALLS)
    assert collect_rows(calls) == collect_rows(stored_df.filter(request[1]), "event_id")
    partition_files = [
        file for file in stored_df.inputFiles() if "period=2024-12" in file
    ]
    assert (
        sum_scan_metric(calls, "numFiles")
        == len(partition_files)
        < len(stored_df.inputFiles())
    )
    assert gold_table_read(spark, sample_lake.root, *request, limit=2).count() == 2


def test_unknown_or_unbuilt_table_returns_no_rows(lake, caplog):
    unknown_df = read_gold(lake, "silver_crime; DROP", "size > 1", ["name"])
    assert (unknown_df.columns, unknown_df.count()) == (["name"], 0)
    unbuilt_df = read_gold(lake, "fact_calls", "year = 2024", ["hour"])
    assert (unbuilt_df.dtypes, unbuilt_df.count()) == ([("hour", "int")], 0)
    assert "holds no gold table fact_calls" in caplog.text


def test_named_database_reflects_every_write(spark, tmp_path, lake):
    def query_facts_and_counts(session):
        facts = session.sql("SELECT event_id, year, month FROM town.fact_calls")
        return collect_rows(facts), collect_rows(
            session.sql("SELECT call_count FROM town.calls_by_hour_day")
        )

    lake = replace(lake, database="town")
    inputs = InputReader(
        spark, write_inputs(tmp_path, dispatch_calls=[call(5), call(6)])
    )
    refresh.refresh_feed(lake, CALLS, inputs)
    assert query_facts_and_counts(spark) == ([("C5", 2025, 3), ("C6", 2025, 3)], [(2,)])

    append_input_file(
        tmp_path,
        CALLS.input_table,
        [call(1, incident_number="C5", datetime="2024-01-01")],
    )
    refresh.land_new_files(lake, CALLS, inputs)
    refresh.refresh_calls(lake)
    for session in (spark, spark.newSession()):
        assert query_facts_and_counts(session) == (
            [("C5", 2024, 1), ("C6", 2025, 3)],
            [(1,), (1,)],
        )
    spark.sql("DROP DATABASE town CASCADE")


def test_lookup_reports_highest_layer_reached(spark, tmp_path, lake):
    calls = [
        call(1),
        call(2, datetime="2025-03-01Z"),
        call(3, datetime="2030-01-01"),
        call(4, datetime="soon"),
    ]
    input_dir = write_inputs(
        tmp_path,
        dispatch_calls=calls,
        crime_reports=[crime(1), crime(2, sector="99")],
        census_rows=[census_row(1, "Ash")],
        area_bridge=[{"src_area": "HILL", "dst_area": "Ash"}],
    )
    build_lake(lake, InputReader(spark, input_dir))
    append_input_file(
        tmp_path,
        CALLS.input_table,
        [call(8), call(9, incident_number="C1", type="again")],
    )
    refresh.land_new_files(lake, CALLS, InputReader(spark, input_dir))
    refresh.refresh_silver(lake, CALLS)

    null_fact, null_record = (None,) * 3, (None,) * 8
    assert collect_rows(
        lookup_records(lake, CALLS, ["C1", "C1", "C2", "C3", "C4", "C8", "c1", None])
    ) == [
        (
            "calls",
            "C1",
            "gold",
            None,
            1,
            format_feed_time(0),
            at(1),
            at(9),
            at(0),
            "AID",
            "Ash",
        ),
        (
            "calls",
            "C2",
            "bronze",
            "bad_time",
            2,
            "2025-03-01Z",
            at(2),
            at(2),
            *null_fact,
        ),
        ("calls", "C3", "bronze", "future", 3, "2030-01-01", at(3), at(3), *null_fact),
        ("calls", "C4", "none", *null_record),
        (
            "calls",
            "C8",
            "silver",
            None,
            8,
            format_feed_time(0),
            at(8),
            at(8),
            *null_fact,
        ),
        ("calls", "c1", "none", *null_record),
    ]
    assert collect_rows(lookup_records(lake, CRIME, "O2"), "reached", "reason") == [
        ("bronze", "sector")
    ]
    assert lookup_records(lake, CRIME, []).isEmpty()
    feed_results = collect_rows(
        record_lookup(spark, lake.root, keys=["O1"]), "feed", "reached", "area"
    )
    assert feed_results == [("calls", "none", None), ("crime", "gold", "HILL")]


def test_point_lookup_uses_data_skipping(sample_lake):
    facts = sample_lake.read(catalog.FACT_CALLS)
    (key,) = facts.filter("year = 2025").agg(F.max("event_id")).first()
    assert (
        sum_scan_metric(lookup_records(sample_lake, CALLS, key), "numOutputRows")
        < 1.5 * facts.count()
    )
    # This key is within the stored min/max range, so only the Bloom filters can rule it out.
    assert (
        sum_scan_metric(
            lookup_records(sample_lake, CALLS, f"{key[:-1]}!"), "numOutputRows"
        )
        == 0
    )
