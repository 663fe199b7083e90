"""Tests for loading directories of JSON pages, using synthetic data with malformed lines."""

import json
import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from sirenlake.feeds import CALLS, CRIME
from sirenlake.lake import catalog
from sirenlake.plans import loads
from sirenlake.streaming.pages import load_json_pages
from tests.compare import collect_rows
from tests.records import at, call, crime


def record(delivery):
    envelope_fields = "delivery_id", "received_at"
    return json.dumps(
        {name: value for name, value in delivery.items() if name not in envelope_fields}
    )


def write_page(root, feed, name, *lines):
    path = root / "pages" / feed.topic / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")
    return path


def test_load_accounts_for_every_page_line(spark, tmp_path, lake):
    valid = record(call(1))
    corrupt = [
        "null",
        "7",
        "text",
        valid[:-1],
        f"{valid} x",
        valid * 2,
        f"[{valid}] x",
        f"[{valid},]",
    ]
    corrupt += [
        f"[{valid}, null]",
        f"[{valid}, 1]",
        f"[[{valid}]]",
        json.dumps([valid]),
        "[],[]",
        "\f",
    ]
    numeric_key = '{"incident_number": 1.10, "datetime": "2025-03-01", "crew": [3]}'
    array = [
        record(call(1, type="again")),
        record(call(2, datetime="2025-03-01Z")),
        "{}",
        numeric_key,
    ]
    lines = [
        "",
        " \t",
        valid,
        *corrupt,
        f" [{', '.join(array)}] ",
        record(call(3, datetime="soon")),
    ]
    write_page(tmp_path, CALLS, "2025-10-01.json", *lines)
    write_page(tmp_path, CALLS, "2025-10-02.json", "[ ]")
    write_page(tmp_path, CALLS, "2025-10-03.json", "", " ")
    crimes = record(crime(1)), record(crime(2, beat="OOJ"))
    undated_page = write_page(tmp_path, CRIME, "no date+.json", *crimes)
    os.utime(undated_page, (at(0).timestamp(),) * 2)

    assert collect_rows(load_json_pages(spark, f"{tmp_path}/pages", lake)) == [
        (CALLS.topic, "2025-10-01.json", date(2025, 10, 1), 14, 6, 1, 1, 3, 1, 2),
        (CALLS.topic, "2025-10-02.json", date(2025, 10, 2), 0, 0, 0, 0, 0, 0, 0),
        (CRIME.topic, "no date+.json", date(2025, 3, 1), 0, 2, 0, 0, 2, 0, 1),
    ]
    assert collect_rows(lake.read(catalog.REJECTED_LINES[CALLS]).drop("page")) == [
        *[
            (position, "corrupt", None, line)
            for position, line in enumerate(corrupt, start=1)
        ],
        (17, "missing_field", "{}", None),
        (19, "unreadable_time", lines[-1], None),
    ]
    columns = CALLS.key, "type", "to_json(unknown_fields)"
    bronze_rows = collect_rows(lake.read(catalog.BRONZE[CALLS]).selectExpr(*columns))
    assert bronze_rows == [
        ("1.10", None, '{"crew":[3]}'),
        ("C1", "Aid", "{}"),
        ("C2", "Aid", "{}"),
    ]
    assert collect_rows(lake.read(catalog.SILVER[CALLS]), "event_id") == [
        ("1.10",),
        ("C1",),
    ]


def test_restart_processes_each_page_exactly_once(
    spark, tmp_path, lake, fail_next_commit
):
    def load_and_get_page_counts():
        summary_df = load_json_pages(spark, f"{tmp_path}/pages", lake, max_pages=1)
        return collect_rows(summary_df, "page", "landed", "repeats", "cleaned")

    calls = record(call(1)), record(call(2))
    second = write_page(tmp_path, CALLS, "2025-10-01T083000_10.json", *calls)
    fail_next_commit("bronze_calls")
    with pytest.raises(StreamingQueryException, match="stopped before committing"):
        load_and_get_page_counts()
    assert load_and_get_page_counts() == [(second.name, 2, 0, 2)]

    second.write_text(record(call(3)))
    first = write_page(
        tmp_path, CALLS, "2025-10-01T083000_9.json", record(call(1, type="first"))
    )
    third = write_page(
        tmp_path, CALLS, "2025-10-01T083001.json", record(call(2, type="third"))
    )
    assert load_and_get_page_counts() == [
        (second.name, 1, 1, 1),
        (first.name, 1, 0, 1),
        (third.name, 0, 1, 0),
    ]
    assert collect_rows(lake.read(catalog.SILVER[CALLS]), "event_type") == [
        ("AID",),
        ("FIRST",),
    ]
    redelivered_df = loads.read_bronze(lake, CALLS).filter("last_seen_at > ingested_at")
    assert collect_rows(redelivered_df, CALLS.key) == [("C2",)]


def test_page_split_across_partitions_preserves_line_order(spark, tmp_path, lake):
    lines = [
        record(call(n, incident_number=f"C{n // 3}", type=str(n))) for n in range(300)
    ]
    write_page(tmp_path, CALLS, "2025-10-01_0.json", *lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        load_json_pages(spark, f"{tmp_path}/pages", lake)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    bronze_rows = collect_rows(lake.read(catalog.BRONZE[CALLS]), "delivery_id", "type")
    assert bronze_rows == [(n, str(n)) for n in range(0, 300, 3)]
