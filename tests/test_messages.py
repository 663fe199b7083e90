"""Tests for publishing and decoding messages. The corrupt payloads are synthetic."""

import json

import pytest

from sirenlake.audits.messages import decode_messages, message_field_drift
from sirenlake.feeds import CALLS
from sirenlake.lake import catalog
from sirenlake.lake.store import Lake
from sirenlake.operators.frames import create_literal_df
from sirenlake.plans.extract import lake_topics, source_extract_publish
from sirenlake.sources.topics import normalize_kafka_records
from sirenlake.streaming.landing import (
    land_topics,
    publish_and_land,
    stream_bronze_landing,
)
from tests.compare import collect_rows
from tests.records import (
    append_input_file,
    as_message,
    at,
    call,
    message,
    write_inputs,
    format_feed_time,
)

VALID_PAYLOAD = '{"incident_number": "A", "datetime": "2025-03-01"}'


def write_message_log(input_dir, payloads):
    messages = [
        message(index, CALLS.topic, payload) for index, payload in enumerate(payloads)
    ]
    return write_inputs(input_dir, topic_messages=messages * 2)


def test_payload_is_corrupt_unless_single_valid_json_object(spark, tmp_path):
    non_objects = [None, "", "null", "7", '"text"', "plain text", f"[{VALID_PAYLOAD}]"]
    malformed = [
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace('"', "'"),
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": {"b": tru}}',
    ]
    with_trailing_data = [
        f"{VALID_PAYLOAD} x",
        VALID_PAYLOAD * 2,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        f"{VALID_PAYLOAD}]",
        f"{VALID_PAYLOAD},{{}}]",
    ]
    payloads = non_objects + malformed + with_trailing_data
    decoded_df = decode_messages(spark, write_message_log(tmp_path, payloads))
    assert collect_rows(decoded_df, "status", "record_key") == [
        ("corrupt", None)
    ] * len(payloads)


def test_fields_decode_as_strings_and_duplicate_keys_use_last_value(spark, tmp_path):
    expected = {
        f" {VALID_PAYLOAD}\n": ("ok", "A", None),
        '{"incident_number":17,"datetime":"2025-03-01Z","latitude":47.5}': (
            "ok",
            "17",
            "47.5",
        ),
        '{"incident_number": "a\\tb", "datetime": true}': (
            "unreadable_time",
            "a\tb",
            None,
        ),
        '{"incident_number": "A", "incident_number": "B"}': (
            "missing_field",
            "B",
            None,
        ),
        VALID_PAYLOAD[:-1]
        + ', "incident_number": null}': ("missing_field", None, None),
        '{"Incident_Number": "A", "geo": {"latitude": "1"}}': (
            "missing_field",
            None,
            None,
        ),
    }
    decoded_df = decode_messages(spark, write_message_log(tmp_path, expected))
    actual = collect_rows(decoded_df, "message_id", "status", "record_key", "latitude")
    assert [row[1:] for row in actual] == list(expected.values())


def test_decoding_preserves_numeric_literals_exactly(spark, tmp_path):
    values = [
        "47.10",
        "-1.2e2",
        "47.123456789012345678",
        "1.10",
        "1.1",
        "-0",
        '[1.50,{"a":"2.0"}]',
    ]
    payloads = [
        f'{{"a": "\\": 1.0,", "incident_number" : {value} }}' for value in values
    ]
    payloads += ['{"incident_number": 01}', '{"incident_number": 1.}', '{"a": 1, 2: 3}']
    decoded_rows = collect_rows(
        decode_messages(spark, write_message_log(tmp_path, payloads))
    )
    assert [(status, key) for _, _, status, key, *_ in decoded_rows] == [
        *[("missing_field", value) for value in values],
        *[("corrupt", None)] * 3,
    ]


def test_version_with_earliest_event_time_is_published_first_and_retained(
    spark, tmp_path
):
    versions = {
        "late": format_feed_time(9),
        "first": f"{format_feed_time(8)}Z",
        "tied": format_feed_time(8),
    }
    calls = [
        call(
            100 * rank + key,
            incident_number=f"C{key}",
            datetime=event_time,
            type=version,
        )
        for rank, (version, event_time) in enumerate(versions.items())
        for key in range(100)
    ]
    input_dir = write_inputs(tmp_path, dispatch_calls=calls[::-1] + calls[:50])
    lakes = [Lake.scratch(spark), Lake.scratch(spark)]
    for lake in lakes:
        assert (
            collect_rows(publish_and_land(spark, input_dir, lake), "type")
            == [("first",)] * 100
        )
    first_run_rows, second_run_rows = (
        collect_rows(lake.read(catalog.BRONZE[CALLS])) for lake in lakes
    )
    assert first_run_rows == second_run_rows


def test_field_drift_counts_duplicate_field_once(spark, tmp_path):
    payloads = [
        '{"type":"a","type":null}',
        '{"type":null,"type":"b","Type":{}}',
        "{}",
        "[]",
    ]
    drift_df = message_field_drift(spark, write_message_log(tmp_path, payloads))
    columns = "field_name", "known", "messages", "null_values", "share", "first_seen_at"
    assert collect_rows(drift_df, *columns) == [
        ("Type", False, 1, 0, 1 / 3, at(1)),
        ("type", True, 2, 1, 2 / 3, at(0)),
    ]


def test_landing_quarantines_and_counts_invalid_messages(spark, tmp_path, lake):
    deliveries = [
        call(1, latitude="91", longitude="nan"),
        call(2, incident_number="C1"),
        call(3, datetime="soon"),
        call(4, incident_number=None),
    ]
    messages = [as_message(CALLS, delivery) for delivery in deliveries]
    messages += [message(5, CALLS.topic, "{"), message(6, "heartbeat", "{")]
    stream_bronze_landing(spark, write_inputs(tmp_path, topic_messages=messages), lake)

    rejected_rows = collect_rows(
        lake.read(catalog.REJECTED_MESSAGES[CALLS]), "message_id", "reason"
    )
    assert rejected_rows == [
        (3, "unreadable_time"),
        (4, "missing_field"),
        (5, "corrupt"),
    ]
    quality_df = lake.counters(catalog.LANDING_QUALITY).read()
    assert collect_rows(quality_df) == [(0, CALLS.topic, 5, 1, 1, 1, 1, 1, 2)]


def test_published_records_round_trip_and_reruns_resume_from_watermark(
    spark, tmp_path, lake, fail_next_commit
):
    special_chars = ' "q" \\ \r\n\t\N{LINE SEPARATOR}\N{POLICE CAR} '
    first_batch = [
        call(1, address=special_chars, type=None),
        call(2, datetime=format_feed_time(9), latitude=""),
    ]
    input_dir = write_inputs(
        tmp_path, dispatch_calls=[*first_batch, call(3, datetime="2023-12-31")]
    )

    def publish():
        report_df = source_extract_publish(spark, input_dir, lake)
        return collect_rows(
            report_df.filter("feed = 'calls'"), "new_mark", "rows_loaded", "status"
        )

    fail_next_commit(CALLS.topic)
    with pytest.raises(InterruptedError):
        publish()
    assert lake.marks.get("bronze", CALLS).status == "init"
    land_topics(lake, lake_topics(lake))
    assert lake.read(catalog.BRONZE[CALLS]).isEmpty()

    assert publish() == [(at(9), 2, "complete")]
    assert publish() == [(at(9), 0, "complete")]
    second_batch = [call(4, datetime=format_feed_time(10))]
    append_input_file(tmp_path, "dispatch_calls", second_batch)
    assert publish() == [(at(10), 1, "complete")]

    land_topics(lake, lake_topics(lake))
    bronze_df = lake.read(catalog.BRONZE[CALLS])
    expected = [
        tuple(record[field] for field in CALLS.fields)
        for record in first_batch + second_batch
    ]
    assert collect_rows(bronze_df, *CALLS.fields) == expected
    assert "type" not in json.loads(
        collect_rows(bronze_df, "incident_number", "payload")[0][1]
    )


def test_normalized_kafka_records_have_unique_message_ids(spark):
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    rows = [
        ("t", partition, offset, at(0), b"{}")
        for partition in (0, 1)
        for offset in (0, 2**40)
    ]
    normalized_df = normalize_kafka_records(create_literal_df(spark, rows, schema))
    messages = collect_rows(normalized_df, "message_id", "log_offset", "payload")
    assert len({message_id for message_id, _, _ in messages}) == 4
    assert [row[1:] for row in messages] == [
        (0, "{}"),
        (0, "{}"),
        (2**40, "{}"),
        (2**40, "{}"),
    ]
