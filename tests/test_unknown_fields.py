"""Tests for ingesting and querying fields not declared in any schema. All data is synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq

from sirenlake.feeds import CALLS
from sirenlake.lake import catalog
from sirenlake.plans import refresh
from sirenlake.plans.single_tables import bronze_calls
from sirenlake.sources.inputs import InputReader
from sirenlake.streaming.landing import (
    bronze_unknown_fields,
    stream_bronze_landing,
    extract_unknown_field_values,
)
from tests.compare import collect_rows
from tests.records import append_input_file, at, call, message, write_inputs

LEAF_COLUMNS = "record_key", "path", "kind", "text_value", "number_value"


def call_message(message_id, key, extra_fields):
    known_fields = f'"incident_number": "{key}", "datetime": "2025-03-01"'
    return message(
        message_id,
        CALLS.topic,
        f"{{{known_fields}{extra_fields and ', '}{extra_fields}}}",
    )


def append_file_with_extra_columns(input_dir, file_name, rows):
    pq.write_table(
        pa.Table.from_pylist(rows), input_dir / "dispatch_calls.parquet" / file_name
    )


def test_backfill_and_stream_preserve_all_leaf_types(spark, tmp_path, lake):
    nested_field = '"deep": ' + '{"a":' * 12 + "1" + "}" * 12
    messages = [
        call_message(
            1, "A", r'"note": " a\tbé ", "Type": "7", "type": "known", "n": -1.5e2'
        ),
        call_message(2, "A", '"ignored": 1'),
        call_message(3, "B", ""),
        call_message(6, "A", '"ignored_too": 1'),
        call_message(
            7, "C", '"geo": {"zones": [9, [], {"type": null}], "": {}}, "a/b~": true'
        ),
        call_message(
            8, "D", '"twice": {"x": 1}, "twice": {"y": 1, "y": false}, ' + nested_field
        ),
        call_message(
            9, "E", '"big": 123456789012345678901234567890123456789012, "json": "[1]"'
        ),
    ]
    input_dir = write_inputs(tmp_path, topic_messages=messages * 2)
    assert collect_rows(
        bronze_unknown_fields(spark, input_dir, lake, stream_start=at(5)), *LEAF_COLUMNS
    ) == [
        ("A", "/Type", "string", "7", None),
        ("A", "/n", "number", None, -150.0),
        ("A", "/note", "string", " a\tb\xe9 ", None),
        ("C", "/a~1b~0", "boolean", "true", None),
        ("C", "/geo/", "object", None, None),
        ("C", "/geo/zones/0", "number", None, 9.0),
        ("C", "/geo/zones/1", "array", None, None),
        ("C", "/geo/zones/2/type", "null", None, None),
        ("D", "/deep" + "/a" * 12, "number", None, 1.0),
        ("D", "/twice/y", "boolean", "false", None),
        ("E", "/big", "number", None, 1.2345678901234568e41),
        ("E", "/json", "string", "[1]", None),
    ]


def test_field_added_in_later_message_is_queryable_as_typed_value(
    spark, tmp_path, lake
):
    input_dir = write_inputs(tmp_path, topic_messages=[call_message(1, "A", "")])
    stream_bronze_landing(spark, input_dir, lake)
    assert extract_unknown_field_values(lake).isEmpty()
    append_input_file(
        tmp_path, "topic_messages", [call_message(2, "B", '"geo": {"zones": [4, 2]}')]
    )
    stream_bronze_landing(spark, input_dir, lake)
    zone_expr = "variant_get(unknown_fields, '$.geo.zones[1]', 'int')"
    bronze_df = lake.read(catalog.BRONZE[CALLS]).selectExpr(CALLS.key, zone_expr)
    assert collect_rows(bronze_df) == [("A", None), ("B", 2)]


def test_columns_added_in_later_input_files_are_preserved(spark, tmp_path, lake):
    inputs = InputReader(spark, write_inputs(tmp_path, dispatch_calls=[call(1)]))
    refresh.land_new_files(lake, CALLS, inputs)
    extra_fields = {"priority": 2, "unit.crew": {"names": ["x"]}}
    extended_rows = [
        call(2, **extra_fields),
        call(3, incident_number="C1", **extra_fields),
        call(4),
    ]
    append_file_with_extra_columns(tmp_path, "wider [1].parquet", extended_rows)
    append_file_with_extra_columns(
        tmp_path, "retyped.parquet", [call(5, priority="high")]
    )
    refresh.land_new_files(lake, CALLS, inputs)
    expected = [
        ("C2", "/priority", "number", None, 2.0),
        ("C2", "/unit.crew/names/0", "string", "x", None),
        ("C5", "/priority", "string", "high", None),
    ]
    assert collect_rows(extract_unknown_field_values(lake), *LEAF_COLUMNS) == expected

    bronze_calls(spark, inputs.folder, single_batch_lake := lake.scratch(spark))
    assert (
        collect_rows(extract_unknown_field_values(single_batch_lake), *LEAF_COLUMNS)
        == expected
    )
    json_rows = collect_rows(
        lake.read(catalog.BRONZE[CALLS]).selectExpr("to_json(unknown_fields)").dropna()
    )
    assert extra_fields in [json.loads(text) for (text,) in json_rows]
