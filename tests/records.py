"""Builders for input rows. All incidents and names are synthetic test data."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from sirenlake.feeds import Feed
from sirenlake.sources.inputs import INPUT_SCHEMAS

Record = dict[str, Any]

START = datetime(2025, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def at(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after `START`."""
    return START + timedelta(minutes=minutes)


def format_feed_time(minutes: float) -> str:
    """Format `at(minutes)` in the feeds' timestamp format."""
    return at(minutes).strftime("%Y-%m-%dT%H:%M:%S.%f")


def call(seq_num: int, **fields: Any) -> Record:
    """Build a valid call delivery record. A higher `seq_num` means a later arrival."""
    return {
        "delivery_id": seq_num,
        "received_at": at(seq_num),
        "incident_number": f"C{seq_num}",
        "datetime": format_feed_time(0),
        "type": "Aid",
        "address": "1200 Pine St",
        "latitude": "47.6",
        "longitude": "-122.3",
    } | fields


def crime(seq_num: int, **fields: Any) -> Record:
    """Build a valid crime delivery record. A higher `seq_num` means a later arrival."""
    return {
        "delivery_id": seq_num,
        "received_at": at(seq_num),
        "offense_id": f"O{seq_num}",
        "report_number": f"R{seq_num}",
        "report_date_time": format_feed_time(0),
        "offense_date": format_feed_time(-60),
        "offense_category": "THEFT",
        "offense_sub_category": "SHOP",
        "nibrs_offense_code": "T1",
        "nibrs_offense_code_description": "Theft from a shop",
        "nibrs_crime_against_category": "PROPERTY",
        "nibrs_group_a_b": "A",
        "shooting_type_group": "-",
        "block_address": "12XX BLOCK OF PINE ST",
        "latitude": "47.6",
        "longitude": "-122.3",
        "precinct": "North",
        "sector": "N",
        "beat": "N1",
        "neighborhood": "HILL",
        "reporting_area": "r1",
        "census_block_2020": "1.1",
    } | fields


def census_row(seq_num: int, name: str | None, **cells: Any) -> Record:
    """Build a census record, defaulting to the year 2024 and a population of 10,000."""
    defaults = {"row_id": seq_num, "acs_year": 2024, "total_population": "10,000"}
    return defaults | {"neighborhood_name": name} | cells


def message(seq_num: int, topic: str, payload: str | None) -> Record:
    """Build a message log record. A higher `seq_num` means a later arrival."""
    metadata = {"message_id": seq_num, "partition_no": 0, "log_offset": seq_num}
    return metadata | {"topic": topic, "received_at": at(seq_num), "payload": payload}


def as_message(feed: Feed, delivery: Record) -> Record:
    """Serialize a delivery record as a JSON message on the feed's topic."""
    fields = {name: delivery[name] for name in feed.fields}
    return message(delivery["delivery_id"], feed.topic, json.dumps(fields))


def read_table(data_dir: Path, table: str) -> list[Record]:
    """Read an input table as a list of records."""
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def append_input_file(data_dir: Path, table: str, rows: list[Record]) -> None:
    """Append rows to an input table as a new Parquet file."""
    columns = [column.split() for column in INPUT_SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_inputs(data_dir: Path, **tables: list[Record]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables get no rows."""
    for table in INPUT_SCHEMAS:
        append_input_file(data_dir, table, tables.get(table, []))
    return str(data_dir)
