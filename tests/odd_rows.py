"""Edge-case rows injected into the sample tables. They are synthetic and deliberately malformed."""

import random
from datetime import UTC, datetime

from tests.records import Record, at, call, census_row, crime, message, format_feed_time

# Columns that are never null in each input table.
_NON_NULL_COLUMNS = {
    "dispatch_calls": {"delivery_id", "received_at"},
    "crime_reports": {"delivery_id", "received_at"},
    "topic_messages": {
        "message_id",
        "topic",
        "partition_no",
        "log_offset",
        "received_at",
    },
}

_CALLS = [
    call(-1, incident_number=" "),
    call(-2, incident_number="same batch", received_at=at(5), type="second"),
    call(-3, incident_number="same batch", received_at=at(5), type="first"),
    call(-4, incident_number="bad first", datetime=format_feed_time(1)),
    call(-5, incident_number="bad first", datetime="2025-03-01T00:00:00Z"),
    call(-6, datetime="2025-03-01\n"),
    call(-7, datetime="2026-01-02"),
    call(-8, datetime="2026-01-02T00:00:00.000001"),
    call(-9, type="\N{NO-BREAK SPACE}\t", address="\N{EM SPACE}7 Caf\xe9 Row"),
    call(-10, latitude="-90", longitude="180"),
    call(-11, latitude="1e999", longitude="-Infinity"),
    call(-12, latitude="0x1p3", longitude="-122.3f"),
    call(-13, latitude="47.0", longitude="-121.8"),
    call(-14, received_at=datetime(2019, 5, 1, tzinfo=UTC)),
    *[
        call(-20 - n, address="9 Edge Rd", datetime=format_feed_time(60 * n))
        for n in range(3)
    ],
    call(-23, address="9 EDGE RD", datetime=format_feed_time(180.001)),
    *[
        call(-30 - n, latitude="47.2", datetime=format_feed_time(10 * n))
        for n in range(8)
    ],
]

_CRIMES = [
    crime(-1, beat="N1|HILL", neighborhood="TOP"),
    crime(-2, beat="N1", neighborhood="HILL|TOP"),
    crime(-3, precinct=None, sector=None, beat=None, report_number=None),
    crime(-4, precinct="all", sector="all", beat="all"),
    crime(-5, neighborhood="unknown"),
    crime(-6, report_date_time="2026-02-02", offense_category="-"),
    crime(-7, report_date_time="2026-02-02T00:00:01"),
    crime(-8, offense_date=format_feed_time(1)),
    *[
        crime(
            -10 - n,
            report_number=report_number,
            report_date_time=format_feed_time(minute),
        )
        | {"shooting_type_group": shooting_type}
        for n, (report_number, minute, shooting_type) in enumerate(
            [
                ("other", 0, "Shooting"),
                ("shared", 0, "shot\N{NO-BREAK SPACE}fired"),
                ("shared", 60, "SHOTS FIRED"),
                ("shared", 61, "Shooting"),
                ("", 62, "Shooting"),
                ("", 14 * 24 * 60, "Shooting"),
            ]
        )
    ],
]

_MESSAGES = [
    message(
        -1,
        "bronze_911_calls",
        '{"incident_number": "T", "datetime": "2025-03-01"} trailing',
    ),
    message(
        -2, "bronze_911_calls", ' {"incident_number": 17, "datetime": "2025-03-01"} '
    ),
    message(
        -3,
        "bronze_crime_reports",
        '{"Offense_Id": "X", "report_date_time": "2025-03-01"}',
    ),
    message(-4, "bronze_crime_reports", "{}"),
    message(
        -5, "BRONZE_911_CALLS", '{"incident_number": "U", "datetime": "2025-03-01"}'
    ),
]

_CENSUS = [
    census_row(
        -1, "Tiny", total_population="1.9", male="1", female="2", families_assessed="0"
    ),
    census_row(-2, "Huge", total_population="1e19"),
    census_row(-3, "\tTwice ", total_population="5"),
    census_row(-4, "Twice", total_population="900+"),
]

_STORED_CALLS = [
    {
        "event_id": name,
        "call_datetime": at(0),
        "created_at": at(1),
        "event_type": "",
        "address": "",
    }
    | {"latitude": latitude, "longitude": -122.3}
    for name, latitude in {
        "nan": float("nan"),
        "inf": float("inf"),
        "far": 4000.0,
    }.items()
]

_EXTRA_ROWS = {
    "dispatch_calls": _CALLS,
    "crime_reports": _CRIMES,
    "topic_messages": _MESSAGES,
    "census_rows": _CENSUS,
    "stored_call_facts": _STORED_CALLS,
    "area_bridge": [
        {"src_area": src, "dst_area": "Tiny"} for src in ("HILL", "HILL", "Tiny")
    ],
}


def with_edge_case_rows(table: str, rows: list[Record]) -> list[Record]:
    """Return the rows shuffled, with edge cases, random nulls and exact duplicates injected."""
    rng = random.Random(table)
    if table in _NON_NULL_COLUMNS:
        for row in rows:
            # Rows with the same ID are duplicates, so seed by ID to give them the same nulls.
            row_rng = random.Random(row.get("delivery_id", row.get("message_id")))
            if row_rng.random() < 0.05:
                row[row_rng.choice(sorted(row.keys() - _NON_NULL_COLUMNS[table]))] = (
                    None
                )
        rows = rows + rng.sample(rows, len(rows) // 30)
    rows = rows + _EXTRA_ROWS.get(table, [])
    return rng.sample(rows, len(rows))
