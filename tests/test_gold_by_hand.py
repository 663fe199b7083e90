"""Test ties and nulls in gold tables, audits and refresh jobs against hand-computed results."""

import hashlib
from datetime import UTC, datetime

import pytest

from sirenlake import registry
from tests.compare import assert_same_rows
from tests.records import at, call, census_row, crime, write_inputs, format_feed_time

JULY = datetime(2025, 7, 1, tzinfo=UTC)
COORDINATES = 47.6, -122.3
THEFT = "PROPERTY", "A", "Theft from a shop"


def check(spark, data_dir, query_name, expected):
    assert_same_rows(registry.all_queries()[query_name](spark, data_dir), expected)


def with_surrogate_key(*parts):
    return hashlib.md5("|".join(parts).encode()).hexdigest()[:16], *parts


def pairs(*specs):
    return [
        dict(zip(("src_area", "dst_area"), spec.split(">"), strict=True))
        for spec in specs
    ]


@pytest.fixture(scope="module")
def village(tmp_path_factory):
    """Write a small input dataset for the gold queries and return its directory.

    HILL's first two crimes have the same arrival time and the one with the lower ID has no
    latitude, so Ash and Elm use their identical fallback centroids. Oak uses DALE's centroid,
    far away at (0, 0), and one crime among its 80,000 residents is exactly 0.125 per 10,000.
    """
    null_fields = dict.fromkeys(("precinct", "sector", "beat", "nibrs_offense_code"))
    first_crime_fields = {
        "latitude": None,
        "reporting_area": "first",
        "offense_sub_category": None,
    }
    return write_inputs(
        tmp_path_factory.mktemp("village"),
        census_rows=[
            census_row(1, "Ash"),
            census_row(2, "Elm", total_population="20,000"),
            census_row(3, "Oak", total_population="80,000"),
            census_row(4, "Yew", acs_year=2026),
        ],
        area_bridge=pairs(
            "HILL>Ash", "HILL>Ash", "HILL>Elm", "HILL>Lost", "DALE>Oak", "GONE>Oak"
        ),
        fallback_centroids=[
            {"area": area, "lat": lat, "lon": -122.3}
            for area, lat in {
                "Ash": 47.6,
                "Elm": 47.6,
                "Oak": 47.6,
                "Yew": 47.9,
            }.items()
        ],
        crime_reports=[
            crime(2, report_date_time="2025-02-28T23:59:59.999999"),
            crime(5, received_at=at(1), **first_crime_fields),
            crime(
                6, received_at=at(1), precinct=" north ", shooting_type_group="Shooting"
            ),
            crime(7, neighborhood="Hill", nibrs_offense_code="t1"),
            crime(8, neighborhood="DALE", latitude="0", longitude="0", **null_fields),
            crime(9, beat="OOJ"),
        ],
        dispatch_calls=[
            call(1),
            call(10, latitude=None, address=" 1200 pine st"),
            call(3, latitude="0.1", longitude="0.1", type=None, address=None),
        ],
    )


EXPECTED_GOLD_ROWS = {
    "dim_location": [
        (*with_surrogate_key("NORTH", "N", "N1", "HILL"), "first", None, -122.3),
        (*with_surrogate_key("NORTH", "N", "N1", "Hill"), "r1", *COORDINATES),
        (*with_surrogate_key("", "", "", "DALE"), "r1", 0.0, 0.0),
    ],
    "dim_offense": [
        (*with_surrogate_key("T1", "THEFT"), "", *THEFT),
        (*with_surrogate_key("t1", "THEFT"), "SHOP", *THEFT),
        (*with_surrogate_key("", "THEFT"), "SHOP", *THEFT),
    ],
    "crime_trend_monthly": [
        ("HILL", "THEFT", 2025, 2, 1, 0),
        ("HILL", "THEFT", 2025, 3, 2, 1),
        ("Hill", "THEFT", 2025, 3, 1, 0),
        ("DALE", "THEFT", 2025, 3, 1, 0),
    ],
    "crime_per_capita": [
        ("Ash", 10_000, 3, 3.0),
        ("Elm", 20_000, 3, 1.5),
        ("Oak", 80_000, 1, 0.12),
        ("Yew", 10_000, 0, 0.0),
    ],
    "calls_per_capita": [
        ("Ash", 10_000, 1, 1.0),
        ("Elm", 20_000, 0, 0.0),
        ("Oak", 80_000, 1, 0.12),
        ("Yew", 10_000, 0, 0.0),
    ],
    "area_rate_map": [
        (area, measure, rate, *rest)
        for area, rates, *rest in [
            ("Ash", (3.0, 1.0, 1.0), *COORDINATES, 10_000),
            ("Elm", (1.5, 0.0, 0.5), *COORDINATES, 20_000),
            ("Oak", (0.12, 0.12, 0.0), 0.0, 0.0, 80_000),
        ]
        for measure, rate in zip(("crime", "calls", "shooting"), rates, strict=True)
    ],
    "gold_table_counts": [
        *[("dim_location", 3), ("dim_offense", 3), ("dim_demographics", 4)],
        *[("dim_neighborhood", 4), ("fact_crime", 5), ("fact_calls", 3)],
        *[
            ("calls_by_hour_day", 1),
            ("crime_by_category_month", 2),
            ("crime_trend_monthly", 4),
        ],
        *[("crime_per_capita", 4), ("calls_per_capita", 4), ("safety_profile", 4)],
    ],
    "trend_choices": [
        ("neighborhood", 1, "DALE", True),
        ("neighborhood", 2, "HILL", True),
        ("neighborhood", 3, "Hill", True),
        ("offense_category", 1, "THEFT", True),
    ],
    "recent_calls": [
        (2025, 3, 1, "C3", at(0), "UNKNOWN", "", "Oak"),
        (2025, 3, 2, "C10", at(0), "AID", "1200 pine st", None),
        (2025, 3, 3, "C1", at(0), "AID", "1200 Pine St", "Ash"),
    ],
    "call_density_grid": [
        (23_800 + dy, -61_150 + dx, int(dy == dx == 0), weight / 16)
        for dy, weights in zip(
            (-1, 0, 1), [(1, 2, 1), (2, 4, 2), (1, 2, 1)], strict=True
        )
        for dx, weight in zip((-1, 0, 1), weights, strict=True)
    ],
    "bridge_coverage_audit": [
        ("unmapped_neighborhood", "Hill", 1),
        ("unused_source", "GONE", 0),
        ("unknown_target", "Lost", 3),
        ("unreached_area", "Yew", 0),
    ],
    "area_assignment_agreement": [
        ("HILL", "Ash", 2, 1.0, True),
        ("Hill", "Ash", 1, 1.0, False),
        ("DALE", "Oak", 1, 1.0, True),
    ],
    "bridge_area_groups": [
        ("Ash", 1, 3, 3, 30_000, 1.0),
        ("Oak", 2, 1, 1, 80_000, 0.125),
    ],
    "frequent_call_addresses": [("1200 PINE ST", 2, 2)],
    "block_calls_vs_crimes": [("12XX BLOCK OF PINE ST", 2, 5, 1, 1)],
    "top_call_types_per_area": [
        ("Ash", 1, "AID", 1, 1.0, 2.0),
        ("Oak", 1, "UNKNOWN", 1, 1.0, 2.0),
    ],
    "crime_trend_change": [
        row
        for name, february, march in [("HILL", 1, 2), ("Hill", 0, 1), ("DALE", 0, 1)]
        for row in [
            (name, "2025-02", february, None, None, None),
            (name, "2025-03", march, 1, None, None),
        ]
    ],
    "yearly_crime_rates": [
        ("Ash", 2025, 2024, 10_000, 3, 3.0),
        ("Elm", 2025, 2024, 20_000, 3, 1.5),
        ("Oak", 2025, 2024, 80_000, 1, 0.12),
        ("Yew", 2025, None, None, 0, None),
    ],
    "calls_crime_daily_correlation": [
        ("Ash", 2, 1, 3, 1, 1.0),
        ("Elm", 2, 0, 3, 0, None),
        ("Oak", 2, 1, 1, 1, 1.0),
        ("Yew", 2, 0, 0, 0, None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_GOLD_ROWS)
def test_gold_query_returns_expected_rows(spark, village, name):
    check(spark, village, name, EXPECTED_GOLD_ROWS[name])


def test_audits_count_duplicate_and_invalid_records(spark, tmp_path):
    shared_fields = {"received_at": at(0), "incident_number": "A"}
    calls = [
        call(1, datetime="soon", **shared_fields),
        *[call(2, type=None, **shared_fields)] * 2,
        call(3, type="", incident_number="A"),
        call(4, received_at=at(0), latitude="-INF", longitude="180"),
        call(5, received_at=at(0), incident_number=""),
        call(6, received_at=at(0), incident_number=""),
        call(7, received_at=at(0), datetime="2026-01-02T00:00:01"),
    ]
    data_dir = write_inputs(tmp_path, dispatch_calls=calls)
    batches = [("calls", at(0), 7, 2, 2, 1, 2, 1), ("calls", at(3), 1, 0, 0, 0, 1, 0)]
    check(spark, data_dir, "bronze_batch_quality", batches)
    check(
        spark, data_dir, "repeated_key_audit", [("calls", "A", 4, 3, 3, at(0), at(3))]
    )
    outcomes = {
        "missing_field": 2,
        "unreadable_time": 1,
        "repeat": 2,
        "future": 1,
        "passed": 2,
    }
    counts = [
        ("calls", outcome, count, count / 8) for outcome, count in outcomes.items()
    ]
    check(spark, data_dir, "quality_rule_counts", counts)


def test_cooccurrence_deduplicates_categories_and_skips_missing_report_numbers(
    spark, tmp_path
):
    reports = [
        ("R", "THEFT"),
        ("R", "theft"),
        ("R", "ARSON"),
        ("r", "THEFT"),
        ("S", "FRAUD"),
    ]
    reports += [(None, "ARSON"), ("", "FRAUD")]
    crimes = [
        crime(number, report_number=report, offense_category=category)
        for number, (report, category) in enumerate(reports)
    ]
    data_dir = write_inputs(tmp_path, crime_reports=crimes)
    check(spark, data_dir, "offense_cooccurrence", [("ARSON", "THEFT", 1, 1, 2, 1.5)])


def test_second_calls_refresh_starts_at_cutoff_and_keeps_existing_calls(
    spark, tmp_path
):
    calls = [
        call(1),
        call(2, received_at=JULY, latitude=None),
        call(3, received_at=JULY, incident_number="C1", datetime=format_feed_time(300)),
        call(4, received_at=JULY, datetime="2025-03-02T23:59:59"),
    ]
    centroids = [{"area": "Ash", "lat": 47.0, "lon": -122.0}]
    area_inputs = {
        "census_rows": [census_row(1, "Ash")],
        "fallback_centroids": centroids,
    }
    expected = [(1, 0, 7, 1, 1), (2, 0, 7, 2, 1), (2, 23, 1, 1, 1)]
    data_dir = write_inputs(tmp_path, dispatch_calls=calls, **area_inputs)
    check(spark, data_dir, "calls_refresh_job", expected)


def test_call_keeps_area_assigned_by_first_crime_refresh(spark, tmp_path):
    stored = {"event_id": "A", "call_datetime": at(0), "event_type": "", "address": ""}
    data_dir = write_inputs(
        tmp_path,
        census_rows=[census_row(1, "Ash"), census_row(2, "Elm")],
        area_bridge=pairs("HILL>Ash", "DALE>Elm"),
        stored_call_facts=[
            stored | {"latitude": 47.0, "longitude": -122.3, "created_at": at(0)}
        ],
        crime_reports=[
            crime(1, shooting_type_group="Shots fired"),
            crime(2, received_at=JULY, beat="N2", latitude="47.8"),
            crime(3, received_at=JULY, neighborhood="DALE", latitude="47.0"),
            crime(4, received_at=JULY, neighborhood="DALE", offense_id="O1"),
        ],
    )
    expected = [
        (1, "Ash", 1, 1, 1, 1.0, *COORDINATES),
        (1, "Elm", 0, 0, 0, 0.0, None, None),
        (2, "Ash", 2, 1, 1, 2.0, 47.7, -122.3),
        (2, "Elm", 1, 0, 0, 1.0, 47.0, -122.3),
    ]
    check(spark, data_dir, "crime_refresh_job", expected)
