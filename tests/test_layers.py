"""Tests for layer transformation rules, using small synthetic inputs and hand-computed results."""

from collections import ChainMap

import pytest

from sirenlake.plans import single_tables
from sirenlake.plans.views import DerivedTables
from tests.compare import collect_rows
from tests.records import at, call, census_row, crime, write_inputs


@pytest.fixture
def derive(spark, tmp_path):
    return lambda **tables: DerivedTables(spark, write_inputs(tmp_path, **tables))


def test_bronze_deduplicates_to_first_valid_delivery(spark, tmp_path):
    deliveries = [
        call(1, incident_number="A", datetime="soon"),
        call(9, incident_number="A", received_at=at(2), type=None),
        call(3, incident_number="A", type="corrected"),
        call(4, incident_number="A", datetime=""),
        call(5, incident_number="a"),
        call(6, incident_number=""),
        call(7, incident_number=None),
    ]
    input_dir = write_inputs(tmp_path, dispatch_calls=deliveries * 2)
    bronze_df = single_tables.bronze_calls(spark, input_dir)
    assert collect_rows(
        bronze_df, "incident_number", "type", "ingested_at", "last_seen_at"
    ) == [
        ("A", None, at(2), at(3)),
        ("a", "Aid", at(5), at(5)),
    ]


def test_silver_cleans_calls_and_ignores_redelivery_of_rejected_call(derive):
    tables = derive(
        dispatch_calls=[
            call(1, type=None, address=None, latitude="90.1"),
            call(2, type="  ", address=" 1 Oak St\t", longitude="-181"),
            call(3, type=" fire ", datetime="2026-01-02T00:00:00"),
            call(4, datetime="2026-01-02T00:00:01"),
            call(5, datetime="2025-03-01T00:00:00Z"),
            call(6, incident_number="C5"),
        ]
    )
    columns = "event_id", "event_type", "address", "latitude", "longitude"
    assert collect_rows(tables.silver_calls, *columns) == [
        ("C1", "UNKNOWN", "", None, -122.3),
        ("C2", "", "1 Oak St", 47.6, None),
        ("C3", "FIRE", "1200 Pine St", 47.6, -122.3),
    ]


def test_crime_rejection_reason_is_first_failed_rule(derive):
    violations = [
        ("future", {"report_date_time": "2030-01-01"}),
        ("category", {"offense_category": " 999x"}),
        ("neighborhood", {"neighborhood": "UNKNOW "}),
        ("not_a_crime", {"nibrs_crime_against_category": "Not_A_Crime"}),
        ("jurisdiction", {"precinct": "ooj"}),
        ("code", {"offense_sub_category": "unknown"}),
        ("sector", {"sector": "99"}),
        ("redacted_place", {"reporting_area": "Redacted"}),
        ("redacted_coordinate", {"longitude": " redacted "}),
    ]
    deliveries = [
        crime(index, **ChainMap(*[overrides for _, overrides in violations[index:]]))
        for index in range(len(violations))
    ]
    tables = derive(
        crime_reports=[
            *deliveries,
            crime(20, report_date_time="2025-03-01Z", offense_category=None),
            crime(21, neighborhood="unknown"),
        ]
    )
    expected = [(index, reason) for index, (reason, _) in enumerate(violations)] + [
        (20, "bad_time")
    ]
    assert collect_rows(tables.crime_quarantine, "delivery_id", "reason") == expected
    assert collect_rows(tables.silver_crime, "offense_id") == [("O21",)]


def test_demographics_use_latest_valid_year_without_filling_nulls(derive):
    tables = derive(
        census_rows=[
            census_row(1, "Ash", acs_year=2023, median_age="30", male="4,000"),
            census_row(2, " Ash ", median_age="0", male="10,001", female="5,000+"),
            census_row(3, "Ash", total_population="7"),
            census_row(
                4, "Elm", acs_year=2022, families_in_poverty="1", families_assessed="8"
            ),
            census_row(5, "Elm", total_population="N"),
            census_row(6, "Ward 1", neighborhood_type=" cd"),
            census_row(7, "Outlying Tracts"),
        ]
    )
    columns = (
        "neighborhood_name",
        "acs_year",
        "median_age",
        "male_pct",
        "female_pct",
        "poverty_pct",
    )
    assert collect_rows(tables.dim_demographics, *columns) == [
        ("Ash", 2024, None, None, 50.0, None),
        ("Elm", 2022, None, None, None, 12.5),
    ]


def test_safety_profile_computes_counts_rates_and_centroids(derive):
    area_mappings = [
        ("HILL", "Ash"),
        ("HILL", "Ash"),
        ("HILL", "Birch"),
        ("dale", "Cedar"),
    ]
    tables = derive(
        crime_reports=[
            crime(1, latitude="47.5", shooting_type_group="Shooting"),
            crime(2, latitude="40.0"),
            crime(3, latitude="47.7", beat="N2"),
            crime(4, latitude=None, beat="N3"),
            crime(5, neighborhood="DALE"),
        ],
        dispatch_calls=[call(1), call(2, latitude="0"), call(3, latitude=None)],
        census_rows=[
            census_row(*area) for area in enumerate(["Ash", "Birch", "Cedar", "Elm"])
        ],
        area_bridge=[{"src_area": src, "dst_area": dst} for src, dst in area_mappings],
        fallback_centroids=[
            {"area": name, "lat": 47.0, "lon": -122.0} for name in ("Ash", "Cedar")
        ],
    )
    count_columns = "total_crimes", "shooting_incidents", "total_911_calls"
    columns = "neighborhood_name", *count_columns, "crime_rate_per_10k", "lat"
    assert collect_rows(tables.safety_profile, *columns) == [
        ("Ash", 4, 1, 1, 4.0, 47.6),
        ("Birch", 4, 1, 0, 4.0, 47.6),
        ("Cedar", 0, 0, 1, 0.0, 47.0),
        ("Elm", 0, 0, 0, 0.0, None),
    ]
