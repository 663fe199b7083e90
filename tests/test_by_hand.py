"""Test ties, boundaries and gaps in reports and analyses against hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from sirenlake import registry
from tests.compare import assert_same_rows
from tests.records import at, call, census_row, crime, write_inputs, format_feed_time

HOUR, DAY = 60, 24 * 60
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
END_OF_2024 = datetime(2024, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
SHOOTING = {"shooting_type_group": "Shots Fired"}
OAK_COORDINATES = {"latitude": "47.9", "longitude": "-122.0"}
AREA_INPUTS = {
    "census_rows": [census_row(1, "Ash"), census_row(2, "Oak")],
    "fallback_centroids": [
        {"area": "Ash", "lat": 47.6, "lon": -122.3},
        {"area": "Oak", "lat": 47.9, "lon": -122.0},
    ],
}


def check(spark, data_dir, query_name, expected):
    assert_same_rows(registry.all_queries()[query_name](spark, data_dir), expected)


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    """Write a small input dataset for the dashboard reports and return its directory.

    Ash and Elm tie at one crime per 10,000 residents, Oak has only a call, and Yew has no events.
    DALE is on a corner of the map's bounding box; "far" is just outside it and has no census area.
    """
    dale = {"neighborhood": "DALE", "latitude": "47.0", "longitude": "-122.8"}
    arson = dale | {"offense_category": " arson", "report_date_time": "2025-01-01"}
    families = {"families_assessed": "100"}
    return write_inputs(
        tmp_path_factory.mktemp("town"),
        census_rows=[
            census_row(
                1,
                "Ash",
                families_in_poverty="10",
                per_capita_income="50,000",
                **families,
            ),
            census_row(
                2,
                "Elm",
                families_in_poverty="30",
                total_population="20,000",
                **families,
            ),
            census_row(3, "Oak"),
            census_row(4, "Yew"),
        ],
        area_bridge=[
            {"src_area": "HILL", "dst_area": "Ash"},
            {"src_area": "DALE", "dst_area": "Elm"},
        ],
        fallback_centroids=AREA_INPUTS["fallback_centroids"],
        crime_reports=[
            crime(1, report_date_time="2024-12-31T23:59:59.999999", **SHOOTING),
            crime(2, offense_sub_category=None, nibrs_group_a_b="b ", **arson),
            crime(10, offense_sub_category="BARN", **arson),
            crime(
                3, neighborhood="far", latitude="46.99", report_date_time="2025-01-01"
            ),
        ],
        dispatch_calls=[
            call(1, datetime="2025-01-01T05:00:00", **OAK_COORDINATES),
            call(2, datetime="2025-01-01T05:00:00", latitude=None),
            call(3, datetime="2025-01-02T04:00:00"),
            call(4, datetime="2025-01-02T04:30:00"),
        ],
    )


EXPECTED_REPORTS = {
    "period_kpis": [
        ("all", "all", 4, 4, 1, 3),
        ("year", "2024", 1, 0, 1, 3),
        ("year", "2025", 3, 4, 0, 3),
        ("month", "2024-12", 1, 0, 1, 3),
        ("month", "2025-01", 3, 4, 0, 3),
        ("day", "2024-12-31", 1, 0, 1, 3),
        ("day", "2025-01-01", 3, 2, 0, 3),
        ("day", "2025-01-02", 0, 2, 0, 3),
    ],
    "period_records": [
        ("crime", 1, "O3", NEW_YEAR, "THEFT", "far", False, None),
        ("crime", 2, "O2", NEW_YEAR, "ARSON", "DALE", False, None),
        ("crime", 3, "O10", NEW_YEAR, "ARSON", "DALE", False, None),
        ("crime", 4, "O1", END_OF_2024, "THEFT", "HILL", True, None),
        (
            "calls",
            1,
            "C4",
            NEW_YEAR.replace(2025, 1, 2, 4, 30),
            "AID",
            "Ash",
            None,
            "1200 Pine St",
        ),
        (
            "calls",
            2,
            "C3",
            NEW_YEAR.replace(2025, 1, 2, 4),
            "AID",
            "Ash",
            None,
            "1200 Pine St",
        ),
        ("calls", 3, "C2", NEW_YEAR.replace(hour=5), "AID", None, None, "1200 Pine St"),
        (
            "calls",
            4,
            "C1",
            NEW_YEAR.replace(hour=5),
            "AID",
            "Oak",
            None,
            "1200 Pine St",
        ),
    ],
    "top_areas_by_rate": [
        *[("crime", 1, "Ash", 1.0), ("crime", 2, "Elm", 1.0), ("crime", 3, "Oak", 0.0)],
        *[("calls", 1, "Ash", 2.0), ("calls", 2, "Oak", 1.0), ("calls", 3, "Elm", 0.0)],
    ],
    "profile_ranking": [
        ("Ash", 1, 10_000, 1, 1, 2, 1.0, 2.0, 1.0, 10.0, None, 50_000.0),
        ("Elm", 2, 20_000, 2, 0, 0, 1.0, 0.0, 0.0, 30.0, None, None),
        ("Oak", 3, 10_000, 0, 0, 1, 0.0, 1.0, 0.0, None, None, None),
    ],
    "crime_vs_poverty": [
        ("Ash", 10.0, 1.0, 10_000, 50_000.0, None),
        ("Elm", 30.0, 1.0, 20_000, None, None),
    ],
    "crime_vs_calls_rate": [
        ("Ash", 10_000, 1, 2, 1.0, 2.0, 2.0),
        ("Elm", 20_000, 2, 0, 1.0, 0.0, 0.0),
        ("Oak", 10_000, 0, 1, 0.0, 1.0, None),
        ("Yew", 10_000, 0, 0, 0.0, 0.0, None),
    ],
    "crime_map_points": [
        ("DALE", 2, 47.0, -122.8, 60.0),
        ("HILL", 1, 47.6, -122.3, 35.0),
    ],
    "top_categories": [("ARSON", 1, 2), ("THEFT", 2, 2)],
    "top_subcategories": [("", 1, 2), ("SHOP", 2, 2)],
    "offense_group_shares": [("A", 2, 0.5), ("B", 2, 0.5)],
    "trend_lines": [
        ("2024-12", "HILL", 1),
        ("2025-01", "DALE", 2),
        ("2025-01", "far", 1),
    ],
    "heatmap_grid": [(4, 0, 0, 0, 0, 2, 0, 0), (5, 0, 0, 0, 2, 0, 0, 0)],
    "heatmap_peak": [(4, 5, "Thursday", 2)],
}


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_dashboard_report_returns_expected_rows(spark, town, name):
    check(spark, town, name, EXPECTED_REPORTS[name])


def test_diagonally_adjacent_hotspot_cells_form_one_region(spark, tmp_path):
    # Ten cells with a mean of 1.8 crimes and a standard deviation of 1.6.
    coords = [("47.601", "-122.301"), ("47.603", "-122.303")] * 5
    coords += [(f"47.1{i}1", "-122.301") for i in range(8)] + [(None, "-122.301")]
    crimes = [
        crime(n, latitude=lat, longitude=lon) for n, (lat, lon) in enumerate(coords)
    ]
    data_dir = write_inputs(tmp_path, crime_reports=[crimes[0] | SHOOTING, *crimes[1:]])
    hotspot_cells = [
        (23_800, -61_151, 5, 10, 3.0, True),
        (23_801, -61_152, 5, 10, 3.0, True),
    ]
    isolated_cells = [(23_550 + 5 * i, -61_151, 1, 1, -0.5, False) for i in range(8)]
    check(spark, data_dir, "crime_hotspot_cells", hotspot_cells + isolated_cells)
    check(
        spark,
        data_dir,
        "hotspot_regions",
        [(23_800, -61_151, 2, 10, 1, 47.602, -122.302, 3.0)],
    )


def test_surge_must_exceed_three_standard_deviations(spark, tmp_path):
    # Two calls a day for two weeks and none for two more give a mean and standard deviation of 1.
    baseline = [*range(14)] * 2
    days = [(day, {}) for day in baseline + [28] * 4] + [
        (day, OAK_COORDINATES) for day in baseline + [28] * 5
    ]
    calls = [
        call(n, datetime=format_feed_time(day * DAY), **coords)
        for n, (day, coords) in enumerate(days)
    ]
    data_dir = write_inputs(tmp_path, dispatch_calls=calls, **AREA_INPUTS)
    check(spark, data_dir, "call_surge_days", [("Oak", date(2025, 3, 29), 5, 1.0, 1.0)])


def test_report_spanning_two_beats_counts_once_at_higher_rollup_levels(spark, tmp_path):
    night = {
        "report_date_time": format_feed_time(8 * HOUR - 0.001),
        "report_number": "R",
    }
    day = {
        "report_date_time": format_feed_time(8 * HOUR),
        "report_number": None,
        "beat": None,
    }
    crimes = [
        crime(1, **night, **SHOOTING),
        crime(2, beat="N2", **night),
        crime(3, **day),
    ]
    parent_levels = [
        ("sector", "NORTH", "N"),
        ("precinct", "NORTH", "ALL"),
        ("city", "ALL", "ALL"),
    ]
    expected = [
        ("beat", "NORTH", "N", "N1", "night", 1, 1, 1, 0.5),
        ("beat", "NORTH", "N", "N2", "night", 1, 0, 1, 0.5),
        ("beat", "NORTH", "N", "", "day", 1, 0, 0, 1.0),
        *[(*level, "ALL", "night", 2, 1, 1, 1.0) for level in parent_levels],
        *[(*level, "ALL", "day", 1, 0, 0, 1.0) for level in parent_levels],
    ]
    check(
        spark,
        write_inputs(tmp_path, crime_reports=crimes),
        "beat_workload_rollup",
        expected,
    )


def test_early_record_has_no_lag_and_does_not_advance_watermark(spark, tmp_path):
    # The lags are 600, 1,200, null, 900 and 0 seconds. Only the second call trails the watermark.
    event_minutes = {10: 0, 20: 0, 30: 40, 50: 35, 60: 59.99}
    calls = [
        call(arrival, datetime=format_feed_time(minute))
        for arrival, minute in event_minutes.items()
    ]
    expected = [("calls", date(2025, 3, 1), 5, 1, 600, 1200, 1)]
    check(
        spark,
        write_inputs(tmp_path, dispatch_calls=calls),
        "feed_lateness_daily",
        expected,
    )


def test_near_repeat_is_strictly_later_within_two_weeks_and_from_another_report(
    spark, tmp_path
):
    crimes = [
        crime(1),
        crime(2),
        crime(3, report_date_time=format_feed_time(14 * DAY), report_number="R1"),
        crime(4, report_date_time=format_feed_time(14 * DAY + 1)),
        crime(5, report_date_time=format_feed_time(14 * DAY + 2), latitude="47.6041"),
    ]
    data_dir = write_inputs(
        tmp_path, crime_reports=[row | SHOOTING for row in crimes] + [crime(6)]
    )
    expected = [
        ("O1", "HILL", at(0), 0, None),
        ("O2", "HILL", at(0), 0, None),
        ("O3", "HILL", at(14 * DAY), 1, 14 * DAY * 60),
        ("O4", "HILL", at(14 * DAY + 1), 1, 60),
        ("O5", "HILL", at(14 * DAY + 2), 0, None),
    ]
    check(spark, data_dir, "near_repeat_shootings", expected)


def test_calls_and_alert_cooldown_expire_after_exactly_one_day(spark, tmp_path):
    hours = [0, 1, 24, 24.5, 30, 48, 48.5]
    calls = [
        call(n, datetime=format_feed_time(hour * HOUR)) for n, hour in enumerate(hours)
    ]
    calls[1]["address"] = " 1200 pine st"
    data_dir = write_inputs(
        tmp_path, dispatch_calls=calls + [call(n, address="") for n in (7, 8, 9)]
    )
    expected = [
        ("1200 PINE ST", at(24.5 * HOUR), 1, 3),
        ("1200 PINE ST", at(48.5 * HOUR), 2, 3),
    ]
    check(spark, data_dir, "stream_repeat_address_alerts", expected)


def test_one_hour_lookback_window_includes_both_bounds(spark, tmp_path):
    minutes = {1: 0, 10: 0, 2: 60, 20: 60, 3: -0.01, 4: 60.01}
    calls = [
        call(number, datetime=format_feed_time(minute))
        for number, minute in minutes.items()
    ]
    calls += [
        call(5, latitude="47.6015"),
        call(6, latitude="47.6021"),
        call(7, longitude=None),
    ]
    shooting_fields = {"report_date_time": format_feed_time(60), **SHOOTING}
    crimes = [
        crime(1, **shooting_fields),
        crime(2, **OAK_COORDINATES, **shooting_fields),
    ]
    data_dir = write_inputs(tmp_path, dispatch_calls=calls, crime_reports=crimes)
    matches = [("O1", at(60), 5, "C1", at(0)), ("O2", at(60), 0, None, None)]
    check(spark, data_dir, "stream_shooting_call_match", matches)
    check(
        spark,
        data_dir,
        "crime_preceding_call",
        [("O1", "C2", "AID", 0), ("O2", None, None, None)],
    )


def test_episode_continues_across_gap_of_exactly_one_hour(spark, tmp_path):
    calls = [
        call(n, datetime=format_feed_time(minute))
        for n, minute in enumerate([0, 60, 60, 120.01])
    ]
    calls[2]["type"] = " "
    data_dir = write_inputs(tmp_path, dispatch_calls=calls)
    check(
        spark, data_dir, "repeat_call_episodes", [("1200 PINE ST", at(0), at(60), 3, 2)]
    )
