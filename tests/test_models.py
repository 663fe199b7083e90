"""Tests for estimates and models, checked against brute-force results or held-out data."""

from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from math import ceil, floor

import numpy as np
import pytest

from sirenlake.analytics.addresses import approx_distinct_addresses
from sirenlake.analytics.workload import approx_reporting_delay
from sirenlake.lake import catalog
from sirenlake.models import clusters, forecasts, imputation, placement, regression
from sirenlake.operators.frames import create_literal_df
from sirenlake.reports.maps import call_location_sample
from tests.compare import assert_same_rows, collect_records, collect_rows


@pytest.fixture(scope="module")
def placed_calls(sample_sql):
    return [
        call for call in sample_sql.records("fact_calls") if call["neighborhood_name"]
    ]


def cell_of(incident):
    return floor(incident["latitude"] * 200), floor(incident["longitude"] * 200)


def test_location_sample_is_uniform_and_deterministic(
    spark, sample_dir, sample_lake, placed_calls
):
    sample_df = call_location_sample(spark, sample_lake.root)
    assert collect_rows(sample_df) == collect_rows(
        call_location_sample(spark, sample_dir)
    )
    sample = collect_records(sample_df)
    assert len({call["event_id"] for call in sample}) == 3000
    for date_part in ("year", "month"):
        sample_counts = Counter(
            getattr(call["call_datetime"], date_part) for call in sample
        )
        for value, count in Counter(call[date_part] for call in placed_calls).items():
            assert sample_counts[value] / len(sample) == pytest.approx(
                count / len(placed_calls), abs=0.04
            )


def test_approx_distinct_addresses_are_within_tolerance(
    spark, sample_lake, placed_calls
):
    addresses = defaultdict(list)
    for call in placed_calls:
        month = call["call_datetime"].strftime("%Y-%m")
        for period in (month, month[:4], "all") if call["address"] else ():
            addresses[call["neighborhood_name"], period].append(call["address"].upper())

    estimates = collect_rows(approx_distinct_addresses(spark, sample_lake.root))
    assert len(estimates) == len(addresses)
    for area, period, call_count, estimate in estimates:
        assert call_count == len(addresses[area, period])
        assert estimate == pytest.approx(
            len(set(addresses[area, period])), rel=0.05, abs=2
        )


def test_delay_percentiles_are_within_rank_error_bounds(spark, sample_lake, sample_sql):
    delays = defaultdict(list)
    for crime in sample_sql.records("silver_crime"):
        if crime["offense_date"] and crime["offense_date"] <= crime["report_date_time"]:
            delay = (crime["report_date_time"] - crime["offense_date"]) / timedelta(
                hours=1
            )
            delays[crime["offense_category"], crime["precinct"]].append(delay)

    groups = collect_rows(approx_reporting_delay(spark, sample_lake.root))
    assert len(groups) == len(delays)
    for category, precinct, size, *estimates in groups:
        sorted_delays = sorted(delays[category, precinct])
        assert size == len(sorted_delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(floor((quantile - 0.005) * size), 1)
            max_rank = min(ceil((quantile + 0.005) * size) + 1, size)
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )


def test_refined_centroids_match_ten_lloyd_iterations(spark, sample_lake, sample_sql):
    areas = sorted(
        (area["neighborhood_name"], area["lat"], area["lon"])
        for area in sample_sql.records("dim_neighborhood")
        if area["lat"] is not None
    )
    calls = sample_sql.records("mapped_calls")
    points = np.array([(call["latitude"], call["longitude"]) for call in calls])
    centroids = np.array([area[1:] for area in areas])
    for _ in range(10):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)

    expected = [
        (*area, *centroids[n].tolist(), (labels == n).sum())
        for n, area in enumerate(areas)
    ]
    assert_same_rows(clusters.refined_area_centroids(spark, sample_lake.root), expected)


def test_each_area_is_assigned_to_nearest_cluster(spark, sample_lake, placed_calls):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for call in placed_calls:
        hourly_counts[call["neighborhood_name"]][call["hour"]] += 1
    names = sorted(name for name, counts in hourly_counts.items() if counts.sum() >= 20)
    profiles = np.array(
        [hourly_counts[name] / hourly_counts[name].sum() for name in names]
    )

    result = collect_rows(clusters.area_pattern_clusters(spark, sample_lake.root))
    assert [row[:3] for row in result] == [
        (n, hourly_counts[n].sum(), hourly_counts[n].argmax()) for n in names
    ]
    labels = np.array([row[3] for row in result])
    assert list(dict.fromkeys(labels)) == [1, 2, 3]
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in (1, 2, 3)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) + 1 == labels).all()
    assert [row[4] for row in result] == pytest.approx(distances.min(axis=1))


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    hours_by_area = {"a": (1, 2, 3), "b": (5,), "c": (1, 2, 3)}
    calls = [
        (name, hour) for name, hours in hours_by_area.items() for hour in hours * 21
    ] + [("quiet", 9)]
    facts_df = create_literal_df(spark, calls, "neighborhood_name string, hour int")
    profiles_df = clusters.hourly_profiles(facts_df)
    clustered_df = clusters.cluster_profiles(profiles_df).select(
        "neighborhood_name", "cluster", "distance"
    )
    assert_same_rows(clustered_df, [("a", 1, 0.0), ("b", 2, 0.0), ("c", 1, 0.0)])


def reference_greedy_posts(calls):
    uncovered = Counter(map(cell_of, calls))
    candidates, selected = sorted(uncovered), []

    def get_covered_cells(post):
        row, col = post
        return [
            (row + d_row, col + d_col)
            for d_row in range(-2, 3)
            for d_col in range(-2, 3)
        ]

    while len(selected) < 12 and uncovered:
        best = max(
            candidates,
            key=lambda post: sum(uncovered[cell] for cell in get_covered_cells(post)),
        )
        gain = sum(uncovered.pop(cell, 0) for cell in get_covered_cells(best))
        selected.append(
            (len(selected) + 1, *best, gain, 1 - uncovered.total() / len(calls))
        )
    return selected


def test_post_placement_matches_greedy_search_over_all_cells(
    spark, sample_lake, sample_sql
):
    posts_df = placement.response_post_placement(spark, sample_lake.root)
    assert_same_rows(
        posts_df, reference_greedy_posts(sample_sql.records("mapped_calls"))
    )


def test_post_placement_breaks_ties_and_stops_at_full_coverage(spark):
    coordinates = [(47.5025 + 0.005 * step, -122.3025) for step in range(12)]
    calls_df = create_literal_df(
        spark, coordinates, "latitude double, longitude double"
    )
    expected = reference_greedy_posts(collect_records(calls_df))
    assert len(expected) == 3
    assert_same_rows(placement.place_posts(calls_df), expected)


def test_call_forecast_outperforms_seasonal_naive_baseline(
    spark, sample_lake, placed_calls
):
    daily_counts = Counter(
        (c["neighborhood_name"], c["call_datetime"].date()) for c in placed_calls
    )
    start = date(2025, 12, 4)
    rows = collect_rows(forecasts.call_volume_forecast(spark, sample_lake.root))
    assert len(rows) == 28 * len({area for area, day in daily_counts if day < start})
    assert all(
        actual == daily_counts[area, day] and predicted >= 0
        for area, day, predicted, actual in rows
    )

    def predict_baseline(area, day):
        return daily_counts[area, start + timedelta(days=(day - start).days % 7 - 7)]

    squared_error = sum((predicted - actual) ** 2 for _, _, predicted, actual in rows)
    assert squared_error < sum(
        (predict_baseline(area, day) - actual) ** 2 for area, day, _, actual in rows
    )
    assert sum(row[2] for row in rows) == pytest.approx(
        sum(row[3] for row in rows), rel=0.25
    )


def test_call_forecast_does_not_leak_future_data(sample_lake):
    calls_df = sample_lake.read(catalog.FACT_CALLS)
    train_df = calls_df.filter("call_datetime < '2025-12-04'").repartition(3)
    columns = "neighborhood_name", "day", "predicted_calls"
    forecast = collect_rows(forecasts.forecast_calls(calls_df), *columns)
    assert forecast == collect_rows(forecasts.forecast_calls(train_df), *columns)


def test_hotspot_forecast_is_comparable_to_previous_month_baseline(
    spark, sample_lake, sample_sql
):
    monthly_counts = defaultdict(Counter)
    for crime in sample_sql.records("mapped_crimes"):
        monthly_counts[crime["report_date_time"].strftime("%Y-%m")][cell_of(crime)] += 1
    quarter_counts = (
        monthly_counts["2025-10"]
        + monthly_counts["2025-11"]
        + monthly_counts["2025-12"]
    )
    baseline = sum(
        quarter_counts[cell] for cell, _ in monthly_counts["2025-09"].most_common(100)
    )

    forecast_df = forecasts.crime_hotspot_forecast(spark, sample_lake.root)
    rows = collect_rows(
        forecast_df,
        "position",
        "predicted_crimes",
        "cell_row",
        "cell_col",
        "actual_crimes",
    )
    assert [row[0] for row in rows] == list(range(1, 101))
    assert rows == sorted(rows, key=lambda row: (-row[1], row[2:4]))
    assert all(row[4] == quarter_counts[row[2:4]] for row in rows)
    assert sum(row[4] for row in rows) >= 0.97 * baseline


def test_imputation_outperforms_per_beat_mode_baseline(
    spark, sample_dir, sample_lake, sample_sql
):
    train_cutoff = datetime(2025, 10, 1, tzinfo=UTC)
    counts_by_beat = defaultdict(Counter)
    held_out = []
    for crime in sample_sql.records("mapped_crimes"):
        if crime["report_date_time"] < train_cutoff:
            counts_by_beat[crime["beat"]][crime["neighborhood"]] += 1
        else:
            held_out.append(crime)
    mode_by_beat = {
        beat: counts.most_common(1)[0][0] for beat, counts in counts_by_beat.items()
    }
    baseline_errors = sum(
        mode_by_beat.get(crime["beat"]) != crime["neighborhood"] for crime in held_out
    )

    rows = collect_rows(imputation.neighborhood_imputation(spark, sample_dir))
    assert rows == collect_rows(
        imputation.neighborhood_imputation(spark, sample_lake.root)
    )
    test_pairs = [
        (actual, predicted) for _, role, actual, predicted in rows if role == "test"
    ]
    assert len(test_pairs) == len(held_out) < len(rows)
    assert (
        sum(actual != predicted for actual, predicted in test_pairs)
        <= baseline_errors / 4
    )
    assert {row[3] for row in rows} <= {
        name for counts in counts_by_beat.values() for name in counts
    }


def test_imputation_bounds_location_neighborhood_pairs_per_task(spark, monkeypatch):
    num_neighborhoods = 400
    num_locations = 2000
    partition_sizes = []
    crimes_df = spark.range(num_locations).selectExpr(
        "47.5D + id % 40 / 400D AS latitude",
        "-122.4D + (id DIV 40) / 400D AS longitude",
        *(f"'A' AS {column}" for column in ("precinct", "sector", "beat")),
        f"string(id % {num_neighborhoods}) AS neighborhood",
    )

    def record_partition_sizes(df):
        rows = df.selectExpr("spark_partition_id()", "winner").collect()
        partition_sizes.extend(
            Counter(partition_id for partition_id, _ in rows).values()
        )
        return df

    monkeypatch.setattr(imputation, "as_lookup", record_partition_sizes)
    predictions_df = imputation.predict_neighborhoods(crimes_df, crimes_df)
    assert (
        predictions_df.filter("predicted_neighborhood = neighborhood").count()
        == num_locations
    )
    assert sum(partition_sizes) == num_locations
    assert max(partition_sizes) * num_neighborhoods < 300_000


def test_regression_matches_numpy_least_squares(spark, sample_lake, sample_sql):
    areas = [
        area
        for area in sample_sql.records("safety_profile")
        if area["total_crimes"]
        and None not in [area[name] for name in regression.PREDICTORS]
    ]
    design_matrix = np.array(
        [[1, *[area[name] for name in regression.PREDICTORS]] for area in areas]
    )
    rates = np.array([area["crime_rate_per_10k"] for area in areas])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, rates)[0]
    r_squared = 1 - (rates - fitted).var() / rates.var()
    expected = [
        (area["neighborhood_name"], rate, fitted_rate, rate - fitted_rate, r_squared)
        for area, rate, fitted_rate in zip(areas, rates, fitted, strict=True)
    ]
    assert_same_rows(
        regression.crime_rate_regression(spark, sample_lake.root), expected
    )


@pytest.mark.parametrize(
    ("rows", "fitted", "r_squared"),
    [
        ([(0, 0, 1), (1, 2, 0), (2, 4, 5)], [0.0, 2.0, 4.0], 4 / 7),
        ([(1, 1, 1), (1, 1, 3)], [2.0, 2.0], 0.0),
        ([(1, 5, 0.1), (2, 3, 0.1), (4, 4, 0.1)], [0.1] * 3, None),
    ],
    ids=["dependent predictors", "constant predictors", "constant target"],
)
def test_linear_fit_handles_degenerate_inputs(spark, rows, fitted, r_squared):
    df = create_literal_df(spark, rows, "a double, b double, y double")
    fitted_df = regression.with_linear_fit(df, "y", ["a", "b"])
    assert_same_rows(
        fitted_df.select("fitted", "r_squared"),
        [(value, r_squared) for value in fitted],
    )
