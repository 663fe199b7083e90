"""Tests for generic operators against brute-force results, on small- and large-input code paths."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from sirenlake.operators import lookup, materialize
from sirenlake.operators.components import connected_components
from sirenlake.operators.frames import create_literal_df, totals
from sirenlake.operators.nearest import with_nearest
from sirenlake.operators.proximity import SearchRange, join_events_in_range
from sirenlake.operators.ranking import with_global_position
from sirenlake.operators.rules import DuplicateKeyError, count_and_check_unique
from sirenlake.operators.running import previous_max, running_total
from sirenlake.operators.spacing import filter_by_min_gap
from tests.compare import assert_same_rows, collect_rows
from tests.records import at

POINT_SCHEMA = "id int, latitude double, longitude double"
CENTER_SCHEMA = "center string, lat double, lon double"


@pytest.mark.parametrize("max_broadcast_centers", [1000, 5])
def test_nearest_center_matches_brute_force(spark, max_broadcast_centers):
    rng = random.Random(2)
    centers = [
        (f"c{n}", rng.randrange(64) / 64, rng.randrange(64) / 64) for n in range(300)
    ]
    centers += [
        ("twin", *centers[0][1:]),
        ("Twin", *centers[0][1:]),
        ("outpost", 30.0, -40.0),
    ]
    valid_points = [
        (rng.randrange(-64, 192) / 128, rng.randrange(128) / 128) for _ in range(2000)
    ]
    valid_points += [centers[0][1:], (-90.0, 180.0), (29.0, -39.0)]
    invalid_points = [
        (None, 0.5),
        (0.5, None),
        (float("nan"), 0.5),
        (0.5, float("-inf")),
    ]

    def find_nearest(y, x):
        return min(
            ((y - lat) ** 2 + (x - lon) ** 2, name) for name, lat, lon in centers
        )[1]

    points_df = create_literal_df(
        spark,
        [(n, *point) for n, point in enumerate(valid_points + invalid_points)],
        POINT_SCHEMA,
    )
    centers_df = create_literal_df(
        spark, [*centers, ("a nowhere", None, None)], CENTER_SCHEMA
    )
    result_df = with_nearest(points_df, centers_df, "area", max_broadcast_centers)
    expected = [find_nearest(*point) for point in valid_points] + [None] * len(
        invalid_points
    )
    assert collect_rows(result_df, "id", "area") == list(enumerate(expected))


@pytest.mark.parametrize(
    ("centers", "expected"), [([], None), ([("only", 5.0, 5.0)], "only")]
)
def test_nearest_handles_zero_or_one_center(spark, centers, expected):
    points_df = create_literal_df(spark, [(1, 5.0, 5.0), (2, 0.0, 0.0)], POINT_SCHEMA)
    result_df = with_nearest(
        points_df, create_literal_df(spark, centers, CENTER_SCHEMA), "area"
    )
    assert collect_rows(result_df, "area") == [(expected,)] * 2


@pytest.fixture
def tiny_arrow_batches(spark):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 16)
    yield
    spark.conf.unset(config_key)


@pytest.mark.usefixtures("tiny_arrow_batches")
def test_connected_components_merge_across_arrow_batches(spark):
    chain = [(n, n + 1) for n in range(1500)]
    star = [(2000, n) for n in range(2001, 2400)]
    edges = [*chain, *star, (3000, 3000), (3001, 3002), (3002, 3001)]
    random.Random(3).shuffle(edges)

    members = {}
    components_df = connected_components(
        create_literal_df(spark, edges, "src bigint, dst bigint")
    )
    for node, component in collect_rows(components_df, "node", "component"):
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == [
        [*range(1501)],
        [*range(2000, 2400)],
        [3000],
        [3001, 3002],
    ]


def summed(events, group):
    return events.groupBy(*group).agg(*totals("weight"))


@pytest.mark.parametrize(
    ("crowd", "strictly_earlier"), [(10_000, False), (8, False), (8, True)]
)
def test_range_join_counts_each_matching_event_once(spark, crowd, strictly_earlier):
    rng = random.Random(4)
    search_range = SearchRange(
        squared_degrees=25 / 1024**2, look_back=timedelta(minutes=10)
    )

    def make_random_point():
        coordinates = rng.randrange(-12, 12) / 1024, rng.randrange(-12, 12) / 1024
        return (*coordinates, at(rng.randrange(40)), rng.choice("ab"))

    points = [make_random_point() for _ in range(900)] + [(0.0, 0.0, at(20), "a")] * 100
    events = [(*point, rng.randrange(1000)) for point in points]
    expected = Counter()
    for point_id, (lat, lon, time, kind) in enumerate(points):
        for event_lat, event_lon, event_time, event_kind, weight in events:
            in_radius = (lat - event_lat) ** 2 + (
                lon - event_lon
            ) ** 2 <= search_range.squared_degrees
            in_window = time - search_range.look_back <= event_time <= time and not (
                strictly_earlier and event_time == time
            )
            if in_radius and in_window and kind == event_kind:
                expected[point_id] += weight

    base_schema = "latitude double, longitude double, time timestamp, kind string"
    joined_df = join_events_in_range(
        create_literal_df(
            spark,
            [(n, *point) for n, point in enumerate(points)],
            f"id int, {base_schema}",
        ),
        create_literal_df(
            spark,
            [*events, (None, 0.0, at(20), "a", 1)],
            f"{base_schema}, weight bigint",
        ),
        search_range,
        summed,
        same=["kind"],
        strictly_earlier=strictly_earlier,
        crowd=crowd,
    )
    assert_same_rows(summed(joined_df, ["id"]), expected.items())


def test_range_join_avoids_row_explosion_at_dense_location(spark):
    num_points = 20_000
    points_df = spark.range(num_points).selectExpr(
        "id",
        "47.6D AS latitude",
        "-122.3D AS longitude",
        "timestamp_millis(id) AS time",
    )
    events_df = points_df.drop("id").withColumn("weight", F.lit(1))
    joined_df = join_events_in_range(
        points_df, events_df, SearchRange(1e-6, timedelta(hours=1)), summed
    )
    row_count, pair_count = joined_df.agg(F.count("*"), F.sum("weight")).first()
    assert pair_count == num_points * (num_points + 1) // 2
    assert row_count < 100 * num_points


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("max_walked_group", [10_000, 30])
def test_min_gap_filter_matches_sequential_scan(spark, max_walked_group):
    rng = random.Random(5)
    minutes_by_group = {
        "dense": rng.sample(range(3000), 1500),
        "bursts": [start + n for start in (0, 60, 500, 559) for n in range(10)],
        "brief": list(range(50)),
        "sparse": [0, 59, 60, 500],
    }
    expected = []
    for group, minutes in minutes_by_group.items():
        retained = []
        for minute in sorted(minutes):
            if not retained or minute >= retained[-1] + 60:
                retained.append(minute)
        expected += [
            (group, minute, position)
            for position, minute in enumerate(retained, start=1)
        ]

    rows = [
        (group, at(minute), minute)
        for group, minutes in minutes_by_group.items()
        for minute in minutes
    ]
    df = create_literal_df(spark, rows, "name string, time timestamp, minute int")
    filtered_df = filter_by_min_gap(
        df, ["name"], "time", timedelta(hours=1), max_walked_group
    )
    assert collect_rows(filtered_df, "name", "minute", "position") == sorted(expected)


@pytest.fixture
def many_partitions(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)


@pytest.mark.usefixtures("many_partitions")
def test_running_aggregates_accumulate_across_range_partitions(spark):
    values = random.Random(6).choices(range(-50, 50), k=200)
    rows = [(group, step, value) for group in "ab" for step, value in enumerate(values)]
    df = create_literal_df(spark, rows, "name string, step int, value int")
    window_kwargs = {"group": ["name"], "order": ["step"]}

    totals_df = running_total(df, F.col("value"), name="result", **window_kwargs)
    maxima_df = previous_max(df, F.col("value"), name="result", **window_kwargs)
    assert [row[-1] for row in collect_rows(totals_df)] == list(accumulate(values)) * 2
    assert [row[-1] for row in collect_rows(maxima_df)] == [
        None,
        *accumulate(values[:-1], max),
    ] * 2


@pytest.mark.usefixtures("many_partitions")
def test_global_positions_are_contiguous_across_range_partitions(spark):
    numbered_rows = collect_rows(
        with_global_position(spark.range(1000), [F.desc("id")])
    )
    assert numbered_rows == [(n, 1000 - n) for n in range(1000)]


@pytest.mark.parametrize("broadcast_limit", [materialize.BROADCAST_LIMIT_BYTES, 0])
def test_lookup_join_handles_skewed_key(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(materialize, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 50)
    skewed_df = spark.range(900).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    lookup_table = lookup.Lookup.of(
        spark.range(500).selectExpr("id AS key", "2 * id AS double")
    )
    input_rows = [(row_id if row_id % 3 else 0, row_id) for row_id in range(900)]
    expected = [
        (key, row_id, 2 * key if key < 500 else None) for key, row_id in input_rows
    ]
    assert collect_rows(lookup_table.join(skewed_df, "left")) == sorted(expected)


def test_uniqueness_check_raises_on_duplicate_key(spark):
    df = create_literal_df(spark, [(1, "a"), (1, "b")], "id int, name string")
    assert count_and_check_unique(df, ["id", "name"], "pairs") == 2
    with pytest.raises(DuplicateKeyError, match="pairs has 1 keys"):
        count_and_check_unique(df, ["id"], "pairs")
