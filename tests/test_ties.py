"""Tests for read-only queries on synthetic times, positions and counts with ties and boundaries."""

import random

import pytest

from sirenlake import plain_sql, registry
from sirenlake.lake.store import Lake
from sirenlake.plans.cold_start import build_lake
from sirenlake.sources.inputs import InputReader
from tests.compare import DuckDbRunner
from tests.records import at, call, census_row, crime, write_inputs, format_feed_time

READ_ONLY_QUERIES = registry.queries_in("reports") | registry.queries_in("analytics")

MINUTES_PER_DAY = 24 * 60
# The first two names sort differently by code point than by UTF-16 code unit.
NAMES = [
    "\N{POLICE CAR}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "Ash",
    "ash",
    "O'Neil",
    "all",
]
NAMES += [f"N{number}" for number in range(14)]


def make_inputs_with_ties(rng):
    choice = rng.choice

    def random_timestamp():
        if rng.random() < 0.004:
            return choice(["1969-12-31T23:59:59.5", "1970-01-01", "2026-01-02"])
        day = choice([-400, 0, 14, 29, 40])
        return format_feed_time(
            day * MINUTES_PER_DAY + 5 * rng.randrange(400) + choice([0, 0, 0, 1 / 120])
        )

    def random_position():
        grid_latitude = f"{47.6 + rng.randrange(-8, 8) * 0.0005:.4f}"
        outlier_latitude = f"{47.3 + rng.random() / 2:.3f}"
        return {
            "latitude": choice(
                [grid_latitude] * 10
                + [outlier_latitude, "47.0", "48.2", "48.2001", None]
            ),
            "longitude": f"{-122.3 + rng.randrange(-4, 4) * 0.001:.3f}",
        }

    calls = [
        call(
            n,
            received_at=at(rng.randrange(40)),
            datetime=random_timestamp(),
            **random_position(),
        )
        | {
            "type": choice(["a", "A ", "b", None]),
            "address": choice(["12 a st", "", *NAMES[:4]]),
        }
        for n in range(4000)
    ]
    crimes = [
        crime(
            n,
            received_at=at(rng.randrange(40)),
            report_date_time=random_timestamp(),
            **random_position(),
        )
        | {field: choice(NAMES) for field in ("neighborhood", "offense_category")}
        | {
            field: choice(["x", "all", None])
            for field in ("precinct", "sector", "beat")
        }
        | {
            "offense_sub_category": choice(NAMES),
            "shooting_type_group": choice(["Shooting", "-"]),
        }
        | {"report_number": choice([f"R{rng.randrange(200)}", "", "large"])}
        for n in range(2000)
    ]
    return {
        "dispatch_calls": calls,
        "crime_reports": crimes,
        "census_rows": [
            census_row(n, choice(NAMES), acs_year=choice([2023, 2025, 2027]))
            | {"families_in_poverty": choice(["1", "5"]), "families_assessed": "8"}
            for n in range(50)
        ],
        "area_bridge": [
            {"src_area": choice(NAMES), "dst_area": choice(NAMES)} for _ in range(20)
        ],
        "fallback_centroids": [
            {"area": name, "lat": 47.6 + choice([-1, 0, 1]) / 1000, "lon": -122.3}
            for name in NAMES
        ],
    }


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    input_dir = write_inputs(
        tmp_path_factory.mktemp("ties"), **make_inputs_with_ties(random.Random(10))
    )
    lake = Lake.scratch(spark)
    build_lake(lake, InputReader(spark, input_dir))
    return lake, DuckDbRunner(input_dir)


@pytest.mark.parametrize(
    "name", [name for name in READ_ONLY_QUERIES if plain_sql.has_statement(name)]
)
def test_read_only_query_matches_sql(spark, city, name):
    lake, sql_runner = city
    sql_runner.check(name, READ_ONLY_QUERIES[name](spark, lake.root))
