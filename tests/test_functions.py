"""Test column functions on edge cases. The malformed strings are synthetic."""

import hashlib
import random
import sys
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sirenlake.functions import numbers, text, times
from sirenlake.operators.frames import create_literal_df
from tests.compare import collect_rows


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function and maps each input to its result."""

    def evaluate(column_fn, inputs, data_type="string"):
        df = create_literal_df(
            spark, [(value,) for value in inputs], f"value {data_type}"
        )
        return dict(
            collect_rows(df.select("value", column_fn(F.col("value")).alias("result")))
        )

    return evaluate


def utc(*fields):
    return datetime(*fields, tzinfo=UTC)


def test_strict_time_parses_supported_formats(apply):
    expected = {
        "2024-01-05T03:04:05.123": utc(2024, 1, 5, 3, 4, 5, 123_000),
        "2024-01-05T03:04:05.5": utc(2024, 1, 5, 3, 4, 5, 500_000),
        "2024-1-5T3:4:5": utc(2024, 1, 5, 3, 4, 5),
        "2024-02-29": utc(2024, 2, 29),
        "0001-01-01": utc(1, 1, 1),
    }
    assert apply(times.strict_time, expected) == expected


def test_strict_time_returns_null_for_invalid_input(apply):
    out_of_range = [
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024-1-5T24:00:00",
        "2024-1-5T1:1:60",
    ]
    extra_chars = [
        "2024-01-05T03:04:05Z",
        "2024-01-05T03:04:05+02:00",
        " 2024-01-05",
        "2024-01-05\n",
    ]
    malformed = [
        "2024",
        "2024-01-05 03:04:05",
        "2024-01-05T03:04",
        "2024-01-05T03:04:05.",
    ]
    others = ["2024-01-05T03:04:05.1234567", "abc", "", None]
    results = apply(times.strict_time, out_of_range + extra_chars + malformed + others)
    assert set(results.values()) == {None}


def test_lenient_time_strips_whitespace_and_ignores_zone_offsets(apply):
    timestamp = utc(2024, 1, 5, 3, 4, 5)
    expected = {
        "2024-01-05T03:04:05ZZ": timestamp,
        "2024-01-05T03:04:05+02:00": timestamp,
        "2024-01-05T03:04:05-any\nthing": timestamp,
        "\N{NO-BREAK SPACE}2024-01-05T03:04:05Z\t": timestamp,
        "2024-01-05T03:04:05 Z": None,
        "2024-01-05T03:04:05.000+02:00": None,
        "2024-1-5T3:4:5+02:00": None,
    }
    assert apply(times.lenient_time, expected) == expected


def test_number_parses_only_decimal_strings(apply):
    expected = {
        "1e3": 1000.0,
        ".5": 0.5,
        "5.": 5.0,
        "+3": 3.0,
        "\N{EM SPACE}-12\n": -12.0,
    }
    invalid = [
        "1.0d",
        "1f",
        "0x1p3",
        "1,2",
        "NaN",
        "Infinity",
        "-",
        ".",
        "1e",
        "1 2",
        "",
        None,
    ]
    assert apply(numbers.number, [*expected, *invalid]) == expected | dict.fromkeys(
        invalid
    )


def test_number_limit_is_inclusive(apply):
    expected = {"90": 90.0, "-90": -90.0, "90.1": None, "1e999": None}
    assert apply(lambda value: numbers.number(value, limit=90), expected) == expected


def test_parses_census_numbers_and_population_counts(apply):
    estimates = {"1,234": 1234.0, "250,000+": 250_000.0} | dict.fromkeys(
        ["N", "(X)", "-", "**"]
    )
    assert apply(numbers.census_number, estimates) == estimates
    counts = {
        "1,234.9": 1234,
        "1": 1,
        "0.6": None,
        "-5": None,
        "900+": None,
        str(2**63): None,
    }
    assert apply(numbers.head_count, counts) == counts


def test_rates_round_half_to_even(apply):
    rates = apply(
        lambda population: numbers.rate_per_10k(F.lit(1), population),
        [80_000, 0],
        "bigint",
    )
    assert rates == {80_000: 0.12, 0: None}


def test_percentages_are_rounded_before_range_check(apply):
    expected = {100_004: 100.0, 100_010: None, -4: 0.0, -10: None}
    assert (
        apply(lambda part: numbers.percentage(part, F.lit(100_000)), expected, "int")
        == expected
    )


def test_trimmed_matches_python_strip_on_random_text(apply):
    spaces = "".join(
        c for c in map(chr, range(sys.maxunicode)) if c.isspace() and c > "\x1f"
    )
    spaces += "\t\n\v\f\r"
    alphabet = (
        spaces
        + "a!~\x00\x1c\x7f\N{ZERO WIDTH SPACE}\N{LATIN SMALL LETTER A WITH GRAVE}" * 3
    )
    rng = random.Random(1)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3000)]
    expected = {value: value.strip(spaces) for value in texts} | {None: ""}
    assert apply(text.trimmed, expected) == expected


def test_mentions_gunfire_matches_only_gunfire_phrases(apply):
    matches = ["Shots  Fired", "shot\tfired", "Non-Fatal SHOOTING"]
    non_matches = ["Shots", "Shotsfired", "-", "", None]
    expected = dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False)
    assert apply(text.mentions_gunfire, expected) == expected


def test_street_block(apply):
    expected = {
        "1234 Name St": "12XX BLOCK OF NAME ST",
        "12 Name St": "XX BLOCK OF NAME ST",
        "7 Name St": "7 NAME ST",
        "12th Ave / 300 Way": "12TH AVE / 300 WAY",
    }
    assert apply(text.street_block, expected) == expected


def test_surrogate_key_is_truncated_md5(apply):
    name = "C\N{LATIN CAPITAL LETTER O WITH CIRCUMFLEX}TE"
    key = hashlib.md5(f"{name}|{name}".encode()).hexdigest()[:16]
    assert apply(lambda _: text.surrogate_key("value", "value"), [name]) == {name: key}


def test_calendar_fields(apply):
    sunday = utc(2024, 1, 7, 9, 30)
    assert apply(times.hour_key, [sunday], "timestamp") == {sunday: 2024010709}
    names = apply(lambda ts: times.weekday_name(F.dayofweek(ts)), [sunday], "timestamp")
    assert names == {sunday: "Sunday"}


def test_time_bucket_rounds_down_before_and_after_epoch(apply):
    expected = {
        utc(1969, 12, 31, 23, 59): -1,
        utc(1970, 1, 1): 0,
        utc(1970, 1, 1, 1): 1,
    }
    buckets = apply(
        lambda ts: times.time_bucket(ts, timedelta(hours=1)), expected, "timestamp"
    )
    assert buckets == expected


@pytest.mark.parametrize(
    "period",
    [
        times.Period.of_day(date(2024, 12, 31)),
        times.Period.of_month(2024, 12),
        times.Period.of_year(2024),
    ],
)
def test_period_includes_start_and_excludes_end(apply, period):
    epsilon = timedelta(microseconds=1)
    end = utc(2025, 1, 1)
    expected = {
        period.start - epsilon: False,
        period.start: True,
        end - epsilon: True,
        end: False,
    }
    assert apply(lambda _: period.holds("value"), expected, "timestamp") == expected
