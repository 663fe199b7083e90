"""Silver layer: typed, cleaned records and the data quality rules that validate them."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.feeds import CALLS, CENSUS_METRIC_COLUMNS, CRIME, Feed
from sirenlake.functions.geo import COORDINATE_LIMITS
from sirenlake.functions.numbers import (
    census_number,
    number,
    percentage,
    positive_or_null,
)
from sirenlake.functions.text import (
    is_missing,
    mentions_gunfire,
    normalize_text,
    trimmed,
)
from sirenlake.functions.times import strict_time
from sirenlake.layers.bronze import ARRIVAL_ORDER, CENSUS_KEY
from sirenlake.operators.rules import Rule, first_failure_reason
from sirenlake.settings import (
    CLOCK_SKEW_TOLERANCE,
    DISTRICT_AREA_TYPE,
    UNMAPPABLE_AREAS,
)

FUTURE_REASON = "future"

# Rules are evaluated on cleaned values. The first failing rule is the rejection reason.
_CALL_RULES = (
    Rule("bad_time", "call_datetime IS NULL"),
    Rule(FUTURE_REASON, "call_datetime > _latest_allowed"),
)

# The quoted literals are placeholder values used by the police feed.
_CRIME_RULES = (
    Rule("bad_time", "report_date_time IS NULL"),
    Rule(FUTURE_REASON, "report_date_time > _latest_allowed"),
    Rule(
        "category",
        "offense_category IN ('', '-', 'UNKNOWN', 'NOT_A_CRIME', 'REDACTED', 'OOJ')"
        " OR offense_category LIKE '99%'",
    ),
    Rule(
        "neighborhood",
        "neighborhood IN ('', '-', 'UNKNOWN', 'UNKNOW', 'REDACTED', 'OOJ')"
        " OR neighborhood LIKE '99%'",
    ),
    Rule("not_a_crime", "nibrs_crime_against_category = 'NOT_A_CRIME'"),
    Rule("jurisdiction", "'OOJ' IN (beat, precinct)"),
    Rule(
        "code",
        "nibrs_offense_code = '999' OR offense_sub_category IN ('999', 'UNKNOW', 'UNKNOWN')",
    ),
    Rule("sector", "sector LIKE '99%'"),
    Rule(
        "redacted_place",
        "block_address = '-'"
        " OR 'REDACTED' IN (block_address, census_block_2020, upper(reporting_area))",
    ),
    Rule("redacted_coordinate", "'REDACTED' IN (_latitude_text, _longitude_text)"),
)

RULES = {CALLS: _CALL_RULES, CRIME: _CRIME_RULES}

# Maps each population percentage column to its source census column.
_POPULATION_SHARES = {
    "male_pct": "male",
    "female_pct": "female",
    "white_pct": "white_alone",
    "black_pct": "black_alone",
    "hispanic_pct": "hispanic",
}


def _parse_coordinate(axis: str) -> Column:
    return number(F.col(axis), limit=COORDINATE_LIMITS[axis])


def _call_columns() -> dict[str, Column]:
    call_type = F.col("type")
    return {
        "event_id": F.col("incident_number"),
        "call_datetime": strict_time(F.col("datetime")),
        "event_type": F.when(is_missing(call_type), "UNKNOWN").otherwise(
            normalize_text(call_type)
        ),
        "address": trimmed(F.col("address")),
        "latitude": _parse_coordinate("latitude"),
        "longitude": _parse_coordinate("longitude"),
    }


def _crime_columns() -> dict[str, Column]:
    return {
        "offense_id": F.col("offense_id"),
        "report_number": trimmed(F.col("report_number")),
        "report_date_time": strict_time(F.col("report_date_time")),
        "offense_date": strict_time(F.col("offense_date")),
        "offense_category": normalize_text(F.col("offense_category")),
        "offense_sub_category": normalize_text(F.col("offense_sub_category")),
        "nibrs_offense_code": trimmed(F.col("nibrs_offense_code")),
        "nibrs_offense_code_description": trimmed(
            F.col("nibrs_offense_code_description")
        ),
        "nibrs_crime_against_category": normalize_text(
            F.col("nibrs_crime_against_category")
        ),
        "nibrs_group": normalize_text(F.col("nibrs_group_a_b")),
        "is_shooting": mentions_gunfire(F.col("shooting_type_group")),
        "block_address": normalize_text(F.col("block_address")),
        "latitude": _parse_coordinate("latitude"),
        "longitude": _parse_coordinate("longitude"),
        "precinct": normalize_text(F.col("precinct")),
        "sector": normalize_text(F.col("sector")),
        "beat": normalize_text(F.col("beat")),
        "neighborhood": trimmed(F.col("neighborhood")),
        "census_block_2020": normalize_text(F.col("census_block_2020")),
        "reporting_area": trimmed(F.col("reporting_area")),
        "_latitude_text": normalize_text(F.col("latitude")),
        "_longitude_text": normalize_text(F.col("longitude")),
    }


@cache
def _cleaned_feed_columns(feed: Feed) -> tuple[Column, ...]:
    """Return the feed's cleaned columns and `raw`. Cached, as building them takes many JVM calls."""
    columns = {CALLS: _call_columns, CRIME: _crime_columns}[feed]()
    columns["raw"] = F.struct(*feed.fields)
    return tuple(column.alias(name) for name, column in columns.items())


def check(df: DataFrame, feed: Feed, run_time: datetime) -> DataFrame:
    """Clean and validate records, adding a rejection `reason` that is null for valid records.

    The original feed fields are preserved in the `raw` struct; other columns pass through.
    """
    passthrough_cols = [name for name in df.columns if name not in feed.fields]
    latest_allowed = F.lit(run_time + CLOCK_SKEW_TOLERANCE).alias("_latest_allowed")
    return (
        df.select(*_cleaned_feed_columns(feed), *passthrough_cols, latest_allowed)
        .withColumn("reason", first_failure_reason(RULES[feed]))
        .drop("_latest_allowed", "_latitude_text", "_longitude_text")
    )


def passed(checked_df: DataFrame) -> DataFrame:
    """Return the cleaned records that passed validation."""
    return checked_df.filter(F.isnull("reason")).drop("raw", "reason")


def rejected(checked_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their raw fields and rejection reason."""
    return checked_df.filter(F.isnotnull("reason")).select(
        "raw.*", *ARRIVAL_ORDER, "reason"
    )


@cache
def is_unmappable() -> Column:
    """Return a predicate matching census areas that have no corresponding police area."""
    is_district = normalize_text(F.col("neighborhood_type")) == DISTRICT_AREA_TYPE
    return is_district | F.col("neighborhood_name").isin(*UNMAPPABLE_AREAS)


def population(bronze_df: DataFrame) -> DataFrame:
    """Parse the numeric census columns and derive percentages, excluding unmappable areas."""
    parsed_df = bronze_df.filter(~is_unmappable()).withColumns(
        _census_numeric_columns()
    )
    return parsed_df.select(*CENSUS_KEY, "total_population", *_census_metric_columns())


@cache
def _census_numeric_columns() -> dict[str, Column]:
    return {name: census_number(F.col(name)) for name in CENSUS_METRIC_COLUMNS}


@cache
def _census_metric_columns() -> tuple[Column, ...]:
    col, total = F.col, F.col("total_population")
    return (
        positive_or_null(col("median_age")).alias("median_age"),
        *[
            percentage(col(source), total).alias(name)
            for name, source in _POPULATION_SHARES.items()
        ],
        # The census sheets only provide per capita income; dashboards depend on this column name.
        col("per_capita_income").alias("median_household_income"),
        percentage(col("families_in_poverty"), col("families_assessed")).alias(
            "poverty_pct"
        ),
        col("total_housing_units").alias("total_housing_units"),
    )
