"""Bronze layer: one raw record per incident, and one per census area and year."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.feeds import Feed
from sirenlake.functions.geo import COORDINATE_LIMITS
from sirenlake.functions.numbers import head_count, number
from sirenlake.functions.text import is_missing, trimmed
from sirenlake.functions.times import lenient_time
from sirenlake.operators.ranking import first_per_key
from sirenlake.operators.rules import Rule, first_failure_reason

ARRIVAL_ORDER = ("ingested_at", "delivery_id")

OK = "ok"
CORRUPT = "corrupt"
MISSING_FIELD = "missing_field"
UNREADABLE_TIME = "unreadable_time"
FAILURE_STATUSES = (CORRUPT, MISSING_FIELD, UNREADABLE_TIME)

CENSUS_KEY = ("neighborhood_name", "acs_year")

_CENSUS_RULES = (
    Rule("blank_name", "neighborhood_name = ''"),
    Rule("bad_population", "total_population IS NULL"),
)

_NON_FINITE_PATTERN = (
    r"(?i)^\p{IsWhite_Space}*[+-]?(?:nan|inf|infinity)\p{IsWhite_Space}*\z"
)


def landing_status(key: Column, time_text: Column) -> Column:
    """Return a record's validation status: 'missing_field', 'unreadable_time' or 'ok'."""
    return (
        F.when(is_missing(key) | is_missing(time_text), MISSING_FIELD)
        .when(lenient_time(time_text).isNull(), UNREADABLE_TIME)
        .otherwise(OK)
    )


@cache
def _is_valid_record(feed: Feed) -> Column:
    return (F.col(feed.key) != "") & lenient_time(F.col(feed.time_field)).isNotNull()


def usable(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Filter to valid deliveries and rename `received_at` to `ingested_at`."""
    return deliveries.filter(_is_valid_record(feed)).withColumnRenamed(
        "received_at", "ingested_at"
    )


def deduplicate_deliveries(valid_deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Keep the first delivery per key in arrival order and add the key's `last_seen_at`.

    Both use partial aggregation, so even a heavily duplicated record is shuffled once per task.
    """
    record = F.struct(*[name for name in valid_deliveries.columns if name != feed.key])
    first_record = F.min_by(record, F.struct(*ARRIVAL_ORDER))
    return (
        valid_deliveries.groupBy(feed.key)
        .agg(first_record.alias("first"), F.max("ingested_at").alias("last_seen_at"))
        .select(feed.key, "first.*", "last_seen_at")
    )


def compute_batch_quality(
    records: DataFrame, batch_columns: Sequence[str]
) -> DataFrame:
    """Compute data quality metrics per batch, counting each reject under its first failed check.

    Checks run in order: corrupt record, missing field, duplicate within the batch, unparseable
    timestamp. Out-of-range coordinates only produce warnings. `records` must include `record_key`,
    `delivery_id`, `status` and both coordinates.
    """
    has_required_fields = F.col("status").isin(OK, UNREADABLE_TIME)
    per_key_df = records.groupBy(
        *batch_columns, F.when(has_required_fields, F.col("record_key")).alias("key")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("status") == CORRUPT).alias("corrupt"),
        F.min_by(F.col("status") == OK, "delivery_id").alias("passes"),
        F.min_by(range_warnings(), "delivery_id").alias("warnings"),
    )
    return per_key_df.groupBy(*batch_columns).agg(
        F.expr("sum(rows) AS total"),
        F.expr("sum(corrupt) AS corrupt"),
        F.expr("sum(IF(key IS NULL, rows - corrupt, 0)) AS missing"),
        F.expr("sum(IF(key IS NULL, 0, rows - 1)) AS duplicates"),
        F.expr("count_if(key IS NOT NULL AND NOT passes) AS unreadable_time"),
        F.expr("count_if(passes) AS passed"),
        F.expr("sum(IF(passes, warnings, 0)) AS range_warnings"),
    )


def range_warnings() -> Column:
    """Count how many of a record's two coordinates are out of range or non-finite."""
    return sum(_is_out_of_range(axis).cast("int") for axis in COORDINATE_LIMITS)


def _is_out_of_range(axis: str) -> Column:
    raw_value = F.col(axis)
    exceeds_limit = F.abs(number(raw_value)) > COORDINATE_LIMITS[axis]
    return F.coalesce(exceeds_limit, raw_value.rlike(_NON_FINITE_PATTERN), F.lit(False))


@cache
def _cleaned_census_columns() -> dict[str, Column]:
    return {
        "neighborhood_name": trimmed(F.col("neighborhood_name")),
        "total_population": head_count(F.col("total_population")),
    }


def validate_census(census_df: DataFrame) -> DataFrame:
    """Trim the name, parse the population, and add a rejection `reason` (null for valid rows)."""
    cleaned_df = census_df.withColumns(_cleaned_census_columns())
    return cleaned_df.withColumn("reason", first_failure_reason(_CENSUS_RULES))


def population(census_df: DataFrame) -> DataFrame:
    """Return the first record per area and year that has a name and a positive population."""
    valid_df = validate_census(census_df).filter(F.col("reason").isNull())
    return first_per_key(valid_df, CENSUS_KEY, ["row_id"]).drop("reason")
