"""Police and dispatcher workload metrics by unit, area and incident type."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.layers.aggregates import crime_counts
from sirenlake.operators.frames import count_by, totals
from sirenlake.operators.materialize import materialize_with_metrics
from sirenlake.operators.ranking import top_per_group
from sirenlake.plans.views import open_tables

TOP_CALL_TYPES = 5

# Equal-length shifts, starting at midnight.
SHIFTS = ("night", "day", "evening")

_POLICE_UNIT_COLUMNS = ("precinct", "sector", "beat")
_DELAY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_DELAY_ACCURACY = 2_000
_MICROS_PER_HOUR = 3_600_000_000


def beat_workload_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up offenses, shootings and reports per shift by beat, sector, precinct and city."""
    shift = F.get(
        F.lit(list(SHIFTS)), (F.hour("report_date_time") * len(SHIFTS) / 24).cast("int")
    )
    report = F.nullif("report_number", F.lit("")).alias("report")
    per_report = (
        open_tables(spark, data_dir)
        .silver_crime.groupBy(shift.alias("shift"), *_POLICE_UNIT_COLUMNS, report)
        .agg(*crime_counts())
    )
    grouping_sets = [
        ["shift", *_POLICE_UNIT_COLUMNS[:depth]]
        for depth in range(len(_POLICE_UNIT_COLUMNS) + 1)
    ]
    unit_totals = per_report.groupingSets(
        grouping_sets, "shift", *_POLICE_UNIT_COLUMNS
    ).agg(
        *totals("crime_count", "shooting_count"),
        F.count_distinct("report").alias("report_count"),
    )

    # Cleaned unit names are never null, so a null here means "rolled up".
    levels_finest_first = [
        F.when(F.isnotnull(unit), unit) for unit in reversed(_POLICE_UNIT_COLUMNS)
    ]
    level = F.coalesce(*levels_finest_first, F.lit("city"))
    parent_keys = [
        F.when(F.isnotnull(child), F.col(parent))
        for parent, child in zip(_POLICE_UNIT_COLUMNS, _POLICE_UNIT_COLUMNS[1:])
    ]
    parent_crimes = F.sum("crime_count").over(
        Window.partitionBy("shift", level, *parent_keys)
    )
    return unit_totals.select(
        level.alias("level"),
        *_POLICE_UNIT_COLUMNS,
        "shift",
        "crime_count",
        "shooting_count",
        "report_count",
        (F.col("crime_count") / parent_crimes).alias("share_of_parent"),
    ).fillna("ALL", list(_POLICE_UNIT_COLUMNS))


def top_call_types_per_area(
    spark: SparkSession, data_dir: str, top_n: int = TOP_CALL_TYPES
) -> DataFrame:
    """Return each area's top call types, their local share and its ratio to the citywide share."""
    calls_with_area = open_tables(spark, data_dir).fact_calls.filter(
        F.isnotnull("neighborhood_name")
    )
    counts, city_metrics = materialize_with_metrics(
        count_by(calls_with_area, "neighborhood_name", "event_type", name="call_count"),
        calls=F.sum("call_count"),
    )
    per_area = counts.groupBy("neighborhood_name").agg(
        F.sum("call_count").alias("area_calls")
    )
    per_type = counts.groupBy("event_type").agg(F.sum("call_count").alias("type_calls"))
    share = F.col("call_count") / F.col("area_calls")
    city_share = F.col("type_calls") / F.lit(city_metrics["calls"])
    return (
        top_per_group(
            counts, ["neighborhood_name"], [F.desc("call_count"), "event_type"], top_n
        )
        .join(per_area, "neighborhood_name")
        .join(per_type, "event_type")
        .select(
            "neighborhood_name",
            "position",
            "event_type",
            "call_count",
            share.alias("share"),
            (share / city_share).alias("city_ratio"),
        )
    )


def offense_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of offense categories in the same report.

    Reports are counted per category set, and pairs are generated once per distinct set. Set size
    is bounded by the number of categories, regardless of how many offenses a report has.
    """
    crimes = open_tables(spark, data_dir).silver_crime.filter(
        F.col("report_number") != ""
    )
    per_report = crimes.groupBy("report_number").agg(
        F.sort_array(F.collect_set("offense_category")).alias("categories")
    )
    category_sets, metrics = materialize_with_metrics(
        count_by(per_report, "categories", name="reports"), reports=F.sum("reports")
    )
    exploded_sets = category_sets.select(
        "*", F.posexplode("categories").alias("place", "category_a")
    )
    category_counts = exploded_sets.groupBy("category_a").agg(
        F.sum("reports").alias("reports_a")
    )
    remaining_categories = F.slice(
        "categories", F.col("place") + 2, F.size("categories")
    )
    expected = (
        F.col("reports_a").cast("double")
        * F.col("reports_b")
        / F.lit(metrics["reports"])
    )
    return (
        exploded_sets.withColumn("category_b", F.explode(remaining_categories))
        .groupBy("category_a", "category_b")
        .agg(F.sum("reports").alias("reports_both"))
        .join(category_counts, "category_a")
        .join(category_counts.toDF("category_b", "reports_b"), "category_b")
        .select("category_a", "category_b", "reports_both", "reports_a", "reports_b")
        .withColumn("lift", F.col("reports_both") / expected)
    )


def approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the offense-to-report delay in hours, per category and precinct."""
    crimes = open_tables(spark, data_dir).silver_crime.filter(
        "offense_date <= report_date_time"
    )
    quantiles = F.percentile_approx(
        _delay_hours(), [*_DELAY_QUANTILES.values()], _DELAY_ACCURACY
    )
    return crimes.groupBy("offense_category", "precinct").agg(
        F.count("*").alias("crime_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(_DELAY_QUANTILES)],
    )


def _delay_hours() -> Column:
    return (
        F.unix_micros("report_date_time") - F.unix_micros("offense_date")
    ) / _MICROS_PER_HOUR
