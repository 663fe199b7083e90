"""Summary KPIs and the most recent records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.times import Period
from sirenlake.operators.frames import global_aggregate, union_by_name, totals
from sirenlake.operators.materialize import materialize
from sirenlake.operators.ranking import top, top_per_group
from sirenlake.plans.views import Tables, open_tables
from sirenlake.reports.areas import filter_active_areas
from sirenlake.session import run_together

RECENT_RECORDS = 100

_KPI_COLUMNS = ("total_crimes", "total_calls", "shootings")
_PERIOD_FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}

_CRIME_DETAIL_COLUMNS = (
    "offense_id",
    "report_date_time",
    "offense_category",
    "neighborhood",
)
_CALL_DETAIL_COLUMNS = (
    "event_id",
    "call_datetime",
    "event_type",
    "address",
    "neighborhood_name",
)


def _aggregate_kpis(
    spark: SparkSession, tables: Tables, period: Period, **groups: Column
) -> DataFrame:
    """Count crimes, calls and shootings per group for the period."""
    crimes, calls = run_together(
        spark,
        lambda: tables.crime_counts(period, **groups),
        lambda: tables.call_counts(period, **groups),
    )
    rename_map = dict(
        zip(("crime_count", "calls", "shooting_count"), _KPI_COLUMNS, strict=True)
    )
    return (
        union_by_name([crimes, calls])
        .withColumnsRenamed(rename_map)
        .groupBy(*groups)
        .agg(*totals(*_KPI_COLUMNS))
    )


def _count_active_areas(tables: Tables) -> Column:
    return global_aggregate(
        filter_active_areas(tables.safety_profile), F.count("*")
    ).alias("areas_covered")


def period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crime, call and shooting counts by day, month and year, plus all-time totals."""
    tables = open_tables(spark, data_dir)
    daily_query = _aggregate_kpis(spark, tables, Period(), day=F.to_date("time"))
    daily_kpis, area_count = run_together(
        spark, lambda: materialize(daily_query), lambda: _count_active_areas(tables)
    )
    period_labels = [
        F.struct(
            F.lit(grain).alias("period_kind"),
            F.date_format("day", pattern).alias("period"),
        )
        for grain, pattern in _PERIOD_FORMATS.items()
    ]
    period_totals = (
        daily_kpis.select(F.inline(F.array(*period_labels)), *_KPI_COLUMNS)
        .groupBy("period_kind", "period")
        .agg(*totals(*_KPI_COLUMNS))
    )
    all_time_totals = daily_kpis.agg(
        F.lit("all").alias("period_kind"),
        F.lit("all").alias("period"),
        *totals(*_KPI_COLUMNS)
    )
    return union_by_name([period_totals, all_time_totals]).select("*", area_count)


def period_summary(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Return the KPIs for the given period as a single row."""
    tables = open_tables(spark, data_dir)
    return _aggregate_kpis(spark, tables, period).select(
        "*", _count_active_areas(tables)
    )


def period_records(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    count: int = RECENT_RECORDS,
) -> DataFrame:
    """Return the latest crimes and the latest calls in the given period, with a common schema.

    `is_shooting` is populated only for crimes, and `address` only for calls.
    """
    tables = open_tables(spark, data_dir)
    common_columns = ("record_key", "time", "kind", "area", "is_shooting", "address")
    crimes = tables.crimes_in(period, *_CRIME_DETAIL_COLUMNS, "is_shooting")
    calls = tables.calls_in(period).selectExpr(
        "event_id",
        "call_datetime",
        "event_type",
        "neighborhood_name",
        "NULL",
        "address",
    )
    records_by_feed = {"crime": crimes.selectExpr("*", "NULL"), "calls": calls}
    order_by = [F.desc("time"), F.desc("record_key")]
    return union_by_name(
        top(records.toDF(*common_columns), order_by, count).select(
            F.lit(feed).alias("feed"), "position", *common_columns
        )
        for feed, records in records_by_feed.items()
    )


def recent_crimes(
    spark: SparkSession, data_dir: str, count: int = RECENT_RECORDS
) -> DataFrame:
    """Return the latest crimes in each year."""
    crimes = open_tables(spark, data_dir).fact_crime
    order_by = [F.desc("report_date_time"), F.desc("offense_id")]
    latest_crimes = top_per_group(crimes, ["year"], order_by, count)
    return latest_crimes.select(
        "year", "position", *_CRIME_DETAIL_COLUMNS, "is_shooting"
    )


def recent_calls(
    spark: SparkSession, data_dir: str, count: int = RECENT_RECORDS
) -> DataFrame:
    """Return the latest emergency calls in each month, with their area."""
    calls = open_tables(spark, data_dir).fact_calls
    order_by = [F.desc("call_datetime"), F.desc("event_id")]
    latest_calls = top_per_group(calls, ["year", "month"], order_by, count)
    return latest_calls.select("year", "month", "position", *_CALL_DETAIL_COLUMNS)
