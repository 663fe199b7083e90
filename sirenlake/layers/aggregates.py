"""Gold aggregates: counts by time and category, and rates per census area."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.functions.numbers import rate_per_10k
from sirenlake.layers.dimensions import AREA_METRIC_COLUMNS
from sirenlake.operators.frames import count_by, totals

# Input columns required by `crime_trend_monthly`.
TREND_COLUMNS = ("neighborhood", "offense_category", "report_date_time", "is_shooting")


def crime_counts() -> list[Column]:
    """Return the `crime_count` and `shooting_count` aggregate expressions."""
    return [
        F.count("*").alias("crime_count"),
        F.count_if("is_shooting").alias("shooting_count"),
    ]


def hour_of_week() -> dict[str, Column]:
    """Return a call's `hour` and `day_of_week`. Unlike the fact table, days start at Sunday = 1."""
    return {
        "hour": F.hour("call_datetime"),
        "day_of_week": F.dayofweek("call_datetime"),
    }


def calls_by_hour_day(calls: DataFrame) -> DataFrame:
    """Count calls by hour and day of week."""
    return count_by(
        calls.withColumns(hour_of_week()), *hour_of_week(), name="call_count"
    )


def calls_by_area(call_facts: DataFrame, calls_per_row: Column | int = 1) -> DataFrame:
    """Count calls per census area, excluding calls without an area."""
    total_calls = F.sum(F.lit(calls_per_row)).alias("total_911_calls")
    return call_facts.groupBy("neighborhood_name").agg(total_calls).dropna()


def crime_trend_monthly(
    crimes: DataFrame, counts: list[Column] | None = None
) -> DataFrame:
    """Count crimes and shootings per police neighborhood, category and month.

    Pass `counts` to override `crime_counts` when the input is pre-aggregated.
    """
    year = F.year("report_date_time").alias("year")
    month = F.month("report_date_time").alias("month")
    grouped = crimes.groupBy("neighborhood", "offense_category", year, month)
    return grouped.agg(*(counts or crime_counts()))


def crime_by_category_month(monthly_trend: DataFrame) -> DataFrame:
    """Roll up the monthly crime trend across all neighborhoods."""
    return monthly_trend.groupBy("offense_category", "year", "month").agg(
        *totals("crime_count")
    )


def aggregate_crimes_by_neighborhood(counts: DataFrame) -> DataFrame:
    """Roll up finer-grained crime and shooting counts by police neighborhood."""
    return counts.groupBy("neighborhood").agg(*totals("crime_count", "shooting_count"))


def aggregate_crimes_by_area(
    counts: DataFrame, bridge: DataFrame, *extra_group_columns: str
) -> DataFrame:
    """Aggregate police neighborhood crime counts to census areas through the bridge table.

    Each crime is counted in full in every mapped area; unmapped neighborhoods are excluded.
    Using pre-aggregated counts keeps the many-to-many join small and free of hot keys.
    """
    return (
        counts.join(bridge, F.col("neighborhood") == F.col("src_area"))
        .groupBy(F.col("dst_area").alias("neighborhood_name"), *extra_group_columns)
        .agg(
            F.sum("crime_count").alias("total_crimes"),
            F.sum("shooting_count").alias("shooting_incidents"),
        )
    )


def _join_counts(areas: DataFrame, counts: DataFrame) -> DataFrame:
    measures = [name for name in counts.columns if name != "neighborhood_name"]
    return areas.join(counts, "neighborhood_name", "left").fillna(0, measures)


def _population_rate(count_column: str) -> Column:
    return rate_per_10k(F.col(count_column), F.col("total_population"))


def crime_per_capita(dim_demographics: DataFrame, area_crimes: DataFrame) -> DataFrame:
    """Compute crimes per 10,000 residents for every census area."""
    return _join_counts(dim_demographics, area_crimes).select(
        "neighborhood_name",
        "total_population",
        "total_crimes",
        _population_rate("total_crimes").alias("crime_rate_per_10k"),
    )


def calls_per_capita(dim_demographics: DataFrame, area_calls: DataFrame) -> DataFrame:
    """Compute emergency calls per 10,000 residents for every census area."""
    return _join_counts(dim_demographics, area_calls).select(
        "neighborhood_name",
        "total_population",
        "total_911_calls",
        _population_rate("total_911_calls").alias("calls_rate_per_10k"),
    )


def safety_profile(
    dim_neighborhood: DataFrame, area_crimes: DataFrame, area_calls: DataFrame
) -> DataFrame:
    """Combine each census area's demographics and centroid with its incident counts and rates."""
    return _join_counts(_join_counts(dim_neighborhood, area_crimes), area_calls).select(
        "neighborhood_name",
        *AREA_METRIC_COLUMNS,
        "total_crimes",
        "shooting_incidents",
        "total_911_calls",
        _population_rate("total_crimes").alias("crime_rate_per_10k"),
        _population_rate("total_911_calls").alias("calls_911_rate_per_10k"),
        _population_rate("shooting_incidents").alias("shooting_rate_per_10k"),
        "lat",
        "lon",
    )
