"""Emergency call volume by hour and day of week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.times import WEEKDAY_NAMES, weekday_name
from sirenlake.plans.views import open_tables


def heatmap_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot call counts to one row per hour and one column per weekday."""
    weekday_counts = [
        F.expr(f"sum(IF(day_of_week = {day_of_week}, call_count, 0))").alias(
            name.lower()
        )
        for day_of_week, name in enumerate(WEEKDAY_NAMES, start=1)
    ]
    return (
        open_tables(spark, data_dir)
        .calls_by_hour_day.groupBy("hour")
        .agg(*weekday_counts)
    )


def heatmap_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest hour of the week, breaking ties by earliest hour, then weekday."""
    counts = open_tables(spark, data_dir).calls_by_hour_day
    peak = counts.orderBy(F.desc("call_count"), "hour", "day_of_week").limit(1)
    day_name = weekday_name(F.col("day_of_week")).alias("day_name")
    return peak.select("hour", "day_of_week", day_name, "call_count")
