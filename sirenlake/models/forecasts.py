"""Exponentially weighted forecasts, returned alongside actuals for comparison.

Weights are decimals, so their sums are exact and do not depend on how rows are partitioned.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.geo import CELL_COLUMNS, grid_cell, on_map
from sirenlake.operators.frames import count_by
from sirenlake.operators.materialize import materialize_with_metrics
from sirenlake.operators.ranking import top
from sirenlake.plans.views import open_tables

CALL_FORECAST_START = date(2025, 12, 4)
CALL_FORECAST_DAYS = 28

HOTSPOT_FORECAST_START = date(2025, 10, 1)
HOTSPOT_FORECAST_DAYS = 92
HOTSPOT_CELLS = 100
HOTSPOT_CELLS_PER_DEGREE = 200

# Citywide volume is seasonal, while its distribution across locations and weekdays is stable.
_VOLUME_HALF_LIFE_WEEKS = 2
_PATTERN_HALF_LIFE_WEEKS = 52


def _days_before(start: date, day: Column) -> Column:
    """Return the age in days: 0 for the day before `start`, negative from `start` onward."""
    return F.datediff(F.lit(start), day) - 1


def _decayed_sum(
    count_col: str, half_life_weeks: int, condition: Column | bool = True
) -> Column:
    """Sum `count_col` over historical rows matching `condition`, with weekly exponential decay."""
    age = F.col("age")
    weight = F.pow(0.5, F.floor(age / 7) / half_life_weeks).cast("decimal(13,12)")
    return F.zeroifnull(
        F.sum(F.when((age >= 0) & condition, weight * F.col(count_col))).cast("double")
    )


def _total_decay_weight(oldest_age: int | None, half_life_weeks: int) -> float:
    """Return the total weight of the history, equal to `_decayed_sum` for a count of 1 per day."""
    weeks, extra_days = divmod(max(oldest_age or 0, 0) + 1, 7)
    decay = 0.5 ** (1 / half_life_weeks)
    return 7 * (1 - decay**weeks) / (1 - decay) + extra_days * decay**weeks


def forecast_calls(
    call_facts: DataFrame,
    start: date = CALL_FORECAST_START,
    days: int = CALL_FORECAST_DAYS,
) -> DataFrame:
    """Forecast daily calls per area from `start` onward, using only earlier calls.

    The forecast is the city's recent weekly volume, times the area's long-run share of the city,
    times the weekday's long-run share of the week. Pooling volume and weekday shares citywide keeps
    the forecast stable even for low-volume areas.
    """
    calls_with_area = call_facts.filter(F.isnotnull("neighborhood_name"))
    day = F.to_date("call_datetime").alias("day")
    weekday_aggs = {
        str(n): _decayed_sum(
            "actual_calls", _PATTERN_HALF_LIFE_WEEKS, F.weekday("day") == n
        )
        for n in range(7)
    }
    daily_counts, metrics = materialize_with_metrics(
        count_by(
            calls_with_area, "neighborhood_name", day, name="actual_calls"
        ).withColumn("age", _days_before(start, F.col("day"))),
        oldest_age=F.max("age"),
        recent=_decayed_sum("actual_calls", _VOLUME_HALF_LIFE_WEEKS),
        **weekday_aggs,
    )
    weekly_volume = (
        7
        * metrics["recent"]
        / _total_decay_weight(metrics["oldest_age"], _VOLUME_HALF_LIFE_WEEKS)
    )
    weekday_totals = [metrics[name] for name in weekday_aggs]
    long_run_total = sum(weekday_totals) or 1.0
    area_share = F.col("area_calls") / long_run_total
    weekday_share = F.get(F.lit(weekday_totals), F.weekday("day")) / long_run_total

    horizon = F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1)))
    return (
        daily_counts.filter("age >= 0")
        .groupBy("neighborhood_name")
        .agg(_decayed_sum("actual_calls", _PATTERN_HALF_LIFE_WEEKS).alias("area_calls"))
        .withColumn("day", F.explode(horizon))
        .join(daily_counts.filter("age < 0"), ["neighborhood_name", "day"], "left")
        .select(
            "neighborhood_name",
            "day",
            (weekly_volume * area_share * weekday_share).alias("predicted_calls"),
            F.zeroifnull("actual_calls").alias("actual_calls"),
        )
    )


def forecast_hotspots(
    crimes: DataFrame,
    start: date = HOTSPOT_FORECAST_START,
    days: int = HOTSPOT_FORECAST_DAYS,
    num_cells: int = HOTSPOT_CELLS,
) -> DataFrame:
    """Return the grid cells with the most predicted crimes over `days` days from `start`.

    Each forecast extrapolates the cell's weighted daily rate. Per-cell counts are sparse and rates
    change slowly, so a long half-life ranks cells better than the last month alone does.
    """
    located_crimes = crimes.filter(on_map()).withColumns(
        grid_cell(HOTSPOT_CELLS_PER_DEGREE)
    )
    age = _days_before(start, F.to_date("report_date_time")).alias("age")
    cells, metrics = materialize_with_metrics(
        count_by(located_crimes, *CELL_COLUMNS, age, name="crimes")
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.max("age").alias("oldest_age"),
            _decayed_sum("crimes", _PATTERN_HALF_LIFE_WEEKS).alias("past"),
            F.expr(f"sum(IF(age BETWEEN {-days} AND -1, crimes, 0)) AS actual_crimes"),
        )
        .filter("oldest_age >= 0"),
        oldest_age=F.max("oldest_age"),
    )
    scale = days / _total_decay_weight(metrics["oldest_age"], _PATTERN_HALF_LIFE_WEEKS)
    predictions = cells.withColumn("predicted_crimes", F.col("past") * scale)
    return top(
        predictions, [F.desc("predicted_crimes"), *CELL_COLUMNS], num_cells
    ).select(*CELL_COLUMNS, "position", "predicted_crimes", "actual_crimes")


def call_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's daily emergency calls four weeks ahead, for staffing."""
    return forecast_calls(open_tables(spark, data_dir).fact_calls)


def crime_hotspot_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 100 grid cells with the most crime in the coming quarter."""
    return forecast_hotspots(open_tables(spark, data_dir).silver_crime)
