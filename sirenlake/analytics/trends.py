"""Time series analytics for crimes and calls.

Incidents are pre-aggregated by area and calendar period before window functions are applied, so
window partition size depends on the date range rather than on an area's incident volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.numbers import to_wide_decimal, positive_or_null, rate_per_10k
from sirenlake.layers.aggregates import aggregate_crimes_by_area
from sirenlake.operators.frames import count_by, union_by_name, totals
from sirenlake.operators.materialize import materialize_with_metrics
from sirenlake.plans.views import open_tables
from sirenlake.session import run_together

BASELINE_DAYS = 28
SURGE_DEVIATIONS = 3
SURGE_MIN_CALLS = 3

_AREA_COLUMN = "neighborhood_name"


def crime_trend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly crimes per neighborhood with month-over-month and year-over-year changes."""
    trend = open_tables(spark, data_dir).crime_trend_monthly
    month_start = F.make_date("year", "month", F.lit(1)).alias("month_start")
    counts, month_range = materialize_with_metrics(
        trend.groupBy("neighborhood", month_start).agg(*totals("crime_count")),
        first=F.min("month_start").cast("string"),
        last=F.max("month_start").cast("string"),
    )
    first_month, last_month = (
        F.lit(month_range[key]).cast("date") for key in ("first", "last")
    )
    all_months = F.explode(
        F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
    )
    date_spine = (
        counts.select("neighborhood").distinct().withColumn("month_start", all_months)
    )
    monthly_counts = date_spine.join(
        counts, ["neighborhood", "month_start"], "left"
    ).fillna(0)

    neighborhood_window = Window.partitionBy("neighborhood").orderBy("month_start")
    crime_count = F.col("crime_count")

    def lag_crime_count(months: int) -> Column:
        return F.lag(crime_count, months).over(neighborhood_window)

    prior_year = lag_crime_count(12)
    rolling_mean = F.avg(crime_count).over(neighborhood_window.rowsBetween(-2, 0))
    return monthly_counts.select(
        "neighborhood",
        F.date_format("month_start", "yyyy-MM").alias("period"),
        crime_count,
        (crime_count - lag_crime_count(1)).alias("month_change"),
        (F.try_divide(crime_count - prior_year, prior_year) * 100).alias(
            "year_change_pct"
        ),
        F.when(lag_crime_count(2).isNotNull(), rolling_mean).alias("mean_3_months"),
    )


def yearly_crime_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly crime rates per area, using the latest census as of each year."""
    tables = open_tables(spark, data_dir)
    trend, metrics = materialize_with_metrics(
        tables.crime_trend_monthly, years=F.to_json(F.collect_set("year"))
    )
    all_years = F.explode(F.from_json(F.lit(metrics["years"]), "array<int>"))
    census = F.when(
        F.col("acs_year") <= F.col("year"), F.struct("acs_year", "total_population")
    )
    return (
        tables.silver_population.withColumn("year", all_years)
        .groupBy(_AREA_COLUMN, "year")
        .agg(F.max(census).alias("census"))
        .join(
            aggregate_crimes_by_area(trend, tables.area_bridge, "year"),
            [_AREA_COLUMN, "year"],
            "left",
        )
        .fillna(0, ["total_crimes"])
        .select(_AREA_COLUMN, "year", "census.*", "total_crimes")
        .withColumn(
            "crime_rate_per_10k",
            rate_per_10k(F.col("total_crimes"), F.col("total_population")),
        )
    )


def _day_number(timestamp_col: str) -> Column:
    return F.unix_date(F.to_date(timestamp_col)).alias("day_number")


def _materialize_with_day_range(
    daily_df: DataFrame,
) -> tuple[DataFrame, dict[str, int | None]]:
    return materialize_with_metrics(
        daily_df, first=F.min("day_number"), last=F.max("day_number")
    )


def calls_crime_daily_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's Pearson correlation of daily calls and crimes over the full date range.

    Days with no calls or crimes contribute zero to the underlying sums, so they need no rows.
    """
    tables = open_tables(spark, data_dir)
    daily_crimes = tables.crime_counts(
        day=F.struct("neighborhood", _day_number("time"))
    )
    (calls, call_range), (crimes, crime_range) = run_together(
        spark,
        lambda: _materialize_with_day_range(
            count_by(
                tables.fact_calls,
                _AREA_COLUMN,
                _day_number("call_datetime"),
                name="total_911_calls",
            )
        ),
        lambda: _materialize_with_day_range(
            daily_crimes.select("*", "day.*").drop("day")
        ),
    )
    bounds = [
        day for day in (*call_range.values(), *crime_range.values()) if day is not None
    ]
    n_days = F.lit(max(bounds) - min(bounds) + 1 if bounds else 0).cast("bigint")

    x = to_wide_decimal(F.col("total_911_calls"))
    y = to_wide_decimal(F.col("total_crimes"))

    def scaled_covariance(left: Column, right: Column) -> Column:
        return (n_days * F.sum(left * right) - F.sum(left) * F.sum(right)).cast(
            "double"
        )

    denominator = F.sqrt(scaled_covariance(x, x) * scaled_covariance(y, y))
    per_area = (
        union_by_name(
            [calls, aggregate_crimes_by_area(crimes, tables.area_bridge, "day_number")]
        )
        .groupBy(_AREA_COLUMN, "day_number")
        .agg(*totals("total_911_calls", "total_crimes"))
        .groupBy(_AREA_COLUMN)
        .agg(
            *totals("total_911_calls", "total_crimes"),
            F.count_if(x * y > 0).alias("days_with_both"),
            (scaled_covariance(x, y) / positive_or_null(denominator)).alias(
                "correlation"
            ),
        )
    )
    areas = tables.dim_demographics.select(_AREA_COLUMN, n_days.alias("days"))
    count_cols = ["total_911_calls", "total_crimes", "days_with_both"]
    return areas.join(per_area, _AREA_COLUMN, "left").fillna(0, count_cols)


def detect_surge_days(fact_calls: DataFrame) -> DataFrame:
    """Find days when an area's call count is far above its mean over the preceding four weeks.

    Both sides of the comparison are scaled to integers so that rounding cannot affect the result.
    """
    daily_counts, day_range = _materialize_with_day_range(
        count_by(
            fact_calls, _AREA_COLUMN, _day_number("call_datetime"), name="call_count"
        )
    )
    baseline_window = (
        Window.partitionBy(_AREA_COLUMN)
        .orderBy("day_number")
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    call_count = to_wide_decimal(F.col("call_count"))
    with_baseline = daily_counts.filter(F.isnotnull(_AREA_COLUMN)).withColumns(
        {
            "total": F.zeroifnull(F.sum(call_count).over(baseline_window)),
            "squares": F.zeroifnull(
                F.sum(call_count * call_count).over(baseline_window)
            ),
        }
    )
    scaled_excess = call_count * BASELINE_DAYS - F.col("total")
    scaled_variance = F.col("squares") * BASELINE_DAYS - F.col("total") * F.col("total")
    return with_baseline.filter(
        (F.col("day_number") - F.lit(day_range["first"]) >= BASELINE_DAYS)
        & (call_count >= SURGE_MIN_CALLS)
        & (scaled_excess > 0)
        & (scaled_excess * scaled_excess > scaled_variance * SURGE_DEVIATIONS**2)
    ).select(
        _AREA_COLUMN,
        F.date_from_unix_date("day_number").alias("day"),
        "call_count",
        (F.col("total").cast("double") / BASELINE_DAYS).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / BASELINE_DAYS).alias("baseline_stddev"),
    )


def call_surge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the areas and days with unusually high emergency call volume."""
    return detect_surge_days(open_tables(spark, data_dir).fact_calls)
