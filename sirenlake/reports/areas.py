"""Rankings and comparisons of census areas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.operators.frames import global_aggregate
from sirenlake.operators.materialize import materialize
from sirenlake.operators.ranking import top_per_group, with_global_position
from sirenlake.plans.views import open_tables

TOP_AREAS = 15

# Maps each measure to its rate column in the safety profile.
RATE_COLUMNS = {
    "crime": "crime_rate_per_10k",
    "calls": "calls_911_rate_per_10k",
    "shooting": "shooting_rate_per_10k",
}


def filter_active_areas(profile: DataFrame) -> DataFrame:
    """Filter the safety profile to areas with at least one crime or call."""
    return profile.filter("total_crimes > 0 OR total_911_calls > 0")


def unpivot_rates(profile: DataFrame, *measures: str) -> DataFrame:
    """Unpivot the profile to one row per area and measure, adding `measure` and `rate_per_10k`."""
    rates = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(RATE_COLUMNS[name]).alias("rate_per_10k"),
        )
        for name in measures
    ]
    return profile.select("*", F.inline(F.array(*rates)))


def top_areas_by_rate(
    spark: SparkSession, data_dir: str, count: int = TOP_AREAS
) -> DataFrame:
    """Return the top active areas, ranked separately by crime rate and by call rate."""
    profile = filter_active_areas(open_tables(spark, data_dir).safety_profile)
    rates = unpivot_rates(profile, "crime", "calls")
    order_by = [F.desc("rate_per_10k"), "neighborhood_name"]
    top_areas = top_per_group(rates, ["measure"], order_by, count)
    return top_areas.select("measure", "position", "neighborhood_name", "rate_per_10k")


def profile_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile of every active area, ranked by descending crime rate."""
    profile = filter_active_areas(open_tables(spark, data_dir).safety_profile)
    return with_global_position(
        profile, [F.desc("crime_rate_per_10k"), "neighborhood_name"]
    ).select(
        "neighborhood_name",
        "position",
        "total_population",
        "total_crimes",
        "shooting_incidents",
        "total_911_calls",
        *RATE_COLUMNS.values(),
        "poverty_pct",
        "median_age",
        "median_household_income",
    )


def crime_vs_poverty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active area's poverty and crime rates, with their correlation across areas."""
    profile = filter_active_areas(open_tables(spark, data_dir).safety_profile)
    area_metrics = materialize(
        profile.dropna(subset=["poverty_pct"]).select(
            "neighborhood_name",
            "poverty_pct",
            "crime_rate_per_10k",
            "total_population",
            "median_household_income",
        )
    )
    correlation = global_aggregate(
        area_metrics, _safe_corr("poverty_pct", "crime_rate_per_10k")
    )
    return area_metrics.withColumn("correlation", correlation)


def _safe_corr(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (`corr` would fail)."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def crime_vs_calls_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crime rate, call rate and calls per crime for every area."""
    return open_tables(spark, data_dir).safety_profile.select(
        "neighborhood_name",
        "total_population",
        "total_crimes",
        "total_911_calls",
        "crime_rate_per_10k",
        F.col("calls_911_rate_per_10k").alias("calls_rate_per_10k"),
        F.try_divide("total_911_calls", "total_crimes").alias("calls_per_crime"),
    )
