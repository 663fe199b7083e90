"""Crime breakdowns by offense type and monthly trends for selected categories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.times import month_label
from sirenlake.operators.frames import global_aggregate, union_by_name, totals
from sirenlake.operators.materialize import materialize
from sirenlake.operators.ranking import top, with_global_position
from sirenlake.plans.views import Tables, open_tables

TOP_OFFENSES = 15

# Number of filter options, in sort order, that the trend chart selects by default.
_DEFAULT_SELECTION_COUNTS = {"neighborhood": 3, "offense_category": 2}


def _top_by_crime_count(counts: DataFrame, label_column: str, count: int) -> DataFrame:
    return top(counts, [F.desc("crime_count"), label_column], count).select(
        label_column, "position", "crime_count"
    )


def _count_crimes_by_offense_attribute(tables: Tables, attribute: str) -> DataFrame:
    """Count crimes by an offense dimension attribute, pre-aggregating before the join."""
    enriched_counts = tables.offense_counts.select(
        "offense_dim_id", "crime_count"
    ).join(tables.dim_offense, "offense_dim_id")
    return enriched_counts.groupBy(attribute).agg(*totals("crime_count"))


def top_categories(
    spark: SparkSession, data_dir: str, count: int = TOP_OFFENSES
) -> DataFrame:
    """Return the most frequent offense categories across all dates."""
    monthly_counts = open_tables(spark, data_dir).crime_by_category_month
    counts = monthly_counts.groupBy("offense_category").agg(*totals("crime_count"))
    return _top_by_crime_count(counts, "offense_category", count)


def top_subcategories(
    spark: SparkSession, data_dir: str, count: int = TOP_OFFENSES
) -> DataFrame:
    """Return the most frequent subcategories, as defined in the offense dimension."""
    counts = _count_crimes_by_offense_attribute(
        open_tables(spark, data_dir), "offense_sub_category"
    )
    return _top_by_crime_count(counts, "offense_sub_category", count)


def offense_group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of crimes per NIBRS group (serious or lesser offenses)."""
    tables = open_tables(spark, data_dir)
    total_crimes = global_aggregate(tables.offense_counts, F.sum("crime_count"))
    counts = _count_crimes_by_offense_attribute(tables, "nibrs_group")
    return counts.withColumn("share", F.col("crime_count") / total_crimes)


def trend_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted neighborhood and category options for `trend_lines`, flagging defaults."""
    trend = materialize(open_tables(spark, data_dir).crime_trend_monthly)
    return union_by_name(
        with_global_position(
            trend.select(F.col(field).alias("choice")).distinct(), ["choice"]
        ).select(
            F.lit(field).alias("field"),
            "position",
            "choice",
            (F.col("position") <= default_count).alias("is_default"),
        )
        for field, default_count in _DEFAULT_SELECTION_COUNTS.items()
    )


def trend_lines(
    spark: SparkSession,
    data_dir: str,
    neighborhoods: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Return monthly crime counts per selected neighborhood, summed over the selected categories.

    `None` selects the first three neighborhoods or the first two categories in sort order. An empty
    list selects all values.
    """
    filtered = trend = materialize(open_tables(spark, data_dir).crime_trend_monthly)
    for field, choices in {
        "neighborhood": neighborhoods,
        "offense_category": categories,
    }.items():
        if choices is None:
            defaults = (
                trend.select(field)
                .distinct()
                .orderBy(field)
                .limit(_DEFAULT_SELECTION_COUNTS[field])
            )
            filtered = filtered.join(defaults, field, "left_semi")
        elif choices:
            filtered = filtered.filter(F.col(field).isin(*choices))
    period = month_label(F.col("year"), F.col("month")).alias("period")
    return filtered.groupBy(period, "neighborhood").agg(*totals("crime_count"))
