"""Emergency call analytics by address and street block."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.text import street_block
from sirenlake.functions.times import month_label, time_bucket
from sirenlake.operators.frames import count_by, union_by_name, totals
from sirenlake.operators.materialize import materialize, materialize_with_metrics
from sirenlake.plans.views import open_tables

EPISODE_GAP = timedelta(minutes=60)
FREQUENT_ONE_IN = 200

# HyperLogLog sketches with 2**13 registers have a standard error of about 1.2 percent.
_SKETCH_BITS = 13


def filter_calls_with_address(calls: DataFrame) -> DataFrame:
    """Keep calls with a non-empty address and convert the address to uppercase."""
    return calls.filter(F.col("address") != "").withColumn(
        "address", F.upper("address")
    )


def sessionize_calls(calls: DataFrame, max_gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Sessionize calls by address into episodes of two or more calls with no gap over `max_gap`.

    Calls in the same `max_gap`-wide time bucket always share an episode, so the window runs over
    buckets. This bounds window partition size by the time range, even for the busiest address.
    """
    bucket_keys = ["address", "slot"]
    counts_by_type = materialize(
        filter_calls_with_address(calls)
        .groupBy(
            "address",
            time_bucket(F.col("call_datetime"), max_gap).alias("slot"),
            "event_type",
        )
        .agg(
            F.min("call_datetime").alias("first_call"),
            F.max("call_datetime").alias("last_call"),
            F.count("*").alias("call_count"),
        )
    )
    address_window = Window.partitionBy("address").orderBy("slot")
    is_same_episode = (
        F.col("first_call") <= F.lag("last_call").over(address_window) + max_gap
    )
    episode_starts = (
        counts_by_type.groupBy(*bucket_keys)
        .agg(
            F.min("first_call").alias("first_call"),
            F.max("last_call").alias("last_call"),
        )
        .withColumn(
            "start", F.when(is_same_episode, None).otherwise(F.col("first_call"))
        )
        .select(*bucket_keys, F.max("start").over(address_window).alias("started_at"))
    )
    return (
        counts_by_type.join(episode_starts, bucket_keys)
        .groupBy("address", "started_at")
        .agg(
            F.max("last_call").alias("ended_at"),
            *totals("call_count"),
            F.count_distinct("event_type").alias("type_count"),
        )
        .filter("call_count >= 2")
    )


def repeat_call_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of closely spaced calls at the same address."""
    return sessionize_calls(open_tables(spark, data_dir).silver_calls)


def frequent_call_addresses(
    spark: SparkSession, data_dir: str, one_in: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Return addresses that account for at least `1 / one_in` of the calls with an address.

    Counts are exact because partial aggregation makes them as cheap as a sketch.
    """
    calls = filter_calls_with_address(open_tables(spark, data_dir).silver_calls)
    counts, metrics = materialize_with_metrics(
        count_by(calls, "address", name="estimated_calls"),
        calls=F.sum("estimated_calls"),
    )
    with_total = counts.withColumn(
        "total_calls", F.lit(metrics["calls"]).cast("bigint")
    )
    return with_total.filter(F.col("estimated_calls") * one_in >= F.col("total_calls"))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct call addresses in each area per month, per year and overall.

    HyperLogLog sketches are built once per month and merged for the longer periods.
    """
    calls = filter_calls_with_address(open_tables(spark, data_dir).fact_calls)
    monthly_sketches = (
        calls.filter(F.isnotnull("neighborhood_name"))
        .groupBy("neighborhood_name", "year", "month")
        .agg(
            F.count("*").alias("call_count"),
            F.hll_sketch_agg("address", _SKETCH_BITS).alias("sketch"),
        )
    )
    periods = F.array(
        month_label(F.col("year"), F.col("month")),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )
    distinct_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("neighborhood_name", "period")
        .agg(*totals("call_count"), distinct_estimate.alias("distinct_addresses"))
    )


def block_calls_vs_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls, crimes, shootings and days with both a call and a crime per street block."""
    tables = open_tables(spark, data_dir)
    calls = tables.silver_calls.filter(F.col("address") != "").select(
        street_block(F.col("address")).alias("block"),
        F.to_date("call_datetime").alias("day"),
        F.lit(1).alias("call_count"),
    )
    crimes = tables.silver_crime.filter(F.col("block_address") != "").select(
        F.col("block_address").alias("block"),
        F.to_date("report_date_time").alias("day"),
        F.lit(1).alias("crime_count"),
        F.col("is_shooting").cast("int").alias("shooting_count"),
    )
    sum_exprs = totals("call_count", "crime_count", "shooting_count")
    return (
        union_by_name([calls, crimes])
        .groupBy("block", "day")
        .agg(*sum_exprs)
        .groupBy("block")
        .agg(
            *sum_exprs,
            F.expr("count_if(call_count > 0 AND crime_count > 0) AS days_with_both"),
        )
    )
