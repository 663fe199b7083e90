"""Audits of ingestion lag and late-arriving records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.feeds import CALLS, CRIME
from sirenlake.functions.times import seconds_between
from sirenlake.operators.frames import count_by, union_by_name, totals
from sirenlake.operators.materialize import as_lookup, materialize
from sirenlake.operators.running import previous_max, running_total
from sirenlake.plans.views import open_tables
from sirenlake.session import run_together

_DAY_KEYS = ["feed", "day"]


def feed_lateness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag and the number of records a watermark would miss, per feed and ingestion date."""
    tables = open_tables(spark, data_dir)
    records = union_by_name(
        df.withColumns({"feed": F.lit(feed.name), "time": F.col(feed.clean_time)})
        for feed, df in {CALLS: tables.silver_calls, CRIME: tables.silver_crime}.items()
    )
    return summarize_daily_lateness(records)


def summarize_daily_lateness(records: DataFrame) -> DataFrame:
    """Summarize lateness by ingestion date, given `feed`, `ingested_at` and event `time` columns.

    A record with an event time after its ingestion is `early` and has no lag. It is `behind_mark`
    if an earlier batch had an equal or later event time, so a watermark-based load would skip it.
    """
    arrivals = materialize(
        count_by(records, "feed", "ingested_at", "time", name="records").withColumns(
            {
                "day": F.to_date("ingested_at"),
                "lag": seconds_between(F.col("time"), F.col("ingested_at")),
            }
        )
    )
    daily_stats = arrivals.groupBy(*_DAY_KEYS).agg(
        *totals("records"),
        F.expr("sum(IF(lag < 0, records, 0)) AS early"),
        F.expr("max(IF(lag < 0, NULL, lag)) AS max_lag_seconds"),
    )
    valid_lags = arrivals.filter("lag >= 0")
    medians, late_counts = run_together(
        records.sparkSession,
        lambda: _compute_median_lags(valid_lags),
        lambda: _count_behind_watermark(valid_lags),
    )
    return (
        daily_stats.join(medians, _DAY_KEYS, "left")
        .join(late_counts, _DAY_KEYS, "left")
        .fillna(0, ["behind_mark"])
        .select(
            *_DAY_KEYS,
            "records",
            "early",
            "median_lag_seconds",
            "max_lag_seconds",
            "behind_mark",
        )
    )


def _compute_median_lags(valid_lags: DataFrame) -> DataFrame:
    """Compute the exact lower median lag per feed and day from a cumulative histogram."""
    histogram = valid_lags.groupBy(*_DAY_KEYS, "lag").agg(*totals("records"))
    cumulative = running_total(
        histogram, F.col("records"), group=_DAY_KEYS, order=["lag"], name="up_to_here"
    )
    daily_counts = valid_lags.groupBy(*_DAY_KEYS).agg(F.sum("records").alias("lags"))
    upper_half = cumulative.join(daily_counts, _DAY_KEYS).filter(
        "2 * up_to_here >= lags"
    )
    return upper_half.groupBy(*_DAY_KEYS).agg(F.min("lag").alias("median_lag_seconds"))


def _count_behind_watermark(valid_lags: DataFrame) -> DataFrame:
    batches = valid_lags.groupBy("feed", "ingested_at").agg(F.max("time").alias("last"))
    watermarks = previous_max(
        batches, F.col("last"), group=["feed"], order=["ingested_at"], name="mark"
    )
    late_df = valid_lags.join(as_lookup(watermarks), ["feed", "ingested_at"]).filter(
        "time <= mark"
    )
    return late_df.groupBy(*_DAY_KEYS).agg(F.sum("records").alias("behind_mark"))
