"""Audits of raw feed deliveries and their validation outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.feeds import FEEDS, Feed
from sirenlake.layers import bronze, silver
from sirenlake.operators.frames import count_by, union_by_name, totals
from sirenlake.settings import DEFAULT_RUN_TIME
from sirenlake.sources import census_csv
from sirenlake.sources.inputs import InputReader


def _read_with_status(reader: InputReader, feed: Feed) -> DataFrame:
    status = bronze.landing_status(F.col(feed.key), F.col(feed.time_field))
    return reader.read(feed.input_table).withColumns(
        {"feed": F.lit(feed.name), "record_key": F.col(feed.key), "status": status}
    )


def bronze_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bronze validation results for every batch of both feeds."""
    reader = InputReader(spark, data_dir)
    deliveries = union_by_name(_read_with_status(reader, feed) for feed in FEEDS)
    return bronze.compute_batch_quality(deliveries, ["feed", "received_at"]).drop(
        "corrupt"
    )


def quality_rule_counts(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count the raw rows of all three sources by the first quality rule they fail, if any."""
    reader = InputReader(spark, data_dir)
    feed_results = [
        silver.check(_read_with_status(reader, feed), feed, run_time).select(
            "feed",
            F.nullif("status", F.lit(bronze.OK)).alias("refusal"),
            "record_key",
            F.struct("received_at", "delivery_id").alias("arrival"),
            "reason",
        )
        for feed in FEEDS
    ]
    census_results = bronze.validate_census(reader.read("census_rows")).select(
        F.lit("population").alias("feed"),
        F.col("reason").alias("refusal"),
        F.struct(*bronze.CENSUS_KEY).alias("record_key"),
        F.col("row_id").alias("arrival"),
        F.when(silver.is_unmappable(), "unmappable").alias("reason"),
    )
    counts = (
        union_by_name(_count_outcomes(df) for df in [*feed_results, census_results])
        .groupBy("feed", "outcome")
        .agg(*totals("row_count"))
    )
    raw_row_count = F.sum("row_count").over(Window.partitionBy("feed"))
    return counts.withColumn("share", F.col("row_count") / raw_row_count)


def _count_outcomes(validation_results: DataFrame) -> DataFrame:
    """Count rows by outcome. Rows rejected at bronze count under `refusal`. Otherwise, the first
    row per key counts under its silver `reason` (or `passed`) and duplicates count as `repeat`.
    """
    accepted_key = F.when(F.isnull("refusal"), F.col("record_key"))
    group_counts = validation_results.groupBy("feed", "refusal", accepted_key).agg(
        F.count("*").alias("rows"), F.min_by("reason", "arrival").alias("reason")
    )
    return group_counts.selectExpr(
        "feed",
        """stack(2,
            coalesce(refusal, reason, 'passed'), 1L,
            coalesce(refusal, 'repeat'), rows - 1
        ) AS (outcome, row_count)""",
    ).filter("row_count > 0")


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys with their row, delivery and distinct version counts.

    Versions are compared by SHA-256 digest to shuffle 32 bytes instead of the full record.
    """
    reader = InputReader(spark, data_dir)
    hashed_df = union_by_name(
        _read_with_status(reader, feed)
        .filter(F.col(feed.key) != "")
        .withColumn("content", F.unhex(F.sha2(F.to_json(F.array(*feed.details)), 256)))
        for feed in FEEDS
    )
    key_cols = ["feed", "record_key"]
    per_delivery = count_by(
        hashed_df, *key_cols, "content", "delivery_id", "received_at", name="row_count"
    )
    per_version = per_delivery.groupBy(*key_cols, "content").agg(
        *totals("row_count"),
        F.count("*").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    per_key = per_version.groupBy(*key_cols).agg(
        *totals("row_count", "deliveries"),
        F.count("*").alias("versions"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )
    return per_key.filter("row_count > 1")


def census_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each census file's validation status, row and column counts, and missing columns."""
    return census_csv.validate(
        InputReader(spark, data_dir).read("census_files")
    ).select(
        "file_name",
        "status",
        "row_count",
        "column_count",
        "missing_required",
        "missing_expected",
    )
