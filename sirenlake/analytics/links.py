"""Record linkage between incidents based on spatial and temporal proximity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.geo import grid_cell, on_map
from sirenlake.functions.times import seconds_between, time_bucket
from sirenlake.operators.components import connected_components
from sirenlake.operators.frames import count_by, union_by_name, totals
from sirenlake.operators.materialize import as_lookup, materialize
from sirenlake.operators.proximity import SearchRange, join_events_in_range
from sirenlake.operators.ranking import top_per_group
from sirenlake.plans.views import open_tables

PRECEDING_CALL = SearchRange(squared_degrees=0.000001, look_back=timedelta(minutes=60))
NEAR_REPEAT = SearchRange(squared_degrees=0.000016, look_back=timedelta(days=14))
SAME_INCIDENT = SearchRange(squared_degrees=0.000001, look_back=timedelta(minutes=10))

_POINT_COLUMNS = ["latitude", "longitude", "time"]


def find_preceding_calls(
    crimes: DataFrame, calls: DataFrame, search_range: SearchRange = PRECEDING_CALL
) -> DataFrame:
    """Match each geolocated crime to the latest call in range before its report, if any."""
    probes = materialize(
        crimes.filter(on_map())
        .withColumnRenamed("report_date_time", "time")
        .select("offense_id", *_POINT_COLUMNS)
    )
    # Negate the timestamp so that min() picks the latest call, breaking ties by lowest event_id.
    call = F.struct(-F.unix_micros("time"), "event_id", "event_type", "time").alias(
        "call"
    )
    events = calls.withColumnRenamed("call_datetime", "time").select(
        *_POINT_COLUMNS, call
    )

    def get_latest(df: DataFrame, group_cols: list[str]) -> DataFrame:
        return df.groupBy(*group_cols).agg(F.min("call").alias("call"))

    matches = get_latest(
        join_events_in_range(probes, events, search_range, get_latest), ["offense_id"]
    )
    return probes.join(matches, "offense_id", "left").select(
        "offense_id",
        "call.event_id",
        "call.event_type",
        seconds_between(F.col("call.time"), F.col("time")).alias("lead_seconds"),
    )


def find_near_repeats(
    crimes: DataFrame, search_range: SearchRange = NEAR_REPEAT
) -> DataFrame:
    """For each geolocated shooting, count earlier in-range shootings from other reports.

    The count is all earlier matches minus those from the same report. Keeping the two most recent
    reports per group is enough to find the latest match from another report.
    """
    shootings = materialize(
        crimes.filter(on_map() & F.col("is_shooting"))
        .withColumnRenamed("report_date_time", "time")
        .select("offense_id", "neighborhood", "report_number", *_POINT_COLUMNS)
    )
    events = count_by(shootings, "report_number", *_POINT_COLUMNS, name="shootings")

    def sum_shootings(df: DataFrame, group_cols: list[str]) -> DataFrame:
        return df.groupBy(*group_cols).agg(*totals("shootings"))

    def sum_with_latest_reports(df: DataFrame, group_cols: list[str]) -> DataFrame:
        latest_time = F.max("their_time").alias("their_time")
        per_report = df.groupBy(*group_cols, "their_report").agg(latest_time)
        latest_two = top_per_group(
            per_report, group_cols, [F.desc("their_time"), "their_report"], 2
        )
        return union_by_name([sum_shootings(df, group_cols), latest_two])

    candidates = events.withColumnRenamed("report_number", "their_report").withColumn(
        "their_time", F.col("time")
    )
    has_report_number = F.col("report_number") != ""
    all_matches = join_events_in_range(
        shootings,
        candidates,
        search_range,
        sum_with_latest_reports,
        strictly_earlier=True,
    )
    same_report_matches = join_events_in_range(
        shootings,
        events.filter(has_report_number),
        search_range,
        sum_shootings,
        same=["report_number"],
        strictly_earlier=True,
    )
    is_other_report = ~has_report_number | (
        F.col("their_report") != F.col("report_number")
    )
    repeat_stats = (
        union_by_name(
            [
                all_matches,
                same_report_matches.withColumn("shootings", -F.col("shootings")),
            ]
        )
        .groupBy("offense_id")
        .agg(
            *totals("shootings"),
            F.max(F.when(is_other_report, F.col("their_time"))).alias("last_time")
        )
    )
    return shootings.join(repeat_stats, "offense_id", "left").select(
        "offense_id",
        "neighborhood",
        F.col("time").alias("report_date_time"),
        F.zeroifnull("shootings").alias("earlier_nearby"),
        seconds_between(F.col("last_time"), F.col("time")).alias("seconds_since_last"),
    )


def cluster_calls(
    calls: DataFrame, search_range: SearchRange = SAME_INCIDENT
) -> DataFrame:
    """Cluster geolocated calls of the same type that are transitively linked by `search_range`.

    Calls are first grouped into cliques using grid cells and time buckets small enough that all
    their calls are linked. Edges then connect cliques, so graph size is independent of clique size.
    """
    cell = grid_cell(cells_per_degree=1.5 / search_range.radius)
    bucket = time_bucket(F.col("time"), search_range.look_back)
    bucketed_calls = materialize(
        calls.filter(on_map())
        .withColumnRenamed("call_datetime", "time")
        .select("event_id", "event_type", *_POINT_COLUMNS)
        .withColumn("node", F.concat_ws(":", *cell.values(), bucket, "event_type"))
    )
    distinct_points = bucketed_calls.drop("event_id").distinct()

    def deduplicate_edges(df: DataFrame, group_cols: list[str]) -> DataFrame:
        return df.select(*group_cols, "dst").distinct()

    edges = join_events_in_range(
        distinct_points.withColumnRenamed("node", "src"),
        distinct_points.withColumnRenamed("node", "dst"),
        search_range,
        deduplicate_edges,
        same=["event_type"],
    )
    labeled_calls = materialize(
        bucketed_calls.join(
            connected_components(edges.filter("src <> dst")), "node", "left"
        ).select("event_id", "time", F.coalesce("component", "node").alias("component"))
    )
    clusters = labeled_calls.groupBy("component").agg(
        F.min(F.struct("time", "event_id"))["event_id"].alias("cluster_id"),
        F.count("*").alias("cluster_size"),
    )
    return labeled_calls.join(
        as_lookup(clusters.filter("cluster_size >= 2")), "component"
    ).select("event_id", "cluster_id", "cluster_size")


def crime_preceding_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each crime to the last emergency call made nearby in the hour before it was reported."""
    tables = open_tables(spark, data_dir)
    return find_preceding_calls(tables.silver_crime, tables.silver_calls)


def near_repeat_shootings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each shooting, count nearby shootings in the preceding two weeks."""
    return find_near_repeats(open_tables(spark, data_dir).silver_crime)


def duplicate_call_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate calls that report one incident under different incident numbers."""
    return cluster_calls(open_tables(spark, data_dir).silver_calls)
