"""Match reported shootings to nearby emergency calls made shortly before the report."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sirenlake.feeds import CALLS, CRIME, Feed
from sirenlake.functions.geo import on_map
from sirenlake.lake.spec import DAILY, TableSpec
from sirenlake.lake.store import Lake
from sirenlake.layers import bronze
from sirenlake.operators.frames import union_by_name, totals
from sirenlake.operators.materialize import distinct_key_lookup, materialize
from sirenlake.operators.proximity import BOX_KEY, SearchRange, join_events_in_range
from sirenlake.sources.inputs import InputReader
from sirenlake.streaming.changes import ChangeBatch, process_changes
from sirenlake.streaming.runner import start_query
from sirenlake.streaming.state import (
    cleaned,
    stream_earliest_deliveries,
    history_spec,
    record,
)

MATCH_TOLERANCE = SearchRange(squared_degrees=0.000004, look_back=timedelta(minutes=60))

SHOOTING_CALL_MATCHES = TableSpec(
    "gold",
    "shooting_call_matches",
    source="incident_positions",
    key=("offense_id",),
    schema="""offense_id string, report_date_time timestamp, matched_calls bigint,
        first_event_id string, first_call_at timestamp""",
    dated_by="report_date_time",
)

_INCIDENTS = history_spec(
    "incident_positions",
    f"{CALLS.input_table},{CRIME.input_table}",
    ["feed", "record_key"],
    "time",
    "takes_part boolean, latitude double, longitude double",
    grain=DAILY,
)

_POINT_COLUMNS = ["latitude", "longitude", "time"]


def match_calls(shootings_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Count the calls within `MATCH_TOLERANCE` of each shooting and identify the earliest.

    Both inputs must have the columns `record_key`, `latitude`, `longitude` and `time`.
    """
    probes_df = shootings_df.select(
        F.col("record_key").alias("offense_id"), *_POINT_COLUMNS
    )
    events_df = calls_df.selectExpr(
        *_POINT_COLUMNS, "1L AS matched_calls", "struct(time, record_key) AS first"
    )

    def aggregate_calls(df: DataFrame, group_cols: list[str]) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            *totals("matched_calls"), F.min("first").alias("first")
        )

    matched_df = aggregate_calls(
        join_events_in_range(probes_df, events_df, MATCH_TOLERANCE, aggregate_calls),
        ["offense_id"],
    )
    return probes_df.join(matched_df, "offense_id", "left").selectExpr(
        "offense_id",
        "time AS report_date_time",
        "zeroifnull(matched_calls) AS matched_calls",
        "first.record_key AS first_event_id",
        "first.time AS first_call_at",
    )


def _update_matches(lake: Lake, changes: ChangeBatch) -> None:
    """Recompute matches for shootings that changed or are near a changed call."""
    matches = lake.table(SHOOTING_CALL_MATCHES)
    incidents = lake.table(_INCIDENTS).snapshot()
    is_incremental = bool(matches.snapshot().load)
    is_crime = F.col("feed") == CRIME.name
    removed_df = changes.removed.filter("takes_part")
    changed_df = union_by_name([changes.added.filter("takes_part"), removed_df])
    time_bounds = F.array(
        F.col("time") - MATCH_TOLERANCE.look_back,
        F.col("time") + MATCH_TOLERANCE.look_back,
    )
    days = (
        incidents.table.periods_of(changed_df, time_bounds) if is_incremental else None
    )
    current_df = incidents.within(days).read().filter("takes_part")
    shootings_df = current_df.filter(is_crime)
    calls_df = current_df.filter(~is_crime)

    if is_incremental:
        changed_boxes_df = distinct_key_lookup(
            MATCH_TOLERANCE.with_home_box(changed_df, "time"), BOX_KEY
        )
        affected_df = MATCH_TOLERANCE.with_touched_boxes(shootings_df, "time").join(
            changed_boxes_df, BOX_KEY, "left_semi"
        )
        shootings_df = materialize(affected_df.drop(*BOX_KEY).distinct())
        pruned_snapshot = incidents.within(
            incidents.table.periods_of(shootings_df, time_bounds)
        )
        calls_df = pruned_snapshot.read().filter("takes_part").filter(~is_crime)
    search_boxes_df = distinct_key_lookup(
        MATCH_TOLERANCE.with_touched_boxes(shootings_df, "time"), BOX_KEY
    )
    calls_df = MATCH_TOLERANCE.with_home_box(calls_df, "time").join(
        search_boxes_df, BOX_KEY, "left_semi"
    )

    updates_df = match_calls(shootings_df, calls_df)
    periods = None
    if is_incremental:
        deletes_df = removed_df.filter(is_crime).join(
            shootings_df, "record_key", "left_anti"
        )
        deletes_df = deletes_df.selectExpr("record_key AS offense_id").distinct()
        updates_df = materialize(union_by_name([updates_df, deletes_df]))
        periods = matches.periods_of(
            union_by_name([shootings_df, removed_df]), F.array("time")
        )
    matches.merge(updates_df, remove_if=F.isnull("matched_calls"), periods=periods)


def _extract_positions(
    lake: Lake, feed: Feed, deliveries_df: DataFrame, is_eligible: Column
) -> DataFrame:
    return cleaned(lake, feed, bronze.usable(deliveries_df, feed)).select(
        F.lit(feed.name).alias("feed"),
        F.col(feed.clean_key).alias("record_key"),
        *bronze.ARRIVAL_ORDER,
        F.coalesce(F.col("passes") & is_eligible, F.lit(False)).alias("takes_part"),
        F.col(feed.clean_time).alias("time"),
        "latitude",
        "longitude",
    )


def start_matching(
    lake: Lake,
    crimes_df: DataFrame,
    calls_df: DataFrame,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start the query that maintains `SHOOTING_CALL_MATCHES`; either side may arrive first."""
    position_dfs = [
        _extract_positions(lake, CRIME, crimes_df, F.col("is_shooting") & on_map()),
        _extract_positions(
            lake, CALLS, calls_df, F.isnotnull("latitude") & F.isnotnull("longitude")
        ),
    ]

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        record(lake.table(_INCIDENTS), batch_df)
        process_changes(
            lake, _INCIDENTS, SHOOTING_CALL_MATCHES, partial(_update_matches, lake)
        )

    earliest_df = stream_earliest_deliveries(union_by_name(position_dfs), _INCIDENTS)
    return start_query(
        lake, SHOOTING_CALL_MATCHES.name, earliest_df, process_batch, trigger_interval
    )


def stream_shooting_call_match(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream both feeds and return each shooting with its nearby calls from the preceding hour."""
    lake = lake or Lake.scratch(spark)
    inputs = InputReader(spark, data_dir)
    crimes_df = inputs.stream(CRIME.input_table)
    calls_df = inputs.stream(CALLS.input_table)
    start_matching(lake, crimes_df, calls_df).awaitTermination()
    return lake.read(SHOOTING_CALL_MATCHES)
