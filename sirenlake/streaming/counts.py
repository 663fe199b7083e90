"""Streaming aggregations: the weekly heatmap, sliding-window counts per area and the crime trend."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sirenlake.feeds import CALLS, CRIME
from sirenlake.functions.numbers import exact_rate_per_10k
from sirenlake.lake import catalog
from sirenlake.lake.spec import TableSpec
from sirenlake.lake.store import Lake
from sirenlake.lake.table import existing_value
from sirenlake.layers import aggregates, bronze, facts, messages
from sirenlake.operators.frames import count_by
from sirenlake.operators.materialize import materialize
from sirenlake.plans.corrections import clean_valid_deliveries
from sirenlake.plans.views import start_job
from sirenlake.sources.inputs import InputReader
from sirenlake.streaming.changes import ChangeBatch, process_changes, refresh_counts
from sirenlake.streaming.runner import start_query
from sirenlake.streaming.state import (
    cleaned,
    stream_earliest_deliveries,
    history_spec,
    stream_latest_deliveries,
    record,
)

WINDOW_MINUTES = 60
WINDOW_STEP_MINUTES = 15

LIVE_HEATMAP = replace(
    catalog.CALLS_BY_HOUR_DAY, name="live_heatmap", source="call_times"
)
LIVE_CRIME_TREND = replace(
    catalog.CRIME_TREND_MONTHLY, name="live_crime_trend", source="latest_offenses"
)
AREA_CALL_WINDOWS = TableSpec(
    "gold",
    "area_call_windows",
    source="call_areas",
    key=("neighborhood_name", "window_start"),
    schema="""neighborhood_name string, window_start timestamp, window_end timestamp,
        call_count bigint, calls_per_10k double""",
    dated_by="window_start",
)

_CALL_TIMES = history_spec(
    "call_times", "topic_messages", ["event_id"], "call_datetime", "passes boolean"
)
_CALL_AREAS = history_spec(
    "call_areas",
    CALLS.input_table,
    ["event_id"],
    "call_datetime",
    "passes boolean, neighborhood_name string",
)
_LATEST_OFFENSES = history_spec(
    "latest_offenses",
    CRIME.input_table,
    ["offense_id"],
    "report_date_time",
    "neighborhood string, offense_category string, is_shooting boolean",
)


def start_heatmap(
    lake: Lake, log_df: DataFrame, trigger_interval: timedelta | None = None
) -> StreamingQuery:
    """Start the query that maintains `LIVE_HEATMAP` from a stream of raw messages."""
    deliveries_df = messages.select_valid_deliveries(
        messages.decode(log_df, [CALLS]), CALLS
    )
    calls = cleaned(lake, CALLS, deliveries_df).select(*_CALL_TIMES.types)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        record(lake.table(_CALL_TIMES), batch_df)
        input_columns = "passes", "call_datetime"
        refresh_counts(
            lake, _CALL_TIMES, LIVE_HEATMAP, _compute_heatmap_counts, input_columns
        )

    earliest_df = stream_earliest_deliveries(calls, _CALL_TIMES)
    return start_query(
        lake, LIVE_HEATMAP.name, earliest_df, process_batch, trigger_interval
    )


def _compute_heatmap_counts(calls: DataFrame) -> DataFrame:
    return aggregates.calls_by_hour_day(calls.filter("passes"))


def start_crime_trend(
    lake: Lake, deliveries_df: DataFrame, trigger_interval: timedelta | None = None
) -> StreamingQuery:
    """Start the query that maintains `LIVE_CRIME_TREND`. Corrected offenses are regrouped."""
    crimes_df = clean_valid_deliveries(deliveries_df, lake.run_time).select(
        *_LATEST_OFFENSES.types
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        record(lake.table(_LATEST_OFFENSES), batch_df)
        count_args = aggregates.crime_trend_monthly, aggregates.TREND_COLUMNS
        refresh_counts(lake, _LATEST_OFFENSES, LIVE_CRIME_TREND, *count_args)

    latest_df = stream_latest_deliveries(crimes_df, _LATEST_OFFENSES)
    return start_query(
        lake, LIVE_CRIME_TREND.name, latest_df, process_batch, trigger_interval
    )


def start_area_windows(
    lake: Lake,
    deliveries_df: DataFrame,
    dim_neighborhood: DataFrame,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start the query that maintains `AREA_CALL_WINDOWS`. Batches rewrite only affected windows."""
    calls = cleaned(lake, CALLS, bronze.usable(deliveries_df, CALLS)).select(
        "event_id",
        *bronze.ARRIVAL_ORDER,
        "passes",
        "call_datetime",
        "latitude",
        "longitude",
    )
    state_table = lake.table(_CALL_AREAS)
    apply_changes = partial(_update_windows, lake, dim_neighborhood)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        record(
            state_table,
            batch_df,
            enrich=lambda df: facts.with_nearest_area(df, dim_neighborhood),
        )
        process_changes(lake, _CALL_AREAS, AREA_CALL_WINDOWS, apply_changes)

    earliest_df = stream_earliest_deliveries(calls, _CALL_AREAS)
    return start_query(
        lake, AREA_CALL_WINDOWS.name, earliest_df, process_batch, trigger_interval
    )


def _compute_window_counts(calls: DataFrame) -> DataFrame:
    matched_df = calls.filter("passes AND neighborhood_name IS NOT NULL")
    window_duration = f"{WINDOW_MINUTES} minutes"
    slide_duration = f"{WINDOW_STEP_MINUTES} minutes"
    window = F.window("call_datetime", window_duration, slide_duration)
    counts_df = count_by(matched_df, "neighborhood_name", window, name="call_count")
    return counts_df.selectExpr(
        "neighborhood_name", "window.start AS window_start", "call_count"
    )


def _update_windows(
    lake: Lake, dim_neighborhood: DataFrame, calls: ChangeBatch
) -> None:
    windows_table = lake.table(AREA_CALL_WINDOWS)
    deltas_df = materialize(
        calls.differences(_compute_window_counts, windows_table.spec.key)
    )
    population_df = dim_neighborhood.select("neighborhood_name", "total_population")
    updated_count = F.col("call_count") + F.zeroifnull(existing_value("call_count"))
    windows_table.merge(
        deltas_df.join(population_df, "neighborhood_name"),
        remove_if=updated_count == 0,
        values={
            "window_end": F.col("window_start") + timedelta(minutes=WINDOW_MINUTES),
            "call_count": updated_count,
            "calls_per_10k": exact_rate_per_10k(
                updated_count, F.col("total_population")
            ),
        },
        batch=calls.batch,
        periods=windows_table.periods_of(deltas_df, F.array("window_start")),
    )


def stream_messages_to_heatmap(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream all available messages in the log and return call counts by hour and weekday."""
    lake = lake or Lake.scratch(spark)
    start_heatmap(
        lake, InputReader(spark, data_dir).stream("topic_messages")
    ).awaitTermination()
    return lake.read(LIVE_HEATMAP)


def stream_crime_trend(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream all available crime reports and return the monthly trend with corrections applied."""
    lake = lake or Lake.scratch(spark)
    start_crime_trend(
        lake, InputReader(spark, data_dir).stream(CRIME.input_table)
    ).awaitTermination()
    return lake.read(LIVE_CRIME_TREND)


def stream_area_call_windows(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream calls and return per-area counts over one-hour windows that slide every 15 minutes."""
    lake, tables = start_job(spark, data_dir, lake)
    deliveries_df = tables.inputs.stream(CALLS.input_table)
    start_area_windows(lake, deliveries_df, tables.dim_neighborhood).awaitTermination()
    return lake.read(AREA_CALL_WINDOWS)
