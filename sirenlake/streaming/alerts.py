"""Streaming alerts for addresses with repeated calls."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sirenlake.analytics.addresses import filter_calls_with_address
from sirenlake.feeds import CALLS
from sirenlake.lake.spec import DAILY, TableSpec
from sirenlake.lake.store import Lake
from sirenlake.layers import bronze
from sirenlake.operators.frames import union_by_name
from sirenlake.operators.materialize import as_lookup, materialize
from sirenlake.operators.running import running_total
from sirenlake.operators.spacing import filter_by_min_gap
from sirenlake.sources.inputs import InputReader
from sirenlake.streaming.changes import ChangeBatch, process_changes
from sirenlake.streaming.runner import start_query
from sirenlake.streaming.state import (
    cleaned,
    stream_earliest_deliveries,
    history_spec,
    record,
)

ALERT_CALL_THRESHOLD = 3
ALERT_WINDOW = timedelta(hours=24)
ALERT_COOLDOWN = timedelta(hours=24)

ADDRESS_ALERTS = TableSpec(
    "gold",
    "address_alerts",
    source="call_addresses",
    key=("address", "alert_at"),
    schema="address string, alert_at timestamp, alert_number int, calls_in_24h bigint",
    dated_by="alert_at",
)

_CALL_ADDRESSES = history_spec(
    "call_addresses",
    CALLS.input_table,
    ["event_id"],
    "call_datetime",
    "passes boolean, address string",
    grain=DAILY,
)


def find_alert_candidates(calls: DataFrame) -> DataFrame:
    """Return the call times (`alert_at`) at which an address's `calls_in_24h` meets the threshold.

    Each call adds 1 to its address's count when made and subtracts 1 when it expires. A running total
    of these deltas has constant cost per call, unlike a sliding window over a high-volume address.
    """
    call_time = F.col("call_datetime")
    delta_events = F.array(
        F.struct(call_time.alias("alert_at"), F.lit(1).alias("step")),
        F.struct((call_time + ALERT_WINDOW).alias("alert_at"), F.lit(-1).alias("step")),
    )
    deltas_df = (
        calls.select("address", F.inline(delta_events))
        .groupBy("address", "alert_at")
        .agg(F.sum("step").alias("step"), (F.max("step") > 0).alias("has_call"))
    )
    counts_df = running_total(
        deltas_df,
        F.col("step"),
        group=["address"],
        order=["alert_at"],
        name="calls_in_24h",
    )
    candidates_df = counts_df.filter(
        F.col("has_call") & (F.col("calls_in_24h") >= ALERT_CALL_THRESHOLD)
    )
    return candidates_df.select("address", "alert_at", "calls_in_24h")


def _apply_cooldown(candidates_df: DataFrame) -> DataFrame:
    alerts_df = filter_by_min_gap(
        candidates_df, ["address"], "alert_at", ALERT_COOLDOWN
    )
    return alerts_df.withColumnRenamed("position", "alert_number")


def address_alerts(calls: DataFrame) -> DataFrame:
    """Compute all alerts, suppressing candidates during a cooldown. `address` must be uppercase."""
    return _apply_cooldown(find_alert_candidates(calls))


def recompute_alerts(
    calls: DataFrame, changed_df: DataFrame, alerts_df: DataFrame
) -> DataFrame:
    """Recompute each address's alerts from its earliest changed call onward.

    Earlier alerts are retained and determine the initial cooldown and numbering of the new ones.
    Alerts that no longer apply are returned with a null `alert_number`.
    """
    cutoffs_df = as_lookup(
        changed_df.groupBy("address").agg(F.min("call_datetime").alias("since"))
    )
    existing_alerts_df = alerts_df.join(cutoffs_df, "address")
    prior_state_df = (
        existing_alerts_df.filter("alert_at < since")
        .groupBy("address")
        .agg(
            (F.max("alert_at") + ALERT_COOLDOWN).alias("quiet_until"),
            F.max("alert_number").alias("standing"),
        )
    )
    recent_calls_df = calls.join(cutoffs_df, "address").filter(
        F.col("call_datetime") > F.col("since") - ALERT_WINDOW
    )
    candidates_df = (
        find_alert_candidates(recent_calls_df)
        .join(cutoffs_df.join(prior_state_df, "address", "left"), "address")
        .filter("alert_at >= greatest(since, quiet_until)")
    )
    alert_number = F.col("alert_number") + F.zeroifnull("standing")
    recomputed_df = (
        _apply_cooldown(candidates_df)
        .withColumn("alert_number", alert_number)
        .select(*ADDRESS_ALERTS.types)
    )
    affected_keys_df = existing_alerts_df.filter("alert_at >= since").select(
        *ADDRESS_ALERTS.key
    )
    return recomputed_df.join(affected_keys_df, list(ADDRESS_ALERTS.key), "full")


def _update_alerts(lake: Lake, calls: ChangeBatch) -> None:
    alerts_table = lake.table(ADDRESS_ALERTS)
    state = lake.table(_CALL_ADDRESSES).snapshot()
    if alerts_table.snapshot().load:
        changed_df = filter_calls_with_address(
            union_by_name([calls.added, calls.removed]).filter("passes")
        )
        lookback_start = F.array(F.col("call_datetime") - ALERT_WINDOW)
        recent_calls_df = state.starting(
            state.table.periods_of(changed_df, lookback_start)
        ).read()
        updates_df = recompute_alerts(
            filter_calls_with_address(recent_calls_df.filter("passes")),
            changed_df,
            alerts_table.read(),
        )
        alerts_table.merge(materialize(updates_df), remove_if=F.isnull("alert_number"))
    else:
        alerts_table.merge(
            address_alerts(filter_calls_with_address(state.read().filter("passes")))
        )


def start_alerts(
    lake: Lake, deliveries_df: DataFrame, trigger_interval: timedelta | None = None
) -> StreamingQuery:
    """Start the query that maintains `ADDRESS_ALERTS`, recomputing alerts that follow a late call."""
    calls = cleaned(lake, CALLS, bronze.usable(deliveries_df, CALLS)).select(
        *_CALL_ADDRESSES.types
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        record(lake.table(_CALL_ADDRESSES), batch_df)
        process_changes(
            lake, _CALL_ADDRESSES, ADDRESS_ALERTS, partial(_update_alerts, lake)
        )

    earliest_df = stream_earliest_deliveries(calls, _CALL_ADDRESSES)
    return start_query(
        lake, ADDRESS_ALERTS.name, earliest_df, process_batch, trigger_interval
    )


def stream_repeat_address_alerts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream calls and return alerts for addresses with 3+ calls in 24 hours, at most one a day."""
    lake = lake or Lake.scratch(spark)
    start_alerts(
        lake, InputReader(spark, data_dir).stream(CALLS.input_table)
    ).awaitTermination()
    return lake.read(ADDRESS_ALERTS)
