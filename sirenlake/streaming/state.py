"""Streaming deduplication state and history tables for incidents.

Spark's state store keeps the earliest or latest delivery of every key. A key can reappear months
later, so this state never expires; it is stored in RocksDB on the executors' disks. Each batch's
deduplicated rows are also upserted into a time-partitioned history table, so results can be updated
without reading unchanged periods.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.feeds import Feed
from sirenlake.lake.spec import MONTHLY, TableSpec
from sirenlake.lake.store import Lake
from sirenlake.lake.table import Table
from sirenlake.layers import bronze, silver
from sirenlake.operators.materialize import materialize


def history_spec(
    name: str,
    source: str,
    key_cols: Sequence[str],
    time_col: str,
    extra_ddl: str,
    grain: str = MONTHLY,
) -> TableSpec:
    """Define a table with one delivery per string key: arrival columns, `time_col`, `extra_ddl`."""
    key_ddl = ", ".join(f"{column} string" for column in key_cols)
    schema = f"{key_ddl}, ingested_at timestamp, delivery_id bigint, {time_col} timestamp, {extra_ddl}"
    return TableSpec(
        "state", name, source, tuple(key_cols), schema, dated_by=time_col, grain=grain
    )


def cleaned(lake: Lake, feed: Feed, valid_deliveries_df: DataFrame) -> DataFrame:
    """Clean each delivery and add a `passes` flag for the silver quality checks.

    Failing rows are kept, because a rejected first delivery still takes precedence over later
    deliveries of the same key.
    """
    checked_df = silver.check(valid_deliveries_df, feed, lake.run_time)
    return checked_df.withColumn("passes", F.isnull("reason"))


def stream_earliest_deliveries(deliveries_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a stream of the earliest delivery seen so far for each key in a micro-batch."""
    return _deduplicate_deliveries(deliveries_df, spec, F.min_by)


def stream_latest_deliveries(deliveries_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a stream of the latest delivery seen so far for each key in a micro-batch."""
    return _deduplicate_deliveries(deliveries_df, spec, F.max_by)


def record(
    history_table: Table,
    deduped_df: DataFrame,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Upsert a deduplicated batch into its history table. `enrich` optionally adds columns."""
    deduped_df = materialize(deduped_df)
    periods = history_table.periods_of(
        deduped_df, F.array_append("days", F.lit(None).cast("date"))
    )
    history_table.merge(enrich(deduped_df) if enrich else deduped_df, periods=periods)


def _deduplicate_deliveries(
    deliveries_df: DataFrame,
    spec: TableSpec,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Keep one delivery per key. `days` lists the key's event dates, to locate its previous row."""
    value_struct = F.struct(
        *[name for name in deliveries_df.columns if name not in spec.key]
    )
    return (
        deliveries_df.groupBy(*spec.key)
        .agg(
            agg_func(value_struct, F.struct(*bronze.ARRIVAL_ORDER)).alias("winner"),
            F.collect_set(F.to_date(spec.dated_by)).alias("days"),
        )
        .select(*spec.key, "winner.*", "days")
    )
