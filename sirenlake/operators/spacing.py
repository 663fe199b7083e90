"""Minimum-gap filtering: keep the first event, drop those that follow within the gap, and repeat.

The rule is sequential, so groups are counted first and each small group is scanned in a single
task. Large groups use pointer doubling instead: each event points to its earliest eligible
successor, and the chain from the first event is resolved in a logarithmic number of joins.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.operators.frames import union_by_name
from sirenlake.operators.materialize import (
    as_lookup_with_count,
    materialize,
    materialize_with_metrics,
    spool,
)
from sirenlake.operators.running import previous_max

MAX_SEQUENTIAL_GROUP_SIZE = 100_000


def filter_by_min_gap(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    min_gap: timedelta,
    max_sequential_group_size: int = MAX_SEQUENTIAL_GROUP_SIZE,
) -> DataFrame:
    """In time order, keep each row that is at least `min_gap` after the last kept row in its group.

    Timestamps must be unique within a group. Kept rows get a 1-based `position` in their group.
    """
    group_cols, df = list(group_cols), materialize(df)
    group_sizes = df.groupBy(*group_cols).count()
    large_groups, large_group_count = as_lookup_with_count(
        group_sizes.filter(F.col("count") > max_sequential_group_size)
    )
    if not large_group_count:
        return _filter_by_sequential_scan(df, group_cols, time_col, min_gap)
    small_group_rows = _filter_by_sequential_scan(
        df.join(large_groups, group_cols, "left_anti"), group_cols, time_col, min_gap
    )
    return union_by_name(
        [
            small_group_rows,
            _filter_by_pointer_doubling(
                df.join(large_groups, group_cols, "left_semi"),
                group_cols,
                time_col,
                min_gap,
            ),
        ]
    )


def _filter_by_sequential_scan(
    df: DataFrame, group_cols: list[str], time_col: str, min_gap: timedelta
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*group_cols, time_col)]
    sorted_events = F.sort_array(F.collect_list(F.struct(time_col, *other_cols)))

    def append_if_gap_elapsed(acc: Column, event: Column) -> Column:
        gap_elapsed = event[time_col] >= F.element_at(acc, -1)[time_col] + min_gap
        return F.when(gap_elapsed, F.array_append(acc, event)).otherwise(acc)

    filtered_events = F.aggregate(
        "moments", F.slice("moments", 1, 1), append_if_gap_elapsed
    )
    return (
        df.groupBy(*group_cols)
        .agg(sorted_events.alias("moments"))
        .select(*group_cols, F.posexplode(filtered_events).alias("place", "moment"))
        .select(*group_cols, "moment.*", (F.col("place") + 1).alias("position"))
    )


def _filter_by_pointer_doubling(
    df: DataFrame, group_cols: list[str], time_col: str, min_gap: timedelta
) -> DataFrame:
    event_key = [*group_cols, time_col]
    pointers = materialize(
        _find_successors(df.select(*event_key), group_cols, time_col, min_gap)
    )
    stride = 1
    chain = df.groupBy(*group_cols).agg(
        F.min(time_col).alias(time_col), F.lit(1).alias("position")
    )
    while True:
        successors = chain.join(pointers, event_key).select(
            *group_cols,
            F.col("target").alias(time_col),
            (F.col("position") + stride).alias("position"),
        )
        extended_chain = union_by_name([chain, successors]).hint("rebalance")
        chain, metrics = materialize_with_metrics(
            extended_chain, longest=F.max("position")
        )
        stride *= 2
        if metrics["longest"] < stride:
            return df.join(chain, event_key)
        next_hops = pointers.select(*event_key, "target").toDF(
            *group_cols, "target", "beyond"
        )
        doubled_pointers = pointers.join(next_hops, [*group_cols, "target"])
        pointers, _ = spool(
            doubled_pointers.select(*event_key, F.col("beyond").alias("target"))
        )


def _find_successors(
    events: DataFrame, group_cols: list[str], time_col: str, min_gap: timedelta
) -> DataFrame:
    """Add `target`, the first event time at least `min_gap` later; drop events that have none."""
    candidates = events.select(
        *group_cols,
        F.col(time_col).alias("at"),
        (-F.unix_micros(time_col)).alias("offer"),
    )
    probes = events.withColumn("at", F.col(time_col) + min_gap)
    # In descending order, the running max of negated times is the earliest event at or after `at`.
    timeline = previous_max(
        union_by_name([candidates, probes]),
        F.col("offer"),
        group=group_cols,
        order=[F.desc("at"), F.asc_nulls_last("offer")],
        name="best",
    )
    matches = timeline.dropna(subset=[time_col, "best"])
    return matches.select(
        *group_cols, time_col, F.timestamp_micros(-F.col("best")).alias("target")
    )
