"""Skew-resistant running aggregates that do not need a whole group in one task.

Rows are range-partitioned by their group and sort columns, giving partitions of similar size
regardless of skew. Each partition is aggregated independently, and a group that spans several
partitions carries one value over from each to the next.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenlake.operators.materialize import materialize

Order = Sequence[str | Column]


def running_total(
    rows: DataFrame, value: Column, *, group: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add column `name` with the cumulative sum of `value` per group, including the current row.

    Group keys must not be null, and `order` must be unique within each group.
    """
    partial_aggs = _aggregate_by_range_partition(
        rows, F.sum, value, group, order, through=Window.currentRow
    )
    return partial_aggs.select(
        *rows.columns, (F.col("_inside") + F.zeroifnull("_before")).alias(name)
    )


def previous_max(
    rows: DataFrame, value: Column, *, group: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add column `name` with the max `value` of the group's preceding rows (null for the first).

    Group keys must not be null, and `order` must be unique within each group.
    """
    partial_aggs = _aggregate_by_range_partition(
        rows, F.max, value, group, order, through=-1
    )
    return partial_aggs.select(
        *rows.columns, F.greatest("_inside", "_before").alias(name)
    )


def _aggregate_by_range_partition(
    rows: DataFrame,
    agg_fn: Callable[[Column | str], Column],
    value: Column,
    group: Sequence[str],
    order: Order,
    through: int,
) -> DataFrame:
    """Add the running aggregate within a partition (`_inside`) and over prior ones (`_before`)."""
    partitioned = rows.repartitionByRange(*group, *order)
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    partition_key = [*group, "_range"]
    start = Window.unboundedPreceding
    local_window = (
        Window.partitionBy(*partition_key).orderBy(*order).rowsBetween(start, through)
    )
    carryover_window = (
        Window.partitionBy(*group).orderBy("_range").rowsBetween(start, -1)
    )

    # At most one row per partition, since only its first group can start in an earlier partition.
    carryover = (
        partitioned.groupBy(*partition_key)
        .agg(agg_fn(value).alias("_whole"))
        .select(
            *partition_key, agg_fn("_whole").over(carryover_window).alias("_before")
        )
        .filter(F.isnotnull("_before"))
    )
    local_aggs = partitioned.withColumn("_inside", agg_fn(value).over(local_window))
    return local_aggs.join(F.broadcast(carryover), partition_key, "left")
