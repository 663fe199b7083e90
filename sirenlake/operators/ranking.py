"""Top-N selection, deduplication by key and row numbering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenlake.operators.running import Order, running_total


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `position`.

    Spark also applies the limit before the shuffle, so each task shuffles at most `n` rows per
    group, even for a skewed group.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def first_per_key(df: DataFrame, key_cols: Sequence[str], order: Order) -> DataFrame:
    """Return the first row for each key. Columns unused downstream are still pruned at the scan."""
    return top_per_group(df, key_cols, order, 1).drop("position")


def top(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the first `n` rows overall, with a 1-based `position`."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def with_global_position(df: DataFrame, order: Order) -> DataFrame:
    """Add a global 1-based `position`, using range partitioning to avoid a single-task window."""
    numbered = running_total(df, F.lit(1), group=[], order=order, name="position")
    return numbered.withColumn("position", F.col("position").cast("int"))
