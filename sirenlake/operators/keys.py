"""Key-based filtering of a large table, without shuffling or sorting the non-matching rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.operators.materialize import (
    fits_broadcast,
    materialize_with_metrics,
    estimate_row_bytes,
)

# Maximum number of keys to inline in the scan filter as an IN list.
MAX_INLINE_KEYS = 500


@dataclass(frozen=True)
class KeySet:
    """A materialized set of keys with size statistics.

    Small sets are pushed down to the Parquet reader as an IN list, so Bloom filters and statistics
    can skip most row groups. Larger sets are pushed down as a range and then semi-joined, using a
    broadcast join if they fit the broadcast limit and a shuffle join otherwise.
    """

    keys: DataFrame
    count: int
    is_small: bool
    scan_filter: Column

    @classmethod
    def of(cls, keys: DataFrame) -> "KeySet":
        """Build a key set from all columns of `keys`.

        Duplicate rows are allowed. The first column must be a string or numeric column.
        """
        first_col = F.col(keys.columns[0])
        size_bytes = F.sum(estimate_row_bytes(keys.columns))
        keys, metrics = materialize_with_metrics(
            keys,
            count=F.count("*"),
            size=size_bytes,
            low=F.min(first_col),
            high=F.max(first_col),
        )
        if metrics["count"] <= MAX_INLINE_KEYS:
            scan_filter = first_col.isin(
                *{value for (value,) in keys.select(first_col).collect()}
            )
        else:
            scan_filter = first_col.between(metrics["low"], metrics["high"])
        return cls(keys, metrics["count"], fits_broadcast(metrics["size"]), scan_filter)

    def select_from(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is in this set."""
        df = df.filter(self.scan_filter)
        if self.count <= MAX_INLINE_KEYS and len(self.keys.columns) == 1:
            return df
        return df.join(self.sized(self.keys), self.keys.columns, "left_semi")

    def sized(self, key_subset: DataFrame) -> DataFrame:
        """Add a broadcast hint to `key_subset` if the full key set fits the broadcast limit."""
        return F.broadcast(key_subset) if self.is_small else key_subset
