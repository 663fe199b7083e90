"""Many-to-one lookup joins that tolerate arbitrary key skew."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenlake.operators.frames import count_by
from sirenlake.operators.materialize import (
    fits_broadcast,
    estimate_row_bytes,
    spool,
    spool_with_metrics,
)

ROWS_PER_SALT = 200_000

# Caps the size of the hot key broadcast. Any key beyond the cap has under 1/100,000 of the rows.
_MAX_SALTED_KEYS = 100_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table whose first column is a unique join key."""

    table: DataFrame
    count: int
    size_bytes: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        """Write `rows` to the shared directory, recording the row count and estimated size."""
        table, metrics = spool_with_metrics(
            rows, count=F.count("*"), size=F.sum(estimate_row_bytes(rows.columns))
        )
        return cls(table, metrics["count"], metrics["size"] or 0)

    def named(self, *columns: str) -> "Lookup":
        """Return a copy of this lookup with its columns renamed."""
        return replace(self, table=self.table.toDF(*columns))

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add the lookup columns to `rows` with an inner or left join on the key.

        The table is broadcast if it fits the broadcast limit. Otherwise hot keys in `rows` are
        salted, with the number of salts proportional to each key's row count.
        """
        join_key = self.table.columns[0]
        if fits_broadcast(self.size_bytes):
            return rows.join(F.broadcast(self.table), join_key, how)

        hot_keys, _ = spool(
            count_by(rows, join_key, name="_rows")
            .select(join_key, F.ceil(F.col("_rows") / ROWS_PER_SALT).alias("_salts"))
            .filter(F.col("_salts") > 1)
            .orderBy(F.desc("_salts"))
            .limit(_MAX_SALTED_KEYS)
        )
        num_salts = F.coalesce("_salts", F.lit(1))
        salted_rows = rows.join(F.broadcast(hot_keys), join_key, "left").withColumn(
            "_salts", F.pmod(F.xxhash64(*rows.columns), num_salts)
        )
        replicated_lookup = self.table.join(
            F.broadcast(hot_keys), join_key, "left"
        ).withColumn("_salts", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        return salted_rows.join(replicated_lookup, [join_key, "_salts"], how).drop(
            "_salts"
        )
