"""Table specifications: schema, primary key and partitioning."""

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHLY, DAILY = "yyyy-MM", "yyyy-MM-dd"

# Partition names for rows without a timestamp and for quarantined records.
UNDATED, REJECTED = "undated", "rejected"

# Lineage columns on every stored row: its source, creation and update times, and the load that
# wrote it. The row hash (`_digest`) lets a merge skip unchanged rows without reading their values.
LINEAGE_TYPES = {
    "_source": "string",
    "_created_at": "timestamp",
    "_updated_at": "timestamp",
    "_load": "string",
    "_digest": "bigint",
}


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema string into an ordered mapping of column names to data types."""
    return dict(column.split() for column in re.split(r",\s", schema))


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage settings of a lake table.

    Attributes:
        layer: The lake directory that contains the table.
        name: The table name, unique within the lake.
        source: The upstream source, recorded on each row for lineage.
        key: The non-null primary key columns.
        schema: The columns as a DDL schema string.
        check_key: Whether every write is checked for duplicate keys before it is committed.
        grows: Whether the table grows with incident volume. Other tables are fully rewritten.
        dated_by: The timestamp column to partition by, for tables queried by time range. These
            tables are also treated as growing.
        grain: The partition granularity, monthly or daily.
        rejects: The DDL schema of rejected records, if the table has a `Quarantine`.
    """

    layer: str
    name: str
    source: str
    key: tuple[str, ...]
    schema: str
    check_key: bool = False
    grows: bool = False
    dated_by: str | None = None
    grain: str = MONTHLY
    rejects: str | None = None

    def period_of(self, time_col: Column | str) -> Column:
        """Return the partition name for a timestamp."""
        return F.coalesce(F.date_format(time_col, self.grain), F.lit(UNDATED))

    @property
    def partition(self) -> Column:
        """An expression for each row's partition name."""
        date_partition = (
            self.period_of(self.dated_by) if self.dated_by else F.lit(UNDATED)
        )
        return (
            F.nvl2("_rejected", F.lit(REJECTED), date_partition)
            if self.rejects
            else date_partition
        )

    @property
    def is_large(self) -> bool:
        """Whether writes add directories and downstream tables can read changes incrementally."""
        return self.grows or bool(self.dated_by)

    @cached_property
    def types(self) -> dict[str, str]:
        """The data type of each column, in schema order."""
        return parse_column_types(self.schema)

    @property
    def value_columns(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.types if name not in self.key]

    @cached_property
    def stored_types(self) -> dict[str, str]:
        """The data type of each stored column, including lineage columns."""
        if not self.rejects:
            return self.types | LINEAGE_TYPES
        return self.types | {"_rejected": f"struct<{self.rejects}>"} | LINEAGE_TYPES

    @property
    def stored_schema(self) -> str:
        """`stored_types` as a DDL schema string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.stored_types.items()
        )


@dataclass(frozen=True)
class Quarantine:
    """A table's rejected records: the rows whose `_rejected` struct is not null.

    They are stored in a partition of the same table, so one pass writes both valid and rejected
    rows, and a record whose validation result changes moves between partitions in a single commit.
    """

    name: str
    table: TableSpec
