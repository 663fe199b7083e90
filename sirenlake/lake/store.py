"""Access to the data lake's tables, watermarks and counters for a single run."""

import hashlib
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sirenlake.lake import sql_names
from sirenlake.lake.counters import CounterStore, CounterSpec
from sirenlake.lake.marks import WatermarkStore
from sirenlake.lake.spec import Quarantine, TableSpec
from sirenlake.lake.table import Snapshot, Table
from sirenlake.session import new_work_dir, prepare
from sirenlake.settings import DEFAULT_RUN_TIME
from sirenlake.sources.folders import HadoopFolder


def is_lake(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains lake tables rather than input tables."""
    return any(map(HadoopFolder(spark, folder).exists, ("bronze", "silver", "gold")))


@dataclass(frozen=True)
class Lake:
    """A data lake whose tables are stored under `root`.

    Attributes:
        run_time: Audit timestamp for written rows and the cutoff for future-dated records.
        database: Optional Spark catalog database. If set, every write to a gold table also
            updates the catalog table of the same name.
    """

    spark: SparkSession
    root: str
    run_time: datetime = DEFAULT_RUN_TIME
    database: str | None = None

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")
        prepare(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared work directory, for jobs that are not given one."""
        return cls(spark, new_work_dir(spark, "lake"))

    def table(self, spec: TableSpec) -> Table:
        """Return the table for a spec. It is empty until the first write."""
        location = f"{self.root}/{spec.layer}/{spec.name}"
        after_commit = self.sql_name if self.database and spec.layer == "gold" else None
        return Table(self.spark, location, spec, self.run_time, after_commit)

    def read(self, spec: TableSpec | Quarantine, lineage: bool = False) -> DataFrame:
        """Read the current rows of a table or quarantine, optionally with lineage columns."""
        if isinstance(spec, Quarantine):
            return self.table(spec.table).snapshot().rejected(lineage)
        return self.table(spec).read(lineage)

    def sql_name(self, snapshot: Snapshot) -> str:
        """Return a built table's Spark catalog name, registering or updating it if needed.

        If `database` is not set, the database name is derived from the lake's location.
        """
        root = HadoopFolder(self.spark, self.root).absolute()
        database = (
            self.database
            or f"sirenlake_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
        )
        return sql_names.publish(snapshot, database, f"{root}/catalog")

    @property
    def marks(self) -> WatermarkStore:
        """The watermark store for incremental loads."""
        return WatermarkStore(self.spark, f"{self.root}/marks")

    def counters(self, spec: CounterSpec) -> CounterStore:
        """Return the counter store for a spec."""
        return CounterStore(self.spark, f"{self.root}/counters/{spec.name}", spec)

    def stream_checkpoint(self, query_name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self.root}/checkpoints/{query_name}"
