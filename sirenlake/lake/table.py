"""Keyed tables stored as plain Parquet folders and tracked by a pointer file.

Each write, called a load, is staged in a hidden folder and committed by renaming it, so a job that
fails earlier leaves the table unchanged. The pointer file lists the table's current folders, which
readers scan directly. A load of a large table has up to three parts: `new` (inserted or updated
rows), `old` (replaced or deleted rows) and `same` (unchanged rows copied from rewritten folders).
Downstream layers read `new` and `old` as a change feed through a standard file stream.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.times import Period
from sirenlake.lake.spec import LINEAGE_TYPES, REJECTED, TableSpec
from sirenlake.operators.frames import create_empty_df, union_by_name
from sirenlake.operators.keys import KeySet
from sirenlake.operators.materialize import (
    MetricsObserver,
    as_lookup,
    materialize_with_metrics,
)
from sirenlake.operators.rules import count_and_check_unique
from sirenlake.sources.folders import HadoopFolder

POINTER_FILE = "current.json"

# Maximum folders per period in one load. Changing a row rewrites only the folder containing it.
_PIECES = 64
_ROW_FOLDER_EXPR = (
    "substring_index(substring_index(_metadata.file_path, '/', -5), '/', 4)"
)

# Each row group gets the smallest Bloom filter, from 1 KiB to 1 MiB, that fits its keys.
_BLOOM_FILTER_SIZES = 11


class TableNotBuiltError(LookupError):
    """Raised when a query requires a table that has never been written."""


class ConcurrentWriteError(RuntimeError):
    """Raised when a write is aborted because another job committed to the table first."""


def existing_value(column: str) -> Column:
    """Reference a column of the matched target row in `Table.merge`; null if there is no match."""
    return F.col(f"_stored_{column}")


def period_of(folder: str) -> str:
    """Extract the `period` partition value from a table folder path."""
    return folder.partition("/period=")[2].partition("/")[0]


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table. DataFrames read from it are not affected by later writes.

    Attributes:
        load: Name of the latest load, or None if the table has never been written.
        folders: Data folders included in the snapshot.
        batch: ID of the last micro-batch applied to the table's counts.
        has_old_rows: Whether any row has ever been updated or deleted.
    """

    table: "Table"
    load: str | None = None
    folders: tuple[str, ...] = ()
    batch: int | None = None
    has_old_rows: bool = False

    def read(self, lineage: bool = False) -> DataFrame:
        """Read one row per key, optionally with lineage columns."""
        df = self.only(lambda folder: period_of(folder) != REJECTED).scan()
        return df.selectExpr(*self.table.spec.types, *LINEAGE_TYPES if lineage else [])

    def rejected(self, lineage: bool = False) -> DataFrame:
        """Read the table's quarantined records."""
        df = self.within([REJECTED]).scan()
        return df.selectExpr("_rejected.*", *LINEAGE_TYPES if lineage else [])

    def during(self, period: Period) -> DataFrame:
        """Read one period of a date-partitioned table, pruning other folders before listing."""
        overlapping = self.only(lambda folder: period.overlaps(period_of(folder)))
        return overlapping.read().filter(period.holds(self.table.spec.dated_by))

    def within(self, periods: Collection[str] | None) -> "Snapshot":
        """Prune the snapshot to the given periods. None keeps all periods."""
        return self.only(lambda folder: periods is None or period_of(folder) in periods)

    def starting(self, periods: Collection[str]) -> "Snapshot":
        """Prune to the earliest given period and all later ones; empty if `periods` is empty."""
        earliest = min(periods, default=None)
        return self.only(
            lambda folder: earliest is not None and period_of(folder) >= earliest
        )

    def holding(self, keys: KeySet) -> "Snapshot":
        """Prune to the folders containing any of the keys, scanning only the key columns."""
        matched_folders = (
            keys.select_from(self._located())
            .agg(F.collect_set("_folder"))
            .collect()[0][0]
        )
        return self.only(set(matched_folders).__contains__)

    def only(self, predicate: Callable[[str], bool]) -> "Snapshot":
        """Prune the snapshot to the folders that satisfy the predicate."""
        return replace(self, folders=tuple(filter(predicate, self.folders)))

    def scan(self) -> DataFrame:
        """Read all stored rows and columns from the snapshot's folders."""
        spark, spec = self.table.spark, self.table.spec
        if not self.folders:
            return create_empty_df(spark, spec.stored_types)
        paths = [f"{self.table.location}/{folder}" for folder in self.folders]
        return spark.read.schema(spec.stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def matching(
        self, source_df: DataFrame, keys: KeySet | None, how: str = "left"
    ) -> DataFrame:
        """Join source rows to the table by key, exposing target columns through `existing_value`.

        Unused target columns are not read. If given, the source `keys` pre-filter the target rows.
        """
        target_df, key_columns = self._located(), list(self.table.spec.key)
        if keys and self.folders:
            target_df = keys.select_from(target_df)
        prefixed_columns = [f"{name} AS _stored_{name}" for name in target_df.columns]
        return source_df.join(
            target_df.selectExpr(*key_columns, *prefixed_columns), key_columns, how
        )

    def _located(self) -> DataFrame:
        folder_expr = _ROW_FOLDER_EXPR if self.folders else "string(NULL)"
        return self.scan().selectExpr("*", f"{folder_expr} AS _folder")


@dataclass(frozen=True)
class _WriteContext:
    """The load name and options for a single write. See `Table.merge` for the options."""

    update_if: Column | bool = True
    remove_if: Column | bool = False
    values: Mapping[str, Column] | None = None
    batch: int | None = None
    meter: MetricsObserver | None = None
    name: str = field(default_factory=lambda: f"load-{uuid.uuid4().hex[:16]}")


class Table:
    """A stored table with a unique key. Supports a single writer and concurrent readers."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        run_time: datetime,
        after_commit: Callable[[Snapshot], object] | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self._home = HadoopFolder(spark, location)
        self.location = self._home.absolute()
        self._run_time = run_time
        self._after_commit = after_commit

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, which is empty if the table has never been written."""
        if not self._home.exists(POINTER_FILE):
            return Snapshot(self)
        pointer = json.loads(self._home.read(POINTER_FILE))
        entry = pointer[
            "after" if self._home.exists(pointer["after"]["load"]) else "before"
        ]
        return Snapshot(self, **entry | {"folders": tuple(entry["folders"])})

    def built(self) -> Snapshot:
        """Return the current snapshot, even if empty; raise `TableNotBuiltError` if never built."""
        if not (current := self.snapshot()).load:
            raise TableNotBuiltError(
                f"{self.spec.name} has never been built in {self.location}"
            )
        return current

    def read(self, lineage: bool = False) -> DataFrame:
        """Read the current rows. The result is empty if the table has never been written."""
        return self.snapshot().read(lineage)

    def stream(self) -> DataFrame:
        """Stream a large table's change feed. `_is_old` flags replaced or deleted rows."""
        reader = self.spark.readStream.schema(
            f"{self.spec.stored_schema}, _is_old boolean"
        )
        df = reader.parquet(
            f"{self.location}/load-*/part={{new,old}}", recursiveFileLookup=True
        )
        return df.filter(F.isnull("_rejected")) if self.spec.rejects else df

    def periods_of(self, df: DataFrame, timestamps: Column) -> set[str]:
        """Return this table's distinct period values for the `timestamps` array column."""
        periods_df = df.select(
            F.explode(F.transform(timestamps, self.spec.period_of))
        ).distinct()
        return {period for (period,) in periods_df.collect()}

    def create(self) -> None:
        """Mark the table as built by committing an empty load if it has never been written."""
        if not (current := self.snapshot()).load:
            self._home.create(staging_dir := self._home.draft_name())
            self._commit(
                staging_dir, current, replace(current, load=_WriteContext().name)
            )

    def replace(self, source_df: DataFrame, batch: int | None = None) -> int:
        """Overwrite a small table and return the number of changed keys."""
        if self.spec.is_large:
            raise ValueError(f"{self.spec.name} is too large to be replaced whole")
        return self._rewrite(
            source_df, self.snapshot(), _WriteContext(batch=batch), remove_others=True
        )

    def insert_new(self, source_df: DataFrame) -> int:
        """Insert rows whose key does not exist yet and return the number inserted."""
        return self.merge(source_df, update_if=False)

    def merge(
        self,
        source_df: DataFrame,
        *,
        update_if: Column | bool = True,
        remove_if: Column | bool = False,
        values: Mapping[str, Column] | None = None,
        periods: Collection[str] | None = None,
        batch: int | None = None,
        meter: MetricsObserver | None = None,
    ) -> int:
        """Upsert or delete rows by key, preserving creation timestamps.

        Args:
            source_df: At most one row per key. The expressions below can use its columns and
                `existing_value`. Keys are read in a separate pass, so materialize it first if it
                is expensive to compute.
            update_if: Condition for updating a matched row. Identical rows are never updated.
            remove_if: Condition for deleting a key or skipping its insert. Takes precedence over
                `update_if`.
            values: Column expressions to use instead of the values in `source_df`.
            periods: The only periods that can contain the keys, if known. Pass an empty
                collection if all keys are known to be new.
            batch: Micro-batch ID that makes the write idempotent. It is committed atomically
                with the rows.
            meter: Metrics observed over all source rows during the write. Large tables only.

        Returns:
            The number of keys inserted, updated or deleted.
        """
        current = self.snapshot()
        if batch is not None and batch == current.batch:
            return 0
        context = _WriteContext(
            update_if,
            remove_if,
            values,
            current.batch if batch is None else batch,
            meter,
        )
        if not self.spec.is_large:
            return self._rewrite(source_df, current, context)

        pruned, keys = current.within(periods), None
        if pruned.folders:
            keys = KeySet.of(source_df.select(*self.spec.key))
            pruned = pruned.holding(keys)
        flagged_df = self._judged(pruned.matching(source_df, keys), context)
        return (self._revise if pruned.folders else self._append)(
            flagged_df, current, context
        )

    def _judged(self, joined_df: DataFrame, context: _WriteContext) -> DataFrame:
        """Add lineage, cast to the storage schema, and set the `_remove` and `_changes` flags."""
        values = dict(context.values or {})
        created_at = values.pop("_created_at", F.lit(self._run_time))
        enriched_df = joined_df.withColumns(
            {
                "_update": F.lit(context.update_if).eqNullSafe(True),
                "_remove": F.lit(context.remove_if).eqNullSafe(True),
                "_source": F.lit(self.spec.source),
                "_created_at": F.coalesce(existing_value("_created_at"), created_at),
                "_updated_at": F.lit(self._run_time),
                "_load": F.lit(context.name),
                **values,
            }
        )
        types = self.spec.stored_types
        column_exprs = {
            name: f"CAST({name} AS {data_type})" for name, data_type in types.items()
        }
        hash_columns = [
            name
            for name in types
            if name not in LINEAGE_TYPES and types[name] != "variant"
        ]
        hash_args = ", ".join(
            f"{column_exprs[name]}, isnull({name})" for name in hash_columns
        )
        column_exprs["_digest"] = f"xxhash64({hash_args})"
        needs_update = "_update AND _digest <> _stored__digest"
        is_changed = F.expr(
            f"IF(_stored__digest IS NULL, NOT _remove, _remove OR {needs_update})"
        )
        typed_df = enriched_df.withColumns(
            {name: F.expr(expr) for name, expr in column_exprs.items()}
        )
        return typed_df.withColumn("_changes", is_changed)

    def _rewrite(
        self,
        source_df: DataFrame,
        current: Snapshot,
        context: _WriteContext,
        remove_others: bool = False,
    ) -> int:
        """Merge into a small table by rewriting it in full as a single folder."""
        in_source = F.isnotnull("_is_given")
        spec = self.spec
        context = replace(
            context,
            update_if=in_source & context.update_if,
            remove_if=F.when(in_source, context.remove_if).otherwise(remove_others),
        )
        tagged_df = source_df.withColumn("_is_given", F.lit(True))
        joined_df = current.matching(
            tagged_df, None, "full" if current.folders else "left"
        )
        observer = MetricsObserver(count=F.count_if("_changes"))
        staging_dir = self._home.draft_name()
        merge_exprs = [
            f"IF(_changes, {name}, _stored_{name}) AS {name}"
            for name in spec.stored_types
        ]
        flagged_df = observer.attach(self._judged(joined_df, context))
        flagged_df.filter("NOT _remove").selectExpr(*merge_exprs).write.parquet(
            f"{self.location}/{staging_dir}/rows"
        )

        change_count = observer.values["count"]
        if change_count or not current.load or context.batch != current.batch:
            self._check_key(f"{staging_dir}/rows")
            new_snapshot = Snapshot(
                self, context.name, (f"{context.name}/rows",), context.batch
            )
            self._commit(staging_dir, current, new_snapshot)
        else:
            self._home.discard(staging_dir)
        return change_count

    def _append(
        self, flagged_df: DataFrame, current: Snapshot, context: _WriteContext
    ) -> int:
        """Append rows in a single pass when none of their keys exist in the table."""
        observer = MetricsObserver(count=F.count_if("_changes"))
        rebalanced_df = self._gathered(flagged_df)
        observed_df = observer.attach(
            context.meter.attach(rebalanced_df) if context.meter else rebalanced_df
        )
        staging_dir = self._write(
            observed_df.filter("_changes").withColumn("part", F.lit("new"))
        )
        if (change_count := observer.values["count"]) or not current.load:
            self._commit_parts(staging_dir, current, current, context)
        else:
            self._home.discard(staging_dir)
        return change_count

    def _revise(
        self, flagged_df: DataFrame, current: Snapshot, context: _WriteContext
    ) -> int:
        """Apply changes with copy-on-write, rewriting only folders with updated or deleted rows."""
        columns = list(self.spec.stored_types)
        key_columns = list(self.spec.key)
        flagged_df = context.meter.attach(flagged_df) if context.meter else flagged_df
        changes_df, metrics = materialize_with_metrics(
            flagged_df.filter("_changes").select(
                *columns, "_remove", existing_value("_folder")
            ),
            count=F.count("*"),
            folders=F.collect_set(existing_value("_folder")),
        )
        if not metrics["count"]:
            return 0
        parts = [
            changes_df.filter("NOT _remove").select(
                *columns, F.lit("new").alias("part")
            )
        ]
        retained = current
        if affected_folders := set(metrics["folders"]):
            matched_df = changes_df.filter(existing_value("_folder").isNotNull())
            old_keys_df = as_lookup(
                matched_df.select(*key_columns, F.lit("old").alias("part"))
            )
            existing_df = (
                current.only(affected_folders.__contains__)
                .scan()
                .join(old_keys_df, key_columns, "left")
            )
            parts.append(existing_df.select(*columns, "part").fillna("same", "part"))
            retained = replace(
                current.only(lambda folder: folder not in affected_folders),
                has_old_rows=True,
            )
        self._commit_parts(
            self._write(self._gathered(union_by_name(parts))),
            current,
            retained,
            context,
        )
        return metrics["count"]

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Add the `period` column and rebalance date-partitioned data on it for even task sizes."""
        df = df.withColumn("period", self.spec.partition)
        return df.hint("rebalance", "period") if self.spec.dated_by else df

    def _write(self, df: DataFrame) -> str:
        """Stage rows sorted by key and partitioned by `part`, `period` and `piece`."""
        staging_dir = self._home.draft_name()
        partition_columns = ("part", "period", "piece")
        key_columns = self.spec.key
        options = {
            "parquet.bloom.filter.adaptive.enabled": True,
            f"parquet.bloom.filter.enabled#{key_columns[0]}": True,
            f"parquet.bloom.filter.candidates.number#{key_columns[0]}": _BLOOM_FILTER_SIZES,
        }
        extra_exprs = (
            "part = 'old' AS _is_old",
            f"spark_partition_id() % {_PIECES} AS piece",
        )
        output_df = df.selectExpr(
            *self.spec.stored_types, "part", "period", *extra_exprs
        )
        writer = output_df.sortWithinPartitions(
            *partition_columns, *key_columns
        ).write.options(**options)
        writer.parquet(
            f"{self.location}/{staging_dir}", partitionBy=list(partition_columns)
        )
        return staging_dir

    def _check_key(self, folder: str) -> None:
        if self.spec.check_key and self._home.exists(folder):
            reader = self.spark.read.schema(self.spec.schema).option(
                "recursiveFileLookup", True
            )
            count_and_check_unique(
                reader.parquet(f"{self.location}/{folder}"),
                self.spec.key,
                self.spec.name,
            )

    def _commit_parts(
        self,
        staging_dir: str,
        before: Snapshot,
        retained: Snapshot,
        context: _WriteContext,
    ) -> None:
        self._check_key(f"{staging_dir}/part=new")
        staged_folders = self._home.matches(
            f"{staging_dir}/part={{new,same}}/period=*/piece=*"
        )
        folders = (
            *retained.folders,
            *[folder.replace(staging_dir, context.name) for folder in staged_folders],
        )
        after = replace(
            retained, load=context.name, folders=folders, batch=context.batch
        )
        self._commit(staging_dir, before, after)

    def _commit(self, staging_dir: str, before: Snapshot, after: Snapshot) -> None:
        """Update the pointer file, then rename the staging folder. Readers use the `before` entry
        until the rename, so the load becomes visible to batch and streaming readers atomically.
        """

        def to_entry(snapshot: Snapshot) -> dict[str, Any]:
            return {
                name: value for name, value in vars(snapshot).items() if name != "table"
            }

        if self.snapshot().load != before.load:
            raise ConcurrentWriteError(
                f"Another job has written {self.location} in the meantime"
            )
        self._home.put_text(
            POINTER_FILE,
            json.dumps({"before": to_entry(before), "after": to_entry(after)}),
        )
        self._home.publish(staging_dir, after.load)
        if self._after_commit:
            self._after_commit(after)
