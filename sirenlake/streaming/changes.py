"""Change data capture for stored tables: loads are read as a checkpointed file stream."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenlake.lake.spec import TableSpec
from sirenlake.lake.store import Lake
from sirenlake.lake.table import existing_value
from sirenlake.operators.frames import union_by_name, totals
from sirenlake.streaming.runner import catch_up

# Aggregates rows by key. All non-key output columns must be additive counts.
CountFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ChangeBatch:
    """A micro-batch of the rows `added` to and `removed` from a table by complete loads.

    An updated row appears in both: its new values in `added` and its old values in `removed`.
    """

    batch: int
    key: tuple[str, ...]
    added: DataFrame
    removed: DataFrame

    def latest(self) -> DataFrame:
        """Return the latest row per changed key, or a tombstone marked `withdrawn` if deleted."""
        upserts_df = self.added.join(self.removed, [*self.key, "_load"], "left_anti")
        deletes_df = (
            self.removed.select(*self.key)
            .distinct()
            .join(upserts_df, list(self.key), "left_anti")
        )
        changes_by_delete_flag = {False: upserts_df, True: deletes_df}
        return union_by_name(
            df.withColumn("withdrawn", F.lit(is_deleted))
            for is_deleted, df in changes_by_delete_flag.items()
        )

    def differences(
        self, count_fn: CountFunction, group_columns: Sequence[str]
    ) -> DataFrame:
        """Return the net change in each count from `count_fn`, grouped by `group_columns`."""
        added_counts_df = count_fn(self.added)
        removed_counts_df = count_fn(self.removed)
        count_columns = [
            name for name in added_counts_df.columns if name not in group_columns
        ]
        removed_counts_df = removed_counts_df.withColumns(
            {name: -F.col(name) for name in count_columns}
        )
        return (
            union_by_name([added_counts_df, removed_counts_df])
            .groupBy(*group_columns)
            .agg(*totals(*count_columns))
        )


def process_changes(
    lake: Lake,
    source: TableSpec,
    target: TableSpec,
    handler: Callable[[ChangeBatch], None],
    columns: Sequence[str] | None = None,
) -> None:
    """Call `handler` with all changes to `source` that have not yet been applied to `target`.

    Progress is tracked by file rather than by row timestamp, so late rows are never missed. `columns`
    limits the columns read. `target` is marked as built afterwards, even if there were no changes.
    """
    table = lake.table(source)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Most tables are append-only, and `limit(0)` lets Spark optimize away the empty branch.
        removed_df = (
            batch_df.filter("_is_old")
            if table.snapshot().has_old_rows
            else batch_df.limit(0)
        )
        handler(
            ChangeBatch(
                batch_id, source.key, batch_df.filter("NOT _is_old"), removed_df
            )
        )

    changes_df = table.stream().selectExpr(*columns or source.types, "_load", "_is_old")
    catch_up(lake, f"{target.name}_from_{source.name}", changes_df, process_batch)
    lake.table(target).create()


def refresh_counts(
    lake: Lake,
    source: TableSpec,
    target: TableSpec,
    count_fn: CountFunction,
    columns: Sequence[str],
) -> None:
    """Incrementally maintain `target` as the result of `count_fn` over `columns` of `source`.

    A group is deleted when its first count drops to 0. The batch id is committed atomically with
    the counts, so a retried or resumed run neither loses nor double-counts rows.
    """
    table = lake.table(target)
    first_count_column = target.value_columns[0]
    updated_counts = {
        name: F.col(name) + F.zeroifnull(existing_value(name))
        for name in target.value_columns
    }

    def apply_changes(changes: ChangeBatch) -> None:
        deltas_df = changes.differences(count_fn, target.key)
        if changes.batch == 0:
            table.replace(
                deltas_df.filter(F.col(first_count_column) > 0), changes.batch
            )
        elif table.snapshot().batch is None:
            # A backfill overwrote the counts, so the deltas no longer apply. Recompute in full.
            table.replace(count_fn(lake.read(source)), changes.batch)
        else:
            table.merge(
                deltas_df,
                values=updated_counts,
                remove_if=updated_counts[first_count_column] == 0,
                batch=changes.batch,
            )

    process_changes(lake, source, target, apply_changes, columns)
