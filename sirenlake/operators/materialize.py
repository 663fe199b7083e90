"""Lineage truncation that survives executor loss, and size-checked broadcasts."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sirenlake.session import new_work_dir, get_shared_dir
from sirenlake.sources.folders import HadoopFolder

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


class MetricsObserver:
    """Collects named aggregate metrics during an existing job, without an extra pass."""

    def __init__(self, **metrics: Column) -> None:
        self._measures = [metric.alias(name) for name, metric in metrics.items()]
        self._observation = Observation()

    def attach(self, rows: DataFrame) -> DataFrame:
        """Observe `rows`. Attach after the last shuffle so that retries do not double-count."""
        return rows.observe(self._observation, *self._measures)

    @property
    def values(self) -> dict[str, Any]:
        """The metric values. Blocks until the observed DataFrame has been computed."""
        return self._observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory for reuse without recomputation."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also compute aggregate metrics in the same pass."""
    observer = MetricsObserver(**metrics)
    return materialize(observer.attach(rows)), observer.values


def spool(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write `rows` to the shared directory as Parquet; return the reloaded DataFrame and row count.

    Use this for iterative self-joins. A checkpoint retains Spark's size estimate, which each
    self-join squares until query planning stalls; a Parquet table reports its actual size.
    """
    rows, metrics = spool_with_metrics(rows, count=F.count("*"))
    return rows, metrics["count"]


def spool_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `spool`, but compute the given aggregate metrics in the same pass."""
    spark = rows.sparkSession
    observer = MetricsObserver(**metrics)
    scratch_dir = _scratch_dir.get()
    path = (
        f"{scratch_dir}/rows-{uuid.uuid4().hex}"
        if scratch_dir
        else new_work_dir(spark, "rows")
    )
    observer.attach(rows).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), observer.values


@contextmanager
def discarding_spools(spark: SparkSession) -> Iterator[Context]:
    """On exit, delete the tables that this thread spooled inside the block.

    Yields the outer context: use `outer_context.run(spool, rows)` for tables that must outlive it.
    """
    outer_context = copy_context()
    folder = HadoopFolder(spark, new_work_dir(spark, "scratch"))
    temp_name = folder.draft_name()
    token = _scratch_dir.set(f"{folder.location}/{temp_name}")
    try:
        yield outer_context
    finally:
        _scratch_dir.reset(token)
        folder.discard(temp_name)


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Conservatively estimate the bytes per row that these columns occupy in a broadcast."""
    return F.octet_length(F.struct(*columns).cast("string")) + _ROW_OVERHEAD_BYTES


def fits_broadcast(size_bytes: int | None) -> bool:
    """Return whether a sum of `estimate_row_bytes` (None for no rows) fits the broadcast limit."""
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def as_lookup_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `as_lookup`, but also return the row count."""
    rows, metrics = materialize_with_metrics(
        rows, count=F.count("*"), size=F.sum(estimate_row_bytes(rows.columns))
    )
    return F.broadcast(rows) if fits_broadcast(metrics["size"]) else rows, metrics[
        "count"
    ]


def as_lookup(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for a join with a much larger DataFrame that may have hot keys.

    If small enough, `rows` is broadcast to avoid shuffling the large side. Otherwise materializing
    gives it a shuffle of its own, which Spark needs in order to split a skewed join.
    """
    return as_lookup_with_count(rows)[0]


def distinct_key_lookup(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct keys of `rows` as a lookup."""
    return as_lookup(rows.select(*key).distinct())
