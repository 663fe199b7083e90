"""Spark session configuration, the shared work directory and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from sirenlake.sources.folders import HadoopFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

_REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed partitions when joining two large tables, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # This encoding is needed for the Parquet statistics that let timestamp filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile methods above this size, which crime cleaning would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Apply per-group top-k limits before the shuffle for any k, so no task sorts a whole group.
    "spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1),
    # Streams keep state for every key, which requires a disk-backed store. Each micro-batch uploads
    # a changelog instead of the store's files, and all stores on an executor share a memory budget.
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_RECOMMENDED_SETTINGS = {
    # These two settings let recurring jobs and streams reuse Spark's codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Each streaming query runs in its own scheduler pool, and the pools share resources fairly.
    "spark.scheduler.mode": "FAIR",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("sirenlake")
    if master:
        builder = builder.master(master)
    return prepare(
        builder.config(map=_RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()
    )


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings required by the jobs to an existing session."""
    for name, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, which every executor sees.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or f"{PurePosixPath(urlparse(configured_dir).path)}/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sirenlake-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory, cleaned up when the application exits."""
    work_dir = HadoopFolder(spark, f"{get_shared_dir(spark)}/work")
    work_dir.create_temporary()
    return f"{work_dir.location}/{prefix}-{uuid.uuid4().hex}"


def run_together(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so small jobs can use capacity left idle by large ones.

    Wait for all jobs to finish, then return their results in order or raise the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
