"""Corpus table loading, session configuration and helpers shared by all text operators."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.session import prepare

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Text lengths vary widely, so limit the Arrow batches sent to Python by bytes as well as rows.
_ARROW_BATCH_BYTES = 8 * 1024 * 1024
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_AGG_FALLBACK_THRESHOLD_CONF = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and cap the Arrow batch size for long texts."""
    prepare(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES
    )
    return spark


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup after each query, for steps that persist results."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def text_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write Parquet with zstd, since the default codec compresses text poorly."""
    return _override_conf(spark, "spark.sql.parquet.compression.codec", "zstd")


def hash_aggregate_threshold(
    spark: SparkSession, max_groups: int
) -> AbstractContextManager[None]:
    """Defer sort-based aggregation until a task exceeds `max_groups`, for collecting short lists."""
    return _override_conf(spark, _AGG_FALLBACK_THRESHOLD_CONF, str(max_groups))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Configure the session and read `<table>.parquet` from `data_dir`."""
    return configure_session(spark).read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 size of `text`, which operators use to choose a shard count."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data to an explicit count so AQE won't coalesce it."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_num_partitions(
    df: DataFrame, row_count: int, rows_per_partition: int
) -> int:
    """Return the partition count needed for `row_count` rows, at least the default parallelism."""
    return max(
        row_count // rows_per_partition + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )


def int_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))
