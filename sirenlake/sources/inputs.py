"""Readers for the input tables: one Parquet file or folder per table, named `<table>.parquet`."""

from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sirenlake.feeds import CENSUS_HEADERS, FEEDS, Feed
from sirenlake.operators.frames import union_by_name
from sirenlake.session import prepare
from sirenlake.sources.folders import HadoopFolder, literal_path

MICRO_BATCH_BYTES = 64 * 1024**3

INPUT_SCHEMAS = {
    **{
        feed.input_table: f"delivery_id bigint, received_at timestamp, {feed.schema}"
        for feed in FEEDS
    },
    "topic_messages": (
        "message_id bigint, topic string, partition_no int, log_offset bigint, "
        "received_at timestamp, payload string"
    ),
    "stored_call_facts": (
        "event_id string, call_datetime timestamp, event_type string, address string, "
        "latitude double, longitude double, neighborhood_name string, created_at timestamp"
    ),
    "census_rows": (
        "row_id bigint, acs_year int, "
        + ", ".join(f"{column} string" for column in CENSUS_HEADERS)
    ),
    "census_files": "file_name string, acs_year int, uploaded_at timestamp, csv_text string",
    "area_bridge": "src_area string, dst_area string",
    "fallback_centroids": "area string, lat double, lon double",
    "load_marks": "layer string, feed string, mark_at timestamp, rows_loaded bigint, status string",
}

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def file_stream_options(
    max_bytes: int | None = MICRO_BATCH_BYTES, max_files: int | None = None
) -> dict[str, str | int]:
    """Build file stream options that limit each micro-batch by `max_files`, or else `max_bytes`."""
    limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": max_bytes}
    )
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return {"maxFileAge": "36500d"} | (limit if max_files or max_bytes else {})


@dataclass(frozen=True)
class InputReader:
    """Reads the input tables in a folder, using explicit types for all known columns."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        prepare(self.spark)

    def read(self, table: str) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        reader = self.spark.read.schema(INPUT_SCHEMAS[table])
        return reader.parquet(f"{self.folder}/{table}.parquet")

    def deliveries(self, feed: Feed, files: Sequence[str] = ()) -> DataFrame:
        """Read a feed's input table, or only the given files, preserving unknown columns.

        Non-null values of columns outside the schema are stored as a JSON object in `unknown_json`.
        """
        expected_schema = StructType.fromDDL(INPUT_SCHEMAS[feed.input_table])
        paths = list(map(literal_path, files)) or [
            f"{self.folder}/{feed.input_table}.parquet"
        ]
        try:
            merged_schema = self.spark.read.parquet(*paths, mergeSchema=True).schema
        except Py4JJavaError as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            # The files have conflicting column types, so recursively read each half separately.
            files_df = self.spark.read.load(paths, "binaryFile").select("path")
            files = sorted(files or [path for (path,) in files_df.collect()])
            halves = files[: len(files) // 2], files[len(files) // 2 :]
            return union_by_name(self.deliveries(feed, half) for half in halves)

        unknown_fields = [
            field
            for field in merged_schema
            if field.name.lower() not in expected_schema.names
        ]
        df = self.spark.read.schema(
            StructType(expected_schema.fields + unknown_fields)
        ).parquet(*paths)
        if not unknown_fields:
            return df
        unknown_values = F.struct(
            *["`" + field.name.replace("`", "``") + "`" for field in unknown_fields]
        )
        options = {
            "ignoreNullFields": "true",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        }
        return df.select(
            *expected_schema.names,
            F.to_json(unknown_values, options).alias("unknown_json"),
        )

    def stream(self, table: str) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        return reader.options(**file_stream_options()).parquet(self._glob(table))

    def stream_files(
        self, table: str, max_bytes: int | None = MICRO_BATCH_BYTES
    ) -> DataFrame:
        """Stream the `path` of each file in the table without reading its contents."""
        options = file_stream_options(max_bytes) | {"recursiveFileLookup": True}
        files_df = self.spark.readStream.load(
            self._glob(table), "binaryFile", _FILE_SCHEMA, **options
        )
        return files_df.select("path")

    def _glob(self, table: str) -> str:
        """Return the table's path as a glob, which lets a stream read a single file or a folder."""
        if not HadoopFolder(self.spark, self.folder).exists(f"{table}.parquet"):
            raise FileNotFoundError(f"{self.folder} has no table {table}")
        return f"{self.folder}/{{{table}.parquet}}"
