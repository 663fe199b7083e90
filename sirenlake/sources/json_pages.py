"""Read JSON pages from a drop folder: files with one record, or one array of records, per line.

Spark's JSON source accepts trailing text after a value and silently drops empty arrays, so lines
are read as text and parsed strictly.

A page's `received_at` is the UTC timestamp in its file name, such as `2025-10-01.json` or
`calls_2025-10-01T083000_17.json`, falling back to its modification time. A sequence number after
the timestamp breaks ties; without one, the order is deterministic but arbitrary.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.json_text import split_json_array
from sirenlake.operators.materialize import as_lookup
from sirenlake.sources.inputs import file_stream_options

_PAGE_NAME_PATTERN = r"(\d{4}-\d\d-\d\d)(?:T(\d{6}))?(?:_(\d{1,6})(?!\d))?"
_PAGE_BITS, _POSITION_BITS = 23, 40


def stream_lines(
    spark: SparkSession, folder: str, max_pages: int | None = None
) -> DataFrame:
    """Stream each non-blank `line` with its `page`. Files are read once, oldest first."""
    options = file_stream_options(max_files=max_pages)
    lines_df = spark.readStream.options(**options).text(f"{folder}/*")
    return lines_df.filter(F.btrim("value", F.lit(" \t")) != "").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS page",
        "_metadata.file_modification_time AS written_at",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def entries(lines_df: DataFrame) -> DataFrame:
    """Explode a batch of lines into one `payload` per record or malformed line (null for `[]`).

    Adds `received_at` and a `row` id that increments within each file `block`. The id is
    nondeterministic, so materialize the result before using it more than once.
    """
    payloads = F.coalesce(split_json_array(F.col("line")), F.array("line"))
    file_name_time = F.concat_ws(
        " ", _extract_page_name_group(1), F.rpad(_extract_page_name_group(2), 6, "0")
    )
    received_at = F.coalesce(
        F.try_to_timestamp(file_name_time, F.lit("y-MM-dd HHmmss")), "written_at"
    )
    return (
        lines_df.withColumn("received_at", received_at)
        .select(
            "page", "block", "received_at", F.explode_outer(payloads).alias("payload")
        )
        .withColumn("row", F.monotonically_increasing_id())
    )


def with_positions(materialized_df: DataFrame) -> DataFrame:
    """Add each entry's zero-based `position` in its page and a `message_id` that increases with it.

    Large pages are read in blocks by multiple tasks. Only per-block aggregates are shuffled.
    """
    preceding_blocks = (
        Window.partitionBy("page")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        materialized_df.groupBy("page", "block")
        .agg(F.min("row").alias("first"), F.count("*").alias("size"))
        .select(
            "page",
            "block",
            F.zeroifnull(F.sum("size").over(preceding_blocks)) - F.col("first"),
        )
    )
    page_hash = F.pmod(F.xxhash64("page"), F.lit(2**_PAGE_BITS))
    page_id = F.shiftleft(
        F.coalesce(_extract_page_name_group(3).try_cast("bigint"), page_hash),
        _POSITION_BITS,
    )
    return (
        materialized_df.join(
            as_lookup(offsets_df.toDF("page", "block", "shift")), ["page", "block"]
        )
        .withColumn("position", F.col("row") + F.col("shift"))
        .withColumn("message_id", page_id + F.col("position"))
        .drop("block", "row", "shift")
    )


def _extract_page_name_group(group_index: int) -> Column:
    return F.regexp_extract("page", _PAGE_NAME_PATTERN, group_index)
