"""Read census files from the file system with Spark's CSV source.

The CSV source applies one header to all files in a read, but census files have differing columns.
The first 128 KiB of each file are therefore sampled, and one read is issued per distinct header and
line ending. Records may end in CRLF or LF, or a mix if the sample already contains a bare LF. A file
whose sample has only CRLF must use it throughout, and a CRLF inside its cells is read as LF.
"""

import codecs
import csv
import io
import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.operators.frames import (
    count_by,
    create_literal_df,
    create_empty_df,
    union_by_name,
    with_pushdown_barrier,
)
from sirenlake.operators.materialize import as_lookup
from sirenlake.sources import census_csv
from sirenlake.sources.folders import HadoopFolder, literal_path

# A longer first line is not treated as a header, and the file is rejected for missing columns.
_MAX_HEADER_BYTES = 128 * 1024

_CENSUS_FILE_SCHEMA = """location string, path string, file_name string, acs_year int, uploaded_at timestamp,
    is_absent boolean, has_text boolean, header array<string>, has_bare_lf boolean"""


class CensusFile(NamedTuple):
    """Metadata for a census year's CSV file. `path` is `location` without scheme and authority."""

    location: str
    path: str
    file_name: str
    acs_year: int | None
    uploaded_at: datetime | None
    is_absent: bool = True
    has_text: bool = False
    header: tuple[str, ...] = ()
    has_bare_lf: bool = False


def open_census_file(
    spark: SparkSession,
    location: str,
    acs_year: int | None,
    uploaded_at: datetime | None = None,
) -> CensusFile:
    """Inspect the file at `location`, regardless of name. `uploaded_at` defaults to its mtime."""
    parent, _, name = HadoopFolder(spark, location).absolute().rpartition("/")
    folder = HadoopFolder(spark, parent)
    census_file = CensusFile(
        location, folder.plain_path(name), name, acs_year, uploaded_at
    )
    if not folder.exists(name):
        return census_file
    sample = folder.read(name, _MAX_HEADER_BYTES)
    return census_file._replace(
        uploaded_at=uploaded_at or folder.modified_at(name),
        is_absent=False,
        has_text=bool(sample.removeprefix(codecs.BOM_UTF8)),
        header=_parse_header(sample),
        has_bare_lf=_has_bare_lf(sample),
    )


def list_census_files(spark: SparkSession, location: str) -> list[CensusFile]:
    """List the CSV files in a drop folder.

    The year is the first four-digit number in the file name. Files without one fail validation.
    """
    folder = HadoopFolder(spark, location)
    census_files = []
    if not folder.exists("."):
        raise FileNotFoundError(f"There is no folder {location}")
    for name in folder.names():
        if name.lower().endswith(".csv"):
            year_match = re.search(r"(?<!\d)\d{4}(?!\d)", name)
            census_files.append(
                open_census_file(
                    spark, f"{location}/{name}", year_match and int(year_match[0])
                )
            )
    return census_files


def validate(spark: SparkSession, sheets: Sequence[CensusFile]) -> DataFrame:
    """Return one row per file with its `status`, row and column counts, and missing headers."""
    counts_df = count_by(scan(spark, sheets), "path", name="row_count")
    files_df = create_literal_df(spark, sheets, _CENSUS_FILE_SCHEMA).join(
        counts_df, "path", "left"
    )
    return census_csv.with_validation_status(
        files_df.drop("has_bare_lf").fillna(0, "row_count")
    )


def records(sheets: Sequence[CensusFile], validated: DataFrame) -> DataFrame:
    """Read the files that appear in `validated`, in the format of `census_csv.records`."""
    paths = {path for (path,) in validated.select("path").collect()}
    rows_df = scan(
        validated.sparkSession, [file for file in sheets if file.path in paths]
    )
    # Multiline CSV files are not splittable, so each file's records are read in order.
    row_index = F.row_number().over(Window.partitionBy("path").orderBy("row_id")) - 1
    rows_df = rows_df.withColumn("row_id", F.monotonically_increasing_id()).withColumn(
        "row_id", row_index
    )
    return census_csv.records(
        validated, lambda files_df: rows_df.join(as_lookup(files_df), "path")
    )


def scan(spark: SparkSession, sheets: Sequence[CensusFile]) -> DataFrame:
    """Read each record as its file `path` and a `row` array of cells. Empty cells are null."""
    locations_by_format = defaultdict(set)
    for file in sheets:
        if file.has_text:
            locations_by_format[file.header, file.has_bare_lf].add(
                literal_path(file.location)
            )

    def read_csv(
        header: tuple[str, ...], has_bare_lf: bool, locations: set[str]
    ) -> DataFrame:
        columns = [f"cell_{index}" for index in range(max(len(header), 1))]
        schema = ", ".join(f"{column} string" for column in columns)
        reader = spark.read.schema(schema).options(
            header=bool(header), escape='"', multiLine=True
        )
        df = reader.csv(sorted(locations), lineSep="\n" if has_bare_lf else None)
        df = df.select(
            _source_file_path().alias("path"), F.array(*columns).alias("row")
        )
        return _strip_trailing_cr(df) if has_bare_lf else df

    empty_df = create_empty_df(spark, {"path": "string", "row": "array<string>"})
    return union_by_name(
        [
            empty_df,
            *[
                read_csv(*csv_format, locations)
                for csv_format, locations in locations_by_format.items()
            ],
        ]
    )


def _strip_trailing_cr(df: DataFrame) -> DataFrame:
    """Strip the CR that the CSV source leaves in a CRLF record's last cell when splitting on LF.

    Lines containing only that CR are dropped. A quoted CR at the very end of a record is
    indistinguishable after parsing, so it is stripped as well.
    """
    last_index = F.array_max(
        F.transform("row", lambda cell, index: F.when(F.isnotnull(cell), index))
    )

    def trim_last_cell(cell: Column, index: Column) -> Column:
        stripped = F.when(cell != "\r", F.regexp_replace(cell, r"\r\z", ""))
        return F.when(index == F.col("last"), stripped).otherwise(cell)

    is_blank = F.col("last").eqNullSafe(0) & (F.get("row", 0) == "\r")
    non_blank_df = with_pushdown_barrier(df, {"last": last_index}).filter(~is_blank)
    return non_blank_df.select("path", F.transform("row", trim_last_cell).alias("row"))


def _source_file_path() -> Column:
    encoded = F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _decode_lines(sample: bytes) -> io.StringIO:
    return io.StringIO(sample.decode("utf-8-sig", errors="replace"), newline="")


def _parse_header(sample: bytes) -> tuple[str, ...]:
    lines = _decode_lines(sample)
    header = next(csv.reader(lines), [])
    is_truncated = len(sample) == _MAX_HEADER_BYTES and not lines.read(1)
    return () if is_truncated else tuple(header)


def _has_bare_lf(sample: bytes) -> bool:
    """Return whether any record in the sample ends in LF rather than CRLF."""
    lines = _decode_lines(sample)
    text = lines.getvalue()
    line_endings = (
        text[max(lines.tell() - 2, 0) : lines.tell()] for _ in csv.reader(lines)
    )
    return any(ending.endswith("\n") and ending != "\r\n" for ending in line_endings)
