"""Yearly census CSV files, whose columns differ in presence and order from file to file.

This module validates the files and maps their cells to named columns. It also parses CSV text
stored in the `census_files` table with Spark's `from_csv`. Files on disk are read by `census_scan`.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.feeds import (
    CENSUS_METRIC_COLUMNS,
    CENSUS_HEADERS,
    CENSUS_REQUIRED_COLUMNS,
)
from sirenlake.operators.frames import with_pushdown_barrier
from sirenlake.operators.materialize import materialize_with_metrics
from sirenlake.operators.rules import Rule, first_failure_reason

_FILE_RULES = (
    Rule("absent", "is_absent"),
    Rule("empty", "row_count = 0"),
    Rule("missing_columns", "missing_required <> ''"),
    Rule("no_year", "acs_year IS NULL"),
)

# A record ends at the first unquoted line break. Quoting can only begin at the start of a cell.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r\n|\r|\n|\z)"

# `from_csv` cannot distinguish empty cells from missing ones, so a sentinel cell is appended.
_END_OF_RECORD_MARKER = "\ufdd0end of record"
_CSV_OPTIONS = {"escape": '"'}


def validate(files: DataFrame) -> DataFrame:
    """Parse and validate each file, replacing `csv_text` with its `status`, row and column counts,
    missing headers, and the parsed `header` and `rows` used by `records`."""
    text = F.regexp_replace(F.coalesce("csv_text", F.lit("")), "^\ufeff", "")
    split_columns = {
        "is_absent": F.isnull("csv_text"),
        "lines": F.regexp_extract_all(text, F.lit(_RECORD_PATTERN)),
    }
    first_line = F.get("lines", 0)
    lines_df, metrics = materialize_with_metrics(
        files.withColumns(split_columns).drop("csv_text"),
        commas=F.max(F.regexp_count(first_line, F.lit(","))),
    )
    max_columns = (metrics["commas"] or 0) + 1
    data_lines = F.filter("lines", lambda line, index: (index > 0) & (line != ""))
    parsed_columns = {
        "header": F.when(
            first_line != "", _parse_cells(first_line, max_columns)
        ).otherwise(F.array()),
        "rows": F.transform(data_lines, lambda line: _parse_cells(line, max_columns)),
        "row_count": F.size(data_lines).cast("bigint"),
    }
    return with_validation_status(lines_df.withColumns(parsed_columns).drop("lines"))


def with_validation_status(files: DataFrame) -> DataFrame:
    """Add each file's validation `status`, based on `header`, `row_count` and `is_absent`."""
    header_stats = {
        "column_count": F.size(F.array_distinct("header")),
        "missing_required": _missing_headers(CENSUS_REQUIRED_COLUMNS),
        "missing_expected": _missing_headers(CENSUS_METRIC_COLUMNS),
    }
    status = F.coalesce(first_failure_reason(_FILE_RULES), F.lit("ok"))
    return (
        files.withColumns(header_stats).withColumn("status", status).drop("is_absent")
    )


def _explode_rows(files: DataFrame) -> DataFrame:
    return files.select("*", F.posexplode("rows").alias("row_id", "row"))


def records(
    validated: DataFrame, with_rows: Callable[[DataFrame], DataFrame] = _explode_rows
) -> DataFrame:
    """Return the validated files' records in the `census_rows` schema, plus `file_name` and `cells`.

    `row_id` is the record's index in its file. Missing columns and missing trailing cells are null.
    For duplicate headers, the last column is used. `cells` holds every non-empty cell under a
    non-empty header, known or not, with line breaks normalized to LF. `with_rows` expands each file
    into one row per record, adding the `row` array of cells and its `row_id`.
    """

    def last_column_index(header: Column) -> Column:
        from_end = F.array_position(F.reverse("header"), header)
        return F.when(from_end > 0, F.size("header") - from_end).cast("int")

    def build_cell_entry(column: Column) -> Column:
        cell = F.regexp_replace(F.get("row", column.place), r"\r\n?", "\n")
        return F.struct(column.header.alias("header"), cell.alias("cell"))

    names = F.array_remove(F.array_distinct("header"), "")
    index_columns = {
        "known": F.transform(F.lit(list(CENSUS_HEADERS.values())), last_column_index),
        "named": F.transform(
            names,
            lambda n: F.struct(n.alias("header"), last_column_index(n).alias("place")),
        ),
    }
    rows_df = with_rows(with_pushdown_barrier(validated, index_columns))
    return rows_df.select(
        F.col("row_id").cast("bigint"),
        "acs_year",
        *[
            F.get("row", F.get("known", i)).alias(name)
            for i, name in enumerate(CENSUS_HEADERS)
        ],
        "file_name",
        F.filter(
            F.transform("named", build_cell_entry), lambda entry: entry.cell != ""
        ).alias("cells"),
    )


def _parse_cells(line: Column, max_columns: int) -> Column:
    """Parse a CSV record into an array of cells, covering a header of up to `max_columns` columns."""
    names = [f"cell_{index}" for index in range(max_columns + 1)]
    schema = ", ".join(f"{name} string" for name in names)
    sentinel_suffix = F.lit(f",{_END_OF_RECORD_MARKER}")
    parsed = F.from_csv(F.concat(line, sentinel_suffix), schema, _CSV_OPTIONS)

    def extract_cells(record: Column) -> Column:
        cells = F.array(*[record[name] for name in names], F.lit(_END_OF_RECORD_MARKER))
        data_cells = F.slice(
            cells, 1, F.array_position(cells, _END_OF_RECORD_MARKER).cast("int") - 1
        )
        # An unclosed quote makes the sentinel part of the cell's value, so strip it.
        return F.transform(
            data_cells, lambda cell: F.replace(F.nvl(cell, F.lit("")), sentinel_suffix)
        )

    # Bind the record to a lambda variable so that it is parsed once rather than once per cell.
    return F.get(F.transform(F.array(parsed), extract_cells), 0)


def _missing_headers(columns: Iterable[str]) -> Column:
    expected_headers = sorted(CENSUS_HEADERS[column] for column in columns)
    return F.array_join(F.array_except(F.lit(expected_headers), "header"), "|")
