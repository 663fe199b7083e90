"""Helpers for comparing results regardless of row order."""

from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame

from sirenlake import plain_sql
from sirenlake.sources.inputs import INPUT_SCHEMAS


def _as_utc(value: Any) -> Any:
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value


def collect_records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dictionaries, with UTC timestamps regardless of the system time zone."""
    rows = df.toArrow().to_pylist()
    return [{name: _as_utc(value) for name, value in row.items()} for row in rows]


def _sort_key(row: tuple) -> list:
    return [
        (value is None, f"{value:.4f}" if isinstance(value, float) else value)
        for value in row
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    records = collect_records(df.select(*columns) if columns else df)
    return sorted((tuple(record.values()) for record in records), key=_sort_key)


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, within floating-point tolerance."""
    actual = collect_rows(df)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected, strict=True):
        assert row == expected_row or row == tuple(
            _approx(value) for value in expected_row
        ), (row, expected_row)


def _approx(value: Any) -> Any:
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
    return value


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Execute `df` and sum the given Spark metric across all its Parquet scans."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", False)
    try:
        (replanned_df := df.select("*")).collect()
        leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    finally:
        conf.unset("spark.sql.adaptive.enabled")
    nodes = map(leaves.apply, range(leaves.size()))
    scans = [node for node in nodes if "parquet" in node.nodeName()]
    return sum(scan.metrics().apply(metric).value() for scan in scans)


class DuckDbRunner:
    """Runs the library's plain SQL statements in DuckDB against an input directory."""

    def __init__(self, data_dir: str, *extra_tables: str) -> None:
        self._database = duckdb.connect()
        for table in (*INPUT_SCHEMAS, *extra_tables):
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            self._database.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")

    def records(self, name: str) -> list[dict[str, Any]]:
        """Run the named query and return its rows as dictionaries."""
        columns, rows = self._run(plain_sql.build_statement(name))
        return [dict(zip(columns, row, strict=True)) for row in rows]

    def check(self, name: str, df: DataFrame) -> None:
        """Assert that `df` has the same columns and rows as the named query's result."""
        self.check_statement(plain_sql.build_statement(name), df)

    def check_statement(self, statement: str, df: DataFrame) -> None:
        """Assert that `df` has the same columns and rows as the SQL statement's result."""
        columns, rows = self._run(statement)
        assert df.columns == columns
        assert_same_rows(df, rows)

    def _run(self, statement: str) -> tuple[list[str], list[tuple]]:
        cursor = self._database.execute(statement)
        columns = [column[0] for column in cursor.description]
        return columns, [tuple(map(_as_utc, row)) for row in cursor.fetchall()]
