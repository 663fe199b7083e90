"""Helpers for creating, combining and aggregating DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of run counters, that can be read without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given columns that the optimizer can prune from plans."""
    nulls_sql = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in column_types.items()
    )
    return spark.sql(f"SELECT {nulls_sql} LIMIT 0")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_by(df: DataFrame, *group_cols: str | Column, name: str) -> DataFrame:
    """Return the row count of each group in the column `name`."""
    return df.groupBy(*group_cols).agg(F.count("*").alias(name))


def totals(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the same name and coalesced to 0."""
    return [F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in columns]


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns through a generator, so predicate pushdown cannot inline them into filters."""
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all rows as a scalar subquery, usable on any row without a join.

    Materialize `df` first if it is expensive to compute and is also used elsewhere.
    """
    return df.agg(aggregate).scalar()
