"""Read gold tables by name through the Spark catalog."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake import registry
from sirenlake.lake.spec import TableSpec
from sirenlake.lake.store import Lake
from sirenlake.operators.frames import union_by_name
from sirenlake.plans.cold_start import open_or_build_lake

logger = logging.getLogger(__name__)


class ReadRequest(NamedTuple):
    """Arguments for a single `read_gold` call."""

    table: str
    where: str | Column | None = None
    columns: Sequence[str] | None = None
    limit: int = 0


def gold_tables() -> dict[str, TableSpec]:
    """Return the spec of every gold table a job writes, keyed by name."""
    specs = [
        spec for spec in registry.all_tables().values() if isinstance(spec, TableSpec)
    ]
    return {spec.name: spec for spec in specs if spec.layer == "gold"}


def publish_gold(lake: Lake) -> list[str]:
    """Register all built gold tables in the Spark catalog and return their catalog names."""
    snapshots = [lake.table(spec).snapshot() for spec in gold_tables().values()]
    return [lake.sql_name(snapshot) for snapshot in snapshots if snapshot.load]


def read_gold(
    lake: Lake,
    table: str,
    where: str | Column | None = None,
    columns: Sequence[str] | None = None,
    limit: int = 0,
) -> DataFrame:
    """Read a stored gold table with an optional filter, column projection and row limit.

    The filter may reference columns that are not returned. Filtering on `year` or `month` prunes
    fact table partitions. An unknown or unbuilt table logs a warning and returns an empty
    DataFrame, so that a dashboard can still render its other panels.
    """
    spec = gold_tables().get(table)
    snapshot = spec and lake.table(spec).snapshot()
    if snapshot and snapshot.load:
        df = lake.spark.table(lake.sql_name(snapshot))
        df = (df if where is None else df.filter(where)).select(*columns or spec.types)
        return df.limit(limit) if limit else df

    logger.warning("%s holds no gold table %s", lake.root, table)
    if spec:
        return snapshot.read().select(*columns or spec.types)
    null_columns = [F.lit(None).cast("string").alias(name) for name in columns or []]
    return lake.spark.range(0).select(*null_columns)


def execute_requests(lake: Lake, requests: Sequence[ReadRequest]) -> DataFrame:
    """Union the results of the requests, tagging each row with its `table_name` and `row_key`.

    Composite keys are concatenated with '|'. Columns not selected by a row's request are null.
    """

    def execute_request(request: ReadRequest) -> DataFrame:
        table, where, columns, limit = request
        spec = gold_tables().get(table)
        key_columns, output_columns = (
            (spec.key, columns or spec.types) if spec else ((), ())
        )
        df = read_gold(
            lake,
            table,
            where,
            list(dict.fromkeys([*key_columns, *output_columns])),
            limit,
        )
        row_key = F.concat_ws("|", *key_columns).alias("row_key")
        return df.select(F.lit(table).alias("table_name"), row_key, *output_columns)

    return union_by_name(map(execute_request, requests))


def build_overview_requests(year: int) -> list[ReadRequest]:
    """Build the requests for a dashboard's yearly overview, plus one for a nonexistent table."""
    crime_columns = (
        "report_date_time",
        "offense_category",
        "neighborhood",
        "is_shooting",
    )
    call_columns = "call_datetime", "event_type", "address", "neighborhood_name"
    offense_columns = "offense_category", "offense_sub_category", "nibrs_group"
    is_active = "total_crimes > 0 OR total_911_calls > 0"
    return [
        ReadRequest("fact_crime", f"year = {year}", crime_columns),
        ReadRequest("fact_calls", f"year = {year}", call_columns),
        ReadRequest("dim_offense", columns=offense_columns),
        ReadRequest(
            "safety_profile", is_active, ("neighborhood_name", "crime_rate_per_10k")
        ),
        ReadRequest("no_such_table"),
    ]


def gold_table_read(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    where: str | None = None,
    columns: Sequence[str] | None = None,
    limit: int = 0,
    year: int = 2024,
) -> DataFrame:
    """Serve a stored gold table by name, with an optional filter, column projection and limit.

    If `table` is omitted, execute the requests from `build_overview_requests` for `year`. If
    `data_dir` is an input directory rather than a lake, build a scratch lake first.
    """
    if table is None and (where or columns or limit):
        raise ValueError("A filter, columns or a limit need a table")
    lake = open_or_build_lake(spark, data_dir)
    if table is None:
        return execute_requests(lake, build_overview_requests(year))
    return read_gold(lake, table, where, columns, limit)
