"""Register lake tables as external tables in the Spark catalog so SQL can query them by name.

With a metastore, the entries persist across sessions. They only reference the lake's folders, so
dropping a table or its database does not delete any data.
"""

import re

from sirenlake.lake.table import Snapshot, period_of

_LOAD_PROPERTY = "sirenlake.load"
_PARTITION_TYPES = {"year": "int", "month": "int", "_folder": "string"}


def publish(snapshot: Snapshot, database: str, database_location: str) -> str:
    """Create or update `<database>.<table>` for a built table, if needed, and return that name.

    Large tables are partitioned by `year` and `month` to allow partition pruning. Partitions are
    dropped and added in separate statements, so another session may briefly miss rewritten rows.
    """
    table = snapshot.table
    sql = table.spark.sql
    table_name = f"`{database}`.{table.spec.name}"
    if not table.spark.catalog.tableExists(table_name):
        sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_sql_string(database_location)}"
        )
        partitions = _PARTITION_TYPES if table.spec.is_large else {}
        columns = ", ".join(map(" ".join, (table.spec.types | partitions).items()))
        clauses = f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        clauses += f" LOCATION {_quote_sql_string(table.location)}"
        sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({columns}) USING parquet {clauses}"
        )
    elif (
        dict(sql(f"SHOW TBLPROPERTIES {table_name}").collect()).get(_LOAD_PROPERTY)
        == snapshot.load
    ):
        return table_name

    if table.spec.is_large:
        _sync_partitions(snapshot, table_name)
    else:
        (folder,) = snapshot.folders or [snapshot.load]
        sql(
            f"ALTER TABLE {table_name} SET LOCATION {_quote_sql_string(f'{table.location}/{folder}')}"
        )
    sql(
        f"ALTER TABLE {table_name} SET TBLPROPERTIES ('{_LOAD_PROPERTY}' = '{snapshot.load}')"
    )
    return table_name


def _sync_partitions(snapshot: Snapshot, table_name: str) -> None:
    def partition_clause(partition: str) -> str:
        return (
            "PARTITION ("
            + re.sub(r"=([^/]*)", r" = '\1'", partition).replace("/", ", ")
            + ")"
        )

    sql = snapshot.table.spark.sql
    location = snapshot.table.location
    existing = {
        partition for (partition,) in sql(f"SHOW PARTITIONS {table_name}").collect()
    }
    expected = {
        _folder_to_partition(folder): _quote_sql_string(f"{location}/{folder}")
        for folder in snapshot.folders
    }
    if to_drop := existing - expected.keys():
        sql(
            f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(map(partition_clause, to_drop))}"
        )
    if to_add := [
        f"{partition_clause(partition)} LOCATION {expected[partition]}"
        for partition in expected.keys() - existing
    ]:
        sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(to_add)}")


def _folder_to_partition(folder: str) -> str:
    """Return the catalog partition name for a folder. Undated rows use year and month 0."""
    year, month, *_ = *map(int, re.findall(r"\d+", period_of(folder))), 0, 0
    return f"year={year}/month={month}/_folder={re.sub('[/=]', '_', folder)}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
