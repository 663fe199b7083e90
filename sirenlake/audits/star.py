"""Row count and referential integrity audits for the gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.lake import catalog
from sirenlake.operators.frames import union_by_name
from sirenlake.plans.views import open_tables


def gold_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each gold table."""
    tables = open_tables(spark, data_dir).with_whole_star()
    fact_counts = {
        catalog.FACT_CRIME.name: tables.offense_counts.select("crime_count"),
        catalog.FACT_CALLS.name: tables.area_call_counts.select("calls"),
    }

    def count_rows(name: str) -> DataFrame:
        df = (
            fact_counts[name]
            if name in fact_counts
            else getattr(tables, name).select(F.lit(1))
        )
        row_count = F.zeroifnull(F.sum("rows")).alias("row_count")
        return df.toDF("rows").agg(F.lit(name).alias("table_name"), row_count)

    return union_by_name(
        count_rows(spec.name) for spec in catalog.MAIN_TABLES if spec.layer == "gold"
    )


def fact_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with null or orphaned foreign keys for each fact-to-dimension relationship.

    Facts are pre-aggregated by key before joining the dimension to avoid join skew.
    """
    tables = open_tables(spark, data_dir).with_whole_star()
    calls = tables.area_call_counts.withColumnRenamed("calls", "facts")
    locations = tables.location_counts.withColumnRenamed("crime_count", "facts")
    offenses = tables.offense_counts.withColumnRenamed("crime_count", "facts")
    return union_by_name(
        [
            _audit_foreign_key(
                "fact_crime", "location_id", locations, tables.dim_location
            ),
            _audit_foreign_key(
                "fact_crime", "offense_dim_id", offenses, tables.dim_offense
            ),
            _audit_foreign_key(
                "fact_calls", "neighborhood_name", calls, tables.dim_neighborhood
            ),
        ]
    )


def _audit_foreign_key(
    fact_table: str, key: str, counts: DataFrame, dimension: DataFrame
) -> DataFrame:
    dimension_keys = dimension.select(key, F.lit(True).alias("known"))
    return counts.join(dimension_keys, key, "left").selectExpr(
        f"'{fact_table}' AS fact_table",
        f"'{key}' AS link",
        "zeroifnull(sum(facts)) AS facts",
        f"zeroifnull(sum(facts) FILTER (WHERE {key} IS NULL)) AS without_key",
        f"zeroifnull(sum(facts) FILTER (WHERE {key} IS NOT NULL AND known IS NULL)) AS dangling",
    )
