"""Upsert crime corrections so that a republished record replaces its earlier version.

Bronze keeps the original report, while the corrected table holds the latest version from the police.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.feeds import CRIME
from sirenlake.functions.times import Period
from sirenlake.lake.spec import TableSpec
from sirenlake.lake.store import Lake
from sirenlake.lake.table import existing_value
from sirenlake.layers import bronze, silver
from sirenlake.settings import DEFAULT_CUTOFFS
from sirenlake.sources.inputs import InputReader
from sirenlake.streaming.changes import ChangeBatch, process_changes

_CONTENT_SCHEMA = """delivery_id bigint, report_date_time timestamp, offense_category string,
    neighborhood string, is_shooting boolean, latitude double, longitude double"""

# History of all valid deliveries, used to distinguish new deliveries from duplicates.
CRIME_VERSIONS = TableSpec(
    "silver",
    "crime_versions",
    source=CRIME.input_table,
    key=("delivery_id",),
    schema=f"offense_id string, ingested_at timestamp, {_CONTENT_SCHEMA}",
    dated_by="ingested_at",
)

CORRECTED_CRIME = TableSpec(
    "silver",
    "corrected_crime",
    source=CRIME_VERSIONS.name,
    key=("offense_id",),
    schema=f"""offense_id string, {_CONTENT_SCHEMA}, created_at timestamp, updated_at timestamp,
        deliveries bigint""",
    dated_by="report_date_time",
)

_CONTENT_COLUMN_NAMES = [
    name for name in CORRECTED_CRIME.value_columns if name in CRIME_VERSIONS.types
]


def clean_valid_deliveries(deliveries: DataFrame, run_time: datetime) -> DataFrame:
    """Return the cleaned crime deliveries that have a key and pass all quality rules."""
    return silver.passed(
        silver.check(bronze.usable(deliveries, CRIME), CRIME, run_time)
    )


def apply_corrections(lake: Lake, deliveries: DataFrame) -> None:
    """Upsert a batch of deliveries. Batches may overlap, be replayed or arrive out of order."""
    valid_deliveries = clean_valid_deliveries(deliveries, lake.run_time)
    lake.table(CRIME_VERSIONS).insert_new(
        valid_deliveries.select(*CRIME_VERSIONS.types).distinct()
    )
    process_changes(
        lake, CRIME_VERSIONS, CORRECTED_CRIME, partial(_apply_versions, lake)
    )


def _apply_versions(lake: Lake, versions: ChangeBatch) -> None:
    latest_per_offense = (
        versions.added.groupBy("offense_id")
        .agg(
            F.max_by(
                F.struct(*_CONTENT_COLUMN_NAMES), F.struct(*bronze.ARRIVAL_ORDER)
            ).alias("latest"),
            F.min("ingested_at").alias("created_at"),
            F.max("ingested_at").alias("updated_at"),
            F.count("*").alias("deliveries"),
        )
        .select("*", "latest.*")
    )
    existing_arrival = F.struct(
        existing_value("updated_at"), existing_value("delivery_id")
    )
    is_stale = F.struct("updated_at", "delivery_id") < existing_arrival
    merge_values = {
        **{
            name: F.when(is_stale, existing_value(name)).otherwise(F.col(name))
            for name in _CONTENT_COLUMN_NAMES
        },
        "created_at": F.least("created_at", existing_value("created_at")),
        "updated_at": F.greatest("updated_at", existing_value("updated_at")),
        "deliveries": F.col("deliveries") + F.zeroifnull(existing_value("deliveries")),
    }
    lake.table(CORRECTED_CRIME).merge(
        latest_per_offense, values=merge_values, batch=versions.batch
    )


def crime_corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Upsert all crime deliveries in batches split at `cutoffs` and return the corrected table."""
    lake = lake or Lake.scratch(spark)
    deliveries = InputReader(spark, data_dir).read(CRIME.input_table)
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        apply_corrections(
            lake, deliveries.filter(Period(start, end).holds("received_at"))
        )
    return lake.read(CORRECTED_CRIME)
