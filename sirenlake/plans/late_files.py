"""Report how new input files, including late-arriving data, affect the call facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenlake.feeds import CALLS
from sirenlake.lake import catalog
from sirenlake.lake.store import Lake
from sirenlake.layers.aggregates import hour_of_week
from sirenlake.plans import loads, refresh
from sirenlake.sources.inputs import InputReader


def refresh_and_compare(lake: Lake, inputs: InputReader) -> DataFrame:
    """Refresh the calls feed from new input files and return all call facts.

    `run` is 1 for an existing fact and 2 for one added by this run. Each row includes the stored
    call count for its hour and weekday, before and after the refresh.
    """

    def read_hourly_counts(count_col: str) -> DataFrame:
        """Read and broadcast the counts, which have at most 168 rows (one per hour of the week)."""
        hourly_counts = lake.read(catalog.CALLS_BY_HOUR_DAY)
        return F.broadcast(hourly_counts.withColumnRenamed("call_count", count_col))

    existing_keys = lake.read(catalog.FACT_CALLS).select(
        "event_id", F.lit(1).alias("run")
    )
    counts_before = read_hourly_counts("count_before")
    refresh.refresh_feed(lake, CALLS, inputs)

    bronze_calls = loads.read_bronze(lake, CALLS).withColumnRenamed(
        CALLS.key, "event_id"
    )
    return (
        lake.read(catalog.FACT_CALLS)
        .join(existing_keys, "event_id", "left")
        .join(
            bronze_calls.select("event_id", "delivery_id", "last_seen_at"),
            "event_id",
            "left",
        )
        .withColumns(hour_of_week())
        .join(counts_before, list(hour_of_week()), "left")
        .join(read_hourly_counts("count_after"), list(hour_of_week()), "left")
        .fillna({"run": 2, "count_before": 0, "count_after": 0})
        .select(
            *(
                "event_id",
                "run",
                "delivery_id",
                "call_datetime",
                "event_type",
                "address",
            ),
            *("latitude", "longitude", "neighborhood_name", "last_seen_at"),
            *("count_before", "count_after"),
        )
    )
