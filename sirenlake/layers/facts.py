"""Gold facts: one row per offense and one per emergency call."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.functions.times import hour_key
from sirenlake.layers.dimensions import get_area_centroids, location_id, offense_dim_id
from sirenlake.operators.nearest import with_nearest


def with_crime_keys(crimes: DataFrame) -> DataFrame:
    """Add the time, location and offense keys to silver crimes.

    The keys are derived from each row's own columns, so no dimension joins are needed.
    """
    reported_at = F.col("report_date_time")
    return crimes.withColumns(
        {
            "time_id": hour_key(reported_at),
            "location_id": location_id(),
            "offense_dim_id": offense_dim_id(),
            "year": F.year(reported_at),
            "month": F.month(reported_at),
        }
    )


def call_calendar_columns() -> dict[str, Column]:
    """Return the calendar columns for call facts. `day_of_week` starts at Monday = 0."""
    return {
        "year": F.year("call_datetime"),
        "month": F.month("call_datetime"),
        "hour": F.hour("call_datetime"),
        "day_of_week": F.weekday("call_datetime"),
    }


def with_nearest_area(calls: DataFrame, dim_neighborhood: DataFrame) -> DataFrame:
    """Set `neighborhood_name` to the census area whose centroid is nearest to each call."""
    return with_nearest(
        calls, get_area_centroids(dim_neighborhood), "neighborhood_name"
    )


def with_call_keys(calls: DataFrame, dim_neighborhood: DataFrame) -> DataFrame:
    """Add the calendar columns and the nearest census area to silver calls."""
    return with_nearest_area(calls, dim_neighborhood).withColumns(
        call_calendar_columns()
    )
