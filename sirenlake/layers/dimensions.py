"""Gold dimensions: locations, offenses and census areas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.functions.text import surrogate_key
from sirenlake.layers.bronze import ARRIVAL_ORDER
from sirenlake.operators.ranking import first_per_key

LOCATION_KEY_COLUMNS = ("precinct", "sector", "beat", "neighborhood")
OFFENSE_KEY_COLUMNS = ("nibrs_offense_code", "offense_category")

AREA_METRIC_COLUMNS = (
    "total_population",
    "median_age",
    "median_household_income",
    "poverty_pct",
    "white_pct",
    "black_pct",
    "hispanic_pct",
    "total_housing_units",
)

LOCATION_ATTRIBUTES = ("reporting_area", "latitude", "longitude")
OFFENSE_ATTRIBUTES = (
    "offense_sub_category",
    "nibrs_crime_against_category",
    "nibrs_group",
    "nibrs_offense_code_description",
)
_CENTROID_DECIMALS = 6


def location_id() -> Column:
    """Return the location dimension's surrogate key for a silver crime record."""
    return surrogate_key(*LOCATION_KEY_COLUMNS).alias("location_id")


def offense_dim_id() -> Column:
    """Return the offense dimension's surrogate key for a silver crime record."""
    return surrogate_key(*OFFENSE_KEY_COLUMNS).alias("offense_dim_id")


def _first_by_arrival(columns: Sequence[str | Column]) -> Column:
    return F.min_by(F.struct(*columns), F.struct(*ARRIVAL_ORDER)).alias("earliest")


def summarize_crimes(
    crimes: DataFrame, group_columns: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Count crimes and shootings per group, keeping the first ingested crime's attributes.

    The result is small and can replace the crime records as input to `build_dim_location`,
    `build_dim_offense` and rollups.
    """
    counts = F.count("*").alias("crime_count"), F.count_if("is_shooting").alias(
        "shooting_count"
    )
    summary_df = crimes.groupBy(*group_columns).agg(
        _first_by_arrival([*attributes, *ARRIVAL_ORDER]), *counts
    )
    return summary_df.select(
        *group_columns, "earliest.*", "crime_count", "shooting_count"
    )


def build_dim_location(crimes: DataFrame) -> DataFrame:
    """Build one row per precinct, sector, beat and neighborhood from its first ingested crime."""
    earliest = _first_by_arrival([*LOCATION_KEY_COLUMNS, *LOCATION_ATTRIBUTES])
    return (
        crimes.groupBy(location_id()).agg(earliest).select("location_id", "earliest.*")
    )


def build_dim_offense(crimes: DataFrame) -> DataFrame:
    """Build one row per offense code and category from its first ingested crime."""
    column_renames = {
        "nibrs_offense_code": "offense_code",
        "nibrs_crime_against_category": "crime_against",
        "nibrs_offense_code_description": "offense_description",
    }
    return (
        crimes.groupBy(offense_dim_id())
        .agg(_first_by_arrival([*OFFENSE_KEY_COLUMNS, *OFFENSE_ATTRIBUTES]))
        .select("offense_dim_id", "earliest.*")
        .withColumnsRenamed(column_renames)
    )


def build_dim_demographics(population: DataFrame) -> DataFrame:
    """Return the latest census record for each area. Nulls are not filled from earlier years."""
    return first_per_key(population, ["neighborhood_name"], [F.desc("acs_year")])


def neighborhoods(
    dim_demographics: DataFrame,
    dim_location: DataFrame,
    bridge: DataFrame,
    fallback_centroids: DataFrame,
) -> DataFrame:
    """Build the neighborhood dimension: census areas with their centroid (`lat`, `lon`).

    The centroid is the mean position of the locations mapped to the area by `bridge`, which must
    contain distinct neighborhood-area pairs. Areas without such locations use the manually
    maintained fallback centroid, or null if there is none.
    """
    centroids_df = (
        dim_location.dropna(subset=["latitude", "longitude"])
        .join(bridge, F.col("neighborhood") == F.col("src_area"))
        .groupBy(F.col("dst_area").alias("neighborhood_name"))
        .agg(
            _mean_coordinate("latitude").alias("mean_lat"),
            _mean_coordinate("longitude").alias("mean_lon"),
        )
    )
    fallback_df = fallback_centroids.withColumnRenamed("area", "neighborhood_name")
    return (
        dim_demographics.join(centroids_df, "neighborhood_name", "left")
        .join(fallback_df, "neighborhood_name", "left")
        .select(
            "neighborhood_name",
            "acs_year",
            *AREA_METRIC_COLUMNS,
            F.coalesce("mean_lat", "lat").alias("lat"),
            F.coalesce("mean_lon", "lon").alias("lon"),
        )
    )


def _mean_coordinate(axis: str) -> Column:
    """Compute a rounded mean using decimals, so centroids do not depend on row order."""
    mean = F.avg(F.col(axis).cast("decimal(20,16)"))
    return F.bround(mean, _CENTROID_DECIMALS).cast("double")


def get_area_centroids(dim_neighborhood: DataFrame) -> DataFrame:
    """Return the non-null area centroids in the schema expected by `with_nearest`."""
    return dim_neighborhood.selectExpr(
        "neighborhood_name AS center", "lat", "lon"
    ).dropna()
