"""Source and schema definitions for the two incident feeds and the census CSV."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A stream of incident records in which every field is a string.

    Attributes:
        name: Short name, used in table names, watermarks and reports.
        input_table: The input table that holds one row per delivery of a record.
        topic: The message topic that carries the records as JSON.
        key: The field that identifies an incident.
        time_field: The event-time field, recording when the incident was reported.
        clean_key: The name of the `key` column in the silver and gold layers.
        clean_time: The name of the `time_field` column in the silver and gold layers.
        fields: All known fields.
    """

    name: str
    input_table: str
    topic: str
    key: str
    time_field: str
    clean_key: str
    clean_time: str
    fields: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The known fields as a DDL schema string."""
        return ", ".join(f"{field} string" for field in self.fields)

    @property
    def details(self) -> tuple[str, ...]:
        """The known non-key fields."""
        return tuple(field for field in self.fields if field != self.key)


CALLS = Feed(
    name="calls",
    input_table="dispatch_calls",
    topic="bronze_911_calls",
    key="incident_number",
    time_field="datetime",
    clean_key="event_id",
    clean_time="call_datetime",
    fields=("incident_number", "datetime", "type", "address", "latitude", "longitude"),
)

CRIME = Feed(
    name="crime",
    input_table="crime_reports",
    topic="bronze_crime_reports",
    key="offense_id",
    time_field="report_date_time",
    clean_key="offense_id",
    clean_time="report_date_time",
    fields=(
        "offense_id",
        "report_number",
        "report_date_time",
        "offense_date",
        "offense_category",
        "offense_sub_category",
        "nibrs_offense_code",
        "nibrs_offense_code_description",
        "nibrs_crime_against_category",
        "nibrs_group_a_b",
        "shooting_type_group",
        "block_address",
        "latitude",
        "longitude",
        "precinct",
        "sector",
        "beat",
        "neighborhood",
        "reporting_area",
        "census_block_2020",
    ),
)

FEEDS = (CALLS, CRIME)


def get_feed(name: str) -> Feed:
    """Return the feed with the given short name, or raise `KeyError` if it is unknown."""
    return {feed.name: feed for feed in FEEDS}[name]


# Maps each census column to its header in the yearly CSV file.
CENSUS_HEADERS = {
    "neighborhood_name": "Neighborhood Name",
    "neighborhood_type": "Neighborhood Type",
    "total_population": "Total Population",
    "median_age": "Median Age",
    "male": "Male",
    "female": "Female",
    "white_alone": "Not Hispanic or Latino White alone",
    "black_alone": "Not Hispanic or Latino Black or African American alone",
    "hispanic": "Hispanic or Latino (of any race)",
    "per_capita_income": "Per Capita Income",
    "families_in_poverty": "Families with income in the past 12 months below poverty level",
    "families_assessed": "Families for whom poverty status is determined",
    "total_housing_units": "Total Housing Units",
}
CENSUS_REQUIRED_COLUMNS = ("neighborhood_name", "total_population")
CENSUS_OPTIONAL_COLUMNS = tuple(
    column for column in CENSUS_HEADERS if column not in CENSUS_REQUIRED_COLUMNS
)
CENSUS_METRIC_COLUMNS = tuple(
    column for column in CENSUS_OPTIONAL_COLUMNS if column != "neighborhood_type"
)
