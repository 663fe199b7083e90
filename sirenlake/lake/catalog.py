"""Table definitions for the bronze, silver and gold layers."""

from sirenlake.feeds import CALLS, CENSUS_OPTIONAL_COLUMNS, CRIME, FEEDS, Feed
from sirenlake.lake.counters import CounterSpec
from sirenlake.lake.spec import Quarantine, TableSpec


def _string_columns_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in columns)


def _delivery_columns_ddl(feed: Feed) -> str:
    non_key_ddl = _string_columns_ddl(feed.details)
    return (
        f"{feed.key} string, delivery_id bigint, {non_key_ddl}, ingested_at timestamp"
    )


def _rejected_columns_ddl(feed: Feed) -> str:
    return f"{_delivery_columns_ddl(feed)}, reason string"


# Bronze: raw records as delivered.

# In addition to its known fields, each record stores its raw JSON payload and source JSON page
# (if any), plus one object holding all fields that are not in the feed schema.
ORIGIN_COLUMNS = ("payload", "page", "unknown_fields")

BRONZE = {
    feed: TableSpec(
        "bronze",
        f"bronze_{feed.name}",
        source=feed.input_table,
        key=(feed.key,),
        schema=f"""{_delivery_columns_ddl(feed)}, last_seen_at timestamp, payload string, page string,
            unknown_fields variant""",
        grows=True,
    )
    for feed in FEEDS
}

# Redeliveries of already ingested keys. These advance the last-seen time without rewriting rows.
KEY_OBSERVATIONS = {
    feed: TableSpec(
        "bronze",
        f"{feed.name}_sightings",
        source=feed.input_table,
        key=(feed.key, "seen_at"),
        schema=f"{feed.key} string, seen_at timestamp",
        grows=True,
    )
    for feed in FEEDS
}

# Records loaded from a file also store the file name and all raw `cells`, including unknown ones.
BRONZE_POPULATION = TableSpec(
    "bronze",
    "bronze_population",
    source="census_rows",
    key=("neighborhood_name", "acs_year"),
    schema=f"""neighborhood_name string, acs_year int, row_id bigint, total_population bigint,
        {_string_columns_ddl(CENSUS_OPTIONAL_COLUMNS)}, file_name string,
        cells array<struct<header:string,cell:string>>""",
)

# Validation result for each input census file. `year` is `acs_year` as a string, or 'unstated'.
CENSUS_VALIDATION_RESULTS = TableSpec(
    "bronze",
    "census_verdicts",
    source="census_files",
    key=("file_name", "year"),
    schema="""file_name string, year string, acs_year int, verdict string, status string,
        row_count bigint, missing_required string, missing_expected string, rows_inserted bigint,
        rows_dropped bigint, rows_repeated bigint""",
)

CENSUS_LOADS = TableSpec(
    "bronze",
    "census_loads",
    source="census_files",
    key=("acs_year",),
    schema="""acs_year int, file_name string, row_count bigint, rows_inserted bigint,
        rows_dropped bigint, status string""",
)

# Dead-letter tables: one row per rejected message and batch. `copies` counts its occurrences.
REJECTED_MESSAGES = {
    feed: TableSpec(
        "bronze",
        f"{feed.name}_rejected_messages",
        source=feed.topic,
        key=("batch_id", "message_id"),
        schema="""topic string, message_id bigint, batch_id bigint, received_at timestamp,
            reason string, payload string, copies bigint""",
        grows=True,
    )
    for feed in FEEDS
}

# Counts for each JSON page: malformed lines, and records by validation result.
PAGES = {
    feed: TableSpec(
        "bronze",
        f"{feed.name}_pages",
        source=feed.topic,
        key=("page",),
        schema="""page string, received_at timestamp, corrupt bigint, missing_field bigint,
            unreadable_time bigint, ok bigint""",
        grows=True,
    )
    for feed in FEEDS
}

# Rejected page content: invalid records in `record` and malformed lines in `corrupt_record`.
REJECTED_LINES = {
    feed: TableSpec(
        "bronze",
        f"{feed.name}_rejected_lines",
        source=feed.topic,
        key=("page", "position"),
        schema="page string, position bigint, reason string, record string, corrupt_record string",
        grows=True,
    )
    for feed in FEEDS
}

# Per-batch data quality metrics. Saved before the batch is checkpointed, so always complete.
LANDING_QUALITY = CounterSpec(
    "landing_quality",
    (
        "total",
        "corrupt",
        "missing",
        "duplicates",
        "unreadable_time",
        "passed",
        "range_warnings",
    ),
)

# Progress metrics that Spark reports after each batch is checkpointed.
STREAM_COUNTERS = CounterSpec(
    "stream_counters", ("consumed", "rejected", "state_rows", "millis")
)

# Silver: typed records that pass all validation rules, stored alongside quarantined records.

SILVER = {
    CALLS: TableSpec(
        "silver",
        "silver_calls",
        source="bronze_calls",
        key=("event_id",),
        schema="""event_id string, call_datetime timestamp, event_type string, address string,
            latitude double, longitude double, ingested_at timestamp, delivery_id bigint""",
        dated_by="call_datetime",
        rejects=_rejected_columns_ddl(CALLS),
    ),
    CRIME: TableSpec(
        "silver",
        "silver_crime",
        source="bronze_crime",
        key=("offense_id",),
        schema="""offense_id string, report_number string, report_date_time timestamp,
            offense_date timestamp, offense_category string, offense_sub_category string,
            nibrs_offense_code string, nibrs_offense_code_description string,
            nibrs_crime_against_category string, nibrs_group string, is_shooting boolean,
            block_address string, latitude double, longitude double, precinct string,
            sector string, beat string, neighborhood string, census_block_2020 string,
            reporting_area string, ingested_at timestamp, delivery_id bigint""",
        dated_by="report_date_time",
        rejects=_rejected_columns_ddl(CRIME),
    ),
}

QUARANTINE = {
    feed: Quarantine(f"{feed.name}_quarantine", SILVER[feed]) for feed in FEEDS
}

_POPULATION_COLUMNS_DDL = """neighborhood_name string, acs_year int, total_population bigint,
    median_age double, male_pct double, female_pct double, white_pct double, black_pct double,
    hispanic_pct double, median_household_income double, poverty_pct double,
    total_housing_units double"""

SILVER_POPULATION = TableSpec(
    "silver",
    "silver_population",
    source="bronze_population",
    key=("neighborhood_name", "acs_year"),
    schema=_POPULATION_COLUMNS_DDL,
)

# Gold: the star schema.

AREA_BRIDGE = TableSpec(
    "gold",
    "area_bridge",
    source="area_bridge",
    key=("src_area", "dst_area"),
    schema="src_area string, dst_area string",
)

DIM_LOCATION = TableSpec(
    "gold",
    "dim_location",
    source="silver_crime",
    key=("location_id",),
    schema="""location_id string, precinct string, sector string, beat string,
        neighborhood string, reporting_area string, latitude double, longitude double""",
    check_key=True,
)

DIM_OFFENSE = TableSpec(
    "gold",
    "dim_offense",
    source="silver_crime",
    key=("offense_dim_id",),
    schema="""offense_dim_id string, offense_code string, offense_category string,
        offense_sub_category string, crime_against string, nibrs_group string,
        offense_description string""",
    check_key=True,
)

DIM_DEMOGRAPHICS = TableSpec(
    "gold",
    "dim_demographics",
    source="silver_population",
    key=("neighborhood_name",),
    schema=_POPULATION_COLUMNS_DDL,
    check_key=True,
)

_AREA_METRICS_DDL = """total_population bigint, median_age double, median_household_income double,
    poverty_pct double, white_pct double, black_pct double, hispanic_pct double,
    total_housing_units double"""

DIM_NEIGHBORHOOD = TableSpec(
    "gold",
    "dim_neighborhood",
    source="dim_demographics",
    key=("neighborhood_name",),
    schema=f"neighborhood_name string, acs_year int, {_AREA_METRICS_DDL}, lat double, lon double",
    check_key=True,
)

FACT_CRIME = TableSpec(
    "gold",
    "fact_crime",
    source="silver_crime",
    key=("offense_id",),
    schema="""offense_id string, time_id bigint, location_id string, offense_dim_id string,
        report_date_time timestamp, year int, month int, offense_category string,
        neighborhood string, is_shooting boolean""",
    check_key=True,
    dated_by="report_date_time",
)

FACT_CALLS = TableSpec(
    "gold",
    "fact_calls",
    source="silver_calls",
    key=("event_id",),
    schema="""event_id string, call_datetime timestamp, year int, month int, hour int,
        day_of_week int, event_type string, address string, latitude double, longitude double,
        neighborhood_name string""",
    check_key=True,
    dated_by="call_datetime",
)

# Gold: aggregates.

CALLS_BY_HOUR_DAY = TableSpec(
    "gold",
    "calls_by_hour_day",
    source="fact_calls",
    key=("hour", "day_of_week"),
    schema="hour int, day_of_week int, call_count bigint",
)

CALLS_BY_AREA = TableSpec(
    "gold",
    "calls_by_area",
    source="fact_calls",
    key=("neighborhood_name",),
    schema="neighborhood_name string, total_911_calls bigint",
)

CRIME_TREND_MONTHLY = TableSpec(
    "gold",
    "crime_trend_monthly",
    source="fact_crime",
    key=("neighborhood", "offense_category", "year", "month"),
    schema="""neighborhood string, offense_category string, year int, month int,
        crime_count bigint, shooting_count bigint""",
)

CRIME_BY_CATEGORY_MONTH = TableSpec(
    "gold",
    "crime_by_category_month",
    source="crime_trend_monthly",
    key=("offense_category", "year", "month"),
    schema="offense_category string, year int, month int, crime_count bigint",
)

CRIME_PER_CAPITA = TableSpec(
    "gold",
    "crime_per_capita",
    source="crime_trend_monthly",
    key=("neighborhood_name",),
    schema="""neighborhood_name string, total_population bigint, total_crimes bigint,
        crime_rate_per_10k double""",
)

CALLS_PER_CAPITA = TableSpec(
    "gold",
    "calls_per_capita",
    source="calls_by_area",
    key=("neighborhood_name",),
    schema="""neighborhood_name string, total_population bigint, total_911_calls bigint,
        calls_rate_per_10k double""",
)

SAFETY_PROFILE = TableSpec(
    "gold",
    "safety_profile",
    source="dim_neighborhood",
    key=("neighborhood_name",),
    schema=f"""neighborhood_name string, {_AREA_METRICS_DDL}, total_crimes bigint,
        shooting_incidents bigint, total_911_calls bigint, crime_rate_per_10k double,
        calls_911_rate_per_10k double, shooting_rate_per_10k double, lat double, lon double""",
)

# User-facing tables. The remaining tables only support the load jobs.
MAIN_TABLES = (
    *BRONZE.values(),
    BRONZE_POPULATION,
    *SILVER.values(),
    SILVER_POPULATION,
    DIM_LOCATION,
    DIM_OFFENSE,
    DIM_DEMOGRAPHICS,
    DIM_NEIGHBORHOOD,
    FACT_CRIME,
    FACT_CALLS,
    CALLS_BY_HOUR_DAY,
    CRIME_BY_CATEGORY_MONTH,
    CRIME_TREND_MONTHLY,
    CRIME_PER_CAPITA,
    CALLS_PER_CAPITA,
    SAFETY_PROFILE,
)
