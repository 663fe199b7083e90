"""Default settings for the city's geography and load schedule."""

from datetime import UTC, datetime, timedelta

# Jobs use an "as of" time instead of the system clock, so that reruns produce the same tables.
DEFAULT_RUN_TIME = datetime(2026, 1, 1, tzinfo=UTC)

# How far a record's timestamp may exceed the run time before it is quarantined as future-dated.
CLOCK_SKEW_TOLERANCE = timedelta(days=1)

# Starting points for source fetches and layer loads when a feed has no saved watermark.
INITIAL_FETCH_WATERMARK = datetime(2024, 1, 1, tzinfo=UTC)
INITIAL_LOAD_WATERMARK = datetime(2020, 1, 1, tzinfo=UTC)

# History is replayed in batches: the records received before each cutoff, then the remainder.
DEFAULT_CUTOFFS = (datetime(2025, 7, 1, tzinfo=UTC),)

# Map bounding box in degrees (inclusive).
MAP_LATITUDE_RANGE = (47.0, 48.2)
MAP_LONGITUDE_RANGE = (-122.8, -121.8)

# Census rows with no matching police area: political districts (by area type) and two named areas.
DISTRICT_AREA_TYPE = "CD"
UNMAPPABLE_AREAS = ("Outlying Tracts", "Far Shore/Grey Bluff")
