"""Timestamp parsing and calendar arithmetic in UTC."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered to match Spark's dayofweek, which is 1-based.
WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# Y-M-D, optionally followed by Th:m:s and up to six fractional digits. Year 0 is rejected.
_STRICT_TIME_PATTERN = (
    r"^(?!0000)\d{4}-\d\d?-\d\d?(?:T\d\d?:\d\d?:\d\d?(?:\.\d{1,6})?)?\z"
)
_PADDING_AND_ZULU_PATTERN = r"^\p{IsWhite_Space}++|Z*+\p{IsWhite_Space}*+\z"
_UTC_OFFSET_PATTERN = r"(?s)^(.{19})[+-].*"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Period:
    """A half-open time range [`start`, `end`). A bound of None leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def of_day(cls, day: date) -> "Period":
        """Return the period covering a calendar day in UTC."""
        start = datetime(day.year, day.month, day.day, tzinfo=UTC)
        return cls(start, start + timedelta(days=1))

    @classmethod
    def of_month(cls, year: int, month: int) -> "Period":
        """Return the period covering a calendar month in UTC."""
        end = datetime(year + month // 12, month % 12 + 1, 1, tzinfo=UTC)
        return cls(datetime(year, month, 1, tzinfo=UTC), end)

    @classmethod
    def of_year(cls, year: int) -> "Period":
        """Return the period covering a calendar year in UTC."""
        return cls(
            datetime(year, 1, 1, tzinfo=UTC), datetime(year + 1, 1, 1, tzinfo=UTC)
        )

    def holds(self, time: str) -> Column:
        """Return a range predicate on the named column that can be pushed down to the scan."""
        after_start = F.col(time) >= self.start if self.start else F.lit(True)
        before_end = F.col(time) < self.end if self.end else F.lit(True)
        return after_start & before_end

    def overlaps(self, label: str) -> bool:
        """Check whether the period overlaps a UTC month (YYYY-MM) or day (YYYY-MM-DD)."""

        def format_label(time: datetime) -> str:
            return time.astimezone(UTC).isoformat()[: len(label)]

        starts_later = self.start and format_label(self.start) > label
        ends_earlier = (
            self.end and format_label(self.end - timedelta.resolution) < label
        )
        return not (starts_later or ends_earlier)


def strict_time(text: Column) -> Column:
    """Parse a timestamp in the strict format, returning null if it is invalid.

    The pattern is needed because a plain cast also accepts bare years, offsets and whitespace.
    """
    return F.when(text.rlike(_STRICT_TIME_PATTERN), text.try_cast("timestamp"))


def lenient_time(text: Column) -> Column:
    """Parse like `strict_time`, ignoring padding, trailing Zs and an offset after whole seconds."""
    without_timezone = F.regexp_replace(
        F.regexp_replace(text, _PADDING_AND_ZULU_PATTERN, ""), _UTC_OFFSET_PATTERN, "$1"
    )
    return F.coalesce(strict_time(text), strict_time(without_timezone))


def hour_key(time: Column) -> Column:
    """Convert a timestamp to an integer key in yyyyMMddHH format."""
    date_key = (
        F.year(time).cast("bigint") * 10_000 + F.month(time) * 100 + F.dayofmonth(time)
    )
    return date_key * 100 + F.hour(time)


def month_label(year: Column, month: Column) -> Column:
    """Format a year and month as YYYY-MM."""
    return F.format_string("%04d-%02d", year, month)


def weekday_name(day_of_week: Column) -> Column:
    """Return the English name for a weekday number, where 1 is Sunday."""
    return F.element_at(F.lit(list(WEEKDAY_NAMES)), day_of_week)


def to_micros(interval: timedelta) -> int:
    """Convert an interval to microseconds."""
    return interval // timedelta(microseconds=1)


def from_micros(micros: int | None) -> datetime | None:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def floor_div_interval(micros: Column, interval: timedelta) -> Column:
    """Floor-divide microseconds by an interval using only integer arithmetic."""
    interval_micros = F.lit(to_micros(interval))
    return F.call_function(
        "div", micros - F.pmod(micros, interval_micros), interval_micros
    )


def time_bucket(time: Column, interval: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return floor_div_interval(F.unix_micros(time), interval)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in whole seconds, rounded down."""
    return floor_div_interval(
        F.unix_micros(end) - F.unix_micros(start), timedelta(seconds=1)
    )
