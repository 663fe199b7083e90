"""Column expressions for parsing numbers and computing percentages and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sirenlake.functions.text import trimmed

RATE_BASE = 10_000

# A decimal with optional sign, exponent and whitespace. A plain cast also accepts '1d' and 'NaN'.
_NUMBER_PATTERN = r"^\p{IsWhite_Space}*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\p{IsWhite_Space}*+\z"


def number(text: Column, limit: float | None = None) -> Column:
    """Parse a decimal string as a double, returning null if invalid or outside +/- `limit`."""
    value = trimmed(text).try_cast("double")
    is_valid = text.rlike(_NUMBER_PATTERN)
    return F.when(
        is_valid if limit is None else is_valid & (F.abs(value) <= limit), value
    )


def census_number(cell: Column) -> Column:
    """Parse a census value: '250,000+' becomes 250000 and placeholders like '(X)' become null."""
    return number(F.translate(cell, ",+", ""))


def head_count(cell: Column) -> Column:
    """Parse a census population as a bigint, returning null if invalid, below 1 or too large."""
    population = number(F.translate(cell, ",", ""))
    return F.when(
        (population >= 1) & (population < float(2**63)), population.try_cast("bigint")
    )


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return F.when(value > 0, value)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage rounded to two decimal places.

    Returns null if the result is outside 0-100 or the denominator is not positive.
    """
    pct = F.bround(numerator / positive_or_null(denominator) * 100, 2)
    return F.when(pct.between(0, 100), pct)


def exact_rate_per_10k(count: Column, population: Column) -> Column:
    """Return the unrounded rate per 10,000 residents, or null if the population is zero or null."""
    return F.try_divide(count, population) * RATE_BASE


def rate_per_10k(count: Column, population: Column) -> Column:
    """Return the rate per 10,000 residents, rounded half-even to two decimal places."""
    return F.bround(exact_rate_per_10k(count, population), 2)


def to_wide_decimal(count: Column) -> Column:
    """Cast a count to decimal(38,0) to avoid rounding and overflow in squares and products."""
    return count.cast("decimal(38,0)")
