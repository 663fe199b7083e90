"""Normalize lines to lowercase runs of letters, combining marks and digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listing a-z first lets most characters skip the Unicode category lookup.
_SEPARATOR_PATTERN = r"[^a-z[\p{L}\p{N}\p{M}]]"
# Matches any run of separators other than a single space.
_GAP_PATTERN = f"{_SEPARATOR_PATTERN}(?:{_SEPARATOR_PATTERN}++|(?<! ))"


def normalize_lines(lines: Column) -> Column:
    """Lowercase each line and keep only its words, separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(lines), _GAP_PATTERN, " "))
