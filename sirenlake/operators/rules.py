"""Data quality rules and key uniqueness validation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A rule that rejects rows matching the SQL condition `fails_if`, labeled with `reason`."""

    reason: str
    fails_if: str


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique occurs more than once."""


def first_failure_reason(rules: Sequence[Rule]) -> Column:
    """Return the reason of the first rule a row fails, or null if it passes all rules."""
    branches = " ".join(f"WHEN {rule.fails_if} THEN '{rule.reason}'" for rule in rules)
    return F.expr(f"CASE {branches} END")


def count_and_check_unique(
    df: DataFrame, key_cols: Sequence[str], table_name: str
) -> int:
    """Return the row count, raising `DuplicateKeyError` if any key is duplicated."""
    counts_per_key = df.groupBy(*key_cols).count()
    key_count, duplicate_count = counts_per_key.agg(
        F.count("*"), F.count_if(F.col("count") > 1)
    ).first()
    if duplicate_count:
        raise DuplicateKeyError(
            f"{table_name} has {duplicate_count} keys with more than one row"
        )
    return key_count
