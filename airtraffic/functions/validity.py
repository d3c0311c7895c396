"""Validation rules for loading raw rows into Silver: an ICAO24 address and valid coordinates are required."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtraffic.functions.columns import all_of


def has_id() -> Column:
    return F.isnotnull("icao24")


def has_position() -> Column:
    return F.isnotnull("latitude") & F.isnotnull("longitude")


def latitude_in_range() -> Column:
    return F.col("latitude").between(-90, 90)


def longitude_in_range() -> Column:
    return F.col("longitude").between(-180, 180)


class ValidationRule(NamedTuple):
    expectation: str
    reason: str
    condition: Callable[[], Column]

    def broken(self) -> Column:
        """Return whether the rule is violated. A null condition counts as a violation, so the result is never null."""
        return ~F.coalesce(self.condition(), F.lit(False))


VALIDATION_RULES = (
    ValidationRule("has_id", "missing_id", has_id),
    ValidationRule("has_position", "missing_position", has_position),
    ValidationRule("latitude_in_range", "bad_latitude", latitude_in_range),
    ValidationRule("longitude_in_range", "bad_longitude", longitude_in_range),
)


def is_valid() -> Column:
    """Check that a row passes all rules. Uses only simple comparisons to allow predicate pushdown."""
    return all_of(rule.condition() for rule in VALIDATION_RULES)


def rejection_reason() -> Column:
    """Return the reason for the first rule that a row fails, or null for a valid row."""
    return F.coalesce(
        *(F.when(rule.broken(), rule.reason) for rule in VALIDATION_RULES)
    )
