"""Time arithmetic in UTC, independent of the session time zone.

Unless stated otherwise, `time` may be a timestamp or a number of epoch seconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtraffic.functions.columns import ColumnOrName, as_column

# Time unit conversion factors.
SECONDS_PER_MINUTE = 60
SECONDS_PER_QUARTER_HOUR = 900
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROSECONDS_PER_SECOND = 1_000_000


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp. Out-of-range values saturate instead of failing the job."""
    return as_column(seconds).cast("timestamp")


def to_epoch(time: ColumnOrName) -> Column:
    """Convert to epoch seconds, rounded down to a whole second."""
    return as_column(time).cast("bigint")


def period_index(time: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing `time`, counted from the epoch."""
    return F.floor(to_epoch(time) / period_seconds)


def period_start(time: ColumnOrName, period_seconds: int) -> Column:
    return from_epoch(period_index(time, period_seconds) * period_seconds)


def utc_date(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_index(time, SECONDS_PER_DAY).try_cast("int"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds between two timestamps, including fractional seconds."""
    return as_column(end).cast("double") - as_column(start).cast("double")


def period_boundaries(
    start: ColumnOrName, end: ColumnOrName, period_seconds: int
) -> Column:
    """Return the multiples of `period_seconds` in [start, end) as an array of epoch seconds, or null if none exist."""
    first, stop = (
        F.ceil(as_column(bound).cast("double") / period_seconds) * period_seconds
        for bound in (start, end)
    )
    return F.when(
        first < stop, F.sequence(first, stop - period_seconds, F.lit(period_seconds))
    )
