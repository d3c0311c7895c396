"""Repair isolated outliers that pass cleaning: position errors and spikes in altitude or velocity."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.clock import seconds_between
from airtraffic.functions.columns import any_of, finite_or_null
from airtraffic.functions.geo import distance_km, get_position, normalize_angle
from airtraffic.operators.timeline import with_neighbours


class ChangeLimit(NamedTuple):
    """Maximum plausible change in a value between two reports from the same aircraft."""

    slack: float
    per_second: float

    def within(self, seconds: Column) -> Column:
        return self.slack + self.per_second * seconds


DISTANCE_LIMIT_KM = ChangeLimit(5.0, 0.4)
READING_LIMITS = {
    "altitude_ft": ChangeLimit(1000.0, 50.0),
    "velocity_kmh": ChangeLimit(100.0, 1.5),
}


def repair_glitches(silver: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Return timestamped reports with isolated glitches interpolated from adjacent reports, plus a `repaired` flag.

    A value is a glitch if it exceeds the change limit against both neighbours while they are within the limit of each
    other. Anomalies that span several reports are left unchanged. Non-finite readings become null.
    """
    # Map each value column to its glitch flag column.
    flag_columns = {
        "latitude": "is_stray",
        "longitude": "is_stray",
        **{name: f"{name}_spikes" for name in READING_LIMITS},
    }
    glitch_conditions = {
        "is_stray": _is_glitch(_distance_between_km, DISTANCE_LIMIT_KM),
        **{
            flag_columns[name]: _is_glitch(partial(_abs_difference, name), limit)
            for name, limit in READING_LIMITS.items()
        },
    }
    repairs = {
        name: F.when(F.col(flag), _interpolate(name)).otherwise(F.col(name))
        for name, flag in flag_columns.items()
    }
    sanitized = silver.withColumns(
        {name: finite_or_null(name) for name in READING_LIMITS}
    )
    return (
        with_neighbours(
            sanitized,
            max_gap_seconds,
            before=list(flag_columns),
            after=list(flag_columns),
        )
        .withColumn("own", F.struct("event_time", *flag_columns))
        .withColumns(glitch_conditions)
        .withColumns(repairs)
        .select(
            *silver.columns, any_of(map(F.col, glitch_conditions)).alias("repaired")
        )
    )


def _is_glitch(change_fn: Callable[[str, str], Column], limit: ChangeLimit) -> Column:
    """Return whether the current report (`own`) is an isolated outlier. The result is never null.

    `change_fn` measures the change between two reports, given their struct column names.
    """

    def exceeds_limit(earlier: str, later: str) -> Column:
        return change_fn(earlier, later) > limit.within(
            seconds_between(f"{earlier}.event_time", f"{later}.event_time")
        )

    is_outlier = (
        exceeds_limit("before", "own")
        & exceeds_limit("own", "after")
        & ~exceeds_limit("before", "after")
    )
    return is_outlier.eqNullSafe(True)


def _distance_between_km(earlier: str, later: str) -> Column:
    return distance_km(get_position(earlier), get_position(later))


def _abs_difference(reading: str, earlier: str, later: str) -> Column:
    return F.abs(F.col(f"{later}.{reading}") - F.col(f"{earlier}.{reading}"))


def _interpolate(name: str) -> Column:
    """Linearly interpolate between the adjacent reports at this report's time. Longitude follows the shorter arc."""
    elapsed, duration = (
        seconds_between("before.event_time", time)
        for time in ("event_time", "after.event_time")
    )
    start = F.col(f"before.{name}")
    delta = F.col(f"after.{name}") - F.col(f"before.{name}")
    if name == "longitude":
        return normalize_angle(start + normalize_angle(delta) * elapsed / duration)
    return start + delta * elapsed / duration
