"""Derive flight legs, turnarounds, holding patterns and emergencies from time-ordered aircraft reports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.clock import (
    SECONDS_PER_HOUR,
    MICROSECONDS_PER_SECOND,
    from_epoch,
    seconds_between,
)
from airtraffic.functions.columns import descending_sort_key
from airtraffic.functions.geo import (
    AXES,
    chord_to_arc_km,
    arc_to_chord_km,
    distance_km,
    get_position,
    to_cartesian,
)
from airtraffic.functions.validity import is_valid
from airtraffic.operators.clean import filter_airborne
from airtraffic.operators.sorted_scans import lingering_reports
from airtraffic.operators.timeline import (
    AIRCRAFT_KEYS,
    slice_window,
    sessionize,
    assign_time_slices,
    summarize_runs,
    with_neighbours,
)
from airtraffic.schemas import CONTACT_KEYS

# Transponder codes for unlawful interference, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")
MAX_LEG_GAP_SECONDS = 1800


def compute_leg_steps(
    silver: DataFrame, max_gap: int = MAX_LEG_GAP_SECONDS, carry: Sequence[str] = ()
) -> DataFrame:
    """Return airborne reports with the leg's previous report as `before` and the distance from it as `step_km`.

    `before` holds time, position and the `carry` columns, and is null on the first report of a leg. Reports with a
    null `on_ground` are ignored.
    """
    known_status_df = silver.filter(F.isnotnull("on_ground"))
    reports = with_neighbours(
        known_status_df, max_gap, before=("on_ground", "latitude", "longitude", *carry)
    )
    return (
        filter_airborne(reports)
        .withColumn("before", F.when(~F.col("before.on_ground"), F.col("before")))
        .withColumn(
            "step_km", F.zeroifnull(distance_km(get_position("before"), get_position()))
        )
    )


def flight_legs(silver: DataFrame, max_gap: int = MAX_LEG_GAP_SECONDS) -> DataFrame:
    """Return one row per flight leg. A leg ends at an on-ground report or a gap of more than `max_gap` seconds."""
    timestamped_callsign = F.when(
        F.isnotnull("callsign"), F.struct("event_time", "callsign")
    )
    measures = {
        "start_time": (F.min, "event_time"),
        "end_time": (F.max, "event_time"),
        "reports": (F.sum, F.lit(1)),
        "callsign": (F.min, timestamped_callsign),
        "max_altitude_ft": (F.max, "altitude_ft"),
        "distance_km": (F.sum, "step_km"),
    }
    legs = summarize_runs(
        compute_leg_steps(silver, max_gap), AIRCRAFT_KEYS, F.isnull("before"), measures
    )
    return legs.withColumnRenamed("run_number", "leg_number").withColumn(
        "callsign", F.col("callsign.callsign")
    )


def ground_turnarounds(
    silver: DataFrame, max_gap: int = 900, max_duration: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find ground stops of at most `max_duration` seconds with an airborne report within `max_gap` on both sides.

    The look-ahead keeps such a stop within the slice of its landing, so one shuffle is enough.
    """
    known_status_df = silver.filter(F.isnotnull("on_ground")).select(
        *CONTACT_KEYS, "on_ground", "callsign", "latitude", "longitude"
    )
    window = slice_window()
    on_ground = F.col("on_ground")
    airborne_report = F.when(~on_ground, F.struct("event_time", "callsign"))
    stop_boundaries = (
        assign_time_slices(
            known_status_df, look_back=max_gap, look_ahead=max_duration + max_gap
        )
        .withColumns(
            {
                "inbound": F.lag(airborne_report).over(window),
                "outbound": F.lead(airborne_report).over(window),
            }
        )
        .filter(on_ground & (F.isnotnull("inbound") | F.isnotnull("outbound")))
    )
    stop_end = F.when(F.isnotnull("outbound"), F.struct("event_time", "outbound"))
    stops = stop_boundaries.withColumn(
        "last", F.coalesce(stop_end, F.lead(stop_end).over(window))
    ).filter("at_home")
    duration = seconds_between("event_time", "last.event_time")
    return stops.filter(
        (seconds_between("inbound.event_time", "event_time") <= max_gap)
        & (duration <= max_duration)
        & (seconds_between("last.event_time", "last.outbound.event_time") <= max_gap)
    ).select(
        "icao24",
        F.col("event_time").alias("landed_at"),
        F.col("last.event_time").alias("last_ground_at"),
        duration.cast("bigint").alias("ground_seconds"),
        "latitude",
        "longitude",
        F.col("inbound.callsign").alias("inbound_callsign"),
        F.col("last.outbound.callsign").alias("outbound_callsign"),
    )


def holding_detection(
    silver: DataFrame,
    look_back: int = 1200,
    radius_km: float = 20.0,
    min_reports: int = 4,
) -> DataFrame:
    """Return reports whose track over the last `look_back` seconds stays airborne and within `radius_km` of them.

    Positions are converted to Cartesian coordinates once and compared by squared Euclidean distance, without
    collecting tracks into arrays.
    """
    output_columns = (*CONTACT_KEYS, "latitude", "longitude", "altitude_ft")
    scan_columns = {
        "airborne": F.col("on_ground").eqNullSafe(False),
        "micros": F.unix_micros("event_time"),
    }
    reports = (
        assign_time_slices(
            silver.select(*output_columns, "on_ground"), look_back=look_back
        )
        .repartition(*AIRCRAFT_KEYS, "slice")
        .sortWithinPartitions(*AIRCRAFT_KEYS, "slice", "event_time")
        .withColumns(scan_columns | dict(zip(AXES, to_cartesian(get_position()))))
    )
    thresholds = {
        "look_back": look_back * MICROSECONDS_PER_SECOND,
        "reach": arc_to_chord_km(radius_km),
        "min_reports": min_reports,
    }
    schema = f"{reports.schema.toDDL()}, track_reports bigint, chord double"
    holding_df = reports.mapInArrow(
        partial(lingering_reports, **thresholds), schema
    ).filter("at_home")
    return holding_df.select(
        *output_columns,
        "track_reports",
        chord_to_arc_km(F.col("chord")).alias("radius_km"),
    )


def emergency_episodes(bronze: DataFrame, max_gap: int = 900) -> DataFrame:
    """Sessionize emergency reports by aircraft and squawk code, including each episode's last valid position."""
    emergency_df = bronze.filter(
        F.col("squawk").isin(*EMERGENCY_SQUAWKS) & F.isnotnull("icao24")
    )
    recency_key = descending_sort_key("last_contact").alias("age")
    contacts = emergency_df.groupBy(
        "icao24", "squawk", from_epoch("last_contact").alias("event_time")
    ).agg(
        F.min(F.when(is_valid(), F.struct(recency_key, "latitude", "longitude"))).alias(
            "fix"
        )
    )
    episodes = sessionize(
        contacts,
        ("icao24", "squawk"),
        max_gap,
        {"contacts": (F.sum, F.lit(1)), "fix": (F.min, "fix")},
    )
    return episodes.select(
        "icao24",
        "squawk",
        "started_at",
        "ended_at",
        "contacts",
        "fix.latitude",
        "fix.longitude",
    )
