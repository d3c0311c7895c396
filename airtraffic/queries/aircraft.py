"""Aircraft queries: flight legs, turnarounds, emergencies, callsign history and fleet-level statistics."""

from pyspark.sql import DataFrame, SparkSession

from airtraffic.operators import fleet, tracks
from airtraffic.operators.clean import project_silver, valid_rows
from airtraffic.plans.summaries import CALLSIGN_HISTORY, rebuild_callsign_history
from airtraffic.queries.cleaning import IS_VALID, PROJECT_SILVER_SQL
from airtraffic.queries.dialect import (
    AIRCRAFT_WINDOW,
    distance_km,
    seconds_between,
    utc_date,
)
from airtraffic.queries.workspace import create_bronze_workspace
from airtraffic.sources import dataset

# Reports with non-null `event_time` and `on_ground`, each with the previous and next such report for its aircraft.
FLAGGED_REPORTS = f"""
    SELECT *, lag(report) OVER track AS previous, report AS this, lead(report) OVER track AS following
    FROM silver_history report WHERE event_time IS NOT NULL AND on_ground IS NOT NULL WINDOW track AS ({AIRCRAFT_WINDOW})
"""
SINCE_PREVIOUS = seconds_between("previous.event_time", "event_time")
UNTIL_FOLLOWING = seconds_between("event_time", "following.event_time")


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize position reports into flight legs, with one row per continuous airborne period of an aircraft."""
    return tracks.flight_legs(dataset.silver(spark, data_dir))


FLIGHT_LEGS_SQL = f"""
    WITH steps AS (
        SELECT *, coalesce(NOT previous.on_ground AND {SINCE_PREVIOUS} <= 1800, false) AS continues
        FROM ({FLAGGED_REPORTS}) WHERE NOT on_ground
    )
    SELECT icao24, leg_number, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS reports,
           first(callsign ORDER BY event_time) FILTER (callsign IS NOT NULL) AS callsign,
           max(altitude_ft) AS max_altitude_ft,
           sum(CASE WHEN continues THEN {distance_km("previous", "this")} ELSE 0 END) AS distance_km
    FROM (SELECT *, count(*) FILTER (NOT continues) OVER ({AIRCRAFT_WINDOW}) AS leg_number FROM steps)
    GROUP BY icao24, leg_number
"""


def ground_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's ground time between a landing and its next take-off."""
    return tracks.ground_turnarounds(dataset.silver(spark, data_dir))


GROUND_TURNAROUNDS_SQL = f"""
    SELECT icao24, min(event_time) AS landed_at, max(event_time) AS last_ground_at,
           {seconds_between("landed_at", "last_ground_at")}::BIGINT AS ground_seconds,
           arg_min(latitude, event_time) AS latitude, arg_min(longitude, event_time) AS longitude,
           first(previous.callsign ORDER BY event_time) AS inbound_callsign,
           last(following.callsign ORDER BY event_time) AS outbound_callsign
    FROM (SELECT *, count(*) FILTER (NOT on_ground) OVER ({AIRCRAFT_WINDOW}) AS stay FROM ({FLAGGED_REPORTS}))
    WHERE on_ground GROUP BY icao24, stay
    HAVING first({SINCE_PREVIOUS} ORDER BY event_time) <= 900 AND last({UNTIL_FOLLOWING} ORDER BY event_time) <= 900
       AND ground_seconds <= 21600
"""


def holding_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect aircraft in holding patterns, an early indicator of arrival delays."""
    return tracks.holding_detection(dataset.silver(spark, data_dir))


HOLDING_DETECTION_SQL = f"""
    SELECT this.icao24, this.event_time, this.latitude, this.longitude, this.altitude_ft,
           count(*) AS track_reports, max({distance_km("other", "this")}) AS radius_km
    FROM silver_history this JOIN silver_history other
      ON other.icao24 = this.icao24 AND {seconds_between("other.event_time", "this.event_time")} BETWEEN 0 AND 1200
    GROUP BY ALL HAVING count(*) >= 4 AND bool_and(other.on_ground IS FALSE) AND radius_km < 20
"""


def emergency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which an aircraft sent an emergency squawk code. Squawk codes are only available in Bronze."""
    return tracks.emergency_episodes(dataset.bronze(spark, data_dir))


EMERGENCY_EPISODES_SQL = f"""
    WITH alarms AS (
        SELECT *, last_contact - lag(last_contact) OVER (PARTITION BY icao24, squawk ORDER BY last_contact) AS silence
        FROM bronze_flights WHERE squawk IN ('7500', '7600', '7700') AND icao24 IS NOT NULL AND last_contact IS NOT NULL
    )
    SELECT icao24, squawk, to_timestamp(min(last_contact)) AS started_at, to_timestamp(max(last_contact)) AS ended_at,
           count(DISTINCT last_contact) AS contacts,
           first(latitude ORDER BY last_contact DESC, latitude, longitude) FILTER ({IS_VALID}) AS latitude,
           first(longitude ORDER BY last_contact DESC, latitude, longitude) FILTER ({IS_VALID}) AS longitude
    FROM (
        SELECT *, count(*) FILTER (silence > 900) OVER (PARTITION BY icao24, squawk ORDER BY last_contact) AS episode
        FROM alarms
    )
    GROUP BY icao24, squawk, episode
"""


def callsign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 table of callsigns per ICAO address."""
    namespace = create_bronze_workspace(spark, data_dir)
    rebuild_callsign_history(namespace)
    return namespace.table(CALLSIGN_HISTORY).read()


CALLSIGN_HISTORY_SQL = """
    WITH contacts AS (
        SELECT icao24, last_contact, min(trim(callsign, ' ')) AS callsign FROM bronze_flights
        WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL AND trim(callsign, ' ') <> '' GROUP BY ALL
    ), runs AS (
        SELECT icao24, to_timestamp(min(last_contact)) AS valid_from, callsign, count(*) AS contacts
        FROM (
            SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY last_contact)
                      - row_number() OVER (PARTITION BY icao24, callsign ORDER BY last_contact) AS run
            FROM contacts
        )
        GROUP BY icao24, callsign, run
    )
    SELECT icao24, valid_from, lead(valid_from) OVER (PARTITION BY icao24 ORDER BY valid_from) AS valid_to,
           callsign, contacts, valid_to IS NULL AS is_current
    FROM runs
"""


def fleet_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, new, returning and churned aircraft across the combined Silver and Bronze history."""
    valid_bronze_df = project_silver(valid_rows(dataset.bronze(spark, data_dir)))
    return fleet.fleet_turnover(
        dataset.silver(spark, data_dir).unionByName(valid_bronze_df)
    )


FLEET_TURNOVER_SQL = f"""
    WITH days AS (
        SELECT DISTINCT icao24, {utc_date("snapshot_ts")} AS snapshot_date
        FROM (FROM silver_history UNION ALL {PROJECT_SILVER_SQL})
    ), turnover AS (
        SELECT snapshot_date, count(*) AS active, count(*) FILTER (last_active IS NULL) AS first_seen,
               count(*) FILTER (last_active = snapshot_date - 1) AS continuing,
               count(*) FILTER (last_active < snapshot_date - 1) AS returned
        FROM (SELECT *, lag(snapshot_date) OVER (PARTITION BY icao24 ORDER BY snapshot_date) AS last_active FROM days)
        GROUP BY snapshot_date
    )
    SELECT *, (SELECT count(*) FROM days WHERE days.snapshot_date = turnover.snapshot_date - 1) - continuing AS vanished
    FROM turnover
"""


def address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ICAO addresses linked by shared callsigns to identify aliases, formations and aircraft swaps."""
    return fleet.address_groups(dataset.silver(spark, data_dir))


ADDRESS_GROUPS_SQL = f"""
    WITH RECURSIVE uses AS (
        SELECT DISTINCT icao24, callsign, {utc_date("snapshot_ts")} AS day FROM silver_history
    ), links AS (
        SELECT DISTINCT a.icao24 AS member, b.icao24 AS other FROM uses a JOIN uses b USING (callsign, day)
    ), reach(icao24, member) AS (
        SELECT icao24, icao24 FROM uses UNION SELECT icao24, other FROM reach JOIN links USING (member)
    )
    SELECT icao24, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY icao24
"""
