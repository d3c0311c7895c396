"""Queries on airfields and the network of trips between them."""

from pyspark.sql import DataFrame, SparkSession

from airtraffic.operators import airfields
from airtraffic.queries.aircraft import FLAGGED_REPORTS, SINCE_PREVIOUS
from airtraffic.queries.dialect import (
    IN_BOX_PREDICATE,
    period_start,
    seconds_between,
    utc_date,
)
from airtraffic.sources import dataset

_AIRFIELD = f"(SELECT min(box_id) FROM bounding_boxes WHERE box_kind = 'airfield' AND {IN_BOX_PREDICATE})"


def airfield_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count take-offs and landings per airfield and day."""
    return airfields.airfield_movements(
        dataset.silver(spark, data_dir), dataset.read_boxes(spark, data_dir)
    )


AIRFIELD_MOVEMENTS_SQL = f"""
    WITH movements AS (
        SELECT on_ground AS is_landing, unnest(CASE WHEN on_ground THEN this ELSE previous END)
        FROM ({FLAGGED_REPORTS}) WHERE on_ground <> previous.on_ground AND {SINCE_PREVIOUS} <= 900
    )
    SELECT box_id, {utc_date("event_time")} AS movement_date, count(*) FILTER (NOT is_landing) AS takeoffs,
           count(*) FILTER (is_landing) AS landings, count(DISTINCT icao24) AS aircraft
    FROM (SELECT *, {_AIRFIELD} AS box_id FROM movements) GROUP BY ALL
"""


def airfield_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airfield's daily peak count of aircraft on the ground and when it occurred, for stand planning."""
    return airfields.airfield_occupancy(
        dataset.silver(spark, data_dir), dataset.read_boxes(spark, data_dir)
    )


AIRFIELD_OCCUPANCY_SQL = f"""
    WITH windows AS (
        SELECT box_id, {period_start("epoch(snapshot_ts)", 900)} AS window_start, count(DISTINCT icao24) AS aircraft
        FROM (SELECT *, {_AIRFIELD} AS box_id FROM silver_history WHERE on_ground)
        WHERE box_id IS NOT NULL GROUP BY ALL
    )
    SELECT box_id, {utc_date("window_start")} AS snapshot_date, count(*) AS occupied_windows,
           max(aircraft) AS peak_aircraft, first(window_start ORDER BY aircraft DESC, window_start) AS peak_at
    FROM windows GROUP BY ALL
"""


def observed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trips between airfields from position reports, with their departure and arrival times."""
    return airfields.detect_trips(
        dataset.silver(spark, data_dir), dataset.read_boxes(spark, data_dir)
    )


OBSERVED_TRIPS_SQL = f"""
    SELECT icao24, box_id AS origin_box_id, lead(box_id) OVER flight AS destination_box_id,
           event_time AS departed_at, lead(event_time) OVER flight AS arrived_at
    FROM (
        SELECT *, {_AIRFIELD} AS box_id FROM silver_history
        WHERE on_ground AND callsign IS NOT NULL AND event_time IS NOT NULL
    )
    WHERE box_id IS NOT NULL WINDOW flight AS (PARTITION BY icao24, callsign ORDER BY event_time)
    QUALIFY origin_box_id <> destination_box_id AND {seconds_between("departed_at", "arrived_at")} <= 28800
"""


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic counts and median travel time for each origin-destination pair."""
    return airfields.route_matrix(observed_trips(spark, data_dir))


ROUTE_MATRIX_SQL = f"""
    SELECT origin_box_id, destination_box_id, count(*) AS trips, count(DISTINCT icao24) AS aircraft,
           median({seconds_between("departed_at", "arrived_at")}) AS median_seconds
    FROM ({OBSERVED_TRIPS_SQL}) GROUP BY ALL
"""


def trip_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's delay relative to the median duration on its route, for freight tracking."""
    return airfields.trip_delays(observed_trips(spark, data_dir))


_DURATION = seconds_between("departed_at", "arrived_at")
TRIP_DELAYS_SQL = f"""
    SELECT *, {_DURATION} - median({_DURATION}) OVER route AS delay_seconds, count(*) OVER route AS route_trips
    FROM ({OBSERVED_TRIPS_SQL}) WINDOW route AS (PARTITION BY origin_box_id, destination_box_id)
"""


def airfield_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airfields by their centrality in the network of observed trips."""
    return airfields.rank_airfields(observed_trips(spark, data_dir))


def earliest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest possible arrival time at every other airfield for cargo leaving the busiest airfield."""
    return airfields.find_earliest_connections(observed_trips(spark, data_dir))


def ground_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer airfields without reference data, as connected components of grid cells with on-ground reports."""
    return airfields.ground_sites(dataset.silver(spark, data_dir))


GROUND_SITES_SQL = """
    WITH RECURSIVE grounded AS (
        SELECT *, {'y': floor(latitude * 128)::INT, 'x': floor(longitude * 128)::INT} AS cell
        FROM silver_history WHERE on_ground
    ), busy AS (
        SELECT cell FROM grounded GROUP BY cell HAVING count(*) >= 2
    ), touching AS (
        SELECT a.cell AS member, b.cell AS other
        FROM busy a JOIN busy b ON abs(a.cell.y - b.cell.y) <= 1 AND abs(a.cell.x - b.cell.x) <= 1
    ), reach(cell, member) AS (
        SELECT cell, cell FROM busy UNION SELECT cell, other FROM reach JOIN touching USING (member)
    )
    SELECT site.y AS site_y, site.x AS site_x, count(DISTINCT cell) AS cells, count(*) AS reports,
           count(DISTINCT icao24) AS aircraft, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM grounded JOIN (SELECT cell, min(member) AS site FROM reach GROUP BY cell) USING (cell)
    GROUP BY ALL
"""
