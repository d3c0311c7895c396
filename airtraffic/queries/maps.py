"""Geospatial queries for the flight map and its bounding boxes."""

from pyspark.sql import DataFrame, SparkSession

from airtraffic.operators import boxes, encounters, maps, simplify
from airtraffic.queries.dialect import (
    AIRCRAFT_WINDOW,
    IN_BOX_PREDICATE,
    distance_km,
    seconds_between,
)
from airtraffic.sources import dataset


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's newest known position."""
    return maps.get_latest_positions(dataset.silver(spark, data_dir))


LATEST_POSITIONS_SQL = """
    FROM silver_history QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY event_time DESC NULLS LAST) = 1
"""


def map_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build replay frames with each aircraft's last known position at 15-minute intervals."""
    return maps.map_replay(dataset.silver(spark, data_dir))


MAP_REPLAY_SQL = """
    SELECT to_timestamp(frame) AS frame_time, icao24, event_time, (frame - epoch(event_time))::BIGINT AS age_seconds,
           latitude, longitude, altitude_ft, on_ground
    FROM (SELECT *, (ceil(epoch(event_time) / 900) + unnest([0, 1])) * 900 AS frame FROM silver_history)
    WHERE frame - epoch(event_time) < 1200
    QUALIFY row_number() OVER (PARTITION BY frame, icao24 ORDER BY event_time DESC) = 1
"""


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample tracks to one-minute intervals for smooth animation."""
    return maps.track_resample(dataset.silver(spark, data_dir))


TRACK_RESAMPLE_SQL = f"""
    WITH pairs AS (
        SELECT report AS a, lead(report) OVER ({AIRCRAFT_WINDOW}) AS b FROM silver_history report
        WHERE event_time IS NOT NULL
    ), minutes AS (
        SELECT *, 60 * unnest(
            range(ceil(epoch(a.event_time) / 60)::BIGINT, ceil(epoch(b.event_time) / 60)::BIGINT)
        ) AS tick
        FROM pairs
        WHERE {seconds_between("a.event_time", "b.event_time")} <= 600 AND abs(b.longitude - a.longitude) <= 180
    )
    SELECT a.icao24, to_timestamp(tick) AS minute_time,
           a.latitude + (b.latitude - a.latitude) * progress AS latitude,
           a.longitude + (b.longitude - a.longitude) * progress AS longitude,
           a.altitude_ft + (b.altitude_ft - a.altitude_ft) * progress AS altitude_ft
    FROM (
        SELECT *, (tick - epoch(a.event_time)) / {seconds_between("a.event_time", "b.event_time")} AS progress
        FROM minutes
    )
"""


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each aircraft's daily track to the points needed to render it."""
    return simplify.simplify_tracks(dataset.silver(spark, data_dir))


def map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic weighted sample of ten reports per grid cell for plotting."""
    return maps.sample_by_cell(dataset.silver(spark, data_dir))


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airborne traffic into a heat map grid at three zoom levels."""
    return maps.density_grid(dataset.silver(spark, data_dir))


DENSITY_GRID_SQL = " UNION ALL ".join(f"""
    SELECT {zoom} AS zoom, floor(latitude / {size})::INT AS cell_y, floor(longitude / {size})::INT AS cell_x,
           count(*) AS reports, count(DISTINCT icao24) AS aircraft, avg(altitude_ft) AS avg_altitude_ft
    FROM silver_history WHERE NOT on_ground GROUP BY cell_y, cell_x
    """ for zoom, size in ((1, 4), (2, 1), (3, 0.25)))


def box_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic metrics for every configured bounding box."""
    return boxes.box_traffic(
        dataset.silver(spark, data_dir), dataset.read_boxes(spark, data_dir)
    )


BOX_TRAFFIC_SQL = f"""
    SELECT box_id, box_name, box_kind, count(icao24) AS reports, count(*) FILTER (NOT on_ground) AS airborne,
           count(*) FILTER (on_ground) AS grounded, count(DISTINCT icao24) AS aircraft,
           avg(altitude_ft) FILTER (NOT on_ground) AS avg_altitude_ft
    FROM bounding_boxes LEFT JOIN silver_history ON {IN_BOX_PREDICATE} GROUP BY ALL
"""


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's entry and exit times for each monitored zone."""
    return boxes.zone_visits(
        dataset.silver(spark, data_dir), dataset.read_boxes(spark, data_dir)
    )


ZONE_VISITS_SQL = f"""
    WITH reports AS (
        SELECT *, row_number() OVER track AS n, lead(event_time) OVER track AS next_time
        FROM silver_history WHERE event_time IS NOT NULL WINDOW track AS ({AIRCRAFT_WINDOW})
    ), inside AS (
        SELECT *, n = lag(n) OVER stay + 1
                  AND {seconds_between("lag(event_time) OVER stay", "event_time")} <= 1800 AS stayed
        FROM reports JOIN bounding_boxes ON box_kind = 'zone' AND {IN_BOX_PREDICATE}
        WINDOW stay AS (PARTITION BY box_id, icao24 ORDER BY event_time)
    )
    SELECT box_id, icao24, min(event_time) AS first_inside, max(event_time) AS last_inside, count(*) AS reports,
           {seconds_between("first_inside", "last_inside")}::BIGINT AS dwell_seconds,
           last(CASE WHEN {seconds_between("event_time", "next_time")} <= 1800 THEN next_time END ORDER BY n) AS left_at
    FROM (
        SELECT *, count(*) FILTER (stayed IS NOT TRUE) OVER (PARTITION BY box_id, icao24 ORDER BY n) AS visit
        FROM inside
    )
    GROUP BY box_id, icao24, visit
"""


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs of airborne aircraft within 5 nautical miles and 1,000 ft of each other in each snapshot."""
    return encounters.close_encounters(dataset.silver(spark, data_dir))


CLOSE_ENCOUNTERS_SQL = f"""
    WITH flying AS (FROM silver_history WHERE NOT on_ground AND isfinite(altitude_ft))
    SELECT snapshot_ts, count(*) // 2 AS pairs, count(DISTINCT icao24) AS aircraft, min(km) AS nearest_km
    FROM (
        SELECT a.snapshot_ts, a.icao24, {distance_km("a", "b")} AS km
        FROM flying a JOIN flying b ON a.snapshot_ts = b.snapshot_ts
        WHERE a.icao24 <> b.icao24 AND abs(a.altitude_ft - b.altitude_ft) < 1000
    )
    WHERE km < 9.26 GROUP BY snapshot_ts
"""
