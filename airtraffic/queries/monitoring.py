"""Data quality checks and feed health monitoring queries."""

from pyspark.sql import DataFrame, SparkSession

from airtraffic import schemas
from airtraffic.operators import feed, quality
from airtraffic.operators.clean import project_silver
from airtraffic.queries.cleaning import (
    IS_VALID,
    SILVER_CLEAN_SQL,
    SILVER_QUARANTINE_SQL,
)
from airtraffic.queries.dialect import distance_km, period_start, utc_date
from airtraffic.queries.ingestion import READ_SNAPSHOTS_SQL
from airtraffic.sources import dataset


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze row count, distinct aircraft count and latest ingestion time."""
    return quality.profile_bronze(dataset.bronze(spark, data_dir))


BRONZE_PROFILE_SQL = """
    SELECT count(*) AS row_count, count(DISTINCT icao24) AS distinct_aircraft, max(ingested_at) AS last_ingested_at
    FROM bronze_flights
"""


def latest_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently ingested Bronze rows."""
    return quality.get_latest_rows(dataset.bronze(spark, data_dir), "ingested_at")


LATEST_INGESTED_SQL = f"FROM bronze_flights ORDER BY ingested_at DESC, {', '.join(schemas.BRONZE)} LIMIT 20"


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest Silver rows by event time."""
    return quality.get_latest_rows(dataset.silver(spark, data_dir), "event_time")


LATEST_EVENTS_SQL = (
    "FROM silver_history ORDER BY event_time DESC NULLS LAST, icao24 LIMIT 20"
)


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze rows by outcome: rejected (per validation rule), dropped as a duplicate, or kept in Silver."""
    return quality.compute_quality_counts(dataset.bronze(spark, data_dir))


QUALITY_COUNTS_SQL = f"""
    SELECT total_rows, total_rows - rejected_rows AS valid_rows, * EXCLUDE (total_rows, silver_rows),
           total_rows - rejected_rows - silver_rows AS duplicate_rows, silver_rows
    FROM (
        SELECT (SELECT count(*) FROM bronze_flights) AS total_rows, count(*) AS rejected_rows,
               count(*) FILTER (reason = 'missing_id') AS missing_id,
               count(*) FILTER (reason = 'missing_position') AS missing_position,
               count(*) FILTER (reason = 'bad_latitude') AS bad_latitude,
               count(*) FILTER (reason = 'bad_longitude') AS bad_longitude,
               (SELECT count(*) FROM ({SILVER_CLEAN_SQL})) AS silver_rows
        FROM ({SILVER_QUARANTINE_SQL})
    )
"""


def expectations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each data quality expectation per load to identify bad loads."""
    return quality.expectations_report(dataset.bronze(spark, data_dir))


EXPECTATIONS_REPORT_SQL = """
    SELECT ingested_at, expectation, count(*) FILTER (met) AS passed, count(*) - passed AS failed,
           failed / count(*) AS failed_share
    FROM (
        SELECT ingested_at, 'has_id' AS expectation, icao24 IS NOT NULL AS met FROM bronze_flights
        UNION ALL SELECT ingested_at, 'has_position', latitude IS NOT NULL AND longitude IS NOT NULL FROM bronze_flights
        UNION ALL SELECT ingested_at, 'latitude_in_range', abs(latitude) <= 90 FROM bronze_flights
        UNION ALL SELECT ingested_at, 'longitude_in_range', abs(longitude) <= 180 FROM bronze_flights
    )
    GROUP BY ingested_at, expectation
"""


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily null and distinct value counts for each Bronze state column."""
    return quality.column_completeness(dataset.bronze(spark, data_dir))


COLUMN_COMPLETENESS_SQL = " UNION ALL ".join(f"""
    SELECT {utc_date("to_timestamp(snapshot_time)")} AS snapshot_date, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_values
    FROM bronze_flights GROUP BY snapshot_date
    """ for name in schemas.STATE)


def duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate contacts and flag those with conflicting values."""
    return quality.duplicate_contacts(dataset.bronze(spark, data_dir))


DUPLICATE_CONTACTS_SQL = f"""
    SELECT icao24, last_contact, count(*) AS copies, count(DISTINCT snapshot_time) AS snapshots,
           count(DISTINCT ingested_at) AS loads,
           min(snapshot_time) AS first_snapshot, max(snapshot_time) AS last_snapshot,
           count(DISTINCT (latitude, longitude, baro_altitude, velocity, on_ground)) > 1 AS conflicting
    FROM bronze_flights WHERE {IS_VALID} GROUP BY icao24, last_contact HAVING count(*) > 1
"""


def snapshot_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the Gold time series undercount caused by counting each contact only in its first snapshot."""
    return quality.snapshot_undercount(dataset.bronze(spark, data_dir))


SNAPSHOT_UNDERCOUNT_SQL = f"""
    SELECT to_timestamp(snapshot_time) AS snapshot_ts, count(DISTINCT icao24) AS aircraft_seen,
           count(*) AS contacts_seen, count(*) FILTER (snapshot_time = first_seen) AS contacts_counted,
           count(*) FILTER (snapshot_time > first_seen) AS carried_over
    FROM (
        SELECT DISTINCT icao24, last_contact, snapshot_time,
               min(snapshot_time) OVER (PARTITION BY icao24, last_contact) AS first_seen
        FROM bronze_flights WHERE {IS_VALID}
    )
    GROUP BY snapshot_time
"""


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize polling per bounding box and hour: failed and throttled requests, empty and duplicate responses."""
    return feed.poll_health(
        dataset.responses(spark, data_dir), dataset.read_boxes(spark, data_dir)
    )


POLL_HEALTH_SQL = f"""
    SELECT box_id, {period_start("epoch(fetched_at)", 3600)} AS hour_start, box_name, count(*) AS requests,
           count(*) FILTER (http_status = 429) AS throttled, count(*) FILTER (reason IS NULL) AS usable,
           count(*) FILTER (state_count = 0) AS empty_answers, coalesce(sum(state_count), 0)::BIGINT AS states,
           count(*) FILTER (reason IS NULL AND delivery > 1) AS repeats
    FROM (
        SELECT *, row_number() OVER (PARTITION BY payload, reason ORDER BY fetched_at, response_id) AS delivery
        FROM api_responses JOIN ({READ_SNAPSHOTS_SQL}) USING (response_id, fetched_at)
    )
    LEFT JOIN bounding_boxes USING (box_id)
    GROUP BY ALL
"""


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where scheduled polls produced no data in either Bronze or Silver."""
    projected_bronze_df = project_silver(dataset.bronze(spark, data_dir))
    return feed.snapshot_gaps(
        dataset.silver(spark, data_dir).unionByName(projected_bronze_df)
    )


SNAPSHOT_GAPS_SQL = """
    SELECT to_timestamp(earlier) AS gap_start, to_timestamp(instant) AS gap_end, instant - earlier AS gap_seconds,
           (instant - earlier + 150) // 300 - 1 AS missed_polls
    FROM (
        SELECT instant, lag(instant) OVER (ORDER BY instant) AS earlier
        FROM (
            SELECT snapshot_time AS instant FROM bronze_flights
            UNION SELECT epoch(snapshot_ts)::BIGINT FROM silver_history
        )
    )
    WHERE instant - earlier > 450
"""


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly statistics for contact age at poll time and snapshot ingestion latency."""
    return feed.feed_freshness(dataset.bronze(spark, data_dir))


FEED_FRESHNESS_SQL = f"""
    SELECT hour_start, row_count, ages[(len(ages) * 50 + 99) // 100] AS age_p50,
           ages[(len(ages) * 95 + 99) // 100] AS age_p95, ages[(len(ages) * 99 + 99) // 100] AS age_p99,
           max_delay, late_rows
    FROM (
        SELECT {period_start("snapshot_time", 3600)} AS hour_start, count(*) AS row_count,
               list(age ORDER BY age) FILTER (age IS NOT NULL) AS ages,
               max(delay) AS max_delay, count(*) FILTER (delay > 600) AS late_rows
        FROM (
            SELECT *, snapshot_time - last_contact AS age, floor(epoch(ingested_at))::BIGINT - snapshot_time AS delay
            FROM bronze_flights
        )
        GROUP BY ALL
    )
"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ICAO addresses with impossible speeds, which suggest bad position fixes or aircraft sharing an address."""
    return feed.position_jumps(dataset.bronze(spark, data_dir))


POSITION_JUMPS_SQL = f"""
    WITH fix AS (
        SELECT DISTINCT icao24, last_contact, latitude, longitude
        FROM bronze_flights WHERE {IS_VALID} AND last_contact IS NOT NULL
    ), pairs AS (
        SELECT fix AS b, lag(fix) OVER (PARTITION BY icao24 ORDER BY last_contact, latitude, longitude) AS a FROM fix
    ), steps AS (
        SELECT b.icao24, b.last_contact, {distance_km("a", "b")} AS km,
               km > 5 + 0.4e0 * (b.last_contact - a.last_contact) AS is_jump
        FROM pairs WHERE a IS NOT NULL
    )
    SELECT icao24, count(*) AS steps, count(*) FILTER (is_jump) AS jumps,
           to_timestamp(min(last_contact) FILTER (is_jump)) AS first_jump_at,
           max(km) FILTER (is_jump) AS longest_jump_km
    FROM steps GROUP BY icao24 HAVING jumps > 0
"""


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize coverage per ground sensor, including the number of contacts that no other sensor received."""
    return feed.sensor_coverage(dataset.bronze(spark, data_dir))


SENSOR_COVERAGE_SQL = """
    WITH receptions AS (
        SELECT DISTINCT * FROM (SELECT icao24, last_contact, unnest(sensors) AS sensor_id FROM bronze_flights)
        WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL AND sensor_id IS NOT NULL
    )
    SELECT sensor_id, count(*) AS contacts, count(DISTINCT icao24) AS aircraft,
           count(*) FILTER (receivers = 1) AS sole_contacts,
           to_timestamp(min(last_contact)) AS first_heard, to_timestamp(max(last_contact)) AS last_heard
    FROM (SELECT *, count(*) OVER (PARTITION BY icao24, last_contact) AS receivers FROM receptions)
    GROUP BY sensor_id
"""
