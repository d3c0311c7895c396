"""Bronze-to-Silver cleaning queries: individual validation rules and conversions, and the end-to-end task."""

from pyspark.sql import Column, DataFrame, SparkSession

from airtraffic.functions import callsigns, units, validity
from airtraffic.functions.clock import from_epoch
from airtraffic.functions.geo import NORTH_AMERICA, BoundingBox
from airtraffic.operators import clean
from airtraffic.plans.layers import SILVER, SILVER_QUARANTINE
from airtraffic.plans.silver import quarantine_rows, rebuild_silver
from airtraffic.queries.workspace import create_bronze_workspace
from airtraffic.sources import dataset

IS_VALID = "icao24 IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def require_aircraft_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze rows with a non-null ICAO address. Empty strings are accepted."""
    return dataset.bronze(spark, data_dir).filter(validity.has_id())


REQUIRE_AIRCRAFT_ID_SQL = "SELECT * FROM bronze_flights WHERE icao24 IS NOT NULL"


def require_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze rows with non-null latitude and longitude."""
    return dataset.bronze(spark, data_dir).filter(validity.has_position())


REQUIRE_POSITION_SQL = (
    "SELECT * FROM bronze_flights WHERE latitude IS NOT NULL AND longitude IS NOT NULL"
)


def valid_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze rows with a latitude in [-90, 90]."""
    return dataset.bronze(spark, data_dir).filter(validity.latitude_in_range())


VALID_LATITUDE_SQL = "SELECT * FROM bronze_flights WHERE latitude BETWEEN -90 AND 90"


def valid_longitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze rows with a longitude in [-180, 180]."""
    return dataset.bronze(spark, data_dir).filter(validity.longitude_in_range())


VALID_LONGITUDE_SQL = (
    "SELECT * FROM bronze_flights WHERE longitude BETWEEN -180 AND 180"
)


def within_bbox(
    spark: SparkSession, data_dir: str, box: BoundingBox = NORTH_AMERICA
) -> DataFrame:
    """Filter Bronze rows to a bounding box (North America by default)."""
    return clean.filter_by_bbox(dataset.bronze(spark, data_dir), box)


WITHIN_BBOX_SQL = "SELECT * FROM bronze_flights WHERE latitude BETWEEN 25 AND 50 AND longitude BETWEEN -125 AND -65"


def _summarize_conversions(
    bronze: DataFrame, source_col: str, conversion_expr: Column
) -> DataFrame:
    """Return each distinct value of a Bronze column with its converted value and row count."""
    return (
        bronze.groupBy(source_col)
        .count()
        .select(source_col, conversion_expr, "count")
        .withColumnRenamed("count", "row_count")
    )


def _conversions_sql(source_col: str, conversion_expr: str) -> str:
    return f"SELECT {source_col}, {conversion_expr}, count(*) AS row_count FROM bronze_flights GROUP BY {source_col}"


def normalize_callsign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw callsign with its normalized value and row count."""
    normalized = callsigns.normalize_callsign("callsign").alias("normalized")
    return _summarize_conversions(
        dataset.bronze(spark, data_dir), "callsign", normalized
    )


NORMALIZE_CALLSIGN_SQL = _conversions_sql(
    "callsign", "nullif(trim(callsign, ' '), '') AS normalized"
)


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct `last_contact` epoch value with its timestamp and row count."""
    return _summarize_conversions(
        dataset.bronze(spark, data_dir),
        "last_contact",
        from_epoch("last_contact").alias("event_time"),
    )


EVENT_TIME_SQL = _conversions_sql(
    "last_contact", "to_timestamp(last_contact) AS event_time"
)


def snapshot_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct `snapshot_time` epoch value with its timestamp and row count."""
    timestamp = from_epoch("snapshot_time").alias("snapshot_ts")
    return _summarize_conversions(
        dataset.bronze(spark, data_dir), "snapshot_time", timestamp
    )


SNAPSHOT_TS_SQL = _conversions_sql(
    "snapshot_time", "to_timestamp(snapshot_time) AS snapshot_ts"
)


def altitude_ft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct barometric altitude with its value rounded to the nearest foot and its row count."""
    feet = units.altitude_ft("baro_altitude").alias("altitude_ft")
    return _summarize_conversions(
        dataset.bronze(spark, data_dir), "baro_altitude", feet
    )


# Adding zero turns DuckDB's -0.0 into 0.0.
_FEET = "round(baro_altitude * 3.28084e0) + 0 AS altitude_ft"
ALTITUDE_FT_SQL = _conversions_sql("baro_altitude", _FEET)


def velocity_kmh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct ground speed with its value in km/h and its row count."""
    speed = units.velocity_kmh("velocity").alias("velocity_kmh")
    return _summarize_conversions(dataset.bronze(spark, data_dir), "velocity", speed)


_KMH = "round(velocity * 3.6e0, 1) + 0 AS velocity_kmh"
VELOCITY_KMH_SQL = _conversions_sql("velocity", _KMH)


def project_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid Bronze rows to the Silver schema without deduplicating contacts."""
    return clean.project_silver(clean.valid_rows(dataset.bronze(spark, data_dir)))


def converted_sql(bronze: str) -> str:
    """Build SQL that projects the valid rows of a Bronze relation to the Silver schema."""
    return f"""
        SELECT icao24, nullif(trim(callsign, ' '), '') AS callsign, origin_country, latitude, longitude,
               baro_altitude, {_FEET}, velocity, {_KMH}, true_track, vertical_rate, on_ground,
               to_timestamp(last_contact) AS event_time, to_timestamp(snapshot_time) AS snapshot_ts, ingested_at
        FROM ({bronze}) WHERE {IS_VALID}
    """


def dedup_contacts_sql(reports: str) -> str:
    """Build SQL that deduplicates a relation with the Silver schema on (icao24, event_time)."""
    return f"""
        SELECT * FROM ({reports})
        QUALIFY row_number() OVER (
            PARTITION BY icao24, event_time
            ORDER BY snapshot_ts, ingested_at, callsign, origin_country, latitude, longitude, baro_altitude,
                     altitude_ft, velocity, velocity_kmh, true_track, vertical_rate, on_ground
        ) = 1
    """


PROJECT_SILVER_SQL = converted_sql("FROM bronze_flights")


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the Silver table by validating, converting and deduplicating Bronze rows."""
    namespace = create_bronze_workspace(spark, data_dir)
    rebuild_silver(namespace)
    return namespace.table(SILVER).read()


SILVER_CLEAN_SQL = dedup_contacts_sql(PROJECT_SILVER_SQL)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of invalid Bronze rows, each tagged with the first rule it fails."""
    namespace = create_bronze_workspace(spark, data_dir)
    quarantine_rows(namespace)
    return namespace.table(SILVER_QUARANTINE).read()


SILVER_QUARANTINE_SQL = """
    SELECT *, CASE
        WHEN icao24 IS NULL THEN 'missing_id'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_position'
        WHEN isnan(latitude) OR abs(latitude) > 90 THEN 'bad_latitude'
        WHEN isnan(longitude) OR abs(longitude) > 180 THEN 'bad_longitude'
    END AS reason
    FROM bronze_flights WHERE reason IS NOT NULL
"""


def airborne_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airborne Silver reports, excluding those with a null ground flag."""
    return clean.filter_airborne(dataset.silver(spark, data_dir))


AIRBORNE_ONLY_SQL = "SELECT * FROM silver_history WHERE NOT on_ground"
