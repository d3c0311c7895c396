"""Schemas for the input tables and the Bronze and Silver layers.

Schemas are never inferred, because sparse fields can be null for an entire load.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]

# One polling request and its response body.
RESPONSE: Columns = {
    "response_id": "bigint",
    "fetched_at": "timestamp",
    "box_id": "bigint",
    "http_status": "int",
    "payload": "string",
}

# The fields of an aircraft state vector, in the order the API returns them.
STATE: Columns = {
    "icao24": "string",
    "callsign": "string",
    "origin_country": "string",
    "time_position": "bigint",
    "last_contact": "bigint",
    "longitude": "double",
    "latitude": "double",
    "baro_altitude": "double",
    "on_ground": "boolean",
    "velocity": "double",
    "true_track": "double",
    "vertical_rate": "double",
    "sensors": "array<bigint>",
    "geo_altitude": "double",
    "squawk": "string",
    "spi": "boolean",
    "position_source": "bigint",
}

BRONZE: Columns = {**STATE, "snapshot_time": "bigint", "ingested_at": "timestamp"}

# A cleaned position report, in table column order.
SILVER: Columns = {
    "icao24": "string",
    "callsign": "string",
    "origin_country": "string",
    "latitude": "double",
    "longitude": "double",
    "baro_altitude": "double",
    "altitude_ft": "double",
    "velocity": "double",
    "velocity_kmh": "double",
    "true_track": "double",
    "vertical_rate": "double",
    "on_ground": "boolean",
    "event_time": "timestamp",
    "snapshot_ts": "timestamp",
    "ingested_at": "timestamp",
}

# The Bronze columns required to build Silver.
SILVER_SOURCE_COLUMNS = tuple(
    name
    for name in BRONZE
    if name in SILVER or name in ("last_contact", "snapshot_time")
)

# Silver's deduplication key: one row per contact. Event times are compared with null-safe equality.
CONTACT_KEYS = ("icao24", "event_time")

BOX: Columns = {
    "box_id": "bigint",
    "box_name": "string",
    "box_kind": "string",
    "lat_min": "double",
    "lat_max": "double",
    "lon_min": "double",
    "lon_max": "double",
}


def to_ddl(columns: Columns) -> str:
    """Return a DDL schema string for Spark readers and `CREATE TABLE`."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
