"""DuckDB SQL fragments shared by the `..._SQL` constants."""


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def period_start(epoch_seconds: str, period_seconds: int) -> str:
    return f"to_timestamp(floor({epoch_seconds} / {period_seconds}) * {period_seconds})"


def seconds_between(start: str, end: str) -> str:
    return f"(epoch({end}) - epoch({start}))"


def distance_km(a: str, b: str) -> str:
    """Build SQL for the haversine distance in km between two rows or structs with latitude and longitude fields."""
    return f"""2 * 6371 * asin(sqrt(least(1,
        sin(radians({b}.latitude - {a}.latitude) / 2) ^ 2
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * sin(radians({b}.longitude - {a}.longitude) / 2) ^ 2
    )))"""


IN_BOX_PREDICATE = (
    "latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max"
)
AIRCRAFT_WINDOW = "PARTITION BY icao24 ORDER BY event_time"
