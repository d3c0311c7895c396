"""Geospatial functions on a spherical Earth. Angles are in degrees and distances in kilometres."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


class Position(NamedTuple):
    latitude: Column
    longitude: Column


def get_position(struct_col: str | None = None) -> Position:
    """Return the top-level latitude and longitude columns, or those nested in `struct_col`."""
    prefix = f"{struct_col}." if struct_col else ""
    return Position(F.col(f"{prefix}latitude"), F.col(f"{prefix}longitude"))


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude bounding box with inclusive bounds."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def __post_init__(self) -> None:
        if not (self.lat_min <= self.lat_max and self.lon_min <= self.lon_max):
            raise ValueError(f"a minimum must not exceed its maximum: {self}")

    def holds(self, point: Position) -> Column:
        return point.latitude.between(
            self.lat_min, self.lat_max
        ) & point.longitude.between(self.lon_min, self.lon_max)


# The two regions that are polled.
NORTH_AMERICA = BoundingBox(25, 50, -125, -65)
CENTRAL_AMERICA = BoundingBox(5, 20, -95, -75)


def distance_km(a: Position, b: Position) -> Column:
    """Compute great-circle distance with the haversine formula, which stays accurate over short distances."""
    sin_half_dlat = F.sin(F.radians(b.latitude - a.latitude) / 2)
    sin_half_dlon = F.sin(F.radians(b.longitude - a.longitude) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(a.latitude)) * F.cos(F.radians(b.latitude)) * sin_half_dlon**2
    )
    # For antipodal points, rounding error can push the value just above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(F.sqrt(haversine)), F.pi() / 2)


def bearing(a: Position, b: Position) -> Column:
    """Compute the initial great-circle bearing from `a` to `b`, clockwise from north."""
    lat_a = F.radians(a.latitude)
    lat_b = F.radians(b.latitude)
    dlon = F.radians(b.longitude - a.longitude)
    north_component = F.cos(lat_a) * F.sin(lat_b) - F.sin(lat_a) * F.cos(lat_b) * F.cos(
        dlon
    )
    return F.degrees(F.atan2(F.sin(dlon) * F.cos(lat_b), north_component))


def normalize_angle(degrees: Column) -> Column:
    """Wrap an angle to between -180 and 180 degrees."""
    return F.pmod(degrees + 180, F.lit(360)) - 180


def to_cartesian(point: Position) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred Cartesian coordinates in km, which are continuous at the poles and antimeridian."""
    lat = F.radians(point.latitude)
    lon = F.radians(point.longitude)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat)
    return xy_radius * F.cos(lon), xy_radius * F.sin(lon), EARTH_RADIUS_KM * F.sin(lat)


def from_cartesian(x: Column, y: Column, z: Column) -> Position:
    """Convert Earth-centred Cartesian coordinates to latitude and longitude, ignoring altitude."""
    return Position(F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x)))


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length, the straight-line distance through the Earth."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * F.asin(chord_km / (2 * EARTH_RADIUS_KM))


def destination_point(
    start: Position, initial_bearing: Column, arc_km: Column
) -> Position:
    """Return the position `arc_km` from `start` along the great circle with the given initial bearing."""
    lat = F.radians(start.latitude)
    bearing_rad = F.radians(initial_bearing)
    central_angle = arc_km / EARTH_RADIUS_KM
    north_component = F.sin(central_angle) * F.cos(bearing_rad)
    rotated_destination = from_cartesian(
        F.cos(central_angle) * F.cos(lat) - north_component * F.sin(lat),
        F.sin(central_angle) * F.sin(bearing_rad),
        F.cos(central_angle) * F.sin(lat) + north_component * F.cos(lat),
    )
    return Position(
        rotated_destination.latitude,
        normalize_angle(start.longitude + rotated_destination.longitude),
    )
