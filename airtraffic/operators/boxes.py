"""Spatial joins between positions and a table of bounding boxes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.clock import seconds_between
from airtraffic.functions.columns import clamp
from airtraffic.functions.geo import Position, get_position
from airtraffic.operators.relational import is_broadcastable
from airtraffic.operators.timeline import summarize_runs, with_neighbours
from airtraffic.schemas import CONTACT_KEYS

BOUND_COLUMNS = ("lat_min", "lat_max", "lon_min", "lon_max")
NUM_SALT_BUCKETS = 32


def box_contains(box_col: str, point: Position) -> Column:
    """Return whether the box in the struct column `box_col` contains `point`. Bounds are inclusive."""
    lat_min, lat_max, lon_min, lon_max = (
        F.col(f"{box_col}.{bound}") for bound in BOUND_COLUMNS
    )
    return point.latitude.between(lat_min, lat_max) & point.longitude.between(
        lon_min, lon_max
    )


class BoxIndex:
    """Spatial index that keys boxes by the one-degree grid cells they overlap, making point-in-box an equi-join.

    Building the index triggers a count. A small index is broadcast, so positions are not shuffled. Otherwise a
    shuffle join is used, with salted keys because traffic is skewed towards a few cells.

    A box with a null or NaN bound, or with a minimum above its maximum, never matches.
    """

    def __init__(self, boxes: DataFrame, kind: str | None = None):
        lat_min, lat_max, lon_min, lon_max = map(F.col, BOUND_COLUMNS)
        selected_boxes = (
            boxes if kind is None else boxes.filter(F.col("box_kind") == kind)
        )
        entries = (
            selected_boxes.dropna(subset=BOUND_COLUMNS)
            .filter((lat_min <= lat_max) & (lon_min <= lon_max))
            .withColumn(
                "row",
                F.explode(
                    F.sequence(_grid_index(lat_min, 90), _grid_index(lat_max, 90))
                ),
            )
            .withColumn(
                "column",
                F.explode(
                    F.sequence(_grid_index(lon_min, 180), _grid_index(lon_max, 180))
                ),
            )
            .select(
                _cell_id(F.col("row"), F.col("column")).alias("cell"),
                F.struct("box_id", *BOUND_COLUMNS).alias("box"),
            )
        )
        self._is_small = is_broadcastable(entries.count())
        self._entries = entries

    def matches(self, positions: DataFrame, how: str = "inner") -> DataFrame:
        """Return one row per position and containing box, with the box's ID and bounds in the struct `box`."""
        return self._join(positions, "box", F.lit(True), how)

    def first_match(self, positions: DataFrame, how: str = "inner") -> DataFrame:
        """Return one row per position, with the smallest `box_id` among the boxes that contain it."""
        has_lower_id = F.col("rival.box_id") < F.col("box.box_id")
        first_matches = self._join(
            self.matches(positions, how), "rival", has_lower_id, "left_anti"
        )
        return first_matches.withColumn("box_id", F.col("box.box_id")).drop("box")

    def _join(
        self, positions: DataFrame, box_col: str, extra_condition: Column, how: str
    ) -> DataFrame:
        point = get_position()
        join_key = _cell_id(
            _grid_index(point.latitude, 90), _grid_index(point.longitude, 180)
        )
        entries = self._entries.toDF("_key", box_col)
        if self._is_small:
            entries = F.broadcast(entries)
        else:
            join_key = join_key * NUM_SALT_BUCKETS + F.pmod(
                F.xxhash64(*positions.columns), F.lit(NUM_SALT_BUCKETS)
            )
            salted_keys = F.sequence(
                F.col("_key") * NUM_SALT_BUCKETS,
                (F.col("_key") + 1) * NUM_SALT_BUCKETS - 1,
            )
            entries = entries.withColumn("_key", F.explode(salted_keys)).hint("merge")
        return positions.join(
            entries,
            (F.col("_key") == join_key)
            & box_contains(box_col, point)
            & extra_condition,
            how,
        ).drop("_key")


def _grid_index(coordinate: Column, limit: int) -> Column:
    return F.floor(clamp(coordinate, -limit, limit)) + limit


def _cell_id(row: Column, column: Column) -> Column:
    return row * 361 + column


def box_traffic(silver: DataFrame, boxes: DataFrame) -> DataFrame:
    """Aggregate traffic per box. A report counts in every box that contains it, and empty boxes get zero counts."""
    on_ground = F.col("on_ground")
    airborne_altitude = F.when(~on_ground, F.col("altitude_ft"))
    reports = silver.select(
        "icao24", "latitude", "longitude", "on_ground", "altitude_ft"
    )
    per_aircraft = (
        BoxIndex(boxes)
        .matches(reports)
        .groupBy("box.box_id", "icao24")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(~on_ground).alias("airborne"),
            F.count_if(on_ground).alias("grounded"),
            F.sum(airborne_altitude).alias("altitude_sum"),
            F.count(airborne_altitude).alias("altitudes"),
        )
    )
    per_box = per_aircraft.groupBy("box_id").agg(
        *(F.sum(name).alias(name) for name in ("reports", "airborne", "grounded")),
        F.count("*").alias("aircraft"),
        F.try_divide(F.sum("altitude_sum"), F.sum("altitudes")).alias(
            "avg_altitude_ft"
        ),
    )
    counts = (
        F.zeroifnull(name).alias(name)
        for name in ("reports", "airborne", "grounded", "aircraft")
    )
    return boxes.join(per_box, "box_id", "left").select(
        "box_id", "box_name", "box_kind", *counts, "avg_altitude_ft"
    )


def zone_visits(silver: DataFrame, boxes: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Return one row per aircraft visit to a monitored zone, ended by a report outside it or a gap over `max_gap`.

    `left_at` is the time of the first report after the visit, or null if none follows within `max_gap` seconds.
    """
    position_cols = ("latitude", "longitude")
    reports = with_neighbours(
        silver.select(*CONTACT_KEYS, *position_cols),
        max_gap,
        before=position_cols,
        after=(),
    )
    visits = summarize_runs(
        BoxIndex(boxes, "zone")
        .matches(reports)
        .withColumn("box_id", F.col("box.box_id")),
        keys=("box_id", "icao24"),
        starts=F.isnull("before") | ~box_contains("box", get_position("before")),
        measures={
            "first_inside": (F.min, "event_time"),
            "last_inside": (F.max, "event_time"),
            "reports": (F.sum, F.lit(1)),
            "last_successor": (F.max, "after.event_time"),
        },
    )
    return visits.select(
        "box_id",
        "icao24",
        "first_inside",
        "last_inside",
        "reports",
        seconds_between("first_inside", "last_inside")
        .cast("bigint")
        .alias("dwell_seconds"),
        F.when(
            F.col("last_successor") > F.col("last_inside"), F.col("last_successor")
        ).alias("left_at"),
    )
