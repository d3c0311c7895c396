"""Air corridors: clusters of flights that follow a similar path in the same direction.

Each track is assigned to a grid cell by its start, its end and the offset of its midpoint from the midpoint of the
direct route. Each cell is then assigned to the densest cell in its neighbourhood. The number of clusters therefore
depends on the data, and no cluster is more than three cells wide. Every track is assigned, with no pairwise comparisons.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.clock import period_index, seconds_between
from airtraffic.functions.columns import sum_of
from airtraffic.functions.geo import (
    AXES,
    Position,
    from_cartesian,
    get_position,
    normalize_angle,
    to_cartesian,
)
from airtraffic.operators.glitches import DISTANCE_LIMIT_KM, repair_glitches
from airtraffic.operators.relational import materialize_lookup
from airtraffic.operators.timeline import AIRCRAFT_KEYS, summarize_runs
from airtraffic.operators.tracks import MAX_LEG_GAP_SECONDS, compute_leg_steps
from airtraffic.schemas import CONTACT_KEYS
from airtraffic.sources.scratch import materialize

GRID_AXES = ("start_y", "start_x", "end_y", "end_x", "off_y", "off_x")


def find_air_corridors(
    silver_df: DataFrame,
    cell_degrees: float = 1.0,
    min_flights: int = 3,
    waypoints: int = 7,
) -> DataFrame:
    """Return one row per cluster and centre-line waypoint, with the tracks' mean altitude and spread at that waypoint.

    Every track is counted in the `flights` of exactly one cluster. `is_corridor` flags clusters with at least `min_flights`.
    """
    centroid = from_cartesian(*map(F.avg, AXES))
    return (
        assign_corridors(resample_tracks(silver_df, waypoints), cell_degrees)
        .select("corridor_id", F.inline("points"))
        .groupBy("corridor_id", (F.col("index") + 1).alias("point_number"))
        .agg(
            centroid.latitude.alias("latitude"),
            centroid.longitude.alias("longitude"),
            F.avg("altitude_ft").alias("altitude_ft"),
            F.sqrt(sum_of(map(F.var_pop, AXES))).alias("spread_km"),
            F.count("*").alias("flights"),
        )
        .withColumn("is_corridor", F.col("flights") >= min_flights)
    )


def resample_tracks(silver_df: DataFrame, waypoints: int) -> DataFrame:
    """Return one row per track, with Cartesian `points` interpolated at equal time intervals.

    Tracks are legs split at physically impossible steps; a track may consist of a single report. Each waypoint is
    matched to the step containing its timestamp by joining on aircraft and half-hour bucket.
    """
    is_plausible = F.col("step_km") <= DISTANCE_LIMIT_KM.within(
        seconds_between("before.event_time", "event_time")
    )
    previous_report = F.when(is_plausible, F.col("before")).alias("before")
    required_columns = (
        *CONTACT_KEYS,
        "slice",
        "latitude",
        "longitude",
        "altitude_ft",
        previous_report,
    )
    steps_df = materialize(
        compute_leg_steps(repair_glitches(silver_df)).select(*required_columns)
    )
    step_start = F.coalesce("before.event_time", "event_time").cast("double")
    step_end = F.col("event_time").cast("double")
    aggregations = {
        "departure": (F.min, "event_time"),
        "arrival": (F.max, "event_time"),
    }
    elapsed_seconds = (
        seconds_between("departure", "arrival") * F.col("index") / (waypoints - 1)
    )
    waypoint_times_df = (
        summarize_runs(steps_df, AIRCRAFT_KEYS, F.isnull("before"), aggregations)
        .withColumn("index", F.explode(F.lit(list(range(waypoints)))))
        .withColumn("time", F.col("departure").cast("double") + elapsed_seconds)
        .select(
            "icao24",
            "run_number",
            "index",
            "time",
            period_index("time", MAX_LEG_GAP_SECONDS).alias("period"),
        )
    )
    steps_by_period_df = steps_df.withColumn(
        "period",
        F.explode(
            F.sequence(
                period_index(step_start, MAX_LEG_GAP_SECONDS),
                period_index(step_end, MAX_LEG_GAP_SECONDS),
            )
        ),
    )

    time = F.col("time")
    coordinates = (
        F.when(time == step_end, end_coord)
        .otherwise(
            start_coord
            + (end_coord - start_coord) * (time - step_start) / (step_end - step_start)
        )
        .alias(axis)
        for axis, start_coord, end_coord in zip(
            AXES, to_cartesian(get_position("before")), to_cartesian(get_position())
        )
    )
    return (
        waypoint_times_df.join(steps_by_period_df, ["icao24", "period"])
        .filter((time == step_end) | (step_start < time) & (time < step_end))
        .groupBy("icao24", F.col("run_number").alias("track_number"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("index", *coordinates, "altitude_ft"))
            ).alias("points")
        )
    )


def assign_corridors(tracks_df: DataFrame, cell_degrees: float) -> DataFrame:
    """Add each resampled track's `corridor_id`, which is the ID of the densest cell in its neighbourhood."""
    start, middle, end = map(_waypoint, (0.0, 0.5, 1.0))
    direct_midpoint = _waypoint(0.0, 1.0)
    feature_degrees = (
        *start,
        *end,
        middle.latitude - direct_midpoint.latitude,
        normalize_angle(middle.longitude - direct_midpoint.longitude),
    )
    cells_per_axis = math.ceil(360 / cell_degrees)
    grid_indices = (
        F.pmod(F.rint(value / cell_degrees).cast("bigint"), F.lit(cells_per_axis))
        for value in feature_degrees
    )
    binned_df = materialize(
        tracks_df.withColumns(dict(zip(GRID_AXES, grid_indices))).withColumn(
            "cell", _cell_id(cells_per_axis)
        )
    )

    # Expand one side of the join along three axes and the other along the remaining three, so neighbours share a join
    # key. This needs 27 + 27 copies of each cell, whereas enumerating all its neighbours would need 729.
    cell_counts_df = binned_df.groupBy("cell", *GRID_AXES).agg(
        F.count("*").alias("flights")
    )
    members_df = _explode_neighbour_cells(
        cell_counts_df, GRID_AXES[:3], cells_per_axis
    ).select("meeting", "cell")
    candidate_centres_df = _explode_neighbour_cells(
        cell_counts_df, GRID_AXES[3:], cells_per_axis
    ).select("meeting", F.struct("flights", "cell").alias("centre"))
    corridor_lookup_df = (
        members_df.join(candidate_centres_df, "meeting")
        .groupBy("cell")
        .agg(F.max("centre")["cell"].alias("corridor_id"))
    )
    return binned_df.join(materialize_lookup(corridor_lookup_df), "cell").select(
        *tracks_df.columns, "corridor_id"
    )


def _explode_neighbour_cells(
    cells_df: DataFrame, axes: Sequence[str], cells_per_axis: int
) -> DataFrame:
    """Explode each cell into one row per cell within one step along each of `axes`, with that cell's ID as the `meeting` join key."""
    for axis in axes:
        cells_df = cells_df.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
    return cells_df.withColumn("meeting", _cell_id(cells_per_axis))


def _waypoint(*shares: float) -> Position:
    """Return the position in `points` at the given fraction of the track, or the centroid if several fractions are given."""
    points = [
        F.get("points", F.floor((F.array_size("points") - 1) * share).cast("int"))
        for share in shares
    ]
    return from_cartesian(*(sum_of(point[axis] for point in points) for axis in AXES))


def _cell_id(cells_per_axis: int) -> Column:
    """Encode the grid indices as a unique cell ID. Every axis wraps like longitude, so corridors are not split at the antimeridian."""
    return sum_of(
        F.pmod(axis, F.lit(cells_per_axis)) * cells_per_axis**power
        for power, axis in enumerate(GRID_AXES)
    )
