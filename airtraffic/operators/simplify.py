"""Douglas-Peucker simplification of daily tracks.

The recursion cannot be written as column expressions, so it runs in Python on the executors. Spark partitions and
sorts the reports; NumPy then splits the segments of many tracks at once, one recursion level at a time.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.clock import SECONDS_PER_DAY, period_index

# Pickle this module's functions by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIMPLIFIED_TRACK_SCHEMA = "icao24 string, event_time timestamp, point_number bigint, latitude double, longitude double"


def simplify_tracks(silver: DataFrame, tolerance_degrees: float = 0.05) -> DataFrame:
    """Simplify each aircraft's track per UTC day to within `tolerance_degrees`, using planar distances.

    With at most one report per second, a track has no more than 86,400 points.
    """
    tracks = (
        silver.filter(F.isnotnull("event_time"))
        .select(
            "icao24",
            "event_time",
            "latitude",
            "longitude",
            period_index("event_time", SECONDS_PER_DAY).alias("day"),
        )
        .repartition("icao24", "day")
        .sortWithinPartitions("icao24", "event_time")
    )
    return tracks.mapInArrow(
        lambda batches: _simplify_partition(batches, tolerance_degrees),
        SIMPLIFIED_TRACK_SCHEMA,
    )


def _simplify_partition(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    for points, track_starts in _rebatch_by_track(batches):
        x = points["longitude"].to_numpy()
        y = points["latitude"].to_numpy()
        keep_indices = np.flatnonzero(_douglas_peucker(x, y, track_starts, tolerance))
        offsets = np.searchsorted(keep_indices, track_starts)
        point_numbers = (
            np.arange(len(keep_indices))
            - np.repeat(offsets, np.diff(offsets, append=len(keep_indices)))
            + 1
        )
        yield points.drop_columns("day").take(keep_indices).add_column(
            2, "point_number", pa.array(point_numbers, pa.int64())
        )


def _rebatch_by_track(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Align sorted batches to track boundaries, yielding each batch with the start indices of its tracks."""
    pending_track = None
    for batch in batches:
        points = (
            batch
            if pending_track is None
            else pa.concat_batches([pending_track, batch])
        )
        aircraft_ids = points["icao24"].dictionary_encode().indices.to_numpy()
        is_boundary = (np.diff(aircraft_ids) != 0) | (
            np.diff(points["day"].to_numpy()) != 0
        )
        track_starts = np.flatnonzero(np.r_[True, is_boundary])
        if len(track_starts) > 1:
            yield points.slice(0, track_starts[-1]), track_starts[:-1]
        pending_track = points.slice(track_starts[-1])
    if pending_track is not None:
        yield pending_track, np.array([0])


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, track_starts: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of points to keep in the consecutive tracks at `track_starts`. Ties go to the earliest point."""
    left = track_starts
    right = np.append(track_starts[1:], len(x)) - 1
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[left] = keep_mask[right] = True
    while (has_interior := right - left > 1).any():
        left = left[has_interior]
        right = right[has_interior]
        sizes = right - left - 1
        offsets = np.cumsum(sizes) - sizes
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        a, b = left[segment_ids], right[segment_ids]
        interior = a + 1 + np.arange(len(segment_ids)) - offsets[segment_ids]
        distance = _distance_to_segment(
            x[interior] - x[a], y[interior] - y[a], x[b] - x[a], y[b] - y[a]
        )
        max_distance = np.maximum.reduceat(distance, offsets)
        farthest = np.minimum.reduceat(
            np.where(distance == max_distance[segment_ids], interior, len(x)), offsets
        )
        split_mask = max_distance > tolerance
        keep_mask[farthest[split_mask]] = True
        left = np.r_[left[split_mask], farthest[split_mask]]
        right = np.r_[farthest[split_mask], right[split_mask]]
    return keep_mask


def _distance_to_segment(
    x: np.ndarray, y: np.ndarray, end_x: np.ndarray, end_y: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to the segment between the origin and (`end_x`, `end_y`)."""
    squared_length = end_x**2 + end_y**2
    projection = np.divide(
        x * end_x + y * end_y,
        squared_length,
        out=np.zeros_like(x),
        where=squared_length > 0,
    ).clip(0, 1)
    return np.sqrt((x - projection * end_x) ** 2 + (y - projection * end_y) ** 2)
