"""Scans over sorted Arrow batches, for cases where a window function would be much slower or need an extra shuffle."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module's functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_previous_fix(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the batch index as `batch`, and the ICAO address's previous `fix` within that batch as `before`."""
    for batch_index, batch in enumerate(batches):
        previous_fix = batch["fix"].take(
            pa.array(np.arange(len(batch)) - 1, mask=_group_start_mask(batch, "icao24"))
        )
        yield batch.append_column(
            "batch", np.full(len(batch), batch_index)
        ).append_column("before", previous_fix)


def lingering_reports(
    batches: Iterable[pa.RecordBatch], look_back: int, reach: float, min_reports: int
) -> Iterator[pa.RecordBatch]:
    """Yield rows whose track over the last `look_back` microseconds stays airborne and within 3D distance `reach`.

    The track must have at least `min_reports` reports. Adds their count as `track_reports`, and the Euclidean distance
    to the farthest one as `chord`.
    """
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        micros = rows["micros"].to_numpy()
        is_start = _group_start_mask(rows, "icao24") | _group_start_mask(rows, "slice")
        airborne, axes = rows["airborne"].to_numpy(zero_copy_only=False), [
            rows[axis].to_numpy() for axis in "xyz"
        ]
        is_holding = airborne.copy()
        report_counts = np.ones(len(rows), np.int64)
        max_sq_distance = np.zeros(len(rows))
        is_holding[: len(rows) - len(batch)] = False
        # Step all candidates back one report per iteration. Most are eliminated immediately by the distance check.
        current = previous = np.flatnonzero(is_holding)
        while len(current):
            in_track = (
                ~is_start[previous]
                & (
                    (micros[current] - micros[previous - 1]).view(np.uint64)
                    <= look_back
                )
                & is_holding[current]
            )
            current, previous = current[in_track], previous[in_track] - 1
            sq_distance = sum((axis[current] - axis[previous]) ** 2 for axis in axes)
            is_holding[current] = airborne[previous] & (sq_distance < reach**2)
            report_counts[current], max_sq_distance[current] = (
                current - previous + 1,
                np.maximum(max_sq_distance[current], sq_distance),
            )
        is_holding &= report_counts >= min_reports
        yield rows.append_column("track_reports", report_counts).append_column(
            "chord", np.sqrt(max_sq_distance)
        ).filter(is_holding)
        last_start = np.flatnonzero(is_start)[-1]
        carryover = [
            rows[last_start:].filter(
                (micros[-1] - micros[last_start:]).view(np.uint64) <= look_back
            )
        ]


def _group_start_mask(batch: pa.RecordBatch, key: str) -> np.ndarray:
    """Return a mask that is true for the first row and wherever the key differs from the previous row's."""
    return np.append(
        True,
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False),
    )
