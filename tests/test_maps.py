"""Tests for track simplification and stratified sampling by grid cell."""

import math
from collections import Counter, defaultdict

import pytest

from airtraffic.operators.maps import sample_by_cell
from airtraffic.operators.simplify import simplify_tracks
from airtraffic.queries import maps as queries
from airtraffic.sources import dataset
from tests.compare import assert_same_rows, records, to_sorted_tuples
from tests.rows import timestamp_at, make_silver_row, silver


def distance_to_segment(point: dict, start: dict, end: dict) -> float:
    x, y, end_x, end_y = (
        row[column] - start[column]
        for row in (point, end)
        for column in ("longitude", "latitude")
    )
    squared_length = end_x**2 + end_y**2
    fraction = (
        min(max((x * end_x + y * end_y) / squared_length, 0), 1)
        if squared_length
        else 0
    )
    return math.sqrt((x - fraction * end_x) ** 2 + (y - fraction * end_y) ** 2)


def reference_simplify_track(track: list[dict]) -> list[dict]:
    if len(track) <= 2:
        return track
    farthest_index = max(
        range(1, len(track) - 1),
        key=lambda index: distance_to_segment(track[index], track[0], track[-1]),
    )
    if distance_to_segment(track[farthest_index], track[0], track[-1]) <= 0.05:
        return [track[0], track[-1]]
    return (
        reference_simplify_track(track[: farthest_index + 1])
        + reference_simplify_track(track[farthest_index:])[1:]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_simplified_tracks_match_recursive_douglas_peucker(
    spark, request, setting, folder
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    data_dir = request.getfixturevalue(folder)
    tracks = defaultdict(list)
    for row in records(
        dataset.silver(spark, data_dir)
        .filter("event_time IS NOT NULL")
        .orderBy("event_time")
    ):
        tracks[row["icao24"], row["event_time"].timestamp() // 86_400].append(row)
    expected = [
        (
            row["icao24"],
            row["event_time"],
            point_number,
            row["latitude"],
            row["longitude"],
        )
        for track in tracks.values()
        for point_number, row in enumerate(reference_simplify_track(track), start=1)
    ]
    assert_same_rows(queries.track_simplify(spark, data_dir), expected)


def test_simplify_breaks_ties_by_earliest_point_and_keeps_single_point_tracks(spark):
    positions = [(0.0, 0.0), (0.06, 1.0), (0.06, 2.0), (0.0, 3.0)]
    rows = [
        make_silver_row("a1", second, latitude=lat, longitude=lon)
        for second, (lat, lon) in enumerate(positions)
    ]
    simplified_df = simplify_tracks(
        silver(spark, [*rows, make_silver_row("a1", -1), make_silver_row("a1", None)])
    )
    assert to_sorted_tuples(simplified_df, "event_time", "point_number") == [
        (timestamp_at(-1), 1),
        (timestamp_at(0), 1),
        (timestamp_at(1), 2),
        (timestamp_at(3), 3),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_weighted_sample_represents_every_cell(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reports = records(dataset.silver(spark, data_dir))
    sample = records(queries.map_sample(spark, data_dir))
    cell_counts = Counter(
        (math.floor(row["latitude"]), math.floor(row["longitude"])) for row in reports
    )
    expected_draws = [
        (*cell, draw + 1, count / min(count, 10))
        for cell, count in cell_counts.items()
        for draw in range(min(count, 10))
    ]
    assert sorted(
        (row["cell_y"], row["cell_x"], row["draw_number"], row["weight"])
        for row in sample
    ) == sorted(expected_draws)

    def get_report_keys(rows):
        return {
            (
                row["icao24"],
                row["event_time"],
                row["latitude"],
                row["longitude"],
                row["on_ground"],
            )
            for row in rows
        }

    assert len(get_report_keys(sample) & get_report_keys(reports)) == len(sample)
    estimated_airborne_count = sum(
        row["weight"] for row in sample if row["on_ground"] is False
    )
    tolerance = 2 * math.sqrt(sum(row["weight"] ** 2 for row in sample))
    assert (
        abs(
            estimated_airborne_count - sum(row["on_ground"] is False for row in reports)
        )
        <= tolerance
    )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    reports_df = dataset.silver(spark, awkward_dir)
    assert_same_rows(
        sample_by_cell(reports_df.repartition(5, "event_time")),
        sample_by_cell(reports_df),
    )
    assert to_sorted_tuples(sample_by_cell(reports_df, seed=1)) != to_sorted_tuples(
        sample_by_cell(reports_df)
    )
