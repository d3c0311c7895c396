"""End-to-end tests that run three synthetic polls through all layers and compare with hand-calculated results."""

import json

import pytest

from airtraffic.functions.geo import CENTRAL_AMERICA
from airtraffic.operators import charts, clean, decode, maps, metrics, quality
from tests.compare import assert_same_rows, records, to_sorted_tuples
from tests.rows import (
    BASE_EPOCH_SECONDS,
    timestamp_at,
    make_poll_response,
    make_bronze_row,
    make_response,
    create_responses_df,
)

STATE_COLUMNS = (
    "callsign",
    "origin_country",
    "longitude",
    "latitude",
    "baro_altitude",
    "on_ground",
    "velocity",
)
FIRST_POLL = [
    ("a1", -10, "NL101   ", "Northland", -100.5, 40.25, 3048.0, False, 200.0),
    ("a2", -9, "        ", "Northland", -180.0, 90.0, 3047.7, False, 100.0),
    ("a3", -8, None, "Southland", 180.0, -90.0, None, False, None),
    ("a4", -7, " SL 4 ", "Southland", -65.0, 25.0, None, True, 0.0),
    ("a5", -6, "EL5", "Eastland", -90.0, 35.0, 1000.0, None, 50.0),
    (None, -5, "X6", "Northland", -90.0, None, 500.0, False, 50.0),
    ("a7", -4, "X7", "Northland", None, 35.0, 500.0, False, 50.0),
    ("a8", -3, "X8", "Northland", -90.0, 90.01, 500.0, False, 50.0),
    ("a9", -2, "X9", "Northland", -180.01, 35.0, 500.0, False, 50.0),
    ("aa", None, "", None, -110.0, 45.0, 6096.0, False, 250.0),
]
SECOND_POLL = [
    ("a1", -10, "NL101   ", "Northland", -100.5, 40.25, 3048.0, False, 200.0),
    ("a2", 591, "NL102", "Northland", -179.0, 89.0, 9144.0, False, 230.55),
    ("aa", None, "", None, -109.0, 45.0, 9500.0, False, 250.0),
    ("ab", 593, "SL11", "Southland", -116.0, 36.0, -30.0, False, 61.11),
    ("ac", 594, "EL12", "Eastland", -80.0, 10.0, 3047.9, False, None),
    ("a4", 595, " SL 4 ", "Southland", -65.0, 25.0, None, True, 0.0),
]


@pytest.fixture(scope="module")
def bronze(spark):
    def make_rows(states):
        return [
            make_bronze_row(address, second, **dict(zip(STATE_COLUMNS, values)))
            for address, second, *values in states
        ]

    null_states_payload = json.dumps(
        {"time": BASE_EPOCH_SECONDS + 1200, "states": None}
    )
    polls = [
        make_poll_response(1, 0, make_rows(FIRST_POLL)),
        make_poll_response(2, 600, make_rows(SECOND_POLL)),
        make_response(3, null_states_payload, 1200),
    ]
    return spark.createDataFrame(
        decode.to_bronze(
            create_responses_df(spark, polls), ingested_at=timestamp_at(1800)
        ).toArrow()
    )


@pytest.fixture(scope="module")
def silver(bronze):
    return clean.build_silver(bronze)


def test_bronze_preserves_all_state_vectors(bronze):
    assert to_sorted_tuples(quality.profile_bronze(bronze)) == [
        (16, 11, timestamp_at(1800))
    ]


def test_bbox_filter_bounds_are_inclusive(bronze):
    assert clean.filter_by_bbox(bronze).count() == 8
    assert clean.filter_by_bbox(bronze, CENTRAL_AMERICA).count() == 1


def test_quality_counts_reconcile_with_total_rows(bronze):
    assert records(quality.compute_quality_counts(bronze)) == [
        {
            "total_rows": 16,
            "valid_rows": 12,
            "rejected_rows": 4,
            "missing_id": 1,
            "missing_position": 1,
            "bad_latitude": 1,
            "bad_longitude": 1,
            "duplicate_rows": 2,
            "silver_rows": 10,
        }
    ]


def test_deduplication_keeps_earliest_poll_per_contact(silver):
    assert to_sorted_tuples(metrics.count_layer_reports(silver)) == [(10, 7)]
    assert to_sorted_tuples(
        silver.filter("icao24 = 'aa'"), "callsign", "altitude_ft", "snapshot_ts"
    ) == [(None, 20_000.0, timestamp_at(0))]


def test_country_traffic(silver):
    expected = [
        ("Northland", 3, 16_666.0, 636.7),
        ("Southland", 2, -98.0, 220.0),
        ("Eastland", 1, 10_000.0, None),
        (None, 1, 20_000.0, 900.0),
    ]
    assert_same_rows(metrics.country_traffic(silver), expected)


def test_altitude_bands(silver):
    expected = [
        ("0-10k ft", 1, 2),
        ("10-20k ft", 2, 2),
        ("20-30k ft", 3, 1),
        ("30k+ ft", 4, 2),
    ]
    assert_same_rows(metrics.altitude_bands(silver), expected)


def test_traffic_by_snapshot(silver):
    assert_same_rows(
        metrics.traffic_by_snapshot(silver),
        [(timestamp_at(0), 6, 4, 1), (timestamp_at(600), 4, 3, 1)],
    )


def test_latest_positions_returns_one_row_per_aircraft(silver):
    event_times = dict(
        to_sorted_tuples(maps.get_latest_positions(silver), "icao24", "event_time")
    )
    assert len(event_times) == 8
    assert (event_times["a2"], event_times["aa"]) == (timestamp_at(591), None)


def test_chart_rows_are_sorted_in_display_order(silver):
    countries_df = charts.rank_countries_by_traffic(metrics.country_traffic(silver))
    assert [row["origin_country"] for row in records(countries_df)] == [
        "Northland",
        "Southland",
        "Eastland",
        None,
    ]
    bands_df = charts.altitude_distribution(
        metrics.altitude_bands(silver, unknown_apart=True)
    )
    assert [row["flights"] for row in records(bands_df)] == [2, 2, 1, 1, 1]
    series_df = charts.build_traffic_series(metrics.traffic_by_snapshot(silver))
    assert [
        (row["airborne_change"], row["airborne_hour_mean"])
        for row in records(series_df)
    ] == [(None, 4.0), (-1, 3.5)]


def test_latest_rows_sorts_null_timestamps_last(silver):
    def get_latest_addresses(limit):
        return [
            row["icao24"]
            for row in records(quality.get_latest_rows(silver, "event_time", limit))
        ]

    assert get_latest_addresses(3) == ["a4", "ac", "ab"]
    assert get_latest_addresses(20)[-2:] == ["a1", "aa"]


def test_build_silver_is_unaffected_by_duplicates_and_row_order(bronze, silver):
    assert_same_rows(
        clean.build_silver(bronze.union(bronze).repartition(5, "velocity")), silver
    )
