"""Test report queries against hand-computed results, covering time and distance boundaries, ties and nulls.

All aircraft, callsigns and bounding boxes are synthetic.
"""

import math
from datetime import date

import pytest

from airtraffic.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from airtraffic.queries.catalog import discover_queries
from tests.compare import assert_same_rows
from tests.rows import (
    BASE_EPOCH_SECONDS,
    timestamp_at,
    make_payload,
    make_box,
    write_data_dir,
    make_bronze_row,
    make_silver_row,
    make_response,
)

EVE = date(2024, 3, 1)
TODAY = date(2024, 3, 2)
TOMORROW = date(2024, 3, 3)
KM_PER_DEGREE = 6371 * math.pi / 180
ON_GROUND = {"on_ground": True}
ZONE = make_box(0, "zone", 0, 90, -180, 0)
AIRFIELDS = [
    make_box(1, "airfield", 40, 41, -100, -99),
    make_box(2, "airfield", 40, 41, -99, -90),
    ZONE,
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, bronze=(), silver=(), boxes=(), responses=()):
        tables = {
            "bronze_flights": bronze,
            "silver_history": silver,
            "bounding_boxes": boxes,
        }
        return discover_queries()[name](
            spark, write_data_dir(tmp_path, api_responses=responses, **tables)
        )

    return run_query


def test_latest_ingested(run):
    rows = [make_bronze_row("b", 9)] * 18 + [
        make_bronze_row(None, 9),
        make_bronze_row("B", 9),
        make_bronze_row("c", 9),
        make_bronze_row("c", 9, callsign="X"),
        make_bronze_row("a", 8),
    ]
    expected = [("B", None), *[("b", None)] * 18, ("c", "X")]
    assert_same_rows(
        run("latest_ingested", rows).select("icao24", "callsign"), expected
    )


def test_expectations_report(run):
    rows = [
        make_bronze_row("", 0, latitude=90.0),
        make_bronze_row(None, 0, latitude=None),
        make_bronze_row("a", 0, latitude=math.nan),
    ]
    rows.append(make_bronze_row("a", 0, longitude=-180.5))
    failure_counts = {
        "has_id": 1,
        "has_position": 1,
        "latitude_in_range": 2,
        "longitude_in_range": 1,
    }
    expected = [
        (timestamp_at(0), name, 4 - count, count, count / 4)
        for name, count in failure_counts.items()
    ]
    assert_same_rows(run("expectations_report", rows), expected)


def test_column_completeness(run):
    values = zip(
        [0.0, -0.0, math.nan, math.nan, None],
        [[], [1, None], [1, None], [None, 1], None],
    )
    rows = [
        make_bronze_row("", 0, velocity=velocity, sensors=sensors)
        for velocity, sensors in values
    ] + [make_bronze_row(None, -1)]
    result_df = run("column_completeness", rows).filter(
        "column_name IN ('icao24', 'velocity', 'sensors')"
    )
    expected = [
        (TODAY, "icao24", 5, 0, 1),
        (TODAY, "velocity", 5, 1, 2),
        (TODAY, "sensors", 5, 1, 3),
    ]
    expected += [
        (EVE, "icao24", 1, 1, 0),
        (EVE, "velocity", 1, 0, 1),
        (EVE, "sensors", 1, 1, 0),
    ]
    assert_same_rows(result_df, expected)


def test_duplicate_contacts(run):
    rows = [
        make_bronze_row("a", 0),
        make_bronze_row("a", 0),
        make_bronze_row("a", 0, polled=300, callsign="X"),
        make_bronze_row("A", 0),
        make_bronze_row("A", 0, latitude=91.0),
    ]
    rows += [make_bronze_row("b", None), make_bronze_row("b", None, velocity=None)]
    expected = [
        (
            "a",
            BASE_EPOCH_SECONDS,
            3,
            2,
            2,
            BASE_EPOCH_SECONDS,
            BASE_EPOCH_SECONDS + 300,
            False,
        )
    ]
    expected.append(("b", None, 2, 1, 1, BASE_EPOCH_SECONDS, BASE_EPOCH_SECONDS, True))
    assert_same_rows(run("duplicate_contacts", rows), expected)


def test_snapshot_undercount(run):
    rows = [
        make_bronze_row("a", 0),
        make_bronze_row("a", 0),
        make_bronze_row("a", None),
        make_bronze_row("a", 0, polled=300),
        make_bronze_row("A", 0, polled=300),
    ]
    rows += [make_bronze_row("a", None, polled=600), make_bronze_row(None, 900)]
    expected = [
        (timestamp_at(0), 1, 2, 2, 0),
        (timestamp_at(300), 2, 2, 1, 1),
        (timestamp_at(600), 1, 1, 0, 1),
    ]
    assert_same_rows(run("snapshot_undercount", rows), expected)


def test_poll_health(run):
    non_empty_payload = make_payload(0, [[], []])
    rows = [
        make_response(2, non_empty_payload),
        make_response(1, non_empty_payload, box_id=None),
        make_response(3, make_payload(0, []), 3599),
    ]
    rows += [
        make_response(4, non_empty_payload, http_status=429),
        make_response(5, "{", 3600),
    ]
    expected = [
        (1, timestamp_at(0), "box 1", 3, 1, 2, 1, 2, 1),
        (1, timestamp_at(3600), "box 1", 1, 0, 0, 0, 0, 0),
    ]
    expected.append((None, timestamp_at(0), None, 1, 0, 1, 0, 2, 0))
    assert_same_rows(run("poll_health", responses=rows, boxes=AIRFIELDS), expected)


def test_snapshot_gaps(run):
    result_df = run(
        "snapshot_gaps",
        [make_bronze_row(None, offset) for offset in (450, 901, 1650, 2400, 2400)],
        [make_silver_row("a", 0)],
    )
    assert_same_rows(
        result_df,
        [
            (timestamp_at(450), timestamp_at(901), 451, 1),
            (timestamp_at(901), timestamp_at(1650), 749, 1),
            (timestamp_at(1650), timestamp_at(2400), 750, 2),
        ],
    )


def test_feed_freshness(run):
    rows = [make_bronze_row("a", -age, polled=0) for age in range(-1, 19)]
    rows += [
        make_bronze_row("a", None, ingested_at=timestamp_at(600.9)),
        make_bronze_row(
            "a",
            None,
            polled=SECONDS_PER_HOUR,
            ingested_at=timestamp_at(SECONDS_PER_HOUR + 601),
        ),
    ]
    expected = [
        (timestamp_at(0), 21, 8, 17, 18, 600, 0),
        (timestamp_at(SECONDS_PER_HOUR), 1, None, None, None, 601, 1),
    ]
    assert_same_rows(run("feed_freshness", rows), expected)


def test_position_jumps(run):
    # One degree of latitude is 111.19 km: just above the speed threshold over 265 seconds, and below it over 266.
    rows = [
        make_bronze_row("a", 0),
        make_bronze_row("a", 0),
        make_bronze_row("a", 266, latitude=41.0),
        make_bronze_row("a", 531, latitude=42.0),
    ]
    rows += [
        make_bronze_row("a", 531, latitude=44.0),
        make_bronze_row("a", None, latitude=0.0),
        make_bronze_row("A", 1, latitude=0.0),
    ]
    assert_same_rows(
        run("position_jumps", rows), [("a", 3, 2, timestamp_at(531), 2 * KM_PER_DEGREE)]
    )


def test_sensor_coverage(run):
    rows = [
        make_bronze_row("a", 0, sensors=[1]),
        make_bronze_row("a", 0, sensors=[2]),
        make_bronze_row("A", 5, sensors=[1, None, 1], latitude=None),
    ]
    rows += [
        make_bronze_row("a", None, sensors=[3]),
        make_bronze_row("a", 9, sensors=[]),
    ]
    assert_same_rows(
        run("sensor_coverage", rows),
        [
            (1, 2, 2, 1, timestamp_at(0), timestamp_at(5)),
            (2, 1, 1, 0, timestamp_at(0), timestamp_at(0)),
        ],
    )


def test_traffic_totals(run):
    rows = [
        make_silver_row("a", -1, origin_country=None),
        make_silver_row("a", 0, origin_country=None, altitude_ft=None),
    ]
    expected = [(grain, None, None, 2, 1, 10_000.0) for grain in ("all", "country")]
    for grain in ("day", "country_day"):
        expected += [
            (grain, None, EVE, 1, 1, 10_000.0),
            (grain, None, TODAY, 1, 1, None),
        ]
    assert_same_rows(
        run("traffic_totals", silver=[*rows, make_silver_row("b", 0, on_ground=None)]),
        expected,
    )


def test_country_band_matrix(run):
    altitudes_ft = [-5.0, 10_000.0, 19_999.0, 29_999.0, 30_000.0, None]
    rows = [
        make_silver_row("a", offset, altitude_ft=altitude_ft)
        for offset, altitude_ft in enumerate(altitudes_ft)
    ] + [make_silver_row("b", 0, **ON_GROUND)]
    assert_same_rows(
        run("country_band_matrix", silver=rows), [("Northland", 1, 2, 1, 2, 2)]
    )


def test_hourly_country_traffic(run):
    rows = [
        make_silver_row("a", 0),
        make_silver_row("a", 1),
        make_silver_row("A", 3599),
        make_silver_row("a", SECONDS_PER_HOUR, **ON_GROUND),
        make_silver_row("a", SECONDS_PER_DAY),
    ]
    expected = [
        (0, 2, None, 2.0),
        (1, 0, None, 1.0),
        *((hour, None, None, 1.0) for hour in range(2, 24)),
    ]
    expected.append((24, 1, 2, 0.5))
    result_df = run("hourly_country_traffic", silver=rows)
    assert_same_rows(
        result_df,
        [
            ("Northland", timestamp_at(hour * SECONDS_PER_HOUR), *metrics)
            for hour, *metrics in expected
        ],
    )


def test_top_operators(run):
    callsigns = ["ddd1", "DDD2", "CCC1", "BBB1", "AAA1", "AAAA", "AA11", "ÄAA1", None]
    rows = [
        make_silver_row("a", offset, callsign=callsign)
        for offset, callsign in enumerate(callsigns)
    ]
    expected = [(1, "DDD", 2, 1, 0.4), (2, "AAA", 1, 1, 0.2), (3, "BBB", 1, 1, 0.2)]
    assert_same_rows(run("top_operators", silver=rows).drop("origin_country"), expected)


def test_map_replay(run):
    rows = [
        make_silver_row("a", 600),
        make_silver_row("b", 601),
        make_silver_row("c", 899),
        make_silver_row("c", 900),
        make_silver_row("c", None),
    ]
    result_df = run("map_replay", silver=rows).select(
        "frame_time", "icao24", "age_seconds"
    )
    expected = [
        (900, "a", 300),
        (900, "b", 299),
        (1800, "b", 1199),
        (900, "c", 0),
        (1800, "c", 900),
    ]
    assert_same_rows(
        result_df,
        [(timestamp_at(frame_offset), *rest) for frame_offset, *rest in expected],
    )


def test_track_resample(run):
    rows = [
        make_silver_row("a", -300, latitude=0.0),
        make_silver_row("a", 300, latitude=10.0, altitude_ft=None),
        make_silver_row("a", 901),
    ]
    rows += [
        make_silver_row("b", 0, longitude=179.0),
        make_silver_row("b", 100, longitude=-179.0),
    ]
    expected = [
        ("a", timestamp_at(60 * minute - 300), float(minute), -100.0, None)
        for minute in range(10)
    ]
    assert_same_rows(run("track_resample", silver=rows), expected)


def test_density_grid(run):
    rows = [
        make_silver_row("a", 0, latitude=-0.25, longitude=180.0),
        make_silver_row("a", 1, latitude=-0.26, longitude=180.0),
    ]
    rows[1]["altitude_ft"] = None
    expected = [
        (1, -1, 45, 2, 1, 1e4),
        (2, -1, 180, 2, 1, 1e4),
        (3, -1, 720, 1, 1, 1e4),
        (3, -2, 720, 1, 1, None),
    ]
    assert_same_rows(
        run("density_grid", silver=[*rows, make_silver_row("b", 0, on_ground=None)]),
        expected,
    )


def test_box_traffic(run):
    boxes = [
        make_box(1, None, 40, 40, -100, -100),
        make_box(2, None, 41, 39, -101, -99),
        make_box(3, None, None, 41, -101, -99),
    ]
    rows = [
        make_silver_row("a", 0),
        make_silver_row("A", 0, altitude_ft=0.0, **ON_GROUND),
        make_silver_row("a", 1, on_ground=None),
    ]
    result_df = run(
        "box_traffic",
        silver=[*rows, make_silver_row("b", 0, latitude=40.0001)],
        boxes=boxes,
    )
    expected = [(1, 3, 1, 1, 2, 10_000.0), (2, 0, 0, 0, 0, None), (3, 0, 0, 0, 0, None)]
    assert_same_rows(result_df.drop("box_name", "box_kind"), expected)


def test_zone_visits(run):
    rows = [make_silver_row("a", offset) for offset in (-900, 900, 2701, 4502)] + [
        make_silver_row("a", 4501, latitude=-0.1)
    ]
    expected = [
        (timestamp_at(-900), timestamp_at(900), 2, 1800, None),
        (timestamp_at(2701), timestamp_at(2701), 1, 0, timestamp_at(4501)),
    ]
    expected.append((timestamp_at(4502), timestamp_at(4502), 1, 0, None))
    assert_same_rows(
        run("zone_visits", silver=rows, boxes=AIRFIELDS),
        [(0, "a", *visit) for visit in expected],
    )


def test_flight_legs(run):
    rows = [
        make_silver_row("a", -900),
        make_silver_row("a", 0, on_ground=None),
        make_silver_row("a", 900, latitude=41.0, callsign="X"),
    ]
    rows += [
        make_silver_row("a", 2701, altitude_ft=None),
        make_silver_row("a", 2702, **ON_GROUND),
        make_silver_row("a", 2703),
        make_silver_row("a", None),
    ]
    expected = [
        (1, timestamp_at(-900), timestamp_at(900), 2, "X", 1e4, KM_PER_DEGREE),
        (2, timestamp_at(2701), timestamp_at(2701), 1, None, None, 0.0),
    ]
    expected.append((3, timestamp_at(2703), timestamp_at(2703), 1, None, 1e4, 0.0))
    assert_same_rows(run("flight_legs", silver=rows).drop("icao24"), expected)


def test_ground_turnarounds(run):
    def make_turnaround_rows(icao24, gap_before, duration, gap_after):
        ground_rows = [
            make_silver_row(icao24, 0, **ON_GROUND),
            make_silver_row(icao24, duration, latitude=0.0, **ON_GROUND),
        ]
        return [
            make_silver_row(icao24, -gap_before, callsign="IN"),
            *ground_rows,
            make_silver_row(icao24, duration + gap_after),
        ]

    rows = (
        make_turnaround_rows("a", 900, 21_600, 900)
        + make_turnaround_rows("b", 901, 9, 900)
        + make_turnaround_rows("c", 900, 21_601, 900)
        + make_turnaround_rows("d", 900, 9, 901)
    )
    expected = [
        ("a", timestamp_at(0), timestamp_at(21_600), 21_600, 40.0, -100.0, "IN", None)
    ]
    assert_same_rows(run("ground_turnarounds", silver=rows), expected)


def test_holding_detection(run):
    def make_track_rows(icao24, duration, **first_row_overrides):
        return [
            make_silver_row(icao24, 200 - duration, **first_row_overrides),
            *(make_silver_row(icao24, offset) for offset in (0, 100, 200)),
        ]

    # 0.179 degrees of latitude is 19.9 km; 0.18 degrees is just over 20 km.
    rows = (
        make_track_rows("a", 1200, latitude=40.179)
        + make_track_rows("b", 1201)
        + make_track_rows("c", 1200, latitude=40.18)
    )
    result_df = run(
        "holding_detection", silver=rows + make_track_rows("d", 1200, on_ground=None)
    )
    assert_same_rows(
        result_df,
        [("a", timestamp_at(200), 40.0, -100.0, 10_000.0, 4, 0.179 * KM_PER_DEGREE)],
    )


def test_emergency_episodes(run):
    positions = [
        (-900, 40.0),
        (0, 42.0),
        (0, 41.0),
        (5, None),
        (906, 91.0),
        (None, 40.0),
    ]
    rows = [
        make_bronze_row("a", offset, latitude=latitude, squawk="7700")
        for offset, latitude in positions
    ]
    expected = [
        ("a", "7700", timestamp_at(-900), timestamp_at(5), 3, 41.0, -100.0),
        ("a", "7700", timestamp_at(906), timestamp_at(906), 1, None, None),
    ]
    assert_same_rows(
        run("emergency_episodes", [*rows, make_bronze_row("a", 450, squawk="7701")]),
        expected,
    )


def test_callsign_history(run):
    callsign_reports = [
        (-SECONDS_PER_DAY, " B "),
        (0, "B"),
        (1, "   "),
        (2, "a"),
        (2, "Z"),
        (3, "B"),
        (None, "C"),
    ]
    rows = [
        make_bronze_row("a", offset, callsign=callsign, latitude=None)
        for offset, callsign in callsign_reports * 2
    ]
    expected = [
        ("a", timestamp_at(-SECONDS_PER_DAY), timestamp_at(2), "B", 2, False),
        ("a", timestamp_at(2), timestamp_at(3), "Z", 1, False),
    ]
    expected.append(("a", timestamp_at(3), None, "B", 1, True))
    assert_same_rows(run("callsign_history", rows), expected)


def test_fleet_turnover(run):
    rows = [
        make_bronze_row("a", 0),
        make_bronze_row("a", 1),
        make_bronze_row("A", 0),
        make_bronze_row("b", 0, latitude=None),
        make_bronze_row("b", SECONDS_PER_DAY),
    ]
    result_df = run(
        "fleet_turnover", rows, [make_silver_row("a", -1), make_silver_row("b", -1)]
    )
    assert_same_rows(
        result_df,
        [(EVE, 2, 2, 0, 0, 0), (TODAY, 2, 1, 1, 0, 1), (TOMORROW, 1, 0, 0, 1, 2)],
    )


def test_address_groups(run):
    callsign_reports = [
        ("a", 0, "X"),
        ("b", SECONDS_PER_DAY - 1, "X"),
        ("b", -1, "Y"),
        ("C", -2, "Y"),
        ("d", SECONDS_PER_DAY, "X"),
        ("e", 0, "x"),
    ]
    rows = [
        make_silver_row(icao24, offset, callsign=callsign)
        for icao24, offset, callsign in callsign_reports
    ]
    expected = [
        ("a", "C", 3),
        ("b", "C", 3),
        ("C", "C", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    assert_same_rows(
        run(
            "address_groups",
            silver=[*rows, make_silver_row("d", 5), make_silver_row("e", 5)],
        ),
        expected,
    )


def test_airfield_movements(run):
    rows = [
        make_silver_row("a", -1, longitude=-99.0, **ON_GROUND),
        make_silver_row("a", 0, on_ground=None),
        make_silver_row("a", 899),
    ]
    rows += [
        make_silver_row("a", 1000, latitude=10.0, **ON_GROUND),
        make_silver_row("a", 1901),
    ]
    result_df = run("airfield_movements", silver=rows, boxes=AIRFIELDS)
    assert_same_rows(result_df, [(1, EVE, 1, 0, 1), (None, TODAY, 0, 1, 1)])


def test_airfield_occupancy(run):
    ground_reports = [
        ("a", 0),
        ("a", 899),
        ("a", 900),
        ("A", 1799),
        ("a", 1800),
        ("b", 1800),
    ]
    rows = [
        make_silver_row(icao24, offset, **ON_GROUND)
        for icao24, offset in ground_reports
    ] + [make_silver_row("c", 1800)]
    assert_same_rows(
        run("airfield_occupancy", silver=rows, boxes=AIRFIELDS),
        [(1, TODAY, 3, 2, timestamp_at(900))],
    )


def test_trips_routes_and_delays(run):
    def make_trip_rows(icao24, duration, arrival_callsign="X"):
        arrival = make_silver_row(
            icao24,
            duration - 100,
            callsign=arrival_callsign,
            longitude=-95.0,
            **ON_GROUND,
        )
        return [
            make_silver_row(icao24, -100, callsign="X", longitude=-99.0, **ON_GROUND),
            arrival,
        ]

    inputs = {
        "silver": make_trip_rows("a", 8 * SECONDS_PER_HOUR)
        + make_trip_rows("b", 801)
        + make_trip_rows("c", 8 * SECONDS_PER_HOUR + 1)
        + make_trip_rows("d", 500, "x")
    }
    expected = [
        ("a", 1, 2, timestamp_at(-100), timestamp_at(28_700)),
        ("b", 1, 2, timestamp_at(-100), timestamp_at(701)),
    ]
    assert_same_rows(run("observed_trips", boxes=AIRFIELDS, **inputs), expected)
    assert_same_rows(
        run("route_matrix", boxes=AIRFIELDS, **inputs), [(1, 2, 2, 2, 14_800.5)]
    )
    expected_delays = [(*expected[0], 13_999.5, 2), (*expected[1], -13_999.5, 2)]
    assert_same_rows(run("trip_delays", boxes=AIRFIELDS, **inputs), expected_delays)


def test_ground_sites(run):
    cells = [(-1, 1), (0, 0), (2, 0)] * 2 + [(1, 0)]
    rows = [
        make_silver_row("a", offset, latitude=y / 128, longitude=x / 128, **ON_GROUND)
        for offset, (y, x) in enumerate(cells)
    ]
    expected = [(-1, 1, 2, 4, 1, -1 / 256, 1 / 256), (2, 0, 1, 2, 1, 2 / 128, 0.0)]
    assert_same_rows(run("ground_sites", silver=rows), expected)


def test_stream_traffic_windows(run):
    rows = [
        make_silver_row("a", 899, polled=SECONDS_PER_DAY),
        make_silver_row("a", 900, **ON_GROUND),
        make_silver_row("b", 900, on_ground=None),
    ]
    rows.append(make_silver_row("a", None))
    expected = [
        (timestamp_at(-2700), 1, 1, 0, 720.0),
        *((timestamp_at(start), 3, 1, 1, 720.0) for start in (-1800, -900, 0)),
    ]
    result_df = run("stream_traffic_windows", silver=rows).drop("origin_country")
    assert_same_rows(result_df, [*expected, (timestamp_at(900), 2, 0, 1, None)])


def test_stream_live_map(run):
    rows = [
        make_bronze_row("a", 9, latitude=2.0, callsign="  "),
        make_bronze_row("a", 9, polled=300, latitude=1.0),
        make_bronze_row("b", None),
    ]
    rows += [
        make_bronze_row("a", 5, polled=SECONDS_PER_DAY, callsign=callsign)
        for callsign in ("b", " Z ")
    ] + [make_bronze_row("a", 99, latitude=None)]
    assert_same_rows(
        run("stream_live_map", rows),
        [("a", timestamp_at(9), 2.0, -100.0, "Z", timestamp_at(5))],
    )


def test_stream_sector_load(run):
    sectors = [
        make_box(1, "sector", 35, 40, -105, -95),
        make_box(2, "sector", 40, 45, -105, -95),
        ZONE,
    ]
    rows = [
        make_bronze_row("a", 0),
        make_bronze_row("a", 1, ingested_at=timestamp_at(SECONDS_PER_DAY)),
        make_bronze_row(
            "A", 899, latitude=41.0, ingested_at=timestamp_at(SECONDS_PER_DAY)
        ),
    ]
    rows += [
        make_bronze_row("a", 900, latitude=35.0),
        make_bronze_row("b", 0, on_ground=None),
    ]
    assert_same_rows(
        run("stream_sector_load", rows, boxes=sectors),
        [(1, timestamp_at(0), 1), (2, timestamp_at(0), 2), (1, timestamp_at(900), 1)],
    )
