"""A small synthetic dataset that covers the boundary conditions of every rule.

Gaps between reports are exactly at or one second off each time threshold, tracks cross midnight, positions lie
on bounding box edges, poles and the antimeridian, and any value that may be null or NaN sometimes is.
"""

import json
import math
import random
from collections import defaultdict
from collections.abc import Iterator

from airtraffic.functions.clock import SECONDS_PER_DAY
from tests.rows import (
    BASE_EPOCH_SECONDS,
    timestamp_at,
    make_payload,
    make_box,
    make_bronze_row,
    make_silver_row,
    make_response,
    state,
)

SHARED_ADDRESS = "000001"
ADDRESSES = ("", "A0000A", "a0000a", *(f"b{number:05x}" for number in range(25)))
CALLSIGNS = (
    None,
    "abc1",
    "ABC2",
    "XYZ3",
    "N 4",
    "\tQ5",
    *(f"ZZ{letter}6" for letter in "ABCDEFGHIJKLMNOPQRSTUVWX"),
)
COUNTRIES = ("Northland", "Northland", "northland", "Northland ", "Île d'Est", "", None)
GAPS = (
    *[300] * 24,
    1,
    59,
    60,
    600,
    601,
    899,
    900,
    901,
    1199,
    1200,
    1201,
    1800,
    1801,
    21_600,
    28_800,
    28_801,
)
ALTITUDES_FT = (
    -98.0,
    9000.0,
    9999.0,
    10_000.0,
    10_000.0,
    10_999.0,
    19_999.0,
    20_000.0,
    30_000.0,
    41_001.0,
    None,
)
GROUND_POSITIONS = (
    (40.0, -100.0),
    (40.004, -99.999),
    (40.01, -99.99),
    (40.5, -99.5),
    (30.0, -90.0),
    (45.0, -80.0),
    (-1.0, -1.0),
)
WAYPOINTS = (
    *GROUND_POSITIONS,
    (40.07, -100.0),
    (35.0, -95.0),
    (0.0, 180.0),
    (0.01, -179.99),
    (90.0, 10.0),
    (89.98, -170.0),
)
INVALID_POSITIONS = (
    (None, 0.0),
    (0.0, None),
    (90.01, 0.0),
    (0.0, -180.01),
    (math.nan, 0.0),
    (0.0, math.nan),
)

BOXES = [
    make_box(1, "region", 25.0, 50.0, -125.0, -65.0),
    make_box(2, "region", -90.0, 90.0, 170.0, 200.0),
    make_box(3, "airfield", 40.5, 41.0, -99.5, -99.0),
    make_box(4, "airfield", 39.5, 40.5, -100.5, -99.5),
    make_box(5, "airfield", 30.0, 30.0, -90.0, -90.0),
    make_box(6, "airfield", 44.0, 45.0, -81.0, -80.0),
    make_box(7, "airfield", 44.0, 45.0, -81.0, -80.0),
    make_box(8, "airfield", None, 0.0, -2.0, 0.0),
    make_box(9, "zone", 35.0, 40.01, -100.0, -95.0),
    make_box(10, "zone", 40.0, 46.0, -101.0, -79.0),
    make_box(11, "zone", -5.0, 5.0, 170.0, -170.0),
    make_box(12, "sector", 35.0, 40.0, -100.0, -95.0),
    make_box(13, "sector", 40.0, 45.0, -100.0, -95.0),
    make_box(14, None, -2.0, 0.0, -2.0, 0.0),
]


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    history = list(_generate_silver_history(rng))
    late_rows = [
        make_bronze_row(
            row["icao24"],
            _seconds_since_midnight(row["event_time"]),
            _seconds_since_midnight(row["snapshot_ts"]) + offset,
            ingested_at=timestamp_at(day * SECONDS_PER_DAY),
        )
        for row in rng.sample(history, 90)
        for offset, day in [(rng.choice((-300, 0, 300)), rng.choice((3, 5, 8)))]
    ]
    return {
        "silver_history": history,
        "bronze_flights": [
            *_generate_bronze_rows(rng, SECONDS_PER_DAY),
            *_generate_bronze_rows(rng, 7 * SECONDS_PER_DAY),
            *late_rows,
        ],
        "api_responses": list(_generate_responses(rng)),
        "bounding_boxes": BOXES,
    }


def _seconds_since_midnight(time) -> int | None:
    return time and int(time.timestamp()) - BASE_EPOCH_SECONDS


def _generate_contacts(
    rng: random.Random, start: int, count: int
) -> Iterator[tuple[str, int | None, int, dict]]:
    """Yield each contact's address, event time and poll time, plus the fields shared by Bronze and Silver."""
    for address in (*ADDRESSES, SHARED_ADDRESS):
        is_shared = address == SHARED_ADDRESS
        event_time = start - rng.choice((900, 1800, 3600))
        country = rng.choice(COUNTRIES)
        on_ground = False
        position = rng.choice(WAYPOINTS)
        callsign = rng.choice(CALLSIGNS)
        for index in range(count * 8 if is_shared else count):
            event_time += rng.randint(1, 30) if is_shared else rng.choice(GAPS)
            on_ground ^= rng.random() < 0.2
            if rng.random() < 0.3:
                position = rng.choice(GROUND_POSITIONS if on_ground else WAYPOINTS)
            if rng.random() < 0.05:
                callsign = rng.choice(CALLSIGNS[:3] if is_shared else CALLSIGNS)
            fields = {
                "callsign": callsign,
                "origin_country": country,
                "latitude": position[0],
                "longitude": position[1],
                "on_ground": None if rng.random() < 0.05 else on_ground,
                "velocity": rng.choice((None, 0.0, 61.11, 230.55)),
                "true_track": rng.choice((None, 0.0, 90.0, 359.9)),
                "vertical_rate": rng.choice((None, -5.0, 0.0, 9.5)),
            }
            yield address, (
                None if index == 7 else event_time
            ), event_time + -event_time % 300, fields


def _generate_silver_history(rng: random.Random) -> Iterator[dict]:
    for address, event_time, poll_time, fields in _generate_contacts(rng, 0, 70):
        altitude_ft = (
            math.nan
            if fields["origin_country"] == "" and rng.random() < 0.1
            else rng.choice(ALTITUDES_FT)
        )
        velocity_kmh = fields["velocity"] and round(fields["velocity"] * 3.6, 1)
        yield make_silver_row(
            address,
            event_time,
            poll_time,
            altitude_ft=altitude_ft,
            velocity_kmh=velocity_kmh,
            **fields,
        )
    yield make_silver_row("c00001", None, origin_country="Lonely")


def _generate_bronze_rows(rng: random.Random, start: int) -> Iterator[dict]:
    for address, event_time, poll_time, fields in _generate_contacts(rng, start, 25):
        fields["callsign"] = rng.choice(
            (fields["callsign"], f" {fields['callsign'] or ''}   ")
        )
        for _ in range(rng.choice((1, 1, 1, 2, 3))):
            poll_time += rng.choice((0, 0, 300))
            row = make_bronze_row(address, event_time, poll_time, **fields) | {
                "baro_altitude": rng.choice(
                    (None, -30.0, -0.1, 3047.7, 3047.9, 3047.9, 6096.0, 9144.0)
                ),
                "geo_altitude": rng.choice((None, -0.0, 0.0, 3100.0)),
                "sensors": rng.choice(
                    (None, [], [1], [1, 1], [2, 1], [None], [None, 3])
                ),
                "squawk": rng.choice((None, "0123", "7500", "7700", "7700")),
                "ingested_at": timestamp_at(
                    poll_time + rng.choice((5, 5, 600.9, 601, 40_000))
                ),
            }
            if rng.random() < 0.08:
                row["latitude"], row["longitude"] = rng.choice(INVALID_POSITIONS)
            if rng.random() < 0.03:
                row["icao24"] = None
            yield from [row] * rng.choice((1, 1, 1, 2))


def _generate_responses(rng: random.Random) -> Iterator[dict]:
    """Yield API responses, some with deliberately malformed payloads or state vectors."""
    states_by_poll = defaultdict(list)
    for row in _generate_bronze_rows(rng, 9 * SECONDS_PER_DAY + 64_800):
        elements = [None if value != value else value for value in state(row)]
        malformed_states = (
            None,
            elements[:16],
            [*elements, 3],
            [*elements[:4], "12", *elements[5:]],
            [7, *elements[1:]],
        )
        states_by_poll[row["snapshot_time"] - BASE_EPOCH_SECONDS].append(
            rng.choice(malformed_states) if rng.random() < 0.05 else elements
        )
    for index, (poll_time, states) in enumerate(states_by_poll.items()):
        payload = make_payload(poll_time, states)
        malformed_payloads = (
            None,
            "",
            payload[:-2],
            "[]",
            '{"time": 5}',
            '{"time": 5, "states": 0}',
            json.dumps({"states": []}),
        )
        if rng.random() < 0.15:
            payload = rng.choice(malformed_payloads)
        status = rng.choice((*[200] * 12, 429, None))
        box_id = rng.choice((1, 2, 99, None))
        yield make_response(
            2 * index, payload, poll_time + 0.000001, http_status=status, box_id=box_id
        )
        if rng.random() < 0.1:
            yield make_response(
                2 * index + 1,
                payload,
                poll_time + rng.choice((0.000001, SECONDS_PER_DAY)),
            )
