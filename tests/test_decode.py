"""Tests for payload decoding. All payloads are synthetic, and most are deliberately malformed."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from airtraffic import schemas
from airtraffic.operators import decode
from tests.compare import assert_same_rows, records, to_sorted_tuples
from tests.rows import (
    BASE_EPOCH_SECONDS,
    timestamp_at,
    make_payload,
    make_poll_response,
    make_bronze_row,
    make_response,
    create_responses_df,
    state,
)

VALID_STATE = state(
    make_bronze_row("a1", 0, callsign="NL101   ", sensors=[2, None, 1], squawk="0123")
)
VALID_PAYLOAD = make_payload(0, [VALID_STATE])

REJECTION_REASONS_BY_PAYLOAD = {
    VALID_PAYLOAD: None,
    '\n { "extra": {"time": "x"},\r\n "st\\u0061tes" : [ ] , "time" : 5 }\n': None,
    '{"time": 5}': None,
    '{"time": -5, "states": null}': None,
    '{"time": "soon", "time": 5}': None,
    None: "bad_payload",
    "": "bad_payload",
    "null": "bad_payload",
    "5": "bad_payload",
    "Too many requests\nTry later": "bad_payload",
    VALID_PAYLOAD[:-1]: "bad_payload",
    VALID_PAYLOAD[:40]: "bad_payload",
    f"[{VALID_PAYLOAD}]": "bad_payload",
    json.dumps(VALID_PAYLOAD): "bad_payload",
    VALID_PAYLOAD + " x": "bad_payload",
    VALID_PAYLOAD + VALID_PAYLOAD: "bad_payload",
    VALID_PAYLOAD + "," + VALID_PAYLOAD: "bad_payload",
    VALID_PAYLOAD + ', {"is_end": true}]}': "bad_payload",
    "{'time': 5}": "bad_payload",
    '{"time": 5, "states": [[NaN]]}': "bad_payload",
    '{"time": 5, "states": "[]"}': "bad_payload",
    '{"time": 5, "states": ""}': "bad_payload",
    '{"time": 5, "states": {}}': "bad_payload",
    '{"states": false}': "bad_payload",
    "{}": "no_time",
    '{"Time": 5, "_time": 5}': "no_time",
    '{"time": null, "states": []}': "no_time",
    '{"time": "5"}': "no_time",
    '{"time": 5.0}': "no_time",
    '{"time": true}': "no_time",
    '{"time": [5]}': "no_time",
    '{"time": 9223372036854775808}': "no_time",
}


def make_state_with(**values) -> list:
    return state(make_bronze_row("a1", 0) | values)


def test_payloads_are_accepted_or_rejected_with_expected_reason(spark):
    rows = [
        make_response(response_id, payload)
        for response_id, payload in enumerate(REJECTION_REASONS_BY_PAYLOAD)
    ]
    assert (
        dict(
            to_sorted_tuples(
                decode.parse_responses(create_responses_df(spark, rows)),
                "payload",
                "reason",
            )
        )
        == REJECTION_REASONS_BY_PAYLOAD
    )


def test_http_error_rejects_valid_payload(spark):
    responses_df = create_responses_df(
        spark,
        [
            make_response(1, VALID_PAYLOAD, http_status=503),
            make_response(2, VALID_PAYLOAD, http_status=None),
        ],
    )
    assert decode.to_bronze(responses_df).count() == 0
    assert (
        to_sorted_tuples(
            decode.get_rejected_records(responses_df), "reason", "raw_text"
        )
        == [("http_error", VALID_PAYLOAD)] * 2
    )


def test_rejects_malformed_states_and_loads_valid_states_from_same_payload(spark):
    malformed_cases = [
        (None, "short_state", None),
        (VALID_STATE[:16], "short_state", None),
        ({"icao24": "a1"}, "short_state", None),
        (json.dumps(VALID_STATE), "short_state", None),
        (make_state_with(icao24=123456), "bad_type", 0),
        (make_state_with(last_contact="12", velocity="fast"), "bad_type", 4),
        (make_state_with(last_contact=12.0), "bad_type", 4),
        (make_state_with(last_contact=2**63), "bad_type", 4),
        (make_state_with(latitude="40.5"), "bad_type", 6),
        (make_state_with(baro_altitude=[1.0]), "bad_type", 7),
        (make_state_with(on_ground=1), "bad_type", 8),
        (make_state_with(on_ground="true"), "bad_type", 8),
        (make_state_with(velocity=True), "bad_type", 9),
        (make_state_with(sensors="[1]"), "bad_type", 12),
        (make_state_with(sensors=1), "bad_type", 12),
        (make_state_with(sensors=[1, "2"]), "bad_type", 12),
        (make_state_with(sensors=[1, 2.5]), "bad_type", 12),
        (make_state_with(squawk=7700), "bad_type", 14),
    ]
    responses_df = create_responses_df(
        spark,
        [
            make_response(
                1,
                make_payload(
                    0,
                    [VALID_STATE, *(case[0] for case in malformed_cases), VALID_STATE],
                ),
            )
        ],
    )
    rejected_rows = sorted(
        records(decode.get_rejected_records(responses_df)),
        key=lambda row: row["state_index"],
    )
    assert [
        (json.loads(row["raw_text"]), row["reason"], row["bad_position"])
        for row in rejected_rows
    ] == malformed_cases
    assert decode.to_bronze(responses_df).count() == 2


def test_to_bronze_preserves_raw_values(spark):
    rows = [
        make_bronze_row(
            "",
            0,
            callsign=' a\t"b\\\u00a0 ',
            origin_country="Île d'Est, ✈ 🛩",
            squawk="_null",
            sensors=[],
        ),
        make_bronze_row(
            None,
            None,
            latitude=95.5,
            longitude=1e-7,
            time_position=2**63 - 1,
            sensors=[3, None, 3, -1],
            spi=True,
        ),
    ]
    assert (
        records(
            decode.to_bronze(
                create_responses_df(spark, [make_poll_response(1, 0, rows)])
            )
        )
        == rows
    )


def test_accepts_integers_as_doubles_and_ignores_extra_elements(spark):
    responses_df = create_responses_df(
        spark,
        [
            make_response(
                1,
                make_payload(0, [[*make_state_with(velocity=0), {"new": "field"}]]),
                fetched=0.000001,
            )
        ],
    )
    assert to_sorted_tuples(
        decode.to_bronze(responses_df), "velocity", "ingested_at"
    ) == [(0.0, timestamp_at(0.000001))]


def test_strict_mode_rejects_entire_response_with_malformed_state(spark):
    payloads = [
        make_payload(0, [VALID_STATE, VALID_STATE]),
        make_payload(0, [VALID_STATE, None]),
        make_payload(0, []),
        "{}",
    ]
    responses_df = create_responses_df(
        spark,
        [
            make_response(response_id, payload)
            for response_id, payload in enumerate(payloads)
        ],
    )
    expected = [
        (0, True, BASE_EPOCH_SECONDS, 2),
        (1, False, None, 0),
        (2, True, BASE_EPOCH_SECONDS, 0),
        (3, False, None, 0),
    ]
    assert_same_rows(decode.get_strict_load_outcomes(responses_df), expected)


def matches_type(value, data_type: str) -> bool:
    if value is None:
        return True
    if data_type == "array<bigint>":
        return isinstance(value, list) and all(
            matches_type(element, "bigint") for element in value
        )
    if data_type == "bigint":
        return type(value) is int and -(2**63) <= value < 2**63
    return (
        type(value)
        in {"string": [str], "double": [int, float], "boolean": [bool]}[data_type]
    )


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=6),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=2),
    max_leaves=4,
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_VALUES, min_size=20, max_size=30))
def test_validates_arbitrary_json_values_against_each_field_type(spark, values):
    cases = [
        (value, field_index, field_name)
        for value in values
        for field_index, field_name in enumerate(schemas.STATE)
    ]
    payload = make_payload(
        0, (make_state_with(**{field_name: value}) for value, _, field_name in cases)
    )
    validated_df = decode.decode_and_validate(
        create_responses_df(spark, [make_response(1, payload)])
    )
    for row in records(validated_df):
        value, field_index, field_name = cases[row["state_index"]]
        data_type = schemas.STATE[field_name]
        assert row["bad_position"] == (
            None if matches_type(value, data_type) else field_index
        )
        if value is not None and matches_type(value, data_type):
            assert row[field_name] == (float(value) if data_type == "double" else value)
