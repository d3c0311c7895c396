"""Decode API response payloads into typed Bronze rows.

A payload is `{"time": epoch, "states": [[...], ...]}`, where each state is an array of mixed JSON types. Spark reads
these elements as strings, which makes the string "12" indistinguishable from the number 12, so every JSON string is
prefixed with a marker before parsing. An element then matches its column's type if and only if the cast succeeds.

These functions never raise on malformed input. Records that cannot be loaded get a rejection `reason` instead:

* `http_error`: the status is not 200.
* `bad_payload`: the payload is not exactly one JSON object, or its `states` is not an array.
* `no_time`: `time` is missing or not an integer.
* `short_state`: a state is not an array of at least 17 elements.
* `bad_type`: the state's element at `bad_position` does not match its column's type.
* `bad_state`: in `strict` mode, a state has one of the previous two errors, so the whole response is rejected.
"""

from datetime import datetime
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic import schemas
from airtraffic.operators.relational import with_columns_evaluated_once

_STRING_MARKER = "_"
# Matches the rest of a JSON string after its opening quote.
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'

# Spark's parser stops after the first JSON value, so the payload is wrapped in an array with a sentinel, which is the
# second item only if there is no trailing content. The sentinel's key has no marker, so no payload can spoof it.
_JSON_WRAPPER = ('{"items": [', ', {"is_end": true}]}')
_JSON_WRAPPER_SCHEMA = "items array<struct<_time: string, _states: array<string>, is_end: boolean>>, damage string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# SQL templates that cast an element of the marked JSON to each column type, giving null on a type mismatch.
_CAST_TEMPLATES = {
    "string": f"IF(startswith({{0}}, '{_STRING_MARKER}'), substring({{0}}, 2), NULL)",
    "bigint": "try_cast({0} AS bigint)",
    "double": "try_cast({0} AS double)",
    "boolean": "CASE {0} WHEN 'true' THEN true WHEN 'false' THEN false END",
    "array<bigint>": "from_json({0}, 'array<bigint>')",
}
# SQL expressions over a state's `elements`: each column's raw element, its typed value, and a length check.
_ELEMENT_EXPRS = {
    name: f"get(elements, {position})" for position, name in enumerate(schemas.STATE)
}
_FIELD_EXPRS = {
    name: _CAST_TEMPLATES[dtype].format(_ELEMENT_EXPRS[name])
    for name, dtype in schemas.STATE.items()
}
_TOO_FEW_ELEMENTS_EXPR = f"coalesce(array_size(elements), 0) < {len(_ELEMENT_EXPRS)}"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add `reason` and, for accepted responses only, `snapshot_time`, `state_count` and the undecoded `states`."""
    prefix, suffix = map(F.lit, _JSON_WRAPPER)
    wrapper = F.from_json(
        F.concat(prefix, _add_string_markers("payload"), suffix),
        _JSON_WRAPPER_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    payload = F.get("wrapper.items", 0)
    sentinel = F.get("wrapper.items", 1)
    time = payload["_time"].try_cast("bigint")
    states = payload["_states"]
    reason = (
        F.when(~F.col("http_status").eqNullSafe(HTTPStatus.OK.value), "http_error")
        .when(
            F.isnotnull("wrapper.damage")
            | payload.isNull()
            | sentinel["is_end"].isNull(),
            "bad_payload",
        )
        .when(time.isNull(), "no_time")
    )
    state_count = F.zeroifnull(F.array_size(states)).cast("bigint")
    parsed_cols = {"snapshot_time": time, "state_count": state_count, "states": states}
    return (
        with_columns_evaluated_once(
            responses.withColumn("wrapper", wrapper), {"reason": reason}
        )
        .withColumns(
            {
                name: F.when(F.isnull("reason"), value)
                for name, value in parsed_cols.items()
            }
        )
        .drop("wrapper")
    )


def count_states_per_response(responses: DataFrame) -> DataFrame:
    """Count the states in each accepted response, including malformed states."""
    return (
        parse_responses(responses)
        .filter(F.isnull("reason"))
        .select("response_id", "snapshot_time", "state_count")
    )


def explode_states(responses: DataFrame) -> DataFrame:
    """Explode accepted responses to one row per state, with untyped `elements` (null if the state is not an array)."""
    return _explode_states_outer(responses).filter(F.isnotnull("state_index"))


def decode_and_validate(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row of typed fields per state, plus a row with a null `state_index` per response that yields none.

    Rejected states and responses have a `reason` and their JSON in `raw_text`. Elements after the 17th are ignored.
    """
    fields = (f"{value} AS {name}" for name, value in _FIELD_EXPRS.items())
    type_mismatch_cases = " ".join(
        f"WHEN {name} IS NULL AND {element} IS NOT NULL THEN {position}"
        for position, (name, element) in enumerate(_ELEMENT_EXPRS.items())
    )
    states = with_columns_evaluated_once(
        _explode_states_outer(responses, strict).selectExpr("*", *fields),
        {
            "is_short": F.expr(_TOO_FEW_ELEMENTS_EXPR),
            "bad_position": F.expr(
                f"CASE WHEN {_TOO_FEW_ELEMENTS_EXPR} THEN NULL {type_mismatch_cases} END"
            ),
        },
    )
    reason = (
        F.when(F.isnull("state_index"), F.col("reason"))
        .when(F.col("is_short"), "short_state")
        .when(F.isnotnull("bad_position"), "bad_type")
    )
    raw_text = F.when(
        reason.isNotNull(),
        F.when(F.isnull("state_index"), F.col("body")).otherwise(
            _strip_string_markers("state")
        ),
    )
    return states.withColumns({"reason": reason, "raw_text": raw_text}).drop(
        "body", "state", "elements", "is_short"
    )


def filter_well_formed_states(decoded: DataFrame) -> DataFrame:
    """Keep the decoded states that passed validation, with their source `response_id` and `state_index`."""
    states = decoded.filter(F.isnotnull("state_index") & F.isnull("reason"))
    return states.select(
        "response_id", "state_index", *schemas.STATE, "snapshot_time", "fetched_at"
    )


def add_ingestion_timestamp(
    states: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Return Bronze rows with `ingested_at` set for the whole batch, defaulting to each response's `fetched_at`."""
    ingestion_time = F.col("fetched_at") if ingested_at is None else F.lit(ingested_at)
    return states.withColumn("ingested_at", ingestion_time).select(*schemas.BRONZE)


def to_bronze(responses: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Return one Bronze row per well-formed state of each accepted response."""
    return add_ingestion_timestamp(
        filter_well_formed_states(decode_and_validate(responses)), ingested_at
    )


def get_rejected_records(responses: DataFrame) -> DataFrame:
    """Return one row per response or state that `to_bronze` rejects."""
    rejected = decode_and_validate(responses).filter(F.isnotnull("reason"))
    return rejected.select(
        "response_id", "state_index", "reason", "bad_position", "raw_text", "fetched_at"
    )


def get_strict_load_outcomes(responses: DataFrame) -> DataFrame:
    """Return whether a strict (all-or-nothing) load accepts each response, and how many rows it would append."""
    loaded = F.isnull("reason").alias("loaded")
    rows_appended = F.zeroifnull("state_count").alias("rows_appended")
    return _parse_responses_strict(responses).select(
        "response_id", loaded, "snapshot_time", rows_appended
    )


def _parse_responses_strict(responses: DataFrame) -> DataFrame:
    """Run `parse_responses` and also reject responses with a malformed state, without exploding the states."""
    types_match_expr = " AND ".join(
        f"({_ELEMENT_EXPRS[name]} IS NULL OR {value} IS NOT NULL)"
        for name, value in _FIELD_EXPRS.items()
    )
    state_arrays_expr = "transform(states, state -> from_json(state, 'array<string>'))"
    has_malformed_state = F.expr(
        f"NOT forall({state_arrays_expr}, elements -> NOT {_TOO_FEW_ELEMENTS_EXPR} AND {types_match_expr})"
    ).eqNullSafe(True)
    parsed_cols = {
        name: F.when(~F.col("spoiled"), F.col(name))
        for name in ("snapshot_time", "state_count", "states")
    }
    return (
        with_columns_evaluated_once(
            parse_responses(responses), {"spoiled": has_malformed_state}
        )
        .withColumns(
            {
                "reason": F.coalesce("reason", F.when(F.col("spoiled"), "bad_state")),
                **parsed_cols,
            }
        )
        .drop("spoiled")
    )


def _explode_states_outer(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Explode to one row per state, or a single row for a response with none. Only rejected responses keep `body`."""
    exploded = (
        (_parse_responses_strict if strict else parse_responses)(responses)
        .withColumn("body", F.when(F.isnotnull("reason"), F.col("payload")))
        .select(
            "response_id",
            "fetched_at",
            "snapshot_time",
            "reason",
            "body",
            F.posexplode_outer("states").alias("state_index", "state"),
        )
    )
    return exploded.withColumn("elements", F.from_json("state", "array<string>"))


def _add_string_markers(json_col: str) -> Column:
    return F.regexp_replace(
        json_col, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_MARKER}$1'
    )


def _strip_string_markers(value_col: str) -> Column:
    """Return the JSON text, without markers, of a value that was parsed as a string from marked JSON."""
    return F.coalesce(
        F.to_json(F.expr(_CAST_TEMPLATES["string"].format(value_col)).cast("variant")),
        F.regexp_replace(value_col, f'"{_STRING_MARKER}{_STRING_TAIL_PATTERN}', '"$1'),
        F.lit("null"),
    )
