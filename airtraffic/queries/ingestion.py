"""Queries that ingest API responses into Bronze: individual steps and the end-to-end load."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtraffic import schemas
from airtraffic.operators import decode
from airtraffic.plans.bronze import (
    load_responses,
    load_responses_strict,
    log_profile,
    quarantine_responses,
)
from airtraffic.plans.layers import BRONZE, INGEST_QUARANTINE
from airtraffic.queries.workspace import create_empty_workspace, get_landing_path
from airtraffic.sources import dataset
from airtraffic.sources.landing import land_responses, read_responses
from airtraffic.sources.scratch import new_scratch_path
from airtraffic.streaming.replay import split_at_cutoffs

SECOND_LOAD_FROM = datetime(2024, 3, 12, tzinfo=UTC)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and parse JSON responses, returning each one's snapshot time and state count, or its rejection reason."""
    landing_path = new_scratch_path(spark, "landing")
    land_responses(dataset.responses(spark, data_dir), landing_path)
    parsed = decode.parse_responses(read_responses(spark, landing_path))
    return parsed.select(
        "response_id", "fetched_at", "snapshot_time", "state_count", "reason"
    )


_ENVELOPES_SQL = """
    SELECT response_id, fetched_at, box_id, http_status, payload, reason,
           CASE WHEN reason IS NULL THEN (body ->> '$.time')::BIGINT END AS snapshot_time,
           CASE WHEN reason IS NULL THEN json_extract(body, '$.states[*]') END AS states
    FROM (
        SELECT *, CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
            WHEN json_type(body, '$.states') NOT IN ('ARRAY', 'NULL') THEN 'bad_payload'
            WHEN coalesce(json_type(body, '$.time'), 'NULL') NOT IN ('BIGINT', 'UBIGINT') THEN 'no_time'
        END AS reason
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM api_responses)
    )
"""
READ_SNAPSHOTS_SQL = f"""
    SELECT response_id, fetched_at, snapshot_time, len(states) AS state_count, reason FROM ({_ENVELOPES_SQL})
"""


def snapshot_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the aircraft states in each valid response before ingestion."""
    return decode.count_states_per_response(dataset.responses(spark, data_dir))


SNAPSHOT_SIZES_SQL = f"SELECT response_id, snapshot_time, state_count FROM ({READ_SNAPSHOTS_SQL}) WHERE reason IS NULL"


def explode_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid responses into one row per state, with an element count to detect fields added to the feed."""
    states = decode.explode_states(dataset.responses(spark, data_dir))
    return states.select(
        "response_id",
        "state_index",
        "snapshot_time",
        F.array_size("elements").alias("elements"),
    )


_STATES_SQL = f"""
    SELECT response_id, fetched_at, snapshot_time,
           (generate_subscripts(states, 1) - 1)::INT AS state_index, unnest(states) AS state
    FROM ({_ENVELOPES_SQL})
"""
EXPLODE_STATES_SQL = f"""
    SELECT response_id, state_index, snapshot_time,
           CASE WHEN json_type(state) = 'ARRAY' THEN json_array_length(state)::INT END AS elements
    FROM ({_STATES_SQL})
"""


def decode_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode well-formed states into typed columns, keeping the source response ID and state index."""
    return decode.filter_well_formed_states(
        decode.decode_and_validate(dataset.responses(spark, data_dir))
    )


_FITS_SQL = {
    "string": "json_type(state, '$[{0}]') IN ('NULL', 'VARCHAR')",
    "bigint": "json_type(state, '$[{0}]') IN ('NULL', 'BIGINT', 'UBIGINT')",
    "double": "json_type(state, '$[{0}]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')",
    "boolean": "json_type(state, '$[{0}]') IN ('NULL', 'BOOLEAN')",
    "array<bigint>": """json_type(state, '$[{0}]') IN ('NULL', 'ARRAY')
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(state, '$[{0}][*]'))""",
}
_MISFIT_CASES = " ".join(
    f"WHEN NOT ({_FITS_SQL[data_type].format(position)}) THEN {position}"
    for position, data_type in enumerate(schemas.STATE.values())
)
_JUDGED_STATES_SQL = f"""
    SELECT *, coalesce(json_array_length(state), 0) < 17 AS is_short, CASE {_MISFIT_CASES} END AS misfit
    FROM ({_STATES_SQL})
"""
_TYPED_ELEMENTS = ", ".join(
    f"TRY_CAST(state ->> '$[{position}]' AS {data_type.replace('array<bigint>', 'bigint[]')}) AS {name}"
    for position, (name, data_type) in enumerate(schemas.STATE.items())
)
DECODE_STATES_SQL = f"""
    SELECT response_id, state_index, {_TYPED_ELEMENTS}, snapshot_time, fetched_at
    FROM ({_JUDGED_STATES_SQL}) WHERE NOT is_short AND misfit IS NULL
"""


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses, append them to a new Bronze table in two batches and return the table."""
    namespace = create_empty_workspace(spark)
    for batch_id, responses in enumerate(
        split_at_cutoffs(
            dataset.responses(spark, data_dir), "fetched_at", [SECOND_LOAD_FROM]
        )
    ):
        landing_path = f"{get_landing_path(namespace)}/{batch_id}"
        land_responses(responses, landing_path)
        load_responses(namespace, read_responses(spark, landing_path))
    log_profile(namespace)
    return namespace.table(BRONZE).read()


BRONZE_INGEST_SQL = f"""
    SELECT * EXCLUDE (response_id, state_index, fetched_at), fetched_at AS ingested_at FROM ({DECODE_STATES_SQL})
"""


def bronze_ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only fully valid responses into a new Bronze table and return the load status of every response."""
    return load_responses_strict(
        create_empty_workspace(spark), dataset.responses(spark, data_dir)
    )


BRONZE_INGEST_STRICT_SQL = f"""
    WITH spoiled AS (SELECT response_id FROM ({_JUDGED_STATES_SQL}) WHERE is_short OR misfit IS NOT NULL)
    SELECT response_id, loaded, CASE WHEN loaded THEN snapshot_time END AS snapshot_time,
           CASE WHEN loaded THEN state_count ELSE 0 END AS rows_appended
    FROM (SELECT *, reason IS NULL AND response_id NOT IN (FROM spoiled) AS loaded FROM ({READ_SNAPSHOTS_SQL}))
"""


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses and states, and return the source location and rejection reason of each."""
    namespace = create_empty_workspace(spark)
    quarantine_responses(namespace, dataset.responses(spark, data_dir))
    return (
        namespace.table(INGEST_QUARANTINE)
        .read()
        .select("response_id", "state_index", "reason", "bad_position")
    )


INGEST_QUARANTINE_SQL = f"""
    WITH judged AS ({_JUDGED_STATES_SQL})
    SELECT response_id, NULL::INT AS state_index, reason, NULL::INT AS bad_position
    FROM ({READ_SNAPSHOTS_SQL}) WHERE reason IS NOT NULL
    UNION ALL SELECT response_id, state_index, 'short_state', NULL FROM judged WHERE is_short
    UNION ALL SELECT response_id, state_index, 'bad_type', misfit FROM judged WHERE NOT is_short AND misfit IS NOT NULL
"""
