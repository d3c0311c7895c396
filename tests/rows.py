"""Factories for small test inputs. All ICAO addresses, callsigns and countries are synthetic.

Times are offsets in seconds from `BASE_EPOCH_SECONDS` (midnight UTC), so negative offsets fall on the previous day.
"""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airtraffic import schemas
from airtraffic.sources import dataset

BASE_EPOCH_SECONDS = int(datetime(2024, 3, 2, tzinfo=UTC).timestamp())

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}


def timestamp_at(offset_seconds: float | None) -> datetime | None:
    return (
        None
        if offset_seconds is None
        else datetime.fromtimestamp(BASE_EPOCH_SECONDS + offset_seconds, UTC)
    )


def make_bronze_row(
    icao24: str | None, event_offset: int | None, polled: int | None = None, **values
) -> dict:
    """Build an airborne Bronze row. `polled` sets the snapshot and ingestion times and defaults to the event time."""
    polled = (event_offset or 0) if polled is None else polled
    return dict.fromkeys(schemas.BRONZE) | {
        "icao24": icao24,
        "origin_country": "Northland",
        "last_contact": (
            None if event_offset is None else BASE_EPOCH_SECONDS + event_offset
        ),
        "longitude": -100.0,
        "latitude": 40.0,
        "baro_altitude": 3048.0,
        "on_ground": False,
        "velocity": 200.0,
        "snapshot_time": BASE_EPOCH_SECONDS + polled,
        "ingested_at": timestamp_at(polled),
        **values,
    }


def make_silver_row(
    icao24: str, event_offset: int | None, polled: int | None = None, **values
) -> dict:
    """Build the Silver row corresponding to `make_bronze_row` with the same ICAO address and times."""
    polled = (event_offset or 0) if polled is None else polled
    return dict.fromkeys(schemas.SILVER) | {
        "icao24": icao24,
        "origin_country": "Northland",
        "latitude": 40.0,
        "longitude": -100.0,
        "baro_altitude": 3048.0,
        "altitude_ft": 10_000.0,
        "velocity": 200.0,
        "velocity_kmh": 720.0,
        "on_ground": False,
        "event_time": timestamp_at(event_offset),
        "snapshot_ts": timestamp_at(polled),
        "ingested_at": timestamp_at(polled),
        **values,
    }


def state(row: dict) -> list:
    """Convert a Bronze row to a state vector in the API's field order."""
    return [row[name] for name in schemas.STATE]


def make_payload(polled: int, states: Iterable) -> str:
    return json.dumps({"time": BASE_EPOCH_SECONDS + polled, "states": list(states)})


def make_response(
    response_id: int, payload: str | None, fetched: float = 0, **values
) -> dict:
    return {
        "response_id": response_id,
        "fetched_at": timestamp_at(fetched),
        "box_id": 1,
        "http_status": 200,
        "payload": payload,
        **values,
    }


def make_poll_response(response_id: int, polled: int, rows: Iterable[dict]) -> dict:
    """Build an API response whose payload contains the given Bronze rows."""
    return make_response(
        response_id, make_payload(polled, map(state, rows)), fetched=polled
    )


def make_box(box_id: int, kind: str | None, *bounds: float | None) -> dict:
    return dict(zip(schemas.BOX, (box_id, f"box {box_id}", kind, *bounds), strict=True))


def create_df(
    spark: SparkSession, schema: schemas.Columns, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(_create_arrow_table(schema, rows))


def create_bronze_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return create_df(spark, schemas.BRONZE, rows)


def silver(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return create_df(spark, schemas.SILVER, rows)


def create_responses_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return create_df(spark, schemas.RESPONSE, rows)


def create_boxes_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return create_df(spark, schemas.BOX, rows)


def write_data_dir(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the dataset tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in dataset.TABLE_SCHEMAS.items():
        pq.write_table(
            _create_arrow_table(schema, tables.get(name, [])),
            dataset.path(str(data_dir), name),
        )
    return str(data_dir)


def _create_arrow_table(schema: schemas.Columns, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[data_type] for name, data_type in schema.items()}),
    )
