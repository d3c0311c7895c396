"""Table definitions and partitioning for the Bronze, Silver and Gold layers."""

import uuid
from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtraffic import schemas
from airtraffic.functions.clock import SECONDS_PER_HOUR, period_index, utc_date
from airtraffic.sources.tables import Namespace, Partition, Table, TableSpec


def daily_partition(name: str, time_column: str) -> Partition:
    """Partition by UTC date. Timestamps that are null or outside the years 1 to 9999 go to the null partition."""

    def build_date_expr() -> Column:
        return F.when(
            F.year(utc_date(time_column)).between(MINYEAR, MAXYEAR),
            utc_date(time_column),
        )

    return Partition(name, "date", build_date_expr)


def hourly_partition(name: str, time_column: str) -> Partition:
    """Partition by hours since the Unix epoch."""
    return Partition(
        name, "bigint", lambda: period_index(time_column, SECONDS_PER_HOUR)
    )


# Each load has its own partitions, so retrying an interrupted load overwrites its rows instead of duplicating them.
# Rows without a load ID, from an import or from compaction, are assigned a new one.
LOAD_PARTITION = Partition("load_id", "string", lambda: F.lit(uuid.uuid4().hex))

BRONZE = TableSpec(
    "bronze_flights",
    schemas.BRONZE,
    (daily_partition("snapshot_date", "snapshot_time"), LOAD_PARTITION),
)

INGEST_QUARANTINE = TableSpec(
    "ingest_quarantine",
    {
        "response_id": "bigint",
        "state_index": "int",
        "reason": "string",
        "bad_position": "int",
        "raw_text": "string",
        "fetched_at": "timestamp",
    },
)

# Silver has one layout per write strategy. A full rebuild writes directly from its only shuffle. A merge needs a
# contact to stay in the same partition whichever duplicate is kept. Backfills and the map work by snapshot date.
SILVER = TableSpec("silver_flights", schemas.SILVER)
SILVER_BY_EVENT_DATE = TableSpec(
    "silver_by_event_date",
    schemas.SILVER,
    (daily_partition("event_date", "event_time"),),
)
SILVER_BY_SNAPSHOT_DATE = TableSpec(
    "silver_by_snapshot_date",
    schemas.SILVER,
    (daily_partition("snapshot_date", "snapshot_ts"),),
)

# Merge-on-read updates that override rows in `SILVER_BY_EVENT_DATE` until compaction applies them.
SILVER_CORRECTIONS = TableSpec(
    "silver_corrections", schemas.SILVER, SILVER_BY_EVENT_DATE.partitions
)

SILVER_QUARANTINE = TableSpec(
    "silver_quarantine", {**schemas.BRONZE, "reason": "string"}
)

GOLD_COUNTRY_TRAFFIC = TableSpec(
    "gold_country_traffic",
    {
        "origin_country": "string",
        "flights": "bigint",
        "avg_altitude_ft": "double",
        "avg_velocity_kmh": "double",
    },
)
GOLD_ALTITUDE_BANDS = TableSpec(
    "gold_altitude_bands",
    {"altitude_band": "string", "band_order": "int", "flights": "bigint"},
)
GOLD_TRAFFIC_BY_SNAPSHOT = TableSpec(
    "gold_traffic_by_snapshot",
    {
        "snapshot_ts": "timestamp",
        "aircraft_total": "bigint",
        "airborne": "bigint",
        "grounded": "bigint",
    },
)


def get_active_silver_table(namespace: Namespace) -> Table:
    """Return the Silver table that all jobs read and write: the full-rebuild table until rows are merged or streamed in."""
    incremental_table = namespace.table(SILVER_BY_EVENT_DATE)
    rebuild_table = namespace.table(SILVER)
    return (
        incremental_table
        if incremental_table.version()
        and (incremental_table.stored_partitions() or not rebuild_table.exists())
        else rebuild_table
    )
