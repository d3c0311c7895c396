"""Summary tables that make data available only in Bronze cheap to query."""

import logging

from airtraffic.operators.fleet import callsign_history
from airtraffic.operators.sketches import build_daily_aircraft_sketches
from airtraffic.plans.layers import BRONZE
from airtraffic.sources.tables import Namespace, TableSpec

log = logging.getLogger(__name__)

CALLSIGN_HISTORY = TableSpec(
    "callsign_history",
    {
        "icao24": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "callsign": "string",
        "contacts": "bigint",
        "is_current": "boolean",
    },
)
AIRCRAFT_SKETCHES = TableSpec(
    "aircraft_sketches",
    {
        "origin_country": "string",
        "snapshot_date": "date",
        "row_count": "bigint",
        "sketch": "binary",
    },
)


def rebuild_callsign_history(namespace: Namespace) -> None:
    """Rebuild the SCD Type 2 table of callsigns per ICAO address."""
    write_metrics = namespace.table(CALLSIGN_HISTORY).replace(
        callsign_history(namespace.table(BRONZE).read())
    )
    log.info("rebuilt %s: %s", CALLSIGN_HISTORY.name, write_metrics)


def rebuild_aircraft_sketches(namespace: Namespace) -> None:
    """Rebuild the table of distinct-count sketches of ICAO addresses, one per country and day."""
    write_metrics = namespace.table(AIRCRAFT_SKETCHES).replace(
        build_daily_aircraft_sketches(namespace.table(BRONZE).read())
    )
    log.info("rebuilt %s: %s", AIRCRAFT_SKETCHES.name, write_metrics)
