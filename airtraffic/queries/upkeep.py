"""Incremental updates and file layout maintenance that avoid full table rebuilds."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airtraffic.functions.clock import SECONDS_PER_HOUR, period_index
from airtraffic.plans import incremental, maintenance, running_gold
from airtraffic.plans.layers import (
    BRONZE,
    GOLD_COUNTRY_TRAFFIC,
    SILVER,
    SILVER_BY_EVENT_DATE,
    SILVER_BY_SNAPSHOT_DATE,
)
from airtraffic.plans.silver import reconcile_silver
from airtraffic.queries.cleaning import (
    PROJECT_SILVER_SQL,
    SILVER_CLEAN_SQL,
    dedup_contacts_sql,
)
from airtraffic.queries.dialect import utc_date
from airtraffic.queries.metrics import country_traffic_sql
from airtraffic.queries.workspace import create_bronze_workspace, create_empty_workspace
from airtraffic.sources import dataset
from airtraffic.sources.tables import Namespace, TableSpec
from airtraffic.streaming.replay import split_at_cutoffs

MERGE_TIMES = (datetime(2024, 3, 6, tzinfo=UTC), datetime(2024, 3, 9, tzinfo=UTC))


def _create_history_workspace(
    spark: SparkSession, data_dir: str, layout: TableSpec
) -> Namespace:
    namespace = create_empty_workspace(spark)
    namespace.table(layout).append(dataset.silver(spark, data_dir))
    return namespace


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Bronze loads, including late arrivals, into Silver in three batches and return the table."""
    namespace = _create_history_workspace(spark, data_dir, SILVER_BY_EVENT_DATE)
    for batch_df in split_at_cutoffs(
        dataset.bronze(spark, data_dir), "ingested_at", MERGE_TIMES
    ):
        incremental.merge_into_silver(namespace, batch_df)
    return incremental.read_silver(namespace)


SILVER_INCREMENTAL_MERGE_SQL = dedup_contacts_sql(
    f"FROM silver_history UNION ALL {PROJECT_SILVER_SQL}"
)


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Silver against Bronze and return the contacts that a rebuild would add, change or remove."""
    namespace = create_bronze_workspace(spark, data_dir)
    namespace.mount(SILVER, dataset.path(data_dir, "silver_history"))
    return reconcile_silver(namespace)


_DIFFERING = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM r.{name} THEN '{name}' END"
    for name in SILVER.columns
    if name not in ("icao24", "event_time", "ingested_at")
)
SILVER_RECONCILIATION_SQL = f"""
    SELECT coalesce(s.icao24, r.icao24) AS icao24, coalesce(s.event_time, r.event_time) AS event_time,
           CASE WHEN s.icao24 IS NULL THEN 'added' WHEN r.icao24 IS NULL THEN 'lost' ELSE 'changed' END AS finding,
           CASE WHEN finding = 'changed' THEN concat_ws(',', {_DIFFERING}) END AS changed_columns,
           s.snapshot_ts AS stored_snapshot_ts, r.snapshot_ts AS rebuilt_snapshot_ts
    FROM silver_history s FULL JOIN ({SILVER_CLEAN_SQL}) r
      ON s.icao24 = r.icao24 AND s.event_time IS NOT DISTINCT FROM r.event_time
    WHERE changed_columns IS DISTINCT FROM ''
"""


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the Gold country traffic table with the changes from three batches and return it."""
    namespace = _create_history_workspace(spark, data_dir, SILVER_BY_EVENT_DATE)
    tables = [running_gold.COUNTRY_TRAFFIC]
    running_gold.init_gold(namespace, tables)
    for batch_id, batch_df in enumerate(
        split_at_cutoffs(dataset.bronze(spark, data_dir), "ingested_at", MERGE_TIMES)
    ):
        running_gold.update_gold(namespace, batch_df, str(batch_id), tables)
    return namespace.table(GOLD_COUNTRY_TRAFFIC).read()


GOLD_INCREMENTAL_UPDATE_SQL = country_traffic_sql(SILVER_INCREMENTAL_MERGE_SQL)


def latest_positions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Bronze loads into the latest positions table and return one row per aircraft with its upsert outcome."""
    namespace = create_empty_workspace(spark)
    incremental.init_latest_positions(namespace, dataset.silver(spark, data_dir))
    incremental.upsert_latest_positions(namespace, dataset.bronze(spark, data_dir))
    columns = (
        "icao24",
        "callsign",
        "latitude",
        "longitude",
        "altitude_ft",
        "on_ground",
        "event_time",
        "outcome",
    )
    return namespace.table(incremental.LATEST_POSITIONS).read().select(*columns)


LATEST_POSITIONS_UPSERT_SQL = f"""
    SELECT icao24, callsign, latitude, longitude, altitude_ft, on_ground, event_time,
           CASE WHEN NOT is_new THEN 'kept'
                WHEN icao24 IN (SELECT icao24 FROM silver_history) THEN 'updated' ELSE 'inserted' END AS outcome
    FROM (SELECT *, false AS is_new FROM silver_history UNION ALL SELECT *, true FROM ({SILVER_CLEAN_SQL}))
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY event_time DESC NULLS LAST, is_new) = 1
"""


def silver_partition_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late Bronze rows into Silver's daily partitions and return each day's row counts before and after."""
    namespace = _create_history_workspace(spark, data_dir, SILVER_BY_SNAPSHOT_DATE)
    return incremental.backfill_silver(namespace, dataset.bronze(spark, data_dir))


SILVER_PARTITION_BACKFILL_SQL = f"""
    WITH added AS (
        SELECT snapshot_ts FROM ({SILVER_CLEAN_SQL}) late
        WHERE snapshot_ts <= (SELECT max(snapshot_ts) FROM silver_history) AND NOT EXISTS (
            FROM silver_history stored
            WHERE stored.icao24 = late.icao24 AND stored.event_time IS NOT DISTINCT FROM late.event_time
        )
    )
    SELECT {utc_date("snapshot_ts")} AS snapshot_date, count(*) FILTER (NOT is_new) AS rows_before,
           count(*) FILTER (is_new) AS rows_added, count(*) AS rows_after, bool_or(is_new) AS rewritten
    FROM (SELECT snapshot_ts, false AS is_new FROM silver_history UNION ALL SELECT snapshot_ts, true FROM added)
    GROUP BY ALL
"""


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    target_file_bytes: int = maintenance.TARGET_FILE_BYTES,
) -> DataFrame:
    """Write Bronze as hourly loads, compact it and return a daily summary of the resulting rows and files."""
    namespace = create_empty_workspace(spark)
    hourly_loads_df = dataset.bronze(spark, data_dir).withColumn(
        "load_id", period_index("ingested_at", SECONDS_PER_HOUR).cast("string")
    )
    namespace.table(BRONZE).append(hourly_loads_df)
    maintenance.compact_bronze(namespace, target_file_bytes)
    return maintenance.summarize_bronze_by_day(namespace)


# The file count is omitted because it cannot be derived from the rows.
BRONZE_DAYS_SQL = f"""
    SELECT {utc_date("to_timestamp(snapshot_time)")} AS snapshot_date, count(*) AS row_count,
           count(DISTINCT icao24) AS aircraft, count(DISTINCT ingested_at) AS loads
    FROM bronze_flights GROUP BY ALL
"""


def silver_spatial_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite Silver clustered by day and position and return each file's bounding box and time range."""
    namespace = create_empty_workspace(spark)
    maintenance.cluster_silver(namespace, dataset.silver(spark, data_dir))
    return maintenance.get_silver_file_extents(namespace)
