"""Queries that replay historical data through the streaming jobs in three batches, restarting after each batch."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airtraffic.plans.layers import (
    BRONZE,
    GOLD_TRAFFIC_BY_SNAPSHOT,
    SILVER_BY_EVENT_DATE,
)
from airtraffic.queries.cleaning import IS_VALID, converted_sql, dedup_contacts_sql
from airtraffic.queries.dialect import (
    AIRCRAFT_WINDOW,
    IN_BOX_PREDICATE,
    period_start,
    seconds_between,
)
from airtraffic.queries.ingestion import BRONZE_INGEST_SQL
from airtraffic.queries.metrics import traffic_by_snapshot_sql
from airtraffic.queries.workspace import create_empty_workspace, get_landing_path
from airtraffic.schemas import SILVER_SOURCE_COLUMNS
from airtraffic.sources import dataset
from airtraffic.sources.landing import land_responses, stream_responses
from airtraffic.sources.tables import Namespace
from airtraffic.streaming import layers, monitors
from airtraffic.streaming.ingest import ingest_new_snapshots
from airtraffic.streaming.replay import replay, split_into_equal_intervals


def _replay_into_workspace(
    rows: DataFrame,
    columns: Sequence[str],
    job: Callable[[Namespace, DataFrame], StreamingQuery],
) -> Namespace:
    """Replay the given columns of `rows` through `job` in ingestion order and return the new workspace."""
    namespace = create_empty_workspace(rows.sparkSession)
    batches = [
        batch_df.select(*columns)
        for batch_df in split_into_equal_intervals(rows, "ingested_at")
    ]
    replay(batches, get_landing_path(namespace), partial(job, namespace))
    return namespace


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed responses to Bronze exactly once across restarts and return the table."""
    namespace = create_empty_workspace(spark)
    for batch_df in split_into_equal_intervals(
        dataset.responses(spark, data_dir), "fetched_at"
    ):
        land_responses(batch_df, get_landing_path(namespace))
        ingest_new_snapshots(namespace, get_landing_path(namespace)).awaitTermination()
    # A scheduled run with no new input is a no-op.
    ingest_new_snapshots(namespace, get_landing_path(namespace)).awaitTermination()
    return namespace.table(BRONZE).read()


STREAM_BRONZE_INGEST_SQL = BRONZE_INGEST_SQL


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, convert and deduplicate the Bronze stream and return the Silver table."""
    namespace = _replay_into_workspace(
        dataset.bronze(spark, data_dir), SILVER_SOURCE_COLUMNS, layers.clean_new_rows
    )
    return namespace.table(SILVER_BY_EVENT_DATE).read()


def stream_gold_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the Gold time series directly from the response stream and return the table."""
    namespace = create_empty_workspace(spark)
    for batch_df in split_into_equal_intervals(
        dataset.responses(spark, data_dir), "fetched_at"
    ):
        land_responses(batch_df, get_landing_path(namespace))
        layers.count_new_traffic(
            namespace, stream_responses(spark, get_landing_path(namespace))
        ).awaitTermination()
    return namespace.table(GOLD_TRAFFIC_BY_SNAPSHOT).read()


STREAM_GOLD_TRAFFIC_SQL = traffic_by_snapshot_sql(
    dedup_contacts_sql(converted_sql(BRONZE_INGEST_SQL))
)


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per country from the Silver stream over one-hour windows that slide every 15 minutes."""
    namespace = create_empty_workspace(spark)
    silver_table = namespace.table(SILVER_BY_EVENT_DATE)
    for batch_df in split_into_equal_intervals(
        dataset.silver(spark, data_dir), "ingested_at"
    ):
        silver_table.append(batch_df)
        monitors.roll_traffic_windows(
            namespace, silver_table.stream()
        ).awaitTermination()
    return namespace.table(monitors.TRAFFIC_WINDOWS).read()


STREAM_TRAFFIC_WINDOWS_SQL = f"""
    SELECT {period_start("(epoch(event_time) - back)", 900)} AS window_start, origin_country, count(*) AS reports,
           count(*) FILTER (NOT on_ground) AS airborne, count(*) FILTER (on_ground) AS grounded,
           avg(velocity_kmh) FILTER (NOT on_ground) AS avg_velocity_kmh
    FROM (SELECT *, unnest([0, 900, 1800, 2700]) AS back FROM silver_history WHERE event_time IS NOT NULL)
    GROUP BY ALL
"""


def stream_live_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each aircraft's latest position and last known callsign from the Bronze stream."""
    namespace = _replay_into_workspace(
        dataset.bronze(spark, data_dir),
        monitors.MAP_INPUT_COLUMNS,
        monitors.track_live_map,
    )
    return namespace.table(monitors.LIVE_MAP).read()


_NEWEST_FIRST = (
    "ORDER BY last_contact DESC, snapshot_time, ingested_at, latitude, longitude"
)
STREAM_LIVE_MAP_SQL = f"""
    SELECT icao24, to_timestamp(max(last_contact)) AS event_time,
           first(latitude {_NEWEST_FIRST}) AS latitude, first(longitude {_NEWEST_FIRST}) AS longitude,
           first(trimmed ORDER BY last_contact DESC, trimmed) FILTER (trimmed <> '') AS callsign,
           to_timestamp(min(last_contact)) AS first_seen
    FROM (SELECT *, trim(callsign, ' ') AS trimmed FROM bronze_flights WHERE {IS_VALID} AND last_contact IS NOT NULL)
    GROUP BY icao24
"""


def stream_signal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signal loss alerts for airborne aircraft, including when contact resumed."""
    namespace = _replay_into_workspace(
        dataset.silver(spark, data_dir),
        monitors.SIGNAL_INPUT_COLUMNS,
        monitors.track_signals,
    )
    return monitors.signal_alerts(namespace)


STREAM_SIGNAL_LOSS_SQL = f"""
    SELECT icao24, event_time AS lost_at, latitude, longitude, altitude_ft,
           lead(event_time) OVER ({AIRCRAFT_WINDOW}) AS heard_again_at
    FROM silver_history WHERE event_time IS NOT NULL
    QUALIFY NOT on_ground AND {seconds_between("lost_at", "coalesce(heard_again_at, max(event_time) OVER ())")} > 900
"""


def stream_sector_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct airborne aircraft per sector and 15-minute window from the Bronze stream."""
    job = partial(monitors.count_sector_load, boxes=dataset.read_boxes(spark, data_dir))
    return (
        _replay_into_workspace(
            dataset.bronze(spark, data_dir), monitors.SECTOR_INPUT_COLUMNS, job
        )
        .table(monitors.SECTOR_LOAD)
        .read()
    )


STREAM_SECTOR_LOAD_SQL = f"""
    SELECT box_id, {period_start("snapshot_time", 900)} AS window_start, count(DISTINCT icao24) AS aircraft
    FROM bronze_flights JOIN bounding_boxes ON box_kind = 'sector' AND {IN_BOX_PREDICATE}
    WHERE NOT on_ground AND {IS_VALID} GROUP BY ALL
"""
