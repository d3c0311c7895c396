"""Streaming traffic monitors: sliding-window counts, the live map, sector load and signal loss alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtraffic.functions.callsigns import normalize_callsign
from airtraffic.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_QUARTER_HOUR,
    from_epoch,
    period_index,
    period_start,
    seconds_between,
)
from airtraffic.functions.columns import descending_sort_key
from airtraffic.operators.boxes import BoxIndex
from airtraffic.operators.clean import filter_airborne, valid_rows
from airtraffic.operators.relational import broadcast_if_small, null_safe_join
from airtraffic.operators.timeline import AIRCRAFT_KEYS, sessionize
from airtraffic.plans.incremental import read_merged_silver
from airtraffic.plans.layers import SILVER_BY_EVENT_DATE, hourly_partition
from airtraffic.plans.merging import (
    append_new_rows,
    merge_partitions,
    stage_batch,
    upsert,
)
from airtraffic.sources.scratch import materialize_with_metrics
from airtraffic.sources.tables import Namespace, Partition, TableSpec
from airtraffic.streaming.runner import start_stream

QUARTERS_PER_WINDOW = SECONDS_PER_HOUR // SECONDS_PER_QUARTER_HOUR
SIGNAL_LOSS_SECONDS = 900
MAP_SHARDS = 8

# Input columns required by each monitor.
MAP_INPUT_COLUMNS = (
    "icao24",
    "last_contact",
    "latitude",
    "longitude",
    "callsign",
    "snapshot_time",
    "ingested_at",
)
SECTOR_INPUT_COLUMNS = ("icao24", "latitude", "longitude", "on_ground", "snapshot_time")
SIGNAL_INPUT_COLUMNS = (
    "icao24",
    "event_time",
    "latitude",
    "longitude",
    "altitude_ft",
    "on_ground",
)

WINDOW_HOUR_PARTITIONS = (hourly_partition("window_hour", "window_start"),)

TRAFFIC_WINDOWS = TableSpec(
    "traffic_windows",
    {
        "window_start": "timestamp",
        "origin_country": "string",
        "reports": "bigint",
        "airborne": "bigint",
        "grounded": "bigint",
        "avg_velocity_kmh": "double",
    },
    WINDOW_HOUR_PARTITIONS,
    writers_per_partition=1,
)
LIVE_MAP = TableSpec(
    "live_map",
    {
        "icao24": "string",
        "event_time": "timestamp",
        "latitude": "double",
        "longitude": "double",
        "callsign": "string",
        "first_seen": "timestamp",
    },
    (Partition("shard", "int", lambda: F.pmod(F.hash("icao24"), F.lit(MAP_SHARDS))),),
)
SECTOR_PRESENCE = TableSpec(
    "sector_presence",
    {"box_id": "bigint", "window_start": "timestamp", "icao24": "string"},
    WINDOW_HOUR_PARTITIONS,
    writers_per_partition=1,
)
SECTOR_LOAD = TableSpec(
    "sector_load",
    {"box_id": "bigint", "window_start": "timestamp", "aircraft": "bigint"},
    WINDOW_HOUR_PARTITIONS,
    writers_per_partition=1,
)
# Signal gaps, keyed by aircraft and end time. The first has a null `last_report`, the last a null `heard_again_at`.
SILENCES = TableSpec(
    "silences",
    {
        "icao24": "string",
        "heard_again_at": "timestamp",
        "last_report": (
            "struct<event_time:timestamp,latitude:double,longitude:double,altitude_ft:double,on_ground:boolean>"
        ),
        "is_alert": "boolean",
    },
    (hourly_partition("end_hour", "heard_again_at"),),
    writers_per_partition=1,
)


def roll_traffic_windows(
    namespace: Namespace, silver: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Aggregate traffic per country in one-hour windows that slide every 15 minutes.

    `silver` streams the namespace's Silver by event date and is used only to identify changed windows, which are
    recomputed from the table. The job is therefore stateless and never double-counts redelivered or corrected rows.
    """
    source = namespace.table(SILVER_BY_EVENT_DATE)
    target = namespace.table(TRAFFIC_WINDOWS).created()
    quarter = period_index("event_time", SECONDS_PER_QUARTER_HOUR).alias("quarter")
    max_offset = QUARTERS_PER_WINDOW - 1

    def write_batch(batch_df: DataFrame, _batch_id: str) -> None:
        neighbors = F.explode(
            F.sequence(F.col("quarter") - max_offset, F.col("quarter") + max_offset)
        ).alias("needed")
        neighbors_df = batch_df.select(quarter).distinct().select("quarter", neighbors)
        changed_windows, required_quarters, event_dates = (
            neighbors_df.withColumn(
                "event_time", F.col("needed") * SECONDS_PER_QUARTER_HOUR
            )
            .agg(
                F.collect_set(
                    F.when(F.col("needed") <= F.col("quarter"), F.col("needed"))
                ),
                F.collect_set("needed"),
                F.collect_set(source.partition_label()),
            )
            .first()
        )
        if changed_windows:
            start_time, end_time = (
                from_epoch(F.lit(bound * SECONDS_PER_QUARTER_HOUR))
                for bound in (min(required_quarters), max(required_quarters) + 1)
            )
            is_required = F.col("event_time").between(
                start_time, end_time
            ) & quarter.isin(required_quarters)
            reports_df = read_merged_silver(namespace, event_dates).filter(is_required)
            windows_df = _aggregate_traffic_windows(reports_df).filter(
                period_index("window_start", SECONDS_PER_QUARTER_HOUR).isin(
                    changed_windows
                )
            )
            upsert(target, windows_df, ["window_start"])

    return start_stream(
        namespace, TRAFFIC_WINDOWS.name, silver.select("event_time"), write_batch, every
    )


def _aggregate_traffic_windows(silver: DataFrame) -> DataFrame:
    on_ground = F.col("on_ground")
    windows_df = silver.groupBy(
        F.window("event_time", "1 hour", "15 minutes"), "origin_country"
    ).agg(
        F.count("*").alias("reports"),
        F.count_if(~on_ground).alias("airborne"),
        F.count_if(on_ground).alias("grounded"),
        F.avg(F.when(~on_ground, F.col("velocity_kmh"))).alias("avg_velocity_kmh"),
    )
    return windows_df.withColumn("window_start", F.col("window.start")).drop("window")


def track_live_map(
    namespace: Namespace, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each aircraft's latest position and last known callsign. Late rows never overwrite newer ones."""
    latest_first = descending_sort_key("last_contact").alias("age")
    callsign = normalize_callsign("callsign")
    aircraft_df = (
        valid_rows(bronze)
        .filter(F.isnotnull("last_contact"))
        .groupBy("icao24")
        .agg(
            from_epoch(F.max("last_contact")).alias("event_time"),
            F.min(
                F.struct(
                    latest_first,
                    "snapshot_time",
                    "ingested_at",
                    "latitude",
                    "longitude",
                )
            ).alias("fix"),
            F.min(
                F.when(
                    callsign.isNotNull(),
                    F.struct(latest_first, callsign.alias("callsign")),
                )
            ).alias("named"),
            from_epoch(F.min("last_contact")).alias("first_seen"),
        )
    )
    updates_df = aircraft_df.select(
        "icao24",
        "event_time",
        "fix.latitude",
        "fix.longitude",
        "named.callsign",
        "first_seen",
    )
    table = namespace.table(LIVE_MAP).created()

    def write_batch(batch_df: DataFrame, _batch_id: str) -> None:
        upsert(table, batch_df, ["icao24"])

    return start_stream(
        namespace, LIVE_MAP.name, updates_df, write_batch, every, output_mode="update"
    )


def count_sector_load(
    namespace: Namespace, bronze: DataFrame, boxes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain an exact distinct count of airborne aircraft per sector and 15-minute window.

    Deduplicated presence records are stored and used to recompute the hourly partitions affected by each batch.
    """
    sector_index = BoxIndex(boxes, "sector")
    presence_table = namespace.table(SECTOR_PRESENCE).created()
    load_table = namespace.table(SECTOR_LOAD).created()

    def write_batch(batch_df: DataFrame, _batch_id: str) -> None:
        window_start = period_start("snapshot_time", SECONDS_PER_QUARTER_HOUR).alias(
            "window_start"
        )
        presence_df, hours = stage_batch(
            presence_table,
            sector_index.matches(batch_df)
            .select(window_start, "box.box_id", "icao24")
            .distinct(),
        )
        append_new_rows(presence_table, presence_df, presence_df.columns)
        counts_df = (
            presence_table.read(hours)
            .groupBy("box_id", "window_start")
            .agg(F.count("*").alias("aircraft"))
        )
        load_table.replace_partitions(load_table.balanced(counts_df))

    airborne_df = filter_airborne(valid_rows(bronze.select(*SECTOR_INPUT_COLUMNS)))
    return start_stream(namespace, SECTOR_LOAD.name, airborne_df, write_batch, every)


def track_signals(
    namespace: Namespace, silver: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track signal gaps per aircraft, flagging long gaps that follow an airborne report as alerts.

    The stream's latest event time serves as the current time. A report can only shorten or split the gap containing
    it, so a batch needs only the gaps for its own aircraft that end after its earliest report. A late report can
    retract an alert.
    """
    table = namespace.table(SILENCES).created()
    join_keys = ["icao24", "heard_again_at"]
    session_aggs = {
        "last_report": (
            F.max,
            F.struct(*(name for name in SIGNAL_INPUT_COLUMNS if name != "icao24")),
        )
    }

    def merge_and_flag_gaps(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        gaps_df = null_safe_join(
            existing_df.drop("is_alert"), updates_df, join_keys, "left_anti"
        ).unionByName(updates_df)
        # Only open gaps need the current time. They share one partition, and one of them holds the latest event time.
        max_event_time = (
            gaps_df.filter(F.isnull("heard_again_at"))
            .agg(F.max("last_report.event_time"))
            .scalar()
        )
        gap_seconds = seconds_between(
            "last_report.event_time", F.coalesce("heard_again_at", max_event_time)
        )
        is_alert = ~F.col("last_report.on_ground") & (gap_seconds > SIGNAL_LOSS_SECONDS)
        return gaps_df.withColumn("is_alert", is_alert.eqNullSafe(True))

    def write_batch(batch_df: DataFrame, _batch_id: str) -> None:
        sessions_df, metrics = materialize_with_metrics(
            sessionize(batch_df, AIRCRAFT_KEYS, SIGNAL_LOSS_SECONDS, session_aggs),
            rows=F.count("*"),
            first_hour=F.min(period_index("started_at", SECONDS_PER_HOUR)),
        )
        candidates_df = table.scan().filter(
            F.isnull("end_hour") | (F.col("end_hour") >= F.lit(metrics["first_hour"]))
        )
        existing_df = candidates_df.join(
            broadcast_if_small(sessions_df.select("icao24"), metrics["rows"]),
            "icao24",
            "left_semi",
        )
        merge_partitions(
            table,
            _compute_signal_gap_updates(existing_df, sessions_df),
            merge_and_flag_gaps,
        )

    return start_stream(
        namespace,
        SILENCES.name,
        silver.select(*SIGNAL_INPUT_COLUMNS),
        write_batch,
        every,
    )


def _compute_signal_gap_updates(
    existing_df: DataFrame, sessions_df: DataFrame
) -> DataFrame:
    """Return existing gaps shortened by new report sessions, plus new gaps that end where those sessions start.

    A gap that has been completely filled keeps its row, so merging the result never requires a delete.
    """
    gap_end = F.col("started_at").alias("heard_again_at")
    gap_ends_df = (
        existing_df.select(
            "icao24", "heard_again_at", F.lit(False).alias("is_new"), "last_report"
        )
        .union(sessions_df.select("icao24", gap_end, F.lit(True), "last_report"))
        .union(sessions_df.select("icao24", F.lit(None), F.lit(False), F.lit(None)))
        .repartition("icao24")
        .groupBy("icao24", "heard_again_at", "is_new")
        .agg(F.max("last_report").alias("own"))
    )
    is_new = F.col("is_new")
    aircraft_window = Window.partitionBy("icao24")
    frame = (Window.unboundedPreceding, -1)
    preceding_window = aircraft_window.orderBy(
        F.asc_nulls_last("heard_again_at"), "is_new"
    ).rowsBetween(*frame)
    following_window = aircraft_window.orderBy(
        F.desc_nulls_first("heard_again_at"), F.desc("is_new")
    ).rowsBetween(*frame)
    # Wrap in a struct to distinguish a gap with a null last report from no gap at all.
    enclosing_gap_report = F.last(
        F.when(~is_new, F.struct("own")), ignorenulls=True
    ).over(following_window)["own"]
    existing_report = F.when(is_new, enclosing_gap_report).otherwise(F.col("own"))
    gap_seconds = seconds_between("last_report.event_time", "heard_again_at")
    is_gap = F.isnull("last_report") | (gap_seconds > SIGNAL_LOSS_SECONDS)
    return (
        gap_ends_df.withColumn(
            "last_report",
            F.greatest(
                existing_report,
                F.max(F.when(is_new, F.col("own"))).over(preceding_window),
            ),
        )
        .filter(
            F.when(is_new, is_gap).otherwise(
                ~F.col("last_report").eqNullSafe(F.col("own"))
            )
        )
        .select("icao24", "heard_again_at", "last_report")
    )


def signal_alerts(namespace: Namespace) -> DataFrame:
    """Return stored signal loss alerts with the aircraft's last known position and the time contact resumed."""
    alerts_df = (
        namespace.table(SILENCES)
        .read()
        .filter("is_alert")
        .select("icao24", "last_report.*", "heard_again_at")
    )
    return alerts_df.withColumnRenamed("event_time", "lost_at").drop("on_ground")
