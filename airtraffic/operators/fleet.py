"""Fleet analytics: daily turnover, callsign history and groups of linked addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtraffic.functions.callsigns import normalize_callsign
from airtraffic.functions.clock import (
    SECONDS_PER_DAY,
    from_epoch,
    period_index,
    utc_date,
)
from airtraffic.operators.graph import connected_components
from airtraffic.operators.relational import materialize_lookup
from airtraffic.sources.scratch import materialize


def fleet_turnover(reports: DataFrame) -> DataFrame:
    """Count active, new, continuing, returned and vanished aircraft per day from `icao24` and `snapshot_ts`."""
    active_days = reports.select(
        "icao24", utc_date("snapshot_ts").alias("date")
    ).distinct()
    aircraft_window = Window.partitionBy("icao24").orderBy("date")
    gap_days = F.date_diff("date", F.lag("date").over(aircraft_window))
    status = (
        F.when(gap_days.isNull(), "first_seen")
        .when(gap_days == 1, "continuing")
        .otherwise("returned")
    )
    is_active_next_day = F.date_diff(
        F.lead("date").over(aircraft_window), "date"
    ).eqNullSafe(1)
    active_event = F.struct(F.col("date").alias("snapshot_date"), "status")
    vanished_event = F.struct(
        F.date_add("date", 1).alias("snapshot_date"), F.lit("vanished").alias("status")
    )
    events = active_days.withColumns(
        {"status": status, "stays": is_active_next_day}
    ).select(
        F.inline(
            F.when(F.col("stays"), F.array(active_event)).otherwise(
                F.array(active_event, vanished_event)
            )
        )
    )
    status_counts = (
        F.count_if(F.col("status") == name).alias(name)
        for name in ("first_seen", "continuing", "returned", "vanished")
    )
    active_count = F.count_if(F.col("status") != "vanished").alias("active")
    return (
        events.groupBy("snapshot_date")
        .agg(active_count, *status_counts)
        .filter(F.col("active") > 0)
    )


def callsign_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 callsign history per address, with contiguous, non-overlapping validity periods.

    Periods are first built within each day. Only a day's first and last periods can span midnight, so only those
    two are then merged per address.
    """
    contacts = (
        bronze.select(
            "icao24",
            from_epoch("last_contact").alias("valid_from"),
            normalize_callsign("callsign").alias("callsign"),
        )
        .dropna()
        .groupBy("icao24", "valid_from")
        .agg(F.min("callsign").alias("callsign"))
        .withColumns({"valid_to": F.lit(None).cast("timestamp"), "contacts": F.lit(1)})
        .withColumn("day", period_index("valid_from", SECONDS_PER_DAY))
    )
    daily_periods = materialize(_merge_adjacent_periods(contacts, "icao24", "day"))
    is_day_boundary = (F.col("period") == 1) | F.isnull("valid_to")
    merged_periods = _merge_adjacent_periods(
        daily_periods.filter(is_day_boundary), "icao24"
    )
    periods = (
        daily_periods.filter(~is_day_boundary).drop("day").unionByName(merged_periods)
    )
    is_current = F.isnull("valid_to").alias("is_current")
    return periods.select(
        "icao24", "valid_from", "valid_to", "callsign", "contacts", is_current
    )


def _merge_adjacent_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Close each open period at the start of its key's next period, and merge the two if their callsigns match."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    same_callsign = F.lag("callsign").over(window).eqNullSafe(F.col("callsign"))
    is_continuation = same_callsign & F.lag("valid_to").over(window).isNull()
    period_end = F.coalesce("valid_to", F.lead("valid_from").over(window))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        periods.withColumns({"continues": is_continuation, "until": period_end})
        .withColumn("period", F.count_if(~F.col("continues")).over(cumulative_window))
        .groupBy(*keys, "period", "callsign")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("until", "valid_from").alias("valid_to"),
            F.sum("contacts").alias("contacts"),
        )
    )


def address_groups(silver: DataFrame) -> DataFrame:
    """Group addresses that are linked, directly or transitively, by using the same callsign on the same day.

    Each address is linked only to the smallest address using that callsign. This yields the same connected components
    as linking all pairs, with one edge per usage.
    """
    usages = materialize(
        silver.select(
            "icao24", "callsign", utc_date("snapshot_ts").alias("date")
        ).distinct()
    )
    shared_callsigns = (
        usages.groupBy("callsign", "date")
        .agg(F.min("icao24").alias("smallest_user"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = usages.join(
        materialize_lookup(shared_callsigns), ["callsign", "date"]
    ).select("icao24", "smallest_user")
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "icao24")
    )
    groups = components.groupBy("component").agg(
        F.min("icao24").alias("smallest"), F.count("*").alias("members")
    )
    return (
        usages.select("icao24")
        .distinct()
        .join(
            components.join(materialize_lookup(groups), "component"), "icao24", "left"
        )
        .select(
            "icao24",
            F.coalesce("smallest", "icao24").alias("group_id"),
            F.coalesce("members", F.lit(1)).alias("group_size"),
        )
    )
