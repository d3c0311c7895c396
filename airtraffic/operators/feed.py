"""Feed health metrics: polling, gaps, latency, sensor coverage and implausible position jumps."""

from http import HTTPStatus

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtraffic.functions.clock import (
    SECONDS_PER_HOUR,
    from_epoch,
    period_start,
    seconds_between,
    to_epoch,
)
from airtraffic.functions.columns import total
from airtraffic.functions.geo import distance_km, get_position
from airtraffic.operators.clean import valid_rows
from airtraffic.operators.decode import parse_responses
from airtraffic.operators.glitches import DISTANCE_LIMIT_KM, ChangeLimit
from airtraffic.operators.sorted_scans import with_previous_fix
from airtraffic.operators.timeline import with_series_position

AGE_PERCENTILES = (50, 95, 99)


def poll_health(responses: DataFrame, boxes: DataFrame) -> DataFrame:
    """Count requests and throttled, usable, empty and duplicate responses per bounding box and hour.

    Payloads are compared by SHA-256 digest to avoid shuffling them. They are pre-aggregated by box and hour before
    the first occurrence is identified, so even a payload that dominates the table reaches that window as a few rows.
    """
    is_usable = F.isnull("reason")
    counts = {
        "requests": F.count("*"),
        "throttled": F.count_if(
            F.col("http_status") == HTTPStatus.TOO_MANY_REQUESTS.value
        ),
        "usable": F.count_if(is_usable),
        "empty_answers": F.count_if(F.col("state_count") == 0),
        "states": total("state_count"),
    }
    per_payload = (
        parse_responses(responses)
        .groupBy(
            "box_id",
            period_start("fetched_at", SECONDS_PER_HOUR).alias("hour_start"),
            F.when(is_usable, F.sha2("payload", 256)).alias("digest"),
        )
        .agg(
            F.min(F.struct("fetched_at", "response_id")).alias("earliest"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    # Unusable responses have a null digest, so partition them by hour instead.
    payload_window = Window.partitionBy(
        "digest", F.when(F.isnull("digest"), F.col("hour_start"))
    ).orderBy("earliest")
    has_first_occurrence = F.isnotnull("digest") & (
        F.row_number().over(payload_window) == 1
    )
    per_hour = (
        per_payload.withColumn(
            "repeats", F.col("usable") - has_first_occurrence.cast("int")
        )
        .groupBy("box_id", "hour_start")
        .agg(*(total(name).alias(name) for name in (*counts, "repeats")))
    )
    return per_hour.join(boxes, "box_id", "left").select(
        "box_id", "hour_start", "box_name", *counts, "repeats"
    )


def snapshot_gaps(snapshots: DataFrame, poll_seconds: int = 300) -> DataFrame:
    """Return gaps longer than 1.5 polling intervals between consecutive `snapshot_ts` values."""
    series = with_series_position(
        snapshots.select("snapshot_ts").distinct(), "snapshot_ts"
    )
    gap_seconds = seconds_between("before.snapshot_ts", "snapshot_ts")
    return series.filter(gap_seconds > 1.5 * poll_seconds).select(
        F.col("before.snapshot_ts").alias("gap_start"),
        F.col("snapshot_ts").alias("gap_end"),
        gap_seconds.cast("bigint").alias("gap_seconds"),
        (F.floor(gap_seconds / poll_seconds + 0.5) - 1).alias("missed_polls"),
    )


def feed_freshness(bronze: DataFrame, late_threshold_seconds: int = 600) -> DataFrame:
    """Compute exact percentiles of contact age at poll time, and ingestion delay metrics, per hour.

    Percentiles are derived from a histogram with one-second buckets to avoid sorting the input rows.
    """
    delay = F.try_subtract(to_epoch("ingested_at"), "snapshot_time")
    histogram = bronze.groupBy(
        period_start("snapshot_time", SECONDS_PER_HOUR).alias("hour_start"),
        F.try_subtract("snapshot_time", "last_contact").alias("age"),
    ).agg(
        F.count("*").alias("rows"),
        F.max(delay).alias("max_delay"),
        F.count_if(delay > late_threshold_seconds).alias("late"),
    )
    hour_window = Window.partitionBy("hour_start")
    rows_with_age = F.sum(F.when(F.isnotnull("age"), F.col("rows")))
    cumulative = histogram.withColumns(
        {
            "at_or_below": rows_with_age.over(hour_window.orderBy("age")),
            "aged": rows_with_age.over(hour_window),
        }
    )
    percentiles = (
        F.min(
            F.when(F.col("at_or_below") * 100 >= F.col("aged") * percent, F.col("age"))
        ).alias(f"age_p{percent}")
        for percent in AGE_PERCENTILES
    )
    return cumulative.groupBy("hour_start").agg(
        F.sum("rows").alias("row_count"),
        *percentiles,
        F.max("max_delay").alias("max_delay"),
        F.sum("late").alias("late_rows"),
    )


def sensor_coverage(bronze: DataFrame) -> DataFrame:
    """Count the contacts and aircraft received by each ground sensor, and the contacts exclusive to it."""
    received = bronze.filter(
        F.isnotnull("icao24")
        & F.isnotnull("last_contact")
        & (F.array_size("sensors") > 0)
    )
    receptions = (
        received.select(
            "icao24", "last_contact", F.explode("sensors").alias("sensor_id")
        )
        .dropna()
        .distinct()
    )
    coverage = receptions.groupBy("sensor_id").agg(
        F.count("*").alias("contacts"),
        F.count_distinct("icao24").alias("aircraft"),
        from_epoch(F.min("last_contact")).alias("first_heard"),
        from_epoch(F.max("last_contact")).alias("last_heard"),
    )
    exclusive_counts = (
        received.groupBy("icao24", "last_contact")
        .agg(
            F.min(F.array_min("sensors")).alias("sensor_id"),
            F.max(F.array_max("sensors")).alias("highest_id"),
        )
        .filter(F.col("sensor_id") == F.col("highest_id"))
        .groupBy("sensor_id")
        .count()
    )
    return coverage.join(exclusive_counts, "sensor_id", "left").select(
        "sensor_id",
        "contacts",
        "aircraft",
        F.zeroifnull("count").alias("sole_contacts"),
        "first_heard",
        "last_heard",
    )


def position_jumps(
    bronze: DataFrame, distance_limit_km: ChangeLimit = DISTANCE_LIMIT_KM
) -> DataFrame:
    """Find addresses whose consecutive distinct position fixes are farther apart than an aircraft can fly.

    A shared address can have any number of raw rows per second, so time bucketing would not remove the skew. Rows are
    instead range-partitioned on the full sort key, which splits any hot address, second or duplicated row evenly. This
    is the only shuffle of the raw rows. Steps are aggregated within each sorted batch, and the step across each batch
    boundary is added afterwards, so the result does not depend on partition or batch boundaries.
    """
    sort_columns = ("last_contact", "latitude", "longitude")
    fixes = (
        valid_rows(bronze)
        .filter(F.isnotnull("last_contact"))
        .select("icao24", *sort_columns, F.spark_partition_id().alias("input_split"))
        .repartitionByRange("icao24", *sort_columns, "input_split")
        .sortWithinPartitions("icao24", *sort_columns)
        .select(
            "icao24",
            F.struct(*sort_columns).alias("fix"),
            F.spark_partition_id().alias("range"),
        )
    )
    paired_schema = fixes.withColumns(
        {"batch": F.lit(0).cast("bigint"), "before": F.when(F.lit(False), F.col("fix"))}
    ).schema
    batch_stats = (
        _flag_jumps(
            fixes.mapInArrow(with_previous_fix, paired_schema), distance_limit_km
        )
        .groupBy("range", "batch", "icao24")
        .agg(
            F.min("fix").alias("fix"),
            F.max("fix").alias("last_fix"),
            F.count_if("is_step").alias("steps"),
            F.count("jump_km").alias("jumps"),
            F.min("jump_at").alias("first_jump_at"),
            F.max("jump_km").alias("longest_jump_km"),
        )
    )
    previous_batch_last_fix = F.lag("last_fix").over(
        Window.partitionBy("icao24").orderBy("range", "batch")
    )
    return (
        _flag_jumps(
            batch_stats.withColumn("before", previous_batch_last_fix), distance_limit_km
        )
        .groupBy("icao24")
        .agg(
            (F.sum("steps") + F.count_if("is_step")).alias("steps"),
            (F.sum("jumps") + F.count("jump_km")).alias("jumps"),
            from_epoch(F.min(F.least("first_jump_at", "jump_at"))).alias(
                "first_jump_at"
            ),
            F.max(F.greatest("longest_jump_km", "jump_km")).alias("longest_jump_km"),
        )
        .filter(F.col("jumps") > 0)
    )


def _flag_jumps(pairs: DataFrame, distance_limit_km: ChangeLimit) -> DataFrame:
    """Add `is_step`, true if `fix` differs from `before`, and set `jump_km` and `jump_at` for steps over the limit."""
    elapsed_seconds = F.col("fix.last_contact").cast("double") - F.col(
        "before.last_contact"
    )
    is_jump = F.col("km") > distance_limit_km.within(elapsed_seconds)
    return pairs.withColumn(
        "km", distance_km(get_position("before"), get_position("fix"))
    ).withColumns(
        {
            "is_step": F.isnotnull("km") & (F.col("fix") != F.col("before")),
            "jump_km": F.when(is_jump, F.col("km")),
            "jump_at": F.when(is_jump, F.col("fix.last_contact")),
        }
    )
