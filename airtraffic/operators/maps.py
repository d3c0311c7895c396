"""Datasets for the flight map: current positions, replay, animation, heat map and a sample to plot."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtraffic.functions.clock import (
    SECONDS_PER_MINUTE,
    SECONDS_PER_QUARTER_HOUR,
    from_epoch,
    seconds_between,
    period_boundaries,
)
from airtraffic.functions.geo import get_position
from airtraffic.operators.clean import filter_airborne, dedup_sort_order
from airtraffic.operators.relational import first_per_key
from airtraffic.operators.timeline import AIRCRAFT_KEYS, with_neighbours
from airtraffic.schemas import CONTACT_KEYS

CELL_KEYS = ("cell_y", "cell_x")
CELL_DEGREES_BY_ZOOM = {1: 4, 2: 1, 3: 0.25}
POSITION_COLUMNS = ("latitude", "longitude", "altitude_ft")


def get_latest_positions(reports: DataFrame) -> DataFrame:
    """Return the latest report per aircraft. Null timestamps rank last, and ties follow the Silver deduplication order."""
    return first_per_key(
        reports, AIRCRAFT_KEYS, [F.desc_nulls_last("event_time"), *dedup_sort_order()]
    )


def upsert_positions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `existing`, adding an `outcome` of `inserted`, `updated` or `kept`.

    Both inputs must have one row per aircraft. An existing row is replaced only by a strictly newer one, so a
    late-arriving report never overwrites a more recent position.
    """
    combined = existing.withColumn("is_new", F.lit(False)).unionByName(
        updates.withColumn("is_new", F.lit(True))
    )
    aircraft_window = Window.partitionBy(*AIRCRAFT_KEYS).orderBy(
        F.desc_nulls_last("event_time"), "is_new"
    )
    replaces_row = F.lead("is_new").over(aircraft_window).isNotNull()
    outcome = (
        F.when(~F.col("is_new"), "kept")
        .when(replaces_row, "updated")
        .otherwise("inserted")
    )
    ranked = combined.withColumns(
        {"outcome": outcome, "place": F.row_number().over(aircraft_window)}
    )
    return ranked.filter(F.col("place") == 1).drop("is_new", "place")


def map_replay(
    silver: DataFrame,
    frame_seconds: int = SECONDS_PER_QUARTER_HOUR,
    max_age_seconds: int = 1200,
) -> DataFrame:
    """Return each aircraft's latest report as of each frame, if it is less than `max_age_seconds` old.

    Each report is exploded into the frames up to the next report, which avoids an as-of join of frames with reports.
    """
    reports = with_neighbours(
        silver.select(*CONTACT_KEYS, *POSITION_COLUMNS, "on_ground"),
        max_age_seconds,
        after=(),
    )
    valid_until = F.coalesce(
        F.col("after.event_time").cast("double"),
        F.col("event_time").cast("double") + max_age_seconds,
    )
    return reports.withColumn(
        "frame", F.explode(period_boundaries("event_time", valid_until, frame_seconds))
    ).select(
        from_epoch("frame").alias("frame_time"),
        *CONTACT_KEYS,
        seconds_between("event_time", "frame").cast("bigint").alias("age_seconds"),
        *POSITION_COLUMNS,
        "on_ground",
    )


def track_resample(silver: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Interpolate tracks to whole minutes, skipping gaps over `max_gap_seconds` and antimeridian crossings."""
    segments = with_neighbours(
        silver.select(*CONTACT_KEYS, *POSITION_COLUMNS),
        max_gap_seconds,
        after=POSITION_COLUMNS,
    )
    minutes = segments.filter(
        F.abs(F.col("after.longitude") - F.col("longitude")) <= 180
    ).withColumn(
        "minute",
        F.explode(
            period_boundaries("event_time", "after.event_time", SECONDS_PER_MINUTE)
        ),
    )
    fraction = seconds_between("event_time", "minute") / seconds_between(
        "event_time", "after.event_time"
    )

    def interpolate(name: str) -> Column:
        return (F.col(name) + (F.col(f"after.{name}") - F.col(name)) * fraction).alias(
            name
        )

    return minutes.select(
        "icao24",
        from_epoch("minute").alias("minute_time"),
        *map(interpolate, POSITION_COLUMNS),
    )


def density_grid(silver: DataFrame) -> DataFrame:
    """Compute airborne report count, distinct aircraft and mean altitude per map cell of 4, 1 and 0.25 degrees."""
    cells = (
        F.struct(F.lit(zoom).alias("zoom"), *_cell_columns(degrees))
        for zoom, degrees in CELL_DEGREES_BY_ZOOM.items()
    )
    return (
        filter_airborne(silver)
        .select("icao24", "altitude_ft", F.inline(F.array(*cells)))
        .groupBy("zoom", *CELL_KEYS)
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("icao24").alias("aircraft"),
            F.avg("altitude_ft").alias("avg_altitude_ft"),
        )
    )


def sample_by_cell(
    silver: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Return a uniform sample stratified by one-degree cell, with weights that sum to each cell's report count.

    Reports are ranked by a hash of their key, so the sample does not depend on row order and each task shuffles at
    most `sample_size` rows per cell.
    """
    reports = silver.select(
        *_cell_columns(degrees=1), *CONTACT_KEYS, "latitude", "longitude", "on_ground"
    )
    cell_window = Window.partitionBy(*CELL_KEYS).orderBy(
        F.xxhash64(F.lit(seed), *CONTACT_KEYS), *CONTACT_KEYS
    )
    sampled = reports.withColumn(
        "draw_number", F.row_number().over(cell_window)
    ).filter(F.col("draw_number") <= sample_size)
    weights = reports.groupBy(*CELL_KEYS).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(sample_size))).alias("weight")
    )
    return sampled.join(weights, list(CELL_KEYS)).select(
        *CELL_KEYS,
        "draw_number",
        "weight",
        *CONTACT_KEYS,
        "latitude",
        "longitude",
        "on_ground",
    )


def _cell_columns(degrees: float) -> list[Column]:
    return [
        F.floor(coordinate / degrees).cast("int").alias(name)
        for coordinate, name in zip(get_position(), CELL_KEYS)
    ]
