"""Datasets for the dashboard's charts and filters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtraffic.functions.bands import UNKNOWN_ORDER, band_label, band_order
from airtraffic.functions.callsigns import operator_code
from airtraffic.functions.clock import (
    SECONDS_PER_HOUR,
    MICROSECONDS_PER_SECOND,
    from_epoch,
    period_index,
    utc_date,
)
from airtraffic.functions.columns import total
from airtraffic.operators.clean import filter_airborne
from airtraffic.operators.relational import null_safe_join, with_columns_evaluated_once
from airtraffic.operators.timeline import (
    with_series_position,
    slice_window,
    assign_time_slices,
)
from airtraffic.sources.scratch import materialize_with_metrics

BAND_COLUMNS = ("band_0_10k", "band_10_20k", "band_20_30k", "band_30k_plus")


def rank_countries_by_traffic(
    country_traffic: DataFrame, limit: int | None = None
) -> DataFrame:
    """Rank the country Gold table by flights and add shares. The global sort covers only one row per country."""
    rank_window = Window.orderBy(F.desc("flights"), F.asc_nulls_last("origin_country"))
    total_flights = F.sum("flights").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    chart = country_traffic.select(
        F.row_number().over(rank_window).alias("chart_position"),
        "origin_country",
        "flights",
        (F.col("flights") / total_flights).alias("share"),
        (F.sum("flights").over(rank_window) / total_flights).alias("running_share"),
    ).orderBy("chart_position")
    return chart if limit is None else chart.limit(limit)


def altitude_distribution(altitude_bands: DataFrame) -> DataFrame:
    """Return counts and shares per altitude band, including `unknown`, in chart order. Empty bands are zero-filled."""
    per_band = (
        F.struct(
            F.lit(order).alias("band_order"),
            total(F.when(F.col("band_order") == order, F.col("flights"))).alias(
                "flights"
            ),
        )
        for order in range(1, UNKNOWN_ORDER + 1)
    )
    summary = altitude_bands.agg(
        F.array(*per_band).alias("bands"), F.sum("flights").alias("all_flights")
    )
    return summary.select(F.inline("bands"), "all_flights").select(
        "band_order",
        band_label("band_order").alias("altitude_band"),
        "flights",
        F.try_divide("flights", "all_flights").alias("share"),
    )


def build_traffic_series(by_snapshot: DataFrame) -> DataFrame:
    """Sort the snapshot Gold table by time, adding the airborne count's change and its one-hour rolling mean."""
    rolling_window = slice_window((), F.unix_micros("snapshot_ts")).rangeBetween(
        1 - SECONDS_PER_HOUR * MICROSECONDS_PER_SECOND, Window.currentRow
    )
    smoothed = (
        assign_time_slices(by_snapshot, look_back=SECONDS_PER_HOUR, time="snapshot_ts")
        .withColumn("airborne_hour_mean", F.avg("airborne").over(rolling_window))
        .filter("at_home")
        .select("snapshot_ts", "airborne", "grounded", "airborne_hour_mean")
    )
    change = (F.col("airborne") - F.col("before.airborne")).alias("airborne_change")
    return (
        with_series_position(smoothed, "snapshot_ts")
        .select(
            "snapshot_ts",
            "series_position",
            "airborne",
            "grounded",
            change,
            "airborne_hour_mean",
        )
        .orderBy("snapshot_ts")
    )


def traffic_totals(silver: DataFrame) -> DataFrame:
    """Aggregate airborne reports, distinct aircraft and mean altitude by country and day, with all subtotals.

    Reports are pre-aggregated per aircraft and day to reduce the number of rows that the cube expands.
    """
    aircraft_days = (
        filter_airborne(silver)
        .groupBy(
            "origin_country", utc_date("snapshot_ts").alias("snapshot_date"), "icao24"
        )
        .agg(
            F.count("*").alias("reports"),
            F.sum("altitude_ft").alias("altitude_sum"),
            F.count("altitude_ft").alias("altitudes"),
        )
    )
    totals = aircraft_days.cube("origin_country", "snapshot_date").agg(
        F.get(
            F.lit(["country_day", "country", "day", "all"]), F.grouping_id().cast("int")
        ).alias("grain"),
        F.sum("reports").alias("flights"),
        F.count_distinct("icao24").alias("aircraft"),
        F.try_divide(F.sum("altitude_sum"), F.sum("altitudes")).alias(
            "avg_altitude_ft"
        ),
    )
    return totals.select(
        "grain",
        "origin_country",
        "snapshot_date",
        "flights",
        "aircraft",
        "avg_altitude_ft",
    )


def country_band_matrix(silver: DataFrame) -> DataFrame:
    """Count airborne reports per country with one column per altitude band, and add the most frequent band's number."""
    band_counts = (
        F.count_if(F.col("band") == order).alias(name)
        for order, name in enumerate(BAND_COLUMNS, start=1)
    )
    pivoted = (
        filter_airborne(silver)
        .withColumn("band", band_order("altitude_ft"))
        .groupBy("origin_country")
        .agg(*band_counts)
    )
    main_band = F.array_position(F.array(*BAND_COLUMNS), F.greatest(*BAND_COLUMNS))
    return pivoted.withColumn("main_band", main_band.cast("int"))


def hourly_country_traffic(silver: DataFrame) -> DataFrame:
    """Build a gap-filled hourly series of distinct airborne aircraft per country, with a 24-hour lag and rolling mean.

    An hour without traffic for a country is 0. An hour with no reports at all is null, so outages do not lower the mean.
    """
    aircraft_hours = silver.groupBy(
        "origin_country",
        period_index("snapshot_ts", SECONDS_PER_HOUR).alias("hour"),
        "icao24",
    ).agg(F.bool_or(~F.col("on_ground")).alias("flew"))
    counts, hour_bounds = materialize_with_metrics(
        aircraft_hours.groupBy("origin_country", "hour").agg(
            F.count_if("flew").alias("aircraft")
        ),
        first=F.min("hour"),
        last=F.max("hour"),
    )
    all_hours = F.sequence(
        F.lit(hour_bounds["first"]).cast("bigint"),
        F.lit(hour_bounds["last"]).cast("bigint"),
    )
    time_spine = (
        counts.select("origin_country")
        .distinct()
        .withColumn("hour", F.explode(all_hours))
    )
    observed_hours = counts.select("hour").distinct().withColumn("when_quiet", F.lit(0))
    series = (
        null_safe_join(time_spine, counts, ["origin_country", "hour"], "left")
        .join(observed_hours, "hour", "left")
        .withColumn("aircraft", F.coalesce("aircraft", "when_quiet"))
    )
    country_window = Window.partitionBy("origin_country").orderBy("hour")
    return series.select(
        "origin_country",
        from_epoch(F.col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
        "aircraft",
        F.lag("aircraft", 24).over(country_window).alias("previous_day"),
        F.avg("aircraft")
        .over(country_window.rowsBetween(-23, Window.currentRow))
        .alias("mean_24h"),
    )


def top_operators(silver: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` operators per country by airborne report count, with operator codes parsed from callsigns.

    There are only 17,576 three-letter codes, which bounds the size of each country's window partition.
    """
    operators = (
        with_columns_evaluated_once(
            filter_airborne(silver), {"operator_code": operator_code("callsign")}
        )
        .filter(F.isnotnull("operator_code"))
        .groupBy("origin_country", "operator_code")
        .agg(
            F.count("*").alias("flights"), F.count_distinct("icao24").alias("aircraft")
        )
    )
    country_window = Window.partitionBy("origin_country")
    ranked = operators.select(
        "origin_country",
        F.row_number()
        .over(country_window.orderBy(F.desc("flights"), "operator_code"))
        .alias("place"),
        "operator_code",
        "flights",
        "aircraft",
        (F.col("flights") / F.sum("flights").over(country_window)).alias("share"),
    )
    return ranked.filter(F.col("place") <= top_n)
