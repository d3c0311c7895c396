"""Forecast 24 hours of airborne traffic per country from historical hourly counts."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtraffic.functions.clock import SECONDS_PER_HOUR, from_epoch, period_index
from airtraffic.functions.columns import total
from airtraffic.operators.relational import null_safe_join
from airtraffic.sources.scratch import materialize

FORECAST_HOURS = 24
BASELINE_HOURS = 144
# The report count at which a country's daily profile has the same weight as the global profile.
PRIOR_REPORTS = 5000


def forecast_traffic(silver_df: DataFrame, start: datetime) -> DataFrame:
    """Return `actual`, `forecast` and `baseline` for the 24 hours from `start`, per country with earlier traffic.

    The forecast distributes a country's mean daily traffic using a weighted average of its own daily profile and the
    global one, which shrinks low-traffic countries towards the global profile. Hours with no reports are treated as
    outages and excluded from the means. The baseline is the country's simple mean over the last six days.
    """
    first_hour = int(start.timestamp()) // SECONDS_PER_HOUR
    hour_offset = F.col("hour") - first_hour
    report_count = F.col("reports")
    hourly_df = materialize(
        silver_df.filter(
            F.col("snapshot_ts")
            < from_epoch(F.lit((first_hour + FORECAST_HOURS) * SECONDS_PER_HOUR))
        )
        .groupBy(
            "origin_country",
            period_index("snapshot_ts", SECONDS_PER_HOUR).alias("hour"),
        )
        .agg(F.count_if(~F.col("on_ground")).alias("reports"))
        .withColumn("slot", F.pmod(hour_offset, F.lit(FORECAST_HOURS)))
    )
    history_df = hourly_df.filter(hour_offset < 0)
    countries_df = history_df.groupBy("origin_country").agg(
        F.sum("reports").alias("history"),
        (
            total(F.when(hour_offset >= -BASELINE_HOURS, report_count)) / BASELINE_HOURS
        ).alias("baseline"),
    )
    global_slots_df = history_df.groupBy("slot").agg(
        F.count_distinct("hour").alias("days"), F.sum("reports").alias("everyone")
    )
    country_slots_df = hourly_df.groupBy("origin_country", "slot").agg(
        total(F.when(hour_offset < 0, report_count)).alias("own"),
        total(F.when(hour_offset >= 0, report_count)).alias("actual"),
    )
    spine_df = countries_df.filter(F.col("history") > 0).withColumn(
        "slot", F.explode(F.lit(list(range(FORECAST_HOURS))))
    )
    joined_df = null_safe_join(
        spine_df, country_slots_df, ["origin_country", "slot"], "left"
    ).join(global_slots_df, "slot", "left")

    country_window = Window.partitionBy("origin_country")
    country_mean, global_mean = (
        F.zeroifnull(F.col(name) / F.col("days")) for name in ("own", "everyone")
    )
    prior_mean = (
        F.sum(country_mean).over(country_window)
        * global_mean
        / F.sum(global_mean).over(country_window)
    )
    country_weight = F.col("history") / (F.col("history") + PRIOR_REPORTS)
    return joined_df.select(
        "origin_country",
        from_epoch(
            (F.col("slot").cast("bigint") + first_hour) * SECONDS_PER_HOUR
        ).alias("hour_start"),
        F.zeroifnull("actual").alias("actual"),
        (country_weight * country_mean + (1 - country_weight) * prior_mean).alias(
            "forecast"
        ),
        "baseline",
    )


def total_errors(forecast_df: DataFrame) -> dict[str, float | None]:
    """Return the total absolute error of the forecast and of the baseline."""
    errors = (
        F.sum(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    )
    return forecast_df.agg(*errors).first().asDict()
