"""Approximate aggregations that merge bounded-size sketches instead of shuffling raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtraffic.functions.callsigns import normalize_callsign
from airtraffic.functions.clock import utc_date
from airtraffic.functions.columns import finite_or_null, total
from airtraffic.operators.clean import filter_airborne
from airtraffic.sources.scratch import materialize_with_metrics

# 2^14 registers: about 8 KB per sketch, for a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_daily_aircraft_sketches(bronze: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of ICAO addresses per country and day."""
    # Hash first because the sketch skips empty strings, which must count as an address.
    address_hash = F.xxhash64("icao24")
    return (
        bronze.filter(F.isnotnull("icao24"))
        .groupBy("origin_country", utc_date("snapshot_time").alias("snapshot_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(address_hash, HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per country for each day and its trailing seven calendar days, from daily sketches."""
    week_window = (
        Window.partitionBy("origin_country")
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "origin_country",
        "snapshot_date",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("aircraft_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "aircraft_week"
        ),
    )


def estimate_flight_quantiles(
    silver: DataFrame,
    metrics: Sequence[str] = ("altitude_ft", "velocity_kmh"),
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of each metric's finite values in airborne reports, per country."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(finite_or_null(metric)).alias("value_count"),
            F.percentile_approx(
                finite_or_null(metric), probabilities, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for metric in metrics
    )
    return (
        filter_airborne(silver)
        .groupBy("origin_country")
        .agg(F.array(*summaries).alias("summaries"))
        .select("origin_country", F.inline("summaries"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .withColumn("pct", F.get(F.lit(list(percentiles)), "index"))
        .select("origin_country", "metric", "pct", "value_count", "estimate")
    )


def get_top_callsigns(bronze: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` callsigns by raw row count.

    Callsign cardinality is low enough for each task to count every callsign it sees, so these estimates are exact.
    """
    callsigns = bronze.select(normalize_callsign("callsign").alias("callsign")).dropna()
    counts, metrics = materialize_with_metrics(
        callsigns.groupBy("callsign").count(), rows=total("count")
    )
    order_by = (F.desc("estimated_rows"), "callsign")
    return (
        counts.toDF("callsign", "estimated_rows")
        .orderBy(*order_by)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*order_by)).alias("place"),
            "callsign",
            "estimated_rows",
            F.lit(metrics["rows"]).cast("bigint").alias("total_rows"),
        )
    )
