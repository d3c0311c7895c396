"""The three Gold aggregates. They count position reports, not distinct aircraft or trips.

The optional `sign` argument names a column that is 1 for a row to add and -1 for a row to retract, so the same
aggregation supports both full rebuilds and incremental updates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.bands import band_label, band_order
from airtraffic.functions.columns import total
from airtraffic.functions.means import ExactMean
from airtraffic.operators.clean import filter_airborne
from airtraffic.schemas import Columns

MEAN_ALTITUDE = ExactMean("altitude_ft", digits=0)
MEAN_VELOCITY = ExactMean("velocity_kmh", digits=1)
COUNTRY_SUM_COLUMNS: Columns = {
    "origin_country": "string",
    "flights": "bigint",
    **MEAN_ALTITUDE.part_columns,
    **MEAN_VELOCITY.part_columns,
}


def country_sums(silver: DataFrame, sign: str | None = None) -> DataFrame:
    """Aggregate airborne reports into the per-country partial sums used by `country_means`."""
    sums = [
        total(_weight(sign)).alias("flights"),
        *MEAN_ALTITUDE.parts(sign),
        *MEAN_VELOCITY.parts(sign),
    ]
    return filter_airborne(silver).groupBy("origin_country").agg(*sums)


def country_means(sums: DataFrame) -> DataFrame:
    return sums.filter(F.col("flights") > 0).select(
        "origin_country",
        "flights",
        MEAN_ALTITUDE.result().alias("avg_altitude_ft"),
        MEAN_VELOCITY.result().alias("avg_velocity_kmh"),
    )


def country_traffic(silver: DataFrame) -> DataFrame:
    """Compute airborne report count, mean altitude and mean speed per country. Null countries form their own group."""
    return country_means(country_sums(silver))


def compute_country_altitude(silver: DataFrame) -> DataFrame:
    return country_traffic(silver).drop("avg_velocity_kmh")


def altitude_bands(
    silver: DataFrame, sign: str | None = None, unknown_apart: bool = False
) -> DataFrame:
    """Count airborne reports per non-empty altitude band."""
    return (
        filter_airborne(silver)
        .groupBy(band_order("altitude_ft", unknown_apart).alias("band_order"))
        .agg(total(_weight(sign)).alias("flights"))
        .select(
            band_label("band_order").alias("altitude_band"), "band_order", "flights"
        )
    )


def traffic_by_snapshot(silver: DataFrame, sign: str | None = None) -> DataFrame:
    """Count total, airborne and grounded reports per snapshot. A null `on_ground` counts only towards the total."""
    weight = _weight(sign)
    on_ground = F.col("on_ground")
    return silver.groupBy("snapshot_ts").agg(
        total(weight).alias("aircraft_total"),
        total(F.when(~on_ground, weight)).alias("airborne"),
        total(F.when(on_ground, weight)).alias("grounded"),
    )


def count_layer_reports(df: DataFrame) -> DataFrame:
    """Return a single row with the total and airborne report counts of a Bronze or Silver table."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.count_if(~F.col("on_ground")).alias("airborne_reports"),
    )


def _weight(sign: str | None) -> Column:
    return F.col(sign) if sign else F.lit(1)
