"""Data for the dashboard's charts."""

from pyspark.sql import DataFrame, SparkSession

from airtraffic.operators import charts, metrics
from airtraffic.queries.dialect import period_start, seconds_between, utc_date
from airtraffic.queries.metrics import (
    BAND_LABEL,
    BAND_ORDER,
    GOLD_COUNTRY_TRAFFIC_SQL,
    GOLD_TRAFFIC_BY_SNAPSHOT_SQL,
)
from airtraffic.sources import dataset


def busiest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by airborne traffic, with each country's share of the total."""
    return charts.rank_countries_by_traffic(
        metrics.country_traffic(dataset.silver(spark, data_dir))
    )


BUSIEST_COUNTRIES_SQL = f"""
    SELECT (row_number() OVER chart)::INT AS chart_position, origin_country, flights,
           flights / sum(flights) OVER () AS share, sum(flights) OVER chart / sum(flights) OVER () AS running_share
    FROM ({GOLD_COUNTRY_TRAFFIC_SQL}) WINDOW chart AS (ORDER BY flights DESC, origin_country NULLS LAST)
"""


def altitude_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airborne reports per altitude band. Unknown altitudes get their own band to avoid inflating the top one."""
    return charts.altitude_distribution(
        metrics.altitude_bands(dataset.silver(spark, data_dir), unknown_apart=True)
    )


ALTITUDE_DISTRIBUTION_SQL = f"""
    WITH reports AS (
        SELECT CASE WHEN altitude_ft IS NULL OR isnan(altitude_ft) THEN 5 ELSE {BAND_ORDER} END AS band
        FROM silver_history WHERE NOT on_ground
    )
    SELECT band_order, {BAND_LABEL} AS altitude_band, count(band) AS flights,
           count(band) / nullif((SELECT count(*) FROM reports), 0) AS share
    FROM (VALUES (1), (2), (3), (4), (5)) bands(band_order) LEFT JOIN reports ON band = band_order
    GROUP BY band_order
"""


def traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time series of snapshots, with the change in airborne traffic and a one-hour moving average."""
    return charts.build_traffic_series(
        metrics.traffic_by_snapshot(dataset.silver(spark, data_dir))
    )


TRAFFIC_SERIES_SQL = f"""
    WITH series AS ({GOLD_TRAFFIC_BY_SNAPSHOT_SQL})
    SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS series_position, airborne, grounded,
           airborne - lag(airborne) OVER (ORDER BY snapshot_ts) AS airborne_change,
           (
               SELECT avg(other.airborne) FROM series other
               WHERE other.snapshot_ts <= this.snapshot_ts
                 AND {seconds_between("other.snapshot_ts", "this.snapshot_ts")} < 3600
           ) AS airborne_hour_mean
    FROM series this
"""


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of airborne report and distinct aircraft counts by country and day, including all subtotals."""
    return charts.traffic_totals(dataset.silver(spark, data_dir))


TRAFFIC_TOTALS_SQL = f"""
    SELECT ['country_day', 'country', 'day', 'all'][grouping(origin_country, snapshot_date) + 1] AS grain,
           origin_country, snapshot_date, count(*) AS flights, count(DISTINCT icao24) AS aircraft,
           avg(altitude_ft) AS avg_altitude_ft
    FROM (SELECT *, {utc_date("snapshot_ts")} AS snapshot_date FROM silver_history WHERE NOT on_ground)
    GROUP BY CUBE (origin_country, snapshot_date) HAVING count(*) > 0
"""


def country_band_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each country's airborne report counts into one column per altitude band."""
    return charts.country_band_matrix(dataset.silver(spark, data_dir))


COUNTRY_BAND_MATRIX_SQL = f"""
    SELECT origin_country, count(*) FILTER (band = 1) AS band_0_10k, count(*) FILTER (band = 2) AS band_10_20k,
           count(*) FILTER (band = 3) AS band_20_30k, count(*) FILTER (band = 4) AS band_30k_plus,
           CASE greatest(band_0_10k, band_10_20k, band_20_30k, band_30k_plus)
               WHEN band_0_10k THEN 1 WHEN band_10_20k THEN 2 WHEN band_20_30k THEN 3 ELSE 4 END AS main_band
    FROM (SELECT origin_country, {BAND_ORDER} AS band FROM silver_history WHERE NOT on_ground)
    GROUP BY origin_country
"""


def hourly_country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled hourly counts of airborne aircraft per country: zero for no traffic, null for no data."""
    return charts.hourly_country_traffic(dataset.silver(spark, data_dir))


HOURLY_COUNTRY_TRAFFIC_SQL = f"""
    WITH counts AS (
        SELECT origin_country AS country, {period_start("epoch(snapshot_ts)", 3600)} AS hour,
               count(DISTINCT icao24) FILTER (NOT on_ground) AS flying
        FROM silver_history GROUP BY ALL
    ), grid AS (
        SELECT origin_country,
               unnest((SELECT generate_series(min(hour), max(hour), INTERVAL 1 HOUR) FROM counts)) AS hour_start
        FROM (SELECT DISTINCT origin_country FROM silver_history)
    ), series AS (
        SELECT origin_country, hour_start,
               CASE WHEN hour_start IN (SELECT hour FROM counts) THEN coalesce(flying, 0) END AS aircraft
        FROM grid LEFT JOIN counts ON country IS NOT DISTINCT FROM origin_country AND hour = hour_start
    )
    SELECT *, lag(aircraft, 24) OVER (PARTITION BY origin_country ORDER BY hour_start) AS previous_day,
           avg(aircraft) OVER (PARTITION BY origin_country ORDER BY hour_start ROWS 23 PRECEDING) AS mean_24h
    FROM series
"""


def top_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top three operators by traffic, identified by callsign prefix."""
    return charts.top_operators(dataset.silver(spark, data_dir))


TOP_OPERATORS_SQL = """
    SELECT origin_country,
           (row_number() OVER (PARTITION BY origin_country ORDER BY flights DESC, operator_code))::INT AS place,
           operator_code, flights, aircraft, flights / sum(flights) OVER (PARTITION BY origin_country) AS share
    FROM (
        SELECT origin_country, upper(left(callsign, 3)) AS operator_code, count(*) AS flights,
               count(DISTINCT icao24) AS aircraft
        FROM silver_history WHERE NOT on_ground AND regexp_matches(callsign, '^[A-Za-z]{3}[0-9]') GROUP BY ALL
    )
    QUALIFY place <= 3
"""
