"""Queries for the Gold tables and the medallion job that refreshes Bronze, Silver and Gold."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtraffic.functions import bands
from airtraffic.operators import metrics
from airtraffic.operators.clean import build_silver
from airtraffic.plans import gold, medallion
from airtraffic.plans.layers import BRONZE, GOLD_COUNTRY_TRAFFIC, SILVER
from airtraffic.plans.silver import rebuild_silver
from airtraffic.queries.cleaning import (
    IS_VALID,
    SILVER_CLEAN_SQL,
    converted_sql,
    dedup_contacts_sql,
)
from airtraffic.queries.ingestion import (
    BRONZE_INGEST_SQL,
    BRONZE_INGEST_STRICT_SQL,
    DECODE_STATES_SQL,
    SECOND_LOAD_FROM,
)
from airtraffic.queries.workspace import (
    create_empty_workspace,
    get_landing_path,
    create_silver_workspace,
)
from airtraffic.schemas import CONTACT_KEYS
from airtraffic.sources import dataset
from airtraffic.sources.landing import land_responses
from airtraffic.sources.scratch import materialize
from airtraffic.sources.tables import MissingTableError, Namespace
from airtraffic.streaming.replay import split_at_cutoffs

SCHEDULED_RUNS = (
    datetime(2024, 3, 11, 18, tzinfo=UTC),
    datetime(2024, 3, 12, 12, tzinfo=UTC),
)

BAND_ORDER = """
    CASE WHEN altitude_ft < 10000 THEN 1 WHEN altitude_ft < 20000 THEN 2 WHEN altitude_ft < 30000 THEN 3 ELSE 4 END
"""
BAND_LABEL = "['0-10k ft', '10-20k ft', '20-30k ft', '30k+ ft', 'unknown'][band_order]"


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and airborne reports in Silver."""
    return metrics.count_layer_reports(dataset.silver(spark, data_dir))


LAYER_COUNTS_SQL = """
    SELECT count(*) AS row_count, count(*) FILTER (NOT on_ground) AS airborne_reports FROM silver_history
"""


def altitude_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the altitude band label and sort order for each Silver report."""
    return dataset.silver(spark, data_dir).select(
        *CONTACT_KEYS,
        "altitude_ft",
        bands.altitude_band("altitude_ft").alias("altitude_band"),
        bands.band_order("altitude_ft").alias("band_order"),
    )


ALTITUDE_BAND_SQL = f"""
    SELECT icao24, event_time, altitude_ft, {BAND_LABEL} AS altitude_band, band_order
    FROM (SELECT *, {BAND_ORDER} AS band_order FROM silver_history)
"""


def _rebuild_and_read(
    spark: SparkSession, data_dir: str, table: gold.GoldTable
) -> DataFrame:
    namespace = create_silver_workspace(spark, data_dir)
    gold.rebuild_gold_table(namespace, table)
    return namespace.table(table.spec).read()


def gold_country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the Gold table of airborne report counts, mean altitude and mean speed per country."""
    return _rebuild_and_read(spark, data_dir, gold.COUNTRY_TRAFFIC)


def country_traffic_sql(silver: str) -> str:
    return f"""
        SELECT origin_country, count(*) AS flights, round(sum(altitude_ft) / count(altitude_ft)) + 0 AS avg_altitude_ft,
               round(sum(round(velocity_kmh * 10)) / count(velocity_kmh)) / 10 AS avg_velocity_kmh
        FROM ({silver}) WHERE NOT on_ground GROUP BY origin_country
    """


GOLD_COUNTRY_TRAFFIC_SQL = country_traffic_sql("FROM silver_history")


def gold_altitude_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the Gold table of airborne reports per altitude band."""
    return _rebuild_and_read(spark, data_dir, gold.ALTITUDE_BANDS)


def altitude_bands_sql(silver: str) -> str:
    return f"""
        SELECT {BAND_LABEL} AS altitude_band, band_order, count(*) AS flights
        FROM (SELECT {BAND_ORDER} AS band_order FROM ({silver}) WHERE NOT on_ground) GROUP BY band_order
    """


GOLD_ALTITUDE_BANDS_SQL = altitude_bands_sql("FROM silver_history")


def gold_traffic_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the Gold time series of airborne and on-ground aircraft counts."""
    return _rebuild_and_read(spark, data_dir, gold.TRAFFIC_BY_SNAPSHOT)


def traffic_by_snapshot_sql(silver: str) -> str:
    return f"""
        SELECT snapshot_ts, count(*) AS aircraft_total,
               count(*) FILTER (NOT on_ground) AS airborne, count(*) FILTER (on_ground) AS grounded
        FROM ({silver}) GROUP BY snapshot_ts
    """


GOLD_TRAFFIC_BY_SNAPSHOT_SQL = traffic_by_snapshot_sql("FROM silver_history")


def gold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and reconcile all three Gold tables, and return their row counts."""
    namespace = create_silver_workspace(spark, data_dir)
    counts = gold.rebuild_gold(namespace)
    return gold.summarize_gold_tables(namespace).withColumn(
        "silver_rows", F.lit(counts["silver_rows"]).cast("bigint")
    )


def _gold_tables_sql(silver: str) -> str:
    return f"""
        silver AS MATERIALIZED ({silver}),
        countries AS ({country_traffic_sql("FROM silver")}),
        bands AS ({altitude_bands_sql("FROM silver")}),
        series AS ({traffic_by_snapshot_sql("FROM silver")})
    """


_GOLD_SIZES = """
    SELECT 'gold_country_traffic' AS table_name, count(*) AS row_count,
           coalesce(sum(flights), 0)::BIGINT AS airborne_reports FROM countries
    UNION ALL SELECT 'gold_altitude_bands', count(*), coalesce(sum(flights), 0)::BIGINT FROM bands
    UNION ALL SELECT 'gold_traffic_by_snapshot', count(*), coalesce(sum(airborne), 0)::BIGINT FROM series
"""
GOLD_METRICS_SQL = f"""
    WITH {_gold_tables_sql("FROM silver_history")}
    SELECT *, (SELECT count(*) FROM silver) AS silver_rows FROM ({_GOLD_SIZES})
"""


def country_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute airborne report counts and mean altitude per country directly from Bronze, for exploration."""
    return metrics.compute_country_altitude(
        build_silver(dataset.bronze(spark, data_dir))
    )


COUNTRY_ALTITUDE_SQL = f"SELECT * EXCLUDE (avg_velocity_kmh) FROM ({country_traffic_sql(SILVER_CLEAN_SQL)})"


def _create_refresh_workspace(spark: SparkSession, data_dir: str) -> Namespace:
    """Create a workspace with the raw history in Bronze and all responses in the landing directory."""
    namespace = create_empty_workspace(spark)
    namespace.table(BRONZE).append(dataset.bronze(spark, data_dir))
    land_responses(dataset.responses(spark, data_dir), get_landing_path(namespace))
    return namespace


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job from landed responses to Gold and return the union of the three Gold tables."""
    namespace = _create_refresh_workspace(spark, data_dir)
    medallion.refresh(namespace, get_landing_path(namespace))
    return gold.union_gold_tables(namespace)


_REFRESHED_TABLES = f"""
    bronze AS MATERIALIZED (FROM bronze_flights UNION ALL ({BRONZE_INGEST_SQL})),
    {_gold_tables_sql(dedup_contacts_sql(converted_sql("FROM bronze")))}
"""
_GOLD_ROWS = """
    SELECT 'gold_country_traffic' AS table_name, origin_country AS group_key, flights AS reports,
           avg_altitude_ft, avg_velocity_kmh FROM countries
    UNION ALL BY NAME
    SELECT 'gold_altitude_bands' AS table_name, altitude_band AS group_key, flights AS reports, band_order FROM bands
    UNION ALL BY NAME
    SELECT 'gold_traffic_by_snapshot' AS table_name, epoch(snapshot_ts)::BIGINT::VARCHAR AS group_key,
           aircraft_total AS reports, airborne, grounded FROM series
"""
MEDALLION_REFRESH_SQL = f"WITH {_REFRESHED_TABLES} {_GOLD_ROWS}"


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed Bronze with the raw history, refresh incrementally per daily batch of responses and return all Gold rows."""
    namespace = create_empty_workspace(spark)
    namespace.table(BRONZE).append(dataset.bronze(spark, data_dir))
    for responses in split_at_cutoffs(
        dataset.responses(spark, data_dir), "fetched_at", [SECOND_LOAD_FROM]
    ):
        land_responses(responses, get_landing_path(namespace))
        medallion.refresh_incrementally(namespace, get_landing_path(namespace))
    return gold.union_gold_tables(namespace)


INCREMENTAL_REFRESH_SQL = MEDALLION_REFRESH_SQL


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart the job after the Bronze append and after the first Gold write, then return table row counts."""
    namespace = _create_refresh_workspace(spark, data_dir)
    for stop_after in (BRONZE.name, GOLD_COUNTRY_TRAFFIC.name, None):
        medallion.refresh(namespace, get_landing_path(namespace), stop_after=stop_after)
    return medallion.table_summary(namespace)


_TABLE_SIZES = f"""
    {_GOLD_SIZES}
    UNION ALL SELECT 'bronze_flights', count(*), count(*) FILTER (NOT on_ground) FROM bronze
    UNION ALL SELECT 'silver_flights', count(*), count(*) FILTER (NOT on_ground) FROM silver
"""
MEDALLION_RESTART_SQL = f"WITH {_REFRESHED_TABLES} {_TABLE_SIZES}"


def existing_tables_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with strict ingestion against pre-existing ORC tables and return the resulting catalog report."""
    namespace = create_empty_workspace(spark, "orc")
    note = F.lit("kept by hand").alias("note")
    existing_tables = {
        BRONZE.name: dataset.bronze(spark, data_dir),
        SILVER.name: dataset.silver(spark, data_dir).select("*", note),
        **{table.spec.name: spark.range(1).select(note) for table in gold.GOLD_TABLES},
    }
    for name, df in existing_tables.items():
        df.write.saveAsTable(f"{namespace.name}.{name}", "orc")
    land_responses(dataset.responses(spark, data_dir), get_landing_path(namespace))
    medallion.refresh(namespace, get_landing_path(namespace), strict=True)
    return medallion.build_catalog_report(namespace).drop("table_exists")


EXISTING_TABLES_REFRESH_SQL = f"""
    WITH whole AS (SELECT response_id FROM ({BRONZE_INGEST_STRICT_SQL}) WHERE loaded),
    bronze AS MATERIALIZED (
        FROM bronze_flights UNION ALL
        SELECT * EXCLUDE (response_id, state_index) FROM ({DECODE_STATES_SQL}) WHERE response_id IN (FROM whole)
    ),
    {_gold_tables_sql(dedup_contacts_sql(converted_sql("FROM bronze")))}
    SELECT table_name, 'orc' AS storage_format, CASE table_name WHEN 'bronze_flights' THEN 19
               WHEN 'silver_flights' THEN 15 WHEN 'gold_altitude_bands' THEN 3 ELSE 4 END AS column_count,
           row_count, airborne_reports
    FROM ({_TABLE_SIZES})
"""


def missing_input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Gold and Silver tasks without their inputs, then with them, and return a catalog report per attempt."""
    namespace = create_empty_workspace(spark)
    for table in gold.GOLD_TABLES:
        namespace.table(table.spec).replace(
            table.aggregate(dataset.silver(spark, data_dir))
        )

    def run_and_report(
        attempt_number: int, task: Callable[[Namespace], object]
    ) -> DataFrame:
        missing_table = None
        try:
            task(namespace)
        except MissingTableError as error:
            missing_table = error.table.rpartition(".")[2]
        return materialize(medallion.build_catalog_report(namespace)).select(
            F.lit(attempt_number).alias("attempt"),
            "table_name",
            F.lit(missing_table).cast("string").alias("missing_table"),
            "table_exists",
            "row_count",
            "airborne_reports",
        )

    reports = [run_and_report(1, gold.rebuild_gold), run_and_report(2, rebuild_silver)]
    namespace.table(BRONZE).append(dataset.bronze(spark, data_dir))
    return reduce(
        DataFrame.union,
        [
            *reports,
            run_and_report(3, rebuild_silver),
            run_and_report(4, gold.rebuild_gold),
        ],
    )


MISSING_INPUT_GUARD_SQL = f"""
    WITH at_first AS (WITH {_gold_tables_sql("FROM silver_history")} {_GOLD_SIZES}),
    at_last AS (WITH bronze AS (FROM bronze_flights), {_gold_tables_sql(SILVER_CLEAN_SQL)} {_TABLE_SIZES}),
    found AS (
        SELECT unnest([1, 2, 3]) AS attempt, * FROM at_first
        UNION ALL SELECT 3, * FROM at_last WHERE table_name NOT LIKE 'gold%'
        UNION ALL SELECT 4, * FROM at_last
    )
    SELECT attempt, table_name, ['silver_flights', 'bronze_flights'][attempt] AS missing_table,
           row_count IS NOT NULL AS table_exists, row_count, airborne_reports
    FROM (SELECT unnest([1, 2, 3, 4]) AS attempt, table_name FROM at_last) LEFT JOIN found USING (attempt, table_name)
"""


def scheduled_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on three successive batches of responses and return the counts logged for each run."""
    namespace = create_empty_workspace(spark)
    for responses in split_at_cutoffs(
        dataset.responses(spark, data_dir), "fetched_at", SCHEDULED_RUNS
    ):
        land_responses(responses, get_landing_path(namespace))
        medallion.refresh(namespace, get_landing_path(namespace))
    return medallion.run_summary(namespace)


def _run_counts_sql(run_number: int) -> str:
    loaded_sql = f"FROM arrivals WHERE run <= {run_number}"
    return f"""
        SELECT {run_number} AS run_number,
               (SELECT count(*) FROM arrivals WHERE run = {run_number}) AS appended_rows,
               (SELECT count(*) {loaded_sql}) AS bronze_rows,
               (SELECT count(*) {loaded_sql} AND {IS_VALID}) AS valid_rows,
               (SELECT count(*) - count(*) FILTER ({IS_VALID}) {loaded_sql}) AS rejected_rows,
               count(*) AS silver_rows, count(*) FILTER (NOT on_ground) AS airborne_rows,
               count(DISTINCT snapshot_ts) AS snapshots
        FROM ({dedup_contacts_sql(converted_sql(loaded_sql))})
    """


SCHEDULED_RUN_LOG_SQL = f"""
    WITH arrivals AS MATERIALIZED (
        SELECT *, CASE WHEN ingested_at < TIMESTAMPTZ '2024-03-11 18:00:00+00' THEN 1
                       WHEN ingested_at < TIMESTAMPTZ '2024-03-12 12:00:00+00' THEN 2 ELSE 3 END AS run
        FROM ({BRONZE_INGEST_SQL})
    )
    {_run_counts_sql(1)} UNION ALL {_run_counts_sql(2)} UNION ALL {_run_counts_sql(3)}
"""
