"""Rebuild the three Gold tables from the stored Silver table, and query them together."""

import logging
from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.clock import to_epoch
from airtraffic.functions.columns import total
from airtraffic.operators import metrics
from airtraffic.plans import layers
from airtraffic.plans.incremental import read_silver
from airtraffic.sources.tables import Namespace, TableSpec

log = logging.getLogger(__name__)


class GoldTable(NamedTuple):
    """A Gold table's spec, its aggregation over Silver, and its total and airborne report count columns."""

    spec: TableSpec
    aggregate: Callable[[DataFrame], DataFrame]
    reports: str
    airborne: str


COUNTRY_TRAFFIC = GoldTable(
    layers.GOLD_COUNTRY_TRAFFIC, metrics.country_traffic, "flights", "flights"
)
ALTITUDE_BANDS = GoldTable(
    layers.GOLD_ALTITUDE_BANDS, metrics.altitude_bands, "flights", "flights"
)
TRAFFIC_BY_SNAPSHOT = GoldTable(
    layers.GOLD_TRAFFIC_BY_SNAPSHOT,
    metrics.traffic_by_snapshot,
    "aircraft_total",
    "airborne",
)
GOLD_TABLES = (COUNTRY_TRAFFIC, ALTITUDE_BANDS, TRAFFIC_BY_SNAPSHOT)


def rebuild_gold_table(namespace: Namespace, gold: GoldTable) -> dict[str, int]:
    """Overwrite one Gold table, and return its `rows`, `reports` and `airborne_reports` counts."""
    counts = namespace.table(gold.spec).replace(
        gold.aggregate(read_silver(namespace)),
        reports=total(gold.reports),
        airborne_reports=total(gold.airborne),
    )
    log.info("rebuilt %s: %s", gold.spec.name, counts)
    return counts


def rebuild_gold(namespace: Namespace) -> dict[str, int]:
    """Overwrite all three Gold tables, and return the reconciled Silver and airborne row counts."""
    return validate_gold_consistency(
        {gold.spec.name: rebuild_gold_table(namespace, gold) for gold in GOLD_TABLES}
    )


def validate_gold_consistency(
    counts: Mapping[str, Mapping[str, int]],
) -> dict[str, int]:
    """Raise if the Gold tables' airborne report counts differ, which only happens if Silver changed mid-rebuild."""
    airborne_counts = {
        gold.spec.name: counts[gold.spec.name]["airborne_reports"]
        for gold in GOLD_TABLES
    }
    if len(set(airborne_counts.values())) > 1:
        raise RuntimeError(
            f"the Gold tables disagree on the number of airborne reports: {airborne_counts}"
        )
    snapshot_counts = counts[TRAFFIC_BY_SNAPSHOT.spec.name]
    reconciled_counts = {
        "silver_rows": snapshot_counts["reports"],
        "airborne_rows": snapshot_counts["airborne_reports"],
    }
    log.info("the Gold tables agree: %s", reconciled_counts)
    return reconciled_counts


def summarize_gold_tables(namespace: Namespace) -> DataFrame:
    """Return one row per Gold table, with its row count and airborne report count."""

    def summarize_table(gold: GoldTable) -> DataFrame:
        gold_df = namespace.table(gold.spec).read()
        return gold_df.agg(
            F.lit(gold.spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            total(gold.airborne).alias("airborne_reports"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, GOLD_TABLES))


def union_gold_tables(namespace: Namespace) -> DataFrame:
    """Union all three Gold tables into one DataFrame, filling missing columns with null."""
    group_keys = (
        F.col("origin_country"),
        F.col("altitude_band"),
        to_epoch("snapshot_ts").cast("string"),
    )
    gold_dfs = (
        namespace.table(gold.spec)
        .read()
        .withColumns(
            {
                "table_name": F.lit(gold.spec.name),
                "group_key": key,
                "reports": F.col(gold.reports),
            }
        )
        for gold, key in zip(GOLD_TABLES, group_keys)
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), gold_dfs
    )
    detail_columns = (
        "avg_altitude_ft",
        "avg_velocity_kmh",
        "band_order",
        "airborne",
        "grounded",
    )
    return union_df.select("table_name", "group_key", "reports", *detail_columns)
