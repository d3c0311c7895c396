"""Incremental maintenance of the Gold tables from each batch's changes to Silver.

Each Gold table is backed by a table of running sums. Changes are added to the sums, and Gold is derived from them. The
cost of a batch is therefore proportional to its changes, plus a rewrite of the sums, which have one row per country,
altitude band or snapshot regardless of traffic volume.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtraffic.operators import metrics
from airtraffic.operators.clean import build_silver
from airtraffic.plans import layers
from airtraffic.plans.incremental import (
    clear_corrections,
    merge_into_silver,
    read_silver,
)
from airtraffic.schemas import Columns
from airtraffic.sources.tables import Namespace, Table, TableSpec

LAST_BATCH_COLUMN = "last_batch"


class IncrementalGoldTable(NamedTuple):
    """A Gold table backed by running sums: `aggregate` sums signed Silver rows, and `finish` derives the Gold rows."""

    gold: TableSpec
    keys: tuple[str, ...]
    sum_columns: Columns
    aggregate: Callable[[DataFrame, str | None], DataFrame]
    finish: Callable[[DataFrame], DataFrame]

    def sums(self, namespace: Namespace) -> Table:
        return namespace.table(
            TableSpec(
                f"{self.gold.name}_sums",
                {**self.sum_columns, LAST_BATCH_COLUMN: "string"},
            )
        )

    def publish(self, namespace: Namespace, sums_df: DataFrame) -> None:
        self.sums(namespace).replace(sums_df)
        namespace.table(self.gold).replace(
            self.finish(self.sums(namespace).read().drop(LAST_BATCH_COLUMN))
        )


COUNTRY_TRAFFIC = IncrementalGoldTable(
    layers.GOLD_COUNTRY_TRAFFIC,
    keys=("origin_country",),
    sum_columns=metrics.COUNTRY_SUM_COLUMNS,
    aggregate=metrics.country_sums,
    finish=metrics.country_means,
)
ALTITUDE_BANDS = IncrementalGoldTable(
    layers.GOLD_ALTITUDE_BANDS,
    keys=("altitude_band", "band_order"),
    sum_columns=layers.GOLD_ALTITUDE_BANDS.columns,
    aggregate=metrics.altitude_bands,
    finish=lambda sums_df: sums_df.filter(F.col("flights") > 0),
)
TRAFFIC_BY_SNAPSHOT = IncrementalGoldTable(
    layers.GOLD_TRAFFIC_BY_SNAPSHOT,
    keys=("snapshot_ts",),
    sum_columns=layers.GOLD_TRAFFIC_BY_SNAPSHOT.columns,
    aggregate=metrics.traffic_by_snapshot,
    finish=lambda sums_df: sums_df.filter(F.col("aircraft_total") > 0),
)
ALL_TABLES = (COUNTRY_TRAFFIC, ALTITUDE_BANDS, TRAFFIC_BY_SNAPSHOT)


def init_gold(
    namespace: Namespace, tables: Sequence[IncrementalGoldTable] = ALL_TABLES
) -> None:
    """Backfill the running sums and Gold from Silver partitioned by event date. Not required if Silver is empty."""
    silver_df = read_silver(namespace)
    for table in tables:
        table.publish(
            namespace,
            table.aggregate(silver_df, None).withColumn(
                LAST_BATCH_COLUMN, F.lit(None).cast("string")
            ),
        )


def rebuild_from_bronze(
    namespace: Namespace, tables: Sequence[IncrementalGoldTable] = ALL_TABLES
) -> int:
    """Rebuild Silver by event date, the running sums and Gold so that updates can resume. Return Silver's row count."""
    silver_table = namespace.table(layers.SILVER_BY_EVENT_DATE)
    write_metrics = silver_table.replace(
        silver_table.balanced(build_silver(namespace.table(layers.BRONZE).read()))
    )
    clear_corrections(namespace)
    namespace.table(layers.SILVER).unregister()
    init_gold(namespace, tables)
    return write_metrics["rows"]


def update_gold(
    namespace: Namespace,
    bronze_batch: DataFrame,
    batch_id: str,
    tables: Sequence[IncrementalGoldTable] = ALL_TABLES,
) -> dict[str, int]:
    """Merge a batch into Silver, propagate its changes to Gold, and return the inserted and replaced row counts.

    After a failure, retry the same batch with the same `batch_id` before processing any other batch.
    """

    def apply_changes(changes_df: DataFrame) -> None:
        for table in tables:
            increments_df = table.aggregate(changes_df, "sign")
            sums_df = table.sums(namespace).created().read()
            table.publish(
                namespace,
                apply_increments_idempotently(
                    sums_df, increments_df, table.keys, batch_id
                ),
            )

    return merge_into_silver(namespace, bronze_batch, apply_changes)


def apply_increments_idempotently(
    sums_df: DataFrame, increments_df: DataFrame, keys: Sequence[str], batch_id: str
) -> DataFrame:
    """Add a batch's increments to the existing running sums.

    The `last_batch` column records the last batch that updated each row. If that batch is retried after a failure,
    the rows that it already updated are left unchanged.
    """
    is_increment = F.col("is_increment")
    union_df = sums_df.withColumn("is_increment", F.lit(False)).unionByName(
        increments_df.withColumns(
            {LAST_BATCH_COLUMN: F.lit(batch_id), "is_increment": F.lit(True)}
        )
    )
    already_applied = F.bool_or(~is_increment & (F.col(LAST_BATCH_COLUMN) == batch_id))
    sum_exprs = (
        F.when(already_applied, F.sum(F.when(~is_increment, F.col(name))))
        .otherwise(F.sum(name))
        .alias(name)
        for name in increments_df.columns
        if name not in keys
    )
    return union_df.groupBy(*keys).agg(
        *sum_exprs, F.max_by(LAST_BATCH_COLUMN, is_increment).alias(LAST_BATCH_COLUMN)
    )
