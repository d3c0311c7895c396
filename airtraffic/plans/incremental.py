"""Incrementally update Silver and the latest positions table without reprocessing earlier loads."""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic import schemas
from airtraffic.functions.clock import (
    SECONDS_PER_DAY,
    from_epoch,
    period_index,
    to_epoch,
)
from airtraffic.operators.clean import (
    TIME_FIRST_CONTACT_KEYS,
    dedup_contacts,
    project_silver,
    compute_silver_changes,
    dedup_sort_order,
    valid_rows,
)
from airtraffic.operators.maps import get_latest_positions, upsert_positions
from airtraffic.operators.relational import broadcast_if_small, null_safe_join
from airtraffic.plans.layers import (
    SILVER_BY_EVENT_DATE,
    SILVER_BY_SNAPSHOT_DATE,
    SILVER_CORRECTIONS,
    get_active_silver_table,
)
from airtraffic.plans.merging import (
    split_by_partition_existence,
    read_merge_candidates,
    unseen,
)
from airtraffic.schemas import CONTACT_KEYS
from airtraffic.sources.scratch import materialize, materialize_with_metrics
from airtraffic.sources.tables import Namespace, TableSpec

log = logging.getLogger(__name__)

LATEST_POSITIONS = TableSpec(
    "latest_positions", {**schemas.SILVER, "outcome": "string"}
)


def read_silver(namespace: Namespace) -> DataFrame:
    """Read the namespace's Silver data, one row per contact, regardless of storage layout."""
    table = get_active_silver_table(namespace)
    return (
        read_merged_silver(namespace)
        if table.spec is SILVER_BY_EVENT_DATE
        else table.read()
    )


def read_merged_silver(
    namespace: Namespace, event_dates: Collection[str] | None = None
) -> DataFrame:
    """Read `SILVER_BY_EVENT_DATE` with corrections applied, optionally limited to the `event_dates` partitions."""
    return _apply_corrections(
        namespace, namespace.table(SILVER_BY_EVENT_DATE).read(event_dates)
    )


def _apply_corrections(namespace: Namespace, silver: DataFrame) -> DataFrame:
    """Replace each given `SILVER_BY_EVENT_DATE` row with its highest-ranked correction, if it has one."""
    table = namespace.table(SILVER_CORRECTIONS)
    if not table.stored_partitions():
        return silver
    corrections = table.read()
    deduped_corrections = dedup_contacts(corrections).select(
        *CONTACT_KEYS, F.struct(*schemas.SILVER).alias("correction")
    )
    joined_df = null_safe_join(
        silver,
        broadcast_if_small(deduped_corrections, corrections.count()),
        CONTACT_KEYS,
        "left",
    )
    corrected_columns = {
        name: F.when(F.isnull("correction"), F.col(name)).otherwise(
            F.col("correction")[name]
        )
        for name in schemas.SILVER
        if name not in CONTACT_KEYS
    }
    return joined_df.withColumns(corrected_columns).drop("correction")


def merge_into_silver(
    namespace: Namespace,
    bronze_batch: DataFrame,
    on_changes: Callable[[DataFrame], None] | None = None,
) -> dict[str, int]:
    """Merge a Bronze batch into `SILVER_BY_EVENT_DATE`, and return the inserted and replaced row counts.

    No existing file is rewritten: new contacts are appended to Silver, and higher-ranked versions of existing ones to
    the corrections table. `on_changes` receives the signed rows from `compute_silver_changes` before either write, so
    delivery is at-least-once: changes may be replayed after a failure, but are never missed.

    Rows in new date partitions cannot replace anything. Unless `on_changes` needs them in the materialized changes,
    they skip the comparison, and the batch is materialized instead so that it is read only once.
    """
    table = namespace.table(SILVER_BY_EVENT_DATE).created()
    corrections_table = namespace.table(SILVER_CORRECTIONS)
    incoming_df = project_silver(valid_rows(bronze_batch))
    new_partitions_df = None
    if not on_changes:
        incoming_df, new_partitions_df = split_by_partition_existence(
            table, incoming_df
        )
    change_predicates = {
        "inserted": ~F.col("replaces"),
        "replaced": F.col("replaces") & (F.col("sign") > 0),
    }
    changes, counts = materialize_with_metrics(
        compute_silver_changes(
            _apply_corrections(
                namespace, read_merge_candidates(table, incoming_df, CONTACT_KEYS)
            ),
            incoming_df,
        ),
        **{
            change_type: F.count_if(predicate)
            for change_type, predicate in change_predicates.items()
        },
    )
    if on_changes and any(counts.values()):
        on_changes(changes)
    inserts, updates = (
        changes.filter(predicate).select(*schemas.SILVER)
        for predicate in change_predicates.values()
    )
    if new_partitions_df is not None:
        inserts = inserts.unionByName(dedup_contacts(new_partitions_df))
    if counts["inserted"] or new_partitions_df is not None:
        counts["inserted"] = table.append(table.balanced(inserts))["rows"]
    if counts["replaced"]:
        corrections_table.append(corrections_table.balanced(updates))
    log.info("merged into %s: %s", table.spec.name, counts)
    return counts


def compact_corrections(namespace: Namespace) -> None:
    """Rewrite Silver partitions that have corrections, then clear the corrections. `read_silver` output is unchanged."""
    table = namespace.table(SILVER_BY_EVENT_DATE)
    corrections_table = namespace.table(SILVER_CORRECTIONS)
    if event_dates := corrections_table.stored_partitions():
        write_metrics = table.replace_partitions(
            table.balanced(read_merged_silver(namespace, event_dates))
        )
        clear_corrections(namespace)
        log.info(
            "folded corrections into %d days of %s: %s",
            len(event_dates),
            table.spec.name,
            write_metrics,
        )


def clear_corrections(namespace: Namespace) -> None:
    corrections_table = namespace.table(SILVER_CORRECTIONS)
    if corrections_table.stored_partitions():
        corrections_table.replace(corrections_table.read([]))


def init_latest_positions(namespace: Namespace, silver: DataFrame) -> None:
    """Write each aircraft's latest report as the initial state for `upsert_latest_positions`."""
    namespace.table(LATEST_POSITIONS).replace(
        get_latest_positions(silver).withColumn("outcome", F.lit("inserted"))
    )


def upsert_latest_positions(
    namespace: Namespace, bronze_batch: DataFrame
) -> dict[str, int]:
    """Upsert each aircraft's latest position from a Bronze batch, and return the row count per outcome."""
    table = namespace.table(LATEST_POSITIONS).created()
    latest_df = get_latest_positions(project_silver(valid_rows(bronze_batch)))
    outcome_aggregates = {
        name: F.count_if(F.col("outcome") == name)
        for name in ("inserted", "updated", "kept")
    }
    counts = table.replace(
        upsert_positions(table.read().drop("outcome"), latest_df), **outcome_aggregates
    )
    log.info("upserted %s: %s", table.spec.name, counts)
    return counts


def backfill_silver(namespace: Namespace, bronze: DataFrame) -> DataFrame:
    """Backfill contacts missing from `SILVER_BY_SNAPSHOT_DATE`, up to and including its latest snapshot.

    Existing rows never change, so new files are appended to the affected partitions and no other file is touched.
    Returns one row per snapshot date, with its row counts before and after.
    """
    table = namespace.table(SILVER_BY_SNAPSHOT_DATE)
    counts_before = materialize(
        table.scan().groupBy("snapshot_date").agg(F.count("*").alias("rows_before"))
    )
    # Partition values sort by date with the null partition last, so read the last two.
    max_snapshot_time = (
        table.read(sorted(table.stored_partitions())[-2:])
        .agg(to_epoch(F.max("snapshot_ts")))
        .first()[0]
    )
    late_df = project_silver(
        valid_rows(bronze.filter(F.col("snapshot_time") <= F.lit(max_snapshot_time)))
    )
    candidates = table.read().filter(_event_date_predicate(late_df))
    write_metrics = table.append(
        table.balanced(
            unseen(late_df, candidates, TIME_FIRST_CONTACT_KEYS, dedup_sort_order())
        )
    )
    log.info("backfilled %s: %s", table.spec.name, write_metrics)

    counts_after = materialize(
        table.scan().groupBy("snapshot_date").agg(F.count("*").alias("rows_after"))
    )
    rows_added = F.col("rows_after") - F.zeroifnull("rows_before")
    return null_safe_join(
        counts_after, counts_before, ["snapshot_date"], "left"
    ).select(
        "snapshot_date",
        F.zeroifnull("rows_before").alias("rows_before"),
        rows_added.alias("rows_added"),
        "rows_after",
        (rows_added > 0).alias("rewritten"),
    )


def _event_date_predicate(reports: DataFrame) -> Column:
    """Build a predicate matching the event dates in `reports`, including null event times if it has any.

    A contact may be stored in any snapshot date partition. The plain range filter enables data skipping based on file
    statistics.
    """
    event_time = F.col("event_time")
    day = period_index("event_time", SECONDS_PER_DAY)
    days, has_null = reports.agg(
        F.collect_set(day), F.count_if(event_time.isNull()) > 0
    ).first()
    start, end = (
        from_epoch(F.lit(bound * SECONDS_PER_DAY))
        for bound in (min(days, default=0), max(days, default=0) + 1)
    )
    return event_time.between(start, end) & day.isin(
        days
    ) | event_time.isNull() & F.lit(has_null)
