"""Streaming Silver and Gold jobs. Run only one per namespace, as Silver by event date supports a single writer."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airtraffic.operators.clean import (
    TIME_FIRST_CONTACT_KEYS,
    project_silver,
    dedup_sort_order,
    valid_rows,
)
from airtraffic.operators.decode import to_bronze
from airtraffic.operators.quality import count_rows_by_rule
from airtraffic.plans.layers import (
    GOLD_TRAFFIC_BY_SNAPSHOT,
    SILVER,
    SILVER_BY_EVENT_DATE,
)
from airtraffic.plans.merging import append_new_rows
from airtraffic.plans.running_gold import (
    ALL_TABLES,
    TRAFFIC_BY_SNAPSHOT,
    IncrementalGoldTable,
    init_gold,
    update_gold,
)
from airtraffic.schemas import SILVER_SOURCE_COLUMNS
from airtraffic.sources.scratch import cached
from airtraffic.sources.tables import Namespace, Table
from airtraffic.streaming.runner import start_stream

log = logging.getLogger(__name__)


def clean_new_rows(
    namespace: Namespace, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate a Bronze stream into Silver, keeping the first record to arrive for each contact.

    Rows are checked against Silver itself, so duplicates are detected however far apart they arrive. Silver is
    append-only here, so it can be a source for downstream streams.
    """
    table = _migrate_silver(namespace)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        counts = count_rows_by_rule(batch_df).first().asDict()
        reports_df = project_silver(valid_rows(batch_df))
        counts["appended_rows"] = append_new_rows(
            table, reports_df, TIME_FIRST_CONTACT_KEYS, dedup_sort_order()
        )
        log.info("cleaned batch %s: %s", batch_id, counts)

    return start_stream(
        namespace,
        table.spec.name,
        bronze.select(*SILVER_SOURCE_COLUMNS),
        write_batch,
        every,
    )


def merge_new_rows(
    namespace: Namespace, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge a Bronze stream into Silver and all three Gold tables, with the same result as a full rebuild."""
    _migrate_silver(namespace, ALL_TABLES)
    source_df = bronze.select(*SILVER_SOURCE_COLUMNS)
    return start_stream(
        namespace, "silver_and_gold", source_df, partial(update_gold, namespace), every
    )


def count_new_traffic(
    namespace: Namespace, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update Silver and the Gold time series directly from a response stream, without a Bronze table.

    If a contact's earliest record arrives late, the contact is retracted from the snapshot that previously counted it.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(to_bronze(batch_df).select(*SILVER_SOURCE_COLUMNS)) as bronze_df:
            update_gold(namespace, bronze_df, batch_id, [TRAFFIC_BY_SNAPSHOT])

    _migrate_silver(namespace, [TRAFFIC_BY_SNAPSHOT])
    return start_stream(
        namespace, GOLD_TRAFFIC_BY_SNAPSHOT.name, responses, write_batch, every
    )


def _migrate_silver(
    namespace: Namespace, gold_tables: Sequence[IncrementalGoldTable] = ()
) -> Table:
    """Make Silver by event date the namespace's only Silver table, and initialize any missing running totals."""
    silver_table = namespace.table(SILVER_BY_EVENT_DATE).created()
    namespace.table(SILVER).unregister()
    uninitialized = [
        gold_table
        for gold_table in gold_tables
        if not gold_table.sums(namespace).exists()
    ]
    if uninitialized and silver_table.stored_partitions():
        init_gold(namespace, uninitialized)
    for gold_table in uninitialized:
        namespace.table(gold_table.gold).created()
    return silver_table
