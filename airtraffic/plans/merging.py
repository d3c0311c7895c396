"""Idempotent strategies for merging a batch into a partitioned table, reading and writing only affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.operators.relational import (
    first_per_key,
    null_safe_join,
    prefilter_by_keys,
)
from airtraffic.sources.scratch import materialize, materialize_with_metrics
from airtraffic.sources.tables import Table


def read_merge_candidates(
    table: Table, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the existing rows whose key appears in the batch. The key must determine the partition.

    Most batch rows usually belong to new partitions, so only the remaining rows are looked up. The batch's keys are
    read twice, so call `stage_batch` first if the batch is expensive to compute.
    """
    existing_partitions = table.stored_partitions()
    if not existing_partitions:
        return table.read([])
    overlap = {
        label: count
        for label, count in table.footprint(batch_df).items()
        if label in existing_partitions
    }
    lookup_df = batch_df.filter(table.partition_label().isin(list(overlap)))
    return prefilter_by_keys(
        table.read(overlap), lookup_df, keys, sum(overlap.values())
    )


def unseen(
    batch_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate the batch by key, keeping the first row by `order_by`, and drop existing keys, in one shuffle."""
    existing_keys_df = existing_df.select(*keys, F.lit(False).alias("is_new"))
    union_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
        existing_keys_df, allowMissingColumns=True
    )
    return (
        first_per_key(union_df, keys, [F.asc("is_new"), *order_by])
        .filter("is_new")
        .drop("is_new")
    )


def append_new_rows(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
) -> int:
    """Append the deduplicated batch rows whose keys are not yet in the table, and return the appended row count."""
    return table.append(
        table.balanced(
            unseen(
                batch_df, read_merge_candidates(table, batch_df, keys), keys, order_by
            )
        )
    )["rows"]


def stage_batch(table: Table, batch_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Materialize a batch and return it along with the table partitions that it affects."""
    staged_df, metrics = materialize_with_metrics(
        batch_df, partitions=F.collect_set(table.partition_label())
    )
    return staged_df, list(metrics["partitions"])


def split_by_partition_existence(
    table: Table, batch_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize a batch and split it into rows for existing partitions and rows for new ones (None if empty)."""
    flagged_df = batch_df.withColumn(
        "_overlaps", table.partition_label().isin(list(table.stored_partitions()))
    )
    overlaps = F.col("_overlaps")
    staged_df, metrics = materialize_with_metrics(
        flagged_df, overlapping=F.count_if(overlaps), new=F.count_if(~overlaps)
    )
    overlapping_df, new_df = (
        staged_df.filter(predicate).drop("_overlaps")
        for predicate in (overlaps, ~overlaps)
    )
    if metrics["overlapping"] < metrics["new"]:
        # Looking up these rows takes several passes, so materialize them to avoid rescanning the full batch.
        overlapping_df = materialize(overlapping_df)
    return overlapping_df, new_df if metrics["new"] else None


def merge_partitions(
    table: Table,
    batch_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the affected partitions with the result of applying `merge_fn` to their existing rows and the batch."""
    staged_df, partitions = stage_batch(table, batch_df)
    if partitions:
        table.replace_partitions(
            table.balanced(merge_fn(table.read(partitions), staged_df))
        )


def upsert(table: Table, batch_df: DataFrame, keys: Sequence[str]) -> None:
    """Insert the batch's rows, replacing any existing rows with the same key."""

    def merge_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return null_safe_join(existing_df, updates_df, keys, "left_anti").unionByName(
            updates_df
        )

    merge_partitions(table, batch_df, merge_by_key)
