"""Relational building blocks that several operators share."""

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtraffic.functions.columns import all_of
from airtraffic.sources.scratch import materialize_with_metrics

# Both limits keep a broadcast to a few tens of megabytes: rows of up to a hundred bytes, or 8-byte hashes.
BROADCAST_ROWS = 200_000
BROADCAST_HASHES = 2_000_000


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count: int = 1
) -> DataFrame:
    """Return the first `count` rows per key, treating null keys as equal.

    Spark also applies the limit before the shuffle, so each task emits at most `count` rows even for a skewed key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") <= count)
        .drop("_place")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe key equality, keeping the left side's key columns.

    A null-safe comparison makes Spark shuffle even an input that is already partitioned by the join keys, so it is
    used only if a key is nullable.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    equal = (
        F.equal_null if any(left.schema[key].nullable for key in keys) else operator.eq
    )
    join_condition = all_of(
        equal(F.col(key), F.col(right_key)) for key, right_key in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def is_broadcastable(row_count: int) -> bool:
    """Return whether a narrow DataFrame with `row_count` rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a narrow DataFrame within the row limit, or a sort-merge join otherwise."""
    return F.broadcast(rows) if is_broadcastable(row_count) else rows.hint("merge")


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize and count the narrow lookup side of a join whose other side may be skewed.

    A small lookup is broadcast. Otherwise both sides feed the join directly from a shuffle, which is the only plan
    shape in which adaptive query execution (AQE) splits a skewed key across tasks.
    """
    lookup_df, metrics = materialize_with_metrics(rows, rows=F.count("*"))
    return broadcast_if_small(lookup_df, metrics["rows"])


def prefilter_by_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str], batch_row_count: int
) -> DataFrame:
    """Prefilter `rows` to a superset of those whose key occurs in `batch`, without a shuffle.

    For a small batch, this is a broadcast semi join on key hashes. For a large batch, all rows are returned.
    """
    if batch_row_count > BROADCAST_HASHES:
        return rows
    key_hashes = F.broadcast(batch.select(F.xxhash64(*keys).alias("_hash")))
    return rows.join(key_hashes, F.xxhash64(*keys) == F.col("_hash"), "left_semi")


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row.

    With a plain `withColumns`, Spark would inline their expressions into every downstream filter that uses them.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )
