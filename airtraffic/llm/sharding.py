"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket holds the documents that share its hash prefix. Starting from a single bucket, only those over the byte
limit split on their next bit. A directory, indexed by the first `global_depth` bits, maps each document to its
bucket. When the corpus grows, shards that stay within the limit keep their names and their documents.

Splits are computed from byte totals per directory slot, so the texts are shuffled only once, on write.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtraffic.functions.columns import total
from airtraffic.operators.relational import materialize_lookup, broadcast_if_small
from airtraffic.sources.scratch import materialize, materialize_with_metrics

SHARD_BYTES = 16 << 20
HASH_BITS = 62
# Extra directory bits beyond what uniformly distributed data would need. This usually avoids another pass.
SPARE_BITS = 3


@dataclass(frozen=True)
class ShardDirectory:
    """Hash directory whose `slots` maps each occupied `slot` to its bucket's `local_depth` and `overflows` flag."""

    global_depth: int
    slots: DataFrame
    has_overflow: bool


def build_directory(entries: DataFrame, max_bytes: int) -> ShardDirectory:
    """Build the directory from (`hash`, `n_bytes`) rows. An oversized bucket with only one distinct hash overflows."""
    entries, metrics = materialize_with_metrics(entries, fullest=total("n_bytes"))
    depth = 0
    while True:
        depth = min(
            depth + (metrics["fullest"] // max_bytes).bit_length() + SPARE_BITS,
            HASH_BITS,
        )
        slots, metrics = materialize_with_metrics(
            entries.groupBy(F.shiftright("hash", HASH_BITS - depth).alias("slot")).agg(
                *_bucket_aggregates("hash", "hash")
            ),
            fullest=F.max(F.when(_must_split(max_bytes), F.col("n_bytes"))),
        )
        if metrics["fullest"] is None:
            break

    # If a bucket splits, so do all its ancestors, so a slot's local depth is the number of its ancestors that split.
    ancestors = F.array(
        *(
            F.shiftright(F.col("slot") + (1 << depth), shift)
            for shift in range(1, depth + 1)
        )
    )
    paths = slots.withColumn("bucket", F.explode(ancestors))
    split_buckets = (
        paths.groupBy("bucket")
        .agg(*_bucket_aggregates("lowest", "highest"))
        .filter(_must_split(max_bytes))
    )
    slots, metrics = materialize_with_metrics(
        paths.join(
            materialize_lookup(
                split_buckets.select("bucket", F.lit(True).alias("splits"))
            ),
            "bucket",
            "left",
        )
        .groupBy("slot", (F.col("n_bytes") > max_bytes).alias("overflows"))
        .agg(F.count("splits").cast("int").alias("local_depth")),
        rows=F.count("*"),
        overflowing=F.count_if("overflows"),
    )
    return ShardDirectory(
        depth, broadcast_if_small(slots, metrics["rows"]), metrics["overflowing"] > 0
    )


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Add `n_bytes` (the UTF-8 size of `text`, 0 for null) and `shard` ("s" plus the hash prefix) to every row.

    The hash covers `doc_id` and `text`, including nulls. Rows that match on both cannot be split by hash, so if they
    exceed the limit, they go to overflow pages, named with a suffix. A shard exceeds the limit only when it holds a
    single oversized text. Other columns pass through unless their name collides with an output column. Empty input
    returns no rows.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashed = docs.drop("n_bytes", "shard").select(
        F.struct("*").alias("row"),
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", text), 64 - HASH_BITS
        ).alias("hash"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    directory = build_directory(hashed.select("hash", "n_bytes"), max_bytes)
    slot = F.shiftright("hash", HASH_BITS - directory.global_depth)
    prefix = F.left(F.lpad(F.bin("slot"), directory.global_depth, "0"), "local_depth")
    sharded = (
        hashed.withColumn("slot", slot)
        .join(directory.slots, "slot")
        .withColumn("shard", F.concat(F.lit("s"), prefix))
    )
    if directory.has_overflow:
        sharded = sharded.filter(~F.col("overflows")).union(
            _assign_overflow_pages(sharded.filter("overflows"), max_bytes)
        )
    return sharded.select("row.*", "n_bytes", "shard")


def write_shards(sharded: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write the result of `assign_shards` to a new path, with one file per `shard=<name>` partition."""
    sharded.repartition("shard").write.partitionBy("shard").format(file_format).save(
        path
    )


def _bucket_aggregates(min_col: str, max_col: str) -> list[Column]:
    return [
        F.sum("n_bytes").alias("n_bytes"),
        F.min(min_col).alias("lowest"),
        F.max(max_col).alias("highest"),
    ]


def _must_split(max_bytes: int) -> Column:
    return (F.col("n_bytes") > max_bytes) & (F.col("lowest") != F.col("highest"))


def _assign_overflow_pages(duplicates: DataFrame, max_bytes: int) -> DataFrame:
    """Assign duplicate rows to overflow pages per input partition, so that no single task has to hold them all."""
    materialized = materialize(duplicates.withColumn("reader", F.spark_partition_id()))
    row_idx = (
        F.row_number().over(
            Window.partitionBy("slot", "reader").orderBy(F.col("row").cast("string"))
        )
        - 1
    )
    page = F.floor(
        row_idx
        / F.greatest(F.floor(max_bytes / F.greatest("n_bytes", F.lit(1))), F.lit(1))
    )
    return materialized.withColumn(
        "shard", F.concat_ws("-", "shard", "reader", page)
    ).drop("reader")
