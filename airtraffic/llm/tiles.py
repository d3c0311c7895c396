"""Pairwise comparison within hash buckets, without creating a row per pair or sending a skewed bucket to one task.

Each bucket is split into blocks of bounded size. A tile is a pair of blocks, `low` and `high`, which may be the same.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.llm.batches import (
    slice_by_budget,
    find_group_starts,
    concat_ranges,
    rebatch_by_group,
)

PAIRS_PER_STEP = 1 << 15

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def tile_within_blocks(df: DataFrame, salt: Column, block_rows: int) -> DataFrame:
    """Split each bucket into blocks by `salt` and assign tiles that only pair rows within the same block.

    The `members` column holds the bucket's row count.
    """
    block = F.pmod(salt, F.ceil(F.col("members") / block_rows))
    return df.withColumns({"block": block, "low": block, "high": block})


def tile_across_blocks(
    df: DataFrame,
    salt: Column,
    block_rows: int,
    settled: Column | None = None,
    settled_rows: Column | int = 0,
) -> DataFrame:
    """Replicate rows across tiles so that each pair in a bucket is compared exactly once, unless both are `settled`.

    The `members` column holds the bucket's row count.
    """
    settled = F.lit(False) if settled is None else settled
    active_blocks = F.ceil((F.col("members") - settled_rows) / block_rows)
    settled_blocks = F.ceil(F.lit(settled_rows) / block_rows)
    block = F.when(settled, active_blocks + F.pmod(salt, settled_blocks)).otherwise(
        F.pmod(salt, active_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), active_blocks + F.when(settled, 0).otherwise(settled_blocks) - 1
    )
    return (
        df.select("*", block.alias("block"), F.explode(partner_blocks).alias("partner"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("partner")
    )


def compare_tiles(
    tiled: DataFrame,
    bucket_cols: Sequence[str],
    kernel: Callable[[pa.RecordBatch, Pairs], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to batches of tiles, passing the row index pairs to compare in chunks of bounded size."""
    tile_cols = [*bucket_cols, "low", "high"]

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, tile_cols):
            yield from kernel(batch, _iter_pairs(batch, tile_cols))

    return (
        tiled.repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols, "block")
        .mapInArrow(compare_partition, schema)
    )


def _iter_pairs(batch: pa.RecordBatch, tile_cols: Sequence[str]) -> Pairs:
    block, low, high = (batch[name].to_numpy() for name in ("block", "low", "high"))
    starts = find_group_starts(batch, tile_cols)
    row_idx = np.arange(len(batch))
    sizes = np.diff(starts, append=len(batch))
    high_start = np.repeat(starts + np.add.reduceat(block == low, starts), sizes)
    first_partner = np.where(low == high, row_idx + 1, high_start)
    pair_counts = np.where(
        block == low, np.repeat(starts + sizes, sizes) - first_partner, 0
    )
    for chunk in slice_by_budget(pair_counts, PAIRS_PER_STEP):
        yield np.repeat(row_idx[chunk], pair_counts[chunk]), concat_ranges(
            first_partner[chunk], pair_counts[chunk]
        )
