"""Pack small fixed-width records of longs by bucket (the `lot` column), so Spark shuffles many records per row."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airtraffic.llm.batches import (
    pack_binary_array,
    unpack_binary_array,
    rebatch_by_group,
)

PACKED_SCHEMA = "lot long, records binary"


def hash_to_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition uniformly distributed 64-bit hashes into `num_buckets` buckets, preserving signed hash order."""
    return ((hashes.view(np.int64) >> 32) + (1 << 31)) * num_buckets >> 32


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def pack_records(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack each run of consecutive records with the same bucket id into one row."""
    starts, sizes = find_equal_runs(bucket_ids)
    return pa.record_batch(
        {
            "lot": bucket_ids[starts],
            "records": pack_binary_array(records.ravel(), sizes * records.shape[1]),
        }
    )


def unpack_records(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `pack_records` into records of `width` longs each and their bucket ids."""
    values, sizes = unpack_binary_array(batch["records"], np.int64)
    return values.reshape(-1, width), batch["lot"].to_numpy().repeat(sizes // width)


def map_buckets(
    packed: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by bucket and apply `func` to batches that each hold all packed rows of a few buckets."""
    partitioned = packed.repartition("lot").sortWithinPartitions("lot")
    return partitioned.mapInArrow(
        lambda batches: (
            result
            for batch in rebatch_by_group(batches, ["lot"])
            for result in func(batch)
        ),
        schema,
    )


def explode_records(packed: DataFrame, *column_names: str) -> DataFrame:
    """Explode packed rows into one row per record."""
    return packed.select("lot", "records").mapInArrow(
        lambda batches: (
            pa.record_batch(
                list(unpack_records(batch, len(column_names))[0].T), list(column_names)
            )
            for batch in batches
        ),
        ", ".join(f"{name} long" for name in column_names),
    )
