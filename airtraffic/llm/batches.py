"""Utilities for processing Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A kernel's working memory is tens of times its input size, and it runs fastest when that fits in the CPU cache.
CHUNK_BYTES = 1 << 20
GROUPS_BYTES = 16 << 20
ROW_OVERHEAD_BYTES = 64
# Each task holds several off-heap copies of a batch, and the allocators retain that memory for later stages.
# At Spark's default batch size, this costs hundreds of megabytes per core with no speedup.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 512 << 10


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` for hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices, each fitting within `budget` when its last item is excluded."""
    slice_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // budget, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(sizes)])
    )


def slice_by_bytes(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split an array of strings, or of lists of 32-bit numbers, into slices of about `chunk_bytes` bytes."""
    is_list = pa.types.is_list(values.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
        .astype(np.int64)
    )
    return slice_by_budget(
        sizes * (4 if is_list else 1) + ROW_OVERHEAD_BYTES, chunk_bytes
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert strings to UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def list_array(
    values: np.ndarray | pa.Array, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def pack_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Like `list_array`, but pack each list into one binary value to avoid per-element overhead in Spark."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def unpack_binary_array(
    packed: pa.Array, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and sizes from the output of `pack_binary_array`."""
    binary_array = packed.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        np.diff(offsets) // np.dtype(dtype).itemsize,
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunked_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `kernel` one chunk at a time, regardless of Spark's batch size."""

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for chunk in slice_by_bytes(array, chunk_bytes):
                yield kernel(array[chunk])

    # Kernels are pure. The UDF is marked nondeterministic only to avoid re-evaluation per dependent filter or field.
    return F.arrow_udf(run, return_type).asNondeterministic()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch[column], chunk_bytes)
    )


def map_text_chunks(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `kernel` to the rows in chunks sized by the `text` column."""
    return rows.mapInArrow(
        lambda batches: map(kernel, split_batches(batches, "text")), schema
    )


def find_group_starts(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal keys. Keys must be non-null."""
    key_changed = [
        pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.flatnonzero(np.concatenate([[True], np.any(key_changed, axis=0)]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input on group boundaries. Unlike with `applyInArrow`, a batch can hold many small groups."""
    buffered_batches, buffered_bytes = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= GROUPS_BYTES:
            rows = pa.concat_batches(buffered_batches)
            last_group_start = find_group_starts(rows, keys)[-1]
            if last_group_start:
                yield rows[:last_group_start]
            buffered_batches = [rows[last_group_start:]]
            buffered_bytes = 0
    if any(map(len, buffered_batches)):
        yield pa.concat_batches(buffered_batches)
