"""Shared helpers for embedding operators: vector validation and exact cosine similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.columns import is_finite
from airtraffic.llm.batches import CHUNK_BYTES


def filter_valid_vectors(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `vec_id`, `embedding`, the extra columns and `dimensions` for valid vectors with a non-null id.

    Vectors that are null, empty or zero, or contain null or non-finite components, are dropped. The rest are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    all_finite = F.forall(
        "embedding", lambda value: F.coalesce(is_finite(value), F.lit(False))
    )
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & all_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return (
        valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct("embedding", *extra_cols)).alias("least"))
        .select("vec_id", "least.*", F.size("least.embedding").alias("dimensions"))
    )


class Matrix:
    """A double-precision matrix of equal-length vectors.

    Each vector is scaled by a power of two, which preserves cosine similarity and prevents overflow on extreme values.
    """

    def __init__(self, vectors: pa.Array) -> None:
        values = (
            vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
        )
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(np.square(self.values).sum(axis=1))

    def directions(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def cosines(
        self, indices: np.ndarray, other: "Matrix", other_indices: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity of each row pair. Unlike a matrix product, equal pairs get identical results."""
        chunks = np.array_split(
            np.arange(len(indices)),
            len(indices) * self.values[0].nbytes // CHUNK_BYTES + 1,
        )
        dot_products = [
            (self.values[indices[chunk]] * other.values[other_indices[chunk]]).sum(
                axis=1
            )
            for chunk in chunks
        ]
        return np.concatenate(dot_products) / (
            self.norms[indices] * other.norms[other_indices]
        )
