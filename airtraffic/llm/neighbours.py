"""Exact nearest neighbour search by cosine similarity, using a block matrix join over int8-quantised vectors.

Each pair of query and candidate blocks is processed in one task, where dot products of int8 codes estimate all cosines
within a known error bound. Only pairs that the bound cannot prune are rescored in double precision and pushed to the
query's top-k heap. True neighbours are never pruned, so the result matches a brute-force search.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from airtraffic.functions.columns import total
from airtraffic.llm.vectors import Matrix, filter_valid_vectors
from airtraffic.sources.scratch import materialize_with_metrics

TILE_QUERIES = 256
TILE_CANDIDATES = 2048
CODE_RANGE = 127
# Tolerance for floating-point rounding in the estimates and bounds themselves.
ROUNDING_SLACK = 1e-9


@dataclass(frozen=True)
class Quantised:
    """Unit vectors approximated as `codes` times `scales`, with the L2 norm of each quantisation error in `errors`."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> "Quantised":
        scales = np.abs(unit_vectors).max(axis=1) / CODE_RANGE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def __getitem__(self, rows: slice) -> "Quantised":
        return Quantised(self.codes[rows], self.scales[rows], self.errors[rows])

    def cosine_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each pair's cosine similarity, using the Cauchy-Schwarz inequality."""
        # BLAS has no integer matrix product, but floats sum integers exactly as long as they fit in the mantissa.
        dtype = (
            np.float32 if self.codes.shape[1] * CODE_RANGE**2 < 2**24 else np.float64
        )
        estimates = (self.codes.astype(dtype) @ other.codes.astype(dtype).T) * np.outer(
            self.scales, other.scales
        )
        margins = np.outer(1 + self.errors, 1 + other.errors) - (1 - ROUNDING_SLACK)
        return estimates - margins, estimates + margins


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    values_per_block: int = 1 << 21,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` candidates by cosine similarity.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Ties go to the smaller id. A query never
    matches its own id or a vector of a different dimension, and gets fewer than `k` rows if there are too few
    candidates. Inputs are filtered by `filter_valid_vectors`, leaving one vector per id, and empty input returns no
    rows. Each block holds about `values_per_block` vector elements.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (queries, query_metrics), (candidates, candidate_metrics) = (
        materialize_with_metrics(filter_valid_vectors(df), values=total("dimensions"))
        for df in (queries, candidates)
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    query_blocks = query_metrics["values"] // values_per_block + 1
    candidate_blocks = max(
        candidate_metrics["values"] // values_per_block + 1,
        math.ceil(parallelism / query_blocks),
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> GroupedData:
        block_exprs = {
            block_col: F.pmod(F.hash("vec_id"), num_blocks),
            other_col: F.sequence(F.lit(0), F.lit(num_other_blocks - 1)),
        }
        replicated = df.withColumns(block_exprs).withColumn(
            other_col, F.explode(other_col)
        )
        return replicated.groupBy("dimensions", "query_block", "candidate_block")

    block_results = (
        group_by_block_pair(
            queries, "query_block", query_blocks, "candidate_block", candidate_blocks
        )
        .cogroup(
            group_by_block_pair(
                candidates,
                "candidate_block",
                candidate_blocks,
                "query_block",
                query_blocks,
            )
        )
        .applyInArrow(
            lambda left, right: _search_block(left, right, k),
            "query_id long, vec_id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return block_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    heaps = (
        _build_top_k_heaps(queries, candidates, k)
        if len(queries) and len(candidates)
        else []
    )
    return pa.Table.from_pylist(
        [
            {"query_id": query_id, "vec_id": -negated_id, "score": score}
            for query_id, heap in zip(queries["vec_id"].to_pylist(), heaps)
            for score, negated_id in heap
        ],
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ),
    )


def _build_top_k_heaps(
    queries: pa.Table, candidates: pa.Table, k: int
) -> list[list[tuple[float, int]]]:
    """Return a min-heap of `(score, -vec_id)` entries for each query's top `k` candidates."""
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_matrix, candidate_matrix = (
        Matrix(table["embedding"].combine_chunks()) for table in (queries, candidates)
    )
    query_codes = Quantised.of(query_matrix.directions())
    candidate_codes = Quantised.of(candidate_matrix.directions())
    heaps = [[] for _ in query_ids]
    thresholds = np.full(len(query_ids), -2.0)
    for row_start in range(0, len(query_ids), TILE_QUERIES):
        for col_start in range(0, len(candidate_ids), TILE_CANDIDATES):
            rows = slice(row_start, row_start + TILE_QUERIES)
            columns = slice(col_start, col_start + TILE_CANDIDATES)
            lower, upper = query_codes[rows].cosine_bounds(candidate_codes[columns])
            is_self_match = query_ids[rows, None] == candidate_ids[columns]
            lower[is_self_match] = upper[is_self_match] = -np.inf
            if lower.shape[1] >= k:
                thresholds[rows] = np.maximum(
                    thresholds[rows], np.partition(lower, -k)[:, -k]
                )
            query_idx, candidate_idx = np.nonzero(
                upper >= thresholds[rows, None]
            ) + np.array([[row_start], [col_start]])
            scores = query_matrix.cosines(query_idx, candidate_matrix, candidate_idx)
            # Many identical vectors can all pass pruning, so push only each query's top k from this tile.
            order = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))
            top_k = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
            ]
            for idx, score, vec_id in zip(
                query_idx[top_k].tolist(),
                scores[top_k].tolist(),
                candidate_ids[candidate_idx[top_k]].tolist(),
            ):
                heap = heaps[idx]
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                    heap, (score, -vec_id)
                )
                if len(heap) == k:
                    thresholds[idx] = max(thresholds[idx], heap[0][0])
    return heaps
