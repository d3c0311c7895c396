"""Connected components, each identified by its smallest node id."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtraffic.llm.batches import rebatch_by_group
from airtraffic.operators.relational import broadcast_if_small
from airtraffic.sources.scratch import materialize, materialize_with_metrics

COMPONENT_SCHEMA = "node long, component_id long"


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return `node` and `component_id` for every node connected to a smaller id in the two-column edge list `links`.

    Uses the alternating star algorithm (Kiveris et al., 2014), with each task also merging its own edges locally.
    Edges are partitioned by their larger endpoint and each task emits a single edge per such endpoint, so the centre
    of a very large star is a hot key only in a join, where it is broadcast or split.
    """
    edges = links.toDF("node", "component_id").mapInArrow(
        lambda batches: map(_build_star_edges, batches), COMPONENT_SCHEMA
    )
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        star_edges = materialize(
            by_node.mapInArrow(
                lambda batches: map(
                    _build_star_edges, rebatch_by_group(batches, ["node"])
                ),
                COMPONENT_SCHEMA,
            )
        )
        parents, metrics = materialize_with_metrics(
            star_edges.groupBy("node").agg(
                F.min("component_id").alias("lowest"),
                F.max("component_id").alias("highest"),
            ),
            rows=F.count("*"),
            forks=F.count_if(F.col("lowest") != F.col("highest")),
        )
        parent_lookup = broadcast_if_small(
            parents.select(F.col("node").alias("component_id"), "lowest"),
            metrics["rows"],
        )
        if (
            not metrics["forks"]
            and not star_edges.join(parent_lookup, "component_id", "left_semi").count()
        ):
            return parents.select("node", F.col("lowest").alias("component_id"))
        with_grandparents = star_edges.join(parent_lookup, "component_id", "left")
        edges = with_grandparents.select(
            "node", F.coalesce("lowest", "component_id").alias("component_id")
        )


def with_components(df: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Add `component_id` and flag each component's smallest id as `kept`. Null ids have no component and are kept."""
    row_id = F.col(id_column)
    # Hash rows with a null id to spread them across partitions and avoid skew.
    join_key = F.coalesce(row_id, F.xxhash64(*df.columns))
    component_id = F.when(row_id.isNotNull(), F.coalesce("component_id", row_id))
    return df.join(components, join_key == F.col("node"), "left").select(
        *df.columns,
        component_id.alias("component_id"),
        row_id.eqNullSafe(component_id).alias("kept"),
    )


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the union-find `roots` (the smallest index connected to each index) after adding the given edges."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _build_star_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    ids, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in links.columns]),
        return_inverse=True,
    )
    roots = ids[
        merge_roots(
            np.arange(len(ids)), endpoints[: len(links)], endpoints[len(links) :]
        )
    ]
    return pa.record_batch(
        {"node": ids[roots != ids], "component_id": roots[roots != ids]}
    )
