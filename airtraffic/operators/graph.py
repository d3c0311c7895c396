"""Graph algorithms built on joins and aggregations. Lineage is truncated via the shared checkpoint directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtraffic.operators.relational import materialize_lookup
from airtraffic.sources.scratch import (
    materialize,
    materialize_with_metrics,
    without_size_estimate,
)

STEPS_PER_CHECKPOINT = 5


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node connected to another node in the two-column `edge_list`.

    Each component is identified by an arbitrary but deterministic member. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): every node merges into the neighbour with the lowest hash, which shrinks the graph by a
    constant factor per iteration. Even a long chain therefore takes a logarithmic number of ever cheaper iterations.
    """
    source, target = edge_list.columns
    edges = edge_list.select(
        F.stack(F.lit(2), source, target, target, source).alias("node", "peer")
    )
    mappings = []
    while True:
        edges, metrics = materialize_with_metrics(
            edges.filter(F.col("node") != F.col("peer")).distinct(), rows=F.count("*")
        )
        if not metrics["rows"]:
            break
        edges = without_size_estimate(edges)
        mapping = materialize_lookup(_choose_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        # Edges are symmetric, so two rounds of relabelling one endpoint and reversing the edge relabel both endpoints.
        for _ in range(2):
            edges = edges.join(mapping, "node").select(
                F.col("peer").alias("node"), F.col("component").alias("peer")
            )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = mapping.join(
            components.toDF("component", "merged_into"), "component", "left"
        )
        components = resolved.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidates = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"), F.col(endpoint).alias("id")
        )
        for endpoint in ("node", "peer")
    )
    return edges.groupBy("node").agg(
        F.min(F.least(*candidates))["id"].alias("component")
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over edges with `source`, `target` and `weight` columns.

    Returns `node`, `outgoing`, `incoming` and `score`. Dangling nodes (those without outgoing edges) all distribute
    their score uniformly, so between iterations they are collapsed into one supernode with an edge to every node.
    Each iteration is then one join and one sum, with no global aggregation.
    """
    edges = materialize(edges)
    endpoints = F.array(
        F.struct(
            F.col("source").alias("node"),
            F.col("weight").alias("outgoing"),
            F.lit(0).alias("incoming"),
        ),
        F.struct(
            F.col("target").alias("node"),
            F.lit(0).alias("outgoing"),
            F.col("weight").alias("incoming"),
        ),
    )
    is_dangling = F.col("outgoing") == 0
    nodes, metrics = materialize_with_metrics(
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.sum("outgoing").alias("outgoing"), F.sum("incoming").alias("incoming")),
        size=F.count("*"),
        dead_ends=F.count_if(is_dangling),
        pool=F.min_by("node", "outgoing"),
    )
    uniform_share = 1 / max(metrics["size"], 1)
    # The supernode reuses the ID of a dangling node. If there are none, its edges carry only the teleport term.
    supernode_id = F.lit(metrics["pool"]).cast(nodes.schema["node"].dataType)
    collapsed_id = F.when(is_dangling, supernode_id).otherwise(F.col("node"))
    node_mapping = nodes.select(
        F.col("node").alias("target"), collapsed_id.alias("holder")
    )
    edge_transitions = (
        edges.join(nodes.select(F.col("node").alias("source"), "outgoing"), "source")
        .join(node_mapping, "target")
        .withColumns({"share": F.col("weight") / F.col("outgoing"), "jump": F.lit(0.0)})
        .drop("weight", "outgoing")
    )
    supernode_transitions = node_mapping.withColumns(
        {
            "source": supernode_id,
            "share": F.lit(uniform_share if metrics["dead_ends"] else 0.0),
            "jump": F.lit((1 - damping) * uniform_share),
        }
    )
    transitions = materialize(edge_transitions.unionByName(supernode_transitions))
    new_score = F.sum(damping * F.col("share") * F.col("score") + F.col("jump")).alias(
        "score"
    )

    ranks = node_mapping.groupBy(F.col("holder").alias("source")).agg(
        (F.count("*") * uniform_share).alias("score")
    )
    for iteration in range(1, iterations):
        ranks = (
            transitions.join(ranks.hint("merge"), "source")
            .groupBy("holder")
            .agg(new_score)
            .toDF("source", "score")
        )
        if iteration % STEPS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
    final_ranks = (
        transitions.join(ranks.hint("merge"), "source")
        .groupBy(F.col("target").alias("node"))
        .agg(new_score)
    )
    return nodes.join(final_ranks, "node")
