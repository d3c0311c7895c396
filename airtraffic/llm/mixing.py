"""Mix sources according to target weights, where a document may belong to several sources.

Documents with the same set of sources (their membership pattern) are interchangeable. Spark aggregates the word count
of each pattern. A minimum-cost flow then allocates these words to the source quotas. Each additional epoch over a
pattern costs more than the previous one, so shared documents are assigned where they reduce repetition most. Finally,
whole documents are sampled from each pattern in a seeded order until its allocation is filled.
"""

import json
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.llm.batches import find_group_starts, list_array
from airtraffic.llm.words import word_count

# Each pattern is hashed into buckets of about this size. Buckets are sampled independently, so no task has to process
# an entire source.
DOCUMENTS_PER_BUCKET = 2048
WORDS_PER_BUCKET = 1 << 20

Source = str | None
SourcePattern = tuple[Source, ...]
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixPlan:
    """Word counts per source and per pattern, and the words allocated from each pattern to its sources (`flows`)."""

    source_sizes: dict[Source, int]
    targets: dict[Source, float]
    pattern_sizes: dict[SourcePattern, int]
    pattern_documents: dict[SourcePattern, int]
    flows: dict[SourcePattern, dict[Source, int]]


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to the target weights, returning each row zero or more times with all its columns.

    Requires `doc_id`, `source` and `text`. A document's size is its word count. See `plan_mix` and `select_documents`
    for edge cases.
    """
    sized_docs = docs.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        F.struct("*").alias("document"),
    )
    selected = select_documents(
        sized_docs, plan_mix(sized_docs, weights, fraction, max_epochs), seed
    )
    return selected.select("document", F.explode("credited")).select("document.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    max_patterns: int = 200_000,
) -> MixPlan:
    """Plan a mix of `fraction` times the total word count, from rows with a `size` and a `source` (a name or an array).

    `weights` is either a mapping, where missing sources have zero weight, or a function that builds one from all
    sources in code point order. Null is a separate source and sorts last. An empty array is treated as the null source,
    and a null size as 0. No document is selected more than `max_epochs` times. The plan has one entry per pattern,
    never per document; more than `max_patterns` patterns raise a `ValueError`.
    """
    pattern_stats = docs.groupBy(_source_pattern(docs).alias("pattern")).agg(
        F.sum(_document_size()).alias("words"), F.count("*").alias("docs")
    )
    pattern_rows = pattern_stats.orderBy("pattern").limit(max_patterns + 1).collect()
    if len(pattern_rows) > max_patterns:
        raise ValueError(
            f"more than {max_patterns} membership patterns; use coarser sources or raise max_patterns"
        )
    patterns = {tuple(json.loads(row["pattern"])): row for row in pattern_rows}
    pattern_sizes = {pattern: row["words"] for pattern, row in patterns.items()}
    source_sizes = Counter()
    for pattern, num_words in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, num_words))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    limits = {
        source: max_epochs * num_words for source, num_words in source_sizes.items()
    }
    targets = allocate_quotas(
        Fraction(fraction) * sum(pattern_sizes.values()), weights, limits
    )
    flows = min_cost_flow(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        max_epochs,
    )
    doc_counts = {pattern: row["docs"] for pattern, row in patterns.items()}
    return MixPlan(dict(source_sizes), targets, pattern_sizes, doc_counts, flows)


def allocate_quotas(
    budget: Fraction, weights: Mapping[Source, float], limits: Mapping[Source, int]
) -> dict[Source, float]:
    """Split a word budget by weight, capping each source at its limit and redistributing the excess to the others."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in limits if weights.get(source)
    }
    targets = dict.fromkeys(limits, 0.0)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: limits[source] / active_weights[source]
    ):
        target = min(budget * active_weights[source] / remaining_weight, limits[source])
        targets[source], budget, remaining_weight = (
            float(target),
            budget - target,
            remaining_weight - active_weights[source],
        )
    return targets


def min_cost_flow(
    capacities: Mapping[SourcePattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
) -> dict[SourcePattern, dict[Source, int]]:
    """Fill the quotas as far as possible at minimum cost, using successive shortest paths.

    Each pattern has one arc per epoch, with increasing cost, and all other arcs have zero cost. A shortest augmenting
    path thus uses the earliest epoch that has one, and the result is optimal for any convex repetition cost.
    """
    remaining_quotas = dict(quotas)
    inflows = defaultdict(Counter)
    for _ in range(max_epochs):
        # Process patterns with fewer sources first to reduce rerouting.
        for pattern in sorted(capacities, key=len):
            residual = capacities[pattern]
            while residual and (
                path := _find_augmenting_path(pattern, inflows, remaining_quotas)
            ):
                reverse_arcs = [
                    (supplier, source) for (_, source), (supplier, _) in pairwise(path)
                ]
                bottleneck = min(
                    residual,
                    remaining_quotas[path[-1][1]],
                    *(inflows[source][supplier] for supplier, source in reverse_arcs),
                )
                for arcs, delta in ((path, bottleneck), (reverse_arcs, -bottleneck)):
                    for supplier, source in arcs:
                        inflows[source][supplier] += delta
                residual -= bottleneck
                remaining_quotas[path[-1][1]] -= bottleneck
    return {
        pattern: {source: inflows[source][pattern] for source in pattern}
        for pattern in capacities
    }


def _find_augmenting_path(
    start: SourcePattern,
    inflows: Mapping[Source, Counter],
    remaining_quotas: Mapping[Source, int],
) -> list[tuple[SourcePattern, Source]]:
    """Find a path of arcs to a source with unmet quota, using breadth-first search.

    Each pattern after the first reroutes flow away from the previous source on the path.
    """
    paths = {source: [(start, source)] for source in start}
    queue = deque(start)
    while queue:
        source = queue.popleft()
        if remaining_quotas[source]:
            return paths[source]
        for supplier in +inflows[source]:
            for next_source in supplier:
                if next_source not in paths:
                    paths[next_source] = [*paths[source], (supplier, next_source)]
                    queue.append(next_source)
    return []


def select_documents(docs: DataFrame, plan: MixPlan, seed: int = 0) -> DataFrame:
    """Return all rows the plan was built for, adding `copies`, `taken` (words) and `credited` (source of each copy).

    Documents are never split, and copy counts within a pattern differ by at most one. Which documents get the extra
    copy depends only on the seed and the rows, so the result is deterministic. Rows without words get no copies.
    Duplicate rows and rows with a null id are treated as ordinary documents. Other columns pass through unless their
    name collides with an output column, and empty input returns no rows.
    """
    allocations = pa.Table.from_pylist(
        [
            {
                "sources": pattern,
                "flows": list(plan.flows[pattern].values()),
                "words": num_words,
                "lots": max(
                    plan.pattern_documents[pattern] // DOCUMENTS_PER_BUCKET,
                    num_words // WORDS_PER_BUCKET,
                    1,
                ),
            }
            for pattern, num_words in plan.pattern_sizes.items()
        ],
        pa.schema(
            {
                "sources": pa.list_(pa.string()),
                "flows": pa.list_(pa.int64()),
                "words": pa.int64(),
                "lots": pa.int64(),
            }
        ),
    )
    allocations = docs.sparkSession.createDataFrame(allocations).withColumn(
        "pattern", F.to_json("sources")
    )
    rows = docs.drop("copies", "taken", "credited").select(
        F.struct("*").alias("row"),
        _source_pattern(docs).alias("pattern"),
        _document_size().alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", _document_size()).alias("draw"),
    )
    sorted_rows = (
        rows.join(F.broadcast(allocations), "pattern")
        .withColumn("lot", F.pmod("draw", "lots"))
        .repartition("pattern", "lot")
        .sortWithinPartitions("pattern", "lot", "draw", F.col("row").cast("string"))
    )
    schema = rows.select(
        "row", "size", F.lit(None).cast("array<string>").alias("credited")
    ).schema
    selected = sorted_rows.mapInArrow(
        lambda batches: map(_select_from_bucket, _iter_buckets(batches)), schema
    )
    copies = F.size("credited")
    return selected.select(
        "row.*",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "credited",
    )


def _source_pattern(docs: DataFrame) -> Column:
    is_array = docs.select("source").dtypes[0][1].startswith("array")
    sources = (F.col("source") if is_array else F.array("source")).cast("array<string>")
    return F.when(
        F.size(sources) > 0, F.to_json(F.array_sort(F.array_distinct(sources)))
    ).otherwise("[null]")


def _document_size() -> Column:
    return F.greatest(F.col("size").cast("long"), F.lit(0))


def _iter_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per bucket, splitting buckets that are oversized because of duplicate rows."""
    keys = ["pattern", "lot"]
    max_rows = 4 * DOCUMENTS_PER_BUCKET
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise([*find_group_starts(batch, keys), len(batch)])
    )
    for _, parts in groupby(runs, lambda run: [run[key][0].as_py() for key in keys]):
        buffer = []
        for part in parts:
            rows = pa.concat_batches([*buffer, part])
            while len(rows) > max_rows:
                yield rows[:max_rows]
                rows = rows[max_rows:]
            buffer = [rows]
        yield from buffer


def _select_from_bucket(rows: pa.RecordBatch) -> pa.RecordBatch:
    sizes = rows["size"].to_numpy()
    flows = rows["flows"][0].as_py()
    num_words = max(rows["words"][0].as_py(), 1)
    epochs, remainder = divmod(sum(flows), num_words)
    copies = (epochs + _first_fit(sizes, remainder / num_words * sizes.sum())) * (
        sizes > 0
    )
    # Assign each source a contiguous range of the concatenated copies, proportional to its flow.
    lengths = sizes.repeat(copies)
    midpoints = (lengths.cumsum() - lengths / 2) / max(lengths.sum(), 1)
    assigned_sources = rows["sources"][0].values.take(
        np.searchsorted(np.cumsum(flows) / max(sum(flows), 1), midpoints)
    )
    return rows.select(["row", "size"]).append_column(
        "credited", list_array(assigned_sources, copies)
    )


def _first_fit(sizes: np.ndarray, capacity: float) -> np.ndarray:
    """Greedily select items that fit, then add the smallest remaining one if the total gets closer to `capacity`."""
    selected = np.zeros(len(sizes), bool)
    for idx, size in enumerate(sizes.tolist()):
        if size <= capacity:
            selected[idx], capacity = True, capacity - size
    smallest_idx = np.where(selected, np.inf, sizes).argmin()
    selected[smallest_idx] |= sizes[smallest_idx] < 2 * capacity
    return selected
