"""Near-duplicate document detection using circulant MinHash, LSH banding and exact Jaccard verification.

Circulant MinHash (Li and Li, 2022) needs only two permutations. The first permutes the shingles; the second, shifted by
k positions, gives coordinate k of the signature. All coordinates of a shingle are thus one slice of one lookup table.

Documents that share a band are candidate pairs. Connected components need only a small subset of these as edges, so:

1. Documents with identical shingle sets are deduplicated.
2. Each document is compared with two likely matches from its buckets, which connects most of even a very large group.
3. In each bucket, every document outside the largest component is compared with all members of other components. This
   step covers all remaining candidates without comparing members of the largest component with each other.

Steps 2 and 3 use parity bitmaps to upper-bound the similarity, so full sets are shuffled only for likely matches.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtraffic.llm import tiles
from airtraffic.llm.batches import (
    CHUNK_BYTES,
    as_bytes,
    chunked_udf,
    distinct,
    list_array,
    struct_array,
)
from airtraffic.llm.components import find_connected_components, with_components
from airtraffic.llm.corpus import materialize_with_ids, select_id_and_text
from airtraffic.llm.words import generate_hash_multipliers, shingle_hashes, split_words
from airtraffic.operators.relational import materialize_lookup, first_per_key
from airtraffic.sources.scratch import materialize

SLOTS = 1 << 20
SHINGLES_PER_STEP = 512
TRIAL_BUCKETS = 8
TRIAL_BLOCK_ROWS = 32
BLOCK_ROWS = 256
# Bitmaps use four to eight bits per shingle, clamped to these powers of two. A smaller bitmap only loosens the bound.
PARITY_POWERS = (6, 18)


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and the LSH false negative rate for a pair exactly at the similarity threshold."""

    shingle_words: int = 5
    similarity: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.similarity <= 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(f"parameters out of range: {self}")

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.similarity**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The first permutation, and a view of the second in which column k is shifted circularly by k."""
        rng = np.random.default_rng(self.seed)
        initial_perm, ranks = (
            rng.permutation(SLOTS).astype(np.uint32) for _ in range(2)
        )
        num_hashes = self.bands * self.band_rows
        return initial_perm, sliding_window_view(
            np.resize(ranks, SLOTS + num_hashes - 1), num_hashes
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words([text.lower() for text in as_bytes(texts)])
        hashes, width = words.hashes(), self.shingle_words
        shingles = shingle_hashes(hashes, width)
        return [
            (
                distinct(shingles[start : end - width + 1])
                if end - start >= width
                else shingle_hashes(hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        initial_perm, shifted = self.permutations
        slots = initial_perm[shingles % SLOTS]
        min_hashes = np.full(shifted.shape[1], SLOTS, np.uint32)
        for start in range(0, len(slots), SHINGLES_PER_STEP):
            np.minimum(
                min_hashes,
                shifted[slots[start : start + SHINGLES_PER_STEP]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes


def find_near_duplicate_groups(
    docs: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row of `doc_id` and `text`.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by the 64-bit hashes of its
    distinct shingles, or of its whole word sequence if that is shorter than a shingle. Two documents match if the
    Jaccard similarity of their full sets meets the threshold, and the smallest id in each connected component is kept.

    Null texts and texts without words match nothing. Rows with a null id also match nothing; they are kept and have no
    component. Rows that share an id are treated as one document with the matches of all their texts. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    sketch_udf = chunked_udf(
        partial(_compute_sketches, method),
        "n_shingles long, fingerprint binary, buckets array<long>",
    )
    sketches = materialize(
        texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    canonical_docs = materialize(
        valid_sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("original"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
    )
    duplicate_edges = valid_sketches.join(
        canonical_docs.filter(F.col("copies") > 1), "fingerprint"
    ).select("doc_id", "original")

    suspects = _find_candidate_docs(texts, canonical_docs, method)
    initial_components = find_connected_components(
        _verify_pairs(_promising_pairs(suspects, method), suspects, method)
    )
    remaining_edges = _verify_pairs(
        _find_cross_component_pairs(suspects, initial_components, method),
        suspects,
        method,
    )
    components = find_connected_components(
        initial_components.union(remaining_edges).union(duplicate_edges)
    )
    return with_components(
        sketches.select("doc_id", "n_shingles"), "doc_id", components
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by `find_near_duplicate_groups`, with all columns, deduplicated on id and text."""
    status_counts = (
        find_near_duplicate_groups(docs, method)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
    )
    affected, affected_ids = materialize_with_ids(
        status_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    _, repeated_ids = materialize_with_ids(affected.filter("kept"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    repeated_rows = rows.join(repeated_ids, "doc_id", "left_semi")
    deduplicated = first_per_key(
        repeated_rows, ["doc_id", "row.text"], [F.col("row").cast("string")]
    )
    return (
        rows.join(affected_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def _compute_sketches(method: MinHash, texts: pa.Array) -> pa.Array:
    sets = method.shingle_sets(texts)
    signatures = np.array([method.signature(shingles) for shingles in sets], np.uint64)
    buckets = (
        (signatures * generate_hash_multipliers(signatures.shape[1], method.seed))
        .reshape(-1, method.band_rows)
        .sum(axis=1)
    )
    return struct_array(
        n_shingles=pa.array(map(len, sets), pa.int64()),
        fingerprint=pa.array(
            [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets]
        ),
        buckets=list_array(buckets.view(np.int64), [method.bands] * len(sets)),
    )


def _find_candidate_docs(
    texts: DataFrame, canonical_docs: DataFrame, method: MinHash
) -> DataFrame:
    """Return documents that share an LSH bucket, with those buckets. Only their shingle sets are materialized."""
    bucket_entries = canonical_docs.select(
        F.col("original").alias("doc_id"), F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        bucket_entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    doc_buckets, candidate_ids = materialize_with_ids(
        bucket_entries.join(shared_buckets.hint("merge"), "bucket")
        .groupBy("doc_id")
        .agg(F.array_agg(F.struct("bucket", "members")).alias("shared"))
    )
    features_udf = chunked_udf(
        partial(_compute_shingle_features, method),
        "size long, parity binary, shingles array<long>",
    )
    candidates = (
        texts.join(candidate_ids, "doc_id", "left_semi")
        .distinct()
        .join(doc_buckets, "doc_id")
    )
    return materialize(
        candidates.withColumn("set", features_udf("text")).select(
            "doc_id", "shared", "set.*"
        )
    )


def _compute_shingle_features(method: MinHash, texts: pa.Array) -> pa.Array:
    sets = method.shingle_sets(texts)
    sizes = np.array([len(shingles) for shingles in sets])
    flat = np.concatenate(sets).view(np.int64)
    return struct_array(
        size=sizes,
        parity=pa.array(map(_parity_bitmap, sets)),
        shingles=list_array(flat, sizes),
    )


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is at most the size of the symmetric difference of their sets.
    """
    num_bits = 1 << min(
        max(len(shingles).bit_length() + 2, PARITY_POWERS[0]), PARITY_POWERS[1]
    )
    flip_counts = np.bincount(
        ((shingles >> 32) % num_bits).view(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def _build_jaccard_upper_bound(
    rows: pa.RecordBatch,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that maps pairs of row indices to upper bounds on their Jaccard similarity."""
    sizes = rows["size"].to_numpy()
    bitmaps = np.array(rows["parity"].to_pylist(), object)
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    # Build one table per width: bitmaps of that width, followed by double-width bitmaps XOR-folded to match.
    tables = {}
    native_row = np.zeros_like(widths)
    folded_row = np.zeros_like(widths)
    for width in distinct(widths).tolist():
        native, wider = np.flatnonzero(widths == width), np.flatnonzero(
            widths == 2 * width
        )
        native_row[native], folded_row[wider] = np.arange(len(native)), len(
            native
        ) + np.arange(len(wider))
        whole, halves = (
            np.frombuffer(b"".join(bitmaps[idx]), np.uint64).reshape(-1, width // 8)
            for idx in (native, wider)
        )
        tables[width] = np.concatenate([whole, halves[0::2] ^ halves[1::2]])

    def upper_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        small, large = np.where(
            sizes[left] <= sizes[right], [left, right], [right, left]
        )
        min_diff = sizes[large] - sizes[small]
        large_row = np.where(
            widths[large] == widths[small], native_row[large], folded_row[large]
        )
        for width, table in tables.items():
            comparable = np.flatnonzero(
                (widths[small] == width) & (widths[large] <= 2 * width)
            )
            for chunk in np.array_split(
                comparable, len(comparable) * width // CHUNK_BYTES + 1
            ):
                diff_bits = np.bitwise_count(
                    table[native_row[small[chunk]]] ^ table[large_row[chunk]]
                )
                min_diff[chunk] = np.maximum(
                    min_diff[chunk], diff_bits.sum(axis=1, dtype=np.int64)
                )
        total_size = sizes[left] + sizes[right]
        return (total_size - min_diff) / np.maximum(total_size + min_diff, 1)

    return upper_bound


def _promising_pairs(suspects: DataFrame, method: MinHash) -> DataFrame:
    """Pair each document with two likely matches: the one with the highest similarity bound and the smallest id.

    Only a few members of a few of the document's buckets are considered.
    """

    def select_peers(
        rows: pa.RecordBatch, pairs: tiles.Pairs
    ) -> Iterator[pa.RecordBatch]:
        ids = rows["doc_id"].to_numpy()
        upper_bound = _build_jaccard_upper_bound(rows)
        max_bound = np.zeros(len(ids))
        closest = ids.copy()
        smallest = ids.copy()
        for left, right in pairs:
            bound = upper_bound(left, right)
            may_match = bound >= method.similarity
            bound = bound[may_match]
            for idx, peer_ids in (
                (left[may_match], ids[right[may_match]]),
                (right[may_match], ids[left[may_match]]),
            ):
                np.minimum.at(smallest, idx, peer_ids)
                np.maximum.at(max_bound, idx, bound)
                closest[idx[bound == max_bound[idx]]] = peer_ids[
                    bound == max_bound[idx]
                ]
        yield pa.record_batch(
            {
                "doc_id": ids,
                "bound": max_bound,
                "closest": closest,
                "smallest": smallest,
            }
        ).filter(max_bound > 0)

    members = suspects.select(
        "doc_id",
        "size",
        "parity",
        F.inline(F.slice(F.sort_array("shared"), 1, TRIAL_BUCKETS)),
    )
    tiled = tiles.tile_within_blocks(
        members, F.xxhash64("doc_id", "bucket"), TRIAL_BLOCK_ROWS
    )
    tile_peers = tiles.compare_tiles(
        tiled,
        ["bucket"],
        select_peers,
        "doc_id long, bound double, closest long, smallest long",
    )
    peers = tile_peers.groupBy("doc_id").agg(
        F.array(F.max_by("closest", "bound"), F.min("smallest")).alias("peers")
    )
    return peers.select("doc_id", F.explode("peers").alias("peer"))


def _find_cross_component_pairs(
    suspects: DataFrame, components: DataFrame, method: MinHash
) -> DataFrame:
    """Return all pairs that share a bucket, belong to different components and pass the parity bitmap filter."""

    def filter_pairs(
        rows: pa.RecordBatch, pairs: tiles.Pairs
    ) -> Iterator[pa.RecordBatch]:
        ids = rows["doc_id"].to_numpy()
        component_ids = rows["component_id"].to_numpy()
        upper_bound = _build_jaccard_upper_bound(rows)
        for left, right in pairs:
            is_cross_component = component_ids[left] != component_ids[right]
            left = left[is_cross_component]
            right = right[is_cross_component]
            may_match = upper_bound(left, right) >= method.similarity
            yield pa.record_batch(
                {"doc_id": ids[left[may_match]], "peer": ids[right[may_match]]}
            )

    labelled = materialize(
        with_components(suspects.drop("shingles"), "doc_id", components)
    )
    members = labelled.select(
        "doc_id",
        "component_id",
        "size",
        "parity",
        F.explode("shared.bucket").alias("bucket"),
    )
    component_sizes = members.groupBy(
        "bucket", F.col("component_id").alias("bulk")
    ).agg(F.count("*").alias("bulk_rows"))
    multi_component_buckets = (
        component_sizes.groupBy("bucket")
        .agg(
            F.sum("bulk_rows").alias("members"),
            F.max(F.struct("bulk_rows", "bulk")).alias("largest"),
        )
        .select("bucket", "members", "largest.*")
        .filter(F.col("bulk_rows") < F.col("members"))
    )
    tiled = tiles.tile_across_blocks(
        members.join(materialize_lookup(multi_component_buckets), "bucket"),
        F.xxhash64("doc_id"),
        BLOCK_ROWS,
        settled=F.col("component_id") == F.col("bulk"),
        settled_rows=F.col("bulk_rows"),
    )
    return tiles.compare_tiles(
        tiled, ["bucket"], filter_pairs, "doc_id long, peer long"
    )


def _verify_pairs(
    candidate_pairs: DataFrame, suspects: DataFrame, method: MinHash
) -> DataFrame:
    """Return the distinct pairs whose exact Jaccard similarity meets the threshold, using integer arithmetic."""
    pairs = candidate_pairs.select(
        F.least("doc_id", "peer").alias("one"),
        F.greatest("doc_id", "peer").alias("other"),
    )
    pairs = pairs.filter(F.col("one") < F.col("other")).distinct()
    for side in ("other", "one"):
        sets = suspects.select(
            F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set")
        )
        pairs = pairs.join(sets.hint("merge"), side)
    threshold = Fraction(method.similarity).limit_denominator(1_000_000)
    intersection_size = F.size(F.array_intersect("one_set", "other_set")).cast("long")
    total_size = F.size("one_set").cast("long") + F.size("other_set")
    is_similar = (
        intersection_size * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
    return pairs.filter(is_similar).select("one", "other")
