"""Near-duplicate embedding detection using iterative quantisation and multi-index hashing.

Iterative quantisation (Gong and Lazebnik, 2011) learns rotations under which the signs of centred vectors form balanced
binary codes with low quantisation error. Each code is split into substrings, one key per hash table (Norouzi, Punjani
and Fleet, 2012). Candidate pairs that share a key and lie within a Hamming radius are verified on the original vectors.

Every matching pair must be counted, so the cost is quadratic in the size of a cluster of similar but distinct vectors.
That work is distributed over tiles of bounded size, each returning only a count and one edge per vector.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtraffic.llm import tiles
from airtraffic.llm.batches import chunked_udf, distinct, list_array
from airtraffic.llm.components import (
    merge_roots,
    find_connected_components,
    with_components,
)
from airtraffic.llm.corpus import materialize_and_release
from airtraffic.llm.vectors import Matrix, filter_valid_vectors
from airtraffic.operators.relational import broadcast_if_small, prefilter_by_keys
from airtraffic.sources.scratch import materialize

ROTATION_ITERATIONS = 20
MIN_KEY_BITS = 16
# Centring widens the angles between vectors. Capping the centre's norm at this value at most doubles them.
MAX_CENTRE_LENGTH = 0.5
RADIUS_DEVIATIONS = 8
BUCKET_KEYS = ["dimensions", "label", "table", "key"]


@dataclass(frozen=True)
class Index:
    """Hashes unit vectors to one key of `key_bits` bits per hash table."""

    centre: np.ndarray
    planes: np.ndarray
    key_bits: int
    radius: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        key_bits: int,
        similarity: float,
        miss_rate: float,
        seed: int,
    ) -> "Index":
        """Fit enough hash tables that random hyperplanes would miss at most `miss_rate` of pairs at the threshold."""
        centre = sample.sum(axis=0) / max(len(sample), 1)
        centre *= MAX_CENTRE_LENGTH / max(np.linalg.norm(centre), MAX_CENTRE_LENGTH)
        half_chord = math.sqrt((1 - similarity) / 2) / (1 - np.linalg.norm(centre))
        flip_rate = 2 * math.asin(half_chord) / math.pi
        num_bits = key_bits * math.ceil(
            math.log(miss_rate) / math.log1p(-((1 - flip_rate) ** key_bits))
        )
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        widths = [
            min(dimensions, num_bits - offset)
            for offset in range(0, num_bits, dimensions)
        ]
        planes = np.hstack(
            [learn_rotation(sample - centre, width, rng) for width in widths]
        )
        radius = math.ceil(
            num_bits * flip_rate
            + RADIUS_DEVIATIONS * math.sqrt(num_bits * len(widths) * flip_rate)
        )
        return cls(centre, planes, key_bits, radius)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        signs = (unit_vectors - self.centre) @ self.planes > 0
        return signs.reshape(len(unit_vectors), -1, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )


def learn_rotation(
    centred: np.ndarray, num_bits: int, rng: np.random.Generator
) -> np.ndarray:
    """Learn an orthonormal projection that minimises quantisation error by alternating sign and Procrustes steps."""
    rotation = np.linalg.qr(rng.standard_normal((centred.shape[1], num_bits)))[0]
    for _ in range(ROTATION_ITERATIONS):
        # Adding `rotation` preserves the random initialisation in directions that the sample does not span.
        u, _, vt = np.linalg.svd(
            centred.T @ np.sign(centred @ rotation) + rotation, full_matrices=False
        )
        rotation = u @ vt
    return rotation


def find_near_duplicate_vectors(
    rows: DataFrame,
    similarity: float = 0.98,
    miss_rate: float = 1e-4,
    sample_rows: int = 4096,
    block_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row of `vec_id`, `embedding` and `label`.

    Vectors with the same label and dimension are linked if the index retrieves the pair and their cosine similarity is
    at least `similarity`; exact duplicates are always linked. The rotations are fitted on at most `sample_rows`
    distinct vectors, and every vector is indexed.

    Rows with a null label and rows rejected by `filter_valid_vectors` have no links and are kept. Rows that share an
    id count as one vector and get the same result. Other columns are ignored, and empty input returns no rows.
    """
    if not 0.9 <= similarity < 1:
        raise ValueError(
            "similarity must be at least 0.9 and below 1; lower ones would take too many tables"
        )
    labelled = rows.select(
        "vec_id", "embedding", F.col("label").cast("string").alias("label")
    ).dropna(subset="label")
    content_hash = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    vectors = materialize_and_release(
        filter_valid_vectors(labelled, "label").withColumn("content", content_hash)
    )
    representatives = materialize_and_release(
        vectors.groupBy("content").agg(
            F.min("vec_id").alias("original"), F.count("*").alias("copies")
        )
    )
    distinct_count = representatives.count()

    def with_vectors(selected: DataFrame, row_count: int) -> DataFrame:
        by_id = vectors.drop("content").withColumnRenamed("vec_id", "original")
        return by_id.join(broadcast_if_small(selected, row_count), "original")

    # Scale the key space with the vector count so that random collisions per vector stay low at any size.
    key_bits = max(MIN_KEY_BITS, distinct_count.bit_length())
    fit = partial(
        Index.fit,
        key_bits=key_bits,
        similarity=similarity,
        miss_rate=miss_rate,
        seed=seed,
    )
    sampled = with_vectors(
        representatives.orderBy("content").limit(sample_rows), sample_rows
    ).select("content", "embedding")
    sample = sampled.toArrow().sort_by("content")["embedding"].combine_chunks()
    indexes = {
        dim: fit(Matrix(sample.take(positions)).directions())
        for dim, positions in _group_by_dimension(sample)
    }

    encode_udf = chunked_udf(
        partial(_encode, indexes, fit), "keys array<long>, radius long"
    )
    indexed = with_vectors(representatives.drop("content"), distinct_count).withColumn(
        "code", encode_udf("embedding")
    )
    codes = materialize_and_release(
        indexed.select("*", "code.*").drop("code", "embedding")
    )
    embeddings = vectors.select(F.col("vec_id").alias("original"), "embedding")
    matches = materialize_and_release(
        _search(codes, embeddings, similarity, block_rows)
    )

    link_counts = matches.groupBy("original").agg(F.sum("links").alias("links"))
    content_groups = representatives.join(link_counts, "original", "left").select(
        "content",
        "original",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    components = find_connected_components(matches.select("original", "root"))
    content_groups = materialize(
        with_components(content_groups, "original", components)
    )
    assignments = vectors.select("vec_id", "content").join(content_groups, "content")
    component_id = F.coalesce("component_id", "vec_id")
    return (
        rows.select(F.col("vec_id").cast("long").alias("vec_id"))
        .join(assignments, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            F.col("vec_id").eqNullSafe(component_id).alias("kept"),
        )
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    dims = pc.list_value_length(vectors).to_numpy()
    return ((dim, np.flatnonzero(dims == dim)) for dim in distinct(dims).tolist())


def _encode(indexes: Mapping[int, Index], fit: partial, vectors: pa.Array) -> pa.Array:
    """Return each vector's hash keys and Hamming radius. Unsampled dimensions use the seeded initial hyperplanes."""
    codes, group_positions = [], []
    for dim, positions in _group_by_dimension(vectors):
        index = indexes.get(dim) or fit(np.empty((0, dim)))
        keys = index.keys(Matrix(vectors.take(positions)).directions())
        fields = [
            list_array(keys.ravel(), [keys.shape[1]] * len(positions)),
            np.full(len(positions), index.radius),
        ]
        codes.append(pa.StructArray.from_arrays(fields, ["keys", "radius"]))
        group_positions.append(positions)
    return pa.concat_arrays(codes).take(np.argsort(np.concatenate(group_positions)))


def _search(
    codes: DataFrame, embeddings: DataFrame, similarity: float, block_rows: int
) -> DataFrame:
    """Return rows of a vector id (`original`), a partial count of its `links` and the `root` they connect it to.

    The hash tables store only ids. An embedding is shuffled only to those of its buckets that have another member.
    """
    entries = codes.select(
        "original", "dimensions", "label", F.posexplode("keys").alias("table", "key")
    )
    entries = entries.select(
        "original", "table", F.xxhash64(*BUCKET_KEYS).alias("bucket")
    )
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("members"))
    shared_buckets = materialize_and_release(bucket_sizes.filter(F.col("members") > 1))
    candidates = materialize_and_release(
        entries.join(
            broadcast_if_small(shared_buckets, shared_buckets.count()), "bucket"
        )
        .groupBy("original")
        .agg(F.array_agg(F.struct("table", "members")).alias("visits"))
    )
    members = candidates
    candidate_count = candidates.count()
    for lookup in (codes, embeddings):
        filtered_lookup = prefilter_by_keys(
            lookup, candidates, ["original"], candidate_count
        )
        members = members.join(filtered_lookup.hint("merge"), "original")
    members = (
        members.select("*", F.inline("visits"))
        .drop("visits")
        .withColumn("key", F.get("keys", "table"))
    )
    tiled = tiles.tile_across_blocks(members, F.xxhash64("original"), block_rows)
    return tiles.compare_tiles(
        tiled,
        BUCKET_KEYS,
        partial(_rerank, similarity),
        "original long, links long, root long",
    )


def _rerank(
    similarity: float, rows: pa.RecordBatch, pairs: tiles.Pairs
) -> Iterator[pa.RecordBatch]:
    ids, copy_counts, table, radius = (
        rows[name].to_numpy() for name in ("original", "copies", "table", "radius")
    )
    # Rows are sorted by dimension, so each dimension is a contiguous range.
    dim_groups = [
        (
            positions[0],
            Matrix(rows["embedding"].take(positions)),
            rows["keys"]
            .take(positions)
            .flatten()
            .to_numpy()
            .reshape(len(positions), -1),
        )
        for _, positions in _group_by_dimension(rows["embedding"])
    ]
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for left_indices, right_indices in pairs:
        for start, matrix, keys in dim_groups:
            in_group = (left_indices >= start) & (left_indices < start + len(keys))
            left = left_indices[in_group]
            right = right_indices[in_group]
            hamming_distances = np.bitwise_count(
                keys[left - start] ^ keys[right - start]
            )
            # Count each pair only in the first table where it collides, to avoid double counting.
            is_candidate = (hamming_distances.argmin(axis=1) == table[left]) & (
                hamming_distances.sum(axis=1) <= radius[left]
            )
            left = left[is_candidate]
            right = right[is_candidate]
            is_similar = (
                matrix.cosines(left - start, matrix, right - start) >= similarity
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            roots = merge_roots(roots, left, right)
    yield pa.record_batch(
        {"original": ids, "links": link_counts, "root": ids[roots]}
    ).filter(link_counts > 0)
