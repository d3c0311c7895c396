import math

import numpy as np
import pytest

from airtraffic.llm import embedding_dedup
from airtraffic.llm.embedding_dedup import Index, find_near_duplicate_vectors
from airtraffic.llm.neighbours import Quantised, find_nearest_neighbours
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.made_up import (
    VECTOR_SCHEMA,
    create_df,
    reference_connected_components,
    with_conflicting_columns,
)

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def l2_normalize(vectors):
    vectors = np.asarray(vectors, np.float64)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_clustered_vectors(num_centres, dimensions=48):
    """Generate vectors of varying norms: singletons, duplicates, and one large and many small clusters (cosine near 0.98)."""
    rng = np.random.default_rng(0)
    centres = l2_normalize(rng.standard_normal((num_centres, dimensions)) + 0.3)
    assigned_centres = centres[[0] * 200 + list(range(1, 61)) * 3]
    perturbed = assigned_centres + l2_normalize(
        rng.standard_normal(assigned_centres.shape)
    ) * rng.uniform(0.1, 0.2, (len(assigned_centres), 1))
    vectors = np.concatenate([centres, perturbed]) * rng.uniform(
        0.1, 10, (num_centres + len(perturbed), 1)
    )
    return rng.permutation(
        np.concatenate([vectors, vectors[[0] * 12 + [5, 70]]])
    ).astype(np.float32)


@pytest.mark.parametrize("block_values", [1 << 21, 8000])
def test_nearest_neighbours_match_brute_force(spark, block_values):
    vectors = generate_clustered_vectors(18_000 if block_values > 8000 else 300)
    vectors_df = create_df(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)],
        VECTOR_SCHEMA,
    )
    unit_vectors, expected = l2_normalize(vectors), []
    for query_id in range(300):
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-cosines, kind="stable")[:6].tolist()
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, float(cosines[vec_id]))
            for rank, vec_id in enumerate(neighbour_ids, 1)
        ]
    assert_same_rows(
        find_nearest_neighbours(
            vectors_df.filter("vec_id < 300"), vectors_df, 5, block_values
        ),
        expected,
    )


def test_quantised_bounds_hold_and_are_tight():
    unit_vectors = l2_normalize(generate_clustered_vectors(200))
    lower, upper = Quantised.of(unit_vectors).cosine_bounds(Quantised.of(unit_vectors))
    cosines = unit_vectors @ unit_vectors.T
    assert ((lower <= cosines) & (cosines <= upper)).all()
    assert (upper - lower).max() < 0.05


def test_nearest_neighbour_search_handles_edge_case_rows(spark):
    vectors = [
        (1, [1.0, 0.0]),
        (3, [0.0, 1.0]),
        (2, [0.0, -3e38]),
        (4, [-1e-44, 0.0]),
        (4, [-1e-44, 0.0]),
    ]
    vectors += [
        (5, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(INVALID_VECTORS, 10),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, vectors, VECTOR_SCHEMA),
        "score",
        "rank",
        "query_id",
        "dimensions",
    )
    result = find_nearest_neighbours(
        vectors_df.filter("vec_id NOT IN (2, 3, 4)"), vectors_df
    )
    assert to_sorted_tuples(result) == [(1, 1, 2, 0.0), (1, 2, 3, 0.0), (1, 3, 4, -1.0)]
    assert (
        to_sorted_tuples(find_nearest_neighbours(vectors_df, vectors_df.limit(0)))
        == to_sorted_tuples(find_nearest_neighbours(vectors_df.limit(0), vectors_df))
        == []
    )


def test_vector_dedup_matches_brute_force(spark, many_tasks, no_broadcasts):
    vectors = generate_clustered_vectors(300)
    labels = np.arange(len(vectors)) % 5 // 4
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, root == vec_id)
        for vec_id, root in roots.items()
    ]
    assert 3000 < adjacency.sum() < 25_000
    vectors_df = create_df(
        spark, zip(range(len(vectors)), vectors, labels.tolist()), VECTOR_SCHEMA
    )
    assert_same_rows(
        find_near_duplicate_vectors(
            vectors_df, miss_rate=1e-7, sample_rows=300, block_rows=24
        ),
        expected,
    )


def test_index_has_high_recall_at_similarity_threshold():
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.standard_normal((5000, 64)) + 0.4)
    noise = rng.standard_normal((5000, 64))
    near_duplicates = 0.98 * originals + math.sqrt(1 - 0.98**2) * l2_normalize(
        noise - (noise * originals).sum(axis=1, keepdims=True) * originals
    )
    index = Index.fit(
        originals[:2000], key_bits=16, similarity=0.98, miss_rate=1e-4, seed=0
    )
    hamming_distances = np.bitwise_count(
        index.keys(originals) ^ index.keys(near_duplicates)
    )
    assert (
        (hamming_distances.min(axis=1) == 0)
        & (hamming_distances.sum(axis=1) <= index.radius)
    ).mean() > 0.999
    assert (index.keys(originals) == index.keys(originals[::-1])).any(
        axis=1
    ).mean() < 0.01
    assert (
        abs(((originals - index.centre) @ index.planes > 0).mean(axis=0) - 0.5).max()
        < 0.05
    )


def test_learned_rotation_reduces_quantisation_loss_and_is_orthonormal():
    centred = l2_normalize(generate_clustered_vectors(500)) - l2_normalize(
        generate_clustered_vectors(500)
    ).mean(axis=0)
    initial_planes = np.linalg.qr(np.random.default_rng(0).standard_normal((48, 32)))[0]
    learned_planes = embedding_dedup.learn_rotation(
        centred, 32, np.random.default_rng(0)
    )
    assert np.allclose(learned_planes.T @ learned_planes, np.eye(32))
    assert (
        np.abs(centred @ learned_planes).sum()
        > 1.15 * np.abs(centred @ initial_planes).sum()
    )


def test_vector_dedup_handles_edge_case_rows(spark):
    vectors = [
        (2, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (1, [3e38, 1e37], 1),
        (3, [1.0, -0.0], 1),
        (4, [1.0, 0.0], 2),
    ]
    vectors += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0, 0.0], 1),
        (8, [1.0, 0.0, 0.1], 1),
    ]
    vectors += [
        (None, [1.0, 0.0], 1),
        *((vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_VECTORS * 2, 10)),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, vectors, VECTOR_SCHEMA), "kept", "n_links", "content", "keys"
    )
    assert_same_rows(
        find_near_duplicate_vectors(vectors_df, sample_rows=1),
        [
            (1, 2, 1, True),
            (2, 2, 1, False),
            (2, 2, 1, False),
            (3, 2, 1, False),
            (7, 1, 7, True),
            (8, 1, 7, False),
        ]
        + [
            (singleton_id, 0, singleton_id, True)
            for singleton_id in (4, 5, 6, None, *range(10, 22))
        ],
    )
    assert to_sorted_tuples(find_near_duplicate_vectors(vectors_df.limit(0))) == []
