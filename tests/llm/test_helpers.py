import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airtraffic.llm import batches, components, corpus, tiles, trees, words
from airtraffic.sources import files
from tests.compare import to_sorted_tuples
from tests.llm import made_up
from tests.llm.made_up import create_df


@given(st.lists(st.text("ab \t\n\x00\x1cé\xa0", max_size=40), max_size=6))
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    tokenized = words.split_words([text.encode() for text in texts])
    tokens = [
        tokenized.joined[start:end].decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert [tokens[start:end] for start, end in pairwise(tokenized.bounds)] == [
        made_up.tokenize_words(text) for text in texts
    ]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_rebatching_never_splits_groups(monkeypatch):
    monkeypatch.setattr(batches, "GROUPS_BYTES", 30)
    keys = [1] * 3 + [2] * 20 + [3, 4, 4, 5]
    keys_per_batch = [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_group(
            pa.table({"key": keys}).to_batches(2), ["key"]
        )
    ]
    assert len(keys_per_batch) > 2
    assert sum(keys_per_batch, []) == keys
    assert all(
        previous[-1] != current[0] for previous, current in pairwise(keys_per_batch)
    )


def test_finds_connected_components_in_chain_star_and_random_graphs(spark, many_tasks):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(200)),
        *pairwise(shuffled_nodes),
        *((2500, leaf) for leaf in range(2000, 2300)),
        (7, 7),
        (-5, 3),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ]
    rng.shuffle(edges)
    expected = made_up.reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = components.find_connected_components(
        create_df(spark, edges, "one long, other long")
    )
    assert to_sorted_tuples(result_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_tiles_have_bounded_size_and_emit_each_unresolved_pair_once(spark, many_tasks):
    members = [(1, member, 60, member >= 10, 50) for member in range(60)]
    members += [(2, member, 20, False, 0) for member in range(100, 120)]
    members_df = create_df(
        spark,
        members,
        "bucket long, id long, members long, settled boolean, settled_rows long",
    )
    tiled_df = tiles.tile_across_blocks(
        members_df, F.col("id"), 5, F.col("settled"), F.col("settled_rows")
    )
    assert (
        tiled_df.groupBy("bucket", "low", "high").count().agg(F.max("count")).first()[0]
        == 10
    )

    def emit_id_pairs(batch, index_pairs):
        ids = batch["id"].to_numpy()
        return (
            pa.record_batch({"one": ids[left], "other": ids[right]})
            for left, right in index_pairs
        )

    actual = to_sorted_tuples(
        tiles.compare_tiles(tiled_df, ["bucket"], emit_id_pairs, "one long, other long")
    )
    expected = [
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and not (a[3] and b[3])
    ]
    assert Counter(tuple(sorted(pair)) for pair in actual) == Counter(expected)


def test_tree_learns_threshold_rule_and_boosting_learns_interaction():
    features = np.random.default_rng(0).integers(0, 10, (2000, 3)).astype(float)
    rule_labels = (features[:, 0] > 3) & (features[:, 2] <= 6)
    tree = trees.TreeBuilder(features[:1000]).grow(
        rule_labels[:1000].astype(float), np.ones(1000), depth=2
    )
    assert ((tree.predict(features[1000:]) > 0.5) == rule_labels[1000:]).all()

    diagonal_labels = features[:, 0] + features[:, 1] > 9
    ensemble = trees.fit_boosted_trees(
        features[:1000],
        diagonal_labels[:1000].astype(float),
        trees=60,
        depth=3,
        rate=0.3,
    )
    assert (
        (trees.predict_log_odds(ensemble, features[1000:]) > 0)
        == diagonal_labels[1000:]
    ).mean() > 0.98


def test_isotonic_calibration_pools_violators_and_ties():
    scores, probabilities = trees.fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 6]), np.array([0.0, 1, 0, 0, 1, 1])
    )
    assert scores.tolist() == [1, 3.25, 6]
    assert probabilities.tolist() == [0, 0.5, 1]


def test_deletes_only_intermediate_checkpoints_on_context_exit(spark):
    with corpus.interim_results(spark) as checkpoint:
        intermediate_df = checkpoint(spark.range(10))
        result_df = corpus.materialize_and_release(intermediate_df.filter("id < 2"))
    checkpoint_dirs = [
        df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
        for df in (intermediate_df, result_df)
    ]
    assert [files.exists(spark, path) for path in checkpoint_dirs] == [False, True]
    assert to_sorted_tuples(result_df) == [(0,), (1,)]


@given(
    st.lists(st.none() | st.lists(st.integers(0, 2**32 - 1), max_size=4), max_size=6),
    st.integers(0, 6),
)
def test_unpack_binary_array_handles_slices_and_treats_null_as_empty(arrays, offset):
    packed = pa.array(
        [
            array if array is None else np.array(array, np.uint32).tobytes()
            for array in arrays
        ],
        pa.binary(),
    )
    values, sizes = batches.unpack_binary_array(packed[offset:], np.uint32)
    expected = [array or [] for array in arrays[offset:]]
    assert (values.tolist(), sizes.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
