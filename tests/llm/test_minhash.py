import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from airtraffic.llm import minhash
from airtraffic.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    create_df,
    generate_words,
    reference_connected_components,
    with_conflicting_columns,
    tokenize_words,
)


def brute_force_deduplicate(docs, shingle_size):
    shingles = {}
    for doc_id, text in docs:
        words = tokenize_words(text)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]) > 0
    ]
    roots = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def generate_near_duplicate_docs():
    """Generate documents that exercise near-duplicate detection.

    Includes a large cluster around the similarity threshold, a transitive chain with dissimilar endpoints,
    exact duplicates, and texts of very different lengths.
    """
    texts = [
        replace_random_words(generate_words(120, 1), seed % 9, seed)
        for seed in range(400)
    ]
    texts += [
        generate_words(400, 2)[start : start + 130] for start in range(0, 260, 10)
    ]
    texts += [
        generate_words(300, 3)[:length] for length in (20, 60, 66, 125, 131, 250, 262)
    ]
    texts += [generate_words(seed % 70, seed) for seed in range(10, 90)] * 2
    random.Random(0).shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_groups_match_brute_force(spark, many_tasks):
    assert_same_rows(
        find_near_duplicate_groups(
            create_df(spark, generate_near_duplicate_docs(), DOCUMENT_SCHEMA)
        ),
        brute_force_deduplicate(generate_near_duplicate_docs(), 5),
    )


def test_final_pass_recovers_all_edges_in_split_buckets(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(minhash, "BLOCK_ROWS", 16)
    find_candidate_pairs = minhash._promising_pairs
    monkeypatch.setattr(
        minhash,
        "_promising_pairs",
        lambda *args: find_candidate_pairs(*args).filter("doc_id % 4 = 0"),
    )
    result_df = find_near_duplicate_groups(
        create_df(spark, generate_near_duplicate_docs(), DOCUMENT_SCHEMA),
        MinHash(shingle_words=2),
    )
    assert_same_rows(
        result_df, brute_force_deduplicate(generate_near_duplicate_docs(), 2)
    )


def test_uses_inclusive_threshold_and_handles_edge_cases(spark):
    short_words = generate_words(11, 1)
    medium_words = generate_words(101, 2)
    long_words = generate_words(200_000, 3)
    texts = [
        short_words,
        short_words[:9],
        medium_words,
        medium_words[:80],
        long_words,
        long_words[:-1],
        long_words[:100_000] + generate_words(100_000, 4),
    ]
    docs = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    docs += [
        (10, None),
        (11, ""),
        (12, " \t\n"),
        (13, "Word"),
        (14, "\vwORD "),
        (15, "É"),
        (16, "é"),
    ]
    docs += [(17, "a b a b a"), (17, "a b a b a"), (18, "b a b"), (None, "word")]
    input_df = with_conflicting_columns(
        create_df(spark, docs, DOCUMENT_SCHEMA), "kept", "component_id", "n_shingles"
    )
    assert_same_rows(
        find_near_duplicate_groups(input_df, MinHash(shingle_words=2)),
        [(0, 10, 0, True), (1, 8, 0, False), (2, 100, 2, True), (3, 79, 3, True)]
        + brute_force_deduplicate(docs[4:7], 2)
        + [
            (10, 0, 10, True),
            (11, 0, 11, True),
            (12, 0, 12, True),
            (13, 1, 13, True),
            (14, 1, 13, False),
        ]
        + [
            (15, 1, 15, True),
            (16, 1, 16, True),
            (17, 2, 17, True),
            (17, 2, 17, True),
            (18, 2, 17, False),
        ]
        + [(None, 1, None, True)],
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = " ".join(generate_words(80, 1))
    docs = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (5, None),
        (6, None),
        (None, text),
        (7, "one"),
        (7, "another"),
    ]
    input_df = with_conflicting_columns(create_df(spark, docs, DOCUMENT_SCHEMA), "kept")
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [docs[0], *docs[3:]])


def test_empty_input_returns_no_rows(spark):
    assert (
        to_sorted_tuples(drop_near_duplicates(create_df(spark, [], DOCUMENT_SCHEMA)))
        == []
    )


def test_signature_holds_minimum_for_each_circular_shift():
    config = MinHash()
    (shingles,) = config.shingle_sets(pa.array([" ".join(generate_words(1500, 1))]))
    initial_permutation, shifted_permutations = config.permutations
    slots = initial_permutation[shingles % minhash.SLOTS]
    for shift in (0, 1, 100, config.bands * config.band_rows - 1):
        assert (
            config.signature(shingles)[shift]
            == np.roll(shifted_permutations[:, 0], -shift)[slots].min()
        )


def test_parity_bitmaps_never_underestimate_jaccard_similarity():
    config = MinHash(shingle_words=2)
    texts = pa.array([text for _, text in generate_near_duplicate_docs()[:150] if text])
    shingle_sets = [set(shingles.tolist()) for shingles in config.shingle_sets(texts)]
    left, right = np.triu_indices(len(shingle_sets), 1)
    upper_bound = minhash._build_jaccard_upper_bound(
        pa.RecordBatch.from_struct_array(
            minhash._compute_shingle_features(config, texts)
        )
    )(left, right)
    exact_jaccard = np.array(
        [
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b])
            for a, b in zip(left, right)
        ]
    )
    assert (upper_bound >= exact_jaccard).all()
    assert (upper_bound - exact_jaccard)[exact_jaccard > 0.7].mean() < 0.02


def test_config_rejects_invalid_similarity():
    with pytest.raises(ValueError):
        MinHash(similarity=0)
