import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airtraffic.llm import parcels, passages, windows
from airtraffic.llm.passages import Passages, remove_repeated_passages
from tests.compare import assert_same_rows, records, to_sorted_tuples
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    create_df,
    generate_words,
    with_conflicting_columns,
    tokenize_words,
)


def make_docs(texts):
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def reference_remove_exact_duplicates(docs, span_length):
    seen, deduplicated = set(), []
    for doc_id, text in docs:
        words = tokenize_words(text)
        spans = {
            start: tuple(words[start : start + span_length])
            for start in range(len(words) - span_length + 1)
        }
        removed_positions = {
            pos
            for start, span in spans.items()
            if span in seen
            for pos in range(start, start + span_length)
        }
        deduplicated.append(
            (
                doc_id,
                " ".join(
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ),
                len(removed_positions),
            )
        )
        seen.update(spans.values())
    return deduplicated


def reference_remove_near_duplicates(docs):
    """Remove near-duplicate passages by brute force, assuming only word substitutions and matching first and last shingles."""
    seen, deduplicated = {}, []
    for doc_id, text in docs:
        words = tokenize_words(text)
        shingles = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        spans = [
            ((shingles[start], shingles[start + 45]), set(shingles[start : start + 46]))
            for start in range(len(words) - 49)
        ]
        removed_positions = set()
        for start, (endpoints, shingle_set) in enumerate(spans):
            if any(
                5 * len(shingle_set & candidate) >= 4 * len(shingle_set | candidate)
                for candidate in seen.get(endpoints, [])
            ):
                removed_positions.update(range(start, start + 50))
        deduplicated.append(
            (
                doc_id,
                " ".join(
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ),
                len(removed_positions),
            )
        )
        for endpoints, shingle_set in spans:
            seen.setdefault(endpoints, []).append(shingle_set)
    return deduplicated


def replace_words_at(words, *positions):
    return [
        f"other{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 5), st.integers(0, 99)), max_size=30),
        max_size=4,
    ),
    st.integers(1, 6),
)
def test_interval_join_returns_leftmost_minhash_positions_for_every_passage(
    texts, width
):
    hashes = np.array(sum(texts, []), np.uint32).reshape(-1, 2).T
    offsets = np.cumsum([0, *map(len, texts)])
    joined = windows.interval_join(
        [
            windows.build_compact_windows(row, offsets[:-1], offsets[1:], width)
            for row in hashes
        ]
    )
    result = [
        (start, centres)
        for first, last, centres in zip(
            joined.first, joined.last, joined.centres.T.tolist()
        )
        for start in range(first, last + 1)
    ]
    starts = [
        start
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for start in range(doc_start, doc_end - width + 1)
    ]
    assert result == [
        (start, (start + hashes[:, start : start + width].argmin(axis=1)).tolist())
        for start in starts
    ]


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = generate_words(50, 0)
    long_passage = generate_words(1500, 1)
    texts = [
        generate_words(20, 2) + passage + long_passage,
        generate_words(7, 3) + passage + generate_words(9, 4),
        generate_words(30, 5) + passage[:49],
    ]
    texts += [
        passage,
        long_passage[100:1300]
        + generate_words(3, 6)
        + [word.upper().replace("É", "é") for word in passage],
    ]
    rows_by_id = {
        row["doc_id"]: row
        for row in records(
            remove_repeated_passages(
                create_df(spark, make_docs(texts), DOCUMENT_SCHEMA)
            )
        )
    }
    expected = [
        texts[0],
        generate_words(7, 3) + generate_words(9, 4),
        texts[2],
        [],
        generate_words(3, 6),
    ]
    assert [(doc_id, rows_by_id[doc_id]["text"]) for doc_id in range(5)] == make_docs(
        expected
    )
    assert [
        [tuple(span.values()) for span in rows_by_id[doc_id]["removed_passages"]]
        for doc_id in range(5)
    ] == [
        [],
        [(7, 50, 0)],
        [],
        [(0, 50, 0)],
        [(0, 1200, 0), (1203, 50, 0)],
    ]


def test_removes_near_duplicates_and_keeps_passages_below_threshold(spark):
    original = generate_words(200, 0)
    replaced = [
        "other" if pos in (45, 95, 145) else word for pos, word in enumerate(original)
    ]
    shifted = original[:45] + ["added"] + original[45:100] + original[101:]
    dissimilar = [
        "unlike" if pos % 12 == 6 else word for pos, word in enumerate(original)
    ]
    texts = [
        original,
        generate_words(9, 1) + replaced + generate_words(9, 2),
        generate_words(9, 3) + shifted,
        dissimilar,
    ]
    result = remove_repeated_passages(
        create_df(spark, make_docs(texts), DOCUMENT_SCHEMA), Passages(bands=6)
    )
    assert to_sorted_tuples(result, "doc_id", "text") == make_docs(
        [
            original,
            generate_words(9, 1) + generate_words(9, 2),
            generate_words(9, 3),
            dissimilar,
        ]
    )


def test_default_bands_have_high_recall_at_similarity_threshold(spark):
    # Replacing the middle word leaves every 50-word passage with Jaccard similarity 41/51 and no exact match.
    originals = [generate_words(60, seed) for seed in range(500)]
    near_duplicates = [
        generate_words(9, 1000 + seed) + words[:30] + ["other"] + words[31:]
        for seed, words in enumerate(originals)
    ]
    result = remove_repeated_passages(
        create_df(spark, make_docs(originals + near_duplicates), DOCUMENT_SCHEMA)
    )
    removed_counts = [
        count for _, count in to_sorted_tuples(result, "doc_id", "removed_words")
    ]
    assert not any(removed_counts[:500]) and set(removed_counts[500:]) <= {0, 60}
    assert removed_counts.count(60) >= 0.9 * 500


def test_default_bands_have_high_recall_for_minimum_length_passages_at_threshold(spark):
    # Each synthetic text is a single passage, so no overlapping passage can mask a false negative.
    originals = [generate_words(50, seed) for seed in range(2000)]
    near_duplicates = [replace_words_at(words, 25) for words in originals]
    result = remove_repeated_passages(
        create_df(spark, make_docs(originals + near_duplicates), DOCUMENT_SCHEMA)
    )
    removed_counts = [
        count for _, count in to_sorted_tuples(result, "doc_id", "removed_words")
    ]
    assert not any(removed_counts[:2000])
    assert removed_counts.count(50) >= 1994


@pytest.mark.parametrize(
    "similarity, miss_rate, bands",
    [(0.8, 1e-3, 7), (0.8, 1e-6, 14), (0.5, 0.1, 9), (1, 0.1, 1)],
)
def test_band_count_is_derived_from_similarity_and_miss_rate(
    similarity, miss_rate, bands
):
    assert Passages(similarity=similarity, miss_rate=miss_rate).bands == bands


def test_keeps_texts_sharing_only_a_49_word_prefix_or_suffix(spark):
    shared_spans = [generate_words(49, seed) for seed in range(20)]
    texts = [
        words + [last_word]
        for words in shared_spans[:10]
        for last_word in ("one", "other")
    ]
    texts += [
        [first_word] + words
        for words in shared_spans[10:]
        for first_word in ("one", "other")
    ]
    result = remove_repeated_passages(
        create_df(spark, make_docs(texts), DOCUMENT_SCHEMA)
    )
    assert to_sorted_tuples(result, "doc_id", "text") == make_docs(texts)


def test_exact_dedup_matches_brute_force_despite_signature_collisions_with_earlier_texts(
    spark, many_tasks, no_broadcasts
):
    texts = []
    for seed in range(0, 400, 10):
        passage = generate_words(50 + seed % 3, seed)
        partial_matches = [
            generate_words(30, seed + 1) + passage[:47] + generate_words(30, seed + 2),
            generate_words(30, seed + 3) + passage[3:],
        ]
        texts += [
            *partial_matches,
            passage + generate_words(5, seed + 4),
            generate_words(5, seed + 5) + passage,
        ]
    boilerplate = generate_words(70, 1000)
    repeated_phrase = generate_words(7, 1001)
    texts += [
        generate_words(10, seed) + boilerplate + generate_words(10, seed + 500)
        for seed in range(2000, 2100)
    ]
    texts += [
        repeated_phrase * 30,
        generate_words(4, 1002) + repeated_phrase[3:] + repeated_phrase * 8,
        ["la"] * 3000,
        ["la"] * 60 + ["end"],
    ]
    result = remove_repeated_passages(
        create_df(spark, make_docs(texts), DOCUMENT_SCHEMA), Passages(similarity=1.0)
    )
    assert_same_rows(
        result.select("doc_id", "text", "removed_words"),
        reference_remove_exact_duplicates(make_docs(texts), 50),
    )


def test_identical_passages_match_after_failing_verification_in_different_batches(
    spark, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    texts = [
        text
        for seed in range(10)
        for text in (
            generate_words(49, seed) + ["decoy"],
            generate_words(50, seed),
            generate_words(50, seed),
        )
    ]
    texts += [
        ["la"] * 49 + ["decoy"],
        ["la"] * 70,
        ["la"] * 90 + generate_words(9, 99) + ["la"] * 55,
    ]
    result = remove_repeated_passages(
        create_df(spark, make_docs(texts), DOCUMENT_SCHEMA)
    )
    assert [
        count for _, count in to_sorted_tuples(result, "doc_id", "removed_words")
    ] == [0, 0, 50] * 10 + [0, 0, 145]


@pytest.mark.parametrize("block_rows", [3, 4096])
def test_near_dedup_matches_brute_force_despite_signature_collisions_with_earlier_texts(
    spark, many_tasks, no_broadcasts, monkeypatch, block_rows
):
    monkeypatch.setattr(passages, "BLOCK_ROWS", block_rows)
    # The texts and their edits are synthetic.
    texts = []
    for seed in range(0, 400, 10):
        passage = generate_words(50 + seed % 3, seed)
        near_duplicate = replace_words_at(passage, 25)
        texts += [
            generate_words(30, seed + 1)
            + near_duplicate[:47]
            + generate_words(30, seed + 2),
            generate_words(30, seed + 3) + near_duplicate[3:],
        ]
        texts += [
            passage + generate_words(5, seed + 4),
            generate_words(5, seed + 5) + near_duplicate,
        ]
    # In each triple, the third text matches only the second, which is itself a near-duplicate of the first.
    for seed in range(1000, 1020):
        texts += [
            replace_words_at(generate_words(50, seed), *positions)
            for positions in ((), (24,), (24, 26))
        ]
    repetitive_passage = (
        generate_words(9, 2000) + generate_words(7, 2001) * 2 + generate_words(27, 2002)
    )
    texts += [
        repetitive_passage[:47] + generate_words(9, 2003),
        generate_words(9, 2004) + repetitive_passage[3:],
        repetitive_passage,
        replace_words_at(repetitive_passage, 18) * 6,
    ]
    result = remove_repeated_passages(
        create_df(spark, make_docs(texts), DOCUMENT_SCHEMA), Passages(bands=7)
    )
    expected = reference_remove_near_duplicates(make_docs(texts))
    assert all(
        removed_count >= 50
        for *_, removed_count in expected[3:160:4] + expected[162:220:3]
    )
    assert_same_rows(result.select("doc_id", "text", "removed_words"), expected)


def test_removal_in_one_text_does_not_mask_near_duplicate_in_another_with_same_id(
    spark,
):
    passage = generate_words(50, 0)
    other_passage = generate_words(50, 1)
    near_duplicate = replace_words_at(passage, 25)
    docs = [
        *make_docs(
            [near_duplicate[:49] + ["decoy"], passage, other_passage, other_passage]
        ),
        (3, " ".join(near_duplicate)),
    ]
    result = remove_repeated_passages(
        create_df(spark, docs, DOCUMENT_SCHEMA), Passages(bands=7)
    )
    assert to_sorted_tuples(result, "doc_id", "removed_words") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 50),
        (3, 50),
    ]


def test_handles_edge_case_rows(spark):
    text, unique_text, long_text = (
        " ".join(generate_words(length, length)) for length in (60, 61, 150_000)
    )
    docs = [
        (1, text),
        (1, text),
        (2, f"Kept,\n {text}\nand kept. "),
        (2, f"Kept,\n {text}\nand kept. "),
        (2, None),
    ]
    docs += [
        (2, unique_text),
        (None, text),
        (3, ""),
        (4, " \n"),
        (5, None),
        (6, f"{long_text} {long_text[:5000]}"),
        (7, f"new {long_text}"),
    ]
    input_df = with_conflicting_columns(
        create_df(spark, docs, DOCUMENT_SCHEMA), "removed_words", "source_id"
    )
    result = remove_repeated_passages(input_df).toArrow()
    assert result.column_names == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "source_id",
        "removed_words",
        "removed_passages",
    ]
    expected_changes = {
        2: ("Kept,\n and kept. ", 60),
        3: ("Kept,\n and kept. ", 60),
        11: ("new", 150_000),
    }
    expected = [
        (doc_id, *expected_changes.get(i, (text, 0)), "other")
        for i, (doc_id, text) in enumerate(docs)
    ]
    assert_same_rows(
        result.select(["doc_id", "text", "removed_words", "row"]), expected
    )


def test_deduplicates_long_texts_of_one_repeated_word(spark):
    docs = make_docs([["la"] * 300_000, ["first"] + ["la"] * 300_000 + ["last"]])
    result = remove_repeated_passages(create_df(spark, docs, DOCUMENT_SCHEMA))
    assert to_sorted_tuples(result, "doc_id", "text", "removed_words") == [
        (*docs[0], 0),
        (1, "first last", 300_000),
    ]


def test_each_band_pass_scans_input_once(spark):
    def count_rows_read(num_passes):
        rows_read = spark.sparkContext.accumulator(0)

        def track_reads(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        docs = create_df(
            spark, make_docs([generate_words(60, 0)] * 2), DOCUMENT_SCHEMA
        ).coalesce(1)
        config = Passages(bands=num_passes * passages.BANDS_PER_PASS)
        result = remove_repeated_passages(
            docs.mapInArrow(track_reads, docs.schema), config
        )
        assert to_sorted_tuples(result, "doc_id", "removed_words") == [(0, 0), (1, 60)]
        return rows_read.value

    assert count_rows_read(2) - count_rows_read(1) == 2


def test_skewed_signature_is_spread_across_buckets_and_keeps_first_occurrence():
    doc_ids = np.random.default_rng(0).permutation(10_000) - 5
    runs = np.column_stack([np.full_like(doc_ids, 77), doc_ids, (doc_ids + 12) << 32])
    packed = pa.concat_batches(list(passages._pack_by_signature(100, runs)))
    unpacked, bucket_ids = parcels.unpack_records(packed, 3)
    assert sorted(unpacked.tolist()) == sorted(runs.tolist())
    assert np.bincount(bucket_ids).max() <= 100 + passages.CROWD_RUNS
    batches_by_kind = {
        batch["kind"][0].as_py(): batch
        for batch in passages._match_runs_in_buckets(100, packed)
    }
    assert parcels.unpack_records(batches_by_kind["origins"], 3)[0].tolist() == [
        [77, -5, 7]
    ]
    assert (
        len(parcels.unpack_records(batches_by_kind["matched"], 4)[0])
        + len(parcels.unpack_records(batches_by_kind["waiting"], 3)[0])
        == 9_999
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        to_sorted_tuples(
            remove_repeated_passages(create_df(spark, [], DOCUMENT_SCHEMA))
        )
        == []
    )
