import hashlib
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from airtraffic.llm import pieces, queries, sharding
from tests.compare import assert_same_rows, records, to_sorted_tuples
from tests.llm.made_up import CONFLICTING_COLUMNS, tokenize_words

TABLES = ("documents", "labels", "pages", "embeddings")
OUTPUT_COLUMNS = (
    "size",
    "target",
    "taken",
    "score",
    "rank",
    "kept",
    "component_id",
    "shard",
    "n_tokens",
    "held_out",
)
# Queries that return one row per input row, mapped to their input table.
ROW_WISE_QUERIES = {
    queries.main_texts: "pages",
    queries.piece_round_trip: "documents",
    queries.document_shards: "documents",
    queries.source_mix: "documents",
    queries.minhash_groups: "documents",
    queries.repeated_passages: "documents",
    queries.vector_groups: "embeddings",
    queries.toxicity_scores: "documents",
}


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.minhash_groups, queries.MINHASH_GROUPS_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.vector_groups, queries.VECTOR_GROUPS_SQL),
    ],
    ids=["minhash_groups", "nearest_vectors", "vector_groups"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        assert_same_rows(query(spark, sample_dir), connection.sql(sql).to_arrow_table())


def test_round_trip_digests_match_sentencepiece(spark, sample_dir):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=pieces.get_model_path(), add_bos=True, add_eos=True
    )
    expected = []
    for doc in table(sample_dir, "documents"):
        ids = reference_tokenizer.encode(doc["text"] or "")
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference_tokenizer.decode(ids).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.piece_round_trip(spark, sample_dir), expected)


def test_written_shards_contain_all_documents_and_respect_size_limit(spark, data_root):
    result = queries.document_shards(spark, f"{data_root}/sf0.1").toArrow()
    doc_sizes = [
        (doc["doc_id"], len((doc["text"] or "").encode()))
        for doc in table(f"{data_root}/sf0.1", "documents")
    ]
    assert_same_rows(result.select(["doc_id", "n_bytes"]), doc_sizes)
    shard_sizes = dict(to_sorted_tuples(result, "shard", "shard_bytes"))
    assert sum(shard_sizes.values()) == sum(size for _, size in doc_sizes)
    assert max(shard_sizes.values()) <= sharding.SHARD_BYTES


def test_source_mix_counts_all_words_and_meets_targets(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir).toArrow()
    doc_sizes = [
        (doc["doc_id"], len(tokenize_words(doc["text"])))
        for doc in table(sample_dir, "documents")
    ]
    assert_same_rows(result.select(["doc_id", "size"]), doc_sizes)
    sampled_word_counts = Counter()
    targets = dict(to_sorted_tuples(result, "source", "target"))
    for row in records(result):
        assert row["taken"] <= 3 * row["size"]
        sampled_word_counts[row["source"]] += row["taken"]
    assert sum(targets.values()) == pytest.approx(sum(size for _, size in doc_sizes))
    assert sampled_word_counts == pytest.approx(targets, rel=0.03)


def test_toxicity_classifier_has_high_precision_and_recall_on_held_out_documents(
    spark, data_root
):
    labels = {
        row["doc_id"]: row["toxic"] for row in table(f"{data_root}/sf0.1", "labels")
    }
    result = records(queries.toxicity_scores(spark, f"{data_root}/sf0.1"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in result
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"])
        for row in result
        if row["held_out"]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_training_labels_exclude_held_out_documents(spark, sample_dir):
    training_ids = {
        doc_id
        for (doc_id,) in to_sorted_tuples(
            queries.read_training_labels(spark, sample_dir), "doc_id"
        )
    }
    labelled_ids = {row["doc_id"] for row in table(sample_dir, "labels")}
    assert training_ids == {
        doc_id for doc_id in labelled_ids if zlib.crc32(str(doc_id).encode()) % 5
    }


def test_removed_word_count_is_at_least_exact_duplicate_word_count(spark, sample_dir):
    removed_counts = dict(
        to_sorted_tuples(
            queries.repeated_passages(spark, sample_dir), "doc_id", "removed_words"
        )
    )
    seen = set()
    for doc in sorted(table(sample_dir, "documents"), key=lambda doc: doc["doc_id"]):
        words = tokenize_words(doc["text"])
        span_hashes = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        duplicate_positions = {
            pos
            for start, span_hash in enumerate(span_hashes)
            if span_hash in seen
            for pos in range(start, start + 50)
        }
        assert len(duplicate_positions) <= removed_counts[doc["doc_id"]] <= len(words)
        seen.update(span_hashes)


@pytest.fixture(scope="module", params=[60, 0], ids=["odd", "empty"])
def damaged_dir(request, sample_dir, tmp_path_factory):
    """Return a directory of sample tables with duplicate rows, nulls in each original column and conflicting extra columns."""
    output_dir = tmp_path_factory.mktemp("damaged")
    for name in TABLES:
        arrow_table = pq.read_table(f"{sample_dir}/{name}.parquet").slice(
            0, request.param
        )
        rows_with_nulls = [
            row | {arrow_table.column_names[i % arrow_table.num_columns]: None}
            for i, row in enumerate(arrow_table.to_pylist())
        ]
        rows_with_nulls += [{}] * bool(rows_with_nulls)
        arrow_table = pa.concat_tables(
            [
                arrow_table,
                arrow_table,
                pa.Table.from_pylist(rows_with_nulls, arrow_table.schema),
            ]
        )
        for column_name in (*CONFLICTING_COLUMNS, *OUTPUT_COLUMNS):
            arrow_table = arrow_table.append_column(
                column_name, pa.repeat("other", len(arrow_table))
            )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("query", ROW_WISE_QUERIES)
def test_returns_one_row_per_input_row_on_dirty_data(spark, damaged_dir, query):
    result = query(spark, damaged_dir).toArrow()
    input_table = pq.read_table(f"{damaged_dir}/{ROW_WISE_QUERIES[query]}.parquet")
    assert_same_rows(result.select([0]), input_table.select([0]))
    assert not any("other" in row for row in to_sorted_tuples(result))
