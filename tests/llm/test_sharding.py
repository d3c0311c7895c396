from collections import defaultdict

from pyspark.sql import functions as F

from airtraffic.llm.sharding import HASH_BITS, assign_shards, write_shards
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    create_df,
    with_conflicting_columns,
)

DOCS = [
    (doc_id, "é" * (300 if doc_id % 25 == 0 else doc_id % 20)) for doc_id in range(1000)
]


def reference_split_shards(entries, max_bytes, prefix=""):
    if sum(size for *_, size in entries) <= max_bytes or len(entries) == 1:
        return [(doc_id, f"s{prefix}") for doc_id, *_ in entries]
    child_buckets = {
        prefix + bit: [entry for entry in entries if entry[1].startswith(prefix + bit)]
        for bit in "01"
    }
    return [
        assignment
        for child_prefix, bucket in child_buckets.items()
        for assignment in reference_split_shards(bucket, max_bytes, child_prefix)
    ]


def test_splits_only_oversized_buckets(spark, no_broadcasts):
    docs = create_df(spark, DOCS, DOCUMENT_SCHEMA)
    hashed_rows = to_sorted_tuples(
        docs.select(
            "doc_id", F.xxhash64(F.lit(0), "doc_id", "text"), F.octet_length("text")
        )
    )
    entries = [
        (doc_id, f"{hash_value % 2**64:064b}"[:HASH_BITS], size)
        for doc_id, hash_value, size in hashed_rows
    ]
    result = to_sorted_tuples(assign_shards(docs, 1000), "doc_id", "shard")
    assert result == sorted(reference_split_shards(entries, 1000))
    assert len({len(shard) for _, shard in result}) > 3


def test_adding_documents_only_splits_existing_shards(spark):
    corpora = create_df(spark, DOCS[:900], DOCUMENT_SCHEMA), create_df(
        spark, DOCS, DOCUMENT_SCHEMA
    )
    before, after = (
        to_sorted_tuples(assign_shards(docs, 3000), "doc_id", "shard")
        for docs in corpora
    )
    assert all(new.startswith(old) for (_, old), (_, new) in zip(before, after))
    assert sum(old == new for old, new in zip(before, after)) > 450


def test_duplicates_use_overflow_shards_and_only_single_document_shards_exceed_limit(
    spark,
):
    docs = [
        *DOCS[:200],
        *[(7, "copy " * 6)] * 500,
        *[(None, None)] * 3,
        (None, "x"),
        (-1, ""),
    ]
    docs += [(-2, "x" * 10**6)] * 2
    result = assign_shards(
        with_conflicting_columns(
            create_df(spark, docs, DOCUMENT_SCHEMA), "shard", "n_bytes"
        ),
        1000,
    ).toArrow()
    assert result.column_names == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_bytes",
        "shard",
    ]
    assert_same_rows(result.select(["doc_id", "text"]), docs)
    sizes_by_shard = defaultdict(list)
    for shard, size in to_sorted_tuples(result, "shard", "n_bytes"):
        sizes_by_shard[shard].append(size)
    assert [sizes for sizes in sizes_by_shard.values() if sum(sizes) > 1000] == [
        [10**6]
    ] * 2


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    sharded_df = assign_shards(create_df(spark, DOCS, DOCUMENT_SCHEMA), 8000)
    write_shards(sharded_df, str(tmp_path / "shards"), "json")
    file_partitions = sorted(
        path.parent.name for path in tmp_path.glob("shards/*/*.json")
    )
    assert file_partitions == [
        f"shard={shard}"
        for (shard,) in to_sorted_tuples(sharded_df.select("shard").distinct())
    ]
    assert_same_rows(
        spark.read.schema(sharded_df.schema).json(str(tmp_path / "shards")), sharded_df
    )


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(assign_shards(create_df(spark, [], DOCUMENT_SCHEMA))) == []
