import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airtraffic.llm.batches import ARROW_BATCH_SETTING
from tests.compare import records, to_sorted_tuples
from tests.llm.made_up import (
    replace_random_words,
    create_df,
    generate_words,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import LABEL_SCHEMA, generate_comment

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ORIGINAL = generate_words(300, 1)
PASSAGE = generate_words(60, 2)
INJECTED_DOCS = {
    1001: ORIGINAL,
    1002: ORIGINAL,
    1003: replace_random_words(ORIGINAL, 3, 0),
    1004: generate_words(90, 3) + PASSAGE,
    1006: PASSAGE + generate_words(90, 4),
    1007: PASSAGE,
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [(doc_id, generate_comment(doc_id)) for doc_id in range(300)] + [
        (doc_id, " ".join(words)) for doc_id, words in INJECTED_DOCS.items()
    ]
    texts += [
        (1, generate_comment(1)),
        (None, "no id"),
        (2001, ""),
        (2002, None),
        (2003, " ".join(generate_words(50_000, 5))),
    ]
    sources = ("web", "web", "web", "books", None, "web", "news")
    docs = [
        (doc_id, text, None, sources[i % 7], len(text or ""))
        for i, (doc_id, text) in enumerate(texts)
    ]
    conflicting_columns = (
        "score",
        "kept",
        "size",
        "copies",
        "removed_words",
        "others",
        "document",
        "n_tokens",
    )
    with_conflicting_columns(
        create_df(spark, docs, CORPUS_SCHEMA), *conflicting_columns
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)], LABEL_SCHEMA
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    input_df = docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == input_df.schema
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        stage_outputs.append(docs_df := spark.read.parquet(str(tmp_path / name)))
    non_toxic_ids, deduplicated_ids, trimmed_ids, mixed_ids, encoded_ids = (
        Counter(row["doc_id"] for row in records(df)) for df in stage_outputs
    )

    assert non_toxic_ids == Counter(
        [
            *(doc_id for doc_id in range(300) if doc_id % 5),
            *INJECTED_DOCS,
            1,
            None,
            2001,
            2002,
            2003,
        ]
    )
    assert non_toxic_ids - deduplicated_ids == {1: 1, 1002: 1, 1003: 1}
    assert deduplicated_ids - trimmed_ids == {1007: 1}
    remaining_text = " ".join(generate_words(90, 4))
    assert to_sorted_tuples(
        stage_outputs[2].exceptAll(stage_outputs[1]), "doc_id", "text", "n_chars"
    ) == [(1006, remaining_text, len(remaining_text))]
    assert set(mixed_ids) < set(trimmed_ids) and max(mixed_ids.values()) == 3
    assert encoded_ids == mixed_ids
    expected_digests = {
        hashlib.sha256(text.encode()).hexdigest()
        for (text,) in to_sorted_tuples(stage_outputs[3], "text")
    }
    assert {
        digest for (digest,) in to_sorted_tuples(stage_outputs[4], "decoded_sha256")
    } == expected_digests


def test_empty_corpus_returns_no_rows_and_preserves_session_config(
    spark, data_dir, tmp_path, setting
):
    setting(ARROW_BATCH_SETTING, "7m")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").filter(
            F.lit(False)
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "token_ids", "n_tokens"} <= set(result_df.columns)
    assert to_sorted_tuples(result_df) == []
    assert spark.conf.get(ARROW_BATCH_SETTING) == "7m"
