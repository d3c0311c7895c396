"""Tests for the corpus CLI, run in the shared test SparkSession. All texts and chat turns are synthetic."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from airtraffic.llm import cli, pieces
from tests.compare import to_sorted_tuples
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    VECTOR_SCHEMA,
    replace_random_words,
    create_df,
    generate_words,
)
from tests.llm.test_toxicity import LABEL_SCHEMA, generate_comment

PROMPT_COMPLETION_SCHEMA = "conv_id long, prompt string, completion string"


@pytest.fixture
def stored(tmp_path_factory):
    def write_parquet(df) -> str:
        path = str(tmp_path_factory.mktemp("input") / "rows")
        df.write.parquet(path)
        return path

    return write_parquet


@pytest.fixture
def run(spark, stored, tmp_path_factory):
    def run_command(command, input_df, *args, output=None):
        output = output or str(tmp_path_factory.mktemp("output") / "rows")
        cli.run(
            spark,
            cli.build_parser().parse_args([command, stored(input_df), output, *args]),
        )
        return spark.read.parquet(output)

    return run_command


def test_format_chats_formats_valid_records_and_raises_on_invalid(spark, run):
    formatted_df = run(
        "format-chats", create_df(spark, [(1, "Hi", "Yes")], PROMPT_COMPLETION_SCHEMA)
    )
    assert to_sorted_tuples(formatted_df, "formatted") == [
        ("<|turn|>user<|text|>Hi</s><|turn|>assistant<|text|>Yes</s>",)
    ]
    with pytest.raises(ValueError, match="conversation 2"):
        run(
            "format-chats",
            create_df(
                spark, [(1, "Hi", "Yes"), (2, "Hi", None)], PROMPT_COMPLETION_SCHEMA
            ),
        )


def test_extracted_text_round_trips_through_encode_and_decode(spark, run):
    extracted_df = run(
        "extract",
        create_df(
            spark,
            [(1, "<nav>Home</nav><article>A &amp; B</article>")],
            "id long, html string",
        ),
    )
    encoded_df = run("encode", extracted_df, "--model", pieces.get_model_path())
    assert encoded_df.columns == ["id", "token_ids"]
    assert to_sorted_tuples(
        run("decode", encoded_df, "--model", pieces.get_model_path())
    ) == [(1, "A & B")]


def test_drops_toxic_documents(spark, run, stored):
    docs_df = create_df(
        spark, [(i, generate_comment(i)) for i in range(300)], DOCUMENT_SCHEMA
    )
    labels_path = stored(
        create_df(spark, [(i, int(i % 5 == 0)) for i in range(200)], LABEL_SCHEMA)
    )
    assert to_sorted_tuples(
        run("drop-toxic", docs_df, "--labels", labels_path), "doc_id"
    ) == [(i,) for i in range(300) if i % 5]


def test_removes_near_duplicates_then_repeated_passages(spark, run):
    texts = [
        generate_words(200, 0),
        replace_random_words(generate_words(200, 0), 1, 0),
        ["own", *generate_words(20, 0)],
    ]
    deduplicated_df = run(
        "drop-copies",
        create_df(spark, enumerate(map(" ".join, texts)), DOCUMENT_SCHEMA),
    )
    assert to_sorted_tuples(
        run("cut-passages", deduplicated_df, "--min-words", "20"),
        "doc_id",
        "removed_words",
    ) == [(0, 0), (2, 20)]


def test_mixes_sources_by_weight(spark, run):
    docs_df = create_df(
        spark,
        [(i, "two words", ("a", "b", None)[i % 3]) for i in range(30)],
        f"{DOCUMENT_SCHEMA}, source string",
    )
    assert Counter(to_sorted_tuples(run("mix", docs_df, "a=2", "=1"), "source")) == {
        ("a",): 20,
        (None,): 10,
    }


def test_shard_respects_max_bytes_and_does_not_overwrite_output(spark, run, stored):
    docs_df = create_df(spark, [(i, "ten bytes.") for i in range(20)], DOCUMENT_SCHEMA)
    rows_per_shard = Counter(
        to_sorted_tuples(run("shard", docs_df, "--max-bytes", "50"), "shard")
    )
    assert rows_per_shard.total() == 20 and max(rows_per_shard.values()) <= 5
    with pytest.raises(AnalysisException, match="already exists"):
        run("shard", docs_df, output=stored(docs_df))


def test_searches_and_groups_vectors(spark, run, stored):
    vectors_df = create_df(
        spark,
        [(1, [1.0, 0.0], 0), (2, [2.0, 0.0], 0), (3, [0.0, 1.0], 0)],
        VECTOR_SCHEMA,
    )
    nearest_df = run(
        "search",
        vectors_df,
        "--queries",
        stored(vectors_df.filter("vec_id = 1")),
        "--k",
        "1",
    )
    assert to_sorted_tuples(nearest_df) == [(1, 1, 2, 1.0)]
    assert to_sorted_tuples(
        run("group-vectors", vectors_df), "vec_id", "component_id"
    ) == [(1, 1), (2, 1), (3, 3)]
