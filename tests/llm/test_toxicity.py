import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airtraffic.llm import toxicity
from airtraffic.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    create_df,
    generate_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# The insults are synthetic, so the model can only learn them from the labels.
INSULTS = ["grobnik", "snarfle", "dolter", "vexling", "plonkard"]
VOCABULARY = generate_words(500, 0)


def generate_comment(doc_id):
    """Generate a synthetic comment. Every fifth one is toxic: it either contains insults or is in all caps."""
    rng = random.Random(doc_id)
    words = rng.choices(VOCABULARY, k=rng.randint(10, 200))
    if doc_id % 10 == 0:
        words += rng.choices(INSULTS, k=2 + len(words) // 50)
        rng.shuffle(words)
    return " ".join(words).upper() + "!!!" if doc_id % 10 == 5 else " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    return create_df(
        spark,
        [(doc_id, generate_comment(doc_id)) for doc_id in range(1000)],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def labels(spark):
    return create_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_toxicity(docs, labels)


def test_classifies_held_out_texts_accurately(docs, model):
    scores = to_sorted_tuples(
        score_toxicity(docs.filter("doc_id >= 600"), model), "doc_id", "score"
    )
    assert sum((score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores) >= 396
    assert sum(score for _, score in scores) == pytest.approx(80, abs=4)


def test_model_is_invariant_to_row_order_duplicates_and_null_labels(
    spark, docs, labels, model
):
    noisy_labels = create_df(
        spark, [(None, 1), (601, None), (5000, 1), (0, 0)], LABEL_SCHEMA
    )
    duplicated_docs = with_conflicting_columns(
        docs.union(docs).repartition(3), "toxic", "fold"
    )
    refitted_model = fit_toxicity(
        duplicated_docs,
        with_conflicting_columns(labels.union(labels).union(noisy_labels), "text"),
    )
    assert_same_rows(score_toxicity(docs, refitted_model), score_toxicity(docs, model))


def test_scores_edge_case_texts_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = " ".join(VOCABULARY * 600)
    texts = [
        None,
        "",
        " ",
        "😀",
        long_text,
        f"{generate_comment(1)} “Gr0bn1k” $narfl3 d0l7er",
        f"{long_text} {' '.join(INSULTS * 2000)}",
    ]
    input_df = with_conflicting_columns(
        create_df(spark, enumerate(texts), DOCUMENT_SCHEMA), "score"
    )
    scores = [
        score
        for _, score in to_sorted_tuples(
            score_toxicity(input_df, model), "doc_id", "score"
        )
    ]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)
    filtered_df = drop_toxic(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert to_sorted_tuples(filtered_df, "doc_id", "score") == [
        (doc_id, "other") for doc_id in range(5)
    ]


@pytest.mark.parametrize(
    ("known", "score"), [("false", 0), ("toxic = 0", 0), ("toxic = 1", 1)]
)
def test_score_is_constant_when_trained_on_fewer_than_two_classes(
    docs, labels, known, score
):
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels.filter(known)))
    assert to_sorted_tuples(scored_df.select("score").distinct()) == [(score,)]


def test_fits_and_scores_with_two_examples_or_empty_input(docs, labels):
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels.filter("doc_id < 2")))
    assert scored_df.filter(F.col("score").between(0, 1)).count() == 1000
    assert (
        to_sorted_tuples(
            score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels))
        )
        == []
    )


def test_dense_features_detect_second_person_insults_and_do_not_leak_across_texts():
    texts = [
        "you idiot a b c d e f g",
        "you a b c d e f g idiot",
        "thank you",
        "idiot",
        "sh*t",
    ]
    batch_features = toxicity.compute_dense_features(
        pa.array(texts), toxicity.Lexicon.of("")
    )
    assert (batch_features[0] != batch_features[1]).sum() == 1
    for text, features in zip(texts, batch_features):
        assert (
            toxicity.compute_dense_features(pa.array([text]), toxicity.Lexicon.of(""))[
                0
            ]
            == features
        ).all()
